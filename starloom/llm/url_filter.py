"""Allow or block pages by their URL: by rule where one fits, else by gradient-boosted trees.

The trees see lexical features only: lengths, depth, share of digits, entropy, number of
parameters, and how often labelled URLs with the same suffix (last host labels, with and without
the first directory) are blocked. Those shares come from one half of the labelled URLs and the
trees from the other, so that no label is part of its own features.

A NULL URL, or one without ``://``, has an empty host and path. Without labels of both kinds
every URL gets the only label there is, or is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import lower_ascii, read_table, stored

SAMPLE = 20_000  # distinct labelled URLs that the model learns from, about
TREES, DEPTH = 20, 4
SUFFIXES = ("zone", "domain", "section")
RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL.

    A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts with its own.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0]), -len(r[0].split("/")[0])))
    fits = []
    for rule, verdict in ordered:
        own_host, slash, own_path = rule.partition("/")
        under = (host == own_host) | host.endswith(f".{own_host}")
        fits.append(F.when(under & path.startswith(slash + own_path), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path, query = host_of(url), path_of(url), F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda letter: (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / size
    letters = F.array_distinct(F.regexp_extract_all(url, F.lit("(?s)(.)"), F.lit(1)))
    return {
        "length": F.length(url), "host_length": F.length(host), "host_labels": F.size(F.split(host, r"\.")),
        "depth": F.length(F.regexp_replace(path, "[^/]", "")), "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda sum_, letter: sum_ - share(letter) * F.log2(share(letter))),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }


def suffixes(url: Column) -> dict[str, Column]:
    host, directory = host_of(url), F.regexp_extract(path_of(url), "^/[^/]*/?", 0)
    domain = F.substring_index(host, ".", -2)
    return {"zone": F.substring_index(host, ".", -1), "domain": domain, "section": F.concat(domain, directory)}


@dataclass
class UrlModel:
    """The trees, the blocked share for each suffix, and the overall one; without trees the verdict is that of ``share``."""

    trees: PipelineModel | None
    shares: DataFrame
    share: float


def with_features(rows: DataFrame, url: Column, shares: DataFrame, share: float, unseen: Column | None = None) -> DataFrame:
    """``rows`` with the columns the trees read; ``unseen`` rows count as having suffixes of which nothing is known.

    ``shares`` has at most three rows for each URL of the sample, so it is broadcast.
    """
    known = F.lit(True) if unseen is None else ~unseen
    rows = rows.select("*", *(c.cast("double").alias(name) for name, c in lexical_features(url).items()), *(F.when(known, c).alias(name) for name, c in suffixes(url).items()))
    for kind in SUFFIXES:
        own = shares.where(F.col("kind") == kind).select(F.col("suffix").alias(kind), F.col("share").alias(f"{kind}_share"), F.col("many").alias(f"{kind}_many"))
        rows = rows.join(F.broadcast(own), kind, "left").fillna({f"{kind}_share": share, f"{kind}_many": 0.0})
    return rows


def fit(labelled: DataFrame, sample: int = SAMPLE) -> UrlModel:
    """Learn from ``labelled`` (url, blocked), of which about ``sample`` distinct URLs are drawn by hash.

    Both verdicts weigh the same however many URLs have them. A quarter of the URLs is learned from
    without suffix shares, which teaches the trees what to make of hosts that nobody labelled.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
    many = known.agg(F.approx_count_distinct("url")).first()[0]
    place = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
    drawn = known.where(place < 1_000_000 * min(1.0, sample / max(many, 1))).groupBy("url").agg(F.max("blocked").alias("blocked"))
    drawn = stored(drawn.withColumn("half", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2))), "labelled_urls")
    blocked = F.col("blocked").cast("double")
    kinds = {r["blocked"]: r["count"] for r in drawn.groupBy("blocked").count().collect()}
    share = kinds.get(True, 0) / max(sum(kinds.values()), 1)
    by_suffix = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), c.alias("suffix")) for kind, c in suffixes(F.col("url")).items())))
    shares = drawn.where("half = 0").select(blocked.alias("blocked"), by_suffix.alias("of")).groupBy("of.kind", "of.suffix").agg(
        ((F.sum("blocked") + 5 * share) / (F.count(F.lit(1)) + 5)).alias("share"), F.log1p(F.count(F.lit(1))).alias("many")
    )
    shares = stored(shares, "url_suffixes")
    weight = F.when(F.col("blocked"), 1 - share).otherwise(share)
    half = drawn.where("half = 1").select("url", blocked.alias("label"), weight.alias("weight"))
    train = with_features(half, F.col("url"), shares, share, F.pmod(F.xxhash64("url", F.lit(2)), F.lit(4)) == 0)
    if len(kinds) < 2 or train.select("label").distinct().count() < 2:
        return UrlModel(None, shares, share)
    inputs = [*lexical_features(F.col("url")), *(f"{kind}_{what}" for kind in SUFFIXES for what in ("share", "many"))]
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, weightCol="weight", seed=1)
    return UrlModel(Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), trees]).fit(train), shares, share)


def judge(pages: DataFrame, model: UrlModel) -> DataFrame:
    """``pages`` with ``blocked``, what the model makes of ``url``; an input column of this name is replaced."""
    pages = pages.drop("blocked")
    if model.trees is None:
        return pages.withColumn("blocked", F.lit(model.share > 0.5))
    packed = pages.select(F.struct("*").alias("row"))
    judged = model.trees.transform(with_features(packed, F.col("row.url"), model.shares, model.share))
    return judged.select("row.*", (F.col("prediction") == 1).alias("blocked"))


def filter_pages(spark: SparkSession, source_dir: str, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """The verdict on every page: that of its rule, else that of a model trained on the pages that have a rule."""
    pages = read_table(spark, source_dir, "pages").select("page_id", F.col("url").cast("string").alias("url"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    model = fit(ruled.where("fit IS NOT NULL").select("url", (F.col("fit.verdict") == "block").alias("blocked")))
    verdict = F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judge(ruled, model).select("page_id", "host", "path", "fit.rule", verdict.alias("verdict"))
