"""Secrets in texts: written patterns, and strings that look random to character Markov models.

Patterns find assigned passwords and tokens (``assign``), access key ids (``access``) and
long hexadecimal strings (``hex``). Beyond these, every run of 20 or more key characters
is compared under two first-order Markov models of characters, one of random strings and
one of ordinary identifiers; it is a secret (``random``) if it has letters and digits, its log-likelihood ratio is at
least ``LEAST_RATIO`` for each pair of neighbouring characters, and no pattern found it.

The models are trained on labelled samples. ``labelled_strings`` takes them from about
``SAMPLE`` texts, with random keys over every usual key alphabet added, since most of what
patterns find is hexadecimal; scans cover every text whole. Everything is column expressions.
NULL and empty texts hold no secret; repeated rows are scanned one by one. Texts are scanned
whole, in time that grows with their length and number of matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.spans import apart_from, match_positions, replace_spans
from starloom.llm.text import read_table

SAMPLE = 20_000
LEAST_RATIO = 1.0
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MASK = "[SECRET]"

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
KEY_LIKE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"\b[A-Za-z_]{8,}\b"
FIVE_WORDS = r"\b[A-Za-z]+(?:[^A-Za-z0-9]+[A-Za-z]+){4}\b"
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
KEY_ALPHABETS = [
    LETTERS.upper() + LETTERS + DIGITS + "+/",
    LETTERS.upper() + LETTERS + DIGITS + "-_",
    LETTERS.upper() + LETTERS + DIGITS,
    LETTERS.upper() + DIGITS,
    LETTERS + DIGITS,
    LETTERS.upper() + "234567",
]
KEYS_EACH = 2_000

#: kind, pattern, group with the secret itself, its least length; in the order of equal starts
PATTERNS = [("assign", ASSIGNED, 2, 12), ("access", ACCESS_KEY, 0, 18), ("hex", HEXADECIMAL, 0, 16)]


def found_by(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """(start, rank, end, kind, value) of a pattern's matches; most texts leave after one search."""
    spans = F.filter(match_positions(text, F.lit(pattern), group), lambda m: F.length(m["value"]) >= least)
    full = F.transform(spans, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"), m["value"]))
    return F.when(text.rlike(pattern), full).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>"))


def random_keys(spark: SparkSession, each: int = KEYS_EACH, length: int = 32, seed: int = 0) -> DataFrame:
    """(string): ``each`` random keys over each of KEY_ALPHABETS, the same for the same seed."""
    alphabet = F.get(F.array(*map(F.lit, KEY_ALPHABETS)), (F.col("id") % len(KEY_ALPHABETS)).cast("int"))
    drawn = lambda i: F.pmod(F.xxhash64("id", i, F.lit(seed)), F.length(alphabet)).cast("int")
    letters = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.substring(alphabet, drawn(i) + 1, F.lit(1)))
    return spark.range(each * len(KEY_ALPHABETS)).select(F.array_join(letters, "").alias("string"))


def joined_words(text: Column, one_in: int = 20) -> Column:
    """Names and paths such as ``river_7_stone_window``, made of a number and five words in a row; of one passage in ``one_in``."""

    def name(passage: Column) -> Column:
        drawn = lambda i, n: F.pmod(F.xxhash64(passage, F.lit(i)), F.lit(n))
        mark = F.get(F.array(*map(F.lit, ("_", "-", "/", ""))), drawn(0, 4).cast("int"))
        number = F.when(drawn(1, 2) == 0, drawn(2, 100)).otherwise(drawn(2, 2_100)).cast("string")
        within = F.regexp_replace(passage, F.lit("^([A-Za-z]+)"), F.concat(F.lit("$1 "), number))
        return F.regexp_replace(F.when(drawn(3, 2) == 0, within).otherwise(F.concat(passage, F.lit(" "), number)), F.lit("[^A-Za-z0-9]+"), mark)

    passages = F.regexp_extract_all(text, F.lit(FIVE_WORDS), F.lit(0))
    return F.transform(F.filter(passages, lambda x: F.pmod(F.xxhash64(x), F.lit(one_in)) == 0), name)


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(string, random): random keys and the secrets that patterns find, and ordinary identifiers, of about ``sample`` texts."""
    text = F.col("text").cast("string")
    rate = min(1.0, sample / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(rate * 1_000_000)).select(text.alias("text")).where("text IS NOT NULL")
    secret = F.concat(*(found_by(F.col("text"), kind, i, *rest) for i, (kind, *rest) in enumerate(PATTERNS)))
    return drawn.select(F.explode(F.transform(secret, lambda x: x["value"])).alias("string"), F.lit(True).alias("random")).union(
        drawn.select(F.explode(F.concat(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)), joined_words(F.col("text")))), F.lit(False))
    ).union(random_keys(docs.sparkSession).select("string", F.lit(True)))


def symbol(character: Column) -> Column:
    """The character's place in the alphabet from 1, case ignored; 0 for any other."""
    return F.instr(F.lit(ALPHABET), F.lower(character))


def pair_codes(string: Column) -> Column:
    """A number for each pair of neighbouring characters."""
    size = len(ALPHABET) + 1
    at = lambda i: symbol(F.substring(string, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(string) - 1), lambda i: at(i) * size + at(i + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random over ordinary, from ``samples`` (string, random)."""
    size = len(ALPHABET) + 1
    strings = samples.where(F.length("string") > 1).groupBy("random", "string").agg(F.count("*").alias("n"))
    neighbours = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring("string", i, F.lit(2)))
    distinct = strings.select("random", "n", F.explode(neighbours).alias("two")).groupBy("random", "two").agg(F.sum("n").alias("n"))
    pairs = distinct.select("random", "n", F.get(pair_codes(F.col("two")), F.lit(0)).alias("pair"))
    counts = {True: [0] * size**2, False: [0] * size**2}
    for row in pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row["random"]][row["pair"]] = row["n"]

    def logs(seen: list[int]) -> list[float]:
        """log P(next | character), drawn towards the next character's own share where pairs are rare."""
        after = [sum(seen[a * size : (a + 1) * size]) for a in range(size)]
        share = [0.99 * sum(seen[b::size]) / max(1, sum(seen)) + 0.01 / size for b in range(size)]
        return [math.log((seen[a * size + b] + 10 * share[b]) / (after[a] + 10)) for a in range(size) for b in range(size)]

    return [x - y for x, y in zip(logs(counts[True]), logs(counts[False]))]


def all_spans(text: Column, ratios: list[float]) -> tuple[Column, Column]:
    """The spans of the patterns, and those that only the Markov models find."""
    base = F.array_sort(F.concat(*(found_by(text, kind, i, *rest) for i, (kind, *rest) in enumerate(PATTERNS))))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    long = found_by(text, "random", len(PATTERNS), KEY_LIKE, 0, 20)

    def looks_random(span: Column) -> Column:
        ratio = F.aggregate(pair_codes(span["value"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        mixed = span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]")
        return mixed & (ratio >= LEAST_RATIO * (F.length(span["value"]) - 1))

    return base, F.filter(long, looks_random)


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans`` (all), arrays of (start, rank, end, kind, value) by start.

    Input columns of these names are replaced.
    """
    base, more = all_spans(F.coalesce(F.col("text").cast("string"), F.lit("")), ratios)
    found = docs.withColumns({"base_spans": base, "spans": more})
    return found.withColumn("spans", F.when(F.size("spans") == 0, F.col("base_spans")).otherwise(F.array_sort(F.concat("base_spans", apart_from(F.col("spans"), F.col("base_spans"))))))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of ``text`` masked; n_chars, if there, is the new length of the texts that changed."""
    rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"))
    found = scan(rows, train(labelled_strings(docs)))
    clean = found.withColumn("masked", replace_spans(F.col("text"), F.col("spans"), MASK))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.size("spans") > 0, F.length("masked")).otherwise(F.col("document.n_chars")) if "n_chars" in docs.columns else None}
    return clean.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"document.`{c}`") for c in docs.columns))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: counts of each pattern, a digest of their spans, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = scan(docs, train(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
