"""Licence mentions in texts, by ordered signature rules.

Words are ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing. Three base phrases (cc by,
general public license, all rights reserved) are counted wherever their words stand in a
row. Where a text holds a licence's keyword as whole words, that licence's rules run too; a match that lies
within a match of higher priority, or within a longer one of the same, is dropped.

Everything is column expressions on one row, with no shuffle. NULL and empty texts have no
words and no labels; repeated rows are scanned one by one. Texts of any length are scanned
whole: places are found in time that grows with the matches of a rule.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.license_rules import Rule, rules
from starloom.llm.spans import match_positions
from starloom.llm.text import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_PATTERN = f"(?<![^ ])(?:{'|'.join(BASE)})(?![^ ])"


def plain_words(text: Column) -> Column:
    """The words, lower-cased and joined by single spaces."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), NOT_WORD, " "), F.lit(" "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def rule_table(signatures: list[Rule]) -> Column:
    """The rules as one constant, grouped by keyword: array of (keyword, rules)."""
    quote = lambda x: "'" + x.replace("'", "''") + "'"
    one = lambda r: f"named_struct('label', {quote(r.label)}, 'pattern', {quote(f'(?<![^ ])(?:{r.pattern})(?![^ ])')}, 'priority', {r.priority}, 'sure', {r.sure}D)"
    ordered = groupby(sorted(signatures, key=lambda r: r.keyword), key=lambda r: r.keyword)
    return F.expr("array(" + ", ".join(f"named_struct('keyword', {quote(k)}, 'rules', array({', '.join(map(one, own))}))" for k, own in ordered) + ")")


def detections(words: Column, signatures: list[Rule]) -> Column:
    """(start, end, label, priority, sure) of the matches that no better match contains."""
    whole = lambda x: F.concat(F.lit(" "), x, F.lit(" "))
    holds = lambda k: F.contains(words, k["keyword"]) & F.contains(whole(words), whole(k["keyword"]))
    tried = F.flatten(F.transform(F.filter(rule_table(signatures), holds), lambda k: k["rules"]))

    def matches(rule: Column) -> Column:
        found = match_positions(words, rule["pattern"])
        return F.transform(found, lambda m: F.struct(m["start"], m["end"], rule["label"], rule["priority"], rule["sure"]))

    return F.flatten(F.transform(tried, matches))


def best(found: Column) -> Column:
    def beaten(x: Column) -> Column:
        size = lambda m: m["end"] - m["start"]
        holds = lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"])
        better = lambda y: (y["priority"] > x["priority"]) | ((y["priority"] == x["priority"]) & (size(y) > size(x)))
        return F.exists(found, lambda y: holds(y) & better(y))

    return F.filter(found, lambda x: ~beaten(x))


def scan(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """``docs`` with n_words, n_base, first_word, last_word, base_labels, labels (arrays), score and detections.

    Words count from 0. ``score`` is the certainty of the surest match, 0 without one, and
    at least 0.5 with a base phrase. Input columns of these names are replaced.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    words, parts = F.col("words"), F.col("parts")
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in names))
    found = docs.select(kept.alias("row"), plain_words(F.col("text")).alias("words")).withColumns({
        "parts": F.when(words.rlike(BASE_PATTERN), F.split(words, BASE_PATTERN, -1)),
        "last": F.when(words.rlike(BASE_PATTERN), F.element_at(F.regexp_extract_all(words, F.lit(BASE_PATTERN), F.lit(0)), -1)),
        "all": detections(words, signatures or rules()),
        "n_words": F.when(words == "", 0).otherwise(spaces(words) + 1).cast("long"),
    })
    named = [F.when(F.concat(F.lit(" "), words, F.lit(" ")).contains(f" {phrase} "), F.lit(label)) for phrase, label in BASE.items()]
    found = found.withColumns({
        "detections": best(F.col("all")),
        "n_base": F.coalesce(F.size(parts) - 1, F.lit(0)).cast("long"),
        "first_word": spaces(F.get(parts, F.lit(0))).cast("long"),
        "last_word": (F.col("n_words") - spaces(F.element_at(parts, -1)) - spaces(F.col("last")) - 1).cast("long"),
        "base_labels": F.when(parts.isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_compact(F.array(*named)))),
    })
    sure = F.array_max(F.transform("detections", lambda x: x["sure"]))
    return found.withColumns({
        "labels": F.array_sort(F.array_union("base_labels", F.transform("detections", lambda x: x["label"]))),
        "score": F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)),
    }).select("row.*", *names)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence mentions of every document."""
    found = scan(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
