"""What each filter of a chain removes, and what that depends on: the chain's order, overlaps, labels.

Texts are measured in one pass of a finite-state transducer over their UTF-8 bytes. Tables say
what each byte does in each state; the pass yields word spans, capitals, code points and
symbols. The spans go into a hash table whose hits are verified byte by byte, which counts a
text's distinct words exactly. Only five numbers and a digest leave a text, so everything after
that moves small rows.

A NULL text is empty. A text is measured whole and takes some ten times its size in memory.
Rows with one doc_id are never each other's copies, and a row without a doc_id is nobody's copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import byte_texts, read_table

BLOCK_BYTES = 4_000_000
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")
SPACES, CAPITALS, SYMBOLS = b" \t\n\v\f\r", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def byte_set(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


# The transducer has two states, outside (0) and inside (1) a word. The state after a byte is a
# function of that byte alone, so a whole block of bytes steps at once.
STATE_AFTER = ~byte_set(SPACES)
EMITS = {"n_capitals": byte_set(CAPITALS), "n_symbols": byte_set(SYMBOLS), "n_chars": ~byte_set(range(0x80, 0xC0))}


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; ``bounds`` are the texts' first bytes and the end of the last. No word crosses a bound."""
    inside = np.append(STATE_AFTER[data], False)
    before, following = np.append(False, inside[:-1]), np.append(inside[1:], False)
    before[bounds] = False
    following[bounds[1:][bounds[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~following) + 1


def distinct_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which spans are the first found of their bytes and ``owner``: insertion into an open-addressing table, hits verified."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def part(spans: np.ndarray, k: int) -> np.ndarray:
        return eight[start[spans] + 8 * k] & masks[np.minimum(length[spans] - 8 * k, 8)]

    key = owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + length.astype(np.uint64)
    spans, k = np.arange(len(start)), 0
    while len(spans):
        mixed = (key[spans] ^ part(spans, k)) * np.uint64(0xD6E8FEB86659FD93)
        key[spans] = mixed ^ (mixed >> np.uint64(32))
        k += 1
        spans = spans[length[spans] > 8 * k]

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (owner[a] == owner[b]) & (length[a] == length[b])
        open_, k = np.flatnonzero(same), 0
        while len(open_):
            same[open_] = part(a[open_], k) == part(b[open_], k)
            k += 1
            open_ = open_[same[open_] & (length[a[open_]] > 8 * k)]
        return same

    size = 1 << max(4, (2 * len(start)).bit_length())
    table, slot = np.full(size, -1), (key & np.uint64(size - 1)).astype(np.int64)
    first, waiting = np.zeros(len(start), bool), np.arange(len(start))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free  # of spans that meet in a free slot, one gets it
        held = table[slot[waiting]]
        first[held[held == waiting]] = True
        waiting = waiting[~equal(held, waiting)]
        slot[waiting] = (slot[waiting] + 1) & (size - 1)
    return first


def count_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """COUNTS of each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    per_text = lambda places: np.diff(np.searchsorted(places, bounds))
    start, end = word_spans(data, bounds)
    owner = np.searchsorted(bounds, start, "right") - 1
    first = distinct_spans(data, start, end - start, owner)
    out = {name: per_text(np.flatnonzero(table[data])) for name, table in EMITS.items()}
    return out | {"n_words": per_text(start), "n_distinct": per_text(start[first])}


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Consecutive texts of about BLOCK_BYTES together, as (first, last + 1)."""
    first, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= BLOCK_BYTES or i == len(texts):
            yield first, i
            first, held = i, 0


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the COUNTS of ``text``; input columns named like a count are replaced."""
    keep = [c for c in keep if c not in COUNTS]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            for first, last in blocks(texts):
                counts = count_texts(texts[first:last])
                yield pa.record_batch([batch.column("row")[first:last], *(pa.array(counts[c], pa.int64()) for c in COUNTS)], names=["row", *COUNTS])

    schema = T.StructType([packed.schema["row"], *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return packed.mapInArrow(run, schema).select(*(F.col(f"row.`{c}`").alias(c) for c in keep), *COUNTS)


def mark_copies(rows: DataFrame, groups: list[str], bit: int) -> DataFrame:
    """Rows (doc_id, digest, fails, ``groups``) counted by fails and groups, ``bit`` added to fails where a smaller doc_id has the digest.

    Copies are counted before any shuffle on the digest, so a text that fills a third of the table costs one row a task.
    """
    one_id = rows.groupBy("digest", "fails", *groups, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    counted = one_id.groupBy("digest", "fails", *groups).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n")).otherwise(0)).alias("known"), least.alias("least"))
    original = F.col("least.doc_id") == F.min("least.doc_id").over(Window.partitionBy("digest"))
    copies = F.col("known") - F.when(original, F.col("least.n")).otherwise(0)
    split = counted.withColumn("copies", copies).select(
        *groups, F.explode(F.array(F.struct("fails", (F.col("n") - F.col("copies")).alias("n")), F.struct((F.col("fails") + bit).alias("fails"), F.col("copies").alias("n")))).alias("part_of")
    )
    return split.select(*groups, "part_of.*").where("n > 0").groupBy("fails", *groups).agg(F.sum("n").alias("n"))


def interactions(counted: DataFrame, filters: str, losses: dict[str, Column]) -> DataFrame:
    """For each part, order of the ``filters`` (one letter each, their bits in this order) and step: what the step's filter does.

    ``counted`` has part, fails (bits) and n, and whatever ``losses`` tests; each loss counts the rows removed that meet it.
    What a filter removes depends only on the set of filters before it, so sets are counted and orders look them up.
    """
    bit = {name: 1 << i for i, name in enumerate(filters)}
    steps = [(before, b) for b in bit.values() for before in range(1 << len(filters)) if not before & b]
    stage = F.explode(F.array(*(F.struct(F.lit(before).alias("before"), F.lit(b).alias("own")) for before, b in steps)))
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    reached, failed = fails.bitwiseAND(before) == 0, fails.bitwiseAND(own) != 0
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("long")
    sets = counted.select("*", stage.alias("stage")).select("*", "stage.*").groupBy("part", "before", "own").agg(
        total(reached & ~failed).alias("kept"), total(reached & failed).alias("removed"), total(~reached & failed).alias("redundant"), total(fails == own).alias("unique_fails"),
        *(total(reached & failed & test).alias(name) for name, test in losses.items()),
    )
    orders = [("".join(o), i + 1, reduce(or_, (bit[x] for x in o[:i]), 0), bit[o[i]]) for o in permutations(filters) for i in range(len(o))]
    lookup = F.broadcast(counted.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, own int"))
    many = len(filters)
    weight = F.element_at(F.array(*(F.lit(factorial(k) * factorial(many - 1 - k)) for k in range(many))), F.bit_count("before") + 1)
    shapley = F.sum(F.col("removed") * weight).over(Window.partitionBy("part", "own")).cast("long")
    return sets.withColumn("shapley", shapley).join(lookup, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )


def audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five usual quality filters over all documents by language, in each of their 120 orders, with the labelled documents they cost.

    A: under 200 words. B: under half of the words distinct. C: over 3 % capitals. D: a symbol. E: a copy of an earlier document.
    """
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), "text")
    tests = [F.col("n_words") < 200, 2 * F.col("n_distinct") < F.col("n_words"), 100 * F.col("n_capitals") > 3 * F.col("n_chars"), F.col("n_symbols") > 0]
    fails = reduce(Column.__add__, (F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)))
    failing = measure(keyed, ["doc_id", "part", "digest"]).select("doc_id", "part", "digest", fails.alias("fails"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = mark_copies(failing.join(known, "doc_id", "left"), ["part", "good", "toxic"], 1 << len(tests))
    return interactions(counted, "ABCDE", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
