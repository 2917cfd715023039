"""Texts rearranged for training a model to fill in the middle.

A text is cut at two unit boundaries into prefix, middle and suffix, and the middle moves to the
end behind marks. A unit is a word with the white space before it; white space at the end is a
unit of its own. Cuts follow from the row's key, so a rerun makes the same cuts.

The cuts are found by a Fenwick tree over blocks of BLOCK bytes that holds each block's unit ends
and code points: a descent finds the block, then only that block is searched. A text takes a few
times its size in memory.

A NULL text is empty, a NULL key counts as empty text; an empty text, or one that holds a mark,
stays as it is (form ``plain``).
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import byte_texts, read_table

BLOCK = 1_024
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
RESULTS = "n long, form string, prefix_chars long, middle_chars long, output binary"


class CutIndex:
    """Finds where the k-th unit of a text ends, in bytes and in code points."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        space = (data == 32) | (data - np.uint8(9) < 5)
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True
        self.points = data & 0xC0 != 0x80
        first = np.arange(0, len(data), BLOCK)
        sums = np.zeros((len(first) + 1, 2), np.int64)
        if len(first):
            sums[1:, 0] = np.add.reduceat(self.ends, first, dtype=np.int64)
            sums[1:, 1] = np.add.reduceat(self.points, first, dtype=np.int64)
        sums = sums.cumsum(0)
        at = np.arange(len(sums))
        self.tree = (sums - sums[at & (at - 1)]).tolist()
        self.units = int(sums[-1, 0])

    def cut(self, units: int) -> tuple[int, int]:
        """(bytes, code points) of the first ``units`` units."""
        if not units:
            return 0, 0
        block, points, step = 0, 0, 1 << len(self.tree).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] < units:
                block += step
                units -= self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        at = block * BLOCK
        end = at + int(np.flatnonzero(self.ends[at : at + BLOCK])[units - 1]) + 1
        return end, points + int(np.count_nonzero(self.points[at:end]))


def rearrange(text: bytes, key: str, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, code points of the prefix, of the middle, output)."""
    index, draw = CutIndex(text), sha256(f"{seed}:{key}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(draw[i : i + 4]) for i in range(0, 16, 4))
    if not text or h3 % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, text
    (a, before), (b, through) = (index.cut(units) for units in sorted((h1 % (index.units + 1), h2 % (index.units + 1))))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if h4 % 100 < suffix_first:
        return index.units, "spm", before, through - before, suffix + prefix + middle
    return index.units, "psm", before, through - before, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 42, percent: int = 50, suffix_first: int = 80, keep: list[str] | None = None) -> DataFrame:
    """``percent`` of the texts rearranged, ``suffix_first`` percent of those with the suffix in front.

    Returns the columns ``keep`` (default: all) with units ``n``, ``form`` (plain, psm or spm),
    ``prefix_chars``, ``middle_chars`` (NULL if plain) and ``output``; input columns of these names are replaced.
    """
    results = T.StructType.fromDDL(RESULTS)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in results.names]
    packed = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in keep)).alias("row"),
        F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("key"), F.col("text").cast("string").alias("text"),
    )

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                part = batch.slice(first, 1_000)
                made = [rearrange(t, k, seed, percent, suffix_first) for t, k in zip(byte_texts(part.column("text")), part.column("key").to_pylist())]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([part.column("row"), *(pa.array(values, kind) for values, kind in zip(zip(*made), types))], names=["row", *results.names])

    made = packed.mapInArrow(run, T.StructType([packed.schema["row"], *results.fields]))
    return made.select(*(F.col(f"row.`{c}`").alias(c) for c in keep), *results.names[:-1], F.col("output").cast("string").alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE)), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {name: F.concat(*(parts[i] for i in places)) for name, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def rearrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged and restored, with digests of both texts."""
    made = fill_in_middle(read_table(spark, source_dir, "documents"), keep=["doc_id"])
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
