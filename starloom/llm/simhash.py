"""SimHash fingerprints of texts, and groups of those that differ in few bits.

Words are ``[^\\x20\\x09-\\x0D]+`` after lower-casing A-Z. A fingerprint's bit is set if it is
set in over half of the 64-bit hashes (XXH64, seed 42) of the text's word shingles, repeats
included; a text with fewer words than a shingle is hashed as one, and one without words
(or NULL) has the fingerprint zero, which is linked like any other.

Links are found by a self-join of binary tries. Fingerprints that differ in at most d bits
agree in one of d + 1 blocks of bits, so each block in turn leads a trie, and the subtrees
below its nodes are searched independently: pairs of nodes are followed together, one bit
at a time, and dropped once they differ in more than d bits. A subtree with more than
``LARGEST_SUBTREE`` fingerprints is too much for one task. Spark follows it ``STEP`` bits down,
and each pair of nodes reached there within d bits is searched, or followed further, on its own.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from starloom.llm.components import connected_components
from starloom.llm.text import byte_texts, read_table, slices, stored, with_row_id, word_blocks

SHINGLE = 3
DISTANCE = 2
LARGEST_SUBTREE = 4_000
STEP = 6
AT_ONCE = 50_000  # fingerprints that a task searches together, about
PAIR = ["block", "depth", "a", "b"]


def shingle_hashes(words: list[bytes], shingle: int) -> list[int]:
    joined = b" ".join(words)
    if len(words) <= shingle:
        return [xxh64_intdigest(joined, 42)] if words else []
    ends = list(accumulate(len(w) + 1 for w in words))
    return [xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip([0, *ends], ends[shingle - 1 :])]


def majority_bits(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fingerprint of each run of hashes, as a signed 64-bit number; zero for an empty run."""
    out = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts = np.add.reduceat(bits, starts[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * counts > sizes[some, None], axis=1).view(">u8").ravel()
    return out.view(np.int64)


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the fingerprint of its text as a long. ``keep`` names the columns to return (default: all);
    one that is called fingerprint is replaced."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != "fingerprint"]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in slices(batches):
            for first, last, words, lengths in word_blocks(byte_texts(batch.column("text"))):
                hashes, sizes, at = [], [], 0
                for n in lengths:
                    own = shingle_hashes(words[at : at + n], shingle)
                    hashes += own
                    sizes.append(len(own))
                    at += n
                sizes = np.array(sizes, np.int64)
                prints = majority_bits(np.array(hashes, np.uint64), np.cumsum(sizes) - sizes, sizes)
                yield pa.record_batch([batch.column("row")[first:last], pa.array(prints)], names=["row", "fingerprint"])

    schema = T.StructType([packed.schema["row"], T.StructField("fingerprint", T.LongType())])
    return packed.mapInArrow(run, schema).select("row.*", "fingerprint")


def trie_pairs(prints: np.ndarray, lefts: np.ndarray, rights: np.ndarray, depth: int, distance: int):
    """Pairs of positions in sorted ``prints`` that lie below the nodes ``lefts`` and ``rights`` (their first ``depth`` bits)
    and differ in at most ``distance`` bits."""
    nodes = np.unique(prints >> np.uint64(64 - depth))
    left, right = (np.minimum(np.searchsorted(nodes, x), len(nodes) - 1) for x in (lefts, rights))
    there = (nodes[left] == lefts) & (nodes[right] == rights)
    left, right, spent = left[there], right[there], np.bitwise_count(lefts ^ rights)[there].astype(np.int64)
    for depth in range(depth + 1, 65):
        children = np.unique(prints >> np.uint64(64 - depth))
        child = np.full((len(nodes), 2), -1)
        child[np.searchsorted(nodes, children >> np.uint64(1)), (children & np.uint64(1)).astype(np.int64)] = np.arange(len(children))
        ways = []
        for a, b in ((0, 0), (1, 1), (0, 1), (1, 0)):
            x, y, cost = child[left, a], child[right, b], spent + (a != b)
            open_ = (x >= 0) & (y >= 0) & (cost <= distance)
            if (a, b) == (1, 0):
                open_ &= left != right  # else the same pair as (0, 1)
            ways.append((x[open_], y[open_], cost[open_]))
        left, right, spent = (np.concatenate(x) for x in zip(*ways))
        nodes = children
    apart = left != right
    return left[apart], right[apart]


def lowest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the smallest one that the pairs connect it to."""
    low = np.arange(size)
    while True:
        least, before = np.minimum(low[left], low[right]), low.copy()
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
        low = low[low]
        if (low == before).all():
            return low


def pair_links(members: DataFrame, distance: int, bounds: list[int]) -> DataFrame:
    """(a, b) linking each fingerprint to the smallest one connected to it below its pair of nodes.

    ``members`` (PAIR, fingerprint) is dealt out by pair, so each task holds all below the nodes of its pairs.
    """

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        held = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in PAIR])
        blocks, depths = (held[c].to_numpy() for c in PAIR[:2])
        a, b, prints = (held[c].to_numpy().view(np.uint64) for c in ("a", "b", "fingerprint"))
        new_depth = (np.diff(blocks) != 0) | (np.diff(depths) != 0)
        pairs = np.flatnonzero(new_depth | (np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        cuts = np.union1d(np.flatnonzero(new_depth) + 1, pairs[np.flatnonzero(np.diff(pairs // AT_ONCE)) + 1])
        firsts = np.concatenate([[0], pairs])
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(prints)]):
            begin, own = np.uint64(bounds[blocks[first]]), prints[first:last]
            rest = np.uint64(64) - begin
            turned = np.unique(own << begin | own >> rest if begin else own)
            back = turned >> begin | turned << rest if begin else turned
            starts = firsts[(firsts >= first) & (firsts < last)]
            low = lowest_linked(len(turned), *trie_pairs(turned, a[starts], b[starts], int(depths[first]), distance))
            linked = low != np.arange(len(turned))
            yield pa.record_batch([pa.array(back[linked].view(np.int64)), pa.array(back[low[linked]].view(np.int64))], names=["a", "b"])

    return members.repartition(*PAIR).select(*PAIR, "fingerprint").mapInArrow(run, "a long, b long")


def node(depth: str, bounds: list[int]) -> str:
    """SQL for the first ``depth`` bits of a fingerprint that is turned so that its block leads."""
    begin = f"element_at(array({', '.join(map(str, bounds))}), block + 1)"
    return f"shiftrightunsigned(shiftleft(fingerprint, {begin}) | shiftrightunsigned(fingerprint, 64 - {begin}), 64 - ({depth}))"


def deeper_pairs(members: DataFrame, distance: int, bounds: list[int]) -> DataFrame:
    """``members`` of pairs of nodes, dealt to the pairs within ``distance`` that are up to STEP bits further down."""
    flips = ", ".join(f"{x}L" for x in range(1 << STEP) if x.bit_count() <= distance)
    down = members.withColumn("step", F.least(F.lit(STEP), 64 - F.col("depth"))).withColumns({
        "own": F.expr(node("depth + step", bounds)),
        "mate": F.expr(f"IF({node('depth', bounds)} = a, b, a)"),
        "flip": F.explode(F.expr(f"filter(array({flips}), x -> x < shiftleft(1L, step) AND bit_count(x) + bit_count(a ^ b) <= {distance})")),
    })
    other = F.expr("(shiftleft(mate, step) | (own & (shiftleft(1L, step) - 1))) ^ flip")
    return down.select("block", (F.col("depth") + F.col("step")).alias("depth"), F.least("own", other).alias("a"), F.greatest("own", other).alias("b"), "fingerprint")


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, largest_subtree: int = LARGEST_SUBTREE) -> DataFrame:
    """Edges (a, b) that connect the distinct values of ``fingerprint`` exactly as all links of up to ``distance`` bits do."""
    bounds = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.lit(b - a).alias("depth")) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))))
    members = distinct.select("fingerprint", F.explode(blocks).alias("x")).select("x.*", "fingerprint")
    members = members.withColumn("a", F.expr(node("depth", bounds))).withColumn("b", F.col("a"))
    found = None
    while True:  # each turn is STEP bits further down, and at 64 bits a node is one fingerprint
        sides = F.count_if(F.expr(f"{node('depth', bounds)} = a")).alias("left")
        sizes = members.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("size"), sides).where(F.col("size") > max(largest_subtree, 2))
        large = stored(sizes.select(*PAIR, F.expr("a = b OR left BETWEEN 1 AND size - 1").alias("open")), "large-subtrees")
        near = pair_links(members.join(large, PAIR, "left_anti"), distance, bounds)
        found = near if found is None else found.union(near)
        open_ = large.where("open").select(*PAIR)
        if open_.isEmpty():
            return found
        members = stored(deeper_pairs(members.join(open_, PAIR), distance, bounds), "subtree-pairs")


def group_roots(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(fingerprint, root) for each distinct fingerprint; linked ones share the root."""
    groups = connected_components(link_fingerprints(prints, distance)).withColumnRenamed("node", "fingerprint")
    return prints.select("fingerprint").distinct().join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links lead to, for each row.

    NULL ids take part but are a group's smallest only if it has no other; repeated rows each return a row.
    """
    marked = stored(with_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle, ["doc_id"]), "document-fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    own = first.join(group_roots(marked, distance), "fingerprint")
    ids = own.join(own.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id, with all its columns."""
    rows = with_row_id(docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("doc_id"), F.col("text").alias("text")))
    marked = stored(with_fingerprints(rows, shingle, ["doc_id", "row_id"]), "document-fingerprints")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("smallest")
    firsts = marked.groupBy("fingerprint").agg(smallest).join(group_roots(marked, distance), "fingerprint")
    chosen = firsts.groupBy("root").agg(F.min("smallest").alias("smallest")).select("smallest.row_id")
    return rows.join(chosen, "row_id", "left_semi").select("document.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
