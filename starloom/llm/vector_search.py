"""Exact top-k search by inner product, with candidates ruled out by distances to pivots.

All candidates are lifted to one norm by a further coordinate, so that a larger inner
product is a smaller distance. For each candidate the distances to ``PIVOTS`` pivots are
known; the largest difference to the query's own distances bounds its distance from below,
and so its inner product from above. Candidates are evaluated in cells of similar ones, in the
order of their bounds, until no bound reaches a k-th best score, which makes the result exact.
The k-th best score among ``SAMPLE`` rows is known to every task from the start.

Queries and candidates meet in blocks of bounded size, one task for a pair of blocks.
Vectors that are NULL or hold NULL or non-finite components take no part; shorter vectors
count as filled up with zeros. Rows with the query's own vec_id are no candidates. A
repeated row is a candidate of its own, and a repeated query is answered once for each id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.text import read_table

SAMPLE = 1_024
PIVOTS = 64
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384
CELL = 512
EXACT = 2**53


def whole_numbers(vector: Column, factor: int = 64) -> Column:
    """floor(factor * x) of each component x as double; NULL if the vector has a NULL or non-finite component."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def best_of_block(query_ids, queries, ids, vectors, sample_ids, sample, norm, k):
    """(query, candidate, score) of those in the block that may be among a query's k best overall, its k best here at most.

    Candidates near one pivot share a cell, whose least and greatest distances to each pivot
    bound all its scores. Cells come in the order of their bounds, each for the queries whose
    k-th best score so far it can still reach; the k-th best of the sample is where that starts.
    """
    lifted = lambda x: np.hstack([x, np.sqrt(np.maximum(norm - (x**2).sum(1, keepdims=True), 0))])
    pivots = lifted(sample[:PIVOTS].astype(float))
    known = distances(lifted(vectors.astype(float)), pivots)
    nearest = known.argmin(1)
    order = np.lexsort((known[np.arange(len(ids)), nearest], nearest))
    first = np.arange(0, len(ids), CELL)
    low, high = np.minimum.reduceat(known[order], first), np.maximum.reduceat(known[order], first)
    asked = np.hstack([queries.astype(float), np.zeros((len(queries), 1))])
    own, least = distances(asked, pivots), np.zeros((len(queries), len(first)))
    for p in range(len(pivots)):
        np.maximum(least, np.maximum(low[:, p] - own[:, p, None], own[:, p, None] - high[:, p]), out=least)
    most = ((asked**2).sum(1)[:, None] + norm - least**2) / 2 + 1e-6 * (norm + 1)

    largest = max(float(np.abs(x).max(initial=0)) for x in (vectors, sample))
    if largest * float(np.abs(queries).max(initial=0)) * vectors.shape[1] < EXACT:
        queries, vectors, sample = queries.astype(float), vectors.astype(float), sample.astype(float)
    floor = np.full(len(queries), -np.inf)
    if len(sample) > k:
        scores = np.where(sample_ids == query_ids[:, None], -np.inf, queries @ sample.T)
        floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    found = [np.empty(0, np.int64)] * 3
    for cell in np.argsort(-most.max(0)):
        open_ = np.flatnonzero(most[:, cell] >= floor)
        own = order[first[cell] : first[cell] + CELL]
        scores = queries[open_] @ vectors[own].T
        query, candidate = np.nonzero((scores >= floor[open_, None]) & (ids[own] != query_ids[open_, None]))
        new = open_[query], ids[own[candidate]], scores[query, candidate].astype(np.int64)
        query, candidate, score = (np.append(a, b) for a, b in zip(found, new))
        best = np.lexsort((candidate, -score, query))
        query = query[best]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        found = query[rank < k], candidate[best][rank < k], score[best][rank < k]
        last = rank == k - 1
        floor[query[last]] = np.maximum(floor[query[last]], score[best][last])
    return query_ids[found[0]], *found[1:]


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the k best of ``vectors`` (vec_id, numbers) for each row where ``queries`` holds."""
    size = vectors.agg(F.count("*").alias("n"), F.count_if(queries).alias("q"), F.max(F.size("numbers")).alias("width"), F.max(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x)).alias("norm")).first()
    width, norm = max(size["width"] or 0, 1), size["norm"] or 0.0
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "numbers").limit(SAMPLE).toArrow()
    sample_ids, sample = chosen["vec_id"].to_numpy(), as_matrix(chosen["numbers"], width)
    query_blocks, blocks = -(-size["q"] // QUERY_BLOCK) or 1, -(-size["n"] // CANDIDATE_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    asked = vectors.where(queries).dropDuplicates(["vec_id"]).select(block(query_blocks).alias("query_block"), each(blocks).alias("block"), "vec_id", "numbers")
    held = vectors.select(each(query_blocks).alias("query_block"), block(blocks).alias("block"), "vec_id", "numbers")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = best_of_block(asked["vec_id"].to_numpy(), as_matrix(asked["numbers"], width), held["vec_id"].to_numpy(), as_matrix(held["numbers"], width), sample_ids, sample, norm, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    pairs = asked.groupBy("query_block", "block").cogroup(held.groupBy("query_block", "block"))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best of all vectors for each vector whose id is divisible by 20, by whole-number inner product."""
    vectors = read_table(spark, source_dir, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("numbers"))
    return top_k(vectors.where("vec_id IS NOT NULL AND numbers IS NOT NULL"), F.col("vec_id") % 20 == 0)
