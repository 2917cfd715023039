"""Benchmark items that documents contain, found by SimHash windows of each item's size.

Words are runs of letters and digits, lower-cased. Every item is compared with windows of
as many words as it has:

1. Windows are placed wherever a run of shingles (five words, or all words of a shorter
   item) that a document shares with an item begins, aligned as in the item. Texts that
   share no shingle have similarity 0, so this leaves out no window that could match.
2. Each window and item gets a 64-bit SimHash of its words. Fingerprints are cut into one
   block more than the bits that may differ, so that any two within the radius agree in
   some block: joins on equal blocks find all of them.
3. Of these, pairs are kept whose shingles, weighted by how often they occur, have a
   similarity (sum of lesser over sum of greater weights) of at least ``SIMILARITY``.

Everything is DataFrame operations. NULL or empty texts and items match nothing. Repeated
documents each report their items; a repeated item_id reports its best text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import read_table, stored, with_row_id

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 10  # of 300 items with one to three words changed and a similarity of 0.8 or more, 98 % differ in no more bits
LARGEST_BROADCAST = 500_000  # rows of at most 64 bytes each


def word_array(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingle_array(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words; none if there are fewer."""
    last = F.size(words) - size
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def own_shingles(words: Column) -> Column:
    """Shingles of SHINGLE words, or the one of all words if there are fewer."""
    full = shingle_array(words, SHINGLE)
    short = F.coalesce(*(F.when(F.size(words) == n, shingle_array(words, n)) for n in range(1, SHINGLE)), full)
    return F.when(F.size(words) >= SHINGLE, full).otherwise(short)


def fingerprint(words: Column) -> Column:
    """SimHash of the words: a bit is set if it is set in over half of their hashes."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    masks = [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    ones = lambda mask: F.size(F.filter(hashes, lambda h: h.bitwiseAND(F.lit(mask)) != 0))
    return reduce(Column.bitwiseOR, (F.when(2 * ones(m) > F.size(words), F.lit(m)).otherwise(F.lit(0).cast("long")) for m in masks))


def block_masks(radius: int) -> list[int]:
    """Masks of radius + 1 blocks that divide the 64 bits."""
    bounds = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed((1 << b) - (1 << a)) for a, b in zip(bounds, bounds[1:])]


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the lesser over the sum of the greater numbers of occurrences."""
    times = lambda x, all_: F.size(F.filter(all_, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(x, a), times(x, b)))
    return shared / (F.size(a) + F.size(b) - shared)


def is_small(df: DataFrame) -> bool:
    """Whether ``df``, of a few numbers a row, may be broadcast; else Spark shuffles both sides of a join."""
    return df.count() <= LARGEST_BROADCAST


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of ``docs`` (row_id, words) that share shingles with ``items`` (words, n, shingles).

    Words stay with their document while the items' shingles are few. Otherwise only shingles and
    positions are shuffled, and the words are fetched for the windows found.
    """
    signs = items.select("n", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
    signs = signs.select("n", "offset", "shingle", F.get("shingles", F.col("offset") - 1).alias("before")).distinct()
    small, sizes = is_small(signs), [r[0] for r in items.select(F.least("n", F.lit(SHINGLE))).distinct().collect()]
    found = []
    for size in sorted(sizes):
        own = signs.where(F.least("n", F.lit(SHINGLE)) == size)
        hashed = docs.withColumns({"hashes": shingle_array(F.col("words"), size), "many": F.size("words")})
        start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("many") - F.col("n"))).alias("start")
        window = F.slice("words", F.col("start") + 1, F.col("n")).alias("window")
        # the outer forms: for the inner ones Spark adds a filter that would compute the hashes once more
        if small:
            placed = hashed.select("*", F.posexplode_outer("hashes").alias("at", "shingle")).join(F.broadcast(own), "shingle")
            begins = placed.where(~F.coalesce(F.get("hashes", F.col("at") - 1) == F.col("before"), F.lit(False)))
            found.append(begins.select("row_id", "n", start, "words").select("row_id", "n", "start", window))
        else:
            lagged = hashed.select("row_id", "many", F.arrays_zip("hashes", F.concat(F.array(F.lit(None).cast("long")), "hashes").alias("last")).alias("pairs"))
            placed = lagged.select("row_id", "many", F.posexplode_outer("pairs").alias("at", "pair")).select("row_id", "many", "at", F.col("pair.hashes").alias("shingle"), "pair.last")
            begins = placed.join(own, "shingle").where(~F.coalesce(F.col("last") == F.col("before"), F.lit(False))).select("row_id", "n", start).distinct()
            found.append(begins.join(docs, "row_id").select("row_id", "n", "start", window))
    return reduce(DataFrame.union, found) if found else docs.select("row_id", F.lit(0).alias("n"), F.lit(0).alias("start"), F.col("words").alias("window")).limit(0)


def contained_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """row_id, item_id, first_word and similarity of each item that a row of ``docs`` (row_id, text) contains."""
    items = benchmark.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "words", F.size("words").alias("n"), own_shingles(F.col("words")).alias("shingles"))
    items = stored(items, "benchmark-items")
    windows = item_windows(docs.select("row_id", word_array(F.col("text")).alias("words")), items)
    masks = block_masks(radius)
    blocks = lambda sign: F.explode(F.array(*(F.struct(F.lit(i).alias("block"), sign.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)))).alias("x")
    marked = items.select("item", "n", fingerprint(F.col("words")).alias("item_sign"))
    marked = stored(marked.select("*", blocks(F.col("item_sign"))).select("item", "n", "item_sign", "x.*"), "benchmark-blocks")
    marked = F.broadcast(marked) if is_small(marked) else marked
    signed = windows.withColumn("sign", fingerprint(F.col("window")))
    near = signed.select("*", blocks(F.col("sign"))).select("row_id", "n", "start", "window", "sign", "x.*").join(marked, ["n", "block", "value"])
    differ = F.col("sign").bitwiseXOR(F.col("item_sign"))
    first_equal = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)))
    near = near.where((F.bit_count(differ) <= radius) & (first_equal == F.col("block"))).join(items.select("item", "item_id", "shingles"), "item")
    checked = near.select("row_id", "item_id", "start", weighted_similarity(own_shingles(F.col("window")), F.col("shingles")).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return checked.where(F.col("similarity") >= similarity).groupBy("row_id", "item_id").agg(best).select(
        "row_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.similarity"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    rows = with_row_id(docs.select(F.struct("*").alias("document"), F.col("text").alias("text")))
    found = contained_items(rows.select("row_id", "text"), benchmark).select("row_id").distinct()
    return rows.join(found, "row_id", "left_anti").select("document.*")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item, where it begins and how similar it is."""
    docs = with_row_id(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    found = contained_items(docs.select(F.struct("row_id", "doc_id").alias("row_id"), "text"), read_table(spark, source_dir, "benchmark"))
    return found.select("row_id.doc_id", "item_id", "first_word", "similarity")
