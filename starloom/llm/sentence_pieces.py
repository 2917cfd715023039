"""Encoding texts as SentencePiece ids and decoding them, by a relational lattice.

A text gets a leading space and is cut into units, between characters that no piece holds
together, so units are encoded on their own, whole however long they are. For distinct
units, all substrings of bounded length are joined with the piece table; the matches of a
unit are its lattice, and a fold over them keeps the best way to each position: the
segmentation with the greatest sum of piece scores. Characters without a piece become byte
pieces, so that decoding gives back every text exactly.

Every unit of every text is encoded that way. What differs is how the ids come back to the
texts: those of the most frequent units are sent to all tasks, those of all others are joined
by row. A sample of the texts tells which units are frequent. NULL and empty texts have no
ids; repeated rows are encoded one by one.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import filterfalse
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.lm_scoring import Lookup, least_count
from starloom.llm.pieces import default_model_path, load_pieces
from starloom.llm.text import read_table, slices, stored, with_row_id

UNIT = 256  # longer units are grouped by their digest and cut into substrings in blocks of this size
TOGETHER = 64  # the best ways through units up to this length are sought at once
DICTIONARY = 300_000
SAMPLE = 20_000
UNKNOWN = -1_000_000.0
ABSENT = ()


def unit_pattern(pieces: list[str]) -> re.Pattern:
    """Matches units: characters that pieces connect, and the spaces before them."""
    connected = {}
    for piece in pieces:
        letters = set(piece.strip(" "))
        if len(piece.strip(" ")) > 1:
            own = letters.union(*(connected.get(c, ()) for c in letters))
            connected.update(dict.fromkeys(own, own))
    runs = sorted({"".join(sorted(own)) for own in connected.values()}, key=lambda run: (-len(run), run))
    return re.compile(" *(?:" + "".join(f"[{re.escape(run)}]+|" for run in runs) + "[^ ])| +")


def piece_table(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The pieces (span, id, score), with spaces for their marks, and the id of byte piece 0."""
    import sentencepiece

    first_byte = sentencepiece.SentencePieceProcessor(model_file=path).piece_to_id("<0x00>")
    pieces = [(piece.replace("▁", " "), i, score) for piece, i, score in load_pieces(path)]
    return spark.createDataFrame(pieces, "span string, id int, score double"), first_byte


def whole(batches, first: str):
    """The rows anew in batches that divide no group; a group begins where the column ``first`` is not NULL."""
    held = []
    for batch in batches:
        begins = np.flatnonzero(batch.column(first).is_valid())
        if len(begins):
            held.append(batch.slice(0, begins[-1]))
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
        held.append(batch.slice(begins[-1] if len(begins) else 0))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def encode_units(units: DataFrame, pieces: DataFrame, first_byte: int | None = None) -> DataFrame:
    """``units`` with ``ids``, in the same order; a character without a piece is the negative of its code point, less one.

    With ``first_byte``, the id of byte piece 0, such a character becomes byte pieces; ids are then short integers if all ids fit.
    A unit's substrings are made and matched where the unit is, by a broadcast join, so its lattice arrives in one piece and needs no grouping.
    """
    table = pieces.collect()
    longest = max((len(r["span"]) for r in table), default=1)
    blocks = units.select(F.struct("*").alias("given"), "unit", F.explode(F.sequence(F.lit(0), F.length("unit") - 1, F.lit(UNIT))).alias("begin"))
    blocks = blocks.select("given", "begin", F.substring("unit", F.col("begin") + 1, F.lit(UNIT + longest - 1)).alias("block"))
    starts = blocks.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(UNIT), F.length("block")) - 1)).alias("at"))
    ends = starts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("block") - F.col("at")))).alias("size"))
    start = F.col("begin") + F.col("at")
    once = F.when((start == 0) & (F.col("size") == 1), F.col("given")).alias("given")
    spans = ends.select(once, start.alias("start"), "size", F.substring("block", F.col("at") + 1, F.col("size")).alias("span"))
    matched = spans.join(F.broadcast(pieces.select("span", "id")), "span", "left").where("id IS NOT NULL OR size = 1")
    lattice = matched.select("given", "start", F.coalesce("id", -F.ascii("span") - 1).alias("id"))

    last = max((r["id"] for r in table), default=0)
    sizes, scores = np.ones(last + 2, np.int64), np.full(last + 2, UNKNOWN)
    for r in table:
        sizes[r["id"]], scores[r["id"]] = len(r["span"]), r["score"]
    short = first_byte is not None and max(last, first_byte + 255) < 2**15

    def fold(batches):
        for batch in whole(batches, "given"):
            begins = np.flatnonzero(batch.column("given").is_valid())
            starts, ids = (batch.column(c).to_numpy() for c in ("start", "id"))
            piece = np.maximum(ids, -1)  # the last place stands for characters without a piece
            found, counts = best_ways(begins, starts, sizes[piece], scores[piece], ids, longest)
            if first_byte is not None:
                found, counts = with_bytes(found, counts, first_byte)
            column = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(found.astype(np.int16 if short else np.int32)))
            yield pa.record_batch([batch.column("given").take(pa.array(begins)), column], names=["given", "ids"])

    return lattice.mapInArrow(fold, T.StructType([lattice.schema["given"], T.StructField("ids", T.ArrayType(T.ShortType() if short else T.IntegerType()))])).select("given.*", "ids")


def best_ways(begins: np.ndarray, starts: np.ndarray, sizes: np.ndarray, scores: np.ndarray, ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids on the way of greatest score through each unit, one after the other, and their number. ``begins``: each unit's first edge.

    Short units are followed together, a character at a time; long ones on their own.
    """
    ends = starts + sizes
    lengths, cuts = np.maximum.reduceat(ends, begins), np.append(begins, len(starts))
    short = lengths <= TOGETHER
    row = np.repeat(np.cumsum(short) - 1, np.diff(cuts))
    own = np.repeat(short, np.diff(cuts))
    many, length = int(short.sum()), int(lengths[short].max(initial=0))
    # by unit, end and start, from the farthest start to the nearest
    gains, named = np.full((many, length + 1, longest), -inf), np.zeros((many, length + 1, longest), np.int32)
    at = row[own], ends[own], longest - sizes[own]
    gains[at], named[at] = scores[own], ids[own]
    best, choice = np.full((many, longest + length + 1), -inf), np.zeros((many, length + 1), np.int64)
    best[:, longest] = 0
    for end in range(1, length + 1):
        ways = best[:, end : end + longest] + gains[:, end]
        choice[:, end] = ways.argmax(1)
        best[:, end + longest] = ways.max(1)
    unit, end, steps = np.arange(many), lengths[short], []
    place = np.flatnonzero(short)
    while len(unit):
        chosen = choice[unit, end]
        steps.append((place[unit], named[unit, end, chosen]))
        end = end - longest + chosen
        unit, end = unit[end > 0], end[end > 0]
    for k in np.flatnonzero(~short).tolist():
        edges = slice(cuts[k], cuts[k + 1])
        way = best_way(list(zip(starts[edges].tolist(), ends[edges].tolist(), scores[edges].tolist(), ids[edges].tolist())))
        steps.append((np.full(len(way), k), np.array(way[::-1], np.int32)))
    units, found = (np.concatenate(x)[::-1] for x in zip(*steps))
    return found[np.argsort(units, kind="stable")], np.bincount(units, minlength=len(begins))


def best_way(edges: list[tuple[int, int, float, int]]) -> list[int]:
    """Ids on the way of greatest score over (start, end, score, id), which come by start."""
    size = max(end for _, end, _, _ in edges)
    scores, froms, ids = [0.0] + [-inf] * size, [0] * (size + 1), [0] * (size + 1)
    for start, end, score, i in edges:
        if scores[start] + score > scores[end]:
            scores[end], froms[end], ids[end] = scores[start] + score, start, i
    way, end = [], size
    while end:
        way.append(ids[end])
        end = froms[end]
    return way[::-1]


def frequent_units(texts: DataFrame, units: re.Pattern, sample: int, most: int) -> DataFrame:
    """(unit, n) of at most ``most`` units, the most frequent ones of about ``sample`` texts."""

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(unit for unit in units.findall(" " + text if text else "") if len(unit) <= UNIT)
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["unit", "n"])

    rate = min(1.0, sample / max(1, texts.count()))
    counts = texts.sample(rate, seed=1).mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    counts = stored(counts, "unit-counts")
    return counts.where(F.col("n") >= least_count(counts, most))


def encode(docs: DataFrame, model_path: str, keep: list[str] | None = None, sample: int = SAMPLE, most: int = DICTIONARY) -> DataFrame:
    """``docs`` with ``piece_ids``. ``keep`` names the columns to return (default: all); one called piece_ids is replaced."""
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c != "piece_ids"]
    docs = with_row_id(docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("text").cast("string").alias("text")))
    pieces, first_byte = piece_table(spark, model_path)
    pattern = unit_pattern([piece.replace("▁", " ") for piece, _, _ in load_pieces(model_path)])
    known = encode_units(frequent_units(docs.select("text"), pattern, sample, most).repartition("unit"), pieces, first_byte).toArrow().sort_by([("n", "descending"), ("unit", "ascending")]).combine_chunks()
    frequent = spark.sparkContext.broadcast(known["unit"].to_pylist())
    lists = known["ids"].combine_chunks()
    frequent_ids = spark.sparkContext.broadcast((lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)))

    def units_of(batch):
        return (pattern.findall(" " + text if text else "") for text in batch.column("text").to_pylist())

    def other_units(batches):
        """Each text's units that are not among the frequent ones, once, with their places in order of first occurrence."""
        known = frozenset(frequent.value)
        for batch in slices(batches):
            others = [list(dict.fromkeys(filterfalse(known.__contains__, units))) for units in units_of(batch)]
            counts = [len(own) for own in others]
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.record_batch([batch.column("row_id").take(pa.array(row)), pa.array(place, pa.int32()), pa.array([u for own in others for u in own], pa.string())], names=["row_id", "place", "unit"])

    def unit_numbers(batches):
        """Each text's units as numbers: places among the frequent ones or, below zero, among the text's others."""
        position = Lookup(zip(frequent.value, range(len(frequent.value))))
        for batch in slices(batches):
            sizes, packed = [], []
            for units in units_of(batch):
                at, own = np.fromiter(map(position.__getitem__, units), np.int32, len(units)), {}
                for k in np.flatnonzero(at < 0).tolist():
                    at[k] = -1 - own.setdefault(units[k], len(own))
                sizes.append(len(at))
                packed.append(pack(at))
            yield pa.record_batch([batch.column("row_id"), batch.column("row"), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())], names=["row_id", "row", "units", "numbers"])

    def piece_ids(batches):
        ids_known, sizes_known = frequent_ids.value
        for batch in slices(batches):
            counts, others = batch.column("units").to_numpy(), batch.column("others")
            own = pc.fill_null(pc.list_value_length(others), 0).to_numpy()
            row, at = np.repeat(np.arange(len(counts)), counts), np.concatenate([unpack(x, n) for x, n in zip(batch.column("numbers").to_pylist(), counts.tolist())])
            # a text's other units come in any order, each with its place among them
            places, lists = others.flatten().flatten()
            before = np.cumsum(own) - own
            order = np.empty(len(places), np.int64)
            order[np.repeat(before, own) + places.to_numpy()] = np.arange(len(places))
            other = at < 0
            at[other] = len(sizes_known) + order[before[row[other]] - 1 - at[other]]
            ids, sizes = np.concatenate([ids_known, lists.flatten().to_numpy()]), np.concatenate([sizes_known, pc.list_value_length(lists).to_numpy()])
            ends = np.cumsum(np.bincount(row, sizes[at], len(counts)).astype(np.int64))
            column = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids[ranges((np.cumsum(sizes) - sizes)[at], sizes[at])], pa.int32()))
            yield pa.record_batch([batch.column("row"), column], names=["row", "piece_ids"])

    row_id, ints = docs.schema["row_id"], T.ArrayType(T.IntegerType())
    others = docs.select("row_id", "text").mapInArrow(other_units, T.StructType([row_id, T.StructField("place", T.IntegerType()), T.StructField("unit", T.StringType())]))
    long = F.length("unit") > UNIT
    # rows that differ in few places take less room on the way: numbers are plain columns, and the text comes last
    key = F.when(long, F.concat(F.sha2("unit", 256), F.lit(" "))).otherwise(F.col("unit")).alias("key")
    others = others.select("row_id.file", F.col("row_id.place").alias("line"), "place", F.when(long, F.col("unit")).alias("long"), key)
    # rows are spread by key before they are grouped: as lists they would take more room on the way. The number of
    # partitions is given, since substrings take far more room than the rows by whose size partitions would be merged
    distinct = others.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").groupBy("key").agg(F.first("long").alias("long"), F.collect_list(F.struct("file", "line", "place")).alias("rows"))
    encoded = encode_units(distinct.select(F.coalesce("long", "key").alias("unit"), "rows"), pieces, first_byte)
    encoded = encoded.select(F.explode("rows").alias("at"), "ids").select("at.*", "ids").repartition("file", "line")
    encoded = encoded.groupBy("file", "line").agg(F.collect_list(F.struct("place", "ids")).alias("others"))
    texts = docs.mapInArrow(unit_numbers, T.StructType([row_id, docs.schema["row"], T.StructField("units", T.IntegerType()), T.StructField("numbers", T.BinaryType())]))
    texts = texts.select(F.col("row_id.file"), F.col("row_id.place").alias("line"), "row", "units", "numbers")
    return texts.join(encoded, ["file", "line"], "left").select("row", "units", "numbers", "others").mapInArrow(piece_ids, T.StructType([docs.schema["row"], T.StructField("piece_ids", ints)])).select("row.*", "piece_ids")


def with_prefixes(pieces: list[tuple[str, float, int]]) -> dict[str, tuple[float, int] | None]:
    """Score and id by span, and None for what only begins a piece."""
    table = {span[:n]: None for span, _, _ in pieces for n in range(1, len(span))}
    return table | {span: (score, i) for span, score, i in pieces}


def best_pieces(unit: str, table: dict[str, tuple[float, int] | None]) -> list[int]:
    """What ``encode_units`` gives for one unit: of equal ways, the one whose last piece is the longest."""
    size = len(unit)
    scores, froms, ids = [0.0] + [-inf] * size, [0] * (size + 1), [0] * (size + 1)
    for start in range(size):
        before = scores[start]
        for end in range(start + 1, size + 1):
            piece = table.get(unit[start:end], ABSENT)
            if piece is None:
                if end > start + 1:
                    continue
            elif piece != ABSENT:
                if before + piece[0] > scores[end]:
                    scores[end], froms[end], ids[end] = before + piece[0], start, piece[1]
                continue
            if end == start + 1 and before + UNKNOWN > scores[end]:
                scores[end], froms[end], ids[end] = before + UNKNOWN, start, -ord(unit[start]) - 1
            if piece == ABSENT:
                break
    way, end = [], size
    while end:
        way.append(ids[end])
        end = froms[end]
    return way[::-1]


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed, the lowest bytes of all first: low numbers are the most frequent, so the higher bytes take little room."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` was given."""
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... of each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begins, sizes)


def with_bytes(ids: np.ndarray, sizes: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of units, one after the other, and their number for each unit, with byte pieces for the characters that stand there as negative numbers."""
    lacking = np.flatnonzero(ids < 0)
    encoded = [chr(-i - 1).encode() for i in ids[lacking].tolist()]
    times = np.ones(len(ids), np.int64)
    times[lacking] = [len(x) for x in encoded]
    full = np.repeat(ids, times)
    full[full < 0] = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int32) + first_byte
    return full, np.bincount(np.repeat(np.arange(len(sizes)), sizes), times, len(sizes)).astype(np.int64)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its piece_ids; an input column of this name is replaced."""
    _, first_byte = piece_table(encoded.sparkSession, model_path)
    spans = {i: piece.replace("▁", " ").encode() for piece, i, _ in load_pieces(model_path)} | {first_byte + b: bytes([b]) for b in range(256)}
    # each byte is a character of ISO-8859-1 until all pieces are together, as a character may be spread over several pieces
    table = F.from_json(F.lit(json.dumps([spans.get(i, b"").decode("latin-1") for i in range(max(spans) + 1)])), "array<string>")
    joined = F.array_join(F.transform("piece_ids", lambda i: F.get(table, i)), "")
    text = F.decode(F.encode(joined, "ISO-8859-1"), "UTF-8")
    return encoded.withColumn("decoded", F.coalesce(F.substring(text, 2, 2**31 - 1), F.lit("")))


def encode_documents(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    path = model_path or default_model_path()
    encoded = decode(encode(read_table(spark, source_dir, "documents"), path, ["doc_id"]), path)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
