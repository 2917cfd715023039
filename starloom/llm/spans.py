"""Positions of regular-expression matches as column expressions, in time that grows with their number.

A fold that adds to an array copies it each time. So arrays are folded in runs of ``RUN``
items, and only the runs are folded one after the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_runs(items: Column) -> Column:
    """``items`` as an array of arrays of RUN items; one empty run if there are none."""
    last = F.greatest(F.floor((F.size(items) - 1) / RUN), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * RUN + 1, F.lit(RUN)))


def match_positions(text: Column, pattern: Column, group: int = 0) -> Column:
    """(start, end, value) of each leftmost non-overlapping match of a pattern that matches no empty text.

    Positions count code points, end exclusive; ``value`` is the given group. The texts
    between matches come from a split, so positions are sums of lengths.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
    )
    sized = F.transform(parts, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("match"), p["value"].alias("value")))
    item = "struct<gap:int,match:int,value:string>"

    def add(held: Column, part: Column) -> Column:
        start = held["at"] + part["gap"]
        end = start + part["match"]
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["match"].isNull(), held).otherwise(F.struct(end.alias("at"), F.concat(held["found"], F.array(span)).alias("found")))

    def add_run(held: Column, run: Column) -> Column:
        length = F.aggregate(run, F.lit(0), lambda n, p: n + p["gap"] + F.coalesce(p["match"], F.lit(0)))
        placed = F.struct(held["at"].alias("at"), run.alias("run"))
        return F.struct((held["at"] + length).alias("at"), F.concat(held["runs"], F.array(placed)).alias("runs"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,run:array<{item}>>>").alias("runs"))
    runs = F.aggregate(once(sized, in_runs), start, add_run, lambda held: held["runs"])
    return F.flatten(F.transform(runs, lambda r: F.aggregate(r["run"], F.struct(r["at"].alias("at"), none.alias("found")), add, lambda held: held["found"])))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``; whole runs of the others are passed over by their bounds."""
    bounds = lambda run: F.struct(
        F.array_min(F.transform(run, lambda x: x["start"])).alias("start"), F.array_max(F.transform(run, lambda x: x["end"])).alias("end"), run.alias("run"))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = lambda runs: F.filter(spans, lambda x: ~F.exists(runs, lambda r: F.coalesce(meets(r, x), F.lit(False)) & F.exists(r["run"], lambda y: meets(x, y))))
    return once(F.transform(once(others, in_runs), bounds), free)


def replace_spans(text: Column, spans: Column, by: str) -> Column:
    """``text`` with each of ``spans`` (by start), or run of overlapping ones, replaced.

    A run's part of the text is cut out first, so that positions are sought in short texts.
    """

    def add_run(held: Column, run: Column) -> Column:
        begin, end = held["at"], F.greatest(held["at"], F.array_max(F.transform(run, lambda x: x["end"])))

        def add(inner: Column, span: Column, part: Column) -> Column:
            gap = F.substring(part, inner["at"] - begin + 1, span["start"] - inner["at"])
            put = F.when(span["start"] >= inner["at"], F.concat(inner["out"], gap, F.lit(by))).otherwise(inner["out"])
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), put.alias("out"))

        first = F.struct(begin.alias("at"), F.lit("").alias("out"))
        cut = F.substring(text, begin + 1, end - begin)
        piece = once(cut, lambda part: F.aggregate(run, first, lambda inner, span: add(inner, span, part), lambda inner: inner["out"]))
        return F.struct(end.alias("at"), F.concat(held["out"], F.array(piece)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda held: F.concat(F.array_join(held["out"], ""), F.substring(text, held["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(once(spans, in_runs), start, add_run, rest))
