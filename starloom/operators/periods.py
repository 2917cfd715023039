"""The two-grain calendar: year rows (month NULL) and month rows in one table.

The calendar covers the data's date range with month steps that start at the
earliest event time itself and add one calendar month each time, keeping the
time of day and clamping the day to the month's length, so the day never grows
back (Jan 31, Feb 28, Mar 28). With ``end`` the latest time plus one month, a
year row exists for every step up to ``end`` and a month row for every step
before it: the month after the latest event appears only when its step lies
strictly before ``end``, and a step equal to ``end`` in January adds a year
without months.

The calendar has at most 13 rows per year, so it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import shift_months
from starloom.operators.keys import new_rows, number_small

PERIOD_SCHEMA = "year int, month int"
CALENDAR_SCHEMA = "time_id bigint, year int, month int"


def date_bounds(df: DataFrame, ts: str) -> DataFrame:
    """One row: earliest and latest non-NULL ``ts`` (both NULL for no dates)."""
    return df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))


def month_steps(bounds: DataFrame) -> DataFrame:
    """The month steps from ``lo`` and the padded ``end``, one row per step.

    Steps are rebuilt from month starts: step k lies in month ``trunc(lo) + k``
    on day ``least(day(lo), shortest month length among months 0..k)`` at the
    time of day of ``lo`` -- the same as adding one month k times.
    """
    b = bounds.filter(F.col("lo").isNotNull()).select(
        "lo", shift_months("hi", 1).alias("end"),
        F.trunc("lo", "month").alias("m0"),
    ).withColumn(
        "n", F.months_between(F.trunc("end", "month"), F.col("m0")).cast("int")
    ).withColumn(
        "lens", F.transform(F.sequence(F.lit(0), F.col("n")),
                            lambda k: F.dayofmonth(F.last_day(F.add_months(F.col("m0"), k))))
    ).withColumn(
        "tod", F.timestamp_diff("MICROSECOND", F.to_date("lo").cast("timestamp_ntz"), F.col("lo"))
    )
    steps = b.select(
        "lo", "end", "m0", "lens", "tod",
        F.posexplode(F.col("lens")).alias("k", "_len"),
    )
    day = F.least(F.dayofmonth("lo"), F.array_min(F.slice("lens", 1, F.col("k") + 1)))
    start = F.add_months(F.col("m0"), F.col("k"))
    step = F.timestamp_add(
        "MICROSECOND", F.col("tod"),
        F.make_date(F.year(start), F.month(start), day).cast("timestamp_ntz"),
    )
    return steps.select(F.col("k"), step.alias("step"), F.col("end"))


def calendar_periods(bounds: DataFrame) -> DataFrame:
    """Every period the calendar needs: (year, NULL) rows and (year, month) rows."""
    steps = month_steps(bounds)
    years = steps.filter(F.col("step") <= F.col("end")).select(
        F.year("step").alias("year"), F.lit(None).cast("int").alias("month"))
    months = steps.filter(F.col("step") < F.col("end")).select(
        F.year("step").alias("year"), F.month("step").alias("month"))
    return years.unionByName(months).distinct()


def year_series(bounds: DataFrame) -> DataFrame:
    """One row per year of the padded range, ``end`` included."""
    return calendar_periods(bounds).filter(F.col("month").isNull())


def month_series(bounds: DataFrame) -> DataFrame:
    """One row per (year, month) of the padded range, ``end`` excluded."""
    return calendar_periods(bounds).filter(F.col("month").isNotNull())


def new_periods(periods: DataFrame, calendar: DataFrame, start: int | Column) -> DataFrame:
    """Periods not stored yet, numbered after ``start``: new years first, then new months.

    A stored year row (NULL month) matches only a NULL month.
    """
    missing = new_rows(periods, calendar, ["year", "month"], null_safe=True)
    return number_small(
        missing, [F.col("month").isNotNull(), F.col("year"), F.col("month")], "time_id", start
    ).select("time_id", "year", "month")


def filter_periods(calendar: DataFrame, grain: str = "month", year: int | None = None,
                   month: int | None = None) -> DataFrame:
    """Calendar rows of a grain ('year', 'month' or 'both'), optionally of one year and month."""
    if grain not in ("year", "month", "both"):
        raise ValueError(f"grain must be 'year', 'month' or 'both', not {grain!r}")
    cond = F.lit(True)
    if grain == "year":
        cond = F.col("month").isNull()
    elif grain == "month":
        cond = F.col("month").isNotNull()
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    if month is not None:
        cond = cond & (F.col("month") == F.lit(month))
    return calendar.filter(cond)


def attach_periods(events: DataFrame, calendar: DataFrame, ts: str) -> DataFrame:
    """Each dated event joined to its year row and (when stored) its month row.

    The event side is never shuffled: each event becomes two rows (its year
    with NULL month, and its year and month) and meets the broadcast calendar
    on a null-safe equi-join. Events with a NULL time match nothing.
    """
    grains = F.array(
        F.struct(F.year(ts).alias("year"), F.lit(None).cast("int").alias("month")),
        F.struct(F.year(ts).alias("year"), F.month(ts).alias("month")),
    )
    exploded = events.filter(F.col(ts).isNotNull()).withColumn("_g", F.explode(grains)).select(
        "*", F.col("_g.year").alias("_y"), F.col("_g.month").alias("_m")).drop("_g")
    cal = F.broadcast(calendar.select(
        F.col("time_id"), F.col("year").alias("_cy"), F.col("month").alias("_cm")))
    joined = exploded.join(cal, (F.col("_y") == F.col("_cy")) & F.col("_m").eqNullSafe(F.col("_cm")))
    return joined.drop("_y", "_m").withColumnRenamed("_cy", "year").withColumnRenamed("_cm", "month")


def fill_empty_periods(fact: DataFrame, calendar: DataFrame, zero: dict[str, object]) -> DataFrame:
    """Add one row per calendar period that has no fact row: NULL keys, zero measures.

    Only the distinct ``time_id`` values of the fact meet the calendar, so this
    adds one small aggregate and no large shuffle.
    """
    used = fact.select("time_id").distinct()
    empty = calendar.join(used, "time_id", "left_anti")
    for column, value in zero.items():
        empty = empty.withColumn(column, F.lit(value).cast(fact.schema[column].dataType))
    return fact.unionByName(empty, allowMissingColumns=True)
