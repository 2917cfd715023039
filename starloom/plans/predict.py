"""Learned answers: the chance a rental comes back late, and each store's revenue ahead.

Both train on Spark: features are joins and aggregates over the whole
tables, the late-return model is MLlib's logistic regression (distributed
L-BFGS), and the forecast fits each store's trend and seasonality with
grouped aggregates in closed form.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.context import Run

SCORE_FROM = "2008-01-01 00:00:00"


def _late_label() -> F.Column:
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return (F.col("return_date") > due).cast("double")


def late_return_features(run: Run) -> DataFrame:
    """Returned current rentals of known films with the label and features not using the return."""
    r = run.current_rentals().filter(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull())
    r = r.join(run.src.read("inventory", ["inventory_id", "film_id", "store_id"]), "inventory_id")
    film = run.src.read("film", ["film_id", "rental_duration", "rental_rate", "length", "replacement_cost"])
    r = r.join(film, "film_id").withColumn("label", _late_label())
    return r.select(
        "rental_id", "customer_id", "film_id", "rental_date", "label",
        F.col("rental_duration").cast("double").alias("duration"),
        F.coalesce(F.col("rental_rate").cast("double"), F.lit(0.0)).alias("rate"),
        F.coalesce(F.col("length").cast("double"), F.lit(0.0)).alias("length"),
        F.coalesce(F.col("replacement_cost").cast("double"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.col("store_id"), F.lit(0)).cast("double").alias("store"),
        F.dayofweek("rental_date").cast("double").alias("weekday"),
        F.hour("rental_date").cast("double").alias("hour"),
    )


def _history(train: DataFrame, key: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed late rate per ``key`` over the training rows (a grouped aggregate)."""
    return train.groupBy(key).agg(
        ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(f"{key}_rate"))


def late_return_model(spark: SparkSession, source_dir: str, score_from: str = SCORE_FROM) -> DataFrame:
    """p_late for every returned rental of a known film dated on or after ``score_from``.

    Trained only on rentals dated before ``score_from``; customer and film late
    rates come from the training rows alone.
    """
    run = Run.start(spark, source_dir, "late_return_model")
    rows = late_return_features(run)
    cut_at = F.lit(score_from).cast("timestamp_ntz")
    train, score = rows.filter(F.col("rental_date") < cut_at), rows.filter(F.col("rental_date") >= cut_at)
    prior = train.agg(F.avg("label")).first()[0] or 0.5
    def enrich(df):
        out = df
        for key in ("customer_id", "film_id"):
            out = out.join(_history(train, key, prior), key, "left").fillna(prior, [f"{key}_rate"])
        return out
    encoder = OneHotEncoder(inputCols=["duration", "store", "weekday"], outputCols=["d_vec", "s_vec", "w_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["d_vec", "s_vec", "w_vec", "duration", "rate", "length", "cost", "hour", "customer_id_rate",
                   "film_id_rate"], outputCol="features")
    tr = enrich(train)
    enc = encoder.fit(tr)
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(assembler.transform(enc.transform(tr)))
    scored = model.transform(assembler.transform(enc.transform(enrich(score))))
    return scored.select("rental_id", vector_to_array("probability")[1].alias("p_late"))


FORECAST_MONTHS = 3


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Each store's revenue for the ``horizon`` months after the data ends.

    Monthly revenue is what current rentals of a month were paid (store from
    the rental's item). Per store a least-squares trend over month index comes
    from five grouped sums, and a seasonal factor per calendar month from the
    mean ratio of revenue to trend; the forecast is trend times factor (1 for
    a calendar month never seen). Months a store had no rentals (the chain was
    closed) are left out of the fit.
    """
    from starloom.operators.aggregates import payment_totals
    from starloom.operators.versions import distinct_payments

    run = Run.start(spark, source_dir, "revenue_forecast")
    paid = payment_totals(distinct_payments(run.src.payment)).select("rental_id", "total")
    r = run.current_rentals().filter(F.col("rental_date").isNotNull()).select("rental_id", "inventory_id",
                                                                              "rental_date")
    r = r.join(run.src.read("inventory", ["inventory_id", "store_id"]), "inventory_id").filter(
        F.col("store_id").isNotNull())
    r = r.join(paid, "rental_id", "left")
    monthly = r.groupBy("store_id", F.trunc("rental_date", "month").alias("m")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("y"))
    origin = monthly.agg(F.min("m")).scalar()
    last = monthly.agg(F.max("m")).scalar()
    series = monthly.withColumn("t", F.months_between("m", origin).cast("double"))
    fit = series.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    trend = F.col("a") + F.col("b") * F.col("t")
    season = series.join(fit.select("store_id", "a", "b"), "store_id").withColumn("moy", F.month("m")).filter(
        trend > 0).groupBy("store_id", "moy").agg(F.avg(F.col("y") / trend).alias("factor"))
    ahead = fit.select("store_id", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    ahead = ahead.withColumn("m", F.add_months(last, F.col("k"))).withColumn(
        "t", F.months_between("m", origin).cast("double")).withColumn("moy", F.month("m"))
    ahead = ahead.join(season, ["store_id", "moy"], "left")
    value = F.greatest(F.lit(0.0), trend * F.coalesce(F.col("factor"), F.lit(1.0)))
    return ahead.select("store_id", F.year("m").alias("year"), F.month("m").alias("month"),
                        F.round(value, 2).cast("decimal(20,2)").alias("revenue_forecast"))
