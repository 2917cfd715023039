"""Reports over the warehouse and the current state of the rental feed.

The category reports read the fact that the warehouse holds, and load it only into
one without a fact. The others read
the sources directly, always through the same reductions: the current version
of each rental and each payment once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import with_period
from starloom.operators.aggregates import payment_totals
from starloom.operators.versions import current_rentals_where, distinct_bridge, distinct_payments
from starloom.plans.context import Run
from starloom.plans.layouts import current_rentals_of, rentals_dated
from starloom.plans.loads import stored_fact

MONEY = "decimal(20,2)"


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


def category_report(fact: DataFrame, dim_time: DataFrame, dim_category: DataFrame, grain: str) -> DataFrame:
    """Quantity and amount per period and category name, on the fact rows of one grain.

    The grain's calendar keys (at most 12 a year) become a filter that the scan
    uses to skip files, and the calendar is broadcast; the category names
    are left to Spark's size check, which broadcasts them while they stay
    under ``autoBroadcastJoinThreshold``. A NULL category stays NULL.
    """
    cal = dim_time.filter(F.col("month").isNotNull() if grain == "month" else F.col("month").isNull())
    periods = ["year", "month"] if grain == "month" else ["year"]
    names = dim_category.select("category_id", F.col("name").alias("category_name"))
    held = [int(r["time_id"]) for r in cal.select("time_id").collect()]
    rows = fact.filter(F.col("time_id").isin(held)).join(F.broadcast(cal.select(F.col("time_id").cast("int").alias("time_id"), *periods)), "time_id")
    rows = rows.join(names, "category_id", "left")
    return rows.groupBy(*periods, "category_name").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.sum("amount").cast(MONEY).alias("amount"))


def monthly_category_report(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quantity and amount per month and category name, months without rentals included."""
    run = Run.start(spark, source_dir, "monthly_category_report", warehouse)
    fact = stored_fact(run)
    return category_report(fact, run.wh.read(_dim("dim_time")), run.wh.read(_dim("dim_category")), "month")


def yearly_category_report(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quantity and amount per year and category name, from the fact's year rows."""
    run = Run.start(spark, source_dir, "yearly_category_report", warehouse)
    fact = stored_fact(run)
    return category_report(fact, run.wh.read(_dim("dim_time")), run.wh.read(_dim("dim_category")), "year")


def _dim(name: str):
    from starloom.plans import model
    return {s.name: s for s in model.ALL_TARGETS}[name]


# ---------------------------------------------------------------- reports from the current feed

def _dated(df: DataFrame) -> DataFrame:
    return with_period(df.filter(F.col("rental_date").isNotNull()), "rental_date")


def _paid_per_rental(run: Run) -> DataFrame:
    return payment_totals(distinct_payments(run.src.payment))


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated current rentals and the money paid for them, per store of the item and month."""
    run = Run.start(spark, source_dir, "store_monthly_revenue")
    r = _dated(run.current_rentals()).select("rental_id", "inventory_id", "year", "month")
    # payments first: both sides are already partitioned on rental_id by their reductions
    r = r.join(_paid_per_rental(run).select("rental_id", "total"), "rental_id", "left")
    r = r.join(run.src.read("inventory", ["inventory_id", "store_id"]), "inventory_id", "left")
    return r.groupBy("store_id", "year", "month").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.coalesce(F.sum("total"), _zero_money()).cast(MONEY).alias("revenue"))


def staff_monthly_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated current rentals and distinct customers per employee and month."""
    run = Run.start(spark, source_dir, "staff_monthly_rentals")
    return _dated(run.current_rentals()).groupBy("staff_id", "year", "month").agg(
        F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers"))


def _rental_films(run: Run, require_film: bool = True) -> DataFrame:
    """Current rentals with the film of their item (only films present in film when required)."""
    r = run.current_rentals().join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id", "left")
    if require_film:
        r = r.join(run.src.read("film", ["film_id"]), "film_id", "left_semi")
    return r


def top_films_per_month(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most rented films of each month (ties to the smaller film_id), with their titles.

    The rank filter becomes a per-partition top-k before the shuffle
    (window group limit), so no month's films meet one task whole.
    """
    run = Run.start(spark, source_dir, "top_films_per_month")
    counts = _dated(_rental_films(run)).groupBy("year", "month", "film_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    w = Window.partitionBy("year", "month").orderBy(F.col("rentals").desc(), F.col("film_id").asc())
    ranked = counts.withColumn("rank_no", F.row_number().over(w)).filter(F.col("rank_no") <= top)
    titles = run.src.read("film", ["film_id", "title"])
    return ranked.join(titles, "film_id", "left").select("year", "month", "rank_no", "film_id", "title", "rentals")


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: current rentals, first and last rental time, and the total paid for them."""
    run = Run.start(spark, source_dir, "customer_lifetime_value")
    r = run.current_rentals().filter(F.col("customer_id").isNotNull()).select(
        "rental_id", "customer_id", "rental_date")
    r = r.join(_paid_per_rental(run).select("rental_id", "total"), "rental_id", "left")
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        F.coalesce(F.sum("total"), _zero_money()).cast(MONEY).alias("paid"))


def monthly_active_renters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct renting customers and current rentals per month."""
    run = Run.start(spark, source_dir, "monthly_active_renters")
    return _dated(run.current_rentals()).groupBy("year", "month").agg(
        F.countDistinct("customer_id").alias("active_renters"), F.count(F.lit(1)).alias("rentals"))


def _late_by(r: DataFrame) -> F.Column:
    """Microseconds a return lies beyond rental_date plus the allowed days (positive when late)."""
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return F.timestamp_diff("MICROSECOND", due, F.col("return_date"))


def late_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals returned after the film's allowed duration, with days late rounded up."""
    run = Run.start(spark, source_dir, "late_returns")
    r = run.current_rentals().filter(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull())
    r = r.join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id")
    r = r.join(run.src.read("film", ["film_id", "rental_duration"]), "film_id")
    late = r.withColumn("_late", _late_by(r)).filter(F.col("_late") > 0)
    return late.select("rental_id", "customer_id", "film_id",
                       F.ceil(F.col("_late") / F.lit(86_400_000_000)).cast("int").alias("days_late"))


def inventory_monthly_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each store's copies rented at least once in a month."""
    run = Run.start(spark, source_dir, "inventory_monthly_utilization")
    inv = run.src.read("inventory", ["inventory_id", "store_id"]).filter(F.col("store_id").isNotNull())
    owned = inv.groupBy("store_id").agg(F.count(F.lit(1)).alias("items_owned"))
    rented = _dated(run.current_rentals()).join(inv, "inventory_id").groupBy("store_id", "year", "month").agg(
        F.countDistinct("inventory_id").alias("items_rented"))
    return rented.join(owned, "store_id").select(
        "store_id", "year", "month", "items_rented", "items_owned",
        (F.col("items_rented") / F.col("items_owned")).cast("double").alias("utilization"))


def store_inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated current rentals per store and month, per copy the store owns: how hard its stock works.

    Beside inventory_monthly_utilization (the share of copies rented at least
    once), this counts every rental, so a few very popular copies show here.
    """
    run = Run.start(spark, source_dir, "store_inventory_turnover")
    inv = run.src.read("inventory", ["inventory_id", "store_id"]).filter(F.col("store_id").isNotNull())
    owned = inv.groupBy("store_id").agg(F.count(F.lit(1)).alias("items_owned"))
    rented = _dated(run.current_rentals()).join(inv, "inventory_id").groupBy("store_id", "year", "month").agg(
        F.count(F.lit(1)).alias("rentals"))
    return rented.join(owned, "store_id").select(
        "store_id", "year", "month", "rentals", "items_owned",
        (F.col("rentals") / F.col("items_owned")).cast("double").alias("turnover"))


def film_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film and calendar month (1-12): rentals, and how much more the film rents then than the chain does.

    seasonal_index = (the film's share of its rentals falling in that month) /
    (the chain's share of all rentals falling in that month), so months the
    data covers more often, or busy months, do not make every film look
    seasonal; 1 means the film follows the chain. Only dated current rentals
    of films present in film count.
    """
    run = Run.start(spark, source_dir, "film_seasonality")
    r = _rental_films(run).filter(F.col("rental_date").isNotNull()).select(
        "film_id", F.month("rental_date").alias("month"))
    per = r.groupBy("film_id", "month").agg(F.count(F.lit(1)).alias("rentals"))
    film_totals = per.groupBy("film_id").agg(F.sum("rentals").alias("film_rentals"))
    # at most twelve rows, so always safe to broadcast: the chain's rentals per calendar month
    chain = per.groupBy("month").agg(F.sum("rentals").alias("chain_month"))
    chain_all = per.agg(F.sum("rentals")).scalar()
    return per.join(film_totals, "film_id").join(F.broadcast(chain), "month").select(
        "film_id", "month", "rentals",
        ((F.col("rentals") / F.col("film_rentals")) / (F.col("chain_month") / chain_all)).cast(
            "double").alias("seasonal_index"))


def _known_categories(run: Run) -> DataFrame:
    """Film to category pairs (repeats once) naming a category present in category."""
    return distinct_bridge(run.src.film_category).join(
        run.src.read("category", ["category_id"]), "category_id", "left_semi")


def film_rank_in_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films ranked by all-time current rentals within each known category (ties share a rank)."""
    run = Run.start(spark, source_dir, "film_rank_in_category")
    per_film = _rental_films(run, require_film=False).filter(F.col("film_id").isNotNull()).groupBy(
        "film_id").agg(F.count(F.lit(1)).alias("rentals"))
    rows = per_film.join(_known_categories(run), "film_id")
    # A film's rank is 1 + the films of its category with more rentals, so the window runs over the distinct
    # rental counts of a category with their film counts, never over the films: k distinct counts need at
    # least 1 + 2 + ... + k rentals, so a category has at most sqrt(2 * rentals) of them.
    levels = rows.groupBy("category_id", "rentals").agg(F.count(F.lit(1)).alias("_films"))
    above = Window.partitionBy("category_id").orderBy(F.col("rentals").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = levels.select("category_id", "rentals",
                          (F.coalesce(F.sum("_films").over(above), F.lit(0)) + 1).cast("int").alias("rank_no"))
    return rows.join(ranks, ["category_id", "rentals"]).select("category_id", "film_id", "rentals", "rank_no")


def rental_duration_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average hours films of each known category stay out, over returns not before the rental."""
    run = Run.start(spark, source_dir, "rental_duration_by_category")
    r = run.current_rentals().filter(
        F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
        & (F.col("return_date") >= F.col("rental_date")))
    r = r.join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id")
    r = r.join(_known_categories(run), "film_id")
    hours = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date")) / F.lit(3_600_000_000)
    return r.groupBy("category_id").agg(F.count(F.lit(1)).alias("returns"),
                                        F.avg(hours).cast("double").alias("avg_hours"))


def monthly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first rental, and how many of them rent in each later month.

    One aggregate per customer gathers the cohort and the set of months rented
    in; the set is bounded by the months the data spans, whatever the number of
    rentals, so even the busiest customer is one small row. Exploding the sets
    and counting per (cohort, offset) needs no join back to the rentals.
    """
    run = Run.start(spark, source_dir, "monthly_retention_cohorts")
    r = run.current_rentals().filter(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull())
    per_customer = r.groupBy("customer_id").agg(
        F.min(F.trunc("rental_date", "month")).alias("cohort"),
        F.collect_set(F.trunc("rental_date", "month")).alias("months"))
    offsets = per_customer.select("cohort", F.explode("months").alias("m")).select(
        "cohort", F.months_between("m", "cohort").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    # month 0 holds every customer of the cohort, so its count is the cohort's size
    sized = counts.filter(F.col("month_offset") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return counts.join(sized, "cohort").select(
        F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"), "month_offset",
        "customers", "cohort_size")


def refunds_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and total (as a positive sum) of refunds per month of payment date."""
    run = Run.start(spark, source_dir, "refunds_by_month")
    p = distinct_payments(run.src.payment).filter(F.col("amount") < 0)
    return p.groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"), F.sum(F.abs("amount")).cast(MONEY).alias("refunded"))


def payments_by_staff_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments taken and money received per employee and month of payment date."""
    run = Run.start(spark, source_dir, "payments_by_staff_month")
    p = distinct_payments(run.src.payment)
    return p.groupBy("staff_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), _zero_money()).cast(MONEY).alias("amount"))


def unreturned_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals not returned yet, with whole days out as of the latest rental date."""
    run = Run.start(spark, source_dir, "unreturned_rentals")
    as_of = run.src.read("rental", ["rental_date"]).agg(F.max("rental_date")).scalar()
    r = current_rentals_where(run.src.rental, F.col("return_date").isNull() & F.col("rental_date").isNotNull())
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("rental_date"), as_of) / F.lit(86_400_000_000))
    return r.select("rental_id", "customer_id", "inventory_id", "rental_date", days.cast("int").alias("days_out"))


def renter_address_keys(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each customer with the surrogate key of its address text in the address dimension."""
    from starloom.functions.columns import cut
    from starloom.plans.warehouse import load_address

    run = Run.start(spark, source_dir, "renter_address_keys", warehouse)
    address = run.src.read("address", ["address_id", "address"])
    dim = load_address(run.wh, address.select("address")).table
    renters = run.src.read("renter", ["customer_id", "address_id"]).dropDuplicates(["customer_id"])
    texts = renters.join(address.select("address_id", cut("address", 50).alias("text")), "address_id", "left")
    keys = dim.select(F.col("address").alias("text"), F.col("address_id").alias("address_key"))
    return texts.join(keys, "text", "left").select("customer_id", F.col("address_key").cast("int"))


def customer_rental_history(spark: SparkSession, source_dir: str, customer: int = 1,
                            warehouse: str | None = None) -> DataFrame:
    """One customer's current rentals with the film of the item and what was paid.

    The rentals come from the warehouse's layout by customer, of which one bucket
    is read, and only their payments are summed.
    """
    run = Run.start(spark, source_dir, "customer_rental_history", warehouse)
    cur = current_rentals_of(run, customer)
    ids = cur.select("rental_id")
    cur = cur.join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id", "left")
    # only those rentals' payments are deduplicated and summed (copies of a payment share its rental_id)
    paid = payment_totals(distinct_payments(run.src.payment.join(ids, "rental_id", "left_semi")))
    cur = cur.join(paid, "rental_id", "left")
    return cur.select("rental_id", "rental_date", "return_date", "inventory_id", "film_id",
                      F.coalesce("total", _zero_money()).cast(MONEY).alias("paid"),
                      F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))


WINDOW_FROM = "2007-12-01 00:00:00"
WINDOW_UNTIL = "2008-01-01 00:00:00"


def rentals_in_date_window(spark: SparkSession, source_dir: str, start: str = WINDOW_FROM,
                           until: str = WINDOW_UNTIL, warehouse: str | None = None) -> DataFrame:
    """Rental rows (as stored) dated in the half-open window [start, until), from the warehouse's layout by date."""
    run = Run.start(spark, source_dir, "rentals_in_date_window", warehouse)
    return rentals_dated(run, F.lit(start).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz"))


def category_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and known category: dated current rentals of the category's films and their share of the month.

    A film listed in several categories counts in each, so a month's shares can
    sum to more than 1; rentals without a known category count only in the
    month's total.
    """
    run = Run.start(spark, source_dir, "category_monthly_share")
    dated = _dated(run.current_rentals()).select("rental_id", "inventory_id", "year", "month")
    totals = dated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("month_rentals"))
    films = dated.join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id")
    per_cat = films.join(_known_categories(run), "film_id").groupBy("year", "month", "category_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    names = run.src.read("category", ["category_id", "name"]).groupBy("category_id").agg(
        F.min("name").alias("category_name"))
    return per_cat.join(totals, ["year", "month"]).join(names, "category_id", "left").select(
        "year", "month", "category_id", "category_name", "rentals", "month_rentals",
        (F.col("rentals") / F.col("month_rentals")).cast("double").alias("share"))


CHURN_MONTHS = 6


def churn_by_cohort(spark: SparkSession, source_dir: str, quiet_months: int = CHURN_MONTHS) -> DataFrame:
    """Per cohort (month of first rental): customers, and those with no rental in the data's last months.

    The last ``quiet_months`` calendar months end with the month of the latest
    dated current rental. Only current rentals with a customer and a date count.
    """
    run = Run.start(spark, source_dir, "churn_by_cohort")
    r = run.current_rentals().filter(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull())
    per_customer = r.groupBy("customer_id").agg(F.trunc(F.min("rental_date"), "month").alias("cohort"),
                                                F.trunc(F.max("rental_date"), "month").alias("last_month"))
    edge = F.add_months(r.agg(F.trunc(F.max("rental_date"), "month")).scalar(), 1 - quiet_months)
    marked = per_customer.withColumn("churned", F.col("last_month") < edge)
    return marked.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("churned").cast("long")).alias("churned")).select(
        F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"), "customers", "churned",
        (F.col("churned") / F.col("customers")).cast("double").alias("churn_rate"))
