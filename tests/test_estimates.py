"""Estimates and learned answers against exact answers computed independently with DuckDB."""

import datetime
import decimal
import os

import duckdb
import numpy as np
import pytest

from starloom.plans import estimates, predict
from starloom.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

CURRENT = """
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE VIEW cr AS {CURRENT}")
    return con


def test_active_renters_within_five_percent(spark, folder, duck):
    exact = dict(((y, m), n) for y, m, n in duck.execute(
        "SELECT year(rental_date), month(rental_date), count(DISTINCT customer_id) FROM cr "
        "WHERE rental_date IS NOT NULL GROUP BY 1, 2").fetchall())
    got = {(r.year, r.month): r.active_renters_est for r in
           estimates.approx_monthly_active_renters(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, folder, duck):
    amounts = {}
    for cat, amount in duck.execute("""
        SELECT c.category_id, p.amount
        FROM (SELECT DISTINCT ON (payment_id) * FROM payment) p
        JOIN cr r ON p.rental_id = r.rental_id
        JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN (SELECT DISTINCT film_id, category_id FROM film_category
              WHERE category_id IN (SELECT category_id FROM category)) c ON i.film_id = c.film_id
        WHERE p.amount IS NOT NULL""").fetchall():
        amounts.setdefault(cat, []).append(amount)
    got = estimates.approx_amount_quantiles_by_category(spark, folder).collect()
    assert {r.category_id for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.category_id])
        n = len(values)
        assert r.payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lowest = sum(1 for x in values if x < v) + 1
            highest = sum(1 for x in values if x <= v)
            assert highest >= lowest, f"{v} is not an amount of category {r.category_id}"
            assert lowest - 0.01 * n <= q * n + 1e-9 and highest + 0.01 * n >= q * n - 1e-9


def test_heavy_hitter_films(spark, folder, duck):
    exact = dict(duck.execute(
        "SELECT i.film_id, count(*) FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id "
        "WHERE i.film_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.film_id: r.rentals_est for r in estimates.approx_top_films(spark, folder).collect()}
    assert {f for f, c in exact.items() if c >= 0.001 * n} <= set(got)
    for film, est in got.items():
        assert exact[film] >= 0.0009 * n
        assert abs(est - exact[film]) <= 0.0001 * n


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = np.asarray(scores)[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    labels = np.asarray(labels, dtype=bool)
    pos, neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_late_return_model_scores_recent_rentals_well(spark, folder, duck):
    labels = dict(duck.execute("""
        SELECT r.rental_id, r.return_date > r.rental_date + to_days(f.rental_duration)
        FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
        WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL
          AND r.rental_date >= TIMESTAMP '2008-01-01 00:00:00'""").fetchall())
    got = {r.rental_id: r.p_late for r in predict.late_return_model(spark, folder).collect()}
    assert set(got) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in got.values())
    ids = sorted(got)
    assert _auc([got[i] for i in ids], [labels[i] for i in ids]) >= 0.62


def test_forecast_continues_a_straight_line(spark, tmp_path):
    # made-up chain: one store whose monthly revenue grows by 10.00 each month for two years
    src = tmp_path / "src"
    rentals, payments = [], []
    for t in range(24):
        day = datetime.datetime(2005 + t // 12, t % 12 + 1, 10, 12, 0)
        rentals.append((t + 1, day, 1, 1, None, 1, day))
        payments.append((t + 1, 1, 1, t + 1, decimal.Decimal(100 + 10 * t), day, day))
    for name, data in (("rental", rentals), ("payment", payments), ("inventory", [(1, 1, 7, rentals[0][1])])):
        spark.createDataFrame(data, SOURCE_SCHEMAS[name]).write.parquet(str(src / f"{name}.parquet"))
    got = sorted((r.store_id, r.year, r.month, float(r.revenue_forecast))
                 for r in predict.monthly_revenue_forecast(spark, str(src)).collect())
    assert got == [(7, 2007, 1, 340.0), (7, 2007, 2, 350.0), (7, 2007, 3, 360.0)]


def test_forecast_covers_every_store_for_three_months(spark, folder, duck):
    last = duck.execute("SELECT max(rental_date) FROM cr").fetchone()[0]
    stores = {s for (s,) in duck.execute(
        "SELECT DISTINCT i.store_id FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id "
        "WHERE r.rental_date IS NOT NULL AND i.store_id IS NOT NULL").fetchall()}
    got = predict.monthly_revenue_forecast(spark, folder).collect()
    months = [((last.year * 12 + last.month - 1 + k) // 12, (last.year * 12 + last.month - 1 + k) % 12 + 1)
              for k in (1, 2, 3)]
    assert sorted((r.store_id, r.year, r.month) for r in got) == sorted((s, y, m) for s in stores for y, m in months)
    assert all(r.revenue_forecast >= 0 for r in got)
