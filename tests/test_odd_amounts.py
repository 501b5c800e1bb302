"""Amounts, sessions and quarantines worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tillroll import jobs
from tillroll.operators import customers, metrics, quality, sales
from tillroll.operators.compare import same_rows
from tillroll.plans import upsert
from tillroll.streaming import maintained

DAY = dt.datetime(2024, 5, 1, 12)


def _orders(spark, rows):
    schema = "order_id long, customer_id long, total_amount double, order_date timestamp_ntz, order_year int, order_month int"
    return spark.createDataFrame([(k, c, a, d, 2024, 5) for k, (c, a, d) in enumerate(rows)], schema)


def test_infinite_and_oversized_amounts_count(spark):
    orders = _orders(spark, [(1, float("inf"), DAY), (1, 1.0, DAY), (2, 1e40, DAY), (2, 2.5, DAY), (3, 0.125, DAY), (3, None, DAY)])
    totals = {r.customer_id: (r.total_spent, r.ave_order_value) for r in metrics.customer_order_totals(orders).collect()}
    assert totals == {1: (float("inf"), float("inf")), 2: (1e40, 5e39), 3: (0.12, 0.12)}
    assert metrics.monthly_sales(orders).first().total_revenue == float("inf")
    lines = spark.createDataFrame([(7, 1, 1.0, 1e40), (7, 2, 2.0, 5.0)], "product_id long, order_id long, quantity double, total_price double")
    assert metrics.product_sales_totals(lines).first().asDict() == {
        "product_id": 7, "total_quantity_sold": 3.0, "total_revenue": 1e40, "number_of_orders": 2,
    }


def test_reports_count_oversized_amounts(spark, monkeypatch):
    orders = _orders(spark, [(1, 1e20, DAY), (2, 2.5, DAY), (None, 1.0, DAY)])
    buyers = spark.createDataFrame([(2,)], "customer_id long")
    assert tuple(quality.revenue_reconciliation(orders, buyers).first())[2:] == (1e20, 2.5, 1e20, 1.0)
    assert quality.orphan_orders(orders, buyers).first().spend == 1e20
    monkeypatch.setattr(jobs, "orders_clean", lambda spark, folder: orders)
    assert tuple(jobs.round_metric(spark, "").first())[2:] == ("1.0E20", 1e20)
    lines = spark.createDataFrame([(0, 1e20, 1e20), (1, 2.0, 2.5), (2, 1.0, 1e20)], "order_id long, quantity double, total_price double")
    found = {r.order_id: (r.lines_total, r.status) for r in quality.order_total_vs_lines(orders, lines).collect()}
    assert found == {0: (1e20, "match"), 1: (2.5, "match"), 2: (1e20, "mismatch")}
    assert sales.basket_size_by_month(orders, lines).first().units == 1e20
    spent = spark.createDataFrame([(1, "adult", 1e20, 2), (2, "adult", 2.0, 2)], "customer_id long, age_group string, total_spent double, order_count long")
    assert tuple(customers.revenue_by_age_group(spent).first())[3:] == (1e20, 2.5e19)


def test_quarantine_keeps_every_column_and_may_be_empty(spark, scratch_dir):
    flagged = spark.createDataFrame([(1, "shipped", None), (2, "pending", None)], "order_id long, status string, reason string")
    accepted, quarantined = quality.write_quarantine(flagged, f"{scratch_dir}/clean")
    assert sorted(map(tuple, accepted.collect())) == [(1, "shipped", None), (2, "pending", None)]
    assert quarantined.columns == flagged.columns and quarantined.count() == 0


def test_stored_monthly_sales_count_each_batch_once(spark, scratch_dir):
    table, later = f"{scratch_dir}/monthly", dt.datetime(2024, 5, 2)
    first, second = _orders(spark, [(1, 1.005, DAY), (1, float("inf"), DAY)]), _orders(spark, [(2, 2.0, later), (None, 1e40, later)])
    for batch in (first, second, second, first):
        upsert.apply_monthly_sales_batch(spark, table, batch)
    assert same_rows(metrics.monthly_sales(first.unionAll(second)), upsert.read_monthly_sales(spark, table))


def test_window_streams_count_oversized_amounts(spark, scratch_dir):
    rows = [(k, 1, f"2024-05-0{k} 10:00:00", amount, "pending", "card", "x") for k, amount in ((1, "1e40"), (2, "2.5"), (3, "inf"))]
    rows.append((9, 1, "2024-06-09 10:00:00", "1", "pending", "card", "x"))
    schema = "order_id long, customer_id long, order_date string, total_amount string, status string, payment_method string, updated_at string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/in")
    read = lambda: maintained.read_stream(spark, f"{scratch_dir}/in", "orders")
    maintained.maintain_weekly_revenue(read(), f"{scratch_dir}/week", f"{scratch_dir}/c1")
    weeks = {r.window_start.isoformat()[:10]: r.revenue for r in maintained.read_weekly_revenue(spark, f"{scratch_dir}/week").collect()}
    assert (weeks["2024-04-25"], weeks["2024-04-26"], weeks["2024-04-27"], weeks["2024-06-09"]) == (1e40, 1e40, float("inf"), 1.0)
    maintained.append_daily_revenue(read(), f"{scratch_dir}/day", f"{scratch_dir}/c2")
    assert {r.day_start.day: r.revenue for r in spark.read.parquet(f"{scratch_dir}/day").collect()} == {1: 1e40, 2: 2.5, 3: float("inf")}
