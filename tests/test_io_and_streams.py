"""CSV round trips, landing, raw-zone listing, streaming restarts and merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import dedup, metrics
from tillroll.operators.cleaning import clean_orders
from tillroll.operators.compare import matching_rows, same_rows
from tillroll.plans import upsert
from tillroll.sources import RAW_SCHEMAS, read_export, versions, with_arrival_order
from tillroll.sources.csv_io import csv_writer, read_csv
from tillroll.streaming import keyed_table, maintained


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    rows = [
        (1, 'say "hi", then\nleave', "  padded  ", "", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), 12345678.9),
        (2, None, "ünïcødé 漢字", None, None, -0.0001),
        (3, ",", "\t", " ", dt.datetime(1999, 12, 31), 1e-12),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, t timestamp_ntz, x double")
    path = os.path.join(scratch_dir, "t")
    csv_writer(df).save(path)
    back = read_csv(spark, path, df.schema)
    assert same_rows(df, back)


def _drop(scratch_dir, files):
    drop = os.path.join(scratch_dir, "drop")
    os.makedirs(os.path.join(drop, "older"))
    for name, text in files.items():
        with open(os.path.join(drop, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    with open(os.path.join(drop, "older", "skip.csv"), "w") as fh:
        fh.write("a\n1\n")
    return drop


def _split_orders(spark, folder):
    orders = with_arrival_order(read_export(spark, folder, "orders"))
    n = orders.count()
    return (orders.where(F.col("_row") < n // 2).drop("_file", "_row"),
            orders.where(F.col("_row") >= n // 2).drop("_file", "_row"))


def test_stream_restart_counts_each_row_once(spark, odd_dir, scratch_dir):
    first, second = _split_orders(spark, odd_dir)
    inbox, table, ckpt = (os.path.join(scratch_dir, p) for p in ("inbox", "table", "ckpt"))
    first.write.parquet(os.path.join(inbox, "one"))
    maintained.maintain_monthly_sales(maintained.read_stream(spark, inbox + "/one", "orders"), table, ckpt)
    # Rerunning without new input must not count anything twice.
    maintained.maintain_monthly_sales(maintained.read_stream(spark, inbox + "/one", "orders"), table, ckpt)
    second.write.mode("append").parquet(os.path.join(inbox, "one"))
    maintained.maintain_monthly_sales(maintained.read_stream(spark, inbox + "/one", "orders"), table, ckpt)
    got = maintained.read_monthly_sales(spark, table)
    assert same_rows(jobs.monthly_sales(spark, odd_dir), got)


def test_upsert_is_idempotent_and_keeps_newest(spark, odd_dir, scratch_dir):
    early, late = (clean_orders(x) for x in _split_orders(spark, odd_dir))
    table = os.path.join(scratch_dir, "current")
    upsert.merge_latest_orders(spark, table, late)
    upsert.merge_latest_orders(spark, table, early)  # older versions arriving after newer ones
    upsert.merge_latest_orders(spark, table, early)
    expected = jobs.orders_latest(spark, odd_dir).drop("version_count")
    assert same_rows(expected, upsert.read_latest_orders(spark, table))


def test_a_stopped_upsert_leaves_the_stored_orders(spark, odd_dir, scratch_dir, monkeypatch):
    early, late = (clean_orders(x) for x in _split_orders(spark, odd_dir))
    table = os.path.join(scratch_dir, "current")
    upsert.merge_latest_orders(spark, table, early, buckets=3)
    before = upsert.read_latest_orders(spark, table).checkpoint()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(upsert.versions, "replace_parts", stop)
        with pytest.raises(InterruptedError):
            upsert.merge_latest_orders(spark, table, late)
    assert same_rows(before, upsert.read_latest_orders(spark, table))
    upsert.merge_latest_orders(spark, table, late)
    assert same_rows(jobs.orders_latest(spark, odd_dir).drop("version_count"), upsert.read_latest_orders(spark, table))


def test_stream_table_folds_its_history(spark, scratch_dir):
    table = os.path.join(scratch_dir, "sums")
    for batch in [*range(11), 10, 3]:  # the last two are replayed
        rows = [(key, batch * 10 + key) for key in range(batch % 4 + 1)]
        keyed_table.write_changes(spark.createDataFrame(rows, "key long, total long"), batch, table, ["key"], fanout=3)
        assert len(versions.parts(spark, table)) <= 6
    newest = {key: max(b for b in range(11) if b % 4 >= key) * 10 + key for key in range(4)}
    assert dict(keyed_table.read_latest(spark, table, ["key"]).collect()) == newest


def test_incremental_monthly_sales_rewrites_only_touched_months(spark, odd_dir, scratch_dir):
    early, late = (clean_orders(x) for x in _split_orders(spark, odd_dir))
    table = os.path.join(scratch_dir, "monthly")
    upsert.apply_monthly_sales_batch(spark, table, early)
    before = {d: os.path.getmtime(os.path.join(table, d)) for d in os.listdir(table) if d.startswith("order_year=")}
    one_month = late.where((F.col("order_year") == 2024) & (F.col("order_month") == 12))
    upsert.apply_monthly_sales_batch(spark, table, one_month)
    months = matching_rows(
        metrics.monthly_sales(early.unionByName(one_month)), upsert.read_monthly_sales(spark, table)
    ).first()
    assert months["rows_matching"] == months["rows_in_source"] == months["rows_in_copy"]
    untouched = os.path.join(table, "order_year=2021")
    assert os.path.isdir(untouched)
    assert before["order_year=2021"] == os.path.getmtime(untouched)


def test_daily_revenue_emits_each_day_once(spark, scratch_dir):
    # Made-up order rows in three drops: Jan 1-10; a late Jan 1 row with a
    # Jan 20 row; then a Jan 2 row arriving after Jan 2 was emitted.
    schema = "order_id long, customer_id long, order_date string, total_amount string, status string, payment_method string, updated_at string"
    drops = [
        [(i, 1, f"2024-01-{d:02d} 10:00:00", "10.00", "pending", "card", "x") for i, d in enumerate(range(1, 11))],
        [(100, 1, "2024-01-01 12:00:00", "99.00", "pending", "card", "x"),
         (101, 1, "2024-01-20 12:00:00", "5.00", "pending", "card", "x")],
        [(102, 1, "2024-01-02 12:00:00", "7.00", "pending", "card", "x")],
    ]
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    for i, rows in enumerate(drops):
        tmp = os.path.join(scratch_dir, f"tmp-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        os.replace(os.path.join(tmp, part), os.path.join(flat, f"drop-{i}.parquet"))
        os.utime(os.path.join(flat, f"drop-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    table, ckpt = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")
    stream = maintained.read_stream(spark, flat, "orders", files_per_trigger=1)
    maintained.append_daily_revenue(stream, table, ckpt)
    days = [(r["day_start"].day, r["order_rows"]) for r in spark.read.parquet(table).collect()]
    assert len(days) == len({d for d, _ in days})  # every day emitted once
    emitted = dict(days)
    assert set(emitted) == set(range(1, 11))  # Jan 20 is still inside the watermark
    assert emitted[2] == 1  # the Jan 2 row arrived after its day was final


def test_command_line_refresh_over_a_csv_raw_zone(spark, sf001, scratch_dir):
    from tillroll.__main__ import main
    from tillroll.sources import load_shop_exports

    lake = os.path.join(scratch_dir, "lake")
    for name, df in load_shop_exports(spark, sf001).items():
        csv_writer(df).save(os.path.join(lake, "raw-data", f"{name}.csv"))
    assert main(["refresh", "--lake", lake, "--as-of", "2025-01-01"]) == 0
    back = spark.read.parquet(versions.current_path(spark, os.path.join(lake, "processed", "metrics", "monthly_sales")))
    assert same_rows(jobs.monthly_sales(spark, sf001), back)
    cm = spark.read.parquet(versions.current_path(spark, os.path.join(lake, "processed", "metrics", "customer_metrics")))
    assert same_rows(jobs.customer_metrics(spark, sf001), cm)


def test_command_line_refresh_takes_a_reporting_date(spark, sf001, scratch_dir):
    from tillroll.__main__ import main
    from tillroll.sources import load_shop_exports

    lake = os.path.join(scratch_dir, "dated-lake")
    csv_writer(load_shop_exports(spark, sf001)["customers"]).save(os.path.join(lake, "raw-data", "customers.csv"))
    oldest = []
    for day in ("2025-01-01", "2035-01-01"):
        main(["refresh", "--lake", lake, "--as-of", day])
        clean = spark.read.parquet(versions.current_path(spark, os.path.join(lake, "processed", "customers_clean")))
        oldest.append(clean.agg({"age": "max"}).first()[0])
    assert oldest[1] == oldest[0] + 10


def test_command_line_lands_dropped_files(spark, scratch_dir):
    from tillroll.__main__ import main

    drop, lake = os.path.join(scratch_dir, "drop"), os.path.join(scratch_dir, "landed-lake")
    os.makedirs(drop)
    with open(os.path.join(drop, "products.csv"), "w") as file:  # made up for the test
        file.write("product_id,title\n1,Lamp\n2,\"Desk, oak\"\n")
    assert main(["land", drop, "--lake", lake]) == 0
    landed = spark.read.csv(versions.current_path(spark, os.path.join(lake, "raw-data", "products.csv")), header=True)
    assert sorted(map(tuple, landed.collect())) == [("1", "Lamp"), ("2", "Desk, oak")]


@pytest.mark.parametrize("stream", [
    jobs.customer_metrics_stream,
    jobs.daily_revenue_watermark,
    jobs.customer_order_sessions,
    jobs.monthly_sales_stream,
    jobs.orders_clean_stream,
    jobs.product_metrics_stream,
    jobs.orders_latest_stream_upsert,
    jobs.rating_counts_stream,
    jobs.weekly_revenue_sliding,
])
def test_stream_of_an_export_in_several_part_files(spark, sf001, scratch_dir, stream):
    for table in ("customers", "products", "orders", "order_items", "reviews"):
        read_export(spark, sf001, table).repartition(3).write.parquet(os.path.join(scratch_dir, f"shop_{table}.parquet"))
    assert same_rows(stream(spark, sf001), stream(spark, scratch_dir))


def test_rows_are_compared_without_shuffling_their_texts(spark):
    schema = "a string, b string, x double, t timestamp_ntz"
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    df = spark.createDataFrame([("ab", "c", 0.0, at), ("ab", "c", 0.0, at), (None, "null", None, None), ("", None, float("nan"), at)], schema)
    same = spark.createDataFrame([("ab", "c", -0.0, at), ("ab", "c", 0.0, at), (None, "null", None, None), ("", None, float("nan"), at)], schema)
    other = spark.createDataFrame([("a", "bc", 0.0, at), ("ab", "c", 0.0, at.replace(microsecond=678900)), ("null", None, None, None), (None, "", float("nan"), at)], schema)
    assert same_rows(df, same) and matching_rows(df, other).first()["rows_matching"] == 0
    assert "hashpartitioning(a" not in matching_rows(df, same)._jdf.queryExecution().executedPlan().toString()


def test_equal_order_versions_are_settled_whatever_their_place(spark):
    # Made-up order rows that differ only in how their time of change is written.
    rows = [(1, 2, "2024-01-01", "5", "paid", "card", changed) for changed in ("2024-01-02 00:00:00", "2024-01-02")]
    picked = [dedup.orders_latest(clean_orders(spark.createDataFrame(r, RAW_SCHEMAS["orders"]).coalesce(1))).collect() for r in (rows, rows[::-1])]
    assert picked[0] == picked[1] and picked[0][0].updated_at == "2024-01-02"
