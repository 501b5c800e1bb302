"""Erased customers are gone from every table, and all other figures stay. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import threading

from tillroll import jobs
from tillroll.operators import learning
from tillroll.operators.compare import same_rows
from tillroll.plans import deliveries, erasure, refresh
from tillroll.sources import load_shop_exports, versions


def test_customers_are_erased_from_every_table(spark, odd_dir, scratch_dir):
    lake, raw = f"{scratch_dir}/lake", load_shop_exports(spark, odd_dir)
    deliveries.apply_delivery(spark, lake, "all", raw)
    history = erasure.stored_tables(lake)[erasure.HISTORY]
    jobs.customer_history_scd2(spark, odd_dir).write.parquet(versions.version_path(history, "one"))
    versions.make_current(spark, history, "one")
    figures = {n: [tuple(r) for r in deliveries.read_table(spark, refresh.destination(lake, n)).collect()] for n in ("product_metrics", "monthly_sales")}
    erased = raw["customers"].select("customer_id").where("customer_id % 5 = 0")
    report = {r.table_name: r for r in erasure.erase_customers(spark, lake, erased).collect()}
    assert set(report) == set(erasure.stored_tables(lake)) - {erasure.EXPORTS}
    for name, table in erasure.stored_tables(lake).items():
        if name in report:
            left = deliveries.read_table(spark, table)
            assert left.count() == report[name].row_count
            assert "customer_id" not in left.columns or left.join(erased, "customer_id", "left_semi").isEmpty()
    changed = {t: deliveries.read_table(spark, deliveries.raw_path(lake, t)) for t in raw}
    assert changed["orders"].count() == raw["orders"].count() and report["orders"].rows_blanked > 0 < report["customers"].rows_deleted
    for name, expected in refresh.build_outputs(changed).items():
        assert same_rows(expected, refresh.read_outputs(spark, lake, [name])[name]), name
    assert all([tuple(r) for r in deliveries.read_table(spark, refresh.destination(lake, n)).collect()] == rows for n, rows in figures.items())
    hidden = erasure.hidden_folders(spark, lake)
    assert any("customers.parquet/version-" in f for f in hidden)
    again = erasure.erase_customers(spark, lake, erased).collect()
    assert all((r.rows_deleted, r.rows_blanked, r.row_count) == (0, 0, report[r.table_name].row_count) for r in again)


def test_tables_are_erased_side_by_side(spark, odd_dir, scratch_dir, monkeypatch):
    lake, raw = f"{scratch_dir}/lake", load_shop_exports(spark, odd_dir)
    deliveries.apply_delivery(spark, lake, "all", {name: raw[name] for name in ("customers", "orders")})
    writers, replace_part = set(), versions.replace_part
    monkeypatch.setattr(versions, "replace_part", lambda *args: (writers.add(threading.get_ident()), replace_part(*args)))
    erasure.erase_customers(spark, lake, raw["customers"].select("customer_id"))
    assert len(writers) > 1


def test_customer_history_has_validity_dates(spark):
    rows = [
        ("2024-03-01 00:00:00", "B@x ", "Rome"), ("2024-01-01 00:00:00", "a@x", "Rome"), ("2024-02-01 00:00:00", " A@X", "Rome"),
        ("2024-04-01 00:00:00", "b@x", "Bonn"), ("2024-04-01 00:00:00", "b@x", "Rome"), ("2024-04-01 00:00:00", "b@x", "Bonn"),
    ]
    exports = spark.createDataFrame([(1, *r, "DE") for r in rows], "customer_id long, exported_at string, email string, city string, country_code string")
    found = learning.dated_customer_history(exports).orderBy("version").collect()
    day = lambda month: dt.datetime(2024, month, 1)
    assert [(r.version, r.email, r.city, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, "a@x", "Rome", day(1), day(3), False), (2, "b@x", "Rome", day(3), day(4), False), (3, "b@x", "Bonn", day(4), None, True),
    ]
