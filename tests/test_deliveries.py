"""Outputs kept up to date by deliveries equal those of a full refresh, whatever comes, comes again or goes."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from tillroll.operators.compare import same_rows
from tillroll.plans import deliveries, refresh
from tillroll.sources import TABLE_KEYS, load_shop_exports, versions


def _share(raw, wanted):
    last = lambda name: F.coalesce(F.abs(F.col(TABLE_KEYS[name])) % 10, F.lit(0))
    return {name: df.where(last(name).isin(wanted)) for name, df in raw.items()}


def _assert_refreshed(spark, lake, raw):
    expected = refresh.build_outputs(raw)
    for name, stored in refresh.read_outputs(spark, lake, expected).items():
        assert stored.dtypes == expected[name].dtypes and same_rows(expected[name], stored), name


@pytest.fixture(scope="module")
def shop(spark):
    import os

    return load_shop_exports(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_deliveries_come_and_go(spark, shop, scratch_dir):
    lake, early, late = f"{scratch_dir}/lake", _share(shop, [0, 1, 2, 3, 4, 5, 6]), _share(shop, [7, 8, 9])
    refresh.refresh(spark, early, lake)
    before = {n: df.count() for n, df in refresh.read_outputs(spark, lake, refresh.ZONES).items()}
    changed = {r.table_name: r for r in deliveries.apply_delivery(spark, lake, "late", late).collect()}
    _assert_refreshed(spark, lake, shop)
    assert len(changed) == 8 and all(r.row_count == before[n] + r.rows_added - r.rows_removed for n, r in changed.items())
    assert changed["orders_clean"].rows_added == late["orders"].count() and changed["monthly_sales"].rows_removed > 0
    again = deliveries.apply_delivery(spark, lake, "late", late).collect()
    assert all((r.rows_removed, r.rows_added) == (0, 0) for r in again)
    gone = {r.table_name: r for r in deliveries.withdraw_delivery(spark, lake, "late").collect()}
    _assert_refreshed(spark, lake, early)
    assert all((r.rows_removed, r.rows_added) == (changed[n].rows_added, changed[n].rows_removed) for n, r in gone.items())
    assert all((r.rows_removed, r.rows_added) == (0, 0) for r in deliveries.withdraw_delivery(spark, lake, "late").collect())


def test_a_customer_may_arrive_after_their_orders(spark, shop, scratch_dir):
    lake = f"{scratch_dir}/lake"
    deliveries.apply_delivery(spark, lake, "sales", {"orders": shop["orders"]})
    assert "customer_metrics" not in {r.table_name for r in deliveries.apply_delivery(spark, lake, "sales", {"orders": shop["orders"]}).collect()}
    deliveries.apply_delivery(spark, lake, "people", {"customers": shop["customers"]})
    _assert_refreshed(spark, lake, {n: shop[n] for n in ("customers", "orders")})
    assert same_rows(shop["orders"], deliveries.read_table(spark, deliveries.raw_path(lake, "orders")))

def test_tables_of_a_delivery_are_written_side_by_side(spark, shop, scratch_dir, monkeypatch):
    writers, add_part = set(), versions.add_part
    monkeypatch.setattr(versions, "add_part", lambda *args: (writers.add(threading.get_ident()), add_part(*args)))
    deliveries.apply_delivery(spark, f"{scratch_dir}/lake", "all", {name: shop[name] for name in ("customers", "products")})
    assert len(writers) > 1
