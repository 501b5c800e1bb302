"""A tiny hand-made lake with band edges, nulls, orphans and a rounding tie.

The expected values were worked out by hand from the cleaning and metric
rules (ages to 2025-01-01, half-to-even cents, left-open bands, missing
ratings as Poor, null keys dropped, inner joins after aggregation).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import refresh
from tillroll.sources import read_csv_table

# Made-up shop rows for the test; names and addresses are invented.
CSV = {
    "customers": '''customer_id,email,date_of_birth,registration_date
1,"  Ann@Example.COM ",1999-01-09,2023-01-05
2,bo@example.com,1999-01-08,2023-02-10
3,,2024-06-01,2024-07-01
4,NA,1920-01-01,2020-01-01
5,ed@example.com,,2021-03-03
6,fay@example.com,2015-01-01,2022-04-04
7,gus@example.com,1959-06-01,2022-05-05
8,hal@example.com,1958-06-01,2022-06-06
''',
    "products": '''product_id,product_name,category,price
10,"  Mug ",Home,50
11,"Lamp, ""tall""",Home,50.01
12,Desk,Office,150
13,Chair,Office,500
14,Sofa,Home,500.01
15,Sample,Promo,0
16,Mystery,Promo,$5
''',
    "orders": '''order_id,customer_id,order_date,total_amount
100,1,2024-01-05,10.00
101,1,2024-01-20,oops
102,1,2024-02-01,10.25
103,2,2024-03-03,oops
104,99,2024-01-31,7.50
105,,2024-02-14,2.00
106,3,,4.00
,6,2024-02-20,1.00
''',
    "order_items": '''order_id,product_id,quantity,unit_price
100,10,2,5.00
100,10,1,5.00
102,11,1d,10.25
103,12,3,
,12,1,2.50
104,77,1,7.50
105,,1,2.00
''',
    "reviews": '''review_id,review_date,rating
1,2024-01-10,4.5
2,2024-01-11,4.49
3,2024-01-12,3.5
4,2024-01-13,2.5
5,2024-01-14,2.49
6,2024-01-15,great
7,2024-01-16,NaN
8,,7
''',
}

T = dt.datetime


@pytest.fixture()
def raw(spark, scratch_dir):
    out = {}
    for name, text in CSV.items():
        path = os.path.join(scratch_dir, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        out[name] = read_csv_table(spark, path, name)
    return out


def rows(df, *cols, key=None):
    got = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(got, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_cleaned_tables(raw):
    outs = refresh.build_outputs(raw, dt.datetime(2025, 1, 1))
    assert rows(outs["customers_clean"], "customer_id", "email", "age", "age_group") == sorted([
        (1, "ann@example.com", 25, "18-25"), (2, "bo@example.com", 26, "26-35"), (3, None, 0, None),
        (4, None, 105, None), (5, "ed@example.com", None, None), (6, "fay@example.com", 10, "18-25"),
        (7, "gus@example.com", 65, "51-65"), (8, "hal@example.com", 66, "65+"),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))
    assert rows(outs["products_clean"], "product_id", "product_name", "price", "price_category") == sorted([
        (10, "Mug", 50.0, "Budget"), (11, 'Lamp, "tall"', 50.01, "Mid-range"), (12, "Desk", 150.0, "Mid-range"),
        (13, "Chair", 500.0, "Premium"), (14, "Sofa", 500.01, "Luxury"), (15, "Sample", 0.0, None),
        (16, "Mystery", None, None),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))
    assert rows(outs["orders_clean"], "order_id", "total_amount", "order_month", "order_year") == sorted([
        (100, 10.0, 1, 2024), (101, None, 1, 2024), (102, 10.25, 2, 2024), (103, None, 3, 2024),
        (104, 7.5, 1, 2024), (105, 2.0, 2, 2024), (106, 4.0, None, None), (None, 1.0, 2, 2024),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))
    assert rows(outs["order_items_clean"], "order_id", "product_id", "quantity", "total_price") == sorted([
        (100, 10, 2.0, 10.0), (100, 10, 1.0, 5.0), (102, 11, None, None), (103, 12, 3.0, None),
        (None, 12, 1.0, 2.5), (104, 77, 1.0, 7.5), (105, None, 1.0, 2.0),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))
    assert rows(outs["reviews_clean"], "review_id", "rating", "rating_category") == sorted([
        (1, 4.5, "Excellent"), (2, 4.49, "Good"), (3, 3.5, "Good"), (4, 2.5, "Average"),
        (5, 2.49, "Poor"), (6, None, "Poor"), (7, None, "Poor"), (8, 7.0, "Excellent"),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))


def test_metric_tables(raw):
    outs = refresh.build_outputs(raw, dt.datetime(2025, 1, 1))
    cm = outs["customer_metrics"].orderBy("customer_id").collect()
    assert [tuple(r) for r in cm] == [
        (1, 20.25, 2, 10.12, T(2024, 1, 5), T(2024, 2, 1), "18-25"),
        (2, 0.0, 0, None, T(2024, 3, 3), T(2024, 3, 3), "26-35"),
        (3, 4.0, 1, 4.0, None, None, None),
        (6, 1.0, 1, 1.0, T(2024, 2, 20), T(2024, 2, 20), "18-25"),
    ]
    pm = outs["product_metrics"].orderBy("product_id").collect()
    assert [tuple(r) for r in pm] == [
        (10, 3.0, 15.0, 2, "Mug", "Home", 50.0),
        (11, 0.0, 0.0, 1, 'Lamp, "tall"', "Home", 50.01),
        (12, 4.0, 2.5, 1, "Desk", "Office", 150.0),
    ]
    ms = outs["monthly_sales"].orderBy("order_year", "order_month").collect()
    assert [tuple(r) for r in ms] == [(2024, 1, 17.5, 3), (2024, 2, 13.25, 2), (2024, 3, 0.0, 1)]


def test_missing_inputs_build_only_what_they_can(raw):
    no_customers = {k: v for k, v in raw.items() if k != "customers"}
    assert set(refresh.build_outputs(no_customers)) == {
        "products_clean", "orders_clean", "order_items_clean", "reviews_clean", "product_metrics", "monthly_sales",
    }
    no_orders = {k: v for k, v in raw.items() if k != "orders"}
    assert set(refresh.build_outputs(no_orders)) == {
        "customers_clean", "products_clean", "order_items_clean", "reviews_clean", "product_metrics",
    }


def test_repeated_customer_repeats_its_metric_row(raw):
    customers = raw["customers"]
    doubled = customers.unionByName(customers.where(F.col("customer_id") == 1))
    outs = refresh.build_outputs({**raw, "customers": doubled})
    assert outs["customer_metrics"].where(F.col("customer_id") == 1).count() == 2


def test_supplied_line_total_is_recomputed_in_place(raw):
    items = raw["order_items"].withColumn("total_price", F.lit("999")).select(
        "order_id", "total_price", "product_id", "quantity", "unit_price"
    )
    clean = refresh.build_outputs({"order_items": items})["order_items_clean"]
    assert clean.columns[:2] == ["order_id", "total_price"]
    assert clean.where(F.col("total_price") == 999).count() == 0


def test_bad_date_fails_before_any_write(spark, raw, scratch_dir):
    bad = raw["reviews"].withColumn(
        "review_date", F.when(F.col("review_id") == 3, F.lit("junk")).otherwise(F.col("review_date"))
    )
    root = os.path.join(scratch_dir, "lake")
    with pytest.raises(Exception):
        refresh.refresh(spark, {**raw, "reviews": bad}, root)
    assert not os.path.exists(os.path.join(root, "processed"))


def test_missing_required_column_fails(spark, raw, scratch_dir):
    with pytest.raises(Exception):
        refresh.refresh(spark, {**raw, "customers": raw["customers"].drop("email")}, os.path.join(scratch_dir, "lake"))


def test_no_inputs_is_an_error(spark, scratch_dir):
    with pytest.raises(refresh.NoInputsError):
        refresh.refresh(spark, {}, os.path.join(scratch_dir, "lake"))


def test_full_refresh_writes_and_reports_eight_outputs(spark, raw, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    run = refresh.refresh(spark, raw, root, as_of=dt.datetime(2025, 1, 1))
    assert run.ok
    report = {r.table_name: (r.zone, r.row_count, r.ok) for r in run.report(spark).collect()}
    assert report["customer_metrics"] == ("metrics", 4, True)
    assert report["orders_clean"] == ("processed", 8, True)
    assert len(report) == 8
    back = refresh.read_outputs(spark, root, ["monthly_sales"])["monthly_sales"]
    assert [tuple(r) for r in back.collect()] == [(2024, 1, 17.5, 3), (2024, 2, 13.25, 2), (2024, 3, 0.0, 1)]
