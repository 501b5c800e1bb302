"""Keep the lake's outputs up to date from deliveries, and take a faulty delivery back.

Raw and cleaned tables grow by one part for each delivery. Metrics are not rebuilt
from all rows: every part of the cleaned orders and order lines has its sums per
customer, product and month stored beside it, computed once, and the metric tables
are put together from these. Sums of unknown customers and products are kept too,
so a customer who arrives after their orders still gets them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_sum_decimal, outlier_sum, round_mean, round_total
from tillroll.operators import cleaning, metrics
from tillroll.operators.compare import matching_rows
from tillroll.plans import refresh
from tillroll.sources import RAW_TABLES, lake_fs, versions

REPORT = "table_name string, rows_removed bigint, rows_added bigint, row_count bigint"

# The sums behind each metric table: the cleaned table they come from, their keys, summed columns, counted column and dates.
SUMS = {
    "customer_metrics": ("orders_clean", ["customer_id"], ["total_amount"], "total_amount", ["order_date"]),
    "product_metrics": ("order_items_clean", ["product_id"], ["quantity", "total_price"], "order_id", []),
    "monthly_sales": ("orders_clean", ["order_year", "order_month"], ["total_amount"], "order_id", []),
}


def raw_path(lake_root: str, table: str) -> str:
    return lake_fs.join(lake_root, "raw-data", f"{table}.parquet")


def _part_sums(clean: DataFrame, metric: str) -> DataFrame:
    _, keys, summed, counted, dates = SUMS[metric]
    values = [f(c).alias(f"{c}_{kind}") for c in summed for kind, f in (("exact", exact_sum_decimal), ("outliers", outlier_sum))]
    ends = [f(c).alias(kind) for c in dates for kind, f in (("first", F.min), ("last", F.max))]
    return clean.dropna(subset=keys).groupBy(*keys).agg(*values, F.count(counted).alias("n"), *ends)


def _stored_sums(spark: SparkSession, lake_root: str, metric: str) -> DataFrame:
    """The sums of all parts, added up; those of a new part are computed and stored first."""
    source, keys, summed, _, dates = SUMS[metric]
    paths = []
    for part in versions.parts(spark, refresh.destination(lake_root, source)):
        table = lake_fs.join(lake_root, "processed/sums", metric, part.folder)
        if not versions.parts(spark, table):
            version = versions.new_version_id()
            _part_sums(spark.read.parquet(part.path), metric).write.parquet(versions.version_path(table, version))
            versions.make_current(spark, table, version)
        paths.append(versions.current_path(spark, table))
    values = [F.sum(f"{c}_{kind}").cast(kind_type).alias(f"{c}_{kind}") for c in summed for kind, kind_type in (("exact", "decimal(38,6)"), ("outliers", "double"))]
    ends = [F.min("first").alias("first"), F.max("last").alias("last")] if dates else []
    return spark.read.parquet(*paths).groupBy(*keys).agg(*values, F.sum("n").alias("n"), *ends)


def _metric(spark: SparkSession, lake_root: str, metric: str) -> DataFrame:
    sums = _stored_sums(spark, lake_root, metric)
    total = lambda c: round_total(f"{c}_exact", f"{c}_outliers")
    if metric == "monthly_sales":
        return sums.select("order_year", "order_month", total("total_amount").alias("total_revenue"), F.col("n").alias("order_count"))
    if metric == "customer_metrics":
        sums = sums.select(
            "customer_id", total("total_amount").alias("total_spent"), F.col("n").alias("order_count"),
            round_mean("total_amount_exact", "total_amount_outliers", "n").alias("ave_order_value"),
            F.col("first").alias("first_order"), F.col("last").alias("last_order"),
        )
        customers = read_table(spark, refresh.destination(lake_root, "customers_clean")).select("customer_id", "age_group")
        return sums.join(customers, "customer_id").select(*metrics.CUSTOMER_METRICS_COLUMNS)
    sums = sums.select(
        "product_id", total("quantity").alias("total_quantity_sold"), total("total_price").alias("total_revenue"), F.col("n").alias("number_of_orders")
    )
    products = read_table(spark, refresh.destination(lake_root, "products_clean")).select("product_id", "product_name", "category", "price")
    return sums.join(products, "product_id").select(*metrics.PRODUCT_METRICS_COLUMNS)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """All current parts of a stored table."""
    return spark.read.parquet(*[p.path for p in versions.parts(spark, table)])


def update_metrics(spark: SparkSession, lake_root: str, version: str) -> list[tuple]:
    """Bring the metric tables in line with the cleaned ones; a table without changes keeps its version."""

    def update(metric: str) -> tuple:
        table = refresh.destination(lake_root, metric)
        path = versions.version_path(table, version)
        _metric(spark, lake_root, metric).orderBy(*metrics.METRIC_SORT_KEYS[metric]).write.parquet(path)
        new = spark.read.parquet(path)
        old = read_table(spark, table) if versions.parts(spark, table) else new.limit(0)
        same = matching_rows(old, new).first()
        removed, added = same.rows_in_source - same.rows_matching, same.rows_in_copy - same.rows_matching
        if removed or added or not versions.parts(spark, table):
            versions.make_current(spark, table, version)
        return metric, removed, added, same.rows_in_copy

    stored = lambda t: versions.parts(spark, refresh.destination(lake_root, cleaning.CLEAN_NAMES[t]))
    ready = [m for m, needed in refresh.METRIC_INPUTS.items() if all(stored(t) for t in needed)]
    return list(refresh.in_parallel({m: partial(update, m) for m in ready}).values())


def apply_delivery(
    spark: SparkSession, lake_root: str, delivery: str, raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None
) -> DataFrame:
    """Add the raw tables of a delivery to the lake and update every output that they concern.

    ``delivery`` is its name, without white space; applying it again changes
    nothing, and finishes a run that was stopped. Works on top of a full refresh
    with parquet outputs. Ages are counted to ``as_of`` for the delivered customers
    only. Returns one row per output: table_name, rows_removed, rows_added and
    row_count, a changed row counting as removed and added.
    """
    refresh.validate(raw)
    version = versions.new_version_id()

    def add(table: str, rows: DataFrame) -> int:
        if any(p.label == delivery for p in versions.parts(spark, table)):
            return 0
        path = versions.version_path(table, version)
        rows.write.parquet(path)
        versions.add_part(spark, table, version, delivery)
        return spark.read.parquet(path).count()

    names = [name for name in RAW_TABLES if name in raw]
    clean = {name: refresh.destination(lake_root, cleaning.CLEAN_NAMES[name]) for name in names}
    refresh.in_parallel({name: partial(add, raw_path(lake_root, name), raw[name]) for name in names})
    added = refresh.in_parallel({name: partial(add, clean[name], cleaning.clean_table(name, raw[name], as_of)) for name in names})
    report = [(cleaning.CLEAN_NAMES[name], 0, added[name], read_table(spark, clean[name]).count()) for name in names]
    return spark.createDataFrame(report + update_metrics(spark, lake_root, version), REPORT)


def withdraw_delivery(spark: SparkSession, lake_root: str, delivery: str) -> DataFrame:
    """Take the rows of one delivery out of the raw and cleaned tables and undo its effect on the metrics.

    Other deliveries stay, later ones too. Withdrawing it again changes nothing.
    The report is that of :func:`apply_delivery`.
    """
    report = []
    for name in RAW_TABLES:
        clean = refresh.destination(lake_root, cleaning.CLEAN_NAMES[name])
        gone = [p.path for p in versions.parts(spark, clean) if p.label == delivery]
        removed = spark.read.parquet(*gone).count() if gone else 0
        for table in (raw_path(lake_root, name), clean):
            versions.drop_part(spark, table, delivery)
        if left := versions.parts(spark, clean):
            report.append((cleaning.CLEAN_NAMES[name], removed, 0, spark.read.parquet(*[p.path for p in left]).count()))
        elif gone:
            report.append((cleaning.CLEAN_NAMES[name], removed, 0, 0))
    return spark.createDataFrame(report + update_metrics(spark, lake_root, versions.new_version_id()), REPORT)
