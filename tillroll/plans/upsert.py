"""Merging new batches into stored tables: current orders and monthly sales.

A merge writes only the part of a table that its batch touches. The current-orders
table is cut by a hash bucket of the order id. The buckets of a batch are written
anew, and one small file then lets readers find them in place of the old ones, so a
merge that stops halfway changes nothing. The monthly sales table keeps each batch's
sums per month and only ever grows; readers add them up. Replaying a batch gives the
same table in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_sum_decimal, outlier_sum, round_total
from tillroll.operators import dedup
from tillroll.operators.metrics import MONTHLY_SALES_COLUMNS
from tillroll.session import materialize
from tillroll.sources import versions

# Hash buckets of the current-orders table; a merge rewrites only the
# buckets holding order ids of the batch.
ORDER_BUCKETS = 64
BUCKET = "order_bucket"


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_latest_orders(spark: SparkSession, table_path: str, batch_clean: DataFrame, buckets: int = ORDER_BUCKETS) -> None:
    """Upsert cleaned order rows into the current-orders table at ``table_path``.

    A stored row is replaced only by a newer version (greater updated_at, or
    equal and first under the tie order); new order ids are inserted. A table
    keeps the number of buckets of its first merge.
    """
    stored = {p.label: p.path for p in versions.parts(spark, table_path)}
    if stored:
        buckets = int(next(iter(stored)).split("/")[1])
    own = F.concat_ws("/", _bucket("order_id", buckets), F.lit(buckets))
    batch = materialize(dedup.orders_latest(batch_clean, with_count=False))
    touched = [r[0] for r in batch.select(own).distinct().collect()]  # no more than the number of buckets
    if not touched:
        return
    older = [stored[name] for name in touched if name in stored]
    if older:
        batch = dedup.orders_latest(spark.read.parquet(*older).select(*batch.columns).unionByName(batch), with_count=False)
    version = versions.new_version_id()
    bucketed = batch.withColumn(BUCKET, _bucket("order_id", buckets))
    bucketed.write.partitionBy(BUCKET).parquet(versions.version_path(table_path, version))
    versions.replace_parts(spark, table_path, {name: f"version-{version}/{BUCKET}={name.split('/')[0]}" for name in touched})


def read_latest_orders(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(*versions.current_paths(spark, table_path)).select(*dedup.ORDER_COLUMNS)


MONTH_KEYS = ["order_year", "order_month"]


def apply_monthly_sales_batch(spark: SparkSession, table_path: str, batch_clean: DataFrame) -> None:
    """Add a batch of cleaned order rows to the stored monthly sales.

    Only months with dated rows in the batch are written to. A batch is known by
    its rows: one that was applied before, wholly or up to a crash, counts once.
    Sums are stored exactly, so rounding applies to the whole month's sum.
    """
    whole = batch_clean.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*batch_clean.columns).cast("decimal(38,0)")).alias("h")).first()
    part = batch_clean.where(F.col("order_year").isNotNull()).groupBy(*MONTH_KEYS).agg(
        exact_sum_decimal("total_amount").alias("revenue_exact"),
        outlier_sum("total_amount").alias("revenue_outliers"),
        F.count("order_id").alias("order_count"),
    )
    part.withColumn("batch", F.lit(f"{whole.n}-{whole.h}")).write.mode("append").partitionBy(*MONTH_KEYS).parquet(table_path)


def read_monthly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored monthly sales: the sums of all batches, each counted once."""
    parts = spark.read.parquet(table_path).dropDuplicates([*MONTH_KEYS, "batch"])
    sums = parts.groupBy(*MONTH_KEYS).agg(
        F.sum("revenue_exact").cast("decimal(38,6)").alias("exact"), F.sum("revenue_outliers").alias("outliers"), F.sum("order_count").alias("order_count")
    )
    months = [F.col(k).cast("int").alias(k) for k in MONTH_KEYS]
    return sums.select(*months, round_total("exact", "outliers").alias("total_revenue"), "order_count").select(*MONTHLY_SALES_COLUMNS)
