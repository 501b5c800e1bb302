"""Streaming upkeep of the shop's tables.

Raw rows arrive as files in a folder (one file per drop). Each job below
reads them with Structured Streaming, cleans them with the same cleaners as
the batch refresh, and keeps a result up to date with checkpointed
progress, so a stopped job resumes where it left off without losing or
double counting rows:

* stateful aggregations (monthly sales, customer and product metrics,
  review counts, sliding windows) keep exact partial sums in the state
  store and write the groups each micro-batch changed to a keyed table;
* the cleaned order stream is appended to a parquet table by the
  exactly-once file sink;
* the current-orders table is upserted per micro-batch.

Results are read back with the ``read_*`` functions, which finish the
values (rounding, means, joins to static dimensions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import exact_money_sum, exact_sum_decimal, outlier_sum, round_mean, round_total
from tillroll.operators import cleaning, metrics
from tillroll.sources.tables import RAW_SCHEMAS
from tillroll.streaming import keyed_table


def read_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw table ``name`` from the files of ``folder``.

    ``file_glob`` selects the table's files among others in the folder.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


def _maintain(changes: DataFrame, table_path: str, checkpoint: str, name: str, keys: Sequence[str]) -> None:
    """Run an aggregating stream over all available input, writing each
    micro-batch's changed groups to a keyed table."""
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: keyed_table.write_changes(batch, batch_id, table_path, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    _run(query)


# Monthly sales.

MONTH_KEYS = ("order_year", "order_month")


def monthly_sales_changes(raw_orders: DataFrame) -> DataFrame:
    """Exact per-month revenue and row counts of a stream of raw order rows."""
    clean = cleaning.clean_orders(raw_orders).where(F.col("order_year").isNotNull())
    return clean.groupBy(*MONTH_KEYS).agg(
        exact_sum_decimal("total_amount").alias("revenue_exact"),
        outlier_sum("total_amount").alias("revenue_outliers"),
        F.count("order_id").alias("order_count"),
    )


def maintain_monthly_sales(raw_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    _maintain(monthly_sales_changes(raw_orders), table_path, checkpoint, "monthly_sales", MONTH_KEYS)


def read_monthly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    t = keyed_table.read_latest(spark, table_path, MONTH_KEYS)
    return t.select(
        "order_year", "order_month", round_total("revenue_exact", "revenue_outliers").alias("total_revenue"), "order_count"
    )


# Customer metrics.

def customer_metrics_changes(raw_orders: DataFrame) -> DataFrame:
    clean = cleaning.clean_orders(raw_orders).where(F.col("customer_id").isNotNull())
    return clean.groupBy("customer_id").agg(
        exact_sum_decimal("total_amount").alias("spent_exact"),
        outlier_sum("total_amount").alias("spent_outliers"),
        F.count("total_amount").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def maintain_customer_metrics(raw_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    _maintain(customer_metrics_changes(raw_orders), table_path, checkpoint, "customer_metrics", ("customer_id",))


def read_customer_metrics(spark: SparkSession, table_path: str, customers_clean: DataFrame) -> DataFrame:
    t = keyed_table.read_latest(spark, table_path, ("customer_id",))
    totals = t.select(
        "customer_id",
        round_total("spent_exact", "spent_outliers").alias("total_spent"),
        "order_count",
        round_mean("spent_exact", "spent_outliers", "order_count").alias("ave_order_value"),
        "first_order", "last_order",
    )
    dim = customers_clean.select("customer_id", "age_group")
    return totals.join(dim, "customer_id", "inner").select(*metrics.CUSTOMER_METRICS_COLUMNS)


# Product metrics.

def product_metrics_changes(raw_order_items: DataFrame) -> DataFrame:
    clean = cleaning.clean_order_items(raw_order_items).where(F.col("product_id").isNotNull())
    return clean.groupBy("product_id").agg(
        exact_sum_decimal("quantity").alias("quantity_exact"),
        outlier_sum("quantity").alias("quantity_outliers"),
        exact_sum_decimal("total_price").alias("revenue_exact"),
        outlier_sum("total_price").alias("revenue_outliers"),
        F.count("order_id").alias("number_of_orders"),
    )


def maintain_product_metrics(raw_order_items: DataFrame, table_path: str, checkpoint: str) -> None:
    _maintain(product_metrics_changes(raw_order_items), table_path, checkpoint, "product_metrics", ("product_id",))


def read_product_metrics(spark: SparkSession, table_path: str, products_clean: DataFrame) -> DataFrame:
    t = keyed_table.read_latest(spark, table_path, ("product_id",))
    totals = t.select(
        "product_id",
        round_total("quantity_exact", "quantity_outliers").alias("total_quantity_sold"),
        round_total("revenue_exact", "revenue_outliers").alias("total_revenue"),
        "number_of_orders",
    )
    dim = products_clean.select("product_id", "product_name", "category", "price")
    return totals.join(dim, "product_id", "inner").select(*metrics.PRODUCT_METRICS_COLUMNS)


# Review counts per month and rating band.

REVIEW_KEYS = ("review_year", "review_month", "rating_category")


def rating_count_changes(raw_reviews: DataFrame) -> DataFrame:
    clean = cleaning.clean_reviews(raw_reviews).where(F.col("review_date").isNotNull())
    return clean.groupBy(
        F.year("review_date").alias("review_year"), F.month("review_date").alias("review_month"), "rating_category"
    ).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )


def maintain_rating_counts(raw_reviews: DataFrame, table_path: str, checkpoint: str) -> None:
    _maintain(rating_count_changes(raw_reviews), table_path, checkpoint, "rating_counts", REVIEW_KEYS)


def read_rating_counts(spark: SparkSession, table_path: str) -> DataFrame:
    t = keyed_table.read_latest(spark, table_path, REVIEW_KEYS)
    return t.select(
        *REVIEW_KEYS, "review_count",
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
    )


# Sliding and tumbling windows of order revenue.

def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(ntz):
    """Wall-clock time read as UTC, as a TIMESTAMP (event time needs one)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz))


def _as_wall_clock(instant):
    """A TIMESTAMP back to the UTC wall clock, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())



def weekly_revenue_changes(raw_orders: DataFrame) -> DataFrame:
    """Revenue in 7-day windows sliding by a day, aligned to midnight."""
    clean = cleaning.clean_orders(raw_orders).where(F.col("order_date").isNotNull())
    return clean.groupBy(F.window(_as_instant(F.col("order_date")), "7 days", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        exact_sum_decimal("total_amount").alias("revenue_exact"),
        outlier_sum("total_amount").alias("revenue_outliers"),
    ).select(
        _as_wall_clock(F.col("w.start")).alias("window_start"),
        _as_wall_clock(F.col("w.end")).alias("window_end"),
        "order_rows", "revenue_exact", "revenue_outliers",
    )


def maintain_weekly_revenue(raw_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    _maintain(weekly_revenue_changes(raw_orders), table_path, checkpoint, "weekly_revenue", ("window_start",))


def read_weekly_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    t = keyed_table.read_latest(spark, table_path, ("window_start",))
    return t.select("window_start", "window_end", "order_rows", round_total("revenue_exact", "revenue_outliers").alias("revenue"))


def daily_revenue_with_watermark(raw_orders: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Revenue in tumbling one-day windows with a watermark of the newest
    order date seen minus ``lateness``. Each day is emitted once, when the
    watermark passes its end; rows for a day that was already emitted are
    dropped, and days still inside the watermark wait for later input."""
    clean = cleaning.clean_orders(raw_orders).where(F.col("order_date").isNotNull())
    return (
        clean.withColumn("_event", _as_instant(F.col("order_date")))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("order_rows"), exact_money_sum("total_amount").alias("revenue"))
        .select(
            _as_wall_clock(F.col("w.start")).alias("day_start"),
            _as_wall_clock(F.col("w.end")).alias("day_end"),
            "order_rows", "revenue",
        )
    )


def append_daily_revenue(raw_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    query = (
        daily_revenue_with_watermark(raw_orders).writeStream.outputMode("append")
        .format("parquet").option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).queryName("daily_revenue").start()
    )
    _run(query)


# Cleaned orders, appended exactly once.

def append_clean_orders(raw_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    """Clean each arriving order row and append it to a parquet table."""
    query = (
        cleaning.clean_orders(raw_orders).writeStream.outputMode("append")
        .format("parquet").option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).queryName("orders_clean").start()
    )
    _run(query)


# Current orders, upserted per micro-batch.

def upsert_latest_orders(raw_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    """Merge each micro-batch of raw order rows into the current-orders table."""
    from tillroll.plans import upsert

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_latest_orders(batch.sparkSession, table_path, cleaning.clean_orders(batch))

    query = (
        raw_orders.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).queryName("orders_latest").start()
    )
    _run(query)



# Reference SQL (DuckDB) of the streamed results once all input is processed.

def _reference_sql():
    from tillroll.functions import sql as q
    from tillroll.operators.reference_sql import with_views

    rating = with_views("""
SELECT CAST(year(review_date) AS INTEGER) AS review_year, CAST(month(review_date) AS INTEGER) AS review_month,
       rating_category, count(*) AS review_count, avg(rating) AS avg_rating
FROM reviews_clean WHERE review_date IS NOT NULL GROUP BY 1, 2, 3
""", "reviews_clean")
    weekly = with_views(f"""
SELECT d AS window_start, d + INTERVAL 7 DAY AS window_end, count(*) AS order_rows, {q.money_sum('total_amount')} AS revenue
FROM (SELECT o.total_amount, CAST(CAST(o.order_date AS DATE) AS TIMESTAMP) - INTERVAL (k) DAY AS d
      FROM orders_clean o, range(0, 7) r(k) WHERE o.order_date IS NOT NULL)
GROUP BY d
""", "orders_clean")
    latest = with_views("""
SELECT order_id, customer_id, order_date, total_amount, status, payment_method, updated_at, order_month, order_year
FROM orders_latest
""", "orders_latest")
    return rating, weekly, latest


RATING_COUNTS_SQL, WEEKLY_REVENUE_SQL, ORDERS_LATEST_CURRENT_SQL = _reference_sql()
