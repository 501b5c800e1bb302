"""Named jobs over a folder of shop exports.

Every function here takes a session and the folder that holds the shop's
parquet exports (``shop_customers.parquet`` and so on, plus
``lake_listing.parquet``) and returns the job's result as a lazy DataFrame.
They are thin: each reads the tables it needs and hands them to the
operators, which hold the logic.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    baskets,
    cleaning,
    compare,
    customers,
    dedup,
    demand,
    fulfilment,
    learning,
    metrics,
    products,
    quality,
    residence,
    reviews,
    sales,
    sessions,
    sketches,
)
from tillroll.functions import exact_sum_decimal, na_to_null, outlier_sum, parse_iso_timestamp, parse_number, round_total, strip
from tillroll.plans import pseudonyms, refresh, upsert
from tillroll.session import scratch_path
from tillroll.sources import RAW_TABLES, lake_fs, landing, load_shop_exports, read_customer_exports, read_export, read_listing, shop_export_paths, with_arrival_order
from tillroll.streaming import maintained


def _clean(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return cleaning.clean_table(table, read_export(spark, folder, table))


def customers_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "customers")


def products_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "products")


def orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "orders")


def order_items_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "order_items")


def reviews_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "reviews")


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_metrics(customers_clean(spark, folder), orders_clean(spark, folder))


def product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_metrics(products_clean(spark, folder), order_items_clean(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_sales(orders_clean(spark, folder))


# Deduplicated views.

def orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.orders_latest(orders_clean(spark, folder))


def customers_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.customers_dedup(customers_clean(spark, folder))


def order_items_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.order_items_dedup(order_items_clean(spark, folder))


def products_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.products_dedup(products_clean(spark, folder))


def monthly_sales_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_sales_current_orders(orders_latest(spark, folder))


# Quality reports.

def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(load_shop_exports(spark, folder))


def column_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_quality_report(load_shop_exports(spark, folder))


def quarantine_bad_orders(spark: SparkSession, folder: str) -> DataFrame:
    flagged = quality.quarantine_orders(read_export(spark, folder, "orders"), read_export(spark, folder, "customers"))
    _, quarantined = quality.write_quarantine(flagged, scratch_path(spark, "orders-quarantine"))
    return quarantined.select("order_id", "customer_id", "raw_total_amount", "updated_at", "reason")


def quarantine_bad_order_items(spark: SparkSession, folder: str) -> DataFrame:
    flagged = quality.quarantine_order_items(
        read_export(spark, folder, "order_items"),
        read_export(spark, folder, "orders"),
        read_export(spark, folder, "products"),
    )
    _, quarantined = quality.write_quarantine(flagged, scratch_path(spark, "order-items-quarantine"))
    return quarantined.select(
        "order_item_id", "order_id", "product_id", "raw_quantity", "raw_unit_price", "reason"
    )


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_order_items(
        order_items_clean(spark, folder), read_export(spark, folder, "orders"), read_export(spark, folder, "products")
    )


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_orders(orders_clean(spark, folder), read_export(spark, folder, "customers"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revenue_reconciliation(orders_clean(spark, folder), read_export(spark, folder, "customers"))


def order_total_vs_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_total_vs_lines(orders_latest(spark, folder), order_items_dedup(spark, folder))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.email_domain_counts(customers_dedup(spark, folder))


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.age_band_profile(customers_dedup(spark, folder))


def price_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_band_profile(products_dedup(spark, folder))


# Customer analytics.

def revenue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return customers.revenue_by_age_group(customer_metrics(spark, folder))


def customer_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_spend_rank(customer_metrics(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers(customer_metrics(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(customer_metrics(spark, folder))


def days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.days_between_orders(orders_latest(spark, folder))


def registration_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.registration_cohort_retention(customers_dedup(spark, folder), orders_latest(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_active_customers(orders_clean(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_rate(orders_latest(spark, folder))


def customer_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_review_activity(customer_metrics(spark, folder), dedup.reviews_once(reviews_clean(spark, folder)))


# Product analytics.

def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_sales(product_metrics(spark, folder))


def price_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_band_sales(product_metrics(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_category(product_metrics(spark, folder))


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_rating_summary(dedup.reviews_once(reviews_clean(spark, folder)), product_metrics(spark, folder))


# Sales analytics.

def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_status_funnel(orders_latest(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_trend(monthly_sales(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_rollup(orders_clean(spark, folder))


def enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "enriched-order-lines")
    sales.write_enriched_order_lines(_enriched_order_lines_plan(spark, folder), path)
    return spark.read.parquet(path).drop("order_year", "order_month")


def _enriched_order_lines_plan(spark: SparkSession, folder: str) -> DataFrame:
    return sales.enriched_order_lines(
        order_items_dedup(spark, folder),
        orders_latest(spark, folder),
        dedup.first_catalogue_row(products_clean(spark, folder)),
        customers_dedup(spark, folder),
    )


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_month_revenue(_enriched_order_lines_plan(spark, folder))


def basket_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_size_by_month(orders_latest(spark, folder), order_items_dedup(spark, folder))


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_value_bands(orders_latest(spark, folder))


def order_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_amount_percentiles(orders_latest(spark, folder))


# One-pass approximations.

def approx_distinct_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_buyers_monthly(orders_clean(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_order_amount_quantiles(orders_latest(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_products(order_items_clean(spark, folder))


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.stratified_order_sample(orders_latest(spark, folder))


# Baskets.

def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pairs(order_items_dedup(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(order_items_dedup(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.association_rules(order_items_dedup(spark, folder))


def similar_products_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.similar_products_by_buyers(order_items_dedup(spark, folder), orders_latest(spark, folder))


# Refresh runs. Outputs go to a fresh folder under the session's shared
# checkpoint folder; callers with a lake use tillroll.plans.refresh directly.

def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    run = refresh.refresh(spark, load_shop_exports(spark, folder), scratch_path(spark, "lake"))
    return run.report(spark)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.row_counts(load_shop_exports(spark, folder))


def load_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.loaded_counts(load_shop_exports(spark, folder))


def processed_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_shop_exports(spark, folder)
    root = scratch_path(spark, "csv-lake")
    run = refresh.refresh(spark, raw, root, fmt="csv")
    sources = refresh.build_outputs(raw)
    rows = []
    for res in run.results:
        back = refresh.read_outputs(spark, root, [res.table_name], "csv", {res.table_name: sources[res.table_name].schema})
        m = compare.matching_rows(sources[res.table_name], back[res.table_name]).first()
        rows.append((res.table_name, res.row_count, m["rows_matching"]))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_matching bigint")


# Raw zone listing.

def raw_zone_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return landing.raw_zone_inventory(read_listing(spark, folder))


def raw_zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    return landing.raw_zone_totals(read_listing(spark, folder))


def raw_zone_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return landing.raw_zone_by_table(read_listing(spark, folder))


# Streaming upkeep: the export folder is read as a stream of files; results
# and checkpoints go to fresh folders under the shared checkpoint folder.

def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """An export as a stream. Spark streams folders only, so a single file is picked from the one it lies in."""
    path = shop_export_paths(folder)[table]
    if lake_fs.is_file(spark, path):
        return maintained.read_stream(spark, folder, table, file_glob=f"shop_{table}.parquet")
    return maintained.read_stream(spark, path, table)


def _places(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def monthly_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "monthly-sales-stream")
    maintained.maintain_monthly_sales(_stream(spark, folder, "orders"), table, ckpt)
    return maintained.read_monthly_sales(spark, table)


def customer_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "customer-metrics-stream")
    maintained.maintain_customer_metrics(_stream(spark, folder, "orders"), table, ckpt)
    return maintained.read_customer_metrics(spark, table, customers_clean(spark, folder))


def product_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "product-metrics-stream")
    maintained.maintain_product_metrics(_stream(spark, folder, "order_items"), table, ckpt)
    return maintained.read_product_metrics(spark, table, products_clean(spark, folder))


def rating_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "rating-counts-stream")
    maintained.maintain_rating_counts(_stream(spark, folder, "reviews"), table, ckpt)
    return maintained.read_rating_counts(spark, table)


def weekly_revenue_sliding(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "weekly-revenue")
    maintained.maintain_weekly_revenue(_stream(spark, folder, "orders"), table, ckpt)
    return maintained.read_weekly_revenue(spark, table)


def daily_revenue_watermark(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "daily-revenue")
    maintained.append_daily_revenue(_stream(spark, folder, "orders"), table, ckpt)
    return spark.read.parquet(table)


def orders_clean_stream(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "orders-clean-stream")
    maintained.append_clean_orders(_stream(spark, folder, "orders"), table, ckpt)
    return spark.read.parquet(table)


def orders_latest_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _places(spark, "orders-latest-stream")
    maintained.upsert_latest_orders(_stream(spark, folder, "orders"), table, ckpt)
    return upsert.read_latest_orders(spark, table)


def customer_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over the cleaned order rows as landed by the order stream."""
    return sessions.order_sessions(orders_clean_stream(spark, folder))


def late_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.late_order_rows(with_arrival_order(read_export(spark, folder, "orders")))


# Learned models.

def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    examples = learning.rating_examples(
        dedup.reviews_once(reviews_clean(spark, folder)),
        dedup.first_catalogue_row(products_clean(spark, folder)),
        customers_dedup(spark, folder),
    )
    return learning.rating_prediction(examples)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    strength = learning.purchase_strength(
        order_items_dedup(spark, folder), orders_latest(spark, folder), dedup.reviews_once(reviews_clean(spark, folder))
    )
    return learning.product_recommendations(strength)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return learning.customer_segments(customers.one_row_per_customer(customer_metrics(spark, folder)))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.monthly_revenue_forecast(monthly_sales(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return learning.dated_customer_history(read_customer_exports(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return learning.segment_profile(customer_segments(spark, folder))


# Single steps of the refresh, one job each: the raw column beside the
# cleaned one, or the intermediate table a metric is built from.

def normalize_email(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_export(spark, folder, "customers")
    return raw.select("customer_id", F.col("email").alias("raw_email"), strip(F.lower(na_to_null("email"))).alias("email"))


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_export(spark, folder, "products")
    return raw.select("product_id", F.col("product_name").alias("raw_product_name"),
                      strip(na_to_null("product_name")).alias("product_name"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_export(spark, folder, "orders")
    return raw.select("order_id", F.col("order_date").alias("raw_order_date"),
                      parse_iso_timestamp(na_to_null("order_date"), "order_date").alias("order_date"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_export(spark, folder, "orders")
    return raw.select("order_id", F.col("total_amount").alias("raw_total_amount"),
                      parse_number(na_to_null("total_amount")).alias("total_amount"))


def customer_age(spark: SparkSession, folder: str) -> DataFrame:
    return customers_clean(spark, folder).select("customer_id", "date_of_birth", "age")


def age_group(spark: SparkSession, folder: str) -> DataFrame:
    return customers_clean(spark, folder).select("customer_id", "age", "age_group")


def price_category(spark: SparkSession, folder: str) -> DataFrame:
    return products_clean(spark, folder).select("product_id", "price", "price_category")


def order_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return orders_clean(spark, folder).select("order_id", "order_date", "order_month", "order_year")


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    return order_items_clean(spark, folder).select("order_item_id", "quantity", "unit_price", "total_price")


def rating_category(spark: SparkSession, folder: str) -> DataFrame:
    return reviews_clean(spark, folder).select("review_id", "rating", "rating_category")


def round_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue as the exact decimal sum beside its half-to-even cents."""
    df = orders_clean(spark, folder).where(F.col("order_year").isNotNull())
    sums = df.groupBy("order_year", "order_month").agg(exact_sum_decimal("total_amount").alias("_exact"), outlier_sum("total_amount").alias("_outliers"))
    total = round_total("_exact", "_outliers")
    exact = F.when(F.col("_outliers").isNull(), F.col("_exact").cast("string")).otherwise(total.cast("string"))
    return sums.select("order_year", "order_month", exact.alias("exact_revenue"), total.alias("total_revenue"))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that can be grouped by customer (null customer ids dropped)."""
    return orders_clean(spark, folder).where(F.col("customer_id").isNotNull())


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_order_totals(orders_clean(spark, folder))


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_sales_totals(order_items_clean(spark, folder))


def sort_by_group_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer metrics in ascending key order, as the metric sink writes them."""
    return customer_metrics(spark, folder).orderBy(*metrics.METRIC_SORT_KEYS["customer_metrics"])


def write_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_shop_exports(spark, folder)
    run = refresh.refresh(spark, raw, scratch_path(spark, "lake"), only=refresh.CLEAN_OUTPUTS)
    return run.report(spark)


def write_metric_tables(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_shop_exports(spark, folder)
    run = refresh.refresh(spark, raw, scratch_path(spark, "lake"), only=refresh.METRIC_OUTPUTS)
    return run.report(spark)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_return_rates(order_items_dedup(spark, folder), orders_latest(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_method_mix(orders_latest(spark, folder))


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return learning.recommendation_hit_rate(
        order_items_dedup(spark, folder), orders_latest(spark, folder), dedup.reviews_once(reviews_clean(spark, folder))
    )


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.linked_customers(customers_clean(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_restatement(orders_clean(spark, folder))


def missing_daily_drops(spark: SparkSession, folder: str) -> DataFrame:
    return landing.missing_daily_drops(read_listing(spark, folder))


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.complaint_words(reviews_clean(spark, folder), products_clean(spark, folder))


def verified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.verified_reviews(dedup.reviews_once(reviews_clean(spark, folder)), orders_latest(spark, folder), order_items_dedup(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return learning.forecast_backtest(monthly_sales(spark, folder))


def repurchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return learning.repurchase_prediction(orders_latest(spark, folder))


def order_handling_times(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.order_handling_times(orders_clean(spark, folder))


def revenue_by_residence(spark: SparkSession, folder: str) -> DataFrame:
    return residence.revenue_by_residence(orders_latest(spark, folder), customer_history_scd2(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.product_demand_forecast(order_items_dedup(spark, folder), orders_latest(spark, folder))


def pseudonymous_export(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The exported customers; without a ``secret`` a new one is drawn, so that keys match within this export only."""
    clean = {table: _clean(spark, folder, table) for table in RAW_TABLES}
    paths = pseudonyms.export_pseudonymous(spark, clean, secret or secrets.token_hex(32), scratch_path(spark, "analysts"))
    return spark.read.parquet(paths["customers"])
