"""Sales analytics over orders and order lines: funnels, trends, rollups,
the enriched fact table, baskets, value bands and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_money_sum, exact_sum_decimal, order_value_band, outlier_sum, round_money
from tillroll.functions import sql as q
from tillroll.operators import dedup
from tillroll.operators.ranking import value_ranks
from tillroll.operators.reference_sql import with_views


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def monthly_sales_current_orders(orders_latest: DataFrame) -> DataFrame:
    """Monthly revenue counting each order once, by its latest version."""
    return _dated(orders_latest).groupBy("order_year", "order_month").agg(
        exact_money_sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(F.col("status") == "cancelled", True)).alias("cancelled_count"),
    )


def revenue_restatement(orders_clean: DataFrame) -> DataFrame:
    """Each month's net revenue as known at its end, beside what is known now.

    Cancelled and returned orders bring nothing. What was known is each order's
    latest version among the rows exported before the month was over. An order is
    looked at again only for the months that any of its versions is dated in.
    """
    rows = orders_clean.where(F.col("order_id").isNotNull())
    month = F.to_date(F.date_trunc("month", "order_date"))
    versions = rows.select(*dedup.ORDER_COLUMNS, month.alias("month"))
    months = versions.where(F.col("month").isNotNull()).select("order_id", F.col("month").alias("seen_in")).distinct()
    early = F.to_timestamp_ntz(F.col("updated_at")) < F.add_months("seen_in", 1).cast("timestamp_ntz")
    known = versions.join(months, "order_id").where(early).groupBy("order_id", "seen_in")
    picked = F.min_by(F.struct("month", "total_amount", "status"), F.struct(*dedup.version_order(versions))).alias("v")
    reported = known.agg(picked).where("v.month = seen_in").select("v.*", F.lit(True).alias("then"))
    current = versions.groupBy("order_id").agg(picked).select("v.*", F.lit(False).alias("then")).where("month IS NOT NULL")
    net = ~F.coalesce(F.col("status").isin("cancelled", "returned"), F.lit(False))
    both = reported.unionAll(current).groupBy("month")
    side = lambda then: F.when(net & (F.col("then") == then), F.col("total_amount"))
    found = both.agg(
        exact_money_sum(side(True)).alias("reported_revenue"), exact_money_sum(side(False)).alias("current_revenue"),
        F.count_if(net & F.col("then")).alias("reported_orders"), F.count_if(net & ~F.col("then")).alias("current_orders"),
    )
    change = round_money(F.col("current_revenue") - F.col("reported_revenue"))
    return found.select(
        F.year("month").alias("order_year"), F.month("month").alias("order_month"),
        "reported_revenue", "current_revenue", change.alias("change"), "reported_orders", "current_orders",
    )


def order_status_funnel(orders_latest: DataFrame) -> DataFrame:
    """Orders and revenue per month and current status, with the month share."""
    per = _dated(orders_latest).groupBy("order_year", "order_month", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum("total_amount").alias("revenue"),
    )
    # The month total is a window over the aggregated (month, status) rows.
    month = Window.partitionBy("order_year", "order_month")
    return per.withColumn("share", F.col("orders") / F.sum("orders").over(month))


def monthly_revenue_trend(monthly_sales: DataFrame) -> DataFrame:
    """Monthly revenue with running total and month-over-month growth.

    Runs over the monthly table (one row per month), which stays small.
    """
    w = Window.orderBy("order_year", "order_month")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    df = monthly_sales.select(
        "order_year", "order_month", "total_revenue",
        round_money(F.sum(F.col("total_revenue").cast("decimal(38,6)")).over(running)).alias("cumulative_revenue"),
        F.lag("total_revenue").over(w).alias("prev_revenue"),
    )
    growth = F.when(F.col("prev_revenue") != 0, (F.col("total_revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return df.withColumn("growth", growth)


def sales_rollup(orders_clean: DataFrame) -> DataFrame:
    """Revenue at month, year and overall level in one result (ROLLUP)."""
    df = _dated(orders_clean)
    rolled = df.rollup("order_year", "order_month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("order_rows"),
        exact_money_sum("total_amount").alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "order_year", "order_month", "order_rows", "revenue")


def enriched_order_lines(
    order_items_dedup: DataFrame,
    orders_latest: DataFrame,
    first_catalogue_row: DataFrame,
    customers_dedup: DataFrame,
) -> DataFrame:
    """Every order line with its order, product and customer attributes.

    All joins are left joins on unique keys (one dimension row per key), so
    the line count never changes. The catalogue and customer dimensions are
    left to the planner: broadcast when they are small, shuffled otherwise.
    """
    orders = orders_latest.select("order_id", "order_date", "customer_id", "status")
    products = first_catalogue_row.select("product_id", "product_name", "category", "price_category")
    customers = customers_dedup.select("customer_id", "age_group")
    lines = order_items_dedup.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price"
    )
    return (
        lines.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            "order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price",
            "order_date", "customer_id", "status", "product_name", "category", "price_category", "age_group",
        )
    )


def write_enriched_order_lines(enriched: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write the fact table partitioned by order year and month (undated
    lines land in the null partition), so month filters prune files.

    Rows are range-partitioned on (year, month, line id) first: each task
    then writes one or two month folders, a busy month spreads over several
    tasks, and the file count stays near the task count instead of tasks
    times months.
    """
    spark = enriched.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        enriched.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
        .repartitionByRange(n, "order_year", "order_month", "order_item_id")
        .write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path)
    )


def category_month_revenue(enriched_order_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per category and month."""
    df = enriched_order_lines.where(F.col("order_date").isNotNull()).select(
        "category", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        "quantity", "total_price",
    )
    return df.groupBy("category", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_money_sum("quantity").alias("units"),
        exact_money_sum("total_price").alias("revenue"),
    )


def basket_size_by_month(orders_latest: DataFrame, order_items_dedup: DataFrame) -> DataFrame:
    """Average lines and units per order per month (orders with lines only)."""
    per_order = order_items_dedup.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        exact_sum_decimal("quantity").alias("_units"),
        outlier_sum("quantity").alias("_outliers"),
    )
    df = _dated(orders_latest).select("order_id", "order_year", "order_month").join(per_order, "order_id", "inner")
    agg = df.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("long").alias("lines"),
        (F.sum("_units").cast("double") + F.coalesce(F.sum("_outliers"), F.lit(0.0))).alias("units"),
    )
    return agg.select(
        "order_year", "order_month", "orders", "lines",
        "units",
        (F.col("lines") / F.col("orders")).alias("avg_lines"),
        (F.col("units") / F.col("orders")).alias("avg_units"),
    )


def order_value_bands(orders_latest: DataFrame) -> DataFrame:
    """Orders and revenue per year and order value band."""
    df = _dated(orders_latest).withColumn("band", order_value_band(F.col("total_amount")))
    return df.groupBy("order_year", "band").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum("total_amount").alias("revenue"),
    )


def order_amount_percentiles(orders_latest: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of order totals per year.

    The value at 1-based position ceil(p * n) is the smallest amount whose
    count of rows ranked at or before it reaches ceil(p * n). Ranks come from
    range-split windows; the final pick is a per-year aggregation.
    """
    df = _dated(orders_latest).where(F.col("total_amount").isNotNull()).select("order_year", "total_amount")
    per_value = value_ranks(df, "total_amount", ["order_year"]).select(
        "order_year", F.col("_v").alias("total_amount"), "_n", "_before"
    )
    sizes = per_value.groupBy("order_year").agg(F.sum("_n").cast("long").alias("orders"))
    j = per_value.join(sizes, "order_year", "inner")
    picks = []
    for p in probs:
        target = F.ceil(F.lit(p).cast("decimal(10,6)") * F.col("orders"))
        hit = (F.col("_before") < target) & (F.col("_before") + F.col("_n") >= target)
        name = f"p{int(round(p * 100))}"
        picks.append(F.min(F.when(hit, F.col("total_amount"))).alias(name))
    out = j.groupBy("order_year").agg(
        F.first("orders").alias("orders"), *picks,
        F.min("total_amount").alias("min_amount"), F.max("total_amount").alias("max_amount"),
    )
    return out


def product_return_rates(order_items_dedup: DataFrame, orders_latest: DataFrame) -> DataFrame:
    """Per product: lines sold, lines in returned and cancelled orders, and
    the return rate, by each order's current status."""
    lines = order_items_dedup.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "total_price"
    )
    df = lines.join(orders_latest.select("order_id", "status"), "order_id", "inner")
    agg = df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "returned", True)).alias("returned_lines"),
        F.count(F.when(F.col("status") == "cancelled", True)).alias("cancelled_lines"),
        exact_money_sum(F.when(F.col("status") == "returned", F.col("total_price"))).alias("returned_revenue"),
    )
    return agg.withColumn("return_rate", F.col("returned_lines") / F.col("lines"))


def payment_method_mix(orders_latest: DataFrame) -> DataFrame:
    """Orders and revenue per month and payment method (case folded, missing
    as 'unknown'), with the method's share of the month's orders."""
    method = F.coalesce(F.lower(F.col("payment_method")), F.lit("unknown"))
    per = _dated(orders_latest).withColumn("payment_method", method).groupBy(
        "order_year", "order_month", "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum("total_amount").alias("revenue"),
    )
    month = Window.partitionBy("order_year", "order_month")
    return per.withColumn("share", F.col("orders") / F.sum("orders").over(month))


# Reference SQL (DuckDB).

MONTHLY_SALES_CURRENT_ORDERS_SQL = with_views(f"""
SELECT order_year, order_month, {q.money_sum('total_amount')} AS total_revenue, count(*) AS order_count,
       count(CASE WHEN status = 'cancelled' THEN 1 END) AS cancelled_count
FROM orders_latest WHERE order_date IS NOT NULL GROUP BY order_year, order_month
""", "orders_latest")

ORDER_STATUS_FUNNEL_SQL = with_views(f"""
SELECT order_year, order_month, status, orders, revenue,
       orders / sum(orders) OVER (PARTITION BY order_year, order_month) AS share
FROM (SELECT order_year, order_month, status, count(*) AS orders, {q.money_sum('total_amount')} AS revenue
      FROM orders_latest WHERE order_date IS NOT NULL GROUP BY order_year, order_month, status)
""", "orders_latest")

MONTHLY_REVENUE_TREND_SQL = with_views(f"""
SELECT order_year, order_month, total_revenue,
       {q.round_even('sum(CAST(total_revenue AS DECIMAL(38,6))) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS cumulative_revenue,
       lag(total_revenue) OVER (ORDER BY order_year, order_month) AS prev_revenue,
       CASE WHEN lag(total_revenue) OVER (ORDER BY order_year, order_month) <> 0
            THEN (total_revenue - lag(total_revenue) OVER (ORDER BY order_year, order_month))
                 / lag(total_revenue) OVER (ORDER BY order_year, order_month) END AS growth
FROM monthly_sales
""", "monthly_sales")

SALES_ROLLUP_SQL = with_views(f"""
SELECT CASE grouping(order_year, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       order_year, order_month, count(*) AS order_rows, {q.money_sum('total_amount')} AS revenue
FROM orders_clean WHERE order_date IS NOT NULL
GROUP BY ROLLUP (order_year, order_month)
""", "orders_clean")

ENRICHED_ORDER_LINES_SQL_BODY = """
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.total_price,
       o.order_date, o.customer_id, o.status, p.product_name, p.category, p.price_category, c.age_group
FROM order_items_dedup l
LEFT JOIN orders_latest o ON o.order_id = l.order_id
LEFT JOIN first_catalogue_row p ON p.product_id = l.product_id
LEFT JOIN customers_dedup c ON c.customer_id = o.customer_id
"""

ENRICHED_ORDER_LINES_SQL = with_views(
    ENRICHED_ORDER_LINES_SQL_BODY, "order_items_dedup", "orders_latest", "first_catalogue_row", "customers_dedup"
)

CATEGORY_MONTH_REVENUE_SQL = with_views(f"""
SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS lines, {q.money_sum('quantity')} AS units, {q.money_sum('total_price')} AS revenue
FROM ({ENRICHED_ORDER_LINES_SQL_BODY}) WHERE order_date IS NOT NULL
GROUP BY category, year(order_date), month(order_date)
""", "order_items_dedup", "orders_latest", "first_catalogue_row", "customers_dedup")

BASKET_SIZE_BY_MONTH_SQL = with_views(f"""
SELECT o.order_year, o.order_month, count(*) AS orders, CAST(sum(l.n) AS BIGINT) AS lines,
       CAST(sum(l.u) AS DOUBLE) AS units, sum(l.n) / count(*) AS avg_lines, CAST(sum(l.u) AS DOUBLE) / count(*) AS avg_units
FROM orders_latest o
JOIN (SELECT order_id, count(*) AS n, {q.exact_sum('quantity')} AS u FROM order_items_dedup
      WHERE order_id IS NOT NULL GROUP BY order_id) l ON l.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_year, o.order_month
""", "orders_latest", "order_items_dedup")

ORDER_VALUE_BANDS_SQL = with_views(f"""
SELECT order_year, band, count(*) AS orders, {q.money_sum('total_amount')} AS revenue
FROM (SELECT *, CASE WHEN total_amount IS NULL THEN 'unknown' WHEN total_amount < 0 THEN 'refund'
                     WHEN total_amount < 25 THEN '0-25' WHEN total_amount < 50 THEN '25-50'
                     WHEN total_amount < 100 THEN '50-100' WHEN total_amount < 250 THEN '100-250'
                     ELSE '250+' END AS band
      FROM orders_latest WHERE order_date IS NOT NULL)
GROUP BY order_year, band
""", "orders_latest")

ORDER_AMOUNT_PERCENTILES_SQL = with_views("""
SELECT order_year, count(*) AS orders,
       min(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN total_amount END) AS p50,
       min(CASE WHEN rn = CAST(ceil(0.9 * n) AS BIGINT) THEN total_amount END) AS p90,
       min(CASE WHEN rn = CAST(ceil(0.99 * n) AS BIGINT) THEN total_amount END) AS p99,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM (SELECT order_year, total_amount, row_number() OVER (PARTITION BY order_year ORDER BY total_amount) AS rn,
             count(*) OVER (PARTITION BY order_year) AS n
      FROM orders_latest WHERE order_date IS NOT NULL AND total_amount IS NOT NULL)
GROUP BY order_year
""", "orders_latest")

PRODUCT_RETURN_RATES_SQL = with_views(f"""
SELECT l.product_id, count(*) AS lines,
       count(CASE WHEN o.status = 'returned' THEN 1 END) AS returned_lines,
       count(CASE WHEN o.status = 'cancelled' THEN 1 END) AS cancelled_lines,
       {q.money_sum("CASE WHEN o.status = 'returned' THEN l.total_price END")} AS returned_revenue,
       count(CASE WHEN o.status = 'returned' THEN 1 END) / count(*) AS return_rate
FROM order_items_dedup l JOIN orders_latest o ON o.order_id = l.order_id
WHERE l.product_id IS NOT NULL
GROUP BY l.product_id
""", "order_items_dedup", "orders_latest")

PAYMENT_METHOD_MIX_SQL = with_views(f"""
SELECT order_year, order_month, payment_method, orders, revenue,
       orders / sum(orders) OVER (PARTITION BY order_year, order_month) AS share
FROM (SELECT order_year, order_month, coalesce(lower(payment_method), 'unknown') AS payment_method,
             count(*) AS orders, {q.money_sum('total_amount')} AS revenue
      FROM orders_latest WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
""", "orders_latest")

REVENUE_RESTATEMENT_SQL = with_views(f"""
SELECT * FROM (
  WITH months AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM orders_clean WHERE order_date IS NOT NULL),
  known AS (
    SELECT m, o.*, row_number() OVER (PARTITION BY m, order_id ORDER BY CAST(updated_at AS TIMESTAMP) DESC,
             status NULLS FIRST, payment_method NULLS FIRST, total_amount NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST) AS rn
    FROM months JOIN orders_clean o ON CAST(o.updated_at AS TIMESTAMP) < m + INTERVAL 1 MONTH WHERE order_id IS NOT NULL),
  views AS (
    SELECT order_year, order_month, total_amount, status, true AS past FROM known WHERE rn = 1 AND date_trunc('month', order_date) = m
    UNION ALL SELECT order_year, order_month, total_amount, status, false FROM orders_latest WHERE order_date IS NOT NULL),
  net AS (SELECT *, status IS NULL OR status NOT IN ('cancelled', 'returned') AS counts FROM views)
  SELECT order_year, order_month,
         {q.money_sum('CASE WHEN past AND counts THEN total_amount END')} AS reported_revenue,
         {q.money_sum('CASE WHEN NOT past AND counts THEN total_amount END')} AS current_revenue,
         round(current_revenue - reported_revenue, 2) AS change,
         count(*) FILTER (past AND counts) AS reported_orders, count(*) FILTER (NOT past AND counts) AS current_orders
  FROM net GROUP BY order_year, order_month)
""", "orders_latest")
