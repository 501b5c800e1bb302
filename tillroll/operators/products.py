"""Product analytics: category and price-band sales, top sellers, ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_money_sum, price_category
from tillroll.functions import sql as q
from tillroll.operators.reference_sql import with_views


def metrics_once(product_metrics: DataFrame) -> DataFrame:
    """Product metrics with identical repeated rows kept once."""
    return product_metrics.dropDuplicates()


def category_sales(product_metrics: DataFrame) -> DataFrame:
    """Products, units, revenue and lines per category as written."""
    return metrics_once(product_metrics).groupBy("category").agg(
        F.count_distinct("product_id").alias("products"),
        exact_money_sum("total_quantity_sold").alias("units"),
        exact_money_sum("total_revenue").alias("revenue"),
        F.sum("number_of_orders").cast("long").alias("lines"),
    )


def price_band_sales(product_metrics: DataFrame) -> DataFrame:
    """Products, units and revenue per catalogue price band."""
    df = metrics_once(product_metrics).withColumn("price_category", price_category(F.col("price")))
    return df.groupBy("price_category").agg(
        F.count_distinct("product_id").alias("products"),
        exact_money_sum("total_quantity_sold").alias("units"),
        exact_money_sum("total_revenue").alias("revenue"),
    )


def top_products_per_category(product_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue in each category.

    A ``row_number() <= n`` filter lets Spark cut each partition to its
    local top n per category before the shuffle.
    """
    w = Window.partitionBy("category").orderBy(
        F.col("total_revenue").desc(), F.col("product_id").asc(), F.col("product_name").asc_nulls_first()
    )
    ranked = metrics_once(product_metrics).withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n).select(
        "category", "position", "product_id", "product_name", "total_revenue", "total_quantity_sold"
    )


def product_rating_summary(reviews_once: DataFrame, product_metrics: DataFrame) -> DataFrame:
    """Per reviewed product: counts, mean rating, bands and sales revenue."""
    rev = reviews_once.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating_category") == "Excellent", True)).alias("excellent"),
        F.count(F.when(F.col("rating_category") == "Poor", True)).alias("poor"),
    )
    sales = product_metrics.groupBy("product_id").agg(F.max("total_revenue").alias("total_revenue"))
    return rev.join(sales, "product_id", "left").select(
        "product_id", "reviews", "rated", "avg_rating", "excellent", "poor", "total_revenue"
    )


# Reference SQL (DuckDB).

CATEGORY_SALES_SQL = with_views(f"""
SELECT category, count(DISTINCT product_id) AS products, {q.money_sum('total_quantity_sold')} AS units,
       {q.money_sum('total_revenue')} AS revenue, CAST(sum(number_of_orders) AS BIGINT) AS lines
FROM (SELECT DISTINCT * FROM product_metrics) GROUP BY category
""", "product_metrics")

PRICE_BAND_SALES_SQL = with_views(f"""
SELECT {q.price_category('price')} AS price_category, count(DISTINCT product_id) AS products,
       {q.money_sum('total_quantity_sold')} AS units, {q.money_sum('total_revenue')} AS revenue
FROM (SELECT DISTINCT * FROM product_metrics) GROUP BY 1
""", "product_metrics")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_views("""
SELECT category, position, product_id, product_name, total_revenue, total_quantity_sold
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id,
             product_name NULLS FIRST) AS INTEGER) AS position
      FROM (SELECT DISTINCT * FROM product_metrics))
WHERE position <= 10
""", "product_metrics")

PRODUCT_RATING_SUMMARY_SQL = with_views("""
SELECT r.product_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
       count(CASE WHEN rating_category = 'Excellent' THEN 1 END) AS excellent,
       count(CASE WHEN rating_category = 'Poor' THEN 1 END) AS poor,
       any_value(m.total_revenue) AS total_revenue
FROM reviews_once r
LEFT JOIN (SELECT product_id, max(total_revenue) AS total_revenue FROM product_metrics GROUP BY product_id) m
  ON m.product_id = r.product_id
GROUP BY r.product_id
""", "reviews_once", "product_metrics")
