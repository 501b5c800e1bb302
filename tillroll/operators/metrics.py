"""The three metric tables of the nightly refresh.

Each aggregates first and joins the (much smaller) aggregate to its
dimension afterwards, so the shuffle carries one partial row per key and
partition instead of every fact row. Group keys that are null form no group.
Money sums are exact decimals rounded half to even at two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_money_sum, exact_sum_decimal, outlier_sum, round_mean, round_total
from tillroll.functions import sql as q
from tillroll.operators.cleaning import with_clean_views

CUSTOMER_METRICS_COLUMNS = (
    "customer_id", "total_spent", "order_count", "ave_order_value",
    "first_order", "last_order", "age_group",
)
PRODUCT_METRICS_COLUMNS = (
    "product_id", "total_quantity_sold", "total_revenue", "number_of_orders",
    "product_name", "category", "price",
)
MONTHLY_SALES_COLUMNS = ("order_year", "order_month", "total_revenue", "order_count")

# Sort keys of each metric table when it is written.
METRIC_SORT_KEYS: dict[str, tuple[str, ...]] = {
    "customer_metrics": ("customer_id",),
    "product_metrics": ("product_id",),
    "monthly_sales": ("order_year", "order_month"),
}


def customer_order_totals(orders_clean: DataFrame) -> DataFrame:
    """Per customer: exact spend, amount count, mean, first and last order."""
    n = F.count("total_amount")
    return (
        orders_clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            exact_sum_decimal("total_amount").alias("_spent"),
            outlier_sum("total_amount").alias("_outliers"),
            n.alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .select(
            "customer_id",
            round_total("_spent", "_outliers").alias("total_spent"),
            "order_count",
            round_mean("_spent", "_outliers", "order_count").alias("ave_order_value"),
            "first_order",
            "last_order",
        )
    )


def customer_metrics(customers_clean: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Customer lifetime value with age group.

    Inner join after aggregation: customers without orders and orders of
    unknown customers give no row; a customer listed k times gives k rows.
    """
    totals = customer_order_totals(orders_clean)
    dim = customers_clean.select("customer_id", "age_group")
    return totals.join(dim, "customer_id", "inner").select(*CUSTOMER_METRICS_COLUMNS)


def product_sales_totals(order_items_clean: DataFrame) -> DataFrame:
    """Per product: exact units and revenue, and the number of lines with an order id."""
    return (
        order_items_clean.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            exact_money_sum("quantity").alias("total_quantity_sold"),
            exact_money_sum("total_price").alias("total_revenue"),
            F.count("order_id").alias("number_of_orders"),
        )
    )


def product_metrics(products_clean: DataFrame, order_items_clean: DataFrame) -> DataFrame:
    """Product performance with catalogue name, category and price."""
    totals = product_sales_totals(order_items_clean)
    dim = products_clean.select("product_id", "product_name", "category", "price")
    return totals.join(dim, "product_id", "inner").select(*PRODUCT_METRICS_COLUMNS)


def monthly_sales(orders_clean: DataFrame) -> DataFrame:
    """Revenue and order-row count per calendar month of all dated orders."""
    return (
        orders_clean.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            exact_money_sum("total_amount").alias("total_revenue"),
            F.count("order_id").alias("order_count"),
        )
        .select(*MONTHLY_SALES_COLUMNS)
    )


CUSTOMER_METRICS_SQL_BODY = f"""
SELECT t.customer_id, {q.round_even('t.spent')} AS total_spent, t.order_count,
       {q.round_even_ratio('t.spent', 't.order_count')} AS ave_order_value,
       t.first_order, t.last_order, c.age_group
FROM (SELECT customer_id, {q.exact_sum('total_amount')} AS spent, count(total_amount) AS order_count,
             min(order_date) AS first_order, max(order_date) AS last_order
      FROM orders_clean WHERE customer_id IS NOT NULL GROUP BY customer_id) t
JOIN customers_clean c ON c.customer_id = t.customer_id
"""
CUSTOMER_METRICS_SQL = with_clean_views(CUSTOMER_METRICS_SQL_BODY, "orders_clean", "customers_clean")

PRODUCT_METRICS_SQL_BODY = f"""
SELECT t.product_id, t.total_quantity_sold, t.total_revenue, t.number_of_orders,
       p.product_name, p.category, p.price
FROM (SELECT product_id, {q.money_sum('quantity')} AS total_quantity_sold,
             {q.money_sum('total_price')} AS total_revenue, count(order_id) AS number_of_orders
      FROM order_items_clean WHERE product_id IS NOT NULL GROUP BY product_id) t
JOIN products_clean p ON p.product_id = t.product_id
"""
PRODUCT_METRICS_SQL = with_clean_views(PRODUCT_METRICS_SQL_BODY, "order_items_clean", "products_clean")

MONTHLY_SALES_SQL_BODY = f"""
SELECT order_year, order_month, {q.money_sum('total_amount')} AS total_revenue,
       count(order_id) AS order_count
FROM orders_clean WHERE order_year IS NOT NULL
GROUP BY order_year, order_month
"""
MONTHLY_SALES_SQL = with_clean_views(MONTHLY_SALES_SQL_BODY, "orders_clean")
