"""Deduplicated views of the raw exports.

Exports repeat rows: orders come in several versions, customers are
re-exported with a different email, order lines are re-delivered and the
catalogue holds exact copies. Each view here picks one row per key with a
deterministic rule, as one grouped aggregation (the smallest struct), so
duplicates collapse map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import ntz_literal
from tillroll.operators.cleaning import with_clean_views

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_date", "total_amount", "status",
    "payment_method", "updated_at", "order_month", "order_year",
)


def _pick_first(df: DataFrame, key: str, order: list[Column], keep: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is smallest.

    The other columns follow those of ``order`` in one struct, so each value is
    shuffled once and equal orders are settled by what is left.
    """
    ordered = df.select(*order).columns
    rest = [F.col(c) for c in keep if c != key and c not in ordered]
    aggs = [F.min(F.struct(*order, *rest)).alias("_row")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    picked = df.groupBy(key).agg(*aggs)
    return picked.select(*[F.col(key if c == key else f"_row.{c}").alias(c) for c in keep], *(extra or {}).keys())


def version_order(df: DataFrame) -> list[Column]:
    """Newest ``updated_at`` first, then status, payment method, amount,
    customer and order date ascending (nulls first)."""
    updated = F.to_timestamp_ntz(F.col("updated_at"))
    epoch = ntz_literal(dt.datetime(1970, 1, 1))
    return [
        F.timestamp_diff("MICROSECOND", updated, epoch).alias("_newest"),
        F.col("status"), F.col("payment_method"), F.col("total_amount"),
        F.col("customer_id"), F.col("order_date"),
    ]


def orders_latest(orders_clean: DataFrame, with_count: bool = True) -> DataFrame:
    """The latest exported version of each order, with its row count.

    Rows without an order id are dropped. ``version_count`` counts every
    input row of the order, exact copies included.
    """
    df = orders_clean.where(F.col("order_id").isNotNull())
    keep = [c for c in ORDER_COLUMNS if c != "order_id"]
    picked = _pick_first(
        df, "order_id", version_order(df), ["order_id"] + keep,
        {"version_count": F.count(F.lit(1))} if with_count else None,
    )
    return picked


def customers_dedup(customers_clean: DataFrame) -> DataFrame:
    """One row per customer id, preferring a usable email.

    Order: non-empty email first, then the smallest email, then the other
    columns ascending with nulls first. ``record_count`` counts input rows.
    """
    cols = customers_clean.columns
    others = [c for c in cols if c not in ("customer_id", "email")]
    order = [
        F.when(F.col("email").isNotNull() & (F.col("email") != ""), 0).otherwise(1).alias("_unusable"),
        F.col("email"),
        *[F.col(c) for c in others],
    ]
    return _pick_first(customers_clean, "customer_id", order, cols, {"record_count": F.count(F.lit(1))})


def order_items_dedup(order_items_clean: DataFrame) -> DataFrame:
    """One row per order line id; copies collapse, the smallest row wins."""
    cols = order_items_clean.columns
    order = [F.col(c) for c in ("order_id", "product_id", "line_number", "quantity", "unit_price")]
    return _pick_first(order_items_clean, "order_item_id", order, cols)


def products_dedup(products_clean: DataFrame) -> DataFrame:
    """Exact duplicate catalogue rows kept once; differing rows all kept."""
    return products_clean.dropDuplicates()


def first_catalogue_row(products_clean: DataFrame) -> DataFrame:
    """One catalogue row per product id, without its description: the first by sku, name, category."""
    cols = [c for c in products_clean.columns if c != "description"]
    order = [F.col("sku"), F.col("product_name"), F.col("category")] + [
        F.col(c) for c in cols if c not in ("product_id", "sku", "product_name", "category")
    ]
    return _pick_first(products_clean.where(F.col("product_id").isNotNull()), "product_id", order, cols)


def reviews_once(reviews_clean: DataFrame) -> DataFrame:
    """Reviews kept once per review id (rows sharing an id are copies), without their title and text."""
    cols = [c for c in reviews_clean.columns if c not in ("review_text", "title")]
    order = [F.col(c) for c in cols if c != "review_id"]
    return _pick_first(reviews_clean, "review_id", order, cols)


ORDERS_LATEST_SQL_BODY = f"""
SELECT order_id, customer_id, order_date, total_amount, status, payment_method, updated_at,
       order_month, order_year, version_count
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS version_count,
             row_number() OVER (PARTITION BY order_id ORDER BY CAST(updated_at AS TIMESTAMP) DESC,
                 status NULLS FIRST, payment_method NULLS FIRST, total_amount NULLS FIRST,
                 customer_id NULLS FIRST, order_date NULLS FIRST) AS rn
      FROM orders_clean WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

ORDERS_LATEST_SQL = with_clean_views(ORDERS_LATEST_SQL_BODY, "orders_clean")

CUSTOMERS_DEDUP_SQL_BODY = """
SELECT customer_id, first_name, last_name, email, phone, date_of_birth, registration_date,
       city, country_code, age, age_group, record_count
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS record_count,
             row_number() OVER (PARTITION BY customer_id ORDER BY
                 CASE WHEN email IS NOT NULL AND email <> '' THEN 0 ELSE 1 END, email NULLS FIRST,
                 first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST,
                 date_of_birth NULLS FIRST, registration_date NULLS FIRST, city NULLS FIRST,
                 country_code NULLS FIRST, age NULLS FIRST, age_group NULLS FIRST) AS rn
      FROM customers_clean)
WHERE rn = 1
"""

CUSTOMERS_DEDUP_SQL = with_clean_views(CUSTOMERS_DEDUP_SQL_BODY, "customers_clean")

ORDER_ITEMS_DEDUP_SQL_BODY = """
SELECT order_item_id, order_id, product_id, line_number, quantity, unit_price, total_price
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY order_id NULLS FIRST,
                 product_id NULLS FIRST, line_number NULLS FIRST, quantity NULLS FIRST,
                 unit_price NULLS FIRST) AS rn
      FROM order_items_clean)
WHERE rn = 1
"""

ORDER_ITEMS_DEDUP_SQL = with_clean_views(ORDER_ITEMS_DEDUP_SQL_BODY, "order_items_clean")

PRODUCTS_DEDUP_SQL = with_clean_views("SELECT DISTINCT * FROM products_clean", "products_clean")
