"""The five table cleaners of the nightly refresh.

Each cleaner keeps every row and every column of its input (unknown columns
pass through in place), turns NA tokens into nulls in text columns, and then
types and enriches the columns the shop's reports rely on. A cleaner only
builds a plan; nothing runs until the result is written or counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    age_group,
    age_in_years,
    parse_dated,
    parse_number,
    price_category,
    rating_category,
    strip,
)
from tillroll.functions import sql as q
from tillroll.functions.numbers import nan_to_null
from tillroll.functions.text import nulls_for_na_tokens

# Columns each raw table must have before it can be cleaned.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "email", "date_of_birth", "registration_date"),
    "products": ("product_id", "product_name", "category", "price"),
    "orders": ("order_id", "customer_id", "order_date", "total_amount"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "reviews": ("review_date", "rating"),
}

# Date columns per raw table; every non-null value must be ISO.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("date_of_birth", "registration_date"),
    "products": (),
    "orders": ("order_date",),
    "order_items": (),
    "reviews": ("review_date",),
}

CLEAN_NAMES: dict[str, str] = {
    "customers": "customers_clean",
    "products": "products_clean",
    "orders": "orders_clean",
    "order_items": "order_items_clean",
    "reviews": "reviews_clean",
}


class MissingColumnsError(ValueError):
    """A raw table lacks a column its cleaner needs."""


def require_columns(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> None:
    needed = tuple(columns if columns is not None else REQUIRED_COLUMNS[table])
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def _number(df: DataFrame, name: str):
    """Lenient number for text columns; NaN to null for numeric ones."""
    dtype = dict(df.dtypes)[name]
    if dtype == "string":
        return parse_number(F.col(name))
    return nan_to_null(F.col(name).cast("double"))


def _dates(table: str, formats: Mapping[str, str] | None) -> dict:
    """The date columns of a raw table, parsed by their format (ISO if not given)."""
    return {c: parse_dated(c, (formats or {}).get(c), f"{table}.{c}") for c in DATE_COLUMNS[table]}


def clean_customers(df: DataFrame, as_of: dt.datetime | None = None, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Normalised email, typed dates, age and age group."""
    require_columns(df, "customers")
    df = nulls_for_na_tokens(df)
    df = df.withColumns({
        "email": strip(F.lower(F.col("email"))),
        **_dates("customers", date_formats),
    })
    df = df.withColumn("age", age_in_years(F.col("date_of_birth"), as_of))
    return df.withColumn("age_group", age_group(F.col("age")))


def clean_products(df: DataFrame) -> DataFrame:
    """Stripped product name, numeric price (junk to null) and price band."""
    require_columns(df, "products")
    df = nulls_for_na_tokens(df)
    df = df.withColumns({
        "product_name": strip(F.col("product_name")),
        "price": _number(df, "price"),
    })
    return df.withColumn("price_category", price_category(F.col("price")))


def clean_orders(df: DataFrame, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Typed order date, numeric amount (junk to null), order month and year."""
    require_columns(df, "orders")
    df = nulls_for_na_tokens(df)
    df = df.withColumns({
        **_dates("orders", date_formats),
        "total_amount": _number(df, "total_amount"),
    })
    return df.withColumns({
        "order_month": F.month("order_date"),
        "order_year": F.year("order_date"),
    })


def clean_order_items(df: DataFrame) -> DataFrame:
    """Numeric quantity and unit price, and the unrounded line total."""
    require_columns(df, "order_items")
    df = nulls_for_na_tokens(df)
    df = df.withColumns({
        "quantity": _number(df, "quantity"),
        "unit_price": _number(df, "unit_price"),
    })
    return df.withColumn("total_price", nan_to_null(F.col("quantity") * F.col("unit_price")))


def clean_reviews(df: DataFrame, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Typed review date, numeric rating (junk to null), rating band."""
    require_columns(df, "reviews")
    df = nulls_for_na_tokens(df)
    df = df.withColumns({
        **_dates("reviews", date_formats),
        "rating": _number(df, "rating"),
    })
    return df.withColumn("rating_category", rating_category(F.col("rating")))


def clean_table(
    table: str, df: DataFrame, as_of: dt.datetime | None = None, date_formats: Mapping[str, str] | None = None
) -> DataFrame:
    """Dispatch to the cleaner of a raw table by its name."""
    if table == "customers":
        return clean_customers(df, as_of, date_formats)
    if table in ("products", "order_items"):
        return {"products": clean_products, "order_items": clean_order_items}[table](df)
    return {"orders": clean_orders, "reviews": clean_reviews}[table](df, date_formats)


def date_check(table: str, df: DataFrame, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """One-row frame that reads every date and key column of a raw table.

    Counting the values forces them to be parsed (a bare row count would be
    pruned), so a bad one raises here, before anything is written. Only these
    columns are read from storage.
    """
    keys = [c for c in df.columns if c.endswith("_id")]
    nulled = nulls_for_na_tokens(df.select(*keys, *DATE_COLUMNS[table]))
    read = [F.count(c).alias(name) for name, c in {**{k: F.col(k) for k in keys}, **_dates(table, date_formats)}.items()]
    return nulled.agg(F.count(F.lit(1)).alias("rows"), *read)


# Reference SQL (DuckDB) of the cleaners over the raw shop tables.

CUSTOMERS_CLEAN_SQL = f"""
SELECT customer_id, {q.na('first_name')} AS first_name, {q.na('last_name')} AS last_name,
       {q.strip('lower(' + q.na('email') + ')')} AS email, {q.na('phone')} AS phone,
       {q.ts(q.na('date_of_birth'))} AS date_of_birth,
       {q.ts(q.na('registration_date'))} AS registration_date,
       {q.na('city')} AS city, {q.na('country_code')} AS country_code,
       CAST(floor(floor(epoch_us(TIMESTAMP '2025-01-01' ) / 86400000000.0
             - epoch_us({q.ts(q.na('date_of_birth'))}) / 86400000000.0) / 365) AS INTEGER) AS age,
       {q.age_group("floor(floor(epoch_us(TIMESTAMP '2025-01-01') / 86400000000.0 - epoch_us(" + q.ts(q.na('date_of_birth')) + ") / 86400000000.0) / 365)")} AS age_group
FROM shop_customers
"""

PRODUCTS_CLEAN_SQL = f"""
SELECT product_id, {q.na('sku')} AS sku, {q.strip(q.na('product_name'))} AS product_name,
       {q.na('category')} AS category, {q.na('brand')} AS brand,
       {q.number(q.na('price'))} AS price,
       weight_kg,
       {q.na('description')} AS description,
       {q.price_category(q.number(q.na('price')))} AS price_category
FROM shop_products
"""

ORDERS_CLEAN_SQL = f"""
SELECT order_id, customer_id, {q.ts(q.na('order_date'))} AS order_date,
       {q.number(q.na('total_amount'))} AS total_amount,
       {q.na('status')} AS status, {q.na('payment_method')} AS payment_method,
       {q.na('updated_at')} AS updated_at,
       CAST(month({q.ts(q.na('order_date'))}) AS INTEGER) AS order_month,
       CAST(year({q.ts(q.na('order_date'))}) AS INTEGER) AS order_year
FROM shop_orders
"""

ORDER_ITEMS_CLEAN_SQL = f"""
SELECT order_item_id, order_id, product_id, line_number,
       {q.number(q.na('quantity'))} AS quantity,
       {q.number(q.na('unit_price'))} AS unit_price,
       {q.number(q.na('quantity'))} * {q.number(q.na('unit_price'))} AS total_price
FROM shop_order_items
"""

REVIEWS_CLEAN_SQL = f"""
SELECT review_id, product_id, customer_id, {q.number(q.na('rating'))} AS rating,
       {q.ts(q.na('review_date'))} AS review_date, {q.na('title')} AS title,
       {q.na('review_text')} AS review_text, helpful_votes,
       {q.rating_category(q.number(q.na('rating')))} AS rating_category
FROM shop_reviews
"""

CLEAN_SQL: dict[str, str] = {
    "customers_clean": CUSTOMERS_CLEAN_SQL,
    "products_clean": PRODUCTS_CLEAN_SQL,
    "orders_clean": ORDERS_CLEAN_SQL,
    "order_items_clean": ORDER_ITEMS_CLEAN_SQL,
    "reviews_clean": REVIEWS_CLEAN_SQL,
}


def with_clean_views(select_sql: str, *tables: str) -> str:
    """Prefix a SELECT with WITH-clauses defining the named cleaned tables."""
    ctes = ", ".join(f"{t} AS ({CLEAN_SQL[t]})" for t in tables)
    return f"WITH {ctes}\n{select_sql}"
