"""Copies of the shop's tables for outside analysts, without personal data but still joinable by customer."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dedup
from tillroll.operators.ranking import join_null_safe
from tillroll.sources import RAW_SCHEMAS, lake_fs
from tillroll.session import materialize

PROFILE = ["age_group", "country_code", "registration_year"]
SMALLEST_GROUP = 10


def customer_key(spark: SparkSession, secret: str, customer_id: str = "customer_id") -> Column:
    """The HMAC-SHA256 of a customer id as hexadecimal text; null for a null id.

    The secret reaches the executors as the result of a subquery, so that query
    plans and event logs don't show it.
    """
    if not secret:
        raise ValueError("customer keys need a secret")
    block = secret.encode()
    block = (hashlib.sha256(block).digest() if len(block) > 64 else block).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in block), bytearray(b ^ 0x5C for b in block))], "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()
    message = F.encode(F.col(customer_id).cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymous_customers(customers_dedup: DataFrame, key: Column, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """One row per customer: key, age group, country and year of registration, the last three only if enough customers share them."""
    people = materialize(customers_dedup.select(key.alias("customer_key"), "age_group", "country_code", F.year("registration_date").alias("registration_year")))
    shared = people.groupBy(*PROFILE).agg((F.count(F.lit(1)) >= smallest_group).alias("_shared"))
    return join_null_safe(people, shared, PROFILE).select("customer_key", *[F.when(F.col("_shared"), F.col(c)).alias(c) for c in PROFILE])


def export_pseudonymous(spark: SparkSession, clean: dict[str, DataFrame], secret: str, folder: str) -> dict[str, str]:
    """Write the five cleaned tables without personal data below ``folder``; returns the path of each.

    ``clean`` maps customers, products, orders, order_items and reviews to their
    cleaned tables. A customer has the same key in every table and every export with
    the same secret. Orders and reviews keep only their declared columns, so that an
    added one cannot give anybody away; reviews lose their title and text.
    An existing export is not overwritten.
    """
    key = customer_key(spark, secret)

    def without_ids(table: str, derived: list[str], hidden: tuple[str, ...] = ()) -> DataFrame:
        rows = clean[table]
        known = [c for c in rows.columns if c in {*RAW_SCHEMAS[table].names, *derived} and c not in hidden]
        return rows.select(*[key.alias("customer_key") if c == "customer_id" else c for c in known])

    exported = {
        "customers": pseudonymous_customers(dedup.customers_dedup(clean["customers"]), key),
        "products": clean["products"],
        "orders": without_ids("orders", ["order_month", "order_year"]),
        "order_items": clean["order_items"],
        "reviews": without_ids("reviews", ["rating_category"], ("title", "review_text")),
    }
    paths = {name: lake_fs.join(folder, name) for name in exported}
    for name, rows in exported.items():
        rows.write.parquet(paths[name])
    return paths
