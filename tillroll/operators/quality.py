"""Data-quality reports and quarantines over the raw exports.

These answer "how dirty is tonight's drop?": repeated keys and copies per
table, per-column profiles of nulls, NA tokens, unparsable and padded
values, rows that cannot be used (with the reason), orphans whose key has
no partner, and reconciliations between totals that should agree. All are
single-pass aggregations or key joins; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import exact_money_sum, exact_sum_decimal, is_na_token, is_number_text, is_padded, outlier_sum, round_total
from tillroll.functions import sql as q
from tillroll.operators.cleaning import with_clean_views
from tillroll.operators.dedup import ORDER_ITEMS_DEDUP_SQL_BODY, ORDERS_LATEST_SQL_BODY
from tillroll.sources.tables import TABLE_KEYS

# Raw text columns that the cleaners parse as numbers.
NUMERIC_TEXT_COLUMNS = frozenset({"price", "total_amount", "quantity", "unit_price", "rating"})


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_report(raw: Mapping[str, DataFrame], keys: Mapping[str, str] = TABLE_KEYS) -> DataFrame:
    """Per raw table: rows, null keys, distinct and repeated keys, extra copies.

    Two aggregation levels per table: rows grouped by the whole row (exact
    copies) and then by key, each a partial-then-final hash aggregate.
    """
    out = []
    for name, df in raw.items():
        key = keys[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = copies.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
        out.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
                F.count(key).alias("distinct_keys"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), True)).alias("repeated_keys"),
                (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0))).cast("long").alias("extra_copies"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union_all(out)


def column_quality_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw column: rows, nulls, NA tokens, unparsable, padded.

    Each table is scanned once: all per-column counters are computed in a
    single aggregation and then unpivoted.
    """
    out = []
    for name, df in raw.items():
        exprs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
        names = []
        for field in df.schema.fields:
            c = F.col(field.name)
            text = isinstance(field.dataType, StringType)
            na = is_na_token(c) if text else F.lit(False)
            bad = (
                c.isNotNull() & ~na & ~is_number_text(c)
                if text and field.name in NUMERIC_TEXT_COLUMNS
                else F.lit(False)
            )
            pad = (c.isNotNull() & ~na & is_padded(c)) if text else F.lit(False)
            i = len(names)
            names.append(field.name)
            exprs += [
                F.count(F.when(c.isNull(), True)).alias(f"n{i}"),
                F.count(F.when(na, True)).alias(f"a{i}"),
                F.count(F.when(bad, True)).alias(f"u{i}"),
                F.count(F.when(pad, True)).alias(f"p{i}"),
            ]
        wide = df.agg(*exprs)
        stack = ", ".join(f"'{n}', n{i}, a{i}, u{i}, p{i}" for i, n in enumerate(names))
        out.append(
            wide.selectExpr(
                f"'{name}' AS table_name",
                f"stack({len(names)}, {stack}) AS (column_name, nulls, na_tokens, unparsable, padded)",
                "_rows AS rows",
            ).select("table_name", "column_name", "rows", "nulls", "na_tokens", "unparsable", "padded")
        )
    return _union_all(out)


def _unusable_number(raw: Column) -> Column:
    return raw.isNotNull() & ~is_na_token(raw) & ~is_number_text(raw)


def _keep_raw(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Carry raw text columns through cleaning inside one struct (untouched)."""
    return df.withColumn("_raw", F.struct(*[F.col(c).alias(c) for c in columns]))


def quarantine_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned order rows with ``raw_total_amount`` and the first reason they
    cannot be used (``reason`` null for accepted rows).

    The customer check is a left join against the distinct customer ids, so
    repeated customers never multiply rows.
    """
    from tillroll.operators.cleaning import clean_orders

    known = (
        customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .withColumn("_known", F.lit(True))
    )
    df = clean_orders(_keep_raw(raw_orders, ("total_amount",)))
    df = df.withColumn("raw_total_amount", F.col("_raw.total_amount")).drop("_raw")
    df = df.join(known, "customer_id", "left")
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(_unusable_number(F.col("raw_total_amount")), "bad_amount")
        .when(F.col("order_date").isNull(), "missing_date")
        .when(F.col("customer_id").isNull() | F.col("_known").isNull(), "unknown_customer")
    )
    return df.withColumn("reason", reason).drop("_known")


def quarantine_order_items(raw_order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned order lines with raw quantity and price text and the first
    reason they cannot be used (``reason`` null for accepted lines)."""
    from tillroll.operators.cleaning import clean_order_items

    known_orders = (
        orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        .withColumn("_order_known", F.lit(True))
    )
    known_products = (
        products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        .withColumn("_product_known", F.lit(True))
    )
    df = clean_order_items(_keep_raw(raw_order_items, ("quantity", "unit_price")))
    df = df.withColumns({
        "raw_quantity": F.col("_raw.quantity"),
        "raw_unit_price": F.col("_raw.unit_price"),
    }).drop("_raw")
    df = df.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(_unusable_number(F.col("raw_quantity")), "bad_quantity")
        .when(_unusable_number(F.col("raw_unit_price")), "bad_unit_price")
        .when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("product_id").isNull(), "null_product_id")
        .when(F.col("_order_known").isNull(), "unknown_order")
        .when(F.col("_product_known").isNull(), "unknown_product")
    )
    return df.withColumn("reason", reason).drop("_order_known", "_product_known")


def orphan_order_items(order_items_clean: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order or product is unknown, per kind, with their revenue."""
    known_orders = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("_o", F.lit(True))
    known_products = products.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn("_p", F.lit(True))
    lines = order_items_clean.select("order_id", "product_id", "total_price")
    lines = lines.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    tagged = lines.select(
        "total_price",
        F.explode(
            F.array_compact(F.array(
                F.when(F.col("order_id").isNotNull() & F.col("_o").isNull(),
                       F.struct(F.lit("unknown_order").alias("kind"), F.col("order_id").alias("id"))),
                F.when(F.col("product_id").isNotNull() & F.col("_p").isNull(),
                       F.struct(F.lit("unknown_product").alias("kind"), F.col("product_id").alias("id"))),
            ))
        ).alias("t"),
    )
    return tagged.groupBy(F.col("t.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.col("t.id")).alias("distinct_ids"),
        exact_money_sum("total_price").alias("revenue"),
    )


def orphan_orders(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers in orders absent from the customer table, with rows and spend.

    Orders are first aggregated per customer (map-side combined, so a buyer
    owning a large share of all orders is one partial row per partition);
    only the per-customer totals meet the customer table.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    per_buyer = orders_clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        exact_money_sum("total_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return per_buyer.join(known, "customer_id", "left_anti").select(
        "customer_id", "order_rows", "spend", "first_order", "last_order"
    )


def revenue_reconciliation(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month: all revenue split into known, unknown and null buyers.

    Orders are pre-aggregated per (month, customer) before they meet the
    customer table, so the join sees one row per buyer and month.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    per_buyer = orders_clean.where(F.col("order_date").isNotNull()).groupBy(
        "order_year", "order_month", "customer_id"
    ).agg(exact_sum_decimal("total_amount").alias("_amt"), outlier_sum("total_amount").alias("_outliers"))
    df = per_buyer.join(known, "customer_id", "left")
    zero = F.lit(0).cast("decimal(38,6)")

    def total(cond):
        exact = F.coalesce(F.sum(F.when(cond, F.col("_amt"))), zero).cast("decimal(38,6)")
        return round_total(exact, F.sum(F.when(cond, F.col("_outliers"))))

    return df.groupBy("order_year", "order_month").agg(
        total(F.lit(True)).alias("all_revenue"),
        total(F.col("_known").isNotNull()).alias("known_revenue"),
        total(F.col("customer_id").isNotNull() & F.col("_known").isNull()).alias("unknown_revenue"),
        total(F.col("customer_id").isNull()).alias("null_customer_revenue"),
    )


def order_total_vs_lines(orders_latest: DataFrame, order_items_dedup: DataFrame) -> DataFrame:
    """Each order's stated total against the exact sum of its line totals."""
    lines = order_items_dedup.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        exact_sum_decimal("total_price").alias("_lines"),
        outlier_sum("total_price").alias("_outliers"),
        F.count(F.lit(1)).alias("line_count"),
    )
    df = orders_latest.select("order_id", "total_amount").join(lines, "order_id", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    exact = F.coalesce(F.col("_lines"), F.lit(0).cast("decimal(38,6)"))
    lines_total = round_total(exact, "_outliers")
    # Compared in exact decimals against the reported (rounded) lines total,
    # so a difference of exactly one cent is a match whatever the values.
    # Infinite and oversized totals match when they are equal as doubles.
    ordinary = F.when(F.col("_outliers").isNull() & (F.abs("total_amount") < 1e18), F.col("total_amount"))
    diff = F.abs(ordinary.cast("decimal(38,6)") - F.bround(exact, 2))
    same = F.coalesce(diff <= F.lit(0.01).cast("decimal(38,6)"), F.col("total_amount") == lines_total)
    status = (
        F.when(line_count == 0, "no_lines")
        .when(F.col("total_amount").isNull(), "no_amount")
        .when(same, "match")
        .otherwise("mismatch")
    )
    return df.select(
        "order_id", "total_amount", lines_total.alias("lines_total"),
        line_count.alias("line_count"), status.alias("status"),
    )


def email_domain_counts(customers_dedup: DataFrame) -> DataFrame:
    """Customers per email domain (text after the last '@'), null included."""
    email = F.col("email")
    at = F.length(email) - F.locate("@", F.reverse(email)) + 1
    domain = F.when(F.locate("@", email) > 0, F.substring(email, at + 1, 1 << 30))
    domain = F.when(domain != "", domain)
    return customers_dedup.select(domain.alias("domain"), "customer_id").groupBy("domain").agg(
        F.count(F.lit(1)).alias("customers")
    )


def age_band_profile(customers_dedup: DataFrame) -> DataFrame:
    """Customers per age group (null its own group) with share and age range."""
    per = customers_dedup.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    total = F.sum("customers").over(_whole())
    return per.select("age_group", "customers", (F.col("customers") / total).alias("share"), "min_age", "max_age")


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def price_band_profile(products_dedup: DataFrame) -> DataFrame:
    """Products per (category, price band) with price range and mean."""
    p = F.col("price")
    finite = F.when(~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))), p)
    return products_dedup.groupBy("category", "price_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.avg(finite).alias("avg_price"),
    )


# Reference SQL (DuckDB).

ORPHAN_ORDERS_SQL = with_clean_views(f"""
SELECT customer_id, count(*) AS order_rows, {q.money_sum('total_amount')} AS spend,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM orders_clean o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
""", "orders_clean")

REVENUE_RECONCILIATION_SQL = with_clean_views(f"""
SELECT order_year, order_month,
       {q.money_sum('total_amount')} AS all_revenue,
       {q.money_sum('CASE WHEN k.customer_id IS NOT NULL THEN total_amount END')} AS known_revenue,
       {q.money_sum('CASE WHEN o.customer_id IS NOT NULL AND k.customer_id IS NULL THEN total_amount END')} AS unknown_revenue,
       {q.money_sum('CASE WHEN o.customer_id IS NULL THEN total_amount END')} AS null_customer_revenue
FROM orders_clean o
LEFT JOIN (SELECT DISTINCT customer_id FROM shop_customers) k ON k.customer_id = o.customer_id
WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
""", "orders_clean")

ORPHAN_ORDER_ITEMS_SQL = with_clean_views(f"""
SELECT kind, count(*) AS line_count, count(DISTINCT id) AS distinct_ids, {q.money_sum('total_price')} AS revenue
FROM (SELECT 'unknown_order' AS kind, order_id AS id, total_price FROM order_items_clean i
      WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
      UNION ALL
      SELECT 'unknown_product', product_id, total_price FROM order_items_clean i
      WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))
GROUP BY kind
""", "order_items_clean")

ORDER_TOTAL_VS_LINES_SQL = with_clean_views(f"""
, orders_latest AS ({ORDERS_LATEST_SQL_BODY}), order_items_dedup AS ({ORDER_ITEMS_DEDUP_SQL_BODY}),
lines AS (SELECT order_id, {q.exact_sum('total_price')} AS lt, count(*) AS n
          FROM order_items_dedup WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount, {q.round_even('coalesce(l.lt, 0)')} AS lines_total,
       coalesce(l.n, 0) AS line_count,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'no_lines' WHEN o.total_amount IS NULL THEN 'no_amount'
            WHEN abs(CAST(o.total_amount AS DECIMAL(38,6)) - CAST({q.round_even('coalesce(l.lt, 0)')} AS DECIMAL(38,6))) <= 0.01 THEN 'match'
            ELSE 'mismatch' END AS status
FROM orders_latest o LEFT JOIN lines l ON l.order_id = o.order_id
""".lstrip(), "orders_clean", "order_items_clean").replace("\n, orders_latest", ", orders_latest", 1)

PRICE_BAND_PROFILE_SQL = with_clean_views("""
SELECT category, price_category, count(*) AS products, min(price) AS min_price, max(price) AS max_price,
       avg(CASE WHEN isfinite(price) THEN price END) AS avg_price
FROM (SELECT DISTINCT * FROM products_clean)
GROUP BY category, price_category
""", "products_clean")


def _duplicate_key_sql(table: str, key: str) -> str:
    raw = f"shop_{table}"
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {raw} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {raw})) AS extra_copies
FROM {raw}"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_key_sql(t, k) for t, k in TABLE_KEYS.items())


def _column_quality_sql() -> str:
    from tillroll.sources.tables import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            text = isinstance(f.dataType, StringType)
            na = q.is_na(c) if text else "FALSE"
            bad = f"({c} IS NOT NULL AND NOT {na} AND NOT {q.is_number(c)})" if text and c in NUMERIC_TEXT_COLUMNS else "FALSE"
            pad = f"({c} IS NOT NULL AND NOT {na} AND {q.strip(c)} <> {c})" if text else "FALSE"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(CASE WHEN {na} THEN 1 END) AS na_tokens, "
                f"count(CASE WHEN {bad} THEN 1 END) AS unparsable, count(CASE WHEN {pad} THEN 1 END) AS padded "
                f"FROM shop_{table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_REPORT_SQL = _column_quality_sql()

QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT order_id, customer_id, total_amount AS raw_total_amount, {q.na('updated_at')} AS updated_at, reason
FROM (SELECT o.*, CASE
        WHEN o.order_id IS NULL THEN 'null_order_id'
        WHEN o.total_amount IS NOT NULL AND NOT {q.is_na('o.total_amount')} AND NOT {q.is_number('o.total_amount')} THEN 'bad_amount'
        WHEN {q.na('o.order_date')} IS NULL THEN 'missing_date'
        WHEN o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
             THEN 'unknown_customer' END AS reason
      FROM shop_orders o)
WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity AS raw_quantity, unit_price AS raw_unit_price, reason
FROM (SELECT i.*, CASE
        WHEN i.quantity IS NOT NULL AND NOT {q.is_na('i.quantity')} AND NOT {q.is_number('i.quantity')} THEN 'bad_quantity'
        WHEN i.unit_price IS NOT NULL AND NOT {q.is_na('i.unit_price')} AND NOT {q.is_number('i.unit_price')} THEN 'bad_unit_price'
        WHEN i.order_id IS NULL THEN 'null_order_id'
        WHEN i.product_id IS NULL THEN 'null_product_id'
        WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
        END AS reason
      FROM shop_order_items i)
WHERE reason IS NOT NULL
"""


def _email_domain_sql() -> str:
    from tillroll.operators.reference_sql import with_views

    return with_views("""
SELECT CASE WHEN strpos(email, '@') > 0 AND split_part(email, '@', -1) <> '' THEN split_part(email, '@', -1) END AS domain,
       count(*) AS customers
FROM customers_dedup GROUP BY 1
""", "customers_dedup")


EMAIL_DOMAIN_COUNTS_SQL = _email_domain_sql()


def _age_band_sql() -> str:
    from tillroll.operators.reference_sql import with_views

    return with_views("""
SELECT age_group, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       min(age) AS min_age, max(age) AS max_age
FROM customers_dedup GROUP BY age_group
""", "customers_dedup")


AGE_BAND_PROFILE_SQL = _age_band_sql()


def write_quarantine(flagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write flagged rows once, split by whether they have a reason; returns the accepted and the quarantined table.

    Either may be empty. All columns of the input come back, the order's own status included.
    """
    parted = flagged.withColumn("_verdict", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
    parted.write.mode("overwrite").partitionBy("_verdict").parquet(path)
    stored = flagged.sparkSession.read.schema(parted.schema).parquet(path)
    accepted, quarantined = (stored.filter(F.col("_verdict") == v).drop("_verdict") for v in ("accepted", "quarantined"))
    return accepted, quarantined
