"""Customer analytics: value by age group, ranks, RFM, gaps, cohorts, activity.

Per-customer work is keyed by customer id, and one customer (guest checkout)
can own a large share of all orders. Aggregations therefore combine
map-side, and orderings within a customer are split by hour slot and
stitched with small per-slot summaries instead of one window per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    as_of_literal,
    exact_sum_decimal,
    fractional_days_between,
    outlier_sum,
    round_mean,
    round_total,
    whole_days_between,
)
from tillroll.functions import sql as q
from tillroll.functions import strip
from tillroll.operators.components import connected_components
from tillroll.operators.ranking import count_smaller
from tillroll.operators.reference_sql import with_views
from tillroll.session import materialize


def metrics_once(customer_metrics: DataFrame) -> DataFrame:
    """Customer metrics with identical repeated rows kept once."""
    return customer_metrics.dropDuplicates()


def one_row_per_customer(customer_metrics: DataFrame) -> DataFrame:
    """The first customer-metrics row of each customer by age group (nulls first)."""
    cols = customer_metrics.columns
    row = F.struct(*[F.col(c) for c in cols])
    picked = customer_metrics.groupBy("customer_id").agg(
        F.min_by(row, F.struct(F.col("age_group"), *[F.col(c) for c in cols if c not in ("customer_id", "age_group")])).alias("_r")
    )
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def revenue_by_age_group(customer_metrics: DataFrame) -> DataFrame:
    """Customers, orders, revenue and average order value per age group."""
    df = metrics_once(customer_metrics)
    agg = df.groupBy("age_group").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_count").cast("long").alias("orders"),
        exact_sum_decimal("total_spent").alias("_rev"),
        outlier_sum("total_spent").alias("_outliers"),
    )
    return agg.select(
        "age_group", "customers", "orders",
        round_total("_rev", "_outliers").alias("revenue"),
        round_mean("_rev", "_outliers", "orders").alias("avg_order_value"),
    )


def customer_spend_rank(customer_metrics: DataFrame) -> DataFrame:
    """Dense rank of lifetime spend within each age group, highest first.

    Ranked with range-split windows: an age group holds a large share of all
    customers, so a window partitioned by age group alone would not spread.
    """
    df = metrics_once(customer_metrics).select("customer_id", "age_group", "total_spent", "order_count")
    ranked = count_smaller(df, "total_spent", "_greater", groups=["age_group"], distinct=True, descending=True)
    return ranked.select(
        "customer_id", "age_group", "total_spent", "order_count",
        (F.col("_greater") + 1).cast("int").alias("spend_rank"),
    )


def top_customers(customer_metrics: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest lifetime spend, with positions.

    ``orderBy().limit()`` runs as a per-partition top-n and a final merge of
    at most n rows per partition.
    """
    df = one_row_per_customer(customer_metrics)
    top = df.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "customer_id", "total_spent", "order_count", "age_group",
    )


def rfm_scores(customer_metrics: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) and their segment code.

    A score is 1 + floor(5 * customers ranked before / n), with ties sharing
    a score (recency ranks larger gaps first). The three measures are
    stacked into one long table and ranked together, per measure, with
    range-split windows, never a global window.
    """
    df = materialize(one_row_per_customer(customer_metrics).select(
        "customer_id", "order_count", "total_spent",
        whole_days_between(F.col("last_order"), as_of_literal(as_of)).cast("int").alias("recency_days"),
    ))
    n = df.agg(F.count(F.lit(1))).scalar()
    measures = F.explode(F.array(
        F.struct(F.lit("f").alias("k"), F.col("order_count").cast("double").alias("v")),
        F.struct(F.lit("m").alias("k"), F.col("total_spent").cast("double").alias("v")),
        F.struct(F.lit("r").alias("k"), (-F.col("recency_days")).cast("double").alias("v")),
    ))
    stacked = df.select("customer_id", measures.alias("_m")).select("customer_id", "_m.k", "_m.v")
    ranked = count_smaller(stacked, "v", "_before", groups=["k"])
    before = ranked.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("k") == k, F.col("_before"))).alias(f"_{k}") for k in ("f", "m", "r")]
    )

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    out = df.join(before, "customer_id").select(
        "customer_id", "recency_days", "order_count", "total_spent",
        F.when(F.col("recency_days").isNotNull(), score("_r")).alias("r_score"),
        score("_f").alias("f_score"), score("_m").alias("m_score"),
    )
    segment = F.when(
        F.col("r_score").isNotNull(),
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )
    return out.withColumn("segment", segment)


def _slot_split_gaps(orders: DataFrame) -> DataFrame:
    """Per (customer, order row): the order date of the previous row by date.

    Rows are split by hour slot: within a slot a window orders the rows;
    the first row of a slot takes the last date of the customer's previous
    active slot from a per-slot summary, which is small even for a customer
    owning a large share of all orders.
    """
    df = orders.withColumn("_slot", F.date_trunc("hour", "order_date"))
    slots = df.groupBy("customer_id", "_slot").agg(F.max("order_date").alias("_slot_last"))
    prev_slot = slots.select(
        "customer_id", "_slot",
        F.lag("_slot_last").over(Window.partitionBy("customer_id").orderBy("_slot")).alias("_prev_slot_last"),
    )
    within = Window.partitionBy("customer_id", "_slot").orderBy("order_date")
    df = df.withColumn("_prev_in_slot", F.lag("order_date").over(within))
    df = df.join(prev_slot, ["customer_id", "_slot"], "inner")
    return df.withColumn("prev_order_date", F.coalesce("_prev_in_slot", "_prev_slot_last")).drop(
        "_prev_in_slot", "_prev_slot_last"
    )


def days_between_orders(orders_latest: DataFrame) -> DataFrame:
    """Average and longest gap in days between consecutive orders per repeat customer."""
    df = orders_latest.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date"
    )
    gaps = _slot_split_gaps(df)
    gap = fractional_days_between(F.col("prev_order_date"), F.col("order_date"))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max(gap).alias("max_gap_days"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ).where(F.col("orders") >= 2)
    # The mean of consecutive gaps telescopes to (last - first) / (orders - 1).
    avg = fractional_days_between(F.col("first_order"), F.col("last_order")) / (F.col("orders") - 1)
    return agg.select("customer_id", "orders", avg.alias("avg_gap_days"), "max_gap_days", "first_order", "last_order")


def registration_cohort_retention(customers_dedup: DataFrame, orders_latest: DataFrame) -> DataFrame:
    """Customers of each sign-up month who buy in each later (or earlier) month."""
    cust = customers_dedup.where(F.col("registration_date").isNotNull()).select(
        "customer_id",
        F.date_format("registration_date", "yyyy-MM").alias("cohort"),
        (F.year("registration_date") * 12 + F.month("registration_date")).alias("_reg_m"),
    )
    sizes = cust.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    buys = orders_latest.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", (F.col("order_year") * 12 + F.col("order_month")).alias("_ord_m")
    ).distinct()
    active = buys.join(cust, "customer_id", "inner").select(
        "cohort", (F.col("_ord_m") - F.col("_reg_m")).cast("int").alias("months_since"), "customer_id"
    ).groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort", "inner").select(
        "cohort", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def monthly_active_customers(orders_clean: DataFrame) -> DataFrame:
    """Distinct buyers per month and how many of them buy for the first time.

    One scan: rows collapse to (customer, month) first, then a window over
    each customer's months (at most one row per calendar month, so even the
    busiest customer's window stays small) finds the first buying month.
    """
    df = orders_clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = df.groupBy("customer_id", "order_year", "order_month").agg(F.min("order_date").alias("_m_first"))
    first = F.min("_m_first").over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("_new", F.col("_m_first") == first)
    return flagged.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("_new"), True)).alias("new_customers"),
    )


def repeat_purchase_rate(orders_latest: DataFrame) -> DataFrame:
    """Share of each month's buyers who already bought in an earlier month."""
    df = orders_latest.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = df.select(
        "customer_id", "order_year", "order_month", (F.col("order_year") * 12 + F.col("order_month")).alias("_m")
    ).distinct()
    first = F.min("_m").over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("_repeat", F.col("_m") > first)
    agg = flagged.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_repeat"), True)).alias("repeat_buyers"),
    )
    return agg.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def customer_review_activity(customer_metrics: DataFrame, reviews_once: DataFrame) -> DataFrame:
    """Per customer: spend beside review count, mean rating and poor reviews."""
    left = one_row_per_customer(customer_metrics).select("customer_id", "total_spent", "order_count")
    rev = reviews_once.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating_category") == "Poor", True)).alias("poor_reviews"),
    )
    j = left.join(rev, "customer_id", "left")
    return j.select(
        "customer_id", "total_spent", "order_count",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_rating",
        F.coalesce("poor_reviews", F.lit(0)).cast("long").alias("poor_reviews"),
    )


# Reference SQL (DuckDB).

_ONE_PER_CUSTOMER = """
(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
     ORDER BY age_group NULLS FIRST, total_spent, order_count, ave_order_value, first_order, last_order) AS rn
   FROM customer_metrics) WHERE rn = 1)
"""

def linked_customers(customers_clean: DataFrame) -> DataFrame:
    """The person behind each account: accounts that share an email, or a name and birth date, belong together.

    Every record of an account counts, and links carry over. Accounts that share
    something are each linked with the smallest of them only, so an address on a
    third of all records gives as many links as it has accounts. ``person_id`` is
    the person's smallest customer_id, ``accounts`` how many they hold.
    """
    name = lambda c: F.when(strip(c) != "", F.lower(strip(c)))
    email = F.when(F.col("email").rlike("(?s).@."), F.struct(F.lit("email").alias("kind"), F.col("email").alias("a"), F.lit("").alias("b"), F.lit(None).cast("timestamp_ntz").alias("born")))
    identity = F.struct(F.lit("name").alias("kind"), name("first_name").alias("a"), name("last_name").alias("b"), F.col("date_of_birth").alias("born"))
    identity = F.when(name("first_name").isNotNull() & name("last_name").isNotNull() & F.col("date_of_birth").isNotNull(), identity)
    held = customers_clean.select("customer_id", F.explode(F.array(email, identity)).alias("shared")).where("shared IS NOT NULL").distinct()
    held = materialize(held)
    firsts = materialize(held.groupBy("shared").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    links = held.join(firsts, "shared").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    people = connected_components(links).select(F.col("node").alias("customer_id"), F.col("root").alias("person_id"))
    accounts = customers_clean.select("customer_id").distinct().join(people, "customer_id", "left")
    accounts = accounts.withColumn("person_id", F.coalesce("person_id", "customer_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return accounts.join(sizes, "person_id", "left").select("customer_id", "person_id", F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"))


REVENUE_BY_AGE_GROUP_SQL = with_views(f"""
SELECT age_group, count(DISTINCT customer_id) AS customers, CAST(sum(order_count) AS BIGINT) AS orders,
       {q.money_sum('total_spent')} AS revenue,
       {q.round_even_ratio(q.exact_sum('total_spent'), 'sum(order_count)')} AS avg_order_value
FROM (SELECT DISTINCT * FROM customer_metrics)
GROUP BY age_group
""", "customer_metrics")

CUSTOMER_SPEND_RANK_SQL = with_views("""
SELECT customer_id, age_group, total_spent, order_count,
       CAST(dense_rank() OVER (PARTITION BY age_group ORDER BY total_spent DESC) AS INTEGER) AS spend_rank
FROM (SELECT DISTINCT customer_id, age_group, total_spent, order_count FROM customer_metrics)
""", "customer_metrics")

TOP_CUSTOMERS_SQL = with_views(f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS position,
       customer_id, total_spent, order_count, age_group
FROM {_ONE_PER_CUSTOMER}
ORDER BY total_spent DESC, customer_id LIMIT 100
""", "customer_metrics")

RFM_SCORES_SQL = with_views(f"""
SELECT customer_id, recency_days, order_count, total_spent, r_score, f_score, m_score,
       CASE WHEN r_score IS NOT NULL THEN CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) END AS segment
FROM (SELECT customer_id, recency_days, order_count, total_spent,
        CASE WHEN recency_days IS NOT NULL THEN CAST(1 + floor(5 * (count(recency_days) OVER (ORDER BY recency_days DESC
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - count(*) OVER (PARTITION BY recency_days)) / n) AS INTEGER) END AS r_score,
        CAST(1 + floor(5 * (rank() OVER (ORDER BY order_count) - 1) / n) AS INTEGER) AS f_score,
        CAST(1 + floor(5 * (rank() OVER (ORDER BY total_spent) - 1) / n) AS INTEGER) AS m_score
      FROM (SELECT customer_id, order_count, total_spent,
                   CAST(floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_order)) / 86400000000.0) AS INTEGER) AS recency_days,
                   count(*) OVER () AS n
            FROM {_ONE_PER_CUSTOMER}))
""", "customer_metrics")

DAYS_BETWEEN_ORDERS_SQL = with_views("""
SELECT customer_id, count(*) AS orders, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM (SELECT customer_id, order_date,
             (epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0 AS gap
      FROM orders_latest WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY customer_id HAVING count(*) >= 2
""", "orders_latest")

REGISTRATION_COHORT_RETENTION_SQL = with_views("""
, cust AS (SELECT customer_id, strftime(registration_date, '%Y-%m') AS cohort,
                  year(registration_date) * 12 + month(registration_date) AS reg_m
           FROM customers_dedup WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cust GROUP BY cohort)
SELECT c.cohort, CAST(o.m - c.reg_m AS INTEGER) AS months_since, s.cohort_size,
       count(DISTINCT c.customer_id) AS active_customers,
       count(DISTINCT c.customer_id) / s.cohort_size AS retention
FROM (SELECT DISTINCT customer_id, order_year * 12 + order_month AS m FROM orders_latest
      WHERE order_date IS NOT NULL AND customer_id IS NOT NULL) o
JOIN cust c ON c.customer_id = o.customer_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_since, s.cohort_size
""".lstrip(), "customers_dedup", "orders_latest").replace("\n, cust AS", ",\ncust AS")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_views("""
SELECT o.order_year, o.order_month, count(DISTINCT o.customer_id) AS active_customers,
       count(DISTINCT CASE WHEN year(f.first) = o.order_year AND month(f.first) = o.order_month THEN o.customer_id END) AS new_customers
FROM orders_clean o
JOIN (SELECT customer_id, min(order_date) AS first FROM orders_clean
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) f ON f.customer_id = o.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_year, o.order_month
""", "orders_clean")

REPEAT_PURCHASE_RATE_SQL = with_views("""
SELECT order_year, order_month, count(*) AS buyers,
       count(CASE WHEN m > first_m THEN 1 END) AS repeat_buyers,
       count(CASE WHEN m > first_m THEN 1 END) / count(*) AS repeat_rate
FROM (SELECT DISTINCT customer_id, order_year, order_month, order_year * 12 + order_month AS m,
             min(order_year * 12 + order_month) OVER (PARTITION BY customer_id) AS first_m
      FROM orders_latest WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY order_year, order_month
""", "orders_latest")

CUSTOMER_REVIEW_ACTIVITY_SQL = with_views(f"""
SELECT c.customer_id, c.total_spent, c.order_count, coalesce(r.reviews, 0) AS reviews, r.avg_rating,
       coalesce(r.poor_reviews, 0) AS poor_reviews
FROM {_ONE_PER_CUSTOMER} c
LEFT JOIN (SELECT customer_id, count(*) AS reviews, avg(rating) AS avg_rating,
                  count(CASE WHEN rating_category = 'Poor' THEN 1 END) AS poor_reviews
           FROM reviews_once WHERE customer_id IS NOT NULL GROUP BY customer_id) r ON r.customer_id = c.customer_id
""", "customer_metrics", "reviews_once")

LINKED_CUSTOMERS_SQL = with_views(f"""
SELECT * FROM (
  WITH RECURSIVE named AS (
    SELECT *, lower({q.strip('first_name')}) AS a, lower({q.strip('last_name')}) AS b FROM customers_clean),
  held AS (
    SELECT DISTINCT customer_id, 'e' || email AS shared FROM customers_clean WHERE regexp_matches(email, '(?s).@.')
    UNION SELECT DISTINCT customer_id, 'n' || len(a) || ' ' || a || b || date_of_birth FROM named WHERE a <> '' AND b <> ''),
  links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM held x JOIN held y USING (shared)),
  reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM customers_clean
    UNION SELECT customer_id, b FROM reached JOIN links ON other = a)
  SELECT customer_id, min(other) AS person_id, count(DISTINCT other) AS accounts FROM reached GROUP BY customer_id)
""", "customers_clean")
