"""One-pass approximate answers: distinct counts, quantiles, heavy hitters
and reproducible samples.

Each runs as a single aggregation with mergeable partial states
(HyperLogLog++ registers, quantile summaries, per-key counters), so the
shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import with_clean_views

# Relative standard deviation of the distinct-count sketch; three standard
# deviations stay well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_monthly(orders_clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++)."""
    df = orders_clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return df.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_buyers")
    )


def approx_order_amount_quantiles(
    orders_latest: DataFrame,
    probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quartiles and 99th percentile of order totals per year."""
    df = orders_latest.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    agg = df.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_amount", list(probs), accuracy).alias("_q"),
    )
    names = [f"q{int(round(p * 100))}" for p in probs]
    return agg.select("order_year", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitter_products(order_items_clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with line counts.

    Counting per product combines map-side, so even the best seller reaches
    the shuffle as one partial count per partition; the total line count is
    a scalar subquery over the same scan.
    """
    lines = order_items_clean.where(F.col("product_id").isNotNull()).select("product_id")
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= F.lit(share) * total).select(
        "product_id", "approx_lines", (F.col("approx_lines") / total).alias("share")
    )


def keep_with_probability(key, fraction: float, seed: int):
    """Deterministic Bernoulli draw per key: the same key and seed always give
    the same decision, whatever the partitioning."""
    h = F.xxhash64(key, F.lit(seed))
    u = (F.abs(h % F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))
    return u < F.lit(fraction)


def stratified_order_sample(orders_latest: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of orders in every month."""
    df = orders_latest.where(F.col("order_date").isNotNull())
    return df.where(keep_with_probability(F.col("order_id"), fraction, seed)).select(
        "order_id", "customer_id", "order_date", "total_amount", "status", "order_year", "order_month"
    )


# Reference SQL (DuckDB): the exact answer, which the estimates must approach.

HEAVY_HITTER_PRODUCTS_SQL = with_clean_views("""
SELECT product_id, count(*) AS approx_lines, count(*) / (SELECT count(*) FROM order_items_clean WHERE product_id IS NOT NULL) AS share
FROM order_items_clean WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items_clean WHERE product_id IS NOT NULL)
""", "order_items_clean")
