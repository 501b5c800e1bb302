"""Market-basket analytics: co-bought pairs, frequent itemsets, rules and
products with overlapping buyers.

Frequent itemsets and rules use Spark's parallel FP-growth, which mines
conditional trees per item group instead of enumerating subsets of every
basket. Pair counts never enumerate the pairs of a hot group (a giant
order, or a buyer such as guest checkout who bought most of the catalogue):
ordinary groups form their bounded pairs, hot groups are counted by
membership lookups, and where hot groups alone could make a pair qualify,
candidates come from prefix filtering (rarest buyers first), which is exact.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import count_smaller
from tillroll.operators.reference_sql import with_views
from tillroll.session import materialize


def basket_lines(order_items_dedup: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of lines with both ids."""
    return (
        order_items_dedup.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


# Orders with more distinct products than this are "hot": their pairs are
# never enumerated per order; they are counted by lookup instead.
HOT_ORDER_PRODUCTS = 1000


def product_pairs(order_items_dedup: DataFrame, min_orders: int = 2, hot_order_products: int = HOT_ORDER_PRODUCTS) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders, with lift.

    Ordinary orders (at most ``hot_order_products`` distinct products) form
    their pairs by a self-join on the order id, a bounded number per order,
    counted with map-side combining. Hot orders never enumerate their own
    pairs: their count for a pair is a membership lookup, and pairs that only
    hot orders share come from the intersections of pairs of hot orders.
    Products in fewer than ``min_orders`` orders are dropped before pairing.
    """
    lines = basket_lines(order_items_dedup)
    total = lines.agg(F.count_distinct("order_id")).scalar()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = per_product.where(F.col("_orders") >= min_orders).select("product_id")
    kept = lines.join(frequent, "product_id", "left_semi")
    hot_orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > hot_order_products)
    has_hot = bool(hot_orders.take(1))
    if has_hot:
        kept = materialize(kept.join(hot_orders.select("order_id", F.lit(True).alias("_hot")), "order_id", "left"))
        ordinary = kept.where(F.col("_hot").isNull())
        hot = kept.where(F.col("_hot")).select("order_id", "product_id")
    else:
        ordinary = kept

    def pairs_within(df: DataFrame, key: list[str]) -> DataFrame:
        a = df.select(*key, F.col("product_id").alias("product_a"))
        b = df.select(*key, F.col("product_id").alias("product_b"))
        return a.join(b, key).where(F.col("product_a") < F.col("product_b"))

    ordinary_counts = pairs_within(ordinary, ["order_id"]).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("_ordinary")
    )
    if not has_hot:
        together = ordinary_counts.where(F.col("_ordinary") >= min_orders).select(
            "product_a", "product_b", F.col("_ordinary").cast("long").alias("orders_together")
        )
        return _with_lift(together, per_product, total)
    # Pairs inside at least two hot orders: pairs within each intersection.
    h1 = hot.select(F.col("order_id").alias("_h1"), "product_id")
    h2 = hot.select(F.col("order_id").alias("_h2"), "product_id")
    shared_by_hot = h1.join(h2, "product_id").where(F.col("_h1") < F.col("_h2"))
    hot_only = pairs_within(shared_by_hot, ["_h1", "_h2"]).select("product_a", "product_b").distinct()
    candidates = ordinary_counts.select("product_a", "product_b").unionByName(hot_only).distinct()
    hot_a = hot.select(F.col("product_id").alias("product_a"), "order_id")
    hot_b = hot.select(F.col("product_id").alias("product_b"), "order_id")
    hot_counts = (
        candidates.join(hot_a, "product_a").join(hot_b, ["product_b", "order_id"], "left_semi")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_hot"))
    )
    together = (
        candidates.join(ordinary_counts, ["product_a", "product_b"], "left")
        .join(hot_counts, ["product_a", "product_b"], "left")
        .select("product_a", "product_b",
                (F.coalesce("_ordinary", F.lit(0)) + F.coalesce("_hot", F.lit(0))).cast("long").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    return _with_lift(together, per_product, total)


def _with_lift(together: DataFrame, per_product: DataFrame, total) -> DataFrame:
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    out = together.join(pa, "product_a").join(pb, "product_b")
    lift = F.col("orders_together") * total / (F.col("orders_a") * F.col("orders_b"))
    return out.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _baskets(order_items_dedup: DataFrame) -> DataFrame:
    return basket_lines(order_items_dedup).groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def fp_growth_model(order_items_dedup: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1):
    """Fit parallel FP-growth on the order baskets."""
    baskets = _baskets(order_items_dedup)
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets), baskets


def frequent_itemsets(order_items_dedup: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set in at least ceil(min_support * baskets) baskets."""
    model, baskets = fp_growth_model(order_items_dedup, min_support)
    total = baskets.agg(F.count(F.lit(1))).scalar()
    sets = model.freqItemsets
    return sets.select(
        F.array_sort(F.col("items")).cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("baskets"),
        (F.col("freq") / total).alias("support"),
    )


def association_rules(order_items_dedup: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """If-then rules between frequent product sets and one further product."""
    model, _ = fp_growth_model(order_items_dedup, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort(F.col("antecedent")).cast("array<bigint>").alias("antecedent"),
        F.col("consequent")[0].cast("long").alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )


def product_buyers(order_items_dedup: DataFrame, orders_latest: DataFrame) -> DataFrame:
    """Distinct (product_id, customer_id) of known buyers."""
    orders = orders_latest.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    lines = order_items_dedup.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_id"
    )
    return lines.join(orders, "order_id").select("product_id", "customer_id").distinct()


# Buyers of more products than this are "hot": their pairs are never
# enumerated; their contribution to candidate pairs is counted by lookup.
HOT_BUYER_PRODUCTS = 1000
# A task that forms pairs of products holds about this many in memory.
PAIRS_PER_TASK = 2_000_000


def similar_products_by_buyers(
    order_items_dedup: DataFrame,
    orders_latest: DataFrame,
    min_buyers: int = 20,
    threshold: float = 0.2,
    hot_buyer_products: int = HOT_BUYER_PRODUCTS,
) -> DataFrame:
    """Pairs of products whose buyer sets have Jaccard similarity >= threshold.

    Shared buyers are counted exactly in two parts: pairs formed within each
    ordinary buyer's products (at most ``hot_buyer_products`` of them, so each
    buyer emits a bounded number of pairs), plus a membership lookup per hot
    buyer for each candidate pair. A qualifying pair needs at least
    ceil(2 t m / (1 + t)) shared buyers (m = ``min_buyers``); when there are
    fewer hot buyers than that, every qualifying pair shares an ordinary
    buyer and the ordinary pairs are the candidates. Otherwise candidates
    also come from prefix filtering (buyers ordered rarest first), which
    misses no qualifying pair and keeps the most active buyers out of
    candidate generation. The buyers are spread over tasks by the number of
    pairs that they form, and pairs that would be too far apart even if every
    hot buyer had bought both products are dropped as soon as they are counted.
    """
    t = F.lit(threshold).cast("decimal(10,6)")
    pb = product_buyers(order_items_dedup, orders_latest)
    sizes = pb.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_buyers)
    freq = pb.join(sizes, "product_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_f"))
    pb = materialize(pb.join(sizes, "product_id").join(freq, "customer_id"))

    def sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        a = df.select("customer_id", F.col("product_id").alias("product_a"), F.col("_n").alias("n_a"))
        b = df.select("customer_id", F.col("product_id").alias("product_b"), F.col("_n").alias("n_b"))
        return a, b

    def compatible(pairs: DataFrame) -> DataFrame:
        return pairs.where(
            (F.col("product_a") < F.col("product_b"))
            & (F.col("n_b") >= t * F.col("n_a"))
            & (F.col("n_a") >= t * F.col("n_b"))
        )

    def jaccard(shared: Column) -> Column:
        return shared / (F.col("n_a") + F.col("n_b") - shared)

    is_hot = F.col("_f") > hot_buyer_products
    hot = pb.where(is_hot)
    # Each row of a buyer forms pairs with half of the buyer's other products.
    forms = F.sum(F.when(~is_hot, F.col("_f") - 1)) / 2
    hot_buyers, formed = pb.agg(F.count_distinct(F.when(is_hot, F.col("customer_id"))), F.coalesce(forms, F.lit(0.0))).first()

    # Shared ordinary buyers: pairs within each ordinary buyer's products.
    na, nb = (side.repartition(1 + int(formed / PAIRS_PER_TASK), "customer_id") for side in sides(pb.where(~is_hot)))
    ordinary = materialize(
        compatible(na.join(nb, "customer_id"))
        .groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("_ordinary"))
        .where(jaccard(F.least(F.col("_ordinary") + hot_buyers, "n_a", "n_b")) >= F.lit(threshold))
    )
    ratio = Fraction(str(threshold))
    needed = math.ceil(2 * ratio * min_buyers / (1 + ratio))

    if hot_buyers == 0:
        shared = ordinary.withColumn("shared_buyers", F.col("_ordinary").cast("long"))
    else:
        cand = ordinary.select("product_a", "product_b", "n_a", "n_b")
        if hot_buyers >= needed:
            frac = (F.abs(F.xxhash64("customer_id") % F.lit(1 << 20)).cast("double")) / F.lit(float(1 << 21))
            tokens = count_smaller(pb.withColumn("_tok", F.col("_f") + frac), "_tok", "_pos", groups=["product_id"])
            prefix = tokens.where(F.col("_pos") < F.col("_n") - F.ceil(t * F.col("_n")) + 1)
            pa, pb_side = sides(prefix)
            from_prefix = compatible(pa.join(pb_side, "customer_id")).select("product_a", "product_b", "n_a", "n_b")
            cand = cand.unionByName(from_prefix).distinct()
        hot_a = hot.select(F.col("product_id").alias("product_a"), "customer_id")
        hot_b = hot.select(F.col("product_id").alias("product_b"), "customer_id")
        hot_shared = (
            cand.select("product_a", "product_b").join(hot_a, "product_a")
            .join(hot_b, ["product_b", "customer_id"], "left_semi")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_hot"))
        )
        shared = (
            cand.join(ordinary.select("product_a", "product_b", "_ordinary"), ["product_a", "product_b"], "left")
            .join(hot_shared, ["product_a", "product_b"], "left")
            .withColumn("shared_buyers", (F.coalesce("_ordinary", F.lit(0)) + F.coalesce("_hot", F.lit(0))).cast("long"))
        )
    return shared.select("product_a", "product_b", "shared_buyers", jaccard(F.col("shared_buyers")).alias("jaccard")).where(
        F.col("jaccard") >= F.lit(threshold)
    )


# Reference SQL (DuckDB), by brute force over all pairs.

PRODUCT_PAIRS_SQL = with_views("""
, lines AS (SELECT DISTINCT order_id, product_id FROM order_items_dedup WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
per AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN per pa ON pa.product_id = a.product_id JOIN per pb ON pb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
""".lstrip(), "order_items_dedup").replace("\n, lines AS", ",\nlines AS")

SIMILAR_PRODUCTS_BY_BUYERS_SQL = with_views("""
, pb AS (SELECT DISTINCT l.product_id, o.customer_id FROM order_items_dedup l JOIN orders_latest o ON o.order_id = l.order_id
         WHERE l.product_id IS NOT NULL AND o.customer_id IS NOT NULL),
sz AS (SELECT product_id, count(*) AS n FROM pb GROUP BY product_id HAVING count(*) >= 20),
m AS (SELECT pb.* FROM pb JOIN sz USING (product_id))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS jaccard
FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN sz sa ON sa.product_id = a.product_id JOIN sz sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) >= 0.2
""".lstrip(), "order_items_dedup", "orders_latest").replace("\n, pb AS", ",\npb AS")
