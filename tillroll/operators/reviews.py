"""What reviews say: words of complaints, and whether the reviewer had bought the product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reference_sql import with_views

WORD = r"[\p{L}\p{Nd}]+"


def complaint_words(reviews_clean: DataFrame, products_clean: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Words more frequent in a category's poor reviews than in its others.

    A word counts once per review, whatever its case. It is reported if at least
    ``least_share`` of the category's complaints have it and a smaller share of the
    other reviews does. Reviews without a rating or a known category are left out;
    a product listed under several categories counts for the first of them.
    """
    category = products_clean.where(F.col("category").isNotNull()).groupBy("product_id").agg(F.min("category").alias("category"))
    rated = reviews_clean.where(F.col("rating").isNotNull()).dropDuplicates(["review_id"])
    poor = F.col("rating_category") == "Poor"
    texts = F.concat_ws(" ", "title", "review_text")
    words = F.array_distinct(F.transform(F.regexp_extract_all(texts, F.lit(WORD), F.lit(0)), F.lower))
    # The empty word stands for the review itself, so one aggregation gives words and totals.
    counted = rated.select("product_id", poor.alias("poor"), F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
    counts = counted.groupBy("product_id", "word").agg(F.count_if("poor").alias("complaints"), F.count_if(~F.col("poor")).alias("others"))
    counts = counts.join(category, "product_id").groupBy("category", "word").agg(F.sum("complaints").alias("complaints"), F.sum("others").alias("others"))
    totals = counts.where("word = ''").select("category", F.col("complaints").alias("all_complaints"), F.col("others").alias("all_others"))
    share = F.col("complaints") / F.col("all_complaints")
    other = F.when(F.col("all_others") > 0, F.col("others") / F.col("all_others")).otherwise(0.0)
    found = counts.where("word <> '' AND complaints > 0").join(totals, "category")
    found = found.select("category", "word", "complaints", share.alias("complaint_share"), other.alias("other_share"))
    return found.where((F.col("complaint_share") >= least_share) & (F.col("complaint_share") > F.col("other_share")))


def verified_reviews(reviews_once: DataFrame, orders_latest: DataFrame, order_items_dedup: DataFrame) -> DataFrame:
    """Each review with whether its author had bought the product by the day of the review, and when first.

    Cancelled orders don't count, returned ones do. The first purchase of each
    customer and product decides, so the join carries one row for each of them.
    """
    orders = orders_latest.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull() & ~F.col("status").eqNullSafe("cancelled"))
    lines = order_items_dedup.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    first = lines.join(orders.select("order_id", "customer_id", "order_date"), "order_id")
    first = first.groupBy("product_id", "customer_id").agg(F.min("order_date").alias("bought_at"))
    joined = reviews_once.select("review_id", "product_id", "customer_id", "rating", "review_date").join(first, ["product_id", "customer_id"], "left")
    backed = F.coalesce(F.to_date("bought_at") <= F.to_date("review_date"), F.lit(False))
    return joined.select(
        "review_id", "product_id", "customer_id", "rating", backed.alias("verified"), F.when(backed, F.col("bought_at")).alias("bought_at")
    )


COMPLAINT_WORDS_SQL = with_views(f"""
SELECT * FROM (
  WITH rated AS (
    SELECT DISTINCT review_id, category, rating_category = 'Poor' AS poor, concat_ws(' ', title, review_text) AS body
    FROM reviews_clean JOIN (SELECT product_id, min(category) AS category FROM products_clean WHERE category IS NOT NULL GROUP BY product_id)
    USING (product_id) WHERE rating IS NOT NULL),
  words AS (
    SELECT category, word, count(*) FILTER (poor) AS complaints, count(*) FILTER (NOT poor) AS others
    FROM (SELECT DISTINCT review_id, category, poor, lower(unnest(regexp_extract_all(body, '{WORD}'))) AS word FROM rated)
    GROUP BY ALL),
  totals AS (SELECT category, count(*) FILTER (poor) AS all_complaints, count(*) FILTER (NOT poor) AS all_others FROM rated GROUP BY ALL)
  SELECT category, word, complaints, complaints / all_complaints AS complaint_share,
         CASE WHEN all_others > 0 THEN others / all_others ELSE 0 END AS other_share
  FROM words JOIN totals USING (category) WHERE complaints > 0)
WHERE complaint_share >= 0.01 AND complaint_share > other_share
""", "reviews_clean", "products_clean")

VERIFIED_REVIEWS_SQL = with_views("""
SELECT r.review_id, r.product_id, r.customer_id, r.rating, count(o.order_id) > 0 AS verified, min(o.order_date) AS bought_at
FROM reviews_once r
LEFT JOIN (SELECT order_id, customer_id, order_date, product_id FROM orders_latest JOIN order_items_dedup USING (order_id)
           WHERE order_date IS NOT NULL AND status IS DISTINCT FROM 'cancelled') o
  ON o.product_id = r.product_id AND o.customer_id = r.customer_id AND CAST(o.order_date AS DATE) <= CAST(r.review_date AS DATE)
GROUP BY r.review_id, r.product_id, r.customer_id, r.rating
""", "reviews_once", "orders_latest", "order_items_dedup")
