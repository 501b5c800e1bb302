"""Revenue by the country in which customers lived when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_money_sum
from tillroll.functions import sql as q
from tillroll.operators.reference_sql import with_views
from tillroll.session import materialize


def orders_with_country(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders with ``country_code``, where the customer lived when ordering, and ``current_country``.

    ``history`` has each customer's versions with ``valid_from``. An order placed
    before the first version takes that one's country; without a customer or history
    both columns are null. Versions and orders are put on one time line, which is cut
    into days: a customer with a large share of all orders is spread over as many tasks,
    and only one row for each of their days is needed to carry the country from day to day.
    """
    placed = orders.select("customer_id", F.col("order_date").alias("at"), F.struct(*orders.columns).alias("o"))
    moves = history.select("customer_id", F.col("valid_from").alias("at"), F.struct("country_code").alias("home"))
    line = materialize(moves.unionByName(placed, allowMissingColumns=True).withColumn("day", F.to_date("at")))
    moved_at = F.when(F.col("home").isNotNull(), F.col("at"))
    ends = line.groupBy("customer_id", "day").agg(F.min_by("home", moved_at).alias("first"), F.max_by("home", moved_at).alias("last"))
    days = Window.partitionBy("customer_id").orderBy("day")
    whole = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = ends.where("customer_id IS NOT NULL").select(
        "customer_id", "day", F.last("last", True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", True).over(whole).alias("earliest"), F.last("last", True).over(whole).alias("latest"),
    )
    # At the same moment a version comes before an order, as it is valid from then on.
    so_far = Window.partitionBy("customer_id", "day").orderBy("at", F.col("o").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("today", F.last("home", True).over(so_far)).where("o IS NOT NULL").join(carried, ["customer_id", "day"], "left")
    return known.select("o.*", F.coalesce("today", "before", "earliest")["country_code"].alias("country_code"), F.col("latest.country_code").alias("current_country"))


def revenue_by_residence(orders_latest: DataFrame, history: DataFrame) -> DataFrame:
    """Orders and revenue per quarter and country of residence at the time of ordering.

    Cancelled and returned orders bring nothing. ``moved_orders`` are those of
    customers whose record shows another country today. A later move changes no
    revenue of the quarters before it.
    """
    counts = F.coalesce(~F.col("status").isin("cancelled", "returned"), F.lit(True))
    orders = orders_latest.where(F.col("order_date").isNotNull() & counts).select("customer_id", "order_date", "total_amount")
    found = orders_with_country(orders, history)
    return found.groupBy(F.year("order_date").alias("order_year"), F.quarter("order_date").alias("order_quarter"), "country_code").agg(
        F.count(F.lit(1)).alias("orders"), exact_money_sum("total_amount").alias("revenue"),
        F.count_if(~F.col("country_code").eqNullSafe(F.col("current_country"))).alias("moved_orders"),
    )


REVENUE_BY_RESIDENCE_SQL = with_views(f"""
SELECT * FROM (
  WITH records AS (
    SELECT customer_id, CAST(exported_at AS TIMESTAMP) AS moment, {q.na('country_code')} AS country,
           row_number() OVER (PARTITION BY customer_id, CAST(exported_at AS TIMESTAMP) ORDER BY {q.na('first_name')} NULLS FIRST, {q.na('last_name')} NULLS FIRST,
             {q.strip('lower(' + q.na('email') + ')')} NULLS FIRST, {q.na('phone')} NULLS FIRST, {q.na('city')} NULLS FIRST, {q.na('country_code')} NULLS FIRST) AS rn
    FROM shop_customer_exports),
  homes AS (SELECT * FROM records WHERE rn = 1),
  ends AS (SELECT customer_id, first(country ORDER BY moment) AS first, last(country ORDER BY moment) AS last FROM homes GROUP BY customer_id),
  placed AS (
    SELECT o.*, CASE WHEN h.customer_id IS NULL THEN e.first ELSE h.country END AS country_code, e.last
    FROM (SELECT * FROM orders_latest WHERE order_date IS NOT NULL AND coalesce(status NOT IN ('cancelled', 'returned'), true)) o
    ASOF LEFT JOIN homes h ON o.customer_id = h.customer_id AND o.order_date >= h.moment LEFT JOIN ends e ON e.customer_id = o.customer_id)
  SELECT order_year, CAST(quarter(order_date) AS INTEGER) AS order_quarter, country_code, count(*) AS orders,
         {q.money_sum('total_amount')} AS revenue, count(*) FILTER (country_code IS DISTINCT FROM last) AS moved_orders
  FROM placed GROUP BY ALL)
""", "orders_latest")
