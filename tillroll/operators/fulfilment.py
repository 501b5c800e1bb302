"""How long orders wait in each status before they move on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import dedup
from tillroll.operators.ranking import join_null_safe, value_ranks
from tillroll.operators.reference_sql import with_views

MICROSECONDS_AN_HOUR = 3_600_000_000


def status_stays(orders_clean: DataFrame) -> DataFrame:
    """Each order's stays in one status that came to an end: status, next_status, ended_at and their length in microseconds.

    A stay is an unbroken run of exported versions with the same status. Copies and
    versions of the same moment are reduced to one before an order's versions are put
    in sequence. Rows without an order id or time of export belong to no stay.
    """
    moment = F.to_timestamp_ntz(F.col("updated_at"))
    rows = orders_clean.where(F.col("order_id").isNotNull() & moment.isNotNull())
    picked = F.min_by(F.struct("status"), F.struct(*dedup.version_order(rows))).alias("v")
    versions = rows.groupBy("order_id", moment.alias("at")).agg(picked).select("order_id", "at", "v.status")
    order = Window.partitionBy("order_id").orderBy("at")
    previous = F.lag(F.struct("status")).over(order)
    starts = versions.withColumn("_previous", previous).where("_previous IS NULL OR NOT (_previous.status <=> status)")
    following = F.lead(F.struct("at", "status")).over(order).alias("next")
    stays = starts.select("status", "at", following).where("next IS NOT NULL")
    return stays.select(
        "status", F.col("next.status").alias("next_status"), F.col("next.at").alias("ended_at"),
        F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next.at")).alias("length"),
    )


def order_handling_times(orders_clean: DataFrame) -> DataFrame:
    """Median and 90th percentile of the hours spent in a status, by the next status and the month of the move.

    A month's moves from one status to another can be a large share of all rows, so
    positions come from range-split ranks and not from one list for each group.
    """
    keys = ["status", "next_status", "end_year", "end_month"]
    ended = {"end_year": F.year("ended_at"), "end_month": F.month("ended_at")}
    ranked = value_ranks(status_stays(orders_clean).withColumns(ended), "length", keys)
    sizes = ranked.groupBy(*keys).agg(F.sum("_n").alias("stays"))

    def at(position: str):
        place = F.expr(position)
        return F.min(F.when((F.col("_before") < place) & (place <= F.col("_before") + F.col("_n")), F.col("_v")))

    found = join_null_safe(ranked, sizes, keys).groupBy(*keys, "stays").agg(
        at("(stays + 1) div 2").alias("lower"), at("stays div 2 + 1").alias("upper"), at("(9 * stays + 9) div 10").alias("p90"),
    )
    return found.select(
        *keys, "stays", ((F.col("lower") + F.col("upper")) / 2 / MICROSECONDS_AN_HOUR).alias("median_hours"),
        (F.col("p90") / MICROSECONDS_AN_HOUR).alias("p90_hours"),
    )


ORDER_HANDLING_TIMES_SQL = with_views("""
SELECT * FROM (
  WITH versions AS (
    SELECT order_id, CAST(updated_at AS TIMESTAMP) AS moment, status,
           row_number() OVER (PARTITION BY order_id, CAST(updated_at AS TIMESTAMP) ORDER BY status NULLS FIRST, payment_method NULLS FIRST,
             total_amount NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST) AS rn
    FROM orders_clean WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
  marked AS (
    SELECT *, lag(moment) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status AS starts
    FROM versions WHERE rn = 1 WINDOW w AS (PARTITION BY order_id ORDER BY moment)),
  stays AS (
    SELECT status, lead(status) OVER w AS next_status, lead(moment) OVER w AS ended, (epoch_us(lead(moment) OVER w) - epoch_us(moment)) / 3600000000.0 AS hours
    FROM marked WHERE starts WINDOW w AS (PARTITION BY order_id ORDER BY moment)),
  placed AS (
    SELECT *, year(ended) AS y, month(ended) AS m, row_number() OVER (PARTITION BY status, next_status, year(ended), month(ended) ORDER BY hours) AS rn,
           count(*) OVER (PARTITION BY status, next_status, year(ended), month(ended)) AS n
    FROM stays WHERE ended IS NOT NULL)
  SELECT status, next_status, CAST(y AS INTEGER) AS end_year, CAST(m AS INTEGER) AS end_month, count(*) AS stays,
         median(hours) AS median_hours, min(hours) FILTER (rn * 10 >= n * 9) AS p90_hours
  FROM placed GROUP BY ALL)
""", "orders_clean")
