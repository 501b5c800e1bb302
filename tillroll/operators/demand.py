"""How many units of each product will be asked for in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_sum_decimal, outlier_sum
from tillroll.functions.dates import ntz_literal
from tillroll.session import materialize

YEAR = 364  # whole weeks, so that periods a year apart start on the same weekday


def product_demand_forecast(
    order_items_dedup: DataFrame, orders_latest: DataFrame, cut_off: dt.datetime = dt.datetime(2024, 12, 4), days: int = 28
) -> DataFrame:
    """Units that each product is expected to sell in the ``days`` from the cut-off on, beside what it sold then and just before.

    A product's weight is what it sold in the year before the cut-off. The season is
    the whole shop's: how much these days sold a year ago against the year before them.
    In the shop's first two years, without such a season, sales are taken as even. No
    order placed at or after the cut-off has any part in a forecast. All periods come
    from one aggregation.
    """
    dated = orders_latest.where("order_date IS NOT NULL").select("order_id", "order_date")
    lines = order_items_dedup.where("product_id IS NOT NULL").select("order_id", "product_id", "quantity").join(dated, "order_id")

    def sold(start: int, length: int):
        """The quantity of a line if it was ordered in the ``length`` days from ``start`` days after the cut-off on."""
        first = cut_off + dt.timedelta(days=start)
        inside = (F.col("order_date") >= ntz_literal(first)) & (F.col("order_date") < ntz_literal(first + dt.timedelta(days=length)))
        return F.when(inside, F.col("quantity"))

    units = lambda c: exact_sum_decimal(c).cast("double") + F.coalesce(outlier_sum(c), F.lit(0.0))
    periods = materialize(lines.groupBy("product_id").agg(
        F.min("order_date").alias("first_sale"), units(sold(0, days)).alias("actual_units"), units(sold(-days, days)).alias("previous_units"),
        exact_sum_decimal(sold(-YEAR, YEAR)).alias("year"), exact_sum_decimal(sold(-YEAR, days)).alias("season"),
        exact_sum_decimal(sold(-2 * YEAR, YEAR)).alias("year_before"),
    ))
    whole = periods.agg(F.sum("season").cast("double").alias("season"), F.sum("year_before").cast("double").alias("year")).first()
    share = whole.season / whole.year if whole.year and whole.year > 0 and whole.season > 0 else days / YEAR
    return periods.where(F.col("first_sale") < ntz_literal(cut_off)).select(
        "product_id", F.greatest(F.col("year").cast("double") * share, F.lit(0.0)).alias("forecast_units"), "actual_units", "previous_units"
    )
