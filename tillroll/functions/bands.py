"""Band labels for ages, prices, ratings and order values.

Age and price bands are intervals open on the left and closed on the right;
a value outside every interval has no band. Rating bands are closed on the
left and unbounded, and a missing rating is the lowest band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (0,25] 18-25, (25,35] 26-35, (35,50] 36-50, (50,65] 51-65, (65,100] 65+.
AGE_EDGES: tuple[float, ...] = (0, 25, 35, 50, 65, 100)
AGE_LABELS: tuple[str, ...] = ("18-25", "26-35", "36-50", "51-65", "65+")

# Price bands: (0,50] Budget, (50,150] Mid-range, (150,500] Premium, (500,inf] Luxury.
PRICE_EDGES: tuple[float, ...] = (0, 50, 150, 500, float("inf"))
PRICE_LABELS: tuple[str, ...] = ("Budget", "Mid-range", "Premium", "Luxury")

# Rating bands by lower bound: >=4.5 Excellent, >=3.5 Good, >=2.5 Average, else Poor.
RATING_FLOORS: tuple[tuple[float, str], ...] = ((4.5, "Excellent"), (3.5, "Good"), (2.5, "Average"))
RATING_DEFAULT = "Poor"

# Order value bands: [0,25) 0-25, [25,50) 25-50, [50,100) 50-100, [100,250) 100-250, 250+;
# below 0 is a refund, a missing amount is unknown.
ORDER_VALUE_EDGES: tuple[float, ...] = (0, 25, 50, 100, 250)
ORDER_VALUE_LABELS: tuple[str, ...] = ("0-25", "25-50", "50-100", "100-250", "250+")


def right_closed_band(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the interval (edges[i], edges[i+1]] holding ``c``, else null.

    NaN and null fall in no interval.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi)) & ~F.isnan(c)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def age_group(age: Column) -> Column:
    return right_closed_band(age.cast("double"), AGE_EDGES, AGE_LABELS)


def price_category(price: Column) -> Column:
    return right_closed_band(price, PRICE_EDGES, PRICE_LABELS)


def rating_category(rating: Column) -> Column:
    """Rating band; a null (or NaN) rating is the default, lowest band."""
    usable = F.when(~F.isnan(rating), rating)
    out = None
    for floor, label in RATING_FLOORS:
        cond = usable >= F.lit(floor)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(RATING_DEFAULT))


def order_value_band(amount: Column) -> Column:
    """Left-closed order value band; negatives are refunds, null is unknown."""
    out = F.when(amount.isNull(), F.lit("unknown")).when(amount < F.lit(0), F.lit("refund"))
    bounds = list(ORDER_VALUE_EDGES[1:]) + [None]
    for hi, label in zip(bounds, ORDER_VALUE_LABELS):
        out = out.when(F.lit(True) if hi is None else amount < F.lit(hi), F.lit(label))
    return out
