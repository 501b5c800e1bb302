"""Number parsing, exact money sums and half-to-even rounding.

Money is summed as a decimal so that results do not depend on how rows are
split across partitions (a double sum does), then rounded half to even to two
places, matching banker's rounding of the exports' reporting tools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is a number when it is an optional sign then digits with an
# optional decimal point (or a leading point), an optional exponent, or
# inf/infinity; case-insensitive, surrounding white space allowed.
NUMBER_PATTERN: str = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"

# Exact sums are carried at six places; inputs have at most four.
MONEY_DECIMAL = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text matches :data:`NUMBER_PATTERN`."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Lenient text-to-double: numbers parse, anything else becomes null.

    ``$5``, ``1,299.00``, ``1d``, ``two`` and ``NaN`` give null. Already
    numeric columns only have NaN turned into null.
    """
    c = _col(c)
    return F.when(is_number_text(c), F.btrim(c).try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _fits(c: Column) -> Column:
    """Whether a value is small enough to be summed exactly with any number of others."""
    return F.abs(c) < F.lit(1e18)


def exact_sum_decimal(c: Column | str) -> Column:
    """Decimal sum of the values below 1e18 (0 when there are none); :func:`outlier_sum` has the others."""
    c = _col(c).cast("double")
    return F.coalesce(F.sum(F.when(_fits(c), c).cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL))


def outlier_sum(c: Column | str) -> Column:
    """Floating-point sum of infinite and oversized values; null when there are none."""
    c = _col(c).cast("double")
    return F.sum(F.when(~_fits(c) & ~F.isnan(c), c))


def round_total(exact: Column | str, outliers: Column | str) -> Column:
    """A total in cents from its exact part and its outliers, as double."""
    exact, outliers = _col(exact), _col(outliers)
    return F.when(outliers.isNull(), F.bround(exact, 2).cast("double")).otherwise(exact.cast("double") + outliers)


def round_mean(exact: Column | str, outliers: Column | str, count: Column | str) -> Column:
    """A mean in cents, rounded once; null when the count is 0."""
    exact, outliers, some = _col(exact), _col(outliers), F.when(_col(count) != 0, _col(count))
    mean = exact.cast("decimal(38,12)") / some.cast("decimal(20,0)")
    return F.when(outliers.isNull(), F.bround(mean, 2).cast("double")).otherwise((exact.cast("double") + outliers) / some)


def round_money(c: Column | str) -> Column:
    """Round half to even at two places, exactly for decimals.

    Doubles are rounded on their decimal expansion, so 0.125 gives 0.12 and
    0.135 gives 0.14. Infinite and NaN values pass through.
    """
    c = _col(c)
    as_dec = c.try_cast(MONEY_DECIMAL)
    return F.when(as_dec.isNull() & c.isNotNull(), c.cast("double")).otherwise(
        F.bround(as_dec, 2).cast("double")
    )


def exact_money_sum(c: Column | str) -> Column:
    """Exact sum rounded half to even at two places; infinite and oversized values count as in floating point."""
    return round_total(exact_sum_decimal(c), outlier_sum(c))
