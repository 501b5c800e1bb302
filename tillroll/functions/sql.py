"""DuckDB spellings of the column rules, used to write reference SQL.

Each job that can be stated in plain SQL keeps that SQL beside its code; the
tests run it in DuckDB over the same tables and compare. These helpers keep
the per-column rules (NA tokens, stripping, number pattern, exact sums,
half-to-even rounding) identical across all of those statements.
"""

from __future__ import annotations

from tillroll.functions.numbers import NUMBER_PATTERN
from tillroll.functions.text import NA_TOKENS, WHITESPACE

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
_NUM = NUMBER_PATTERN.replace("'", "''")


def na(col: str) -> str:
    """NULL for NA tokens."""
    return f"(CASE WHEN {col} IN ({_NA_LIST}) THEN NULL ELSE {col} END)"


def is_na(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} IN ({_NA_LIST}))"


def strip(col: str) -> str:
    return f"trim({col}, {_WS})"


def is_number(col: str) -> str:
    return f"regexp_matches({col}, '{_NUM}')"


def number(col: str) -> str:
    """Lenient text-to-double after NA tokens became NULL."""
    return f"(CASE WHEN {is_number(col)} THEN TRY_CAST(trim({col}, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' ') AS DOUBLE) END)"


def ts(col: str) -> str:
    return f"CAST({col} AS TIMESTAMP)"


def dec(col: str) -> str:
    return f"CAST({col} AS DECIMAL(38,6))"


def exact_sum(col: str) -> str:
    """Decimal sum of non-null values, 0 when none (a DECIMAL)."""
    return f"coalesce(sum({dec(col)}), CAST(0 AS DECIMAL(38,6)))"


def round_even(expr: str) -> str:
    """Half-to-even rounding at two places of a DECIMAL expression, as DOUBLE."""
    x = f"(({expr}) * 100)"
    return (
        f"CAST((CASE WHEN {x} - floor({x}) = 0.5 "
        f"THEN (CASE WHEN CAST(floor({x}) AS HUGEINT) % 2 = 0 THEN floor({x}) ELSE floor({x}) + 1 END) "
        f"ELSE round({x}) END) / 100 AS DOUBLE)"
    )


def money_sum(col: str) -> str:
    return round_even(exact_sum(col))


def age_group(age: str) -> str:
    return (
        f"(CASE WHEN {age} > 0 AND {age} <= 25 THEN '18-25' WHEN {age} > 25 AND {age} <= 35 THEN '26-35' "
        f"WHEN {age} > 35 AND {age} <= 50 THEN '36-50' WHEN {age} > 50 AND {age} <= 65 THEN '51-65' "
        f"WHEN {age} > 65 AND {age} <= 100 THEN '65+' END)"
    )


def price_category(price: str) -> str:
    return (
        f"(CASE WHEN isnan({price}) THEN NULL WHEN {price} > 0 AND {price} <= 50 THEN 'Budget' "
        f"WHEN {price} > 50 AND {price} <= 150 THEN 'Mid-range' "
        f"WHEN {price} > 150 AND {price} <= 500 THEN 'Premium' WHEN {price} > 500 THEN 'Luxury' END)"
    )


def rating_category(rating: str) -> str:
    return (
        f"(CASE WHEN {rating} >= 4.5 THEN 'Excellent' WHEN {rating} >= 3.5 THEN 'Good' "
        f"WHEN {rating} >= 2.5 THEN 'Average' ELSE 'Poor' END)"
    )


def round_even_ratio(num: str, den: str) -> str:
    """Half-to-even rounding at two places of DECIMAL ``num`` / integer ``den``.

    Done in exact integer arithmetic (DuckDB divides decimals as doubles).
    NULL when ``den`` is 0.
    """
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"(CAST({den} AS HUGEINT) * 10000)"
    fl = f"(CASE WHEN {n} >= 0 THEN {n} // {d} ELSE -((-{n} + {d} - 1) // {d}) END)"
    rem = f"({n} - {fl} * {d})"
    r = (
        f"(CASE WHEN 2 * {rem} > {d} THEN {fl} + 1 WHEN 2 * {rem} < {d} THEN {fl} "
        f"WHEN {fl} % 2 = 0 THEN {fl} ELSE {fl} + 1 END)"
    )
    return f"(CASE WHEN {den} = 0 THEN NULL ELSE CAST({r} AS DOUBLE) / 100 END)"
