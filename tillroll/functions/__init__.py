"""Column expressions shared by every job: text, numbers, dates and bands."""

from tillroll.functions.bands import (
    age_group,
    order_value_band,
    price_category,
    rating_category,
    right_closed_band,
)
from tillroll.functions.dates import (
    DEFAULT_AS_OF,
    age_in_years,
    as_of_literal,
    fractional_days_between,
    parse_dated,
    parse_iso_timestamp,
    whole_days_between,
)
from tillroll.functions.numbers import (
    exact_money_sum,
    exact_sum_decimal,
    is_number_text,
    nan_to_null,
    outlier_sum,
    parse_number,
    round_mean,
    round_money,
    round_total,
)
from tillroll.functions.text import (
    NA_TOKENS,
    WHITESPACE,
    is_na_token,
    is_padded,
    na_to_null,
    nulls_for_na_tokens,
    strip,
)

__all__ = [
    "DEFAULT_AS_OF", "NA_TOKENS", "WHITESPACE",
    "age_group", "age_in_years", "as_of_literal", "exact_money_sum",
    "exact_sum_decimal", "fractional_days_between", "is_na_token",
    "is_number_text", "is_padded", "na_to_null", "nan_to_null", "nulls_for_na_tokens",
    "order_value_band", "outlier_sum", "parse_dated", "parse_iso_timestamp", "parse_number", "price_category",
    "rating_category", "right_closed_band", "round_mean", "round_money", "round_total", "strip", "whole_days_between",
]
