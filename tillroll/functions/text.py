"""Text expressions: missing-value tokens and Unicode-aware stripping.

Raw exports arrive as text in which a handful of spellings mean "no value",
and where padding may be any Unicode white space, not only ASCII spaces.
Everything here is a ``Column -> Column`` function built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Spellings read as "missing" in every text column, exactly as written
# (no trimming, case-sensitive): the default missing-value tokens of the
# CSV readers the shop's exports were designed for.
NA_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>",
    "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The 29 characters that Python's str.strip() removes: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Spark's trim() only removes U+0020.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """Null when the value is one of :data:`NA_TOKENS`, else the value."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_na_token(c: Column | str) -> Column:
    """True for a non-null value that spells a missing value."""
    c = _col(c)
    return c.isNotNull() & c.isin(*NA_TOKENS)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as Python's strip."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_padded(c: Column | str) -> Column:
    """True when the text starts or ends with Unicode white space."""
    c = _col(c)
    return c.isNotNull() & (strip(c) != c)


def nulls_for_na_tokens(df: DataFrame) -> DataFrame:
    """Turn NA tokens into nulls in every string column, keeping column order."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return df
    return df.withColumns({name: na_to_null(F.col(name)) for name in text})
