"""Compare two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _fingerprint(df: DataFrame):
    """128 bits for a row's values, each hashed with its length, so that only equal rows share them."""
    def text(field):
        number = isinstance(field.dataType, (DoubleType, FloatType))
        value = (F.col(field.name) + F.lit(0).cast(field.dataType) if number else F.col(field.name)).cast("string")  # -0.0 equals 0.0
        return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("null"))

    return F.unhex(F.md5(F.concat(*[text(f) for f in df.schema.fields]).cast("binary")))


def matching_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: how many rows of ``copy`` equal a row of ``source``, matched
    as multisets (each source row matches at most one copy row).

    Both sides are tagged and grouped together by a fingerprint of every column,
    so nulls match nulls and long texts are not shuffled.
    """
    cols = source.columns
    both = source.select(*cols, F.lit(1).alias("_side")).unionByName(
        copy.select(*cols, F.lit(2).alias("_side"))
    )
    groups = both.groupBy(_fingerprint(both.drop("_side")).alias("_row")).agg(
        F.count(F.when(F.col("_side") == 1, True)).alias("_a"),
        F.count(F.when(F.col("_side") == 2, True)).alias("_b"),
    )
    return groups.agg(
        F.coalesce(F.sum(F.least("_a", "_b")), F.lit(0)).cast("long").alias("rows_matching"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_in_copy"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("rows_in_source"),
    )


def same_rows(source: DataFrame, copy: DataFrame) -> bool:
    """True when both tables hold the same multiset of rows."""
    r = matching_rows(source, copy).first()
    return r["rows_matching"] == r["rows_in_copy"] == r["rows_in_source"]
