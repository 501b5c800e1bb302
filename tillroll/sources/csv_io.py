"""Headered CSV that reads back value for value.

Spark's CSV defaults escape quotes with a backslash, trim values and print
timestamps to the millisecond. These options keep doubled quotes, line
breaks inside quoted values, leading and trailing spaces, empty strings
distinct from nulls, and microsecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(**WRITE_OPTIONS)


# Quoted empty fields are read as this marker and turned back into empty
# strings, so that an unquoted empty field alone means null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Read a headered CSV folder; with ``schema``, columns are checked by name.

    An unquoted empty field is null; a quoted empty field is an empty string.
    """
    reader = spark.read.format("csv").options(**READ_OPTIONS).option("emptyValue", _EMPTY_MARK)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.load(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return df
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})


def read_text_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headered CSV with every column as text and no missing-value
    conversion: an empty field stays an empty string."""
    return (
        spark.read.format("csv")
        .options(**READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .load(path)
    )
