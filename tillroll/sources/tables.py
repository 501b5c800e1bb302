"""Raw shop tables: names, declared schemas and readers.

The raw zone holds up to five tables, named customers, products, orders,
order_items and reviews. Measures and dates stay text as exported; keys are
64-bit integers. Readers bind columns by name, never by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.errors import AnalysisException

from tillroll.functions import na_to_null
from tillroll.sources import versions

RAW_TABLES: tuple[str, ...] = ("customers", "products", "orders", "order_items", "reviews")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("date_of_birth", S), ("registration_date", S), ("city", S), ("country_code", S),
    ),
    "products": _schema(
        ("product_id", L), ("sku", S), ("product_name", S), ("category", S), ("brand", S),
        ("price", S), ("weight_kg", D), ("description", S),
    ),
    "orders": _schema(
        ("order_id", L), ("customer_id", L), ("order_date", S), ("total_amount", S),
        ("status", S), ("payment_method", S), ("updated_at", S),
    ),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("line_number", I),
        ("quantity", S), ("unit_price", S),
    ),
    "reviews": _schema(
        ("review_id", L), ("product_id", L), ("customer_id", L), ("rating", S),
        ("review_date", S), ("title", S), ("review_text", S), ("helpful_votes", I),
    ),
}

# Key column of each raw table.
TABLE_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "reviews": "review_id",
}


def shop_export_paths(folder: str) -> dict[str, str]:
    """Paths of the shop's parquet exports in a folder (``shop_{table}.parquet``)."""
    return {name: f"{folder.rstrip('/')}/shop_{name}.parquet" for name in RAW_TABLES}


def raw_zone_paths(root: str, suffix: str = ".csv") -> dict[str, str]:
    """Paths of the five tables in a lake's raw zone (``raw-data/{table}.csv``)."""
    return {name: f"{root.rstrip('/')}/raw-data/{name}{suffix}" for name in RAW_TABLES}


def is_missing_path(err: Exception) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_parquet_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a parquet table, with the declared schema when the name is known."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(path)


def read_csv_table(
    spark: SparkSession,
    path: str | list[str],
    name: str | None = None,
    multiline: bool = True,
    text_keys: bool = False,
) -> DataFrame:
    """Read a headered CSV by header, all text, then cast declared columns by name.

    Quotes are doubled inside values and values may hold line breaks
    (``multiline``; turn it off for files without any, so that a large one is read
    in several tasks). Keys are whole numbers, and one that is not stops the job
    rather than getting lost; with ``text_keys`` they stay as they are written.
    Extra columns stay text; missing optional ones are absent.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    if name not in RAW_SCHEMAS:
        return raw
    types = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    typed = [c for c in raw.columns if c in types and not isinstance(types[c], StringType)]
    casts = {c: F.col(c).try_cast(types[c]) for c in typed if not c.endswith("_id")}
    if not text_keys:
        casts |= {c: _whole_number(c, f"{name}.{c}") for c in typed if c.endswith("_id")}
    return raw.withColumns(casts) if casts else raw


def _whole_number(column: str, label: str):
    """A key as a 64-bit number; missing-value tokens give null, anything else that is no number raises."""
    text = na_to_null(column)
    unfit = F.raise_error(F.concat(F.lit(f"{label} is not a whole number (read it with text keys): "), text)).cast("long")
    return F.when(text.isNotNull(), F.coalesce(text.try_cast("long"), unfit))


def load_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
    multiline: bool = True,
    text_keys: bool = False,
) -> dict[str, DataFrame]:
    """Load the current version of each named table, skipping the absent ones.

    ``multiline`` and ``text_keys`` are passed to :func:`read_csv_table`.

    Only a missing path is skipped; any other read error propagates, so a
    corrupt table is never silently left out.
    """
    out: dict[str, DataFrame] = {}
    for name, path in paths.items():
        path = versions.current_path(spark, path)
        try:
            if fmt == "parquet":
                out[name] = read_parquet_table(spark, path, name)
            elif fmt == "csv":
                out[name] = read_csv_table(spark, path, name, multiline, text_keys)
            else:
                out[name] = spark.read.format(fmt).load(path)
        except AnalysisException as err:
            if is_missing_path(err):
                continue
            raise
    return out


def load_shop_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five raw tables from a folder of shop parquet exports."""
    return load_tables(spark, shop_export_paths(folder), "parquet")


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from a folder of shop parquet exports."""
    return read_parquet_table(spark, shop_export_paths(folder)[name], name)


def read_customer_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records as exported over time, with ``exported_at``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/shop_customer_exports.parquet")


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's object listing (object_key, size_bytes, last_modified, ...)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/lake_listing.parquet")


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (row position in its file): the stored order.

    Reading parquet exposes each row's index within its file, so arrival
    order is known without a global sort or a single-task numbering.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
