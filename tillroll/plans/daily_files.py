"""Load years of daily order files into one stored table, each file once.

Files lie at ``yyyy/MM/dd/orders_N.csv`` below one folder. Their columns may change
over the years and stand in any order. The file with a date's highest number replaces
the date's others, whether it comes with them or later.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources import RAW_SCHEMAS, lake_fs, read_csv_table, versions

DAILY_FILE = re.compile(r"/(\d{4})/(\d{2})/(\d{2})/orders_(\d+)\.csv$")
DAY = "_day"  # names the folders only; the rows hold their date as drop_date


def newest_files(paths: list[str]) -> dict[str, tuple[int, str]]:
    """Number and path of each date's file with the highest number."""
    found: dict[str, tuple[int, str]] = {}
    for path in paths:
        if name := DAILY_FILE.search(path):
            day, number = "-".join(name.groups()[:3]), int(name[4])
            found[day] = max(found.get(day, (-1, "")), (number, path))
    return found


def _rows(spark: SparkSession, files: dict[str, tuple[int, str]], multiline: bool) -> DataFrame | None:
    """The cleaned rows of the files with their drop_date; None if all files are empty.

    Spark takes the header of one file for all that it reads together, so only files
    with the same header are. There is one file a day, and only first lines pass
    through here.
    """
    paths = [path for _, path in files.values()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: lake_fs.first_line(spark, path), paths))
    columns = {f.name: f.dataType for f in RAW_SCHEMAS["orders"].fields}
    tables = None
    for header in sorted({h for h in headers if h}):
        alike = [path for path, h in zip(paths, headers) if h == header]
        rows = read_csv_table(spark, alike, "orders", multiline)
        day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}/\d{2}/\d{2})/[^/]*$", 1), "yyyy/MM/dd")
        present = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        rows = rows.select(*present, day.alias("drop_date"))
        tables = rows if tables is None else tables.unionAll(rows)
    if tables is None:
        return None
    clean = cleaning.clean_orders(tables)
    return clean.select(*[c for c in clean.columns if c != "drop_date"], "drop_date")


def load_daily_files(spark: SparkSession, folder: str, table: str, multiline: bool = True) -> list[str]:
    """Add the rows of all files in ``folder`` that ``table`` does not hold yet; returns the dates that were loaded.

    A date is replaced as a whole, also by a file without rows. Readers see all loaded
    dates at once. Running again without new files changes nothing, and the order in which
    files arrive makes no difference. Turn ``multiline`` off for files without quoted
    line breaks, so that large ones are read in parallel. Read the table with :func:`read_daily_table`.
    """
    held = {day: int(number) for day, number in (p.label.split("/") for p in versions.parts(spark, table))}
    files = {day: f for day, f in newest_files(lake_fs.list_files(spark, folder)).items() if f[0] > held.get(day, -1)}
    if not files:
        return []
    version = versions.new_version_id()
    path, empty = versions.version_path(table, version), versions.version_path(table, f"{version}-empty")
    rows = _rows(spark, files, multiline)
    if rows is not None:
        # Dates are kept together to write few files, but a very large one is split over several tasks.
        rows.withColumn(DAY, F.col("drop_date")).hint("rebalance", DAY).write.partitionBy(DAY).parquet(path)
    written = {name.removeprefix(f"{DAY}=") for name, is_file, _ in lake_fs.list_dir(spark, path) if not is_file}
    if files.keys() - written:
        spark.createDataFrame([], _stored_schema(spark)).write.parquet(empty)
    place = lambda day: f"version-{version}/{DAY}={day}" if day in written else f"version-{version}-empty"
    fresh = {f"{day}/{number}": place(day) for day, (number, _) in files.items()}
    versions.replace_parts(spark, table, fresh, gone={f"{day}/{held[day]}" for day in files if day in held})
    return sorted(files)


def _stored_schema(spark: SparkSession):
    clean = cleaning.clean_orders(spark.createDataFrame([], RAW_SCHEMAS["orders"]))
    return clean.withColumn("drop_date", F.lit(None).cast("date")).schema


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows loaded so far: the columns of cleaned orders and ``drop_date``."""
    paths = sorted({part.path for part in versions.parts(spark, table)})
    schema = _stored_schema(spark)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
