"""Erase the personal data of customers from the lake's stored tables.

Their customer records, exports and history are deleted; orders and reviews stay,
without saying whose they were, so product and monthly figures don't change. Only
parts that hold one of these customers are written anew, and each table switches in
one step. A stopped run is finished by running it again.

The parts that were replaced are hidden from readers but still in storage, as is
any earlier version: :func:`hidden_folders` lists what remains to be deleted there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans import deliveries, refresh
from tillroll.session import scratch_path
from tillroll.sources import RAW_TABLES, lake_fs, versions

EXPORTS, HISTORY = "customer_exports", "customer_history"
REPORT = "table_name string, rows_deleted bigint, rows_blanked bigint, row_count bigint"


def stored_tables(lake_root: str) -> dict[str, str]:
    """Where each table of the lake is stored, raw tables first."""
    raw = {name: deliveries.raw_path(lake_root, name) for name in (*RAW_TABLES, EXPORTS)}
    return {**raw, **{name: refresh.destination(lake_root, name) for name in refresh.ZONES}, HISTORY: lake_fs.join(lake_root, "processed", HISTORY)}


def _without(rows: DataFrame, erased: DataFrame, keep_rows: bool) -> DataFrame:
    if not keep_rows:
        return rows.join(erased, "customer_id", "left_anti").select(rows.columns)
    marked = rows.join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left")
    return marked.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(rows.columns)


def erase_customers(spark: SparkSession, lake_root: str, customers: DataFrame) -> DataFrame:
    """Erase every ``customer_id`` of ``customers`` from all stored tables.

    Returns one row per table: table_name, rows_deleted, rows_blanked (rows that
    lost their customer_id) and row_count (rows left). A second run with the same
    customers changes nothing. Tables that the lake doesn't hold are left out.
    """
    listed = scratch_path(spark, "erased")
    customers.select("customer_id").where("customer_id IS NOT NULL").distinct().write.parquet(listed)
    erased = spark.read.parquet(listed)  # as a stored table its size is known, so a short list is sent to the rows and not the rows to the list
    anonymous = {"orders", "reviews", *(cleaning.CLEAN_NAMES[t] for t in ("orders", "reviews"))}
    personal = {"customers", EXPORTS, HISTORY, cleaning.CLEAN_NAMES["customers"]}

    def erase(name: str, table: str) -> list[int]:
        hit = 0
        for part in versions.parts(spark, table) if name in anonymous | personal else ():
            rows = spark.read.parquet(part.path)
            if found := rows.join(erased, "customer_id", "left_semi").count():
                version = versions.new_version_id()
                _without(rows, erased, name in anonymous).write.parquet(versions.version_path(table, version))
                versions.replace_part(spark, table, part.folder, version)
                hit += found
        return [0 if name in anonymous else hit, hit if name in anonymous else 0, deliveries.read_table(spark, table).count()]

    tables = {n: t for n, t in stored_tables(lake_root).items() if n not in refresh.METRIC_OUTPUTS and versions.parts(spark, t)}
    report: dict[str, list[int]] = refresh.in_parallel({n: partial(erase, n, t) for n, t in tables.items()})
    for name, removed, added, count in deliveries.update_metrics(spark, lake_root, versions.new_version_id()):
        report[name] = [removed - added, 0, count]
    return spark.createDataFrame([(name, *report[name]) for name in stored_tables(lake_root) if name in report], REPORT)


def hidden_folders(spark: SparkSession, lake_root: str) -> list[str]:
    """Folders of all stored tables that no reader uses any more; they may still hold personal data."""
    found = []
    for table in stored_tables(lake_root).values():
        current = {p.folder for p in versions.parts(spark, table)}
        found += [lake_fs.join(table, name) for name, is_file, _ in lake_fs.list_dir(spark, table) if not is_file and name.startswith("version-") and name not in current]
    return found
