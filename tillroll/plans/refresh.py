"""The nightly refresh: load, clean, derive, publish and report.

Order of work, chosen so that a failure never leaves a half-written lake:

1. Check that every present raw table has its required columns, and parse
   every date column once (a small job reading only those columns). A bad
   date stops the run here, before anything is written.
2. Write each output as a new version below its destination, which no reader
   sees yet, counting rows on the write itself (no extra pass).
   Metric tables are derived from the new cleaned tables, so the raw
   exports are read and cleaned once, and each metric table is sorted by
   its key as it is written.
3. Make each new version current in one step: readers find the old table or
   the new one, complete, also if the run is stopped in between. A failed
   write does not stop the others; the run reports each output and fails
   as a whole.

Only tables whose inputs are present are built, so a partial drop refreshes
exactly the outputs it can and leaves the others untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillroll.operators import cleaning, metrics
from tillroll.sources import lake_fs, versions
from tillroll.sources.csv_io import csv_writer, read_csv

# Outputs in the order they are written, with their zone.
CLEAN_OUTPUTS: tuple[str, ...] = (
    "customers_clean", "products_clean", "orders_clean", "order_items_clean", "reviews_clean",
)
METRIC_OUTPUTS: tuple[str, ...] = ("customer_metrics", "product_metrics", "monthly_sales")
ZONES: dict[str, str] = {**{n: "processed" for n in CLEAN_OUTPUTS}, **{n: "metrics" for n in METRIC_OUTPUTS}}
ZONE_DIRS: dict[str, str] = {"processed": "processed", "metrics": "processed/metrics"}

# Raw tables each metric table needs.
METRIC_INPUTS: dict[str, tuple[str, ...]] = {
    "customer_metrics": ("customers", "orders"),
    "product_metrics": ("products", "order_items"),
    "monthly_sales": ("orders",),
}

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("zone", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("ok", BooleanType(), False),
])


class NoInputsError(RuntimeError):
    """The raw zone holds none of the five tables."""


class RefreshFailed(RuntimeError):
    """At least one output could not be written; the others were."""

    def __init__(self, run: "RefreshRun"):
        failed = [r.table_name for r in run.results if not r.ok]
        super().__init__(f"refresh failed for: {', '.join(failed)}")
        self.run = run


@dataclass
class OutputResult:
    table_name: str
    zone: str
    row_count: int | None
    ok: bool
    error: str | None = None


@dataclass
class RefreshRun:
    results: list[OutputResult] = field(default_factory=list)
    loaded_counts: dict[str, int] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return bool(self.results) and all(r.ok for r in self.results)

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per output: table_name, zone, row_count, ok."""
        rows = [(r.table_name, r.zone, r.row_count, r.ok) for r in self.results]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


def outputs_for(present: set[str] | frozenset[str]) -> list[str]:
    """Names of the outputs buildable from the present raw tables, in write order."""
    out = [cleaning.CLEAN_NAMES[t] for t in ("customers", "products", "orders", "order_items", "reviews") if t in present]
    out += [m for m in METRIC_OUTPUTS if all(t in present for t in METRIC_INPUTS[m])]
    return out


def clean_all(
    raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None, date_formats: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Cleaned table of every present raw table (lazy plans)."""
    return {cleaning.CLEAN_NAMES[t]: cleaning.clean_table(t, df, as_of, date_formats) for t, df in raw.items()}


def derive_metrics(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Metric tables whose cleaned inputs are present (lazy plans)."""
    out: dict[str, DataFrame] = {}
    if "customers_clean" in clean and "orders_clean" in clean:
        out["customer_metrics"] = metrics.customer_metrics(clean["customers_clean"], clean["orders_clean"])
    if "products_clean" in clean and "order_items_clean" in clean:
        out["product_metrics"] = metrics.product_metrics(clean["products_clean"], clean["order_items_clean"])
    if "orders_clean" in clean:
        out["monthly_sales"] = metrics.monthly_sales(clean["orders_clean"])
    return out


def build_outputs(raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All outputs buildable from the present raw tables, as lazy plans."""
    clean = clean_all(raw, as_of)
    return {**clean, **derive_metrics(clean)}


def validate(raw: Mapping[str, DataFrame], date_formats: Mapping[str, str] | None = None) -> dict[str, int]:
    """Check required columns and read every date and key; returns loaded row counts.

    Raises before anything is written: a missing column raises
    ``MissingColumnsError``, and a date or key that does not fit raises from Spark.
    """
    if not raw:
        raise NoInputsError("no raw tables to refresh")
    for table, df in raw.items():
        cleaning.require_columns(df, table)
    checks = {table: cleaning.date_check(table, df, date_formats) for table, df in raw.items()}
    rows = in_parallel({t: (lambda d=d: d.first()) for t, d in checks.items()})
    return {t: int(r["rows"]) for t, r in rows.items()}


def in_parallel(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several threads, so small tables
    share the cluster instead of queueing; results keep the input order.
    The first error is raised after all tasks finish."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def destination(lake_root: str, name: str, destinations: Mapping[str, str] | None = None) -> str:
    if destinations and name in destinations:
        return destinations[name]
    return lake_fs.join(lake_root, ZONE_DIRS[ZONES[name]], name)


def _write(df: DataFrame, path: str, fmt: str) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = csv_writer(observed) if fmt == "csv" else observed.write.format(fmt)
    writer.mode("errorifexists").save(path)
    return int(obs.get["rows"])


def _read_back(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.format(fmt).load(path)


def refresh(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    lake_root: str,
    as_of: dt.datetime | None = None,
    fmt: str = "parquet",
    destinations: Mapping[str, str] | None = None,
    raise_on_failure: bool = True,
    only: Iterable[str] | None = None,
    date_formats: Mapping[str, str] | None = None,
) -> RefreshRun:
    """Refresh every output buildable from ``raw`` under ``lake_root``.

    ``raw`` maps raw table names (customers, products, orders, order_items,
    reviews) to DataFrames; absent names are skipped. ``destinations``
    overrides the folder of individual outputs; ``only`` limits the outputs
    written (metric tables are then derived from the cleaned plans).
    ``date_formats`` names the format of date columns that are not ISO, such as
    ``{"date_of_birth": "dd/MM/yyyy"}``. Returns the run with one result per output; raises ``RefreshFailed`` (carrying the run) when any
    write failed and ``raise_on_failure`` is set.
    """
    run = RefreshRun(loaded_counts=validate(raw, date_formats))
    version = versions.new_version_id()
    clean = clean_all(raw, as_of, date_formats)
    staged: dict[str, str] = {}

    def stage(name: str, df: DataFrame) -> OutputResult:
        tmp = versions.version_path(destination(lake_root, name, destinations), version)
        try:
            rows = _write(df, tmp, fmt)
            staged[name] = tmp
            return OutputResult(name, ZONES[name], rows, True)
        except Exception as err:  # a failed write is reported, the run goes on
            lake_fs.delete(spark, tmp)
            try:
                rows = df.count()
            except Exception:
                rows = None
            return OutputResult(name, ZONES[name], rows, False, str(err)[:500])

    wanted = set(only) if only is not None else set(CLEAN_OUTPUTS) | set(METRIC_OUTPUTS)
    cleaned = in_parallel({
        n: (lambda n=n: stage(n, clean[n])) for n in CLEAN_OUTPUTS if n in clean and n in wanted
    })
    run.results.extend(cleaned.values())

    # Derive metrics from the staged cleaned tables: one read of the raw data.
    from_stage = {
        name: _read_back(spark, staged[name], fmt, clean[name].schema) if name in staged else df
        for name, df in clean.items()
    }
    derived = {n: df for n, df in derive_metrics(from_stage).items() if n in wanted}
    written = in_parallel({
        n: (lambda n=n, df=df: stage(n, df.orderBy(*metrics.METRIC_SORT_KEYS[n]))) for n, df in derived.items()
    })
    run.results.extend(written.values())

    for res in run.results:
        if not res.ok:
            continue
        dest = destination(lake_root, res.table_name, destinations)
        try:
            versions.make_current(spark, dest, version)
        except Exception as err:
            res.ok = False
            res.error = str(err)[:500]
            lake_fs.delete(spark, staged[res.table_name])

    if raise_on_failure and not run.ok:
        raise RefreshFailed(run)
    return run


def row_counts(raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    """Rows of each table as loaded, cleaned and derived, as one lazy table."""
    parts = []
    for table, df in raw.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("loaded").alias("stage"), F.lit(table).alias("table_name"), "row_count"))
    outputs = build_outputs(raw, as_of)
    for name, df in outputs.items():
        stage_name = "cleaned" if name in CLEAN_OUTPUTS else "derived"
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage_name).alias("stage"), F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each present raw table as read, as one lazy table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, df in raw.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_outputs(spark: SparkSession, lake_root: str, names, fmt: str = "parquet", schemas: Mapping[str, StructType] | None = None) -> dict[str, DataFrame]:
    """Read published outputs back by name."""
    out = {}
    for name in names:
        paths = versions.current_paths(spark, destination(lake_root, name))
        if fmt == "csv":
            out[name] = read_csv(spark, paths, (schemas or {}).get(name))
        else:
            out[name] = spark.read.format(fmt).load(paths)
    return out


def _counts_sql() -> tuple[str, str]:
    from tillroll.operators.reference_sql import with_views

    loaded = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM shop_{t}"
        for t in ("customers", "products", "orders", "order_items", "reviews")
    )
    staged = [("loaded", t, f"shop_{t}") for t in ("customers", "products", "orders", "order_items", "reviews")]
    staged += [("cleaned", n, n) for n in CLEAN_OUTPUTS] + [("derived", n, n) for n in METRIC_OUTPUTS]
    body = "\nUNION ALL\n".join(f"SELECT '{s}' AS stage, '{n}' AS table_name, count(*) AS row_count FROM {v}" for s, n, v in staged)
    return loaded, with_views(body, *CLEAN_OUTPUTS, *METRIC_OUTPUTS)


LOAD_RAW_ZONE_SQL, TABLE_ROW_COUNTS_SQL = _counts_sql()
