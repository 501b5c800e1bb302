"""Command line: run the whole night, land dropped files, refresh the outputs or run any named job.

    python -m tillroll nightly /data/drop --lake s3a://shop-lake [--as-of 2025-01-31] [--date-format date_of_birth=dd/MM/yyyy]
    python -m tillroll land /data/drop --lake s3a://shop-lake
    python -m tillroll refresh --lake s3a://shop-lake [--as-of 2025-01-31] [--raw-format csv] [--out-format parquet]
    python -m tillroll job customer_metrics /data/exports --out /data/reports/customer_metrics
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    # ANSI mode makes a malformed date stop the refresh instead of becoming null
    builder = SparkSession.builder.appName("tillroll").config("spark.sql.ansi.enabled", "true").config("spark.sql.session.timeZone", "UTC")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _job_names() -> list[str]:
    from tillroll import jobs

    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _add_reading_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting date for ages (default: today in UTC)")
    parser.add_argument("--out-format", default="parquet", choices=["csv", "parquet"])
    parser.add_argument("--date-format", action="append", default=[], metavar="COLUMN=PATTERN", help="format of a date column that is not ISO; may be repeated")
    parser.add_argument("--no-quoted-line-breaks", action="store_true", help="no value holds a line break: large CSV files are read in parallel")
    parser.add_argument("--text-keys", action="store_true", help="keep keys as text instead of whole numbers")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    night = sub.add_parser("nightly", help="land the CSV files of a drop folder, then refresh the lake tables from them")
    night.add_argument("drop", help="folder with the CSV files")
    night.add_argument("--lake", required=True, help="lake root for raw-data/ and processed/")
    _add_reading_options(night)

    land = sub.add_parser("land", help="copy the CSV files of a drop folder into the lake's raw zone")
    land.add_argument("drop", help="folder with the CSV files")
    land.add_argument("--lake", required=True, help="lake root; files go to its raw-data/")
    land.add_argument("--no-quoted-line-breaks", action="store_true", help="no value holds a line break: large CSV files are read in parallel")

    ref = sub.add_parser("refresh", help="clean, derive and publish the eight lake tables")
    ref.add_argument("--lake", required=True, help="lake root holding raw-data/ and processed/")
    ref.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    _add_reading_options(ref)

    job = sub.add_parser("job", help="run one named job over a folder of shop exports")
    job.add_argument("name", choices=_job_names())
    job.add_argument("folder")
    job.add_argument("--out", help="write the result as parquet here instead of printing it")

    args = parser.parse_args(argv)
    spark = _session(args.master)
    if args.command == "land":
        from tillroll.sources.landing import land_csv_files

        landed = land_csv_files(spark, args.drop, args.lake, raise_on_failure=False, multiline=not args.no_quoted_line_breaks)
        landed.report(spark).show(truncate=False)
        return 0 if landed.ok else 1
    if args.command in ("nightly", "refresh"):
        from tillroll.plans import nightly, refresh
        from tillroll.sources import load_tables, raw_zone_paths

        as_of = dt.datetime.combine(args.as_of or dt.datetime.now(dt.timezone.utc).date(), dt.time())
        formats, multiline = dict(f.split("=", 1) for f in args.date_format), not args.no_quoted_line_breaks
        try:
            if args.command == "nightly":
                run = nightly.nightly_run(spark, args.drop, args.lake, as_of, formats, multiline, args.text_keys, args.out_format)
            else:
                suffix = ".csv" if args.raw_format == "csv" else ".parquet"
                raw = load_tables(spark, raw_zone_paths(args.lake, suffix), args.raw_format, multiline, args.text_keys)
                run = refresh.refresh(spark, raw, args.lake, as_of, args.out_format, date_formats=formats)
        except refresh.RefreshFailed as failed:
            failed.run.report(spark).show(truncate=False)
            return 1
        run.report(spark).show(truncate=False)
        return 0
    from tillroll import jobs

    result = getattr(jobs, args.name)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
