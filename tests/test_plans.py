"""Physical plans: no Python evaluation, aggregation below joins, pruned
scans, and metric tables written in key order."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from tillroll import jobs
from tillroll.plans import refresh
from tillroll.sources import load_shop_exports, versions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_jobs(spark, sf001):
    for name in ("customer_metrics", "product_metrics", "monthly_sales", "orders_latest", "customer_order_sessions",
                 "rfm_scores", "order_total_vs_lines", "column_quality_report"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_aggregation_happens_below_the_dimension_join(spark, sf001):
    for name in ("customer_metrics", "product_metrics"):
        lines = plan_of(getattr(jobs, name)(spark, sf001)).splitlines()
        join = next(i for i, line in enumerate(lines) if "Join" in line)
        below = "\n".join(lines[join:])
        assert "HashAggregate" in below and "partial_" in below, name


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = plan_of(jobs.monthly_sales(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"order_id", "order_date", "total_amount"} for s in schemas)
    plan = plan_of(jobs.customer_metrics(spark, sf001))
    for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "first_name" not in s and "status" not in s and "phone" not in s
    for name in ("product_rating_summary", "customer_review_activity", "category_month_revenue"):
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(getattr(jobs, name)(spark, sf001)))
        read = {column for s in schemas for column in re.findall(r"(\w+):", s)}
        assert read and not read & {"review_text", "title", "description"}, name


def test_metric_tables_are_written_in_key_order(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    refresh.refresh(spark, load_shop_exports(spark, sf001), root)
    for name, keys in (("customer_metrics", ["customer_id"]), ("monthly_sales", ["order_year", "order_month"])):
        folder = versions.current_path(spark, os.path.join(root, "processed", "metrics", name))
        parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        rows = []
        for f in parts:
            t = pq.read_table(os.path.join(folder, f), columns=keys)
            rows += list(zip(*[t.column(k).to_pylist() for k in keys]))
        assert rows == sorted(rows), name
