"""Landing and refreshing in one step, and what readers find while tables are replaced. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tillroll.plans import refresh
from tillroll.sources import  versions

CUSTOMERS = 'customer_id,email,date_of_birth,registration_date,city\n7," A@x.org",31/12/1999,01/02/2020,"Upper\nTown ""A"""\n8,NA,,NA,\n'
ORDERS = "order_id,customer_id,order_date,total_amount\n1,7,2024-09-01 10:00:00,5.50\n2,7,2024-01-01,4.50\n"


def _drop(folder: str, **files: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as file:
            file.write(text)
    return folder


def _output(spark, lake: str, name: str) -> list[tuple]:
    return [tuple(r) for r in refresh.read_outputs(spark, lake, [name])[name].collect()]


def test_readers_always_find_a_complete_table(spark, scratch_dir):
    table = f"{scratch_dir}/a table"
    assert versions.current_path(spark, table) == table
    for rows in (3, 5):
        version = versions.new_version_id()
        before = versions.current_path(spark, table)
        spark.range(rows).write.parquet(versions.version_path(table, version))
        assert versions.current_path(spark, table) == before  # a run that stops here changes nothing
        reader = spark.read.parquet(before) if before != table else None
        versions.make_current(spark, table, version)
        assert spark.read.parquet(versions.current_path(spark, table)).count() == rows
        assert reader is None or reader.count() == 3  # a reader that had begun can finish
