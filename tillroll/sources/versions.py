"""Tables that are replaced in one step.

Each write of a table goes to a new folder below the table's own, and a small file
names the folder that is current. Replacing that file is one atomic rename, so a
reader always finds a complete table: the old one until then, the new one from
then on, also if the writer stops at any point. No data is moved or deleted.
Earlier versions stay until the storage's own retention rules remove them, so a
reader that has begun can finish.

A table that grows by deliveries lists several folders, its parts, each with the
delivery's name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillroll.sources import lake_fs

POINTER = "_current"


def new_version_id() -> str:
    """A name for one run's versions; later runs sort after earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def version_path(table: str, version: str) -> str:
    return lake_fs.join(table, f"version-{version}")


class Part(NamedTuple):
    path: str
    folder: str
    label: str


def parts(spark: SparkSession, table: str) -> list[Part]:
    """The folders that make up a table now; none if it was never published."""
    found = []
    for line in (lake_fs.read_text(spark, lake_fs.join(table, POINTER)) or "").splitlines():
        folder, _, label = line.partition(" ")
        found.append(Part(lake_fs.join(table, folder), folder, label))
    return found


def _publish(spark: SparkSession, table: str, lines: list[str]) -> None:
    lake_fs.replace_text(spark, lake_fs.join(table, POINTER), "\n".join(lines))


def make_current(spark: SparkSession, table: str, version: str) -> None:
    """Let readers of ``table`` find a finished version from now on, and nothing else."""
    _publish(spark, table, [f"version-{version}"])


def add_part(spark: SparkSession, table: str, version: str, label: str) -> None:
    """Let readers of ``table`` find a finished version beside its present parts."""
    _publish(spark, table, [f"{p.folder} {p.label}".strip() for p in parts(spark, table)] + [f"version-{version} {label}"])


def replace_part(spark: SparkSession, table: str, folder: str, version: str) -> None:
    """Let readers find a finished version in place of one part, under the same name."""
    _publish(spark, table, [f"{f'version-{version}' if p.folder == folder else p.folder} {p.label}".strip() for p in parts(spark, table)])


def replace_parts(spark: SparkSession, table: str, fresh: dict[str, str], gone: Collection[str] = ()) -> None:
    """Let readers find the folders of ``fresh`` under their names, and no longer the parts named in ``gone``."""
    named = {p.label: p.folder for p in parts(spark, table) if p.label not in gone} | fresh
    _publish(spark, table, [f"{folder} {label}" for label, folder in named.items()])


def drop_part(spark: SparkSession, table: str, label: str) -> None:
    """Hide the parts of one delivery from readers."""
    present = parts(spark, table)
    kept = [p for p in present if p.label != label]
    if len(kept) < len(present):
        _publish(spark, table, [f"{p.folder} {p.label}".strip() for p in kept])


def current_paths(spark: SparkSession, table: str) -> list[str]:
    """Where the current data of a table lie: its parts, or the folder itself if it was never published."""
    return [p.path for p in parts(spark, table)] or [table]


def current_path(spark: SparkSession, table: str) -> str:
    """Where the current data of a table lie that is replaced as a whole."""
    path, *more = current_paths(spark, table)
    if more:
        raise ValueError(f"{table} has several parts")
    return path
