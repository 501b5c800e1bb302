"""A keyed result table maintained from micro-batches, merged on read.

Each micro-batch writes only the keys it changed, as a part of its own; writing a
batch again (after a restart replays it) replaces that part, so the table stays
exactly-once. Readers take, per key, the row of the highest batch. When ``FANOUT``
parts of one level have gathered, they are folded into one part of the next, so the
number of parts stays logarithmic and each row is rewritten only as often as there
are levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import versions

BATCH_COLUMN = "_batch"
FANOUT = 16


def write_changes(changes: DataFrame, batch_id: int, path: str, keys: Sequence[str], fanout: int = FANOUT) -> None:
    """Store the changed rows of one micro-batch (idempotent per batch id)."""
    spark, version = changes.sparkSession, versions.new_version_id()
    changes.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long")).write.parquet(versions.version_path(path, version))
    versions.replace_parts(spark, path, {f"level0-batch{int(batch_id)}": f"version-{version}"})
    level = 0
    while len(full := [p for p in versions.parts(spark, path) if p.label.startswith(f"level{level}-")]) >= fanout:
        version, level = versions.new_version_id(), level + 1
        _latest(spark.read.parquet(*[p.path for p in full]), keys).write.parquet(versions.version_path(path, version))
        versions.replace_parts(spark, path, {f"level{level}-{version}": f"version-{version}"}, gone={p.label for p in full})


def _latest(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    latest = history.groupBy(*keys).agg(F.max_by(F.struct("*"), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select("_row.*")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table."""
    return _latest(spark.read.parquet(*versions.current_paths(spark, path)), keys).drop(BATCH_COLUMN)
