"""Scratch storage for intermediate data in the shared ``spark.checkpoint.dir`` directory.

Data written there survives executor loss, so a node failure only reruns its in-flight tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import filesystem
from landfall.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="landfall-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch scope or the checkpoint directory."""
    parent_dir = _scope.get() or get_checkpoint_dir(spark)
    return filesystem.join(parent_dir, f"landfall-{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new directory that is deleted on exit.

    DataFrames are lazy and may read scratch data, so consume them inside the block.
    """
    scratch_dir = new_scratch_path(spark, "run")
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage and gives downstream joins accurate size statistics, so Spark
    broadcasts the table only if it is below the session's broadcast threshold, and otherwise uses
    a shuffle join with skew handling.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
