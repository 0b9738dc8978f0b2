"""Partition sizing that keeps each task's sorts and hash tables in memory at any input size.

Spark sizes partitions by compressed bytes. A row of codes is about 20 times larger in memory than
in Parquet, so a default 128 MB partition would expand to gigabytes and spill to disk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import filesystem
from landfall.runtime.session import settings

TASK_BYTES = 16 << 20
MIN_TASK_BYTES = 256 << 10

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_applied_settings: dict[SparkSession, ExitStack] = {}


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the shuffle partition count for ``rows`` from the size of its input files."""
    spark = rows.sparkSession
    input_bytes = sum(filesystem.sizes(spark, rows.inputFiles()))
    min_partitions = min(
        int(spark.conf.get(SHUFFLE_SETTING)), input_bytes // MIN_TASK_BYTES + 1
    )
    return max(min_partitions, 2 * input_bytes // TASK_BYTES)


def _partition_setting_overrides(spark: SparkSession, tasks: int) -> dict[str, str]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        key: str(TASK_BYTES)
        for key in (SPLIT_SETTING, ADVISORY_SETTING)
        if parse_bytes(spark.conf.get(key)) > TASK_BYTES
    }
    if tasks > int(spark.conf.get(SHUFFLE_SETTING)):
        overrides[SHUFFLE_SETTING] = str(tasks)
    return overrides


@contextmanager
def bounded_tasks(
    spark: SparkSession, shuffled: DataFrame | None = None
) -> Iterator[None]:
    """Temporarily cap partition sizes and ensure enough shuffle partitions for ``shuffled``.

    Stricter existing settings are preserved. Scopes may overlap across threads; the original
    session settings are restored when the last scope exits.
    """
    tasks = 1 if shuffled is None else estimate_shuffle_partitions(shuffled)
    with _lock:
        overrides = settings(spark, _partition_setting_overrides(spark, tasks))
        _applied_settings.setdefault(spark, ExitStack()).enter_context(overrides)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _applied_settings.pop(spark).close()
