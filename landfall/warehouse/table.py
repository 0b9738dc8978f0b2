"""File-based tables with a declared schema."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from landfall.model import BATCH_COLUMN, SOURCE_FILE_COLUMN, to_ddl, quoted
from landfall.operators.frames import empty
from landfall.runtime import filesystem

# The fixed schema of Spark's binaryFile source.
_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Partitions averaging fewer rows per task are rebalanced to avoid small files.
MIN_ROWS_PER_FILE = 5_000

# Column holding the ID of the task that read a row.
TASK = "_task"


def batch_of(delivery: str) -> str:
    """Hash a delivery name to a path-safe batch ID. Raw names may be too long, empty or reserved."""
    return hashlib.md5(delivery.encode(), usedforsecurity=False).hexdigest()


def with_batch(df: DataFrame) -> DataFrame:
    """Add the batch ID of each row's delivery, matching :func:`batch_of`."""
    return df.withColumn(BATCH_COLUMN, F.md5(SOURCE_FILE_COLUMN))


def build_partition_filter(df: DataFrame, partition_columns: Sequence[str]) -> Column:
    """Build a partition-pruning predicate that matches the partitions present in ``df``.

    Triggers a job that collects one short string per partition.
    """
    partition_key = F.to_json(F.struct(*partition_columns))
    keys_df = df.select(*partition_columns).distinct().select(partition_key)
    return partition_key.isin([key for (key,) in keys_df.collect()])


def gather_scattered(
    df: DataFrame, partition_columns: Sequence[str], counts_df: DataFrame | None = None
) -> DataFrame:
    """Rebalance partitions that would produce small files, without shuffling the other rows.

    Triggers a job that collects one row per large partition. It scans ``df`` unless ``counts_df``
    provides row counts in a ``records`` column, grouped by partition and ``TASK`` or a finer grain.
    """
    if counts_df is None:
        counts_df = df.withColumns({TASK: F.spark_partition_id(), "records": F.lit(1)})
    partition_hash = F.xxhash64(*partition_columns)
    file_rows_df = counts_df.groupBy(partition_hash.alias("partition"), TASK).agg(
        F.sum("records").alias("rows")
    )
    avg_rows_df = file_rows_df.groupBy("partition").agg(F.avg("rows").alias("rows"))
    large_partitions = avg_rows_df.filter(F.col("rows") >= MIN_ROWS_PER_FILE).collect()
    is_large = partition_hash.isin([row.partition for row in large_partitions])
    return df.filter(is_large).union(
        df.filter(~is_large).hint("rebalance", *partition_columns)
    )


def require_table_folder(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Guard against overwriting a directory that contains anything but Spark table output."""
    expected_prefix = f"{partition_by[0]}=" if partition_by else "part-"
    if filesystem.has_data(spark, path):
        for entry in filesystem.list_visible_entries(spark, path):
            if not entry.name.startswith(expected_prefix):
                raise FileExistsError(
                    f"will not replace {path}, as it holds {entry.name}"
                )


@dataclass(frozen=True)
class Table:
    """A file-based table that is always read with the schema declared in ``types``.

    JSON schema inference would read dates as strings and drop all-null columns. With
    ``rebalance``, rows are shuffled before a partitioned write, so a small partition produces one
    file and a large one is split across tasks.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    format: str = "json"
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = True

    def exists(self) -> bool:
        return filesystem.has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, failing on malformed records. A missing table reads as empty."""
        return self.scan(self.format, self.types).select(*map(quoted, self.types))

    def files(self) -> DataFrame:
        """List each data file's partition values, relative ``folder``, ``name`` and ``length``.

        Uses only the file listing; file contents are not read.
        """
        depth = len(self.partition_by)
        files_df = self.scan("binaryFile", _FILE_COLUMNS)
        partition_dir = F.substring_index(
            F.substring_index("path", "/", -depth - 1), "/", depth
        )
        file_name = F.substring_index("path", "/", -1).alias("name")
        return files_df.select(
            *self.partition_by, partition_dir.alias("folder"), file_name, "length"
        )

    def partition(self, partition_dir: str) -> Table:
        """Return a partition such as ``year=2016/month=8`` as a table, minus its path columns."""
        depth = partition_dir.count("/") + 1
        path_columns = self.partition_by[:depth]
        remaining_columns = self.partition_by[depth:]
        types = {
            name: dtype
            for name, dtype in self.types.items()
            if name not in path_columns
        }
        path = filesystem.join(self.path, partition_dir)
        return replace(self, path=path, types=types, partition_by=remaining_columns)

    def scan(self, file_format: str, types: Mapping[str, str]) -> DataFrame:
        """Read the table's files in the given format, including the typed partition columns."""
        types = {**types, **{name: self.types[name] for name in self.partition_by}}
        if not self.exists():
            return empty(self.spark, types)
        reader = self.spark.read.format(file_format).schema(to_ddl(types))
        return reader.load(filesystem.escape_glob(self.path), mode="FAILFAST")

    def create(self, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        self._writer(df).save(self.path)

    def append(self, df: DataFrame) -> None:
        # Randomize the attempt ID: a commit includes all task output under it, even a crashed app's.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        self._writer(df).mode("append").save(self.path, **attempt_options)

    def overwrite(self, df: DataFrame) -> None:
        require_table_folder(self.spark, self.path, self.partition_by)
        self._writer(df).mode("overwrite").save(
            self.path, partitionOverwriteMode="static"
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be read from this table.

        Spark stages the new files and swaps them in only after every task has succeeded.
        """
        self._writer(df).mode("overwrite").save(
            self.path, partitionOverwriteMode="dynamic"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.format).options(**self.options)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer
