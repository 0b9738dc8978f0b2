"""A star schema stored under a single root directory.

::

    <fact name>/<year>/<month>/<batch>/      fact table, as compressed JSON Lines
    dates/<year>/<month>/                    date dimension
    <dimension name>/                        one directory per dimension
    reports/<report name>/<load id>/         report output for each load
    load_log/                                log of completed delivery loads
    compacted/<load id>/                     Parquet snapshots of the fact table
    compaction_log/                          verified snapshots and their source fingerprints
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.model import BATCH_COLUMN, SOURCE_FILE_COLUMN, Dimension, StarSchema
from landfall.operators.conform import QUALITY_METRICS, build_date_dimension
from landfall.operators.dimensions import Dimensions
from landfall.runtime import filesystem
from landfall.runtime.tasks import bounded_tasks
from landfall.warehouse.table import Table, batch_of, gather_scattered, with_batch

LOAD_ID = "load_id"

# JSON repeats the column names in every row; even a fast gzip level removes that overhead.
FACT_COMPRESSION = "gzip"
_FAST_GZIP = {"zlib.compress.level": "THREE"}

LOAD_LOG_TYPES = {
    SOURCE_FILE_COLUMN: "string",
    LOAD_ID: "string",
    "run_no": "int",
    "rec_read": "bigint",
    "null_key_rows": "bigint",
    "repeated_rows": "bigint",
    "rec_saved": "bigint",
    "new_dates": "bigint",
}


def new_load_id() -> str:
    """Generate a chronologically sortable ID for a load or check."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")


class Warehouse:
    """Reads and writes the tables of a star schema. Assumes a single writer at a time.

    Within a month, each batch of fact rows has its own partition, named after a hash of the
    delivery name or a streaming batch ID. The first write of a batch therefore appends, and
    rewriting it replaces its rows without affecting other batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        star: StarSchema,
        compression: str = FACT_COMPRESSION,
    ) -> None:
        self.spark = spark
        self.root = root
        self.star = star
        self.fact = self.table(
            star.fact_name,
            {**star.saved_types, BATCH_COLUMN: "string"},
            partition_by=(*star.partition_by, BATCH_COLUMN),
            options={"compression": compression, **_FAST_GZIP},
        )
        self.calendar = self.table(
            "dates",
            {star.calendar_date: "date", "year": "int", "month": "int", "day": "int"},
            partition_by=("year", "month"),
        )
        self.load_log = self.table("load_log", LOAD_LOG_TYPES)
        self.compaction_log = self.table(
            "compaction_log", {LOAD_ID: "string", "edition": "string"}
        )

    def table(self, name: str, types: Mapping[str, str], **kwargs) -> Table:
        return Table(self.spark, filesystem.join(self.root, name), types, **kwargs)

    def dimension(self, dimension: Dimension) -> Table:
        """Return a dimension table with its declared schema. Writes nulls so no column is lost."""
        return self.table(
            dimension.name, dimension.types, options={"ignoreNullFields": "false"}
        )

    def read_dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension with its declared columns first, then any extra source columns."""
        table = self.dimension(dimension)
        path = filesystem.escape_glob(table.path)
        inferred_columns = self.spark.read.json(path).columns if table.exists() else []
        return replace(
            table, types=dict.fromkeys([*table.types, *inferred_columns], "string")
        ).read()

    def compacted(self, load_id: str) -> Table:
        layout = {
            "format": "parquet",
            "partition_by": self.star.partition_by,
            "rebalance": False,
        }
        return self.table(f"compacted/{load_id}", self.fact.types, **layout)

    def save_report(
        self, name: str, report_df: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Write the report for a load or check to a new partition and read it back."""
        report_dir = f"reports/{name}/{LOAD_ID}={load_id or new_load_id()}"
        table = self.table(report_dir, dict(report_df.dtypes))
        table.create(report_df)
        return table.read()

    @property
    def dimensions(self) -> Dimensions:
        """The currently stored dimension tables."""
        return Dimensions(lambda dimension: self.dimension(dimension).read())

    def fact_edition(self) -> str:
        """Return a fingerprint of the fact table's file listing, which changes on every write."""
        file_hash = F.xxhash64(*self.fact.partition_by, "name", "length").cast(
            "decimal(20)"
        )
        file_count, hash_sum = (
            self.fact.files().agg(F.count("*"), F.sum(file_hash)).first()
        )
        return f"{file_count}:{hash_sum}"

    def read_fact(self, deliveries: Sequence[str] | None = None) -> DataFrame:
        """Read the fact table with its declared types, optionally filtered by delivery.

        Uses a verified Parquet snapshot if the JSON has not changed since it was taken. Filters
        on year and month benefit from partition pruning.
        """
        table = self.fact
        if self.compaction_log.exists():
            snapshots_df = self.compaction_log.read().filter(
                F.col("edition") == self.fact_edition()
            )
            (load_id,) = snapshots_df.agg(F.max(LOAD_ID)).first()
            if load_id and self.compacted(load_id).exists():
                table = self.compacted(load_id)
        fact_df = table.read()
        if deliveries is not None:
            fact_df = fact_df.filter(
                F.col(BATCH_COLUMN).isin(list(map(batch_of, deliveries)))
            )
        return fact_df.select(*self.star.fact_types)

    def keyed(self, *dimensions: Dimension) -> DataFrame:
        """Read the fact table, checking that it has foreign keys for the given dimensions."""
        if missing := [
            dim.name for dim in dimensions if dim not in self.star.dimensions
        ]:
            raise ValueError(f"the saved fact has no keys for {', '.join(missing)}")
        return self.read_fact()

    def create_views(self) -> None:
        """Register the fact and dimension tables as temp views named after their directories."""
        self.read_fact().createOrReplaceTempView(self.star.fact_name)
        self.calendar.read().createOrReplaceTempView("dates")
        for dim in self.star.dimensions:
            self.read_dimension(dim).createOrReplaceTempView(dim.name)

    def save_fact(
        self,
        rows: DataFrame,
        batches: Sequence[str],
        counts_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given batches with the conformed ``rows``.

        ``rows`` is scanned more than once, so it should come from a staged table. Passing
        precomputed row counts as ``counts_df`` (see :func:`gather_scattered`) saves up to two scans.
        """
        partition_columns = self.fact.partition_by
        with bounded_tasks(self.spark):
            existing_files_df = self.fact.files().filter(
                F.col(BATCH_COLUMN).isin(list(batches))
            )
            if self.fact.exists() and not existing_files_df.isEmpty():
                # A corrected batch may no longer have rows in a month. Overwrite such stale
                # partitions with a blank line, which JSON readers skip.
                incoming_df = (
                    (rows if counts_df is None else counts_df)
                    .select(*partition_columns)
                    .distinct()
                )
                stale_df = existing_files_df.select(*partition_columns).subtract(
                    incoming_df
                )
                text_table = replace(self.fact, format="text")
                text_table.overwrite_partitions(stale_df.withColumn("value", F.lit("")))
            rows = rows.select(*self.fact.types)
            self.replace_partitions(
                gather_scattered(rows, partition_columns, counts_df)
            )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the fact partitions present in ``rows``, without rebalancing."""
        with bounded_tasks(self.spark):
            replace(self.fact, rebalance=False).overwrite_partitions(
                rows.select(*self.fact.types)
            )

    def save_deliveries(
        self, rows: DataFrame, names: Sequence[str], counts_df: DataFrame | None = None
    ) -> None:
        """Overwrite the named deliveries with the conformed ``rows``.

        ``counts_df`` is as in :meth:`save_fact`, but keyed by delivery name instead of batch.
        """
        counts_df = None if counts_df is None else with_batch(counts_df)
        self.save_fact(with_batch(rows), list(map(batch_of, names)), counts_df)

    def fact_lines(self) -> DataFrame:
        """Return the partition values of each stored fact row, without parsing the JSON."""
        return (
            self.fact.scan("text", {"value": "string"})
            .filter("value != ''")
            .drop("value")
        )

    def saved_rows(self, names: Sequence[str]) -> list[dict]:
        """Return the stored fact row count of each non-empty delivery as ``rec_saved``."""
        name_by_batch = {batch_of(name): name for name in names}
        counts_df = (
            self.fact_lines()
            .filter(F.col(BATCH_COLUMN).isin(list(name_by_batch)))
            .groupBy(BATCH_COLUMN)
            .count()
        )
        return [
            {SOURCE_FILE_COLUMN: name_by_batch[batch], "rec_saved": n}
            for batch, n in counts_df.collect()
        ]

    def new_dates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose non-null date is missing from the date dimension."""
        date_column = self.star.calendar_date
        return rows.filter(F.isnotnull(date_column)).join(
            self.calendar.read(), date_column, "left_anti"
        )

    def extend_calendar(self, rows: DataFrame) -> None:
        """Append the dates in ``rows`` that are missing from the date dimension."""
        self.calendar.append(
            self.new_dates(build_date_dimension(rows, self.star.calendar_date))
        )

    def finished_loads(self) -> DataFrame:
        """Return the latest log entry per delivery, unless it marks an incomplete reload."""
        row_number = F.row_number().over(
            Window.partitionBy(SOURCE_FILE_COLUMN).orderBy(F.desc(LOAD_ID))
        )
        ranked_df = self.load_log.read().withColumn("_age", row_number)
        return ranked_df.filter("_age = 1 AND rec_saved IS NOT NULL").drop("_age")

    def current_quality(self) -> DataFrame:
        """Return quality metrics per checked column from each delivery's latest completed load."""
        columns = {
            SOURCE_FILE_COLUMN: "string",
            "column_name": "string",
            "run_day": "int",
        }
        columns |= dict.fromkeys(QUALITY_METRICS, "bigint")
        types = {**columns, LOAD_ID: "string"}
        metrics_df = self.table(
            "reports/quality", types, partition_by=(LOAD_ID,)
        ).read()
        latest_df = metrics_df.join(
            self.finished_loads(), [SOURCE_FILE_COLUMN, LOAD_ID], "left_semi"
        )
        return latest_df.select(*columns)
