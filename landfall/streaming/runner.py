"""Run streaming jobs on a watched directory and replay a table as a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.arrivals import RUN_DATE
from landfall.model import to_ddl
from landfall.runtime import filesystem
from landfall.runtime.scratch import new_scratch_path, scratch_scope
from landfall.runtime.session import settings
from landfall.runtime.tasks import bounded_tasks
from landfall.sources.code_lists import CodeLists
from landfall.sources.dataset import Arrivals
from landfall.sources.deliveries import DeliveryTable
from landfall.sources.tables import TABLES, read_table
from landfall.warehouse.table import Table

# Per-entry and per-visitor state outgrows the heap, so default to the disk-backed RocksDB store.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    code_lists: CodeLists,
    run_date: date = RUN_DATE,
    max_files_per_trigger: int | None = None,
) -> Arrivals:
    """Stream arrivals from a directory of Parquet files with the ``arrivals`` table schema."""
    reader = spark.readStream.schema(to_ddl(TABLES["arrivals"])).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default Spark ignores files that are a week older than the newest it has seen.
    stream_df = reader.option("maxFileAge", "36500d").parquet(input_dir)
    return Arrivals(DeliveryTable(stream_df), code_lists, run_date)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``output_dir``.

    A new instance with the same directory resumes from the checkpoint.
    """

    spark: SparkSession
    data: Arrivals
    output_dir: str

    output_mode = "update"

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming DataFrame of changes."""

    @abstractmethod
    def save(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes`. The same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'.

        Without an interval, process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", filesystem.join(self.output_dir, "_checkpoint")
            )
            .foreachBatch(self._save_and_tidy)
            .trigger(**trigger)
        )
        state_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
        with settings(self.spark, state_conf), bounded_tasks(self.spark):
            return writer.start()

    def _save_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.save(batch, batch_id)

    def staged(self, batch: DataFrame) -> DataFrame:
        """Materialize the micro-batch and read it back in the job's session.

        The micro-batch's own session has adaptive query execution disabled.
        """
        path = new_scratch_path(self.spark, "batch")
        table = Table(self.spark, path, dict(batch.dtypes), "parquet")
        table.create(batch)
        return table.read()

    def table(self, name: str, types: Mapping[str, str], **kwargs) -> Table:
        return Table(
            self.spark,
            filesystem.join(self.output_dir, name),
            types,
            "parquet",
            **kwargs,
        )


def replay(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_chunks: int = 3,
) -> DataFrame:
    """Replay all arrivals in ``data_dir`` through a streaming job in chunks and return its result.

    Rows are assigned to chunks at random, so duplicates, versions and dates all arrive out of
    order. The job stops after each chunk and restarts from its checkpoint.
    """
    staging_dir = new_scratch_path(spark, "drops")
    input_dir = new_scratch_path(spark, "watched")
    arrivals_df = read_table(spark, data_dir, "arrivals").withColumn(
        "drop", F.floor(F.rand(0) * num_chunks)
    )
    # One concurrent writer per chunk avoids a sort in each task, regardless of row group size.
    with bounded_tasks(spark), settings(
        spark, {OPEN_FILES_SETTING: str(num_chunks + 1)}
    ):
        arrivals_df.write.partitionBy("drop").parquet(staging_dir)
    filesystem.make_folder(spark, input_dir)

    source = watch_folder(spark, input_dir, CodeLists.from_tables(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "stream")
    for chunk in filesystem.list_visible_entries(spark, staging_dir):
        chunk_path = filesystem.join(input_dir, chunk.name)
        filesystem.move(spark, chunk.path, chunk_path)
        # Streaming shuffles are not adaptive, so size the state partitions for one chunk.
        with bounded_tasks(
            spark, Table(spark, chunk_path, TABLES["arrivals"], "parquet").read()
        ):
            query = job_cls(spark, source, output_dir).start()
        query.awaitTermination()
    return job_cls(spark, source, output_dir).result()
