"""Streaming counts by arrival day."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import LEISURE, PORTS, STATES
from landfall.functions.days import day_to_date
from landfall.runtime.scratch import materialize
from landfall.streaming.distinct import deduplicate_stream
from landfall.streaming.runner import StreamJob, replay
from landfall.warehouse.merge import merge_into
from landfall.warehouse.table import Table

WINDOW_DAYS = 7


class _RunningCounts(StreamJob):
    """Upserts counts of each micro-batch's new rows into running totals by date and dimension key.

    Each target row stores the id of the last batch applied to it, so replays are idempotent.
    """

    key: ClassVar[tuple[str, str]]
    measures: ClassVar[tuple[str, ...]]

    @abstractmethod
    def count(self, batch: DataFrame) -> DataFrame:
        """Aggregate one micro-batch into the key and measure columns."""

    @property
    def counts(self) -> Table:
        date_key, dimension_key = self.key
        numeric_types = dict.fromkeys((*self.measures, "batch"), "bigint")
        types = {
            date_key: "date",
            dimension_key: "string",
            **numeric_types,
            "year": "int",
        }
        return self.table("counts", types, partition_by=("year",))

    def dated_rows(self) -> DataFrame:
        return (
            self.data.rows()
            .filter("cicid IS NOT NULL")
            .filter(self.data.has_arrival_day)
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "batch": F.lit(batch_id).cast("bigint"),
            "year": F.year(self.key[0]),
        }
        increments_df = self.count(self.staged(batch))
        merge_into(
            self.counts,
            materialize(increments_df.withColumns(metadata_columns), "counts"),
            key=["year", *self.key],
            update={
                "batch": "new.batch",
                **{m: f"saved.{m} + new.{m}" for m in self.measures},
            },
            update_if="new.batch > saved.batch",
        )

    def result(self) -> DataFrame:
        return self.counts.read().select(*self.key, *self.measures)


class DailyPortCounts(_RunningCounts):
    """Counts distinct entries per arrival day and port, handling duplicates and late data."""

    key = ("arr_date", PORTS.key)
    measures = ("entry_count",)

    def changes(self) -> DataFrame:
        keyed_df = self.data.dimensions.with_keys(self.dated_rows(), PORTS)
        return deduplicate_stream(keyed_df.select("cicid", "arrdate", PORTS.key))

    def count(self, batch: DataFrame) -> DataFrame:
        by_day_and_port = batch.groupBy(
            day_to_date("arrdate").alias("arr_date"), PORTS.key
        )
        return by_day_and_port.agg(F.count("*").alias("entry_count"))


class SlidingDestinationCounts(_RunningCounts):
    """Counts total and leisure records per destination state over seven-day sliding windows.

    Windows use date arithmetic, so they are independent of the time zone. Records are
    pre-aggregated by day, and only the daily counts are exploded into their seven windows.
    """

    key = ("window_start", STATES.key)
    measures = ("arrival_count", "leisure_count")

    def changes(self) -> DataFrame:
        return deduplicate_stream(self.dated_rows())

    def count(self, batch: DataFrame) -> DataFrame:
        return (
            self.data.dimensions.with_keys(batch, STATES)
            .groupBy("arrdate", STATES.key)
            .agg(
                F.count("*").alias("arrival_count"),
                F.count_if(F.col("i94visa") == LEISURE).alias("leisure_count"),
            )
            .withColumn(
                "start",
                F.expr(f"explode(sequence(arrdate - {WINDOW_DAYS - 1}, arrdate))"),
            )
            .groupBy(day_to_date("start").alias("window_start"), STATES.key)
            .agg(*(F.sum(name).alias(name) for name in self.measures))
        )

    def result(self) -> DataFrame:
        window_end = F.date_add("window_start", WINDOW_DAYS).alias("window_end")
        return super().result().select(*self.key, window_end, *self.measures)


def stream_daily_port_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all arrivals as a stream, and return the distinct entry counts per day and port."""
    return replay(DailyPortCounts, spark, data_dir, output_dir)


def stream_sliding_destination_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all arrivals as a stream, and return the seven-day totals per destination state."""
    return replay(SlidingDestinationCounts, spark, data_dir, output_dir)
