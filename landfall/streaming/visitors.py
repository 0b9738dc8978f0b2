"""Stateful streaming jobs that track individual entries and visitors."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import MAX_DEPARTURE_DAY
from landfall.functions.days import day_to_date, valid_day_or_null
from landfall.model import SOURCE_FILE_COLUMN
from landfall.runtime import filesystem
from landfall.runtime.tasks import estimate_shuffle_partitions
from landfall.streaming.runner import StreamJob, replay
from landfall.warehouse.layers import LayeredTable
from landfall.warehouse.table import Table

SESSION_GAP_DAYS = 30


class OpenStays(StreamJob):
    """Track entries that have an arrival day but no departure in their latest source file.

    Each entry's state is a single ``max`` over a struct, ordered by latest source file, then
    departure status, then earliest arrival. The aggregate is unaffected by row order or duplicates
    and supports partial aggregation before the shuffle.

    Each micro-batch appends one layer with the stays it opens, corrects or closes. Entries whose
    records all have a departure are never written.
    """

    @cached_property
    def stays(self) -> LayeredTable:
        state_type = (
            f"struct<{SOURCE_FILE_COLUMN}: string, departed: boolean, earliness: int>"
        )
        path = filesystem.join(self.output_dir, "stays")
        key_types = {"cicid": "bigint"}
        return LayeredTable(
            self.spark, path, {**key_types, "latest": state_type}, {"latest": "max"}
        )

    def changes(self) -> DataFrame:
        has_departed = F.isnotnull(valid_day_or_null("depdate", MAX_DEPARTURE_DAY))
        negated_arrival = F.negative(valid_day_or_null("arrdate", self.data.run_day))
        state = F.struct(
            SOURCE_FILE_COLUMN,
            has_departed.alias("departed"),
            negated_arrival.alias("earliness"),
        )
        entries = self.data.rows().filter("cicid IS NOT NULL").groupBy("cicid")
        entries = entries.agg(
            F.max(state).alias("latest"), F.min(has_departed).alias("never_open")
        )
        return entries.filter("NOT never_open")

    def save(self, batch: DataFrame, batch_id: int) -> None:
        # A retried batch is not merged again, but must still be computed to update the state store.
        changes_df = self.staged(batch)
        self.stays.merge(str(batch_id), changes_df, changes_df.count())

    def result(self) -> DataFrame:
        stays_df = self.stays.read().select("cicid", "latest.*")
        open_stays_df = stays_df.filter("NOT departed AND earliness IS NOT NULL")
        return open_stays_df.withColumn("arrdate", F.negative("earliness")).select(
            "cicid",
            SOURCE_FILE_COLUMN,
            day_to_date("arrdate").alias("arr_date"),
            F.expr(f"{self.data.run_day} - arrdate AS days_open"),
        )


class EntrySessions(StreamJob):
    """Sessionize each visitor's arrivals, allowing at most 30 days between consecutive arrivals.

    The state is the visitor's set of arrival days, so it is bounded by the date range. Each
    micro-batch writes sessions only for the visitors it updates, and reads use each visitor's
    latest batch. A late row can therefore merge two sessions without rewriting other visitors.
    """

    @property
    def sessions(self) -> Table:
        sessions_type = "array<struct<first_day: int, last_day: int, entry_days: int>>"
        types = {"admnum": "bigint", "sessions": sessions_type, "batch": "bigint"}
        return self.table("sessions", types, partition_by=("batch",), rebalance=False)

    def changes(self) -> DataFrame:
        by_visitor = (
            self.data.admissions().filter(self.data.has_arrival_day).groupBy("admnum")
        )
        # Session boundaries: each start index in the sorted days, plus the index past the last day.
        exceeds_gap_sql = f"get(days, i) - get(days, i - 1) > {SESSION_GAP_DAYS}"
        boundaries_sql = (
            f"filter(sequence(0, size(days)), i -> coalesce({exceeds_gap_sql}, true))"
        )
        sessions_sql = """transform(slice(breaks, 2, size(breaks)), (stop, i) -> struct(
                          days[breaks[i]] AS first_day,
                          days[stop - 1] AS last_day,
                          stop - breaks[i] AS entry_days))"""
        return (
            by_visitor.agg(F.sort_array(F.collect_set("arrdate")).alias("days"))
            .withColumn("breaks", F.expr(boundaries_sql))
            .select("admnum", F.expr(sessions_sql).alias("sessions"))
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.overwrite_partitions(batch.withColumn("batch", F.lit(batch_id)))

    def result(self) -> DataFrame:
        # Repartition first: visitors are unique per batch, so partial aggregation would not help.
        sessions_df = self.sessions.read()
        by_visitor = sessions_df.repartition(
            estimate_shuffle_partitions(sessions_df), "admnum"
        ).groupBy("admnum")
        latest_df = by_visitor.agg(F.max_by("sessions", "batch").alias("sessions"))
        return latest_df.select("admnum", F.inline("sessions")).select(
            "admnum",
            day_to_date("first_day").alias("first_date"),
            day_to_date("last_day").alias("last_date"),
            "entry_days",
        )


def stream_open_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all arrivals as a stream and return the entries that still have no departure."""
    return replay(OpenStays, spark, data_dir, output_dir)


def stream_entry_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all arrivals as a stream and return each visitor's entry sessions."""
    return replay(EntrySessions, spark, data_dir, output_dir)
