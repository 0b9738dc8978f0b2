"""Streaming ingestion and data quality monitoring of incoming deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.model import BATCH_COLUMN, SOURCE_FILE_COLUMN
from landfall.operators.conform import conform, is_invalid, with_dates
from landfall.runtime.session import run_concurrently
from landfall.streaming.distinct import deduplicate_stream
from landfall.streaming.runner import StreamJob, replay
from landfall.warehouse.loader import save_dimensions
from landfall.warehouse.star import Warehouse
from landfall.warehouse.table import Table

ALERT_THRESHOLD_PERCENT = 10


class StarLoad(StreamJob):
    """Loads deduplicated records into the JSON fact table and new dates into the date dimension.

    Dimensions are written at startup, so the star schema can be validated and queried as usual.
    The fact table is partitioned by micro-batch, not by delivery, so batch loads must not share it.
    """

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.output_dir, self.data.star)

    def start(self, interval: str | None = None) -> StreamingQuery:
        save_dimensions(self.data.dimensions, self.warehouse)
        return super().start(interval)

    def changes(self) -> DataFrame:
        return deduplicate_stream(self.data.rows().filter("cicid IS NOT NULL"))

    def save(self, batch: DataFrame, batch_id: int) -> None:
        star, batch_name = self.data.star, str(batch_id)
        records_df = self.staged(batch)
        fact_df = conform(records_df, star, self.data.dimensions).withColumn(
            BATCH_COLUMN, F.lit(batch_name)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.warehouse.save_fact(fact_df, [batch_name]),
                lambda: self.warehouse.extend_calendar(
                    with_dates(records_df, *star.days)
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.warehouse.read_fact()


class QualityMonitor(StreamJob):
    """Counts rows with a null key or an invalid value per file, and alerts when they exceed 10%."""

    output_mode = "complete"

    @property
    def report(self) -> Table:
        count_types = dict.fromkeys(
            ("rows_seen", "null_key_rows", "invalid_rows", "bad_rows"), "bigint"
        )
        return self.table(
            "quality", {SOURCE_FILE_COLUMN: "string", **count_types, "alert": "boolean"}
        )

    def changes(self) -> DataFrame:
        star = self.data.star
        has_null_key = F.isnull(star.key)
        has_invalid_value = is_invalid(*star.fields)
        return (
            conform(self.data.rows(), star, self.data.dimensions)
            .groupBy(SOURCE_FILE_COLUMN)
            .agg(
                F.count("*").alias("rows_seen"),
                F.count_if(has_null_key).alias("null_key_rows"),
                F.count_if(has_invalid_value).alias("invalid_rows"),
                F.count_if(has_null_key | has_invalid_value).alias("bad_rows"),
            )
            .withColumn(
                "alert",
                F.expr(f"bad_rows * 100 > rows_seen * {ALERT_THRESHOLD_PERCENT}"),
            )
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        self.report.overwrite(batch)

    def result(self) -> DataFrame:
        return self.report.read()


def stream_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all arrivals as a stream into the star schema, and return the fact table."""
    return replay(StarLoad, spark, data_dir, output_dir)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all arrivals as a stream, and return each file's bad row counts and alert flag."""
    return replay(QualityMonitor, spark, data_dir, output_dir)
