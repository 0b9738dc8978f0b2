"""Load dimensions and deliveries into a star schema, updating its calendar and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.conform import (
    QUALITY_METRICS,
    get_audited_columns,
    conform,
    invalid_examples,
    invalid_values,
    summarise_quality_metrics,
    build_quality_aggregates,
)
from landfall.operators.dimensions import Dimensions
from landfall.operators.frames import from_dicts
from landfall.operators.keys import COPIES
from landfall.runtime.scratch import materialize, scratch_scope
from landfall.runtime.session import run_concurrently
from landfall.runtime.tasks import bounded_tasks
from landfall.sources.deliveries import Deliveries
from landfall.warehouse.staging import stage_distinct
from landfall.warehouse.star import LOAD_ID, LOAD_LOG_TYPES, Warehouse, new_load_id
from landfall.warehouse.table import TASK

log = logging.getLogger(__name__)

EXAMPLES_PER_FIELD = 10
READ_COUNT_COLUMNS = ("rec_read", "null_key_rows", "repeated_rows")


class ReconciliationError(RuntimeError):
    """Raised when the written data does not reconcile with its source."""


def save_dimensions(dimensions: Dimensions, warehouse: Warehouse) -> None:
    """Overwrite the dimension tables and save a key audit report.

    Duplicate rows and rows with null keys are dropped. Null keys, duplicate keys and empty
    dimensions are logged as warnings and do not fail the load.
    """
    dim_specs = warehouse.star.dimensions

    def audit_keys() -> None:
        report_df = warehouse.save_report(
            "dimension_keys", dimensions.audit(*dim_specs)
        )
        for row in report_df.collect():
            if row.null_keys:
                log.warning(
                    "%s: dropped %d rows without key", row.dimension, row.null_keys
                )
            if row.has_duplicates:
                log.warning(
                    "%s: %d rows share %d keys", row.dimension, row.total, row.uniq
                )
            if row.is_empty:
                log.warning("%s: the dimension is empty", row.dimension)

    writes = (
        partial(warehouse.dimension(dim).overwrite, dimensions.members(dim))
        for dim in dim_specs
    )
    run_concurrently(warehouse.spark, [audit_keys, *writes])


@dataclass(frozen=True)
class StarLoader:
    """Load deliveries into a warehouse.

    Every step is safe to retry, and a delivery is committed to the load log only after all steps
    succeed. :meth:`load_pending` can therefore recover a load that was interrupted at any point.
    """

    deliveries: Deliveries
    dimensions: Dimensions
    warehouse: Warehouse

    def run(self, names: Sequence[str] | None = None) -> None:
        """Rebuild dimensions and load the named deliveries (default: all), even if already loaded."""
        if names is not None:
            available = self.deliveries.names()
            if missing := sorted(set(names) - set(available)):
                log.warning("no such delivery: %s", ", ".join(missing))
            names = sorted(set(names) & set(available))
        self.load(names, with_dimensions=True)

    def pending(self) -> list[str]:
        """Return the deliveries that were never loaded or whose last load did not complete."""
        completed_runs = self._finished_runs()
        return [name for name in self.deliveries.names() if name not in completed_runs]

    def load_pending(
        self, run_no: int | None = None, per_commit: int | None = None
    ) -> list[str]:
        """Load pending deliveries in name order and return their names.

        Deliveries are loaded and committed in batches of ``per_commit``, which limits both the data
        staged at once and the work lost in a crash. By default they are loaded in a single batch.
        """
        names = self.pending()
        log.info("%d deliveries to load", len(names))
        batch_size = per_commit or len(names) or 1
        for start in range(0, len(names), batch_size):
            run_no = self.load(
                names[start : start + batch_size], run_no, with_dimensions=start == 0
            )
        return names

    def load_fact(self, names: Sequence[str] | None = None) -> None:
        """Conform and write the fact rows without updating the calendar, reports or load log."""
        spark = self.warehouse.spark
        star = self.warehouse.star
        names = self.deliveries.names() if names is None else names
        with scratch_scope(spark):
            records_df = self._distinct_rows(names).filter(F.isnotnull(star.key))
            self.warehouse.save_deliveries(records_df, names)

    def load(
        self,
        names: Sequence[str] | None,
        run_no: int | None = None,
        with_dimensions: bool = False,
        after_fact: Callable[[], None] = lambda: None,
    ) -> int:
        """Load the named deliveries (all if ``None``) in one batch and return the logged run number.

        The deliveries are read and conformed once into a staging table that feeds all outputs.
        ``after_fact`` runs after the fact rows are written. If it raises, the load stays pending.
        """
        spark = self.warehouse.spark
        completed_runs = self._finished_runs()
        run_no = run_no or max(completed_runs.values(), default=0) + 1

        def rebuild_dimensions() -> None:
            if with_dimensions:
                save_dimensions(self.dimensions, self.warehouse)

        if names is not None and not names:
            rebuild_dimensions()
            return run_no

        with scratch_scope(spark):
            staging_result, _ = run_concurrently(
                spark, [partial(self._stage, names), rebuild_dimensions]
            )
            records_df, summary_df = staging_result
            count_aggs = (F.sum(column).alias(column) for column in READ_COUNT_COLUMNS)
            read_counts = _as_dicts(
                summary_df.groupBy(SOURCE_FILE_COLUMN).agg(*count_aggs)
            )
            if names is None:
                names = sorted(
                    {
                        *self.deliveries.listed(),
                        *(row[SOURCE_FILE_COLUMN] for row in read_counts),
                    }
                )
            if reloaded := completed_runs.keys() & set(names):
                # An entry without counts marks a delivery as pending again, in case this load fails.
                self._log(
                    {SOURCE_FILE_COLUMN: name, LOAD_ID: new_load_id()}
                    for name in reloaded
                )

            load_id = new_load_id()
            record_counts_df = summary_df.filter("records > 0")
            writes = (
                partial(
                    self.warehouse.save_deliveries, records_df, names, record_counts_df
                ),
                partial(self._report_quality, summary_df, load_id),
                partial(self._report_examples, records_df, load_id),
            )
            run_concurrently(spark, writes)
            after_fact()
            count_saved_rows = partial(self.warehouse.saved_rows, names)
            saved_counts, new_date_counts = run_concurrently(
                spark, [count_saved_rows, partial(self._add_dates, summary_df)]
            )
        load_metadata = {LOAD_ID: load_id, "run_no": run_no}
        self._log(
            _reconcile_counts(
                names, [*read_counts, *saved_counts, *new_date_counts], load_metadata
            )
        )
        return run_no

    def _finished_runs(self) -> dict[str, int]:
        if not self.warehouse.load_log.exists():
            return {}
        return dict(
            self.warehouse.finished_loads()
            .select(SOURCE_FILE_COLUMN, "run_no")
            .collect()
        )

    def _log(self, entries: Iterable[dict]) -> None:
        self.warehouse.load_log.append(
            from_dicts(self.warehouse.spark, entries, LOAD_LOG_TYPES)
        )

    def _distinct_rows(self, names: Sequence[str] | None) -> DataFrame:
        """Conform, stage and deduplicate the deliveries' rows, adding an occurrence count.

        The audit columns preserve every raw value that conforming replaces, so rows count as
        duplicates only if they were identical in the source.
        """
        star = self.warehouse.star
        conformed_df = conform(
            self.deliveries.read(star.row_types, names), star, self.dimensions
        )
        audited_df = conformed_df.select(*get_audited_columns(star))
        return stage_distinct(audited_df, [star.key, SOURCE_FILE_COLUMN], "conformed")

    def _stage(self, names: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
        """Return the conformed records and the load's counts by delivery, date, partition and task."""
        star = self.warehouse.star
        staged_df = self._distinct_rows(names)
        group_cols = dict.fromkeys(
            (SOURCE_FILE_COLUMN, star.calendar_date, *star.partition_by)
        )
        summary_df = staged_df.groupBy(
            *group_cols, F.spark_partition_id().alias(TASK)
        ).agg(
            F.expr(f"count(`{star.key}`) AS records"),
            F.expr(f"sum({COPIES}) AS rec_read"),
            F.expr(f"sum(if(`{star.key}` IS NULL, {COPIES}, 0)) AS null_key_rows"),
            F.expr(f"sum(if(`{star.key}` IS NULL, 0, {COPIES} - 1)) AS repeated_rows"),
            *build_quality_aggregates(star),
        )
        # The per-task counts must use the same input splits as the fact table write.
        with bounded_tasks(self.warehouse.spark, staged_df):
            return staged_df.filter(F.isnotnull(star.key)), materialize(
                summary_df, "summary"
            )

    def _report_quality(self, summary_df: DataFrame, load_id: str) -> None:
        """Save and log data quality metrics, at warning level for deliveries with invalid values."""
        star = self.warehouse.star
        metrics_df = summarise_quality_metrics(summary_df.filter("records > 0"), star)
        metrics_df = metrics_df.withColumn("run_day", F.lit(star.run_day))
        report_df = self.warehouse.save_report("quality", metrics_df, load_id)
        for name, rows in groupby(
            sorted(report_df.collect()), lambda row: row[SOURCE_FILE_COLUMN]
        ):
            field_metrics = {
                row.field: tuple(row[metric] for metric in QUALITY_METRICS)
                for row in rows
            }
            level = (
                logging.WARNING
                if any(num_invalid for _, num_invalid, _ in field_metrics.values())
                else logging.INFO
            )
            log.log(
                level,
                "%s: nulls before, incorrect values and nulls after: %s",
                name,
                field_metrics,
            )

    def _report_examples(self, records_df: DataFrame, load_id: str) -> None:
        star = self.warehouse.star
        invalid_df = invalid_values(
            records_df, star.fields, SOURCE_FILE_COLUMN, star.key
        )
        examples_df = invalid_examples(invalid_df, star.key, EXAMPLES_PER_FIELD)
        self.warehouse.save_report("invalid_examples", examples_df, load_id)

    def _add_dates(self, summary_df: DataFrame) -> list[dict]:
        """Add new dates to the calendar and return their count per delivery.

        Each date is attributed to the first delivery, in name order, that contains it.
        """
        date_col = self.warehouse.star.calendar_date
        new_dates_df = self.warehouse.new_dates(summary_df.filter("records > 0"))
        new_dates_df = materialize(
            new_dates_df.groupBy(date_col).agg(
                F.min(SOURCE_FILE_COLUMN).alias(SOURCE_FILE_COLUMN)
            ),
            "dates",
        )
        counts = _as_dicts(
            new_dates_df.groupBy(SOURCE_FILE_COLUMN).agg(
                F.count("*").alias("new_dates")
            )
        )
        if counts:
            self.warehouse.extend_calendar(new_dates_df)
        return counts


def _as_dicts(per_delivery_df: DataFrame) -> list[dict]:
    return [row.asDict() for row in per_delivery_df.collect()]


def _reconcile_counts(
    names: Sequence[str], counts: Iterable[dict], load_metadata: dict
) -> list[dict]:
    """Reconcile row counts and return one load log entry per delivery.

    Raises ``ReconciliationError`` if saved and dropped rows do not add up to the rows read.
    """
    defaults = dict.fromkeys(LOAD_LOG_TYPES, 0)
    entries = {
        name: {**defaults, **load_metadata, SOURCE_FILE_COLUMN: name} for name in names
    }
    for row in counts:
        entries[row[SOURCE_FILE_COLUMN]].update(row)
    for name, entry in entries.items():
        expected_count = (
            entry["rec_read"] - entry["null_key_rows"] - entry["repeated_rows"]
        )
        if entry["rec_saved"] != expected_count:
            raise ReconciliationError(
                f"{name}: saved {entry['rec_saved']} of {expected_count} records"
            )
        log.info(
            "%s: read %d rows, saved %d", name, entry["rec_read"], entry["rec_saved"]
        )
    return list(entries.values())
