"""The input dataset for every job and report: deliveries and their code lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import MAX_DEPARTURE_DAY, RUN_DATE, build_arrivals_star
from landfall.functions.days import to_day_number
from landfall.model import SOURCE_FILE_COLUMN, Dimension, StarSchema
from landfall.operators.joins import isolate_for_skew_join
from landfall.operators.keys import distinct_keyed_rows, find_superseded_versions
from landfall.runtime.scratch import materialize
from landfall.sources.code_lists import CodeLists
from landfall.sources.deliveries import Deliveries, DeliveryFolder, DeliveryTable
from landfall.sources.tables import read_table


@dataclass(frozen=True)
class Arrivals:
    """Arrivals data at each cleaning stage that jobs use as input.

    A *row* is any raw input row. A *record* is a deduplicated row with an id (``cicid``). An
    *entry* is one border crossing, i.e. one id; a corrected entry has multiple records.
    """

    deliveries: Deliveries
    dimensions: CodeLists
    run_date: date = RUN_DATE
    saved_current: DataFrame | None = None

    @property
    def star(self) -> StarSchema:
        return build_arrivals_star(self.run_date)

    @property
    def run_day(self) -> int:
        return to_day_number(self.run_date)

    @property
    def has_arrival_day(self) -> Column:
        return F.expr(f"arrdate >= 0 AND arrdate <= {self.run_day}")

    def rows(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return typed rows from the named deliveries (all by default)."""
        return self.deliveries.read(self.star.row_types, names)

    def records(self, names: Sequence[str] | None = None) -> DataFrame:
        return distinct_keyed_rows(self.rows(names), self.star.key)

    def keyed(self, *dimensions: Dimension) -> DataFrame:
        """Return the records with cleaned foreign keys for the given dimensions."""
        return self.dimensions.with_keys(self.records(), *dimensions)

    def current_records(self) -> DataFrame:
        """Return each entry's records from the latest file that contains it."""
        if self.saved_current is not None:
            return self.saved_current
        df, key = self.rows(), self.star.key
        superseded_df = isolate_for_skew_join(find_superseded_versions(df, key))
        return distinct_keyed_rows(df, key).join(
            superseded_df, [key, SOURCE_FILE_COLUMN], "left_anti"
        )

    def with_current_saved(self) -> Arrivals:
        """Return a copy with the current records materialized for reuse across marts."""
        return replace(
            self, saved_current=materialize(self.current_records(), "current-records")
        )

    def admissions(self) -> DataFrame:
        """Return rows with an id and a valid admission number, without deduplicating."""
        return self.rows().filter("cicid IS NOT NULL AND admnum > 0")

    def stays(self, records_df: DataFrame) -> DataFrame:
        """Keep records with valid, ordered arrival and departure dates, and add ``nights``."""
        has_valid_departure = F.expr(
            f"depdate >= arrdate AND depdate <= {MAX_DEPARTURE_DAY}"
        )
        stays_df = records_df.filter(self.has_arrival_day & has_valid_departure)
        return stays_df.withColumn("nights", F.expr("depdate - arrdate"))


Source = str | Arrivals


def open_arrivals(spark: SparkSession, source: Source) -> Arrivals:
    """Load arrivals from a data directory, or return an ``Arrivals`` instance unchanged."""
    if isinstance(source, Arrivals):
        return source
    deliveries = DeliveryTable(read_table(spark, source, "arrivals"))
    return Arrivals(deliveries, CodeLists.from_tables(spark, source))


def open_folders(
    spark: SparkSession,
    deliveries_dir: str,
    code_lists_dir: str,
    run_date: date,
    code_list_files: Mapping[str, str] | None = None,
    multiline_csv: bool = False,
) -> Arrivals:
    """Load arrivals from a directory of raw deliveries and a directory of CSV code lists."""
    deliveries = DeliveryFolder(spark, deliveries_dir, multiline_csv)
    code_lists = CodeLists.from_csv(spark, code_lists_dir, code_list_files)
    return Arrivals(deliveries, code_lists, run_date)


def open_code_lists(spark: SparkSession, source: Source) -> CodeLists:
    """Load only the code lists, for jobs that don't need deliveries."""
    if isinstance(source, Arrivals):
        return source.dimensions
    return CodeLists.from_tables(spark, source)
