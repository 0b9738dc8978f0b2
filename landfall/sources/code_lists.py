"""The seven source code lists and the six dimensions built from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import (
    COUNTRIES,
    MODES,
    PORTS,
    STATES,
    VISA_CATEGORIES,
    VISA_TYPES,
)
from landfall.model import Dimension
from landfall.operators.dimensions import Dimensions
from landfall.operators.precedence import merge_labels
from landfall.operators.typed import cast_columns
from landfall.runtime import filesystem
from landfall.runtime.session import run_concurrently
from landfall.sources.csv_files import csv_reader
from landfall.sources.tables import CODE_LISTS, read_table

# Substrings that identify placeholder labels in the agency's port list.
COLLAPSED = "Collapsed"
PLACEHOLDER_MARKERS = (COLLAPSED, "No PORT")

# Sentinel values for a missing IATA code in the airport catalogue.
NO_IATA_CODE = ("-", "0")

_CODE_LIST_BY_DIMENSION = {
    STATES: "states",
    COUNTRIES: "countries",
    MODES: "arrival_modes",
    VISA_CATEGORIES: "visa_categories",
    VISA_TYPES: "visa_types",
}


class CodeLists(Dimensions):
    """Dimensions built directly from source code lists, which ``load_table`` reads by name.

    Five dimensions map to one code list each. The ports dimension merges the border agency's list
    with a web catalogue of airports.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        super().__init__(self._rows, self._key_rows)
        self.table = cache(load_table)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> CodeLists:
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        directory: str,
        file_names: Mapping[str, str] | None = None,
    ) -> CodeLists:
        """Read each code list from ``<list>.csv`` in a directory, or its ``file_names`` override.

        A dimension's code list may have arbitrary label columns besides its key; all are preserved.
        """

        def read_code_list(name: str) -> DataFrame:
            path = filesystem.join(
                directory, (file_names or {}).get(name, f"{name}.csv")
            )
            return csv_reader(spark).load(path)

        tables = run_concurrently(
            spark, (partial(read_code_list, name) for name in CODE_LISTS)
        )
        return cls(dict(zip(CODE_LISTS, tables)).__getitem__)

    def listed_ports(self) -> DataFrame:
        """Return the agency's ports that have a non-null ID and label."""
        ports = self.table("entry_ports").withColumnRenamed("location_ir94", "location")
        return ports.filter("port_id IS NOT NULL AND location IS NOT NULL")

    def web_ports(self) -> DataFrame:
        """Return the catalogue's airports that have an IATA code, one row per airport."""
        is_valid = F.col("type").contains("airport") & ~F.col("iata_code").isin(
            *NO_IATA_CODE
        )
        location = F.concat_ws(", ", "name", "municipality", "iso_region")
        airports = self.table("airport_codes").filter(is_valid)
        return airports.select("iata_code", location).toDF(*PORTS.types)

    def _rows(self, dimension: Dimension) -> DataFrame:
        if dimension == PORTS:
            agency_df = self.listed_ports()
            catalogue_df = self.web_ports()
            return merge_labels(
                agency_df, catalogue_df, PORTS.key, "location", PLACEHOLDER_MARKERS
            )
        label_types = dict.fromkeys(dimension.labels, "string")
        return cast_columns(self.table(_CODE_LIST_BY_DIMENSION[dimension]), label_types)

    def _key_rows(self, dimension: Dimension) -> DataFrame:
        if dimension == PORTS:
            return (
                self.listed_ports()
                .select(PORTS.key)
                .union(self.web_ports().select(PORTS.key))
            )
        return self.table(_CODE_LIST_BY_DIMENSION[dimension])
