"""Schemas and reader for the raw input tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.arrivals import (
    COLUMNS,
    COUNTRIES,
    MODES,
    STATES,
    VISA_CATEGORIES,
    VISA_TYPES,
)
from landfall.model import SOURCE_FILE_COLUMN, to_ddl
from landfall.runtime import filesystem


def _string_types(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Schemas of the seven code lists.
CODE_LISTS = {
    "states": STATES.types,
    "countries": COUNTRIES.types,
    "arrival_modes": MODES.types,
    "visa_categories": VISA_CATEGORIES.types,
    "visa_types": VISA_TYPES.types,
    "entry_ports": _string_types("port_id", "location_ir94"),
    "airport_codes": _string_types(
        "ident",
        "type",
        "name",
        "municipality",
        "iso_region",
        "iata_code",
        "elevation_ft",
    ),
}

# Schemas of the delivery tables: typed rows, string rows, unparsed lines, or whole binary files.
DELIVERIES = {
    "arrivals": {
        **{
            name: "double" if dtype == "int" else dtype
            for name, dtype in COLUMNS.items()
        },
        SOURCE_FILE_COLUMN: "string",
    },
    "arrivals_text": _string_types(*COLUMNS, SOURCE_FILE_COLUMN),
    "arrival_lines": {
        SOURCE_FILE_COLUMN: "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "arrival_files": {SOURCE_FILE_COLUMN: "string", "content": "binary"},
}

TABLES = {**DELIVERIES, **CODE_LISTS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    return spark.read.schema(to_ddl(TABLES[name])).parquet(path)
