"""Readers for deliveries: named batches of raw fact rows, one per supplier file."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.frames import empty, union_all
from landfall.operators.typed import select_typed
from landfall.runtime import filesystem
from landfall.runtime.filesystem import DirectoryEntry
from landfall.runtime.session import run_concurrently
from landfall.sources.csv_files import (
    FILE_PATH,
    csv_reader,
    read_header_line,
    parse_header,
    scan_by_line,
)
from landfall.sources.sas import read_sas

log = logging.getLogger(__name__)

CSV, PARQUET, SAS = "csv", "parquet", "sas7bdat"
FILE_FORMAT = "file_format"


class Deliveries(Protocol):
    def names(self) -> list[str]:
        """Return all delivery names in load order."""

    def listed(self) -> list[str]:
        """Return the names available without scanning rows, including all empty deliveries."""

    def read(
        self, types: Mapping[str, str], names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the named deliveries (all by default) with the given columns and types."""


@dataclass(frozen=True)
class DeliveryTable:
    """Deliveries that are already decoded into one table with a ``source_file`` column."""

    raw: DataFrame

    def names(self) -> list[str]:
        return list(self._names)

    def listed(self) -> list[str]:
        return []

    def read(
        self, types: Mapping[str, str], names: Sequence[str] | None = None
    ) -> DataFrame:
        df = (
            self.raw
            if names is None
            else self.raw.filter(F.col(SOURCE_FILE_COLUMN).isin(list(names)))
        )
        return select_typed(df, types)

    @cached_property
    def _names(self) -> list[str]:
        """Delivery names, cached to avoid rescans since a DataFrame's file list is fixed on load."""
        return sorted(
            name for (name,) in self.raw.select(SOURCE_FILE_COLUMN).distinct().collect()
        )


@dataclass(frozen=True)
class SasArchive:
    """A table of raw SAS7BDAT files, one row per file, with ``source_file`` and ``content``.

    Dotfiles are skipped, as in ``DeliveryFolder``.
    """

    files: DataFrame

    def names(self) -> list[str]:
        return DeliveryTable(self._visible).names()

    def listed(self) -> list[str]:
        return self.names()

    def read(
        self, types: Mapping[str, str], names: Sequence[str] | None = None
    ) -> DataFrame:
        is_requested = (
            F.lit(True)
            if names is None
            else F.col(SOURCE_FILE_COLUMN).isin(list(names))
        )
        return read_sas(self._visible.filter(is_requested), types).select(*types)

    @property
    def _visible(self) -> DataFrame:
        return self.files.filter(~F.col(SOURCE_FILE_COLUMN).startswith("."))


@dataclass(frozen=True)
class DeliveriesBefore:
    """A point-in-time view of the deliveries whose names sort before ``cutoff``."""

    deliveries: Deliveries
    cutoff: str

    def names(self) -> list[str]:
        return [name for name in self.deliveries.names() if name < self.cutoff]

    def listed(self) -> list[str]:
        return [name for name in self.deliveries.listed() if name < self.cutoff]

    def read(
        self, types: Mapping[str, str], names: Sequence[str] | None = None
    ) -> DataFrame:
        names = self.deliveries.names() if names is None else names
        return self.deliveries.read(
            types, [name for name in names if name < self.cutoff]
        )


def _get_file_format(entry: DirectoryEntry) -> str:
    return entry.name.rpartition(".")[2].lower()


def _uri_segment(uri: Column, depth: int) -> Column:
    """Return the URL-decoded path segment after the ``depth``-th slash of a file URI."""
    uri = F.replace(uri, F.lit(":///"), F.lit(":/"))
    segment = F.substring_index(F.substring_index(uri, "/", depth + 1), "/", -1)
    decoded = F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    return F.when(segment.contains("%"), decoded).otherwise(segment)


@dataclass(frozen=True)
class DeliveryFolder:
    """A directory where each delivery is a file, or a subdirectory of part files with one schema.

    The extension determines the format: ``.csv``, ``.parquet`` or ``.sas7bdat``. Only Spark marker
    files and dotfiles are skipped; any other unreadable entry raises an error naming it.
    Columns are resolved by name, so their order, case and count may vary between deliveries;
    deliveries with the same format and schema share a scan. A delivery's name is its file name
    unless overridden in ``aliases``. With ``multiline_csv``, quoted fields may span lines and each
    file is read by a single task.
    """

    spark: SparkSession
    path: str
    multiline_csv: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    def names(self) -> list[str]:
        return sorted({self._name(entry) for entry in self._entries()})

    def listed(self) -> list[str]:
        return self.names()

    def read(
        self, types: Mapping[str, str], names: Sequence[str] | None = None
    ) -> DataFrame:
        """See :meth:`Deliveries.read`. ``types`` may also include the ``file_format`` column."""
        entries = self._entries()
        if names is not None:
            requested_names = set(names)
            entries = [
                entry for entry in entries if self._name(entry) in requested_names
            ]
        sas_entries = [entry for entry in entries if _get_file_format(entry) == SAS]
        entries = [entry for entry in entries if _get_file_format(entry) != SAS]
        schemas = run_concurrently(
            self.spark, (partial(self._layout, entry) for entry in entries)
        )
        scan_groups = defaultdict(list)
        for entry, schema in zip(entries, schemas):
            columns = parse_header(schema) if isinstance(schema, str) else schema.names
            available_columns = {
                SOURCE_FILE_COLUMN,
                FILE_FORMAT,
                *map(str.lower, columns),
            }
            if missing_columns := [
                name for name in types if name.lower() not in available_columns
            ]:
                log.warning(
                    "%s lacks the columns %s", entry.name, ", ".join(missing_columns)
                )
            if columns:
                scan_groups[_get_file_format(entry), schema].append(entry)
        scans = [
            self._scan(*group_key, group, types)
            for group_key, group in scan_groups.items()
        ]
        if sas_entries:
            scans.append(self._scan_sas(sas_entries, types))
        typed_dfs = [select_typed(scan, types) for scan in scans]
        return union_all(typed_dfs) if typed_dfs else empty(self.spark, types)

    def _name(self, entry: DirectoryEntry) -> str:
        return self.aliases.get(entry.name, entry.name)

    def _entries(self) -> list[DirectoryEntry]:
        entries = filesystem.list_visible_entries(self.spark, self.path)
        for entry in entries:
            if _get_file_format(entry) not in (CSV, PARQUET, SAS):
                raise ValueError(
                    f"{entry.path} is not a .{CSV}, .{PARQUET} or .{SAS} delivery"
                )
        return entries

    def _reader(self, file_format: str) -> DataFrameReader:
        return (
            csv_reader(self.spark)
            if file_format == CSV
            else self.spark.read.format(file_format)
        )

    def _checked_path(self, entry: DirectoryEntry) -> str:
        """Return the delivery's glob-escaped path, raising if Spark would skip any of its files."""
        for part in (entry, *filesystem.list_visible_entries(self.spark, entry.path)):
            if part.name.startswith("_"):
                raise ValueError(
                    f"Spark passes over names that begin with '_'; rename {part.path}"
                )
        return filesystem.escape_glob(entry.path)

    def _layout(self, entry: DirectoryEntry) -> StructType | str:
        """Return a delivery's schema, or its header if it is a CSV read line by line."""
        path = self._checked_path(entry)
        if _get_file_format(entry) == CSV and not self.multiline_csv:
            return read_header_line(self.spark, path)
        return self._reader(_get_file_format(entry)).load(path).schema

    def _scan(
        self,
        file_format: str,
        schema: StructType | str,
        entries: list[DirectoryEntry],
        types: Mapping[str, str],
    ) -> DataFrame:
        """Read same-schema deliveries in one scan, tagging each row with its delivery name."""
        paths = [filesystem.escape_glob(entry.path) for entry in entries]
        if isinstance(schema, str):
            df = scan_by_line(self.spark, paths, schema, types)
            uri = F.col(FILE_PATH)
        else:
            df = self._reader(file_format).schema(schema).load(paths)
            uri = F.col("_metadata.file_path")
        return self._named(df, uri, entries)

    def _scan_sas(
        self, entries: list[DirectoryEntry], types: Mapping[str, str]
    ) -> DataFrame:
        """Read all SAS deliveries in one scan, since each file embeds its own schema."""
        paths = run_concurrently(
            self.spark, (partial(self._checked_path, entry) for entry in entries)
        )
        files_df = (
            self._reader("binaryFile")
            .load(paths)
            .withColumnRenamed("path", SOURCE_FILE_COLUMN)
        )
        df = read_sas(
            files_df,
            {name: dtype for name, dtype in types.items() if name != FILE_FORMAT},
        )
        return self._named(
            df, F.replace(SOURCE_FILE_COLUMN, F.lit("%"), F.lit("%25")), entries
        )

    def _named(
        self, df: DataFrame, uri: Column, entries: list[DirectoryEntry]
    ) -> DataFrame:
        file_name = _uri_segment(uri, entries[0].path.count("/"))
        df = df.withColumns(
            {
                SOURCE_FILE_COLUMN: file_name,
                FILE_FORMAT: F.lit(_get_file_format(entries[0])),
            }
        )
        aliases = {e.name: self._name(e) for e in entries if e.name != self._name(e)}
        return df.replace(aliases, subset=SOURCE_FILE_COLUMN) if aliases else df
