"""Declarative star schema definitions used by the operators.

These classes are domain-agnostic: :mod:`landfall.arrivals` is one schema built from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

SOURCE_FILE_COLUMN = "source_file"
BATCH_COLUMN = "batch"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )


class CheckedField:
    """A ``raw`` fact column that is validated, then replaced by its repaired ``output`` column.

    The properties return the names of the audit columns added when the fact is conformed.
    """

    @property
    def check(self) -> str:
        """Column holding the validation result, which is null if validation failed."""
        return f"check_{self.output}"

    @property
    def missing(self) -> str:
        """Column that is true if the raw value is null, and otherwise null to save storage."""
        return f"missing_{self.raw}"

    @property
    def incorrect(self) -> str:
        """Column flagging whether validation failed."""
        return f"incorrect_{self.raw}"

    @property
    def invalid(self) -> str:
        """Column holding the raw value if validation failed, and null otherwise."""
        return f"invalid_{self.raw}"


@dataclass(frozen=True)
class Dimension(CheckedField):
    """A dimension table and the raw fact column that references it.

    Keys are always strings. A ``numeric`` dimension is joined on the key's integer value, so 2
    matches the key '02'. The check column holds the matched key. Unmatched codes are replaced
    by ``default``.
    """

    name: str
    key: str
    labels: tuple[str, ...]
    raw: str
    default: str
    numeric: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict.fromkeys((self.key, *self.labels), "string")

    @property
    def output(self) -> str:
        return self.key


@dataclass(frozen=True)
class DayColumn(CheckedField):
    """A raw column of day numbers, valid from day 0 through ``last_day``.

    The check column is 1 for a valid day and -1 for a missing one. If ``fallback`` names a year and
    a month column, missing and invalid days become the first of that month instead of null.
    """

    name: str
    raw: str
    output: str
    last_day: int
    fallback: tuple[str, str] | None = None


@dataclass(frozen=True)
class StarSchema:
    """A fact table definition: source columns, primary key, validated fields and storage layout."""

    fact_name: str
    columns: Mapping[str, str]
    key: str
    partition_by: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    days: tuple[DayColumn, ...]
    calendar_date: str

    @property
    def fields(self) -> tuple[CheckedField, ...]:
        return (*self.dimensions, *self.days)

    @property
    def attributes(self) -> list[str]:
        """The non-key source columns, in source order."""
        return [name for name in self.columns if name != self.key]

    @property
    def row_types(self) -> dict[str, str]:
        """Schema of the source rows after casting."""
        return {**self.columns, SOURCE_FILE_COLUMN: "string"}

    @property
    def fact_types(self) -> dict[str, str]:
        """Schema of the conformed fact, where dimension keys and dates replace the raw columns."""
        replaced_columns = {field.raw for field in self.fields}
        return {
            **{
                name: dtype
                for name, dtype in self.columns.items()
                if name not in replaced_columns
            },
            **{dimension.key: "string" for dimension in self.dimensions},
            **{day.output: "date" for day in self.days},
            SOURCE_FILE_COLUMN: "string",
        }

    @property
    def saved_types(self) -> dict[str, str]:
        """Schema of the stored fact, which keeps raw codes recoverable for new code lists."""
        unknown_codes = {dim.invalid: self.columns[dim.raw] for dim in self.dimensions}
        missing_codes = {dim.missing: "boolean" for dim in self.dimensions}
        return {**self.fact_types, **unknown_codes, **missing_codes}

    @property
    def run_day(self) -> int:
        """The last valid day of the column that the date dimension is built from."""
        return next(
            day.last_day for day in self.days if day.output == self.calendar_date
        )

    def with_dimensions(self, *dimensions: Dimension) -> StarSchema:
        """Return a copy of this schema with only the given dimensions."""
        return replace(self, dimensions=dimensions)
