"""Conversion and validation of dates and day numbers (days since 1960-01-01)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1960, 1, 1)


def to_day_number(value: date) -> int:
    return (value - EPOCH).days


def get_year_day_range(year: int) -> tuple[int, int]:
    """Return the day numbers of the first and last day of the year."""
    return to_day_number(date(year, 1, 1)), to_day_number(date(year, 12, 31))


def day_to_date(day_col: Column | str) -> Column:
    return F.date_add(F.expr(f"DATE '{EPOCH}'"), day_col)


def date_to_day(date_col: Column | str) -> Column:
    return F.datediff(date_col, F.expr(f"DATE '{EPOCH}'"))


def valid_day_or_null(column: str, max_day: int) -> Column:
    """Return the day number if it is in 0..``max_day``, else null."""
    return F.expr(f"if(`{column}` >= 0 AND `{column}` <= {max_day}, `{column}`, NULL)")


def check_day(column: str, max_day: int) -> Column:
    """Return 1 for a day in 0..``max_day``, -1 for a null day and null for a day out of range."""
    return F.expr(
        f"CASE WHEN `{column}` IS NULL THEN -1"
        f" WHEN `{column}` >= 0 AND `{column}` <= {max_day} THEN 1 END"
    )


def month_start(year: str, month: str) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    is_valid = (
        f"`{year}` >= 1 AND `{year}` <= 9999 AND `{month}` >= 1 AND `{month}` <= 12"
    )
    return F.expr(f"if({is_valid}, make_date(`{year}`, `{month}`, 1), NULL)")


def parse_mmddyyyy(column: str) -> Column:
    """Parse an eight-digit MMDDYYYY string; null for other formats and invalid dates."""
    iso = f"concat_ws('-', right(`{column}`, 4), left(`{column}`, 2), substr(`{column}`, 3, 2))"
    return F.when(
        F.rlike(column, F.lit(r"\A[0-9]{8}\z")), F.expr(f"try_cast({iso} AS date)")
    )
