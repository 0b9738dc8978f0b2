"""ASCII case folding and CSV line parsing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN})'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'\G"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?+,'


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_code(text: Column | str) -> Column:
    """Trim surrounding spaces and convert ASCII letters to upper case."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)


def is_well_formed(line: Column) -> Column:
    """Check that each field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(_LINE_PATTERN)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their outer quotes; null if the quoting is malformed.

    Inner quotes stay escaped; apply :func:`csv_value` to unescape the fields that are needed.
    Lines without quotes skip the regular expressions.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def csv_value(field: Column) -> Column:
    """Unescape the quotes in a field from :func:`split_csv_fields`; null if the field is empty."""
    return F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))
