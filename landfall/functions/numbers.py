"""Safe integer casts from strings and floating-point numbers. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_BITS = {"int": 32, "bigint": 64}

_NUMERAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]*+)? *+\z"


def is_numeral(column: str) -> Column:
    """Check whether the string is a plain decimal: optional sign and fraction, no exponent."""
    return F.rlike(column, F.lit(_NUMERAL_PATTERN))


def parse_integer_part(column: str, sql_type: str) -> Column:
    """Parse the integer part; null on overflow. Avoids a cast to double so long ids stay exact."""
    return F.expr(f"try_cast(substring_index(trim(`{column}`), '.', 1) AS {sql_type})")


def text_to_integer(column: str, sql_type: str = "int") -> Column:
    """Return the integer part of a plain decimal string, or null for any other string."""
    return F.when(is_numeral(column), parse_integer_part(column, sql_type))


def float_to_integer(column: str, sql_type: str = "int") -> Column:
    """Truncate toward zero; null if the value is NaN, infinite or out of range for the type.

    Uses a range check because ``try_cast`` would throw and catch an exception for every bad value.
    """
    limit = f"{2 ** (INTEGER_BITS[sql_type] - 1)}D"
    in_range = f"`{column}` + {limit} > -1 AND `{column}` < {limit}"
    return F.expr(f"if({in_range}, cast(`{column}` AS {sql_type}), NULL)")


def bucketize(column: str, width: int, max_value: int) -> Column:
    """Return the lower bound of the value's bucket; null for values outside 0..``max_value``."""
    lower_bound = f"`{column}` - `{column}` % {width}"
    return F.expr(f"if(`{column}` BETWEEN 0 AND {max_value}, {lower_bound}, NULL)")
