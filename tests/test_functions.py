"""Edge-case tests for scalar functions. The malformed strings are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

from pyspark.sql import functions as F

from landfall.functions import days, numbers, text
from landfall.operators.frames import from_dicts
from landfall.operators.typed import select_typed


def assert_maps(spark, expression, sql_type, cases):
    df = from_dicts(spark, ({"x": value} for value, _ in cases), {"x": sql_type})
    assert [value for (value,) in df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_text_to_integer_accepts_only_plain_decimal_strings(spark):
    valid_cases = [("5748517.0", 5748517), (" +07 ", 7), ("-0.9", 0), ("7.", 7)]
    valid_cases += [("-2147483648", -(2**31))]
    invalid_values = [
        "",
        " ",
        "x",
        "1e3",
        ".5",
        "1,204",
        "1 2",
        "7\n",
        "\t7",
        "٧",
        "2147483648",
        None,
    ]
    cases = [*valid_cases, *((value, None) for value in invalid_values)]
    assert_maps(spark, numbers.text_to_integer("x"), "string", cases)


def test_text_to_integer_preserves_bigint_precision(spark):
    cases = [
        ("9007199254740993.0", 2**53 + 1),
        (str(2**63 - 1), 2**63 - 1),
        (str(2**63), None),
    ]
    assert_maps(spark, numbers.text_to_integer("x", "bigint"), "string", cases)


def test_float_to_integer_truncates_and_returns_null_on_overflow(spark):
    invalid_values = [
        float("nan"),
        float("inf"),
        -float("inf"),
        2.0**31,
        -(2.0**31) - 1,
        None,
    ]
    cases = [
        (1.9, 1),
        (-1.9, -1),
        (2.0**31 - 0.5, 2**31 - 1),
        (-(2.0**31) - 0.5, -(2**31)),
    ]
    cases += [(value, None) for value in invalid_values]
    assert_maps(spark, numbers.float_to_integer("x"), "double", cases)
    bigint_cases = [(-(2.0**63), -(2**63)), (2.0**63, None), (5e10, 50_000_000_000)]
    assert_maps(spark, numbers.float_to_integer("x", "bigint"), "double", bigint_cases)


def test_check_day_bounds_are_inclusive(spark):
    cases = [(-1, None), (0, 1), (100, 1), (101, None), (None, -1)]
    assert_maps(spark, days.check_day("x", 100), "int", cases)


def test_day_numbers_use_1960_epoch(spark):
    cases = [
        (0, date(1960, 1, 1)),
        (20566, date(2016, 4, 22)),
        (36525, date(2060, 1, 1)),
    ]
    assert_maps(spark, days.day_to_date("x"), "int", cases)
    assert_maps(
        spark, days.date_to_day("x"), "date", [(day, number) for number, day in cases]
    )


def test_month_start_returns_null_for_invalid_year_or_month(spark):
    months_df = spark.sql(
        "VALUES (2016, 8), (NULL, 8), (2016, 13), (2016, 0), (0, 1), (10000, 1)"
    )
    start_dates = [
        day for (day,) in months_df.select(days.month_start("col1", "col2")).collect()
    ]
    assert start_dates == [date(2016, 8, 1), *[None] * 5]


def test_parse_mmddyyyy_returns_null_for_invalid_dates(spark):
    invalid_values = [
        "02292015",
        "13012016",
        "D/S",
        "0229201",
        " 02292016",
        "02292016\n",
        None,
    ]
    cases = [
        ("02292016", date(2016, 2, 29)),
        *((value, None) for value in invalid_values),
    ]
    assert_maps(spark, days.parse_mmddyyyy("x"), "string", cases)


def test_case_conversion_preserves_non_ascii_characters(spark):
    assert_maps(spark, text.normalize_code("x"), "string", [("  çaß\t ", "çAß\t")])
    assert_maps(spark, text.ascii_lower("x"), "string", [("İNÇ", "İnÇ")])


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng, cases = random.Random(0), []
    for _ in range(300):
        lengths = rng.choices(range(5), k=rng.randint(1, 5))
        fields = ["".join(rng.choices('a", \\é', k=length)) for length in lengths]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases.append((buffer.getvalue(), [field or None for field in fields]))
    cases += [(malformed, None) for malformed in ('a"b', '"a"b', '"a', ' "a"', '"a""')]
    assert_maps(
        spark,
        F.transform(text.split_csv_fields(F.col("x")), text.csv_value),
        "string",
        cases,
    )


def test_select_typed_is_case_insensitive_and_fills_missing_columns_with_null(spark):
    raw_df = spark.sql("SELECT 'extra' AS other, 7.9D AS B, '3' AS a, 3000000000 AS d")
    typed_df = select_typed(
        raw_df, {"a": "int", "b": "bigint", "c": "string", "d": "int"}
    )
    assert typed_df.dtypes == [
        ("a", "int"),
        ("b", "bigint"),
        ("c", "string"),
        ("d", "int"),
    ]
    assert tuple(typed_df.first()) == (3, 7, None, None)
