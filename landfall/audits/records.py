"""Record-level audits: key integrity, revisions, late-arriving data and cross-field consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.arrivals import MAX_DEPARTURE_DAY, VISA_CATEGORIES, VISA_TYPES
from landfall.functions.days import day_to_date, valid_day_or_null
from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.joins import isolate_for_skew_join
from landfall.operators.keys import (
    COPIES,
    deduplicate_with_counts,
    get_file_versions,
    resent_keys,
)
from landfall.operators.ranking import share_of_group
from landfall.runtime.scratch import materialize
from landfall.sources.dataset import Source, open_arrivals

# Rule name -> (SQL condition, columns that must be non-null for the rule to be evaluated).
CONSISTENCY_RULES = {
    "departure_order": ("departure >= arrival", ("arrival", "departure")),
    "reporting_month": (
        "year(arrival) = i94yr AND month(arrival) = i94mon",
        ("arrival", "i94yr", "i94mon"),
    ),
    "age": (
        "abs(bigint(i94yr) - biryear - i94bir) <= 1",
        ("i94yr", "biryear", "i94bir"),
    ),
    "match_flag": ("(matflag <=> 'M') = (departure IS NOT NULL)", ()),
}


def fact_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, conflicting and previously delivered fact keys per file."""
    key_counts = (
        deduplicate_with_counts(open_arrivals(spark, source).rows())
        .groupBy("cicid", SOURCE_FILE_COLUMN)
        .agg(F.sum(COPIES).alias("row_count"), F.count("cicid").alias("records"))
        .withColumn(
            "first_file", F.min(SOURCE_FILE_COLUMN).over(Window.partitionBy("cicid"))
        )
    )
    file_stats = key_counts.groupBy(SOURCE_FILE_COLUMN).agg(
        F.expr("sum(row_count) AS rows_read"),
        F.expr("sum(if(cicid IS NULL, row_count, 0)) AS null_keys"),
        F.expr("sum(records) AS total"),
        F.expr("count(cicid) AS uniq"),
        F.expr("count_if(records > 1) AS conflicting_keys"),
        F.expr(
            f"count_if(cicid IS NOT NULL AND first_file < {SOURCE_FILE_COLUMN}) AS resent_keys"
        ),
    )
    return file_stats.withColumn(
        "key_ok", F.expr("null_keys + conflicting_keys + resent_keys = 0")
    )


def record_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return column-level changes to entries resent in a later file.

    Old and new values are cast to strings. If a file has multiple records for an entry, the one
    that sorts highest is used as that file's version.
    """
    data = open_arrivals(spark, source)
    rows = data.rows()
    attributes = data.star.attributes
    resent_rows = rows.join(
        isolate_for_skew_join(resent_keys(rows, "cicid")), "cicid", "left_semi"
    )
    version_window = Window.partitionBy("cicid").orderBy(SOURCE_FILE_COLUMN)
    version_pairs = get_file_versions(
        isolate_for_skew_join(resent_rows), "cicid", attributes
    ).withColumns(
        {
            "previous_file": F.lag(SOURCE_FILE_COLUMN).over(version_window),
            "old": F.lag("version").over(version_window),
        }
    )
    stack_args = (
        f"'{name}', string(old.{name}), string(version.{name})" for name in attributes
    )
    stack_expr = f"stack({len(attributes)}, {', '.join(stack_args)}) AS (column_name, old_value, new_value)"
    return (
        version_pairs.filter("previous_file IS NOT NULL")
        .selectExpr("*", stack_expr)
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "cicid",
            SOURCE_FILE_COLUMN,
            "column_name",
            "previous_file",
            "old_value",
            "new_value",
        )
    )


def _count_rule_results(
    name: str, condition: str, required_cols: tuple[str, ...]
) -> Column:
    is_applicable = " AND ".join(
        ["true", *(f"{column} IS NOT NULL" for column in required_cols)]
    )
    return F.struct(
        F.lit(name).alias("rule_name"),
        F.expr(f"count_if({is_applicable}) AS checked"),
        F.expr(f"count_if({is_applicable} AND NOT ({condition})) AS failed"),
    )


def record_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count checked and failed records per file for each rule in ``CONSISTENCY_RULES``."""
    data = open_arrivals(spark, source)
    date_cols = {
        "arrival": day_to_date(valid_day_or_null("arrdate", data.run_day)),
        "departure": day_to_date(valid_day_or_null("depdate", MAX_DEPARTURE_DAY)),
    }
    rule_counts = (
        _count_rule_results(name, *rule) for name, rule in CONSISTENCY_RULES.items()
    )
    by_file = data.records().withColumns(date_cols).groupBy(SOURCE_FILE_COLUMN)
    return by_file.agg(F.array(*rule_counts).alias("rules")).select(
        SOURCE_FILE_COLUMN, F.inline("rules")
    )


def late_record_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report cumulative completeness per arrival month and file, to show when a month is final.

    Each entry is attributed to the first file in which it has a valid arrival date.
    """
    data = open_arrivals(spark, source)
    dated_rows = data.rows().filter("cicid IS NOT NULL").filter(data.has_arrival_day)
    first_versions = dated_rows.groupBy("cicid").agg(
        F.min(F.struct(SOURCE_FILE_COLUMN, "arrdate")).alias("first")
    )
    month_window = Window.partitionBy("arrival_month")
    running_total = F.sum("new_entries").over(month_window.orderBy(SOURCE_FILE_COLUMN))
    return (
        first_versions.select("first.*")
        .groupBy(
            F.trunc(day_to_date("arrdate"), "month").alias("arrival_month"),
            SOURCE_FILE_COLUMN,
        )
        .agg(F.count("*").alias("new_entries"))
        .withColumns(
            {
                "entries_so_far": running_total,
                "completeness": running_total / F.sum("new_entries").over(month_window),
            }
        )
    )


def visa_category_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count records whose visa category differs from the most frequent one for their visa type.

    Each type belongs to one category, but no code list defines the mapping, so two valid codes can
    still conflict. ``share`` is relative to the type's records with a known category.
    """
    type_key = VISA_TYPES.key
    category_key = VISA_CATEGORIES.key
    has_known_codes = (F.col(type_key) != VISA_TYPES.default) & (
        F.col(category_key) != VISA_CATEGORIES.default
    )
    frequency_window = Window.partitionBy(type_key).orderBy(
        F.desc("records"), category_key
    )
    return (
        open_arrivals(spark, source)
        .keyed(VISA_TYPES, VISA_CATEGORIES)
        .filter(has_known_codes)
        .groupBy(type_key, category_key)
        .agg(F.count("*").alias("records"))
        .withColumn("share", share_of_group("records", type_key))
        .withColumn("usual_category_id", F.first(category_key).over(frequency_window))
        .filter(f"{category_key} != usual_category_id")
    )


def shared_admission_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find admission numbers shared by multiple people, which cause visitors to be undercounted.

    A number is flagged if it has at least two entries and either birth years more than one year
    apart or both female and male records.
    """
    return (
        open_arrivals(spark, source)
        .admissions()
        .groupBy("admnum")
        .agg(
            F.count_distinct("cicid").alias("entry_count"),
            F.min("biryear").alias("earliest_birth_year"),
            F.max("biryear").alias("latest_birth_year"),
            F.expr(
                "bool_or(gender <=> 'F') AND bool_or(gender <=> 'M') AS both_genders"
            ),
        )
        .filter("entry_count > 1")
        .filter("both_genders OR bigint(latest_birth_year) - earliest_birth_year > 1")
    )


def revision_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much the record count overstates distinct entries per reporting month.

    The marts count a revised entry once per version. Here each entry is counted once, in the month
    of its latest version. Ties within a file are broken by latest month.
    """
    month_cols = ["i94yr", "i94mon"]
    versions = (
        open_arrivals(spark, source)
        .records()
        .select("cicid", SOURCE_FILE_COLUMN, *month_cols)
    )
    versions = materialize(versions, "versions")
    latest_versions = versions.groupBy("cicid").agg(
        F.max(F.struct(SOURCE_FILE_COLUMN, *month_cols)).alias("latest")
    )
    record_months = versions.select(*month_cols, F.lit(False).alias("is_entry"))
    entry_months = latest_versions.select("latest.i94yr", "latest.i94mon", F.lit(True))
    return (
        record_months.union(entry_months)
        .groupBy(*month_cols)
        .agg(
            F.expr("count_if(NOT is_entry) AS records"),
            F.expr("count_if(is_entry) AS entries"),
        )
        .withColumn("overcount", F.expr("try_divide(records - entries, entries)"))
    )
