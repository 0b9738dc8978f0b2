"""Jobs that ingest raw deliveries into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import COLUMNS, build_arrivals_star
from landfall.model import SOURCE_FILE_COLUMN, DayColumn, StarSchema
from landfall.operators.conform import conform, is_invalid
from landfall.operators.csv_lines import (
    broken_lines,
    extract_file_headers,
    summarize_layout,
    parse_lines,
)
from landfall.operators.dimensions import Dimensions
from landfall.operators.sampling import simple_random_sample
from landfall.operators.typed import select_typed, cast_columns
from landfall.runtime import filesystem
from landfall.runtime.scratch import materialize, new_scratch_path
from landfall.runtime.session import run_concurrently
from landfall.sources.code_lists import CodeLists
from landfall.sources.csv_files import csv_writer
from landfall.sources.dataset import Source, open_arrivals
from landfall.sources.deliveries import CSV, FILE_FORMAT, PARQUET, DeliveryFolder
from landfall.sources.export import export_deliveries
from landfall.sources.tables import read_table
from landfall.warehouse.loader import ReconciliationError
from landfall.warehouse.table import Table


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text deliveries to the fact schema, keeping all rows and nulling invalid numbers."""
    return select_typed(
        read_table(spark, data_dir, "arrivals_text"), build_arrivals_star().row_types
    )


def csv_parse_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV lines into fact columns using each file's own header."""
    lines = read_table(spark, data_dir, "arrival_lines")
    return parse_lines(lines, extract_file_headers(lines), list(COLUMNS))


def csv_layout_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the missing columns and malformed lines in each uploaded file.

    Malformed lines are written to ``broken_lines`` with their position and failure reason.
    """
    lines = read_table(spark, data_dir, "arrival_lines")
    headers = extract_file_headers(lines)
    malformed_lines = broken_lines(lines, headers)
    path = filesystem.join(
        output_dir or new_scratch_path(spark, "layout"), "broken_lines"
    )
    table = Table(spark, path, dict(malformed_lines.dtypes), PARQUET)
    table.create(malformed_lines)
    return summarize_layout(headers, table.read(), list(COLUMNS))


def stage_deliveries(deliveries: DeliveryFolder, output_dir: str) -> DataFrame:
    """Load a directory of deliveries into a typed staging table and write per-file row counts."""
    spark = deliveries.spark
    df = deliveries.read({**build_arrivals_star().row_types, FILE_FORMAT: "string"})
    source_format = F.expr(f"if({FILE_FORMAT} = '{CSV}', 'csv', 'typed')")
    df = df.withColumn("source_format", source_format).drop(FILE_FORMAT)
    staging = Table(
        spark, filesystem.join(output_dir, "staging"), dict(df.dtypes), PARQUET
    )
    staging.create(df)

    grouped_by_file = staging.read().groupBy(SOURCE_FILE_COLUMN, "source_format")
    counts = grouped_by_file.agg(F.count("*").alias("rec_read"))
    report = Table(
        spark, filesystem.join(output_dir, "reports", "rows_read"), dict(counts.dtypes)
    )
    report.create(counts)
    return staging.read()


def mixed_format_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export typed (Parquet) and text (CSV) deliveries to one directory and stage them together."""
    export_dir = new_scratch_path(spark, "deliveries")
    parquet_aliases, csv_aliases = run_concurrently(
        spark,
        [
            lambda: export_deliveries(
                read_table(spark, data_dir, "arrivals"), export_dir, PARQUET
            ),
            lambda: export_deliveries(
                read_table(spark, data_dir, "arrivals_text"), export_dir, CSV
            ),
        ],
    )
    deliveries = DeliveryFolder(
        spark,
        export_dir,
        multiline_csv=True,
        aliases={**parquet_aliases, **csv_aliases},
    )
    return stage_deliveries(
        deliveries, output_dir or new_scratch_path(spark, "staging")
    )


def quarantine(
    raw_df: DataFrame, star: StarSchema, dimensions: Dimensions, output_dir: str
) -> DataFrame:
    """Validate raw rows, write them partitioned by result, and return the invalid ones.

    A single write puts invalid rows in ``screened/verdict=faulty`` and valid rows in
    ``screened/verdict=sound``. Rows keep their raw values and list the columns that failed
    validation: an invalid value, a null key, or a null date that the load would have to impute.
    Raises ``ReconciliationError`` if the output row count differs from the input row count.
    """
    violations = {star.key: F.isnull(star.key)}
    for field in star.fields:
        violations[field.raw] = is_invalid(field)
        if isinstance(field, DayColumn) and field.fallback:
            violations[field.raw] |= F.isnull(field.raw)
    failed_columns = [F.when(condition, name) for name, condition in violations.items()]

    typed_df = cast_columns(
        raw_df.withColumn("_raw", F.struct(*raw_df.columns)), star.row_types
    )
    validated_df = (
        conform(typed_df, star, dimensions)
        .select("_raw.*", F.concat_ws(",", *failed_columns).alias("reasons"))
        .withColumn(
            "fault_count", F.expr("if(reasons = '', 0, size(split(reasons, ',')))")
        )
        .withColumn("verdict", F.expr("if(reasons = '', 'sound', 'faulty')"))
    )
    path = filesystem.join(output_dir, "screened")
    table = Table(
        raw_df.sparkSession,
        path,
        dict(validated_df.dtypes),
        PARQUET,
        ("verdict",),
        rebalance=False,
    )
    table.create(validated_df)

    rows_read, rows_written = run_concurrently(
        raw_df.sparkSession, [raw_df.count, table.read().count]
    )
    if rows_read != rows_written:
        raise ReconciliationError(f"screened {rows_written} of {rows_read} rows")
    return table.read().filter("verdict = 'faulty'").drop("verdict")


def record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rows that a load would drop or repair, for supplier review."""
    invalid_df = quarantine(
        read_table(spark, data_dir, "arrivals"),
        build_arrivals_star(),
        CodeLists.from_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "quarantine"),
    )
    return invalid_df.select("cicid", SOURCE_FILE_COLUMN, "reasons", "fault_count")


def smoke_extract_sample(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Write a random sample, including invalid rows, as a CSV delivery for smoke testing a load."""
    sample = simple_random_sample(open_arrivals(spark, source).rows(), size, seed)
    sample = materialize(sample, "sample")
    path = filesystem.join(
        output_dir or new_scratch_path(spark, "extract"), "extract.csv"
    )
    csv_writer(sample).save(path)
    return sample
