"""Distributed SAS7BDAT reader that parses files into pages, rows and column values.

A file is a header followed by fixed-size pages. A page lists subheaders (``part`` in the SQL
below), each holding table metadata or one compressed row, optionally followed by uncompressed rows.
Metadata subheaders are aggregated into one layout per file. Pages are repartitioned and joined to
their layout, so large files are decoded in parallel. Only row decompression needs a UDF.

Both the 32-bit and 64-bit formats are supported. Big-endian, truncated and corrupt files, and files
with an unsupported encoding, fail the read with an error naming the file.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.binary import (
    double_from_bits,
    pad_to_int64,
    decode_unsigned_int,
)
from landfall.model import SOURCE_FILE_COLUMN
from landfall.operators.joins import prepare_lookup
from landfall.operators.typed import cast_columns
from landfall.runtime.scratch import materialize
from landfall.runtime.shipping import ship_package
from landfall.sources.sas_compression import ROSS, RUN_LENGTH, expand_rows

log = logging.getLogger(__name__)

# The file's magic number, and the header codes of the supported text encodings.
MAGIC = "X'000000000000000000000000C2EA8160B31411CFBD92080009C7318C181F1011'"
ENCODINGS = UTF_8, ASCII, LATIN_1, WINDOWS_1252 = 20, 28, 29, 62

# Page types that contain subheaders, and page types that contain uncompressed rows.
SUBHEADER_PAGE_TYPES = (0x00, 0x02, 0x04, 0x40)
DATA_PAGE_TYPES = (0x01, 0x02)

# Leading bytes that identify each type of metadata subheader.
SIGNATURES = {
    "row_size": "F7F7F7F7",
    "column_count": "F6F6F6F6",
    "part_counts": "00FCFFFF",
    "text": "FDFFFFFF",
    "names": "FFFFFFFF",
    "places": "FCFFFFFF",
    "formats": "FEFBFFFF",
    "column_list": "FEFFFFFF",
}

# Spark can't decode windows-1252, which differs from Latin-1 only in these bytes.
WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def _raise_error_sql(reason: str) -> str:
    return f"raise_error(concat({SOURCE_FILE_COLUMN}, ' {reason}'))"


def _parse_pages(files_df: DataFrame) -> DataFrame:
    """Return each ``page`` with subheader and row counts, ``encoding`` and ``word`` size (bytes)."""
    headers_df = files_df.withColumn(
        "gap", F.expr("if(substring(content, 36, 1) = X'33', 4, 0)")
    )
    headers_df = headers_df.selectExpr(
        SOURCE_FILE_COLUMN,
        "content",
        "if(substring(content, 33, 1) = X'33', 8, 4) AS word",
        f"{decode_unsigned_int('content', 70, 1)} AS encoding",
        f"{decode_unsigned_int('content', '196 + gap', 4)} AS header_size",
        f"{decode_unsigned_int('content', '200 + gap', 4)} AS page_size",
        f"{decode_unsigned_int('content', '204 + gap', 4)} AS pages",
    )
    page_numbers = f"""CASE
        WHEN substring(content, 1, 32) != {MAGIC} THEN {_raise_error_sql("is no SAS7BDAT file")}
        WHEN substring(content, 38, 1) = X'00' THEN {_raise_error_sql("is big-endian")}
        WHEN encoding NOT IN {ENCODINGS} THEN {_raise_error_sql("has an unknown encoding")}
        WHEN pages > 0 AND header_size + bigint(pages) * page_size <= length(content)
            THEN sequence(0, pages - 1)
        ELSE {_raise_error_sql("is cut off")}
    END"""
    pages_df = headers_df.selectExpr(
        "*", f"explode({page_numbers}) AS page_no"
    ).selectExpr(
        SOURCE_FILE_COLUMN,
        "word",
        "encoding",
        "page_no",
        "substring(content, header_size + page_no * page_size + 1, page_size) AS page",
    )
    page_type = decode_unsigned_int("page", "4 * word + 1", 1)
    block_count, subheader_count = (
        decode_unsigned_int("page", f"4 * word + {offset}", 2) for offset in (2, 4)
    )
    pages_df = pages_df.withColumn(
        "parts",
        F.expr(f"if({page_type} IN {SUBHEADER_PAGE_TYPES}, {subheader_count}, 0)"),
    )
    return pages_df.withColumn(
        "rows",
        F.expr(f"if({page_type} IN {DATA_PAGE_TYPES}, {block_count} - parts, 0)"),
    )


def _parse_blocks(pages_df: DataFrame, count_sql: str) -> DataFrame:
    """Explode each page into its first ``count_sql`` blocks, adding ``part`` and ``role``.

    Both are null for uncompressed rows. ``role`` is ``row`` for a subheader that holds a row, and
    null for an empty or truncated one.
    """
    blocks_df = pages_df.selectExpr(
        "*", f"posexplode(array_repeat(0, {count_sql})) AS (block_no, unused)"
    )
    pointer = "substring(page, 4 * word + 9 + block_no * 3 * word, 3 * word)"
    blocks_df = blocks_df.withColumn(
        "pointer", F.expr(f"if(block_no < parts, {pointer}, NULL)")
    )
    start = decode_unsigned_int("pointer", 0, 4)
    length = decode_unsigned_int("pointer", "word", 4)
    blocks_df = blocks_df.selectExpr(
        "*",
        f"substring(page, {start} + 1, {length}) AS part",
        "hex(substring(pointer, 2 * word + 1, 2)) AS flags",
    )
    signature_cases = " ".join(
        f"WHEN X'{signature}' THEN '{role}'" for role, signature in SIGNATURES.items()
    )
    role = f"""CASE
        WHEN length(part) = 0 OR flags LIKE '01%' THEN NULL
        WHEN flags = '0401' THEN 'row'
        ELSE CASE substring(part, 1, 4) {signature_cases} ELSE if(flags = '0001', 'row', NULL) END
    END"""
    return blocks_df.withColumn("role", F.expr(role))


def _parse_layouts(pages_df: DataFrame) -> DataFrame:
    """Return each file's ``row_size``, compression ``method`` and ``columns`` keyed by name.

    The read fails if a file's actual row count differs from its declared row count.
    """

    def collect_subheaders(role: str) -> Column:
        collected = (
            f"collect_list(if(role = '{role}', struct(page_no, block_no, part), NULL))"
        )
        return F.expr(f"sort_array({collected}).part AS {role}")

    def concat_payloads(role: str) -> str:
        payload = "substring(part, word + 9, length(part) - 2 * word - 12)"
        return f"aggregate({role}, X'', (joined, part) -> concat(joined, {payload})) AS {role}"

    subheaders_df = (
        _parse_blocks(pages_df, "greatest(parts, 1)")
        .groupBy(SOURCE_FILE_COLUMN, "word")
        .agg(
            *map(collect_subheaders, ("row_size", "text", "names", "places")),
            F.expr("sum(if(block_no = 0, rows, 0)) AS plain_rows"),
            F.expr("count_if(role = 'row') AS listed_rows"),
        )
    )
    metadata_df = subheaders_df.selectExpr(
        "* EXCEPT (row_size, names, places)",
        concat_payloads("names"),
        concat_payloads("places"),
        f"{decode_unsigned_int('get(row_size, 0)', '5 * word', 4)} AS row_size",
        f"{decode_unsigned_int('get(row_size, 0)', '6 * word', 4)} AS declared_rows",
        f"regexp_substr(decode(get(text, 0), 'ISO-8859-1'), '{RUN_LENGTH}|{ROSS}') AS method",
    )
    text_index, start, length = (
        decode_unsigned_int("names", f"8 * n + {offset}", 2) for offset in (0, 2, 4)
    )
    name_bytes = f"substring(text[{text_index}], word + {start} + 1, {length})"
    name = f"lower(rtrim(decode({name_bytes}, 'ISO-8859-1')))"
    attributes = f"""struct(
        {decode_unsigned_int("places", "n * (word + 8)", 4)} AS start,
        {decode_unsigned_int("places", "n * (word + 8) + word", 4)} AS width,
        {decode_unsigned_int("places", "n * (word + 8) + word + 6", 1)} = 1 AS is_number
    )"""
    column_slots = "array_repeat(0, int(length(names) / 8))"
    column_map = f"map_from_entries(transform({column_slots}, (unused, n) -> ({name}, {attributes})))"
    row_count_matches = (
        "declared_rows = plain_rows + if(method IS NULL, 0, listed_rows)"
    )
    validated_map = f"if({row_count_matches}, {column_map}, {_raise_error_sql('does not hold the rows that it declares')})"
    return metadata_df.selectExpr(
        SOURCE_FILE_COLUMN, "row_size", "method", f"{validated_map} AS columns"
    )


def _rows(pages_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the decompressed bytes of each ``row``, joined to its file's layout."""
    num_partitions = int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Assign each file's pages to partitions round-robin to avoid skew.
    partition_id = F.pmod(
        F.crc32(SOURCE_FILE_COLUMN) + F.col("page_no"), F.lit(num_partitions)
    ).cast("int")
    partitioned_df = pages_df.repartitionById(num_partitions, partition_id).join(
        prepare_lookup(layouts_df), SOURCE_FILE_COLUMN
    )
    blocks_df = _parse_blocks(partitioned_df, "parts + rows")
    # Uncompressed rows start at the first 8-byte boundary after the subheader pointers.
    row_offset = (
        "((4 * word + 8 + parts * 3 * word + 7) & -8) + (block_no - parts) * row_size"
    )
    raw_rows_df = blocks_df.filter(
        "block_no >= parts OR (method IS NOT NULL AND role = 'row')"
    ).select(
        *layouts_df.columns,
        "encoding",
        F.expr(f"coalesce(part, substring(page, {row_offset} + 1, row_size)) AS row"),
    )

    ship_package(pages_df.sparkSession)
    decompress_udf = F.arrow_udf(expand_rows, "binary").asNondeterministic()
    compressed = F.expr("if(method IS NOT NULL AND length(row) < row_size, row, NULL)")
    rows_df = raw_rows_df.withColumn(
        "row", F.coalesce(decompress_udf(compressed, "method"), "row")
    )
    validated_row = (
        f"if(length(row) = row_size, row, {_raise_error_sql('has a damaged row')})"
    )
    return rows_df.withColumn("row", F.expr(validated_row))


def _decode_text(column: str) -> Column:
    encoding = F.col("encoding")
    latin1_text = F.decode(column, "ISO-8859-1")
    cp1252_text = F.translate(
        latin1_text,
        WINDOWS_BYTES.decode("latin-1"),
        WINDOWS_BYTES.decode("cp1252", "replace"),
    )
    decoded = (
        F.when(encoding == UTF_8, F.make_valid_utf8(F.col(column).cast("string")))
        .when(encoding == WINDOWS_1252, cp1252_text)
        .otherwise(latin1_text)
    )
    return F.rtrim(decoded)


def _collect_column_kinds(
    layouts_df: DataFrame, names: Sequence[str]
) -> list[list[bool]]:
    """Collect each column's distinct ``is_number`` values across files; warn on missing columns."""
    aggregations = []
    for name in names:
        is_number = F.col("columns")[name.lower()]["is_number"]
        first_missing_in = F.min(F.when(F.isnull(is_number), F.col(SOURCE_FILE_COLUMN)))
        aggregations.append(F.struct(F.collect_set(is_number), first_missing_in))
    summaries = layouts_df.select(*aggregations).first() or ()
    for name, (_, first_missing_in) in zip(names, summaries):
        if first_missing_in is not None:
            log.warning(
                "%s is the first file to lack the column %s", first_missing_in, name
            )
    return [numeric_flags for numeric_flags, _ in summaries]


def read_sas(files_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Decode ``files_df`` (``source_file``, ``content``) into rows of the given columns and types.

    Columns are resolved by name, regardless of case and order, and may be numeric in one file and
    text in another. Missing columns, all SAS missing numeric values, and blank strings become null.
    Trailing spaces are trimmed because the format cannot distinguish them from padding.
    """
    names = [name for name in types if name != SOURCE_FILE_COLUMN]
    pages_df = _parse_pages(files_df)
    layouts_df = materialize(_parse_layouts(pages_df), "sas-layouts")

    attribute_cols = {}
    raw_cols = {}
    decoded_cols = {}
    numeric_cols = {}
    text_cols = {}
    for i, (name, numeric_flags) in enumerate(
        zip(names, _collect_column_kinds(layouts_df, names))
    ):
        is_number = F.col(f"place{i}.is_number")
        attribute_cols[f"place{i}"] = F.col("columns")[name.lower()]
        raw_cols[f"cell{i}"] = F.expr(
            f"substring(row, place{i}.start + 1, place{i}.width)"
        )
        if True in numeric_flags:
            decoded_cols[f"bits{i}"] = F.when(
                is_number, F.expr(pad_to_int64(f"cell{i}"))
            )
            numeric_cols[f"number{i}"] = F.expr(double_from_bits(f"bits{i}"))
        if False in numeric_flags:
            decoded_cols[f"text{i}"] = F.when(~is_number, _decode_text(f"cell{i}"))
            text_cols[f"text{i}"] = F.nullif(F.col(f"text{i}"), F.lit(""))

    df = _rows(pages_df, layouts_df.withColumns(attribute_cols).drop("columns"))
    df = (
        df.withColumns(raw_cols)
        .withColumns(decoded_cols)
        .withColumns(numeric_cols | text_cols)
    )
    for prefix in ("number", "text"):
        df = cast_columns(
            df, {f"{prefix}{i}": types[name] for i, name in enumerate(names)}
        )
    output_cols = (
        F.coalesce(f"number{i}", f"text{i}").alias(name) for i, name in enumerate(names)
    )
    return df.select(*output_cols, SOURCE_FILE_COLUMN)
