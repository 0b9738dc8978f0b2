"""Load, check and analyse a star schema of border arrivals."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.arrivals import build_arrivals_star
from landfall.marts.source import StarSource
from landfall.registry import queries
from landfall.runtime.scratch import scratch_scope
from landfall.runtime.session import session_builder
from landfall.sources.code_lists import CodeLists
from landfall.sources.dataset import Arrivals, open_folders
from landfall.sources.tables import CODE_LISTS
from landfall.warehouse.compaction import compact_fact
from landfall.warehouse.integrity import (
    check_calendar,
    check_foreign_keys,
    insert_default_members,
    refresh_code_lists,
    rekey_fact,
)
from landfall.warehouse.loader import StarLoader
from landfall.warehouse.preview import preview_changes
from landfall.warehouse.star import FACT_COMPRESSION, Warehouse

MAX_DISPLAY_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open the warehouse at ``path``, exiting if it has neither a load log nor a fact table.

    Missing tables are read as empty, so a mistyped path would otherwise pass every check.
    """
    warehouse = Warehouse(spark, path, build_arrivals_star())
    if not warehouse.load_log.exists() and not warehouse.fact.exists():
        raise SystemExit(f"no load has finished in {path}")
    return warehouse


def _open_raw_arrivals(
    spark: SparkSession, path: str, options: argparse.Namespace
) -> Arrivals:
    return open_folders(
        spark,
        path,
        options.code_lists,
        options.run_date,
        dict(options.code_list),
        options.multiline_csv,
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    data = _open_raw_arrivals(spark, options.deliveries, options)
    warehouse = Warehouse(
        spark, options.star, data.star, compression=options.compression
    )
    loader = StarLoader(data.deliveries, data.dimensions, warehouse)
    if options.file or options.all:
        loader.run(options.file or None)
    else:
        loader.load_pending(per_commit=options.per_commit)
    if options.default_members:
        insert_default_members(warehouse)
    _show(warehouse.finished_loads().orderBy("source_file"))
    _show_quality(warehouse)


def _show_quality(warehouse: Warehouse) -> None:
    """Show the data quality metrics, latest source file first."""
    metrics = warehouse.current_quality().orderBy(F.desc("source_file"), "column_name")
    metrics.show(MAX_DISPLAY_ROWS * len(warehouse.star.fields), truncate=60)


def _show_rekeyed(changes: DataFrame) -> None:
    _show(
        changes.groupBy("key_column")
        .agg(F.count("*").alias("rekeyed"))
        .orderBy("key_column")
    )


def _run_quality(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_quality(_open_existing_warehouse(spark, options.star))


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    code_lists = CodeLists.from_csv(spark, options.code_lists, dict(options.code_list))
    _show_rekeyed(
        refresh_code_lists(_open_existing_warehouse(spark, options.star), code_lists)
    )


def _run_preview(spark: SparkSession, options: argparse.Namespace) -> None:
    code_lists = CodeLists.from_csv(spark, options.code_lists, dict(options.code_list))
    warehouse = _open_existing_warehouse(spark, options.star)
    changes = warehouse.save_report("preview", preview_changes(warehouse, code_lists))
    _show(changes.orderBy("records", ascending=False))


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(spark, options.star)
    failed_checks = []
    for name, check in (
        ("foreign_keys", check_foreign_keys),
        ("calendar", check_calendar),
    ):
        results = warehouse.save_report(name, check(warehouse))
        _show(results.orderBy("passed", results.columns[0]))
        if not results.filter("NOT passed").isEmpty():
            failed_checks.append(name)
    if failed_checks:
        raise SystemExit(f"failed checks: {', '.join(failed_checks)}")


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(spark, options.star)
    for dimension in insert_default_members(warehouse):
        print(f"{dimension.name}: added the default member {dimension.default}")
    _show_rekeyed(rekey_fact(warehouse))


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(compact_fact(_open_existing_warehouse(spark, options.star)))


def _resolve_source(
    spark: SparkSession, options: argparse.Namespace, source_type: str
) -> StarSource:
    """Resolve ``options.path`` to a warehouse, raw arrivals or a data directory path.

    ``source_type`` is the type annotation of the query's source parameter.
    """
    if options.from_star:
        if source_type != "StarSource":
            raise SystemExit(
                f"{options.name} needs raw values, which a saved star no longer has"
            )
        return _open_existing_warehouse(spark, options.path)
    if options.code_lists:
        if source_type == "str":
            raise SystemExit(f"{options.name} runs only on a data folder")
        return _open_raw_arrivals(spark, options.path, options)
    return options.path


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = queries()[options.name]
    parameters = inspect.signature(query).parameters
    if options.output_dir and "output_dir" not in parameters:
        raise SystemExit(
            f"{options.name} writes no tables; use --save to keep its result"
        )
    query_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    _, source_param, *_ = parameters.values()
    result = query(
        spark, _resolve_source(spark, options, source_param.annotation), **query_kwargs
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)


def _parse_code_list_override(text: str) -> tuple[str, str]:
    name, _, file_name = text.partition("=")
    if name not in CODE_LISTS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected LIST=FILE, with LIST one of {list(CODE_LISTS)}"
        )
    return name, file_name


def _add_code_list_option(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--code-list",
        type=_parse_code_list_override,
        action="append",
        default=[],
        metavar="LIST=FILE",
        help="a code list whose file is not called LIST.csv",
    )


def _add_input_options(subparser: argparse.ArgumentParser) -> None:
    _add_code_list_option(subparser)
    subparser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="last valid arrival day in a folder of deliveries (default: today)",
    )
    subparser.add_argument(
        "--multiline-csv", action="store_true", help="CSV fields may span lines"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    load_parser = subparsers.add_parser(
        "load", help="load new deliveries into a star, or resume a load"
    )
    load_parser.add_argument("deliveries", help="folder of .csv or .parquet deliveries")
    load_parser.add_argument("code_lists", help="folder of the seven CSV code lists")
    load_parser.add_argument("star", help="folder of the star schema")
    load_mode_group = load_parser.add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--file", action="append", help="load this delivery, even if loaded before"
    )
    load_mode_group.add_argument(
        "--all", action="store_true", help="load every delivery again"
    )
    load_mode_group.add_argument(
        "--per-commit", type=int, help="load this many new deliveries at a time"
    )
    _add_input_options(load_parser)
    load_parser.add_argument(
        "--default-members",
        action="store_true",
        help="add those that the code lists lack",
    )
    load_parser.add_argument(
        "--compression",
        default=FACT_COMPRESSION,
        help="codec of the JSON fact, or none",
    )
    load_parser.set_defaults(run=_run_load)

    for name, handler, help_text in (
        ("preview", _run_preview, "show what new code lists would change in a star"),
        (
            "refresh",
            _run_refresh,
            "replace the dimensions by new code lists, and rekey the fact",
        ),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("code_lists", help="folder of the seven CSV code lists")
        subparser.add_argument("star", help="folder of the star schema")
        _add_code_list_option(subparser)
        subparser.set_defaults(run=handler)

    for name, handler, help_text in (
        (
            "quality",
            _run_quality,
            "show the quality figures of each delivery's last load",
        ),
        (
            "check",
            _run_check,
            "verify that all keys and dates of a saved star find their rows",
        ),
        (
            "repair",
            _run_repair,
            "add missing default members, and bring the keys in line",
        ),
        ("compact", _run_compact, "write a verified Parquet copy of the saved fact"),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("star", help="folder of the star schema")
        subparser.set_defaults(run=handler)

    query_parser = subparsers.add_parser("query", help="run a query")
    query_parser.add_argument(
        "name", choices=queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "path", help="by default a data folder: the raw inputs as Parquet tables"
    )
    source_group = query_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--from-star", action="store_true", help="the path is a saved star"
    )
    source_group.add_argument(
        "--code-lists", help="the path holds deliveries, and this their code lists"
    )
    _add_input_options(query_parser)
    query_parser.add_argument(
        "--output-dir", help="keep the tables that the job writes in this folder"
    )
    query_parser.add_argument(
        "--save", help="write the whole result to this new folder as Parquet"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in queries().items():
            print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    with scratch_scope(spark):
        options.run(spark, options)
