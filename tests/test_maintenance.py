"""Tests for upserting, repairing, compacting and publishing warehouse tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from landfall.arrivals import PORTS, VISA_CATEGORIES, VISA_TYPES, build_arrivals_star
from landfall.marts.arrivals import arrivals_by_mode
from landfall.plain_sql import load_plain_sql
from landfall.plans import incremental
from landfall.plans.dimensions import ports_merge, unknown_member_repair
from landfall.plans.incremental import fact_upsert, mart_incremental_refresh
from landfall.plans.ingest import csv_layout_audit, record_quarantine
from landfall.plans.load import open_loader
from landfall.plans.maintenance import fact_compaction, late_member_rekey
from landfall.sources.code_lists import CodeLists
from landfall.sources.tables import read_table
from landfall.warehouse.compaction import compact_fact
from landfall.warehouse.integrity import (
    check_calendar,
    check_foreign_keys,
    insert_default_members,
    refresh_code_lists,
    rekey_fact,
)
from landfall.warehouse.layers import LayeredTable
from landfall.warehouse.loader import ReconciliationError
from landfall.warehouse.preview import preview_changes
from landfall.warehouse.star import Warehouse
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    fetch,
    make_df,
    collect_sorted,
)
from tests.made_up import AUGUST, FEBRUARY, JANUARY, arrival, write_folder

VERSIONS = [
    arrival(cicid=1, depdate=None),
    arrival(cicid=2, i94yr=None),
    arrival(cicid=2, i94yr=None, gender=None, source_file=FEBRUARY),
    arrival(cicid=3, source_file=FEBRUARY),
    arrival(cicid=3, source_file=AUGUST, i94port="WEB"),
    arrival(cicid=3, source_file=AUGUST, i94port="???"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_folder(tmp_path / "data", arrivals=VERSIONS)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize("merge", [fact_upsert, mart_incremental_refresh])
def test_merge_is_order_independent_and_idempotent(spark, data_dir, out, merge):
    merge(spark, data_dir, str(out), [AUGUST, JANUARY, AUGUST])
    merge(spark, data_dir, str(out))
    assert_matches_sql(
        merge(spark, data_dir, str(out), [FEBRUARY]), load_plain_sql(merge), data_dir
    )
    files_before = data_files(out)
    merge(spark, data_dir, str(out))
    assert data_files(out) == files_before


def test_upsert_writes_only_corrected_row_and_preserves_existing_files(
    spark, tmp_path, out
):
    rows = [arrival(cicid=n, source_file=(JANUARY, FEBRUARY)[n % 2]) for n in range(50)]
    rows.append(arrival(cicid=4, gender="X", source_file=AUGUST))
    data_dir = write_folder(tmp_path / "data", arrivals=rows)
    fact_upsert(spark, data_dir, str(out), [JANUARY, FEBRUARY])
    old_files = data_files(out)
    current_df = fact_upsert(spark, data_dir, str(out))

    assert old_files.items() <= data_files(out).items()
    new_files = [
        str(out / name)
        for name in data_files(out)
        if name not in old_files and "layers" in name
    ]
    assert spark.read.parquet(*new_files).count() == 1 and current_df.count() == 50
    corrected_df = current_df.filter("versions > 1").select(
        "cicid", "gender", "source_file", "first_file"
    )
    assert collect_sorted(corrected_df) == [(4, "X", AUGUST, JANUARY)]


@pytest.mark.parametrize("merge", [fact_upsert, mart_incremental_refresh])
def test_merge_raises_on_row_loss_and_can_be_retried(spark, data_dir, out, merge):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ReconciliationError, match="0 of 2"
    ):
        patch.setattr(incremental, "batch_of", lambda name: "elsewhere")
        merge(spark, data_dir, str(out))
    assert_matches_sql(
        merge(spark, data_dir, str(out)), load_plain_sql(merge), data_dir
    )


def test_small_layers_are_compacted_without_rewriting_large_layer(spark, out):
    def get_layers():
        return {path.split("/")[-2] for path in table.read().inputFiles()}

    table = LayeredTable(
        spark, str(out), {"k": "int", "n": "bigint"}, {"n": "sum"}, max_layers=3
    )
    table.merge(
        "large", make_df(spark, "k int, n bigint", [(k, 1) for k in range(100)]), 100
    )
    initial_layers = get_layers()
    for batch_id in range(5):
        table.merge(
            str(batch_id), make_df(spark, "k int, n bigint", [(0, 10), (None, 1)]), 2
        )
    assert initial_layers < get_layers() and len(get_layers()) <= 3
    assert collect_sorted(table.read()) == [
        (None, 5),
        (0, 51),
        *((k, 1) for k in range(1, 100)),
    ]


def test_code_list_refresh_matches_fresh_load(spark, tmp_path, out):
    codes = [(1, "AA"), (2, "BB"), (3, "NW"), (9, "99"), (None, None)]
    rows = [
        arrival(cicid=n, i94mode=mode, i94addr=state)
        for n, (mode, state) in enumerate(codes)
    ]
    rows.append(arrival(cicid=9, source_file=AUGUST))
    code_lists = {
        "arrival_modes": [("1", "Air"), ("2", "Sea"), ("3", "Land"), ("09", "Other")],
        "states": [("AA", "Alba"), ("NW", "New")],
    }
    old_loader = open_loader(
        spark, write_folder(tmp_path / "old", arrivals=rows), str(out)
    )
    new_loader = open_loader(
        spark, write_folder(tmp_path / "new", arrivals=rows, **code_lists)
    )
    old_loader.load_fact()
    new_loader.load_fact()
    files_before = data_files(out / "i94records")

    changes_df = refresh_code_lists(old_loader.warehouse, new_loader.dimensions)
    assert collect_sorted(
        changes_df.select("cicid", "key_column", "old_key", "new_key")
    ) == [
        (1, "addr_id", "BB", "99"),
        (1, "arr_mode_id", "02", "2"),
        (2, "addr_id", "99", "NW"),
        (2, "arr_mode_id", "9", "3"),
        (3, "arr_mode_id", "9", "09"),
    ]
    assert collect_sorted(old_loader.warehouse.fact.read()) == collect_sorted(
        new_loader.warehouse.fact.read()
    )
    files_after = data_files(out / "i94records")
    assert len(files_before.items() & files_after.items()) == 1
    assert refresh_code_lists(old_loader.warehouse, new_loader.dimensions).isEmpty()
    assert data_files(out / "i94records") == files_after


def test_ports_merge_reports_row_and_null_key_counts(spark, tmp_path, out):
    entry_ports = [("AAA", "Harbour"), ("AAA", "Pier"), ("BBB", None), (None, "No key")]
    airport_codes = [("1", "airport", "Strip", None, None, "WEB", None)]
    data_dir = write_folder(
        tmp_path / "data", entry_ports=entry_ports, airport_codes=airport_codes
    )
    ports = collect_sorted(ports_merge(spark, data_dir, str(out)))
    assert ports == [("AAA", "Harbour"), ("AAA", "Pier"), ("WEB", "Strip")]
    report_df = spark.read.json(str(out / "reports" / "ports_merge"))
    assert collect_sorted(report_df.select("rows", "null_keys")) == [(3, 0)]


def test_marts_read_the_compacted_copy_until_it_is_stale(spark, data_dir, out):
    def get_total_and_uses_compacted():
        mart_df = arrivals_by_mode(spark, loader.warehouse)
        total = sum(row.arrival_count for row in mart_df.collect())
        return total, any("/compacted/" in path for path in mart_df.inputFiles())

    loader = open_loader(spark, data_dir, str(out))
    loader.load_fact([JANUARY, FEBRUARY])
    compact_fact(loader.warehouse)
    assert get_total_and_uses_compacted() == (4, True)
    loader.load_fact([AUGUST])
    assert get_total_and_uses_compacted() == (6, False)


def test_rekeyed_fact_matches_fresh_load(spark, odd_dir, out):
    assert late_member_rekey(spark, odd_dir, str(out)).count() > 0
    warehouse = Warehouse(spark, str(out), build_arrivals_star().with_dimensions(PORTS))
    columns = [
        "cicid",
        "source_file",
        "i94yr",
        "gender",
        "i94addr",
        "port_id",
        "arr_date",
    ]
    expected_rows = fetch(odd_dir, f"SELECT {', '.join(columns)} FROM keyed")
    assert_same_rows(warehouse.read_fact().select(*columns).collect(), expected_rows)
    expected_ports = fetch(odd_dir, "SELECT DISTINCT port_id FROM ports")
    assert_same_rows(warehouse.dimensions.keys(PORTS).collect(), expected_ports)

    files_before = data_files(out)
    assert rekey_fact(warehouse).isEmpty() and data_files(out) == files_before


def test_preview_counts_affected_records_per_change(spark, tmp_path, out):
    rows = [
        arrival(cicid=n, i94mode=mode) for n, mode in enumerate([1, 2, 2, 3, 3, 3, 9])
    ]
    loader = open_loader(spark, write_folder(tmp_path / "old", arrivals=rows), str(out))
    loader.run()
    modes = [
        ("1", "By air"),
        ("003", "Land"),
        ("9", "Not stated"),
        ("x", "?"),
        (None, "No key"),
    ]
    new_lists = CodeLists.from_tables(
        spark, write_folder(tmp_path / "new", arrival_modes=modes)
    )
    assert collect_sorted(preview_changes(loader.warehouse, new_lists)) == [
        ("arrival_modes", "003", "added", 3),
        ("arrival_modes", "02", "removed", 2),
        ("arrival_modes", "1", "relabelled", 1),
        ("arrival_modes", "2", "removed", 0),
    ]


def test_default_members_restore_referential_integrity(spark, odd_dir, out):
    added_df = (
        unknown_member_repair(spark, odd_dir, str(out))
        .filter("added")
        .select("dimension")
    )
    assert collect_sorted(added_df) == [(VISA_CATEGORIES.name,), (VISA_TYPES.name,)]
    loader = open_loader(spark, odd_dir, str(out))
    loader.load_fact()
    assert insert_default_members(loader.warehouse) == []
    assert [row.passed for row in check_foreign_keys(loader.warehouse).collect()] == [
        True
    ] * 6


def test_calendar_check_detects_missing_duplicate_and_unused_dates(
    spark, data_dir, out
):
    loader = open_loader(spark, data_dir, str(out))
    loader.load_fact()
    unused_df = spark.sql(
        "SELECT DATE '2016-01-31' AS arr_date, 2016 AS year, 1 AS month, 31 AS day"
    )
    loader.warehouse.calendar.append(unused_df.union(unused_df))
    assert collect_sorted(check_calendar(loader.warehouse)) == [
        (date(2016, 1, 1), 1, 1, 1, 1, False)
    ]


def test_warehouse_tables_can_be_queried_as_views(spark, data_dir, out):
    loader = open_loader(spark, data_dir, str(out))
    loader.run()
    loader.warehouse.create_views()
    query = "SELECT DISTINCT location FROM i94records JOIN ports USING (port_id) WHERE cicid = 1"
    assert collect_sorted(spark.sql(query)) == [
        ("Alba Field, Alba, X-A",),
        ("Alba harbour",),
    ]


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, odd_dir, out):
    report = fact_compaction(spark, odd_dir, str(out)).collect()
    stats_sql = """SELECT i94yr, i94mon, count(*), count(*), count(dep_date), max(dep_date)
                FROM fact GROUP BY ALL"""
    assert_same_rows([row[:6] for row in report], fetch(odd_dir, stats_sql))
    assert {row.files_after for row in report} == {1}
    assert sum(row.files_before for row in report) == len(
        data_files(out / "i94records")
    )
    assert len(data_files(out / "compacted")) == len(report)


def test_compaction_splits_large_months_without_increasing_file_count(
    spark, odd_dir, out
):
    loader = open_loader(spark, odd_dir, str(out))
    loader.load_fact()
    report = compact_fact(loader.warehouse, json_bytes_per_file=1).collect()
    assert all(1 <= row.files_after <= row.files_before for row in report)
    assert max(row.files_after for row in report) > 1
    fact_df = loader.warehouse.fact.read()
    assert collect_sorted(
        spark.read.parquet(report[0]["copy"]).select(*fact_df.columns)
    ) == collect_sorted(fact_df)


def test_quarantine_preserves_all_raw_rows(spark, odd_dir, out):
    record_quarantine(spark, odd_dir, str(out))
    raw_df = read_table(spark, odd_dir, "arrivals")
    saved_df = spark.read.parquet(str(out / "screened"))
    status_df = saved_df.selectExpr("verdict", "reasons = ''").distinct()
    assert collect_sorted(status_df) == [("faulty", False), ("sound", True)]
    saved_df = saved_df.select(*raw_df.columns)
    assert saved_df.exceptAll(raw_df).isEmpty() and raw_df.exceptAll(saved_df).isEmpty()


def test_malformed_lines_are_saved_with_reason(spark, tmp_path, out):
    # Synthetic, intentionally malformed CSV lines.
    texts = ["a,b", "1", "1,2", "", ",,", '"']
    lines = [
        ("f", line_number, text) for line_number, text in enumerate(texts, start=1)
    ]
    csv_layout_audit(
        spark, write_folder(tmp_path / "data", arrival_lines=lines), str(out)
    )
    assert collect_sorted(spark.read.parquet(str(out / "broken_lines"))) == [
        ("f", 2, "short", "1"),
        ("f", 5, "long", ",,"),
        ("f", 6, "malformed", '"'),
    ]
