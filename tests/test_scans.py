"""Tests for load and refresh scan counts, and for handling edge cases without extra scans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from landfall.operators.dimensions import Dimensions
from landfall.plain_sql import load_plain_sql
from landfall.plans.load import open_loader
from landfall.plans.maintenance import refresh_and_verify
from landfall.plans.recovery import load_restart, saved_quality_read
from landfall.warehouse import star
from landfall.warehouse.loader import ReconciliationError
from landfall.warehouse.table import MIN_ROWS_PER_FILE, gather_scattered
from tests.comparison import assert_matches_sql, data_files, collect_sorted
from tests.made_up import AUGUST, JANUARY, arrival, write_folder

NEW_LISTS = {
    "states": [("AA", "Alba"), ("NW", "New"), (None, "No key")],
    "arrival_modes": [("1", "Air"), ("2", "Sea"), ("09", "Other")],
}


@pytest.fixture
def jobs(spark, monkeypatch) -> list[list[str]]:
    """Record the input files of every write, collect, count and isEmpty action in the test."""
    job_inputs = []

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            job_inputs.append(
                (self._df if cls is DataFrameWriter else self).inputFiles()
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("save", "parquet"):
        spy_on(DataFrameWriter, method_name)
    for method_name in ("collect", "count", "isEmpty"):
        spy_on(type(spark.range(0)), method_name)
    return job_inputs


def count_jobs_reading(jobs: list[list[str]], folder: str) -> int:
    return sum(any(folder in file for file in files) for files in jobs)


def load_with_old_and_new_lists(spark, tmp_path, rows):
    """Load the rows with the default code lists and with the new ones, and return both loaders."""
    old_loader = open_loader(
        spark, write_folder(tmp_path / "old", arrivals=rows), str(tmp_path / "star")
    )
    new_loader = open_loader(
        spark, write_folder(tmp_path / "new", arrivals=rows, **NEW_LISTS)
    )
    old_loader.load_fact()
    new_loader.load_fact()
    return old_loader, new_loader


def test_refresh_finds_old_keys_and_stale_partitions_in_one_scan(spark, tmp_path, jobs):
    old_loader, new_loader = load_with_old_and_new_lists(
        spark, tmp_path, [arrival(i94addr="BB")]
    )
    jobs.clear()
    changes_df = refresh_and_verify(old_loader.warehouse, new_loader.dimensions)
    assert collect_sorted(changes_df) == [(1, JANUARY, "addr_id", "BB", "99")]
    # Expected scans: old keys, the rewrite, line counts before and after it, and new keys.
    assert count_jobs_reading(jobs, "/i94records/") == 5
    assert count_jobs_reading(jobs, "landfall-rekeyed") == 0


def test_refresh_reports_changes_for_edge_case_rows(spark, tmp_path):
    # The unknown codes are synthetic test values.
    rows = [
        *[arrival(cicid=1, i94addr="BB")] * 2,
        arrival(cicid=1, i94addr="BB", gender=None),
        arrival(cicid=None, i94addr="BB"),
        arrival(cicid=2, i94addr="NW", i94yr=None, i94mon=None),
        arrival(cicid=3, i94addr="", i94mode=2, source_file=""),
        arrival(cicid=4, i94addr=None, i94mode=None),
        arrival(cicid=5, i94addr="??", i94mode=9),
        # This row's key is unchanged, but its code is no longer in the code list.
        arrival(cicid=6, i94addr="99", source_file=AUGUST),
    ]
    old_loader, new_loader = load_with_old_and_new_lists(spark, tmp_path, rows)
    assert collect_sorted(
        refresh_and_verify(old_loader.warehouse, new_loader.dimensions)
    ) == [
        *[(1, JANUARY, "addr_id", "BB", "99")] * 2,
        (2, JANUARY, "addr_id", "99", "NW"),
        (3, "", "addr_id", "", "99"),
        (3, "", "arr_mode_id", "02", "2"),
        (5, JANUARY, "arr_mode_id", "9", "09"),
    ]
    assert collect_sorted(old_loader.warehouse.fact.read()) == collect_sorted(
        new_loader.warehouse.fact.read()
    )
    files_before = data_files(tmp_path / "star" / "i94records")
    assert refresh_and_verify(old_loader.warehouse, new_loader.dimensions).isEmpty()
    assert data_files(tmp_path / "star" / "i94records") == files_before


def test_refresh_of_empty_fact_reports_no_changes(spark, tmp_path):
    old_loader, new_loader = load_with_old_and_new_lists(spark, tmp_path, [])
    assert refresh_and_verify(old_loader.warehouse, new_loader.dimensions).isEmpty()


def test_refresh_raises_when_it_duplicates_rows(spark, tmp_path, monkeypatch):
    old_loader, new_loader = load_with_old_and_new_lists(
        spark, tmp_path, [arrival(i94addr="BB")]
    )
    original_with_keys = Dimensions.with_keys

    def duplicating_with_keys(self, df, *dimensions):
        return original_with_keys(self, df.union(df), *dimensions)

    monkeypatch.setattr(Dimensions, "with_keys", duplicating_with_keys)
    with pytest.raises(ReconciliationError, match="1 rows into 2"):
        refresh_and_verify(old_loader.warehouse, new_loader.dimensions)


def test_restart_needs_no_more_staging_scans_than_initial_load(spark, tmp_path, jobs):
    rows = [
        arrival(),
        arrival(),
        arrival(gender=None),
        arrival(cicid=None),
        arrival(i94mon=None),
    ]
    data_dir = write_folder(tmp_path, arrivals=rows)
    open_loader(spark, data_dir).load(None)
    initial_scan_count = count_jobs_reading(jobs, "landfall-conformed")
    jobs.clear()
    assert_matches_sql(
        load_restart(spark, data_dir), load_plain_sql(load_restart), data_dir
    )
    # The single delivery is staged twice: for the failed attempt and for the restart.
    assert count_jobs_reading(jobs, "landfall-conformed") == 2 * initial_scan_count > 0


def test_reload_clears_month_partitions_with_no_remaining_ids(spark, tmp_path):
    def load(folder, ids):
        rows = [arrival(cicid=n, i94mon=month) for n, month in zip(ids, (1, 2, None))]
        data_dir = write_folder(tmp_path / folder, arrivals=rows * 2)
        loader = open_loader(spark, data_dir, str(tmp_path / "star"))
        loader.load([JANUARY])
        return collect_sorted(loader.warehouse.read_fact().select("cicid", "i94mon"))

    assert load("first", [1, 2, 3]) == [(1, 1), (2, 2), (3, None)]
    assert load("corrected", [4, None, 4]) == [(4, None), (4, 1)]
    assert load("withdrawn", []) == []


def test_load_counts_staged_rows_once(spark, tmp_path, jobs):
    rows = [
        arrival(),
        arrival(),
        arrival(cicid=None),
        arrival(i94mon=None, source_file=AUGUST),
    ]
    data_dir = write_folder(tmp_path, arrivals=rows)
    assert_matches_sql(
        saved_quality_read(spark, data_dir),
        load_plain_sql(saved_quality_read),
        data_dir,
    )
    # Two loads, five scans each: duplicate IDs, deduplication, summary, examples and fact write.
    assert count_jobs_reading(jobs, "landfall-conformed") == 2 * 5


def test_repartitioning_from_summary_counts_matches_full_scan(
    spark, tmp_path, monkeypatch
):
    plan_matches = []

    def compare_plans(df, partition_cols, counts_df):
        result_df = gather_scattered(df, partition_cols, counts_df)
        for other_counts_df in (None, counts_df.limit(0)):
            plan_matches.append(
                result_df.sameSemantics(
                    gather_scattered(df, partition_cols, other_counts_df)
                )
            )
        return result_df

    monkeypatch.setattr(star, "gather_scattered", compare_plans)
    ids = range(MIN_ROWS_PER_FILE)
    large_partition = [
        arrival(cicid=n, i94mon=None, arrdate=20460 + n % 9) for n in ids
    ]
    small_partition = [arrival(cicid=-1), *(arrival(cicid=None, admnum=n) for n in ids)]
    open_loader(
        spark, write_folder(tmp_path, arrivals=large_partition + small_partition)
    ).load(None)
    # With an empty counts DataFrame, the large partition would be repartitioned too.
    assert plan_matches == [True, False]
