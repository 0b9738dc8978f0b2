"""Tests for load output on disk, idempotent reruns and restart recovery."""

from __future__ import annotations

import gzip
import json
from datetime import date

import pytest

from landfall.plans.load import open_loader, read_months, star_load, star_load_one_file
from landfall.plans.recovery import load_restart
from landfall.warehouse.loader import ReconciliationError
from landfall.warehouse.table import batch_of
from tests.comparison import data_files, collect_sorted
from tests.made_up import AUGUST, FEBRUARY, JANUARY, arrival, write_folder

ARRIVALS = [
    arrival(cicid=1),
    arrival(cicid=1),
    arrival(cicid=None),
    arrival(cicid=2, i94port="???", i94addr=None),
    arrival(cicid=3, source_file=FEBRUARY),
    arrival(cicid=4, source_file=FEBRUARY, i94mon=2, arrdate=-1),
    arrival(cicid=5, source_file=AUGUST, i94mon=None, arrdate=20680),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_folder(tmp_path / "data", arrivals=ARRIVALS)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "star"


def read_file_text(path) -> str:
    content = path.read_bytes()
    return (gzip.decompress(content) if path.suffix == ".gz" else content).decode(
        "utf-8"
    )


def read_json_rows(directory):
    """Read all JSON Lines records in a directory, independently of landfall's readers."""
    texts = (read_file_text(directory / name) for name in data_files(directory))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def read_saved_ids(output_dir):
    return sorted(row["cicid"] for row in read_json_rows(output_dir / "i94records"))


def test_load_writes_tables_and_reports(spark, data_dir, out, caplog):
    star_load(spark, data_dir, str(out))

    assert read_saved_ids(out) == [1, 2, 3, 4, 5]
    assert len(read_json_rows(out / "i94records" / "i94yr=2016" / "i94mon=1")) == 3
    february_dates = read_json_rows(out / "dates" / "year=2016" / "month=2")
    assert february_dates == [{"arr_date": "2016-02-01", "day": 1}]
    assert len(read_json_rows(out / "dates")) == 3
    assert len(read_json_rows(out / "visa_categories")) == 3
    quality = {
        (r["source_file"], r["field"]): r
        for r in read_json_rows(out / "reports" / "quality")
    }
    assert len(quality) == 3 * 8
    assert (
        quality[JANUARY, "ports"]["incorrect"]
        == quality[JANUARY, "addr"]["null_before"]
        == 1
    )
    examples = read_json_rows(out / "reports" / "invalid_examples")
    assert sorted((row["cicid"], row["raw_value"]) for row in examples) == [
        (2, "???"),
        (4, "-1"),
    ]
    (january_log,) = (
        row for row in read_json_rows(out / "load_log") if row["source_file"] == JANUARY
    )
    expected_counts = {
        "rec_read": 4,
        "null_key_rows": 1,
        "repeated_rows": 1,
        "rec_saved": 2,
    }
    assert expected_counts.items() <= january_log.items()
    assert "addr: dropped 2 rows without key" in caplog.text
    assert "visa_types: 4 rows share 3 keys" in caplog.text
    assert "'ports': (0, 1, 0)" in caplog.text


def test_single_file_loads_are_incremental_and_idempotent(spark, data_dir, out):
    for name in (FEBRUARY, JANUARY, FEBRUARY):
        star_load_one_file(spark, data_dir, str(out), name)
    assert star_load_one_file(spark, data_dir, str(out), "absent").isEmpty()
    assert read_saved_ids(out) == [1, 2, 3, 4]
    assert len(read_json_rows(out / "dates")) == 2
    assert len(read_json_rows(out / "visa_categories")) == 3


def test_reload_removes_stale_partitions_and_preserves_other_batches(
    spark, data_dir, out, tmp_path
):
    star_load(spark, data_dir, str(out))
    original_files = data_files(out / "i94records")
    other_batch_files = {
        name: mtime
        for name, mtime in original_files.items()
        if batch_of(FEBRUARY) not in name
    }

    corrected_rows = [arrival(cicid=9, source_file=FEBRUARY, i94mon=3, arrdate=20520)]
    loader = open_loader(
        spark, write_folder(tmp_path / "corrected", arrivals=corrected_rows), str(out)
    )
    loader.run([FEBRUARY])

    assert read_saved_ids(out) == [1, 2, 5, 9]
    assert other_batch_files.items() <= data_files(out / "i94records").items()
    assert collect_sorted(loader.warehouse.read_fact().select("cicid")) == [
        (1,),
        (2,),
        (5,),
        (9,),
    ]
    assert (date(2016, 3, 7), 2016, 3, 7) in collect_sorted(
        loader.warehouse.calendar.read()
    )
    saved_counts_df = loader.warehouse.finished_loads().select(
        "source_file", "rec_saved"
    )
    assert collect_sorted(saved_counts_df) == [(JANUARY, 2), (FEBRUARY, 1), (AUGUST, 1)]
    quality_df = loader.warehouse.current_quality().filter("column_name = 'arrdate'")
    assert collect_sorted(quality_df) == [
        (name, "arrdate", 21000, 0, 0, 0) for name in (JANUARY, FEBRUARY, AUGUST)
    ]


def test_restart_loads_only_pending_files(spark, data_dir, out):
    load_restart(spark, data_dir, str(out))
    assert read_saved_ids(out) == [1, 2, 3, 4, 5]
    assert len(read_json_rows(out / "dates")) == 3
    runs = sorted(
        (row["source_file"], row["run_no"]) for row in read_json_rows(out / "load_log")
    )
    assert runs == [(JANUARY, 1), (FEBRUARY, 2), (AUGUST, 2)]


def test_stale_task_output_from_failed_application_is_not_committed(
    spark, data_dir, out
):
    task_dir = out / "dates" / "_temporary" / "0" / "task_201701010000_0001_m_000000"
    (task_dir / "year=2016" / "month=1").mkdir(parents=True)
    stale_row = {"arr_date": "2016-01-07", "day": 7}
    (task_dir / "year=2016" / "month=1" / "part-stale.json").write_text(
        json.dumps(stale_row)
    )
    star_load(spark, data_dir, str(out))
    assert read_json_rows(out / "dates" / "year=2016" / "month=1") == [stale_row]


def test_interrupted_reload_is_pending_again(spark, data_dir, out):
    def interrupt_load():
        raise InterruptedError

    loader = open_loader(spark, data_dir, str(out))
    loader.load_pending()
    with pytest.raises(InterruptedError):
        loader.load([FEBRUARY], after_fact=interrupt_load)
    assert loader.load_pending() == [FEBRUARY]
    assert loader.pending() == [] and read_saved_ids(out) == [1, 2, 3, 4, 5]


def test_run_without_new_files_writes_nothing(spark, data_dir, out):
    loaded_files = open_loader(spark, data_dir, str(out)).load_pending(per_commit=2)
    assert loaded_files == [JANUARY, FEBRUARY, AUGUST]
    original_files = data_files(out)
    assert open_loader(spark, data_dir, str(out)).load_pending() == []
    assert data_files(out) == original_files


def test_file_without_valid_records_is_marked_loaded(spark, tmp_path, out):
    rows = [arrival(cicid=None), arrival(source_file=FEBRUARY)]
    loader = open_loader(
        spark, write_folder(tmp_path / "data", arrivals=rows), str(out)
    )
    loader.load_pending(per_commit=1)
    assert loader.pending() == [] and read_saved_ids(out) == [1]


def test_unexpected_rows_on_disk_fail_reconciliation(spark, data_dir, out):
    def inject_extra_row():
        batch_dir = (
            out
            / "i94records"
            / "i94yr=2016"
            / "i94mon=1"
            / f"batch={batch_of(JANUARY)}"
        )
        (batch_dir / "part-stray.json").write_text('{"cicid": 77}\n')

    loader = open_loader(spark, data_dir, str(out))
    with pytest.raises(ReconciliationError, match="saved 3 of 2"):
        loader.load([JANUARY], after_fact=inject_extra_row)
    assert JANUARY in loader.pending()


def test_dimension_write_does_not_overwrite_unrelated_directory(spark, data_dir, out):
    (out / "ports").mkdir(parents=True)
    (out / "ports" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        star_load(spark, data_dir, str(out))
    assert (out / "ports" / "notes.txt").exists() and not (out / "load_log").exists()


def test_read_months_prunes_partitions(spark, data_dir, out):
    loader = open_loader(spark, data_dir, str(out))
    loader.load_fact()
    # Inject a malformed file so that any scan of the January partition fails.
    batch_dir = (
        out / "i94records" / "i94yr=2016" / "i94mon=1" / f"batch={batch_of(JANUARY)}"
    )
    (batch_dir / "part-broken.json").write_text('{"cicid": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_months(loader.warehouse, 2016, 1, 7).collect()
    february_df = read_months(loader.warehouse, 2016, 2, 7).select(
        "cicid", "arr_date", "insnum"
    )
    assert collect_sorted(february_df) == [(4, date(2016, 2, 1), None)]
