"""Tests for reading deliveries and code lists from files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.runtime.session import settings
from landfall.sources.deliveries import CSV, DeliveryFolder
from landfall.sources.export import export_deliveries
from tests.comparison import make_df, collect_sorted

TYPES = {"cicid": "bigint", "gender": "string", "source_file": "string"}


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "new deliveries"
    folder.mkdir()
    (folder / "a.csv").write_text("cicid,gender\n1.0,F\n2, M \n")
    (folder / "b [1]+é 100%.CSV").write_text(
        ',GENDER,extra,CICID\n0,"say ""x"", y",?,3\n'
    )
    (folder / "c.csv").write_text("cicid\n4\n")
    (folder / "header_only.csv").write_text("cicid,gender\n")
    (folder / "nothing.csv").write_text("")
    (folder / ".a.csv").write_text("cicid,gender\n8,F\n")
    (folder / "_SUCCESS").write_text("")
    pq.write_table(pa.table({"gender": ["X"], "cicid": [5.9]}), folder / "d.parquet")
    return folder


def test_columns_are_resolved_by_name_in_every_format(spark, folder, caplog):
    deliveries = DeliveryFolder(spark, str(folder))
    assert collect_sorted(deliveries.read(TYPES)) == [
        (1, "F", "a.csv"),
        (2, " M ", "a.csv"),
        (3, 'say "x", y', "b [1]+é 100%.CSV"),
        (4, None, "c.csv"),
        (5, "X", "d.parquet"),
    ]
    assert "c.csv lacks the columns gender" in caplog.text
    assert len(deliveries.names()) == 6


def test_reads_only_requested_deliveries(spark, folder):
    df = DeliveryFolder(spark, str(folder)).read(TYPES, ["c.csv", "absent.csv"])
    assert [path.rpartition("/")[2] for path in df.inputFiles()] == ["c.csv"]
    assert DeliveryFolder(spark, str(folder)).read(TYPES, []).count() == 0


def test_unsupported_file_format_raises(spark, folder):
    (folder / "e.xlsx").write_text("")
    with pytest.raises(ValueError, match="e.xlsx"):
        DeliveryFolder(spark, str(folder)).names()


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic edge cases for CSV parsing.
    texts = [
        " a ",
        'a"b',
        "a,b",
        "a\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "#a",
        "NA",
        '""',
        " ",
        None,
        "😀",
    ]
    rows = [(cicid, text, f"dir/file {cicid % 3}") for cicid, text in enumerate(texts)]
    raw_df = make_df(spark, "cicid bigint, gender string, source_file string", rows)
    aliases = export_deliveries(raw_df, str(tmp_path), CSV)
    assert (
        collect_sorted(DeliveryFolder(spark, str(tmp_path), True, aliases).read(TYPES))
        == rows
    )


@pytest.mark.parametrize("name", ["_late.csv", "parts.csv/_late.csv"])
def test_file_ignored_by_spark_raises_with_file_name(spark, folder, name):
    (folder / name).parent.mkdir(exist_ok=True)
    (folder / name).write_text("cicid,gender\n6,F\n")
    with pytest.raises(ValueError, match=name):
        DeliveryFolder(spark, str(folder)).read(TYPES)


def test_multiline_field_is_never_split_into_two_records(spark, tmp_path):
    # Synthetic address with an embedded newline.
    (tmp_path / "a.csv").write_text(
        'cicid,gender,admnum\n1,"flat 4\n12,high street",500\n'
    )
    with pytest.raises(Exception, match="a.csv has a line with broken quotes"):
        DeliveryFolder(spark, str(tmp_path)).read(TYPES).count()
    multiline_df = DeliveryFolder(spark, str(tmp_path), multiline_csv=True).read(TYPES)
    assert collect_sorted(multiline_df) == [(1, "flat 4\n12,high street", "a.csv")]


@pytest.mark.parametrize("multiline", [False, True])
def test_unclosed_quote_raises(spark, tmp_path, multiline):
    # Synthetic, intentionally malformed CSV lines.
    (tmp_path / "a.csv").write_text('cicid,gender\n1,"F\n2,"M"\n3,"X"\n')
    with pytest.raises(Exception, match="quote"):
        DeliveryFolder(spark, str(tmp_path), multiline).read(TYPES).collect()


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    lines = "".join(f'{cicid},"F"\r\n' for cicid in range(20_000))
    (tmp_path / "a.csv").write_text(f"\ufeffcicid,gender\r\n{lines}", "utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = DeliveryFolder(spark, str(tmp_path)).read(TYPES)
        rows = df.selectExpr(
            "cicid", "gender", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row[:2] for row in rows) == [(cicid, "F") for cicid in range(20_000)]
    assert len({row.task for row in rows}) > 4
