"""Tests for the SAS7BDAT reader, using pandas as the reference implementation."""

from __future__ import annotations

import io
import math
import random
import struct

import pandas as pd
import pyarrow.parquet as pq
import pytest

from landfall.arrivals import COLUMNS
from landfall.functions.binary import double_from_bits, pad_to_int64
from landfall.plain_sql import load_plain_sql
from landfall.plans.load import sas_file_load, star_load
from landfall.sources.deliveries import DeliveryFolder
from landfall.sources.sas import read_sas
from landfall.sources.sas_compression import ROSS, RUN_LENGTH, decompress_row
from landfall.sources.tables import CODE_LISTS
from tests.comparison import assert_matches_sql, assert_same_rows, make_df
from tests.made_up import write_folder

SAS_STORAGE_TYPES = {
    name: "string" if dtype == "string" else "double" for name, dtype in COLUMNS.items()
}


@pytest.fixture(scope="module")
def contents(medium_dir) -> dict[str, bytes]:
    rows = pq.read_table(f"{medium_dir}/arrival_files.parquet").to_pylist()
    return {
        row["source_file"]: row["content"]
        for row in rows
        if row["source_file"][0] != "."
    }


@pytest.fixture(scope="module")
def plain(contents) -> bytes:
    return max(
        (content for content in contents.values() if b"SASYZCR" not in content), key=len
    )


def read_with_pandas(file_name: str, content: bytes) -> list[dict]:
    pandas_df = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer")
    rows = (
        pandas_df.rename(columns=str.lower)
        .reindex(columns=list(COLUMNS))
        .to_dict("records")
    )
    return [
        {
            column: None if pd.isna(value) or value == "" else value
            for column, value in row.items()
        }
        | {"source_file": file_name}
        for row in rows
    ]


def files(spark, contents: dict[str, bytes]):
    return make_df(spark, "source_file string, content binary", list(contents.items()))


def test_every_layout_compression_and_encoding_is_decoded(spark, contents):
    expected = [
        tuple(row.values())
        for file in contents.items()
        for row in read_with_pandas(*file)
    ]
    assert_same_rows(
        read_sas(files(spark, contents), SAS_STORAGE_TYPES).collect(), expected
    )


def test_sas_load_matches_load_of_decoded_rows(spark, medium_dir, contents, tmp_path):
    rows = [row for file in contents.items() for row in read_with_pandas(*file)]
    for row in rows:
        for column in ("cicid", "admnum"):
            fits_int64 = row[column] is not None and -(2**63) <= row[column] < 2**63
            row[column] = int(row[column]) if fits_int64 else None
    code_lists = {
        name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        for name in CODE_LISTS
    }
    decoded_dir = write_folder(tmp_path, arrivals=rows, **code_lists)
    assert_matches_sql(
        sas_file_load(spark, medium_dir), load_plain_sql(star_load), decoded_dir
    )


def test_sas_file_in_folder_is_decoded_by_multiple_tasks(
    spark, plain, tmp_path, caplog
):
    file_name = "b [1]+é %41.SAS7BDAT"
    (tmp_path / file_name).write_bytes(plain)
    (tmp_path / ".part.sas7bdat").write_bytes(plain[:2000])
    (tmp_path / "a.csv").write_text("cicid,absent\n1,x\n")
    column_types = {"cicid": "double", "absent": "string", "source_file": "string"}
    df = DeliveryFolder(spark, str(tmp_path)).read(column_types)
    actual = df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = [
        (row["cicid"], None, file_name) for row in read_with_pandas(file_name, plain)
    ]
    assert_same_rows([row[:3] for row in actual], [(1.0, "x", "a.csv"), *expected])
    assert len({row.task for row in actual if row.source_file == file_name}) > 1
    assert "lack the column absent" in caplog.text


# Maps each expected error message to a function that corrupts a valid file.
CORRUPTION_CASES = {
    "is no SAS7BDAT file": lambda content: b"cicid\n1\n",
    "is cut off": lambda content: content[:-1],
    "is big-endian": lambda content: content[:37] + b"\0" + content[38:],
    "has an unknown encoding": lambda content: content[:70] + b"\x8a" + content[71:],
    "does not hold the rows": lambda content: content.replace(b"\xf7" * 4, b"\xf6" * 4),
}


@pytest.mark.parametrize("reason", CORRUPTION_CASES)
def test_corrupt_file_raises_with_file_name(spark, plain, reason):
    with pytest.raises(Exception, match=f"bad.sas7bdat {reason}"):
        corrupt_df = files(spark, {"bad.sas7bdat": CORRUPTION_CASES[reason](plain)})
        read_sas(corrupt_df, {"cicid": "bigint"}).collect()


def test_full_width_and_truncated_doubles_are_decoded_exactly(spark):
    rng = random.Random(0)
    numbers = [
        0.0,
        1.0,
        -20566.5,
        2.0**53 + 2,
        5e-324,
        1.7e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    cells = [struct.pack("<d", number) for number in numbers]
    cells += [rng.randbytes(rng.randint(3, 8)) for _ in range(3000)]
    df = make_df(spark, "cell binary", [(cell,) for cell in cells])
    df = df.selectExpr(f"{pad_to_int64('cell')} AS bits").selectExpr(
        double_from_bits("bits")
    )
    expected = (struct.unpack("<d", cell.rjust(8, b"\0"))[0] for cell in cells)
    assert [number for (number,) in df.collect()] == [
        None if math.isnan(number) else number for number in expected
    ]


def test_decompresses_run_length_and_ross_rows():
    assert decompress_row(
        b"\x81ab\xc1x\xe0\x70\x01", RUN_LENGTH
    ) == b"abxxxx  " + bytes(18)
    assert decompress_row(b"\x18\x00abc\x50\x00\x01z", ROSS) == b"abcabcabzzzz"
    assert (
        decompress_row(b"\x30", RUN_LENGTH) is None
        and decompress_row(b"\x80\x00\x50\x00", ROSS) is None
    )
