"""Small test datasets. All values, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.arrivals import COLUMNS
from landfall.sources.tables import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}
NAN, INFINITY = float("nan"), float("inf")
JANUARY, FEBRUARY, AUGUST = (
    f"arrivals_2016_{month:02}.sas7bdat" for month in (1, 2, 8)
)

CODE_LISTS = {
    "states": [
        ("AA", "Alba"),
        ("AA", "Alba"),
        ("AA", 'Al, "ba" '),
        ("BB", None),
        ("CC ", "Padded"),
        ("ÇÇ", "Çedille"),
        ("😀A", "￮"),
        ("😀A", "😀"),
        ("", "Nameless"),
        ("ZZ", ""),
        ("99", "Not stated"),
        (None, "No key"),
        (None, None),
        ("AB", "Two\nlines"),
    ],
    "countries": [
        ("101", "Aria", "North"),
        ("0101", None, "East"),
        (" 102", "Boria", None),
        ("103.9", "Coria", "North"),
        ("103.9", "Coria", "Far north"),
        ("tbd", "Doria", "South"),
        ("999", "Not stated", None),
        ("0999", "Also not stated", "Nowhere"),
        (None, "Eoria", "East"),
        ("1e2", "Exponent", "South"),
        ("4294967397", "Wraps to 101", "South"),
        ("-5", "Below", "South"),
    ],
    "arrival_modes": [
        ("1", "Air"),
        ("2", "Sea"),
        ("02", "Ferry"),
        ("9", "Not stated"),
        ("x", "?"),
    ],
    "visa_categories": [
        ("1", "Business"),
        ("2", "Leisure"),
        ("2", "Leisure"),
        ("+3.0", None),
    ],
    "visa_types": [
        ("B1", "Trade", "§ 1"),
        ("B2", "Visit", None),
        ("B2", "Holiday", "§ 2"),
        ("F", None, None),
    ],
    "entry_ports": [
        ("AAA", "Alba harbour"),
        ("AAA", "Alba harbour"),
        ("AAA", "No PORT Code"),
        ("BBB", "Collapsed (AAA)"),
        ("CCC", "Collapsed (BBB) (ZZZ)"),
        ("CCC", "Collapsed (DDD)"),
        ("DDD", "collapsed (AAA)"),
        ("EEE", "Collapsed (FFF)"),
        ("FFF", "Collapsed (EEE)"),
        ("GGG", "Collapsed (EEE)"),
        ("HHH", "Collapsed (HHH)"),
        ("III", "Collapsed (QQQ)"),
        ("JJJ", "Collapsed () (AAA)"),
        ("KKK", ") Collapsed\n(a(b) c)"),
        ("LLL", None),
        ("MMM", ""),
        ("NNN", "Collapsed (CCC"),
        ("OOO", "(CCC) Collapsed"),
        ("888", "Unknown"),
        (None, "No key"),
    ],
    "airport_codes": [
        ("1", "large_airport", "Alba Field", "Alba", "X-A", "AAA", "1"),
        ("2", "small_airport", "Boria Strip", None, "X-B", "BBB", None),
        ("3", "small_airport", "Boria Field", "", "X-B", "BBB", None),
        ("4", "airport", None, None, None, "WEB", None),
        ("5", "heliport", "Pad", None, None, "HEL", None),
        ("6", "Airport", "Upper", None, None, "UPP", None),
        ("7", "airport", "Dash", None, None, "-", None),
        ("8", "airport", "Zero", None, None, "0", None),
        ("9", None, "Untyped", None, None, "NUL", None),
        ("10", "airport", None, None, None, "EEE", None),
        ("11", "airport", "Lost", None, None, None, None),
        ("12", "airport", "Only here", None, None, "LLL", None),
    ],
}

CLEAN_ROW = {
    "cicid": 1,
    "i94yr": 2016,
    "i94mon": 1,
    "arrdate": 20460,
    "depdate": 20470,
    "i94res": 101,
    "i94port": "AAA",
    "i94mode": 1,
    "i94addr": "AA",
    "i94visa": 2,
    "visatype": "B2",
    "i94bir": 30,
    "biryear": 1986,
    "gender": "F",
    "matflag": "M",
    "dtaddto": "07012016",
    "insnum": None,
    "admnum": 500,
    "source_file": JANUARY,
}

BAD_NUMBERS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    3e10,
    2147483647.9,
    2147483648,
    -2147483648.9,
    -0.5,
]
BAD_TEXT = [None, "", " ", "NA", 'a"b,c\\', "x\r\ny", "é😀", "w" * 3000]
EDGE_CASE_VALUES = {
    "cicid": [None, -7, 2**40, 2**53 + 1, 2**63 - 1],
    "i94yr": [2015, 2017, 0, 1, 1582, 9999, 10000, 2016.7, *BAD_NUMBERS],
    "i94mon": [0, 12, 13, *BAD_NUMBERS],
    "arrdate": [-1, 0, 20400, 20453, 20819, 20820, 21000, 21000.9, 21001, *BAD_NUMBERS],
    "depdate": [
        -1,
        0,
        20454,
        20820,
        21000,
        21001,
        36525,
        36526,
        None,
        None,
        None,
        *BAD_NUMBERS,
    ],
    "i94res": [100, 102, 103, 999, -5, 777, *BAD_NUMBERS],
    "i94port": [
        "aaa",
        " AAA",
        "AA",
        "AAAA",
        "ABA",
        "BAB",
        "HEL",
        "888",
        "-",
        "LLL",
        "III",
        *BAD_TEXT,
    ],
    "i94mode": [2, 3, 9, *BAD_NUMBERS],
    "i94addr": [
        "99",
        "CC",
        "CC ",
        "çÇ",
        "ÇÇ",
        "😀A",
        "😁A",
        "ba",
        "A",
        "AC",
        *BAD_TEXT,
    ],
    "i94visa": [1, 3, 9, *BAD_NUMBERS],
    "visatype": ["888", "b1", "B3", "F", *BAD_TEXT],
    "i94bir": [-3, 0, 9, 120, 121, *BAD_NUMBERS],
    "biryear": [1984, 1985, 1987, *BAD_NUMBERS],
    "gender": ["M", "m", "M ", *BAD_TEXT],
    "matflag": ["m", *BAD_TEXT],
    "dtaddto": [
        "D/S",
        "02292016",
        "02302016",
        "13012016",
        "06292017",
        "06302017",
        "01011960",
        "12311959",
        "01010000",
        "0101201",
        "01012016\n",
        "０1012016",
        "01152016",
        *BAD_TEXT,
    ],
    "insnum": [12, *BAD_NUMBERS],
    "admnum": [None, 0, -1, 2**62],
}
EDGE_CASE_NUMERALS = [
    None,
    "",
    "  ",
    " +07 ",
    "-0.5",
    "7.",
    ".5",
    "1e3",
    "1,204",
    "12 3",
    "7\n",
    "\t7",
    "٧",
    "nan",
    "-",
    "2147483647.99",
    "2147483648",
    "-2147483648",
    "9007199254740993.0",
    "9223372036854775808",
    "0" * 30 + "1",
    "1.0000001",
    "1.2.3",
]
EDGE_CASE_FILE_NAMES = [
    "007",
    "_b é=%41+[x]*.csv",
    ".hidden",
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "n" * 245 + ".csv",
]
FILES = [JANUARY, FEBRUARY, AUGUST, "arrivals_2016_11.sas7bdat", *EDGE_CASE_FILE_NAMES]

HEADER = ",".join(COLUMNS)
LINES = {
    "plain.csv": [
        HEADER,
        ",".join("abcdefghijklmnopqr"),
        "",
        "1,2",
        "," * 30,
        HEADER,
        'a",c',
        " ",
    ],
    "quoted.csv": [
        '"I94PORT",x,"cicid",cicid,"ad""mnum",İnsnum,gender',
        '"a,""b""",,"",7,8,9," NA\\"',
        '"""",",",""""""',
        '"a" ,b',
        '"open',
        '"' + 'x""' * 9000 + '",1,2',
    ],
    "header_only.csv": [HEADER.upper()],
    "broken_header.csv": ['cicid,"gender', "1,F", "", '"'],
    "empty_header.csv": ["", "1,F", ""],
}


def arrival(**overrides) -> dict:
    """Return a valid ``arrivals`` row with the given columns overridden."""
    return {**CLEAN_ROW, **overrides}


def write_folder(folder: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write each table as Parquet. Lookup tables default to ``CODE_LISTS``, the rest to empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, column_types in TABLES.items():
        rows = tables.get(name, CODE_LISTS.get(name, []))
        rows = [
            row if isinstance(row, Mapping) else dict(zip(column_types, row))
            for row in rows
        ]
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_arrivals(rng: random.Random, count: int) -> list[dict]:
    """Generate rows with repeated ids, boundary and out-of-range values, and exact and near duplicates."""
    rows = []
    for _ in range(count):
        arrival_day = rng.randint(20454, 20819)
        row = arrival(
            cicid=rng.randint(1, count // 2),
            i94mon=rng.choice([1, 2, 8]),
            arrdate=arrival_day,
            depdate=arrival_day + rng.randint(-2, 70),
            i94res=rng.choice([101, 101, 102, 103]),
            i94port=rng.choice(["AAA", "AAA", "BBB", "CCC", "WEB"]),
            i94addr=rng.choice(["AA", "AA", "BB", "AB"]),
            admnum=rng.randint(1, count // 2),
            source_file=rng.choice(FILES),
        )
        for column, values in EDGE_CASE_VALUES.items():
            if rng.random() < (0.02 if column in ("i94yr", "i94mon") else 0.12):
                row[column] = rng.choice(values)
        rows.append(row)
        if rng.random() < 0.2:
            column = rng.choice(["i94addr", "i94res", "depdate", "insnum"])
            rows += [row, {**row, column: rng.choice(EDGE_CASE_VALUES[column])}]
    spike_rows = [arrival(cicid=count + offset) for offset in range(12)]
    return [*rows, *spike_rows, arrival(cicid=None, source_file="without_ids")]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)

    def to_raw_string(column: str, value) -> str | None:
        if COLUMNS.get(column, "string") != "string" and rng.random() < 0.04:
            return rng.choice(EDGE_CASE_NUMERALS)
        if isinstance(value, int):
            return f"{value}{rng.choice(['', '.0'])}"
        return None if value is None else str(value)

    text_rows = [
        {name: to_raw_string(name, row[name]) for name in row}
        for row in make_edge_case_arrivals(rng, 300)
    ]
    lines = [
        (name, line_number, line)
        for name, file_lines in LINES.items()
        for line_number, line in enumerate(file_lines, start=len(name) % 3)
    ]
    rng.shuffle(lines)
    return write_folder(
        folder,
        arrivals=make_edge_case_arrivals(rng, 900),
        arrivals_text=text_rows,
        arrival_lines=lines,
    )
