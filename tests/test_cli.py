"""End-to-end CLI tests, from CSV input to a validated and compacted star schema."""

from __future__ import annotations

import csv
import re

import pytest

from landfall.arrivals import COLUMNS, STATES, build_arrivals_star
from landfall.cli import main
from landfall.sources.tables import TABLES
from landfall.warehouse.star import Warehouse
from tests.comparison import collect_sorted
from tests.made_up import CODE_LISTS, arrival


def write_csv(path, header, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def test_load_check_repair_compact_and_query(spark, tmp_path, capsys):
    def write_delivery(name, **overrides):
        write_csv(
            tmp_path / "in" / name, COLUMNS, [map(arrival(**overrides).get, COLUMNS)]
        )

    for name, rows in CODE_LISTS.items():
        write_csv(tmp_path / "lists" / f"{name}.csv", TABLES[name], rows)
    star_dir = str(tmp_path / "star")
    load_args = [
        "load",
        str(tmp_path / "in"),
        str(tmp_path / "lists"),
        star_dir,
        "--compression",
        "gzip",
    ]

    write_delivery("a.csv", cicid=1, i94addr="NW", visatype="?")
    main(load_args)
    assert re.search(
        r"\|a.csv\|i94addr\|\d+\|0\|1\|0\|", capsys.readouterr().out.replace(" ", "")
    )
    header = ["addr_id", "pop. 2016", "unset"]
    states = [("AA", "007", ""), ("NW", "12", "")]
    write_csv(tmp_path / "lists" / "more.csv", header, states)
    main(["preview", load_args[2], star_dir, "--code-list", "states=more.csv"])
    assert "|addr|NW|added|1|" in capsys.readouterr().out.replace(" ", "")
    main(["refresh", load_args[2], star_dir, "--code-list", "states=more.csv"])
    assert "|addr_id|1|" in capsys.readouterr().out.replace(" ", "")
    states_df = Warehouse(spark, star_dir, build_arrivals_star()).read_dimension(STATES)
    assert states_df.columns == ["addr_id", "state_name", "pop. 2016", "unset"]
    assert collect_sorted(states_df) == [
        ("AA", None, "007", None),
        ("NW", None, "12", None),
    ]

    write_delivery("b.csv", cicid=2)
    main([*load_args, "--code-list", "states=more.csv"])
    with pytest.raises(SystemExit, match="failed checks: foreign_keys$"):
        main(["check", star_dir])
    main(["repair", star_dir])
    main(["check", star_dir])
    main(
        [
            *load_args,
            "--code-list",
            "states=more.csv",
            "--file",
            "b.csv",
            "--default-members",
        ]
    )
    main(["check", star_dir])
    main(["compact", star_dir])

    assert "visa_types: added the default member 888" in capsys.readouterr().out
    main(["quality", star_dir])
    assert capsys.readouterr().out.count("b.csv") == 8
    fact_df = Warehouse(spark, star_dir, build_arrivals_star()).read_fact()
    keys = collect_sorted(fact_df.select("cicid", "addr_id", "visatype_id"))
    assert keys == [(1, "NW", "888"), (2, "AA", "B2")]

    sources = {
        "saved": [star_dir, "--from-star"],
        "raw": [load_args[1], "--code-lists", load_args[2]],
    }
    for name, source_args in sources.items():
        main(
            ["query", "arrivals_by_mode", *source_args, "--save", str(tmp_path / name)]
        )
        assert collect_sorted(spark.read.parquet(str(tmp_path / name))) == [
            (2016, 1, "1", "Air", 2, 1.0)
        ]
    with pytest.raises(SystemExit, match="needs raw values"):
        main(["query", "quality_report", star_dir, "--from-star"])


def test_check_fails_for_nonexistent_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="no load has finished"):
        main(["check", str(tmp_path / "mistyped")])


def test_query_saves_its_result(spark, odd_dir, tmp_path):
    main(["query", "dimension_key_audit", odd_dir, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_list_describes_the_queries(capsys):
    main(["list"])
    assert "arrivals_by_port " in capsys.readouterr().out
