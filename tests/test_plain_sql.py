"""Tests that every query with a plain SQL equivalent returns the same result as that SQL."""

from __future__ import annotations

import pytest

from landfall.plain_sql import has_plain_sql, load_plain_sql
from landfall.registry import queries
from tests.comparison import assert_matches_sql
from tests.made_up import write_folder

QUERIES_WITH_SQL = [name for name, query in queries().items() if has_plain_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_query_matches_its_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = queries()[name]
    assert_matches_sql(query(spark, data_dir), load_plain_sql(query), data_dir)


@pytest.mark.parametrize("name", queries())
def test_query_handles_empty_input(spark, tmp_path, name):
    data_dir = write_folder(tmp_path)
    query = queries()[name]
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(query(spark, data_dir), load_plain_sql(query), data_dir)
    else:
        assert query(spark, data_dir).collect() == []
