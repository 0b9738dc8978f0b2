"""Reference implementations of the queries in plain DuckDB SQL, over the same data directory.

The SQL is written for clarity rather than scale. It documents what a query returns with its
default arguments, and the tests compare the Spark results against it. The files are in the ``sql``
directory next to each query's module.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def _sql_file_path(query: Callable):
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def with_shared_ctes(statement: str) -> str:
    """Wrap a statement with the shared CTEs, such as ``records`` and ``fact``."""
    shared_ctes = (files(__package__) / "sql" / "shared_definitions.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def has_plain_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Sampling, sketch and model queries do not."""
    return _sql_file_path(query).is_file()


def load_plain_sql(query: Callable) -> str:
    """Load the complete SQL statement for a query function, including the shared CTEs."""
    return with_shared_ctes(_sql_file_path(query).read_text("utf-8"))
