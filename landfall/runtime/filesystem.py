"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import SparkSession

# Marker and metadata entries that Spark writers create alongside data files.
MARKER_NAMES = (
    "_SUCCESS",
    "_temporary",
    "_metadata",
    "_common_metadata",
    "_spark_metadata",
)


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    size: int


def join(directory: str, *parts: str) -> str:
    return "/".join((str(directory).rstrip("/"), *parts))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_visible(name: str) -> bool:
    return not name.startswith(".") and name not in MARKER_NAMES


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the directory exists and contains more than hidden entries and markers."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return any(
        _is_visible(status.getPath().getName()) for status in fs.listStatus(hadoop_path)
    )


def list_visible_entries(spark: SparkSession, path: str) -> list[DirectoryEntry]:
    """List a directory's entries sorted by name, excluding Spark markers and dot-prefixed names.

    If ``path`` is a file, the listing contains only that file.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = (
        DirectoryEntry(
            status.getPath().getName(), status.getPath().toString(), status.getLen()
        )
        for status in fs.listStatus(hadoop_path)
    )
    visible = (entry for entry in entries if _is_visible(entry.name))
    return sorted(visible, key=lambda entry: entry.name)


def sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield the size of each file in bytes."""
    for uri in uris:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            spark._jvm.java.net.URI(uri)
        )
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        yield fs.getFileStatus(hadoop_path).getLen()


def is_within_size_limit(
    spark: SparkSession, uris: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the files total at most ``max_bytes``, short-circuiting once it's exceeded."""
    return all(total <= max_bytes for total in accumulate(sizes(spark, uris)))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. Fails if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
