"""Distribute this package to the Python workers, which need it to run its Arrow functions."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from landfall.runtime import filesystem
from landfall.runtime.scratch import get_checkpoint_dir

PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to all current and future executors, once per application.

    Does nothing when running from an archive, since ``--py-files`` has already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = filesystem.join(
        get_checkpoint_dir(spark), f"landfall-code-{uuid.uuid4().hex}.zip"
    )
    spark.sparkContext.addPyFile(
        filesystem.write_new_file(spark, path, buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)
