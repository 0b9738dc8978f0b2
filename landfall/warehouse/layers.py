"""A merge-on-read table with one row per key, updated by appending layers of changes.

::

    layers/<layer>/   Parquet data, at most one row per key
    log/              one entry per merge: its name, its layer and the layers it replaces

A merge writes only its own rows, and readers aggregate the layers by key. When there are too many
layers, the small ones are compacted into the next layer written, so each row is rewritten only a
few times. A merge is committed by its log entry, so an interrupted merge is safe to retry.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import to_ddl
from landfall.operators.frames import empty, from_dicts
from landfall.runtime import filesystem
from landfall.runtime.tasks import estimate_shuffle_partitions
from landfall.warehouse.loader import ReconciliationError
from landfall.warehouse.table import Table

# Column holding the number of input rows aggregated into each stored row.
CHANGES = "changes"

LOG_TYPES = {
    "name": "string",
    "layer": "string",
    CHANGES: "bigint",
    "replaces": "array<string>",
}


def _active_layers(entries: Sequence[dict]) -> dict[str, int]:
    """Return the change count of each layer that has not been replaced."""
    replaced = {layer for entry in entries for layer in entry["replaces"]}
    return {
        entry["layer"]: entry[CHANGES]
        for entry in entries
        if entry["layer"] not in replaced
    }


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that aggregates its layers by key.

    ``combine`` maps each non-key column to ``min``, ``max`` or ``sum``, so the result does not
    depend on merge order. Concurrent writers are not supported. Replaced layers stay on disk for
    readers that still use them.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    combine: Mapping[str, str]
    max_layers: int = 32

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        layers = list(_active_layers(self._read_log()))
        df = self._scan(layers)
        return (self._combined(df) if len(layers) > 1 else df).select(*self.types)

    def merged_names(self) -> set[str]:
        return {entry["name"] for entry in self._entries}

    def merge(self, name: str, changes_df: DataFrame, expected_count: int) -> None:
        """Upsert ``changes_df`` (one row per key), unless ``name`` has already been merged.

        Raises ``ReconciliationError`` and leaves the table unchanged if the number of merged rows
        differs from ``expected_count``.
        """
        if name in self.merged_names():
            return
        new_layer = uuid.uuid4().hex
        layers_to_compact = self._due_for_folding()
        layer_df = changes_df.select(
            *self.types, F.lit(1).cast("bigint").alias(CHANGES)
        )
        if layers_to_compact:
            layer_df = self._combined(
                layer_df.unionByName(self._scan(list(layers_to_compact)))
            )
        layer_df.write.parquet(self._folder(new_layer))

        (total_changes,) = (
            self._scan([new_layer]).agg(F.coalesce(F.sum(CHANGES), F.lit(0))).first()
        )
        merged_count = total_changes - sum(layers_to_compact.values())
        if merged_count != expected_count:
            raise ReconciliationError(
                f"{name}: merged {merged_count} of {expected_count} rows"
            )
        entry = {
            "name": name,
            "layer": new_layer,
            CHANGES: total_changes,
            "replaces": list(layers_to_compact),
        }
        self._log.append(from_dicts(self.spark, [entry], LOG_TYPES))
        self._entries.append(entry)

    @property
    def _log(self) -> Table:
        return Table(self.spark, filesystem.join(self.path, "log"), LOG_TYPES)

    def _read_log(self) -> list[dict]:
        return [row.asDict() for row in self._log.read().collect()]

    @cached_property
    def _entries(self) -> list[dict]:
        """The writer's cached log entries, read once and appended to on each commit."""
        return self._read_log()

    def _due_for_folding(self) -> dict[str, int]:
        """Return the layers to compact with their change counts; empty while below ``max_layers``.

        The largest layers, up to half of ``max_layers``, are skipped as long as each has more
        changes than all smaller layers combined.
        """
        layers = _active_layers(self._entries)
        if len(layers) < self.max_layers:
            return {}
        for layer in sorted(layers, key=layers.get, reverse=True)[
            : self.max_layers // 2
        ]:
            if 2 * layers[layer] <= sum(layers.values()):
                break
            del layers[layer]
        return layers

    def _folder(self, layer: str) -> str:
        return filesystem.join(self.path, "layers", layer)

    def _scan(self, layers: Sequence[str]) -> DataFrame:
        types = {**self.types, CHANGES: "bigint"}
        if not layers:
            return empty(self.spark, types)
        paths = (filesystem.escape_glob(self._folder(layer)) for layer in layers)
        return self.spark.read.schema(to_ddl(types)).parquet(*paths)

    def _combined(self, df: DataFrame) -> DataFrame:
        """Aggregate rows by key.

        Repartitions first: keys are unique per layer, so partial aggregation would not help.
        """
        key_cols = [name for name in self.types if name not in self.combine]
        df = df.repartition(estimate_shuffle_partitions(df), *key_cols)
        aggregates = {**self.combine, CHANGES: "sum"}.items()
        return df.groupBy(*key_cols).agg(
            *(F.expr(f"{func}({name}) AS {name}") for name, func in aggregates)
        )
