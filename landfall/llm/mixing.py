"""Mixing sources to target weights by capped water-filling, with built-in functions alone.

Sizes are counted in words. Each source is due a share of the budget in proportion to its weight,
but at most ``max_epochs`` times its own size; what a capped source cannot supply goes to the
others. A source meets its target with whole repetitions of all its documents, plus one more of
those that come first in a seeded order, and so misses it by at most half a document.

A null source is a source like any other, and a null text has size 0. A source without words or
weight has target 0 and gives nothing. Rows equal in id and text follow each other in the order. If
the target is reached among them, just as many as it needs get one more copy; which ones is open.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.prefix_sums import with_position, with_prefix_sum
from landfall.llm.texts import WORD_PATTERN
from landfall.operators.joins import prepare_lookup, null_safe_join
from landfall.runtime.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """``source`` and ``weight``: the ``cycle`` dealt to the sources by code point, null last."""
    sources = docs.select(
        F.col(source).alias("source"), F.isnull(source).alias("is_null")
    )
    ranked = with_position(sources.distinct(), ["is_null", "source"], "position")
    turn = (F.col("position") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), turn).alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows with ``source_size`` and ``weight``.

    The level is the target per unit of weight. Each step caps the sources that the level floods
    and raises it until the others hold the rest of the budget; a step that floods none is the last.
    If all are capped, the targets add up to less than the budget.
    """
    ceiling = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, flooded_before = 0.0, -1
    while True:
        is_flooded = weight * level > ceiling
        flooded, supplied, free_weight = sources.agg(
            F.count_if(is_flooded),
            F.sum(F.when(is_flooded, ceiling).otherwise(0.0)),
            F.sum(F.when(~is_flooded, weight)),
        ).first()
        if flooded <= flooded_before or not free_weight:
            return sources.withColumn("target", F.least(weight * level, ceiling))
        level = (budget - supplied) / free_weight
        flooded_before = flooded


@dataclass(frozen=True)
class SourceMixer:
    """How to mix. ``weights`` has one row per source, with ``source`` and ``weight``.

    The budget is ``share`` times the size of all documents.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    doc_id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")

    def quotas(self, docs: DataFrame) -> DataFrame:
        """For every row its id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

        ``taken`` counts its words in all its copies. Other columns are ignored.
        """
        sized = self._sized(docs)
        return self._with_copies(sized, self._plan(sized)).select(
            F.col("id").alias(self.doc_id),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """The mix itself: each row, with all its columns, as often as it is taken.

        As long as the list of sources is small enough to broadcast, no text is shuffled but those
        of the equal rows among which a target is reached.
        """
        rows = docs.select(F.struct("*").alias("row"), *self._keys())
        taken = self._with_copies(rows, self._plan(self._sized(docs)))
        turns = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return taken.select("row", turns).select("row.*")

    def _keys(self) -> tuple[Column, Column]:
        draw = F.xxhash64(F.lit(self.seed), self.doc_id, self.text)
        return F.col(self.source).alias("source"), draw.alias("draw")

    def _sized(self, docs: DataFrame) -> DataFrame:
        size = F.coalesce(
            F.regexp_count(self.text, F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("bigint")
        sized = docs.select(
            F.col(self.doc_id).alias("id"), *self._keys(), size.alias("size")
        )
        return materialize(sized, "sizes")

    def _plan(self, sized: DataFrame) -> DataFrame:
        """Per source its ``whole`` repetitions, and the ``last_draw`` that gets one more.

        If only some of the rows with that draw do, ``last_rows`` is their number.
        """
        weights = self.weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = null_safe_join(sources, weights, ["source"], "left")
        sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        sources = materialize(sources, "sources")
        (total,) = sources.agg(F.sum("source_size")).first()

        whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = water_fill(
            sources, self.share * (total or 0), self.max_epochs
        ).withColumns(
            {
                "whole": whole,
                "remainder": F.col("target") - whole * F.col("source_size"),
            }
        )
        draws = materialize(sized.groupBy("source", "draw", "size").count(), "draws")
        queue = with_prefix_sum(
            draws, "source", "draw", F.expr("size * count"), "before"
        )
        needed = F.expr("ceil(try_divide(remainder - before, size) - 0.5)")
        last_rows = F.max_by(F.when(needed < F.col("count"), needed), "draw")
        last_draws = (
            null_safe_join(queue, prepare_lookup(targets), ["source"])
            .filter("before + size / 2 < remainder")
            .groupBy("source")
            .agg(F.max("draw").alias("last_draw"), last_rows.alias("last_rows"))
        )
        return materialize(
            null_safe_join(targets, last_draws, ["source"], "left"), "mix-plan"
        )

    @staticmethod
    def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
        planned = null_safe_join(rows, prepare_lookup(plan), ["source"])
        planned = planned.withColumn(
            "copies", F.expr("whole + if(draw <= last_draw, 1, 0)")
        )
        if plan.filter("last_rows IS NOT NULL").isEmpty():
            return planned

        is_tied = F.expr("last_rows IS NOT NULL AND draw = last_draw")
        tied = planned.filter(is_tied).withColumn(
            "lot", F.xxhash64(F.monotonically_increasing_id())
        )
        tied = with_prefix_sum(
            materialize(tied, "tied-rows"), "source", "lot", F.lit(1), "turn"
        )
        tied = tied.withColumn("copies", F.expr("whole + if(turn < last_rows, 1, 0)"))
        return planned.filter(~is_tied).unionByName(tied.drop("lot", "turn"))
