"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

All grades share one linear score over sparse term features: the probability of a given grade or
higher is the sigmoid of that score minus the grade's threshold, and thresholds are ordered.
Terms are case-folded alphanumeric tokens and their stems, which group the inflections of a word.
Every term associated with toxic examples becomes a feature, however rare, and an L1 penalty
performs feature selection. Weights are non-negative, so padding an insult with non-toxic text does
not lower its score. Abuse markers have a shared weight component, so a marker that mostly
co-occurred with others in training still contributes when it appears alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.sampling import stratified_sample
from landfall.llm.sparse import SPARSE_ROW_TYPE, SparseRows
from landfall.llm.texts import (
    EncodedWords,
    to_code_points,
    folding,
    list_array,
    lengths_to_offsets,
    map_texts,
    find_runs,
    split_words,
    struct_array,
)
from landfall.runtime.scratch import materialize

STEM_LENGTH = 5
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.83
# An abuse marker is at least this many times as frequent in toxic examples as in non-toxic ones.
MARKER_RATIO = 10
# Steps between full gradient passes. Intermediate steps skip inactive, zero-weight terms.
STEPS_PER_SWEEP = 20

SEVERITY_TYPE = "struct<severity: double, grade: int, p_toxic: double>"


def _extract_terms(texts: pa.Array) -> EncodedWords:
    """Extract two terms per word: the case-folded word, and its stem suffixed with ``*``."""
    code_points, lengths = to_code_points(texts)
    normalised = (
        folding(b"L", b"M", b"N").take(code_points).tobytes().decode("utf-32-le")
    )
    texts = [
        normalised[start:end] for start, end in pairwise(lengths_to_offsets(lengths))
    ]
    words = split_words(pa.array(texts, pa.string()))
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH)
    stems = pc.binary_join_element_wise(stems, "*", "").dictionary_encode()
    stem_codes = stems.indices.to_numpy().take(words.codes) + len(words.vocabulary)
    return EncodedWords(
        pa.concat_arrays([words.vocabulary, stems.dictionary]),
        np.column_stack([words.codes, stem_codes]).ravel(),
        2 * words.lengths,
    )


def _count_term_indices(terms: EncodedWords, indices: np.ndarray) -> SparseRows:
    """Count the occurrences of each term index per text, skipping unknown terms (index -1)."""
    is_known = indices >= 0
    keys = np.sort(terms.owners[is_known].astype(np.int64) << 32 | indices[is_known])
    run_starts, counts = find_runs(keys)
    row_ids, features = np.divmod(keys[run_starts], 1 << 32)
    return SparseRows(
        features, counts, np.bincount(row_ids, minlength=len(terms.lengths))
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    terms = _extract_terms(texts)
    distinct = _count_term_indices(terms, terms.codes)
    return list_array(terms.vocabulary.take(distinct.features), distinct.lengths)


def _count_known_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    terms = _extract_terms(texts)
    return _count_term_indices(terms, terms.places_in(vocabulary))


def _filter_features(rows: SparseRows, feature_mask: np.ndarray) -> SparseRows:
    """Return ``rows`` with only the features selected by ``feature_mask``."""
    indices = np.flatnonzero(feature_mask[rows.features])
    lengths = np.diff(np.searchsorted(indices, lengths_to_offsets(rows.lengths)))
    return SparseRows(rows.features[indices], rows.values[indices], lengths)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade: str,
    max_rows: int = 12_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text``, ``grade`` and sampling ``weight`` for up to ``max_rows`` labelled documents.

    Labels are sampled first, so the corpus is scanned but not shuffled. Labels with a null id or
    grade, or no matching text, are dropped. If several texts share an id, the maximum is used.
    """
    grades = labels.select(
        F.col(id_col).alias("id"), F.col(grade).cast("int").alias("grade")
    )
    sampled_labels = stratified_sample(grades.dropna(), "grade", max_rows)
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).dropna()
    examples = texts.join(F.broadcast(sampled_labels), "id").groupBy(
        "draw", "grade", "weight"
    )
    return materialize(
        examples.agg(F.max("text").alias("text")).drop("draw"), "examples"
    )


def select_discriminative_terms(examples: DataFrame) -> pa.Table:
    """Return every ``term`` associated with grades above 0, however rare, with a ``marker`` flag.

    A term is an abuse marker if the association is both strong and statistically significant.
    """
    is_toxic = F.col("grade") > 0
    num_toxic, num_non_toxic = examples.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic)
    ).first()
    terms = map_texts(_extract_distinct_terms, "array<string>", F.col("text")).alias(
        "terms"
    )
    counts = (
        examples.select("grade", terms)
        .select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("harmless")
        )
    )

    def log_likelihood(*class_counts: Column) -> Column:
        parts = (
            F.when(n > 0, n * F.log(F.try_divide(n, sum(class_counts))))
            for n in class_counts
        )
        return sum(F.coalesce(part, F.lit(0.0)) for part in parts)

    with_term = F.col("toxic"), F.col("harmless")
    without_term = num_toxic - F.col("toxic"), num_non_toxic - F.col("harmless")
    pooled = log_likelihood(F.lit(num_toxic), F.lit(num_non_toxic))
    g_statistic = 2 * (
        log_likelihood(*with_term) + log_likelihood(*without_term) - pooled
    )
    ratio = (
        F.col("toxic")
        / (num_toxic + 1)
        * (num_non_toxic + 1)
        / (F.col("harmless") + 0.5)
    )
    is_marker = (ratio >= MARKER_RATIO) & (g_statistic >= MIN_EVIDENCE)
    toxic_terms = counts.filter(
        F.col("toxic") * num_non_toxic > F.col("harmless") * num_toxic
    )
    return (
        toxic_terms.select("term", is_marker.alias("marker")).toArrow().sort_by("term")
    )


def grade_by_markers(
    examples: DataFrame, thresholds: Sequence[int] = (4, 10)
) -> DataFrame:
    """Expand binary (0 or 1) labels into ``len(thresholds) + 2`` ordinal grades.

    Abuse markers are learnt from the examples. A toxic example gains one grade for each of the
    ``thresholds`` that its count of marker words reaches.
    """
    selected_terms = select_discriminative_terms(examples)
    markers = selected_terms["term"].filter(selected_terms["marker"]).combine_chunks()

    def compute_grade_increment(texts: pa.Array) -> pa.Array:
        terms = _extract_terms(texts)
        is_marker = (terms.places_in(markers) >= 0).reshape(-1, 2).any(axis=1)
        marker_counts = np.bincount(terms.owners[::2], is_marker, len(texts))
        return pa.array(np.searchsorted(thresholds, marker_counts, "right"), pa.int32())

    with_increment = examples.withColumn(
        "rise", map_texts(compute_grade_increment, "int", F.col("text"))
    )
    return with_increment.withColumn(
        "grade", F.expr("if(grade > 0, 1 + rise, 0)")
    ).drop("rise")


@dataclass(frozen=True)
class CumulativeLink:
    """Maximises the penalised likelihood with projected Adam; penalties are per unit of weight."""

    l1: float = 0.3
    l2: float = 0.01
    steps: int = 600
    rate: float = 0.3

    def fit(
        self,
        counts: SparseRows,
        ranks: np.ndarray,
        sample_weights: np.ndarray,
        num_terms: int,
        marker_indices: Sequence[int] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit term weights and a threshold for each rank above 0. Every rank must be present.

        The terms at ``marker_indices`` get a shared weight in addition to their own.
        """
        all_rows = active_rows = SparseRows(
            counts.features, np.log1p(counts.values), counts.lengths
        )
        rank_totals = np.bincount(ranks, sample_weights)
        cdf = np.cumsum(rank_totals)[:-1] / rank_totals.sum()
        # Parameter layout: term weights, first threshold, threshold gaps, shared marker weight.
        gaps = np.diff(np.log(cdf / (1 - cdf)), prepend=0)
        params = np.concatenate([np.zeros(num_terms), gaps, [0]])
        min_gaps = np.where(np.arange(len(gaps)), 1e-3, -np.inf)
        lower_bounds = np.concatenate([np.zeros(num_terms), min_gaps, [0]])
        is_marker = np.isin(np.arange(num_terms), marker_indices)

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return params[:num_terms] + params[-1] * is_marker, np.cumsum(
                params[num_terms:-1]
            )

        moment1, moment2 = np.zeros((2, len(params)))
        for step in range(1, self.steps + 1):
            weights, thresholds = unpack_params(params)
            is_full_pass = (step - 1) % STEPS_PER_SWEEP == 0
            rows = all_rows if is_full_pass else active_rows
            scores = rows.totals(rows.values * weights[rows.features])
            cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
            p_at_least = _sigmoid(scores - cutpoints[ranks])
            p_above = _sigmoid(scores - cutpoints[ranks + 1])
            scale = sample_weights / np.maximum(p_at_least - p_above, 1e-12)
            lower = scale * p_at_least * (1 - p_at_least)
            upper = scale * p_above * (1 - p_above)

            term_grad = rows.values * np.repeat(upper - lower, rows.lengths)
            weight_grad = (
                np.bincount(rows.features, term_grad, num_terms) + self.l2 * weights
            )
            threshold_grad = (
                np.bincount(ranks, lower)[1:] - np.bincount(ranks, upper)[:-1]
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
            shared_grad = weight_grad[is_marker].sum()
            gradient = np.concatenate(
                [weight_grad + self.l1, gap_grad, [shared_grad + self.l1]]
            )

            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            update = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
            )
            params = np.maximum(
                params - self.rate * (1 - step / self.steps) * update, lower_bounds
            )
            if is_full_pass:
                active_rows = _filter_features(
                    all_rows,
                    is_marker | (params[:num_terms] > 0) | (gradient[:num_terms] < 0),
                )
        return unpack_params(params)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ``weights`` of ``terms``, and ``thresholds`` of all but the lowest grade."""

    terms: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, estimator: CumulativeLink = CumulativeLink()
    ) -> SeverityModel:
        """Train on the bounded output of ``sample_labelled_examples``; grade 0 means non-toxic.

        If all examples share one grade, the model always predicts it. With no examples, it
        predicts grade 0.
        """
        selected_terms = select_discriminative_terms(examples)
        terms = selected_terms["term"].combine_chunks()
        marker_indices = np.flatnonzero(selected_terms["marker"].to_numpy())
        counts = map_texts(
            lambda t: _count_known_terms(t, terms).to_arrow(),
            SPARSE_ROW_TYPE,
            F.col("text"),
        )
        sort_key = F.xxhash64("text", "grade").alias("order")
        sample = examples.select(
            "grade", "weight", counts.alias("counts"), sort_key
        ).toArrow()
        if not len(sample):
            return cls(terms, np.zeros(0), np.zeros(1, np.int32), np.zeros(0))

        sample = sample.sort_by("order")
        grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
        rows = SparseRows.from_arrow(sample["counts"])
        sample_weights = sample["weight"].to_numpy()
        weights, thresholds = estimator.fit(
            rows, ranks, sample_weights, len(terms), marker_indices
        )
        return cls(terms.filter(weights > 0), weights[weights > 0], grades, thresholds)

    def _predict(self, texts: pa.Array) -> pa.Array:
        counts = _count_known_terms(texts, self.terms)
        scores = counts.totals(np.log1p(counts.values) * self.weights[counts.features])
        p_at_least = _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        grade_probs = p_at_least[:, :-1] - p_at_least[:, 1:]
        return struct_array(
            severity=(grade_probs * self.grades).sum(axis=1),
            grade=self.grades[(p_at_least > 0.5).sum(axis=1) - 1],
            p_toxic=p_at_least[:, np.searchsorted(self.grades, 1)].copy(),
        )

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of the expected ``severity``, the median ``grade``, and ``p_toxic``.

        ``p_toxic`` is the probability of a grade above 0. Predictions depend only on the row's full
        text; a null or empty text is scored like one that contains none of the model's terms.
        """
        return map_texts(self._predict, SEVERITY_TYPE, F.col(text_col))
