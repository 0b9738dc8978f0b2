"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of up to three letters, case folded and with word boundaries, weighted
by TF-IDF. Spark counts document frequencies over all labelled documents. The weights are fitted by
FTRL on a bounded sample, a fifth of which is held out to calibrate the softmax temperature.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.sampling import stratified_sample
from landfall.llm.sparse import (
    NUM_FEATURES,
    SPARSE_ROW_TYPE,
    Ftrl,
    LinearModel,
    SparseRows,
    hash_ngrams,
    softmax,
)
from landfall.llm.texts import (
    to_code_points,
    folding,
    map_text_partitions,
    map_texts,
    struct_array,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 81)

PREDICTION_TYPE = "struct<lang_pred: string, score: double>"


def _count_ngrams(texts: pa.Array) -> SparseRows:
    code_points, lengths = to_code_points(texts)
    letters = folding(b"L", b"M").take(code_points)
    return SparseRows.counted(
        hash_ngrams(letters, lengths, MAX_NGRAM_LENGTH), len(texts)
    )


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.with_unit_length(
        (1 + np.log(counts.values)) * idf.take(counts.features)
    )


def _count_document_frequencies(parts: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency. Index ``NUM_FEATURES`` holds the document count."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for texts in parts:
        doc_freqs += np.bincount(
            _count_ngrams(texts).features, minlength=NUM_FEATURES + 1
        )
        doc_freqs[NUM_FEATURES] += len(texts)
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": seen_features, "documents": doc_freqs[seen_features]}
    )


def compute_idf(docs: DataFrame, text_col: str) -> np.ndarray:
    """Compute the smoothed IDF of each of the ``NUM_FEATURES`` hashed n-grams over all ``docs``."""
    partial_counts = map_text_partitions(
        _count_document_frequencies, "feature bigint, documents bigint", docs, text_col
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature with the lowest log loss on held-out rows, or 1 if there are none.

    Targets are smoothed as in Platt scaling, to avoid overconfidence on a sample without errors.
    """
    num_rows, num_classes = targets.shape
    if not num_rows:
        return 1.0
    smoothed = (num_rows * targets + 1) / (num_rows + num_classes)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            smoothed * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(TEMPERATURES, key=loss))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its predictions depend only on the text."""

    languages: list[str]
    idf: np.ndarray
    linear: LinearModel
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        max_rows: int = 6000,
        learner: Ftrl = Ftrl(),
    ) -> LanguageIdentifier:
        """Train on the rows that have a language label and a text with at least one letter.

        The weights are fitted on at most ``max_rows`` full texts, roughly balanced by language.
        """
        labelled = docs.select(
            F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
        )
        labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        idf = compute_idf(labelled, "text")

        features = map_texts(
            lambda texts: _compute_tf_idf(texts, idf).to_arrow(),
            SPARSE_ROW_TYPE,
            F.col("text"),
        )
        sample = stratified_sample(labelled, "lang", max_rows, learner.seed)
        sample = (
            sample.select("draw", "lang", features.alias("features"))
            .toArrow()
            .sort_by("draw")
        )
        examples = SparseRows.from_arrow(sample["features"])
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        targets = np.eye(len(languages))[labels]

        rank_in_class = (np.cumsum(targets, axis=0) * targets).sum(axis=1)
        is_held_out = rank_in_class % CALIBRATION_STRIDE == 0
        linear = learner.fit(examples, targets, np.flatnonzero(~is_held_out))
        logits = linear.logits(
            SparseRows.from_arrow(sample["features"].filter(is_held_out))
        )
        return cls(
            list(languages), idf, linear, fit_temperature(logits, targets[is_held_out])
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            probabilities = softmax(
                self.linear.logits(_compute_tf_idf(texts, self.idf)) / self.temperature
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels = np.where(has_letter, probabilities.argmax(axis=1), labels)
            scores = np.where(has_letter, probabilities.max(axis=1), scores)
        label_names = pa.array([*self.languages, UNDETERMINED])
        return struct_array(lang_pred=label_names.take(labels), score=scores)

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of ``lang_pred`` and its calibrated probability, ``score``.

        The full text is used. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model was fitted without labelled rows. Ties are broken by language name.
        """
        return map_texts(self._predict, PREDICTION_TYPE, F.col(text_col))

    def keep_identified(
        self,
        docs: DataFrame,
        text_col: str = "text",
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Keep the rows classified as one of ``languages`` with a score of at least ``min_score``.

        All columns are preserved. ``languages`` defaults to every language seen in training.
        ``und`` is always excluded.
        """
        allowed_languages = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        predictions = docs.select(
            F.struct("*").alias("row"), self.predict(text_col).alias("found")
        )
        is_allowed = F.col("found.lang_pred").isin(sorted(allowed_languages))
        return predictions.filter(
            is_allowed & (F.col("found.score") >= min_score)
        ).select("row.*")
