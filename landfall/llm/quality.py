"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote good or bad on each document, or abstain. Spark counts each
vote pattern across the corpus, and expectation-maximisation (EM) estimates the accuracy of each
function from these counts (Dawid and Skene, 1979). The resulting posteriors are used as soft labels
to train a linear model on hashed features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.sampling import stratified_sample
from landfall.llm.sparse import (
    GOLDEN_RATIO_32,
    SPARSE_ROW_TYPE,
    Ftrl,
    LinearModel,
    SparseRows,
    hash_ngrams,
    softmax,
)
from landfall.llm.texts import (
    WHITESPACE,
    NUM_CODE_POINTS,
    to_code_points,
    in_categories,
    lengths_to_offsets,
    lengths_to_run_ids,
    map_texts,
    find_runs,
    hash_uint64,
    split_words,
    struct_array,
)

BAD, GOOD, ABSTAIN = 0, 1, 2
MAX_LABELLING_FUNCTIONS = 12
EM_STEPS = 200
MAX_SHAPE_NGRAM_LENGTH = 3
STEPS_PER_MEASURE = 20

# A typical prose word: letters, of which only the first may be uppercase, with an optional
# punctuation mark at either end.
PLAIN_WORD_PATTERN = r"^\p{P}?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*\p{P}?$"


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good at or beyond ``good``, bad at or beyond ``bad``, and abstains between the two."""

    measure: str
    good: float
    bad: float

    def votes(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.bad) / (self.good - self.bad)
        return np.select([scaled >= 1, scaled <= 0], [GOOD, BAD], ABSTAIN)


# Each type of junk triggers several functions, so their agreement indicates their accuracy.
LABELLING_FUNCTIONS = (
    LabellingFunction("alphanumeric", good=0.88, bad=0.8),
    LabellingFunction("symbols", good=0.01, bad=0.05),
    LabellingFunction("capitals", good=0.15, bad=0.4),
    LabellingFunction("plain_words", good=0.8, bad=0.65),
    LabellingFunction("bare_marks", good=0.1, bad=0.25),
    LabellingFunction("stutters", good=0.05, bad=0.2),
    LabellingFunction("repeated_pairs", good=0.3, bad=0.6),
    LabellingFunction("repeated_triples", good=0.2, bad=0.5),
)


@cache
def _build_shape_table() -> np.ndarray:
    """Map letters to ``a`` or ``A``, digits to ``0``, symbols to ``$`` and others to themselves."""
    shapes = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    for shape, prefixes in (
        ("a", (b"L", b"M")),
        ("A", (b"Lu",)),
        ("0", (b"N",)),
        ("$", (b"S",)),
    ):
        shapes[in_categories(*prefixes)] = ord(shape)
    shapes[list(map(ord, "#%&*@\\_"))] = ord("$")
    return shapes


class SurfaceFeatures:
    """Language- and topic-independent surface features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.characters = to_code_points(texts)
        self.shapes = _build_shape_table().take(code_points)
        self.words = split_words(texts)

    def _count_shapes(self, shapes: str) -> np.ndarray:
        matches = np.any([self.shapes == ord(shape) for shape in shapes], axis=0)
        return np.add.reduceat(
            matches, lengths_to_offsets(self.characters)[:-1], dtype=np.int32
        )

    def _count_words(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self.words.vocabulary, pattern)
        return self.words.totals(
            matches.to_numpy(zero_copy_only=False).take(self.words.codes)
        )

    def _count_repeats(self, width: int) -> np.ndarray:
        """Count the n-grams of ``width`` words that occurred earlier in the same text."""
        row_ids = self.words.owners
        hashes = self.words.hashes
        for shift in range(1, width):
            hashes = hash_uint64(hashes[:-1]) + self.words.hashes[shift:]
        same_row = row_ids[: len(hashes)] == row_ids[width - 1 :]
        keys = np.sort(
            (row_ids[width - 1 :].astype(np.uint64) << 48 | hashes >> 16)[same_row]
        )
        run_starts, run_lengths = find_runs(keys)
        return np.bincount(
            (keys[run_starts] >> 48).astype(int), run_lengths - 1, len(self.characters)
        )

    @cached_property
    def measures(self) -> dict[str, np.ndarray]:
        """Per-text metrics in [0, 1], as fractions of non-whitespace characters or of words.

        The exception is ``length``, which is the word count divided by 100 and capped at 1.
        """
        words = self.words
        row_ids = self.words.owners
        codes = self.words.codes
        char_counts = np.maximum(self.characters - self._count_shapes(WHITESPACE), 1)
        word_counts = np.maximum(words.lengths, 1)
        repeats_previous = np.zeros(len(codes), bool)
        repeats_previous[1:] = (codes[1:] == codes[:-1]) & (row_ids[1:] == row_ids[:-1])
        return {
            "alphanumeric": self._count_shapes("aA0") / char_counts,
            "symbols": self._count_shapes("$") / char_counts,
            "capitals": self._count_shapes("A") / char_counts,
            "plain_words": self._count_words(PLAIN_WORD_PATTERN) / word_counts,
            "bare_marks": self._count_words(r"^[^\pL\pN]*$") / word_counts,
            "stutters": words.totals(repeats_previous) / word_counts,
            "repeated_pairs": self._count_repeats(2) / word_counts,
            "repeated_triples": self._count_repeats(3) / word_counts,
            "length": np.minimum(words.lengths / 100, 1),
        }

    def ballots(self, labellers: Sequence[LabellingFunction]) -> np.ndarray:
        """Encode each text's vote pattern as a base-3 integer with one digit per labeller."""
        votes = [
            labeller.votes(self.measures[labeller.measure]) for labeller in labellers
        ]
        return 3 ** np.arange(len(votes)) @ np.array(votes)

    def features(self) -> SparseRows:
        """Build hashed features from character-shape n-grams and thresholded metrics."""
        num_rows = len(self.characters)
        values = np.column_stack(list(self.measures.values()))
        exceeds = (
            values[:, :, None]
            > (np.arange(STEPS_PER_MEASURE) + 0.5) / STEPS_PER_MEASURE
        )
        exceeds = exceeds.reshape(num_rows, values.shape[1] * STEPS_PER_MEASURE)
        feature_ids = (
            NUM_CODE_POINTS + 2 * np.arange(exceeds.shape[1]) + exceeds
        ).astype(np.uint32)
        threshold_features = (
            lengths_to_run_ids(np.full(num_rows, exceeds.shape[1])),
            feature_ids.ravel() * GOLDEN_RATIO_32,
        )
        shape_features = hash_ngrams(
            self.shapes, self.characters, MAX_SHAPE_NGRAM_LENGTH
        )
        counts = SparseRows.counted([threshold_features, *shape_features], num_rows)
        return counts.with_unit_length(np.sqrt(1 + np.log(counts.values)))


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``prior[class]`` and vote likelihoods ``habits[class, labeller, vote]``.

    Abstentions are ignored, so if all labellers abstain the posterior equals the prior.

    Class 0 is good text and all others are junk. Labeller errors are independent only within a junk
    class: with a single bad class, EM would fit it to the most common junk and label the rest good.
    """

    prior: np.ndarray
    habits: np.ndarray

    @staticmethod
    def _votes(vote_patterns: np.ndarray, num_labellers: int) -> np.ndarray:
        return np.eye(3, 2)[vote_patterns[:, None] // 3 ** np.arange(num_labellers) % 3]

    @classmethod
    def fit(
        cls,
        vote_patterns: np.ndarray,
        counts: np.ndarray,
        num_labellers: int,
        junk_kinds: int = 1,
    ) -> LabelModel:
        """Run EM on the distinct vote patterns, weighted by their document counts.

        Documents with at least two bad votes are initialised as junk, with the class set by the
        first labeller to vote bad. A weak prior that labellers are better than random keeps good
        and bad separate on small corpora and on corpora without junk.
        """
        votes = cls._votes(vote_patterns, num_labellers)
        bad_votes = votes[:, :, BAD]
        initial_classes = (bad_votes.sum(axis=1) >= 2) * (
            1 + bad_votes.argmax(axis=1) % junk_kinds
        )
        posteriors = np.eye(1 + junk_kinds)[initial_classes]
        pseudocounts = 0.5 + np.eye(2)[[GOOD] + [BAD] * junk_kinds, None]
        for _ in range(EM_STEPS):
            expected_counts = posteriors * counts[:, None]
            class_counts = expected_counts.sum(axis=0) + 1 / junk_kinds
            vote_counts = np.tensordot(expected_counts, votes, (0, 0)) + pseudocounts
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            posteriors, previous = model._beliefs(votes), posteriors
            if np.allclose(posteriors, previous, atol=1e-7):
                break
        return model

    def _beliefs(self, votes: np.ndarray) -> np.ndarray:
        return softmax(
            np.log(self.prior) + np.einsum("dlv,klv->dk", votes, np.log(self.habits))
        )

    def posteriors(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of ``BAD`` and ``GOOD`` for each vote pattern."""
        prob_good = self._beliefs(self._votes(vote_patterns, self.habits.shape[1]))[
            :, 0
        ]
        return np.column_stack([1 - prob_good, prob_good])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.prior[:, None, None] * self.habits
        return (joint[0, :, GOOD] + joint[1:, :, BAD].sum(axis=0)) / joint.sum(
            axis=(0, 2)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted linear scorer and the label model that produced its training labels."""

    labels: LabelModel
    linear: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_rows: int = 10_000,
        learner: Ftrl = Ftrl(),
    ) -> QualityClassifier:
        """Fit the label model on all rows, and the scorer on at most ``max_rows`` full texts."""
        if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"between 1 and {MAX_LABELLING_FUNCTIONS} labellers are supported"
            )

        def encode_votes(texts: pa.Array) -> pa.Array:
            return pa.array(SurfaceFeatures(texts).ballots(labellers))

        def extract_features(texts: pa.Array) -> pa.Array:
            return SurfaceFeatures(texts).features().to_arrow()

        corpus = docs.select(F.col(text_col).alias("text"), F.lit(0).alias("stratum"))
        vote_pattern = map_texts(encode_votes, "bigint", F.col("text")).alias("ballot")
        pattern_counts = (
            corpus.select(vote_pattern)
            .groupBy("ballot")
            .count()
            .toArrow()
            .sort_by("ballot")
        )
        vote_patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
        label_model = LabelModel.fit(
            vote_patterns, counts, len(labellers), junk_kinds=len(labellers)
        )

        features = map_texts(extract_features, SPARSE_ROW_TYPE, F.col("text")).alias(
            "features"
        )
        sample = stratified_sample(corpus, "stratum", max_rows, learner.seed)
        sample = sample.select("draw", vote_pattern, features).toArrow().sort_by("draw")
        targets = label_model.posteriors(sample["ballot"].to_numpy())
        examples = SparseRows.from_arrow(sample["features"])
        return cls(label_model, learner.fit(examples, targets, np.arange(len(targets))))

    def _score(self, texts: pa.Array) -> pa.Array:
        surface = SurfaceFeatures(texts)
        probabilities = softmax(self.linear.logits(surface.features()))
        return pa.array(
            np.where(surface.words.lengths > 0, probabilities[:, GOOD], 0.0)
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words.

        The score depends only on the text. A scorer fitted on an empty table returns 0.5 for any
        text that has words.
        """
        return map_texts(self._score, "double", F.col(text_col))
