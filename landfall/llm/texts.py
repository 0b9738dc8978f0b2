"""Vectorised text processing on executors, using Arrow and NumPy instead of per-word loops."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.runtime.shipping import ship_package

# Word delimiters, and a regex that matches a single word.
WHITESPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in slices of about this size to bound Python worker memory.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12

NUM_CODE_POINTS = sys.maxunicode + 1
SPACE = ord(" ")

# 2**64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` without splitting texts. Nulls become empty strings."""
    texts = texts.fill_null("")
    row_sizes = pc.binary_length(texts).to_numpy() + SLICE_BYTES // SLICE_ROWS
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(row_sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column,
    bulky: bool = False,
) -> Column:
    """Apply ``func`` to slices of ``text_col`` as an Arrow UDF that returns one value per text.

    Set ``bulky`` to stream large results slice by slice, at the cost of a dedicated Python worker.
    The UDF is marked non-deterministic only so that Spark evaluates it once, however often its
    result is referenced.
    """

    def scalar_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_slices(texts)])

    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(chunk) for texts in batches for chunk in iter_text_slices(texts))

    ship_package(SparkSession.active())
    udf = F.arrow_udf(
        iterator_udf if bulky else scalar_udf, return_type
    ).asNondeterministic()
    return udf(F.make_valid_utf8(text_col))


def map_text_partitions(
    func: Callable[[Iterable[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
    docs: DataFrame,
    text_col: str,
) -> DataFrame:
    """Apply ``func`` to the text slices of each partition and return the rows it yields."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            chunk for batch in batches for chunk in iter_text_slices(batch.column(0))
        )

    ship_package(docs.sparkSession)
    return docs.select(F.make_valid_utf8(text_col).alias("text")).mapInArrow(
        process_partition, schema
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)


def steps(length: int, chunk_size: int = 1 << 14) -> Iterator[slice]:
    """Yield consecutive slices covering ``length``, by default sized to fit in the CPU cache."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a slice, in their original order.

    ``codes`` index into ``vocabulary``, and ``lengths`` holds the word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return lengths_to_run_ids(self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64).take(
            self.codes
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.lengths))

    def places_in(self, known_words: pa.Array) -> np.ndarray:
        """Return the index of each word in ``known_words``, or -1 if it is not found."""
        return (
            pc.index_in(self.vocabulary, known_words)
            .fill_null(-1)
            .to_numpy()
            .take(self.codes)
        )


def extract_word_lists(texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``WORD_PATTERN`` in each text, or null if there are none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_words(texts: pa.Array) -> EncodedWords:
    word_lists = extract_word_lists(texts)
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides; return all code points and the padded lengths."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, np.fromiter(map(len, padded), np.int64, len(padded))


@cache
def categories() -> np.ndarray:
    """Return the Unicode general category of every code point, such as ``b"Lu"``."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(NUM_CODE_POINTS))),
        "S2",
        NUM_CODE_POINTS,
    )


@cache
def in_categories(*prefixes: bytes) -> np.ndarray:
    """Return a mask of the code points whose general category starts with one of ``prefixes``."""
    return np.any(
        [np.strings.startswith(categories(), prefix) for prefix in prefixes], axis=0
    )


@cache
def folding(*kept: bytes) -> np.ndarray:
    """Build a lookup table that lowercases the ``kept`` categories and maps the rest to a space."""
    table = np.where(
        in_categories(*kept), np.arange(NUM_CODE_POINTS, dtype="<u4"), SPACE
    )
    for code_point in np.flatnonzero(
        in_categories(b"Lu", b"Lt") & in_categories(*kept)
    ):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table
