"""Encode text columns as byte-level BPE token ids, and decode them back to text."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall.llm.bpe import StreamingDecoder, StreamingEncoder, Vocabulary
from landfall.llm.texts import list_array, map_texts, struct_array
from landfall.runtime.shipping import ship_package

CHUNK_SIZE = 1 << 14

TOKEN_IDS_TYPE = "array<int>"
ROUND_TRIP_TYPE = f"struct<ids: {TOKEN_IDS_TYPE}, decoded: string>"


def _chunks(items: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield ``(chunk, is_last)`` pairs, at least one even for empty input."""
    for start in range(0, len(items) + 1, CHUNK_SIZE):
        yield items[start : start + CHUNK_SIZE], start + CHUNK_SIZE > len(items)


class _WorkerCodecs:
    """Encoder and decoder reused across a Python worker's tasks to keep the encoder cache warm."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    @cached_property
    def encoder(self) -> StreamingEncoder:
        return StreamingEncoder(self.vocabulary)

    @cached_property
    def decoder(self) -> StreamingDecoder:
        return StreamingDecoder(self.vocabulary)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for text in texts.to_pylist():
            for chunk, is_last in _chunks(text):
                ids += self.encoder.feed(chunk, is_last)
            offsets.append(len(ids))
        return list_array(np.frombuffer(ids, np.int32), np.diff(offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        def decode_row(ids: pa.ListScalar) -> str:
            values = ids.values.drop_null().to_numpy() if ids.is_valid else np.zeros(0)
            return "".join(
                self.decoder.feed(chunk.tolist(), is_last)
                for chunk, is_last in _chunks(values)
            )

        return pa.array(map(decode_row, id_lists), pa.string(), size=len(id_lists))


class BpeTokenizer:
    """BPE column functions whose output matches the ``tokenizers`` library.

    No special tokens are added, but any that appear in the text are encoded as their ids and kept
    on decoding. Rows are processed independently, without truncation or a shuffle. Null and empty
    texts encode to an empty array. Null ids are skipped, and null arrays decode to an empty string.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        ship_package(spark)
        self._shared = spark.sparkContext.broadcast(_WorkerCodecs(vocabulary))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> BpeTokenizer:
        """Load a tokenizer file on the driver. Executors do not need a copy."""
        with open(path, "rb") as file:
            return cls(spark, Vocabulary.from_json(file.read()))

    def encode(self, text_col: str = "text") -> Column:
        """Encode each text as an array of integer token ids."""
        codecs = self._shared
        return map_texts(
            lambda texts: codecs.value.encode(texts),
            TOKEN_IDS_TYPE,
            F.col(text_col),
            bulky=True,
        )

    def decode(self, ids_col: str = "ids") -> Column:
        """Decode each array of token ids to text."""
        codecs = self._shared

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return codecs.value.decode(id_lists)

        return F.arrow_udf(decode_ids, "string")(ids_col)

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode in one worker, returning a struct of ``ids`` and ``decoded`` text."""
        codecs = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codecs.value.encode(texts)
            return struct_array(ids=ids, decoded=codecs.value.decode(ids))

        return map_texts(
            encode_and_decode, ROUND_TRIP_TYPE, F.col(text_col), bulky=True
        )
