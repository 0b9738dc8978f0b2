"""Exact next-byte counts for each context in a corpus.

A context is at most eight bytes long and is used directly as its key, so contexts never collide.
The number of contexts is unbounded, so the counts stay in a DataFrame. Tasks cache only the most
frequent contexts, and each batch of rows fetches the others it needs through a join. A text batch
requests only the (context, byte) pairs it contains, not every byte seen after those contexts.

Texts are assigned to folds by their normalized bytes, so duplicates share a fold. Counts are stored
per fold, so a training text never leaks into its out-of-fold counts.

Within a task, counts are a matrix with one column per entry. Its rows are the key, the context
index, the next byte, and the count in each fold. Counts are shuffled as compressed pages, whose
number grows with the corpus. Hashing only determines the page. Each page of a table is sorted by
key, context and byte.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.indexes import LOW_BYTE_MASKS, KeyIndex
from landfall.llm.texts import (
    WHITESPACE,
    GOLDEN_RATIO_64,
    SPACE,
    lengths_to_offsets,
    lengths_to_run_ids,
    map_text_partitions,
    find_runs,
    hash_uint64,
    steps,
)
from landfall.runtime.scratch import materialize

END = b"\n"
BLOCK_BYTES = 256
BLOCK_BATCH_SIZE = 64
PAIR_BATCH_SIZE = 1 << 13

NUM_FOLDS = 4
KEY = 0
CONTEXT = 1
SYMBOL = 2
COUNTS = slice(3, None)
PAGE_SCHEMA = "page bigint, entries binary"

# These limits bound Python worker memory and do not affect the counts.
BATCH_BYTES = 6 << 20
COUNT_BUFFER_BYTES = 1 << 23
EVENTS_PER_PAGE = 1 << 17
LOOKUP_BYTES = 1 << 22
SLOT_BITS = 21
RECENT_BITS = 20

# Sentinel key: eight 0xFF bytes, which never occur in valid UTF-8.
NO_KEY = -1

_BYTE_NORMALIZATION_TABLE = bytes.maketrans(
    WHITESPACE.encode(), b" " * len(WHITESPACE)
).lower()
_REPEATED_SPACES_PATTERN = re.compile(b"  [ ]*")

# Maps a context index and its 0-bit and 1-bit counts, indexed by bit and pair, to a matrix with
# one column per pair. The size of a column must be a multiple of eight bytes.
Digest = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def coded_texts(texts: pa.Array) -> list[bytes]:
    """Normalize each text to bytes, lowercasing A-Z and collapsing and trimming whitespace."""
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return [
        _REPEATED_SPACES_PATTERN.sub(
            b" ", text.translate(_BYTE_NORMALIZATION_TABLE)
        ).strip(b" ")
        for text in raw_texts
    ]


def _pad_to_blocks(coded: bytes) -> bytes:
    return coded.ljust(
        -(-(len(coded) + len(END) + 8) // BLOCK_BYTES) * BLOCK_BYTES, END
    )


class TextBlocks:
    """The output of :func:`coded_texts` in rows of ``BLOCK_BYTES`` bytes, each from a single text.

    ``histories`` holds the eight bytes preceding each byte, with the most recent as the least
    significant. Texts are padded with ``END``, so a history never includes another text.
    """

    def __init__(self, coded: list[bytes]) -> None:
        padded = list(map(_pad_to_blocks, coded))
        self.n_bytes = np.fromiter(map(len, coded), np.int64) + len(END)
        self.counts = np.fromiter(map(len, padded), np.int64) // BLOCK_BYTES
        self.firsts = lengths_to_offsets(self.counts)[:-1]

        data = b"".join([END * 8, *padded])
        shape = (self.counts.sum(), BLOCK_BYTES)
        self.data = np.frombuffer(data, np.uint8)
        self.symbols = self.data[8:].reshape(shape)
        self.histories = np.ndarray(shape, ">u8", data, strides=(BLOCK_BYTES, 1))
        ends = np.repeat(self.firsts * BLOCK_BYTES + self.n_bytes, self.counts)
        coded_bytes = (
            (ends - np.arange(len(ends)) * BLOCK_BYTES)
            .clip(0, BLOCK_BYTES)
            .astype(np.int16)
        )
        self.is_coded = np.arange(BLOCK_BYTES, dtype=np.int16) < coded_bytes[:, None]


def _get_run_positions(offsets: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return every position in the selected runs, whose boundaries are given by ``offsets``."""
    ends = offsets.take(run_ids + 1)
    sizes = ends - offsets.take(run_ids)
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort ``values`` in place and return the distinct values."""
    values.sort()
    return values.take(find_runs(values)[0])


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def factorize_pairs(keys: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the keys and 16-bit tags of the distinct pairs, and the inverse indices.

    Each slot of a bounded hash table stores one pair. A key maps to a different slot for each tag,
    so equal keys in a slot imply equal pairs. Only colliding pairs need a resizable hash table.
    """
    bits = min(max(len(keys).bit_length() + 1, 16), SLOT_BITS)
    slots = np.full(1 << bits, -1, np.int32)
    codes = np.empty(len(keys), np.int32)
    for chunk in steps(len(keys)):
        hashes = hash_uint64(
            keys[chunk].view(np.uint64)
        ) * GOLDEN_RATIO_64 >> np.uint64(64 - bits)
        codes[chunk] = slot_ids = hashes.view(np.int64) ^ tags[chunk]
        slots[slot_ids] = np.arange(chunk.start, chunk.stop, dtype=np.int32)
    occupied = np.flatnonzero(slots >= 0)
    stored_indices = slots.take(occupied)
    slots[occupied] = np.arange(len(occupied), dtype=np.int32)

    stored_keys = keys.take(stored_indices)
    is_collision = np.empty(len(keys), bool)
    for chunk in steps(len(keys)):
        codes[chunk] = slots.take(codes[chunk])
        is_collision[chunk] = stored_keys.take(codes[chunk]) != keys[chunk]
    collisions = np.flatnonzero(is_collision)
    overflow_keys, inverse = _unique_with_inverse(keys.take(collisions))
    pairs, inverse = _unique_with_inverse(
        inverse.astype(np.int64) << 16 | tags.take(collisions)
    )
    codes[collisions] = inverse + len(stored_keys)
    tags = np.append(tags.take(stored_indices), (pairs & 0xFFFF).astype(tags.dtype))
    return np.append(stored_keys, overflow_keys.take(pairs >> 16)), tags, codes


def _deduplicate_by_slot(
    keys: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop duplicates of the key stored in each 16-bit slot. Colliding keys may still repeat.

    Return the indices of the retained keys and the position of each input key among them.
    """
    table = np.empty(1 << 16, np.int32)
    indices = np.arange(len(keys), dtype=np.int32)
    table[slots] = indices
    representatives = table.take(slots)
    representatives = np.where(
        keys.take(representatives) == keys, representatives, indices
    )
    retained = np.flatnonzero(representatives == indices)
    indices[retained] = np.arange(len(retained), dtype=np.int32)
    return retained, indices.take(representatives)


def _pack_tags(entries: np.ndarray) -> np.ndarray:
    return (entries[CONTEXT] << 8 | entries[SYMBOL]).astype(np.uint16)


def _aggregate_entries(entries: np.ndarray) -> np.ndarray:
    """Group entries by key, context and byte, and sum their counts."""
    keys, tags, codes = factorize_pairs(entries[KEY], _pack_tags(entries))
    sums = np.zeros((len(entries), len(keys)), np.int64)
    codes = codes.astype(np.intp)
    sums[KEY], sums[CONTEXT], sums[SYMBOL] = keys, tags >> 8, tags & 255
    for total, counts in zip(sums[COUNTS], entries[COUNTS]):
        np.add.at(total, codes, counts)
    return sums


def _sort_entries(entries: np.ndarray) -> np.ndarray:
    return entries.take(np.lexsort([_pack_tags(entries), entries[KEY]]), axis=1)


def _rebatch_entries(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield batches of one to two times ``EVENTS_PER_PAGE`` entries; the last may be smaller."""
    buffer, size = [], 0
    for part in parts:
        for chunk in steps(part.shape[1], EVENTS_PER_PAGE):
            buffer.append(part[:, chunk])
            size += chunk.stop - chunk.start
            if size >= EVENTS_PER_PAGE:
                batch, buffer, size = np.hstack(buffer), [], 0
                yield batch
    if buffer:
        yield np.hstack(buffer)


def _to_byte_planes(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(*entries.shape, 8).swapaxes(1, 2)


def _compress(entries: np.ndarray) -> bytes:
    """Delta-encode the keys and compress by byte plane, skipping the many all-zero planes."""
    entries = entries.copy()
    entries[KEY, 1:] -= entries[KEY, :-1]
    is_used = np.bitwise_or.reduce(entries, axis=1).view(np.uint8).reshape(-1, 8) > 0
    is_used[KEY, 0] = True
    parts = [bytes([len(entries)]), np.packbits(is_used).tobytes()]
    planes = np.ascontiguousarray(_to_byte_planes(entries)[is_used])
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    for plane in planes:
        # Byte distributions differ by plane, so give each a block with its own entropy coding.
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, stream.flush()])


def _decompress(packed: pa.BinaryScalar) -> np.ndarray:
    packed = np.frombuffer(packed.as_buffer(), np.uint8)
    num_rows = int(packed[0])
    is_used = np.unpackbits(packed[1 : num_rows + 1]).view(bool).reshape(num_rows, 8)
    planes = np.frombuffer(zstandard.decompress(packed[num_rows + 1 :]), np.uint8)
    planes = planes.reshape(np.count_nonzero(is_used), -1)
    entries = np.zeros((num_rows, planes.shape[1]), np.int64)
    output_planes = _to_byte_planes(entries)
    for row, byte, plane in zip(*np.nonzero(is_used), planes):
        output_planes[row, byte] = plane
    np.cumsum(entries[KEY], out=entries[KEY])
    return entries


def _hash_to_pages(keys: np.ndarray, num_pages: int) -> np.ndarray:
    return (hash_uint64(keys.view(np.uint64)) % np.uint64(num_pages)).astype(
        np.min_scalar_type(num_pages)
    )


def _partition_entries(
    entries: np.ndarray,
    keys: np.ndarray,
    num_pages: int,
    compress: Callable = _compress,
) -> pa.RecordBatch:
    """Hash-partition entries by ``keys`` into ``PAGE_SCHEMA`` rows, preserving order per page."""
    page_ids = _hash_to_pages(keys, num_pages)
    order = np.argsort(page_ids, kind="stable")
    starts, sizes = find_runs(page_ids[order])
    parts = [
        compress(entries.take(order[start : start + size], axis=1))
        for start, size in zip(starts, sizes)
    ]
    distinct_page_ids = page_ids[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"page": distinct_page_ids, "entries": pa.array(parts, pa.binary())}
    )


def _aggregate_pages(pages_df: DataFrame, purpose: str) -> DataFrame:
    """Sum ``PAGE_SCHEMA`` rows by page and materialize them, with the entry count in ``size``."""

    def merge_page(parts: pa.Table) -> pa.Table:
        entries = np.zeros((COUNTS.start + NUM_FOLDS, 0), np.int64)
        for batch in _rebatch_entries(map(_decompress, parts["entries"])):
            entries = np.hstack([entries, batch])
            entries = _aggregate_entries(entries)
        entries = _sort_entries(entries)
        page = {"entries": [_compress(entries)], "size": [entries.shape[1]]}
        return pa.table({"page": parts["page"][:1], **page})

    return materialize(
        pages_df.groupBy("page").applyInArrow(
            merge_page, f"{PAGE_SCHEMA}, size bigint"
        ),
        purpose,
    )


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_decompress(packed) for batch in batches for packed in batch["entries"])


def _iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch consecutive rows into tables with about ``BATCH_BYTES`` of ``text`` each."""
    buffer, carry_bytes = [], 0
    for batch in filter(len, batches):
        row_bytes = pc.binary_length(batch["text"]).to_numpy() + BLOCK_BYTES
        cumulative_bytes = carry_bytes + np.cumsum(row_bytes, dtype=np.int64)
        boundaries = [
            0,
            *np.flatnonzero(np.diff(cumulative_bytes // BATCH_BYTES, prepend=0)) + 1,
        ]
        for start, end in pairwise(boundaries):
            yield pa.Table.from_batches([*buffer, batch[start:end]])
            buffer = []
        buffer = [*buffer, batch[boundaries[-1] :]]
        carry_bytes = cumulative_bytes[-1] % BATCH_BYTES
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_all()


def _mask_to_last_space(histories: np.ndarray) -> np.ndarray:
    """Return a mask of each history's bytes back to its last space, or all eight if it has none."""
    low_bits = np.uint64(0x0101010101010101)
    masks = np.empty_like(histories)
    for chunk in steps(len(histories)):
        spaces = histories[chunk] ^ low_bits * np.uint64(SPACE)
        spaces = (spaces - low_bits) & ~spaces & low_bits << np.uint64(7)
        np.bitwise_xor(spaces, spaces - np.uint64(1), out=masks[chunk])
    return masks


@dataclass(frozen=True)
class Contexts:
    """One context of the last n bytes for each n in ``orders``, plus the current word prefix.

    An *event* is a byte paired with its longest context, from which the others can be derived.
    """

    orders: tuple[int, ...] = (1, 3, 5)

    def __post_init__(self) -> None:
        if not all(0 <= order <= 8 for order in self.orders):
            raise ValueError("orders must be from 0 to 8")

    def __len__(self) -> int:
        return len(self.orders) + 1

    def keys(self, histories: np.ndarray) -> list[np.ndarray]:
        """Return one key array per context by masking the histories to that context's bytes."""
        histories = histories.view(np.uint64)
        masks = *(
            np.uint64(256**order - 1) for order in self.orders
        ), _mask_to_last_space(histories)
        return [(histories & mask).view(np.int64) for mask in masks]

    def longest(self, blocks: TextBlocks, rows: slice) -> np.ndarray:
        """Return the key of the longest context for each byte in ``rows``."""
        keys = (
            blocks.histories[rows].astype(np.uint64, order="C").ravel().view(np.int64)
        )
        in_word = (
            blocks.data[rows.start * BLOCK_BYTES : rows.stop * BLOCK_BYTES + 8] != SPACE
        )
        lengths = np.ones(len(keys), np.uint8)
        in_same_word = np.ones(len(keys), bool)
        for lag in range(1, 8):
            in_same_word &= in_word[8 - lag : -lag]
            lengths += in_same_word.view(np.uint8)
        keys &= (LOW_BYTE_MASKS | LOW_BYTE_MASKS[max(self.orders, default=0)]).take(
            lengths
        )
        return keys

    def events(
        self, blocks: TextBlocks, places: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return all event keys and bytes, writing each text byte's event index to ``places``.

        A bounded cache stores the latest event in each slot, so one pass removes nearly all
        duplicates; the rest remain in the output. A key maps to a different slot for each byte, so
        equal keys in a slot imply equal events.
        """
        cached_keys = np.full(1 << RECENT_BITS, NO_KEY)
        cached_ids = np.zeros(1 << RECENT_BITS, np.int32)
        event_parts = [(np.empty(0, np.int64), np.empty(0, np.uint8))]
        num_events = 0
        for rows in steps(len(blocks.symbols), BLOCK_BATCH_SIZE):
            keys = self.longest(blocks, rows)
            symbols = blocks.symbols[rows].ravel()
            slots = (
                keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - RECENT_BITS)
            ).view(np.int64)
            slots ^= symbols
            misses = np.flatnonzero(
                (cached_keys.take(slots) != keys) & blocks.is_coded[rows].ravel()
            )
            new_indices, codes = _deduplicate_by_slot(
                keys.take(misses), slots.take(misses) & 0xFFFF
            )
            new_indices = misses.take(new_indices)
            keys = keys.take(new_indices)
            new_slots = slots.take(new_indices)
            # On a slot collision the last write wins, both here and in cached_ids.
            cached_keys[new_slots] = keys
            if places is not None:
                event_ids = cached_ids.take(slots)
                event_ids[misses], cached_ids[new_slots] = (
                    num_events + codes,
                    num_events + np.arange(len(new_indices)),
                )
                places[rows] = event_ids.reshape(-1, BLOCK_BYTES)
            event_parts.append((keys, symbols.take(new_indices)))
            num_events += len(new_indices)
        return tuple(map(np.concatenate, zip(*event_parts)))

    def tallies(self, blocks: TextBlocks) -> Iterator[np.ndarray]:
        """Yield matrices of the keys, bytes and counts of the distinct events.

        An event takes nine bytes, so group by the oldest (usually 0) and sort by the other eight.
        """
        short_events = np.empty(blocks.n_bytes.sum(), np.uint64)
        num_short = 0
        long_events = []
        oldest_bytes = []
        for rows in steps(len(blocks.symbols), BLOCK_BATCH_SIZE):
            keys = self.longest(blocks, rows).view(np.uint64)
            is_coded = blocks.is_coded[rows].ravel()
            is_long = (keys >= np.uint64(1 << 56)) & is_coded
            long_indices = np.flatnonzero(is_long)
            oldest_bytes.append(
                (keys.take(long_indices) >> np.uint64(56)).astype(np.uint8)
            )
            keys <<= np.uint64(8)
            keys |= blocks.symbols[rows].ravel()
            long_events.append(keys.take(long_indices))
            keys = keys[is_coded ^ is_long]
            short_events[num_short : num_short + len(keys)] = keys
            num_short += len(keys)
        oldest_bytes = np.concatenate(oldest_bytes)
        long_events = np.concatenate(long_events).take(
            np.argsort(oldest_bytes, kind="stable")
        )
        groups = short_events[:num_short], *np.split(
            long_events, np.cumsum(np.bincount(oldest_bytes))[1:-1]
        )
        for byte, group in enumerate(groups):
            group.sort()
            starts, sizes = find_runs(group)
            distinct_events = group.take(starts)
            keys = distinct_events >> np.uint64(8) | np.uint64(byte << 56)
            yield np.vstack(
                [keys.view(np.int64), distinct_events.view(np.int64) & 255, sizes]
            )


@dataclass(frozen=True)
class EventCounts:
    """Counts of all events in a corpus, stored in ``table`` as at most ``pages`` pages."""

    contexts: Contexts
    table: DataFrame
    pages: int

    @classmethod
    def count(cls, docs_df: DataFrame, text: str, contexts: Contexts) -> EventCounts:
        """Count events, partitioning by suffix to colocate those that need the same contexts."""
        total_bytes = docs_df.agg(F.sum(F.octet_length(text))).first()[0] or 0
        num_pages = total_bytes // BATCH_BYTES + 1
        partition_context = np.argmax([*contexts.orders, 0.5])

        def count_fold(coded: list[bytes], fold: int) -> pa.RecordBatch:
            event_counts = np.hstack(list(contexts.tallies(TextBlocks(coded))))
            partition_keys = contexts.keys(event_counts[KEY])[partition_context]

            def compress(page_counts: np.ndarray) -> bytes:
                entries = np.zeros(
                    (COUNTS.start + NUM_FOLDS, page_counts.shape[1]), np.int64
                )
                entries[[KEY, SYMBOL, COUNTS.start + fold]] = page_counts
                return _compress(entries)

            return _partition_entries(event_counts, partition_keys, num_pages, compress)

        def count_partition(parts: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
            fold_buffers = defaultdict(list)
            buffered_bytes = Counter()
            for coded in chain.from_iterable(map(coded_texts, parts)):
                padded = _pad_to_blocks(coded)
                fold = xxhash.xxh3_64_intdigest(padded) % NUM_FOLDS
                fold_buffers[fold].append(coded)
                buffered_bytes[fold] += len(padded)
                if buffered_bytes[fold] >= COUNT_BUFFER_BYTES:
                    del buffered_bytes[fold]
                    yield count_fold(fold_buffers.pop(fold), fold)
            yield from (count_fold(coded, fold) for fold, coded in fold_buffers.items())

        counts_df = _aggregate_pages(
            map_text_partitions(count_partition, PAGE_SCHEMA, docs_df, text), "events"
        )
        return cls(contexts, counts_df, num_pages)


class NextByteCounts:
    """A task's in-memory next-byte counts for a subset of one context's keys.

    The entries for each key must be contiguous and sorted by byte.
    """

    def __init__(self, entries: np.ndarray) -> None:
        starts, sizes = find_runs(entries[KEY])
        self.keys = pa.array(entries[KEY].take(starts))
        self.offsets = lengths_to_offsets(sizes)
        self.cells = np.repeat(np.arange(len(starts)) << 8, sizes) | entries[SYMBOL]
        self.counts = entries[COUNTS].copy()

    def _around(
        self, query_cells: np.ndarray, excluded_fold: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return all cells of the queried keys, their counts, and each query cell's position.

        ``query_cells`` must be sorted. Unseen cells are inserted with a count of zero.
        """
        key_indices = (query_cells >> 8).take(find_runs(query_cells >> 8)[0])
        cell_indices = _get_run_positions(
            self.offsets, key_indices[key_indices < len(self.keys)]
        )
        cells = self.cells.take(cell_indices)
        counts = sum(
            fold_counts.take(cell_indices)
            for fold, fold_counts in enumerate(self.counts)
            if fold != excluded_fold
        )
        positions = np.searchsorted(cells, query_cells)
        is_unseen = np.append(cells, -1).take(positions) != query_cells
        cells = np.insert(cells, positions[is_unseen], query_cells[is_unseen])
        return (
            cells,
            np.insert(counts, positions[is_unseen], 0),
            positions + np.cumsum(is_unseen) - is_unseen,
        )

    def bit_counts(
        self, keys: np.ndarray, symbols: np.ndarray, excluded_fold: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Count the 0 and 1 bits seen after each key and bit prefix of distinct (key, byte) pairs.

        Yield batches of pair indices with their 0-bit and 1-bit counts, indexed by bit and pair.
        """
        key_indices = pc.index_in(keys, self.keys).fill_null(len(self.keys)).to_numpy()
        all_query_cells = key_indices.astype(np.int64) << 8 | symbols
        order = np.argsort(all_query_cells)
        for chunk in steps(len(order), PAIR_BATCH_SIZE):
            query_cells = all_query_cells.take(order[chunk])
            cells, counts, positions = self._around(query_cells, excluded_fold)
            cumulative_counts = lengths_to_offsets(counts)
            changed_bits = np.full(len(cells) + 1, 256, np.int16)
            changed_bits[1:-1] = np.minimum(cells[1:] ^ cells[:-1], 256)

            # Row n counts the bytes with the same n-bit prefix, whose cells are contiguous.
            prefix_counts = np.empty((9, len(query_cells)), np.int64)
            for n, totals in enumerate(prefix_counts):
                is_run_start = changed_bits >= 256 >> n
                bounds = cumulative_counts.take(np.flatnonzero(is_run_start))
                run_ids = np.cumsum(is_run_start).take(positions)
                np.subtract(bounds.take(run_ids), bounds.take(run_ids - 1), out=totals)
            is_one = np.unpackbits(query_cells.astype(np.uint8)[None], axis=0).view(
                bool
            )
            matching = prefix_counts[1:].astype(np.float32)
            opposite = (prefix_counts[:-1] - prefix_counts[1:]).astype(np.float32)
            yield order[chunk], np.where(is_one, opposite, matching), np.where(
                is_one, matching, opposite
            )


def _compute_entry_totals(entries: np.ndarray) -> np.ndarray:
    return entries[COUNTS].sum(axis=0)


def _compute_key_totals(entries: np.ndarray) -> np.ndarray:
    """Return the total count of each entry's (key, context) group within a page."""
    codes = factorize_pairs(entries[KEY], entries[CONTEXT])[2]
    return np.bincount(codes, _compute_entry_totals(entries))[codes]


def _split_by_context(entries: np.ndarray, contexts: Contexts) -> Iterator[np.ndarray]:
    return (
        entries.compress(entries[CONTEXT] == context, axis=1)
        for context in range(len(contexts))
    )


def _build_next_byte_counts(
    entries: np.ndarray, contexts: Contexts
) -> list[NextByteCounts]:
    summed_entries = np.vstack(
        [entries[: COUNTS.start], _compute_entry_totals(entries)]
    )
    return list(map(NextByteCounts, _split_by_context(summed_entries, contexts)))


def _stack_bit_counts(context: int, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.vstack([zeros, ones])


def _pack_words(digests: np.ndarray) -> np.ndarray:
    """Reinterpret the bytes of each column as a column of 64-bit words."""
    return np.stack(list(digests), axis=1).view(np.int64).T


def _compute_digests(
    next_byte_counts: list[NextByteCounts], pairs: np.ndarray, digest: Digest
) -> np.ndarray:
    """Compute ``digest`` as 64-bit words for each of the distinct ``pairs``, even if unseen."""
    num_words = len(_pack_words(digest(0, *np.zeros((2, 8, 1), np.float32))))
    words = np.empty((num_words, pairs.shape[1]), np.int64)
    for context, context_counts in enumerate(next_byte_counts):
        indices = np.flatnonzero(pairs[CONTEXT] == context)
        for batch_indices, *counts in context_counts.bit_counts(
            pairs[KEY].take(indices), pairs[SYMBOL].take(indices)
        ):
            words[:, indices.take(batch_indices)] = _pack_words(
                digest(context, *counts)
            )
    return words


@dataclass(frozen=True)
class Predictions:
    """One context's predictions for the (key, byte) pairs in a batch of texts.

    ``held`` caches the packed digests of the most frequent pairs, looked up through ``index``.
    ``answers`` holds those of all other pairs, in the order returned by :meth:`rare`.
    """

    context: int
    pages: int
    index: KeyIndex
    held: np.ndarray
    answers: np.ndarray | None = None
    is_digested: bool = False

    def rare(
        self, keys: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct uncached pairs as entries sorted by page, key and byte.

        Also return each input pair's index into the cached pairs followed by the uncached ones.
        """
        indices = self.index.find([keys], symbols)
        misses = np.flatnonzero(indices == self.index.size)
        keys = keys.take(misses)
        symbols = symbols.take(misses)
        # Split keys into 16-bit digits, which NumPy radix-sorts in linear time.
        digits = keys.view("<u2").reshape(-1, 4).T.copy()
        order = np.lexsort([symbols, *digits, _hash_to_pages(keys, self.pages)])
        keys = keys.take(order)
        symbols = symbols.take(order)
        is_first = np.ones(len(order), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (symbols[1:] != symbols[:-1])
        indices[misses.take(order)] = np.cumsum(is_first) + (self.index.size - 1)
        keys = keys.compress(is_first)
        symbols = symbols.compress(is_first)
        return np.vstack([keys, np.full(len(keys), self.context), symbols]), indices

    def look_up(
        self, keys: np.ndarray, symbols: np.ndarray, digest: Digest
    ) -> np.ndarray:
        """Return the packed ``digest`` of each pair. Pass all of the batch's pairs in one call."""
        uncached, indices = self.rare(keys, symbols)
        if uncached.shape[1] != self.answers.shape[1]:
            raise ValueError("these predictions were fetched for other texts")
        words = np.hstack([self.held, self.answers])
        if not self.is_digested:
            counts = words.T.copy().view(np.float32).T
            words = _pack_words(digest(self.context, counts[:8], counts[8:]))
        return words.take(indices, axis=1)


@dataclass(frozen=True)
class _FrequentPairCache:
    """Cache of the most frequent pairs, stored as ``parts`` that are decompressed once per task."""

    contexts: Contexts
    pages: int
    parts: list[pa.BinaryScalar]

    @cached_property
    def predictions(self) -> list[Predictions]:
        parts = _split_by_context(
            np.hstack(list(map(_decompress, self.parts))), self.contexts
        )
        return [
            Predictions(
                context,
                self.pages,
                KeyIndex([entries[KEY]], entries[SYMBOL]),
                entries[COUNTS].copy(),
            )
            for context, entries in enumerate(parts)
        ]


@dataclass(frozen=True)
class ContextCounts:
    """Counts for all contexts, stored in ``table`` as at most ``pages`` pages.

    ``frequent`` is the subset cached in each task: all entries of the most frequent keys.
    """

    contexts: Contexts
    table: DataFrame
    pages: int
    frequent: np.ndarray

    @classmethod
    def of(cls, events: EventCounts) -> ContextCounts:
        num_events = events.table.agg(F.sum("size")).first()[0] or 0
        # Each page must fit its own entries plus its share of the lookup requests from all texts.
        contexts = events.contexts
        num_pages = max(num_events // EVENTS_PER_PAGE, events.pages // 4) + 1

        def aggregate_by_context(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in _rebatch_entries(_iter_entries(batches)):
                sums = []
                for context, keys in enumerate(contexts.keys(entries[KEY])):
                    entries[KEY], entries[CONTEXT] = keys, context
                    sums.append(_aggregate_entries(entries))
                sums = np.hstack(sums)
                sums = sums.take(np.argsort(sums[KEY]), axis=1)
                yield _partition_entries(sums, sums[KEY], num_pages)

        counts_df = _aggregate_pages(
            events.table.mapInArrow(aggregate_by_context, PAGE_SCHEMA), "contexts"
        )
        return cls(
            contexts,
            counts_df,
            num_pages,
            np.zeros((COUNTS.start + NUM_FOLDS, 0), np.int64),
        )

    def holding(self, max_frequent: int) -> ContextCounts:
        """Return a copy that caches whole key-frequency buckets, up to ``max_frequent`` entries."""
        selected = self._most_frequent(
            max_frequent, _compute_key_totals, lambda _, selected: selected
        )
        return replace(
            self,
            frequent=np.hstack([self.frequent[:, :0], *map(_decompress, selected)]),
        )

    def _most_frequent(
        self, max_entries: int, compute_totals: Callable, transform: Callable
    ) -> pa.ChunkedArray:
        """Select up to ``max_entries`` entries with the highest totals, in whole frequency buckets.

        Apply ``transform`` to each page and its selected entries, and return the output compressed.
        """

        def compute_buckets(entries: np.ndarray) -> np.ndarray:
            """Assign log-scale frequency buckets, of which there are at most a few hundred."""
            return (np.log2(compute_totals(entries)) * 4).astype(np.int64)

        def count_by_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in _iter_entries(batches):
                buckets, sizes = np.unique(compute_buckets(entries), return_counts=True)
                yield pa.record_batch({"level": buckets, "size": sizes})

        by_bucket = self.table.mapInArrow(
            count_by_bucket, "level bigint, size bigint"
        ).groupBy("level")
        num_entries, min_bucket = 0, math.inf
        for bucket, size in sorted(by_bucket.sum("size").collect(), reverse=True):
            num_entries += size
            min_bucket = bucket if num_entries <= max_entries else min_bucket

        def select_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in _iter_entries(batches):
                selected = transform(
                    entries,
                    entries.compress(compute_buckets(entries) >= min_bucket, axis=1),
                )
                yield _partition_entries(selected, selected[KEY], 1)

        return self.table.mapInArrow(select_frequent, PAGE_SCHEMA).toArrow()["entries"]

    def map_texts(
        self,
        func: Callable[[pa.Table, list[Predictions]], pa.Table],
        schema: str,
        rows: DataFrame,
        digest: Digest = _stack_bit_counts,
    ) -> DataFrame:
        """Apply ``func`` to each batch of ``rows`` and its per-context predictions.

        The ``text`` column must be non-null, valid UTF-8. Pass the ``digest`` that ``func`` looks
        up to compute it next to the counts and shuffle the digests instead of the raw counts.
        """
        contexts = self.contexts
        num_pages = self.pages
        empty_entries = self.frequent[:, :0].copy()
        is_digested = digest is not _stack_bit_counts

        def build_digest_entries(page: np.ndarray, selected: np.ndarray) -> np.ndarray:
            words = _compute_digests(
                _build_next_byte_counts(page, contexts), selected, digest
            )
            return np.vstack([selected[: COUNTS.start], words])

        frequent = self._most_frequent(
            self.frequent.shape[1], _compute_entry_totals, build_digest_entries
        )
        empty_digests = build_digest_entries(empty_entries, empty_entries)
        cache = _FrequentPairCache(
            contexts, num_pages, [pa.scalar(_compress(empty_digests)), *frequent]
        )

        def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
            return map(pack, _iter_text_batches(batches))

        def build_request(batch: pa.BinaryScalar) -> np.ndarray:
            blocks = TextBlocks(
                coded_texts(deserialize_table(batch)["text"].combine_chunks())
            )
            event_keys, symbols = contexts.events(blocks)
            by_context = zip(cache.predictions, contexts.keys(event_keys))
            return np.hstack(
                [predictions.rare(keys, symbols)[0] for predictions, keys in by_context]
            )

        def serve_requests(
            page: np.ndarray, requests: pa.ChunkedArray
        ) -> Iterator[np.ndarray]:
            next_byte_counts = _build_next_byte_counts(page, contexts)
            cumulative_bytes = np.cumsum(
                pc.binary_length(requests).to_numpy(), dtype=np.int64
            )
            for start, size in zip(*find_runs(cumulative_bytes // LOOKUP_BYTES)):
                request_batch = map(_decompress, requests[start : start + size])
                keys, tags = zip(
                    *(
                        (request[KEY].copy(), _pack_tags(request))
                        for request in request_batch
                    )
                )
                offsets = lengths_to_offsets(list(map(len, keys)))
                keys, tags, codes = factorize_pairs(
                    np.concatenate(keys), np.concatenate(tags)
                )
                words = _compute_digests(
                    next_byte_counts, np.vstack([keys, tags >> 8, tags & 255]), digest
                )
                for begin, end in pairwise(offsets):
                    # The requester has the keys and bytes, so leave zeros, which compress away.
                    response = np.zeros((len(empty_digests), end - begin), np.int64)
                    response[CONTEXT] = tags.take(codes[begin:end]) >> 8
                    response[COUNTS] = words.take(codes[begin:end], axis=1)
                    yield response

        def build_predictions(
            responses: Iterable[pa.BinaryScalar],
        ) -> list[Predictions]:
            parts = _split_by_context(
                np.hstack([empty_digests, *map(_decompress, responses)]), contexts
            )
            return [
                replace(
                    predictions, answers=part[COUNTS].copy(), is_digested=is_digested
                )
                for predictions, part in zip(cache.predictions, parts)
            ]

        return self._join(
            rows,
            serialize_batches,
            build_request,
            serve_requests,
            lambda batch, responses: func(
                deserialize_table(batch), build_predictions(responses)
            ),
            schema,
        )

    def map_events(
        self,
        func: Callable[[np.ndarray, list[NextByteCounts]], pa.Table],
        schema: str,
        events: EventCounts,
    ) -> DataFrame:
        """Apply ``func`` to each event batch and the per-fold next-byte counts of its contexts."""
        contexts = self.contexts
        frequent = pa.scalar(_compress(self.frequent))
        cached_keys = [
            pc.unique(part[KEY]) for part in _split_by_context(self.frequent, contexts)
        ]

        def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
            return map(_compress, _rebatch_entries(_iter_entries(batches)))

        def build_request(batch: pa.BinaryScalar) -> np.ndarray:
            uncached, event_keys = [], _decompress(batch)[KEY]
            for context, keys in enumerate(
                map(_sorted_distinct, contexts.keys(event_keys))
            ):
                keys = pc.filter(keys, pc.invert(pc.is_in(keys, cached_keys[context])))
                uncached.append(np.vstack([keys, np.full(len(keys), context)]))
            return np.hstack(uncached)

        def serve_requests(
            page: np.ndarray, requests: pa.ChunkedArray
        ) -> Iterator[np.ndarray]:
            starts, sizes = find_runs(page[KEY])
            keys = page[KEY].take(starts)
            num_contexts = len(contexts)
            cells = (
                np.repeat(np.arange(len(keys)) * num_contexts, sizes) + page[CONTEXT]
            )
            offsets = lengths_to_offsets(
                np.bincount(cells, minlength=len(keys) * num_contexts)
            )
            for request in map(_decompress, requests):
                key_indices = np.searchsorted(keys, request[KEY])
                is_known = np.searchsorted(keys, request[KEY], "right") > key_indices
                yield page.take(
                    _get_run_positions(
                        offsets,
                        (key_indices * num_contexts + request[CONTEXT])[is_known],
                    ),
                    axis=1,
                )

        def merge_counts(responses: Iterable[pa.BinaryScalar]) -> list[NextByteCounts]:
            parts = zip(
                *(
                    _split_by_context(_decompress(part), contexts)
                    for part in [frequent, *responses]
                )
            )
            return [NextByteCounts(np.hstack(context_parts)) for context_parts in parts]

        return self._join(
            events.table,
            serialize_batches,
            build_request,
            serve_requests,
            lambda batch, responses: func(_decompress(batch), merge_counts(responses)),
            schema,
        )

    def _join(
        self,
        rows: DataFrame,
        serialize_batches: Callable,
        build_request: Callable,
        serve_requests: Callable,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Join batches of ``rows`` to the counts they need and apply ``func``.

        ``serialize_batches`` packs the rows into batches, and ``build_request`` lists the entries
        a batch needs. ``serve_requests`` yields one matrix per request to a page, and ``func``
        receives each batch with its responses, sorted by page.
        """
        num_pages = self.pages
        empty_entries = self.frequent[:, :0].copy()

        def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"rows": [packed]})
                for packed in serialize_batches(batches)
            )

        def build_page_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in batches:
                for batch_id, request in zip(
                    record_batch["batch"], map(build_request, record_batch["rows"])
                ):
                    request = _partition_entries(request, request[KEY], num_pages)
                    yield request.add_column(
                        0, "asker", pa.repeat(batch_id, len(request))
                    )

        def serve_page_requests(requests: pa.Table, page: pa.Table) -> pa.Table:
            entries = np.hstack([empty_entries, *map(_decompress, page["counts"])])
            responses = pa.array(
                map(_compress, serve_requests(entries, requests["entries"])),
                pa.binary(),
            )
            return requests.select(["asker", "page"]).append_column(
                "entries", responses
            )

        def process_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
            return func(batch["rows"][0], responses.sort_by("page")["entries"])

        batches_df = rows.mapInArrow(batch_rows, "rows binary")
        batches_df = batches_df.select(
            F.monotonically_increasing_id().alias("batch"), "rows"
        )
        batches_df = materialize(batches_df, "batches")
        requests_by_page = batches_df.mapInArrow(
            build_page_requests, f"asker bigint, {PAGE_SCHEMA}"
        ).groupBy("page")
        counts_by_page = (
            self.table.select("page", "entries").toDF("home", "counts").groupBy("home")
        )
        responses_df = requests_by_page.cogroup(counts_by_page).applyInArrow(
            serve_page_requests, f"asker bigint, {PAGE_SCHEMA}"
        )
        batches_with_responses = batches_df.groupBy("batch").cogroup(
            responses_df.groupBy("asker")
        )
        return batches_with_responses.applyInArrow(process_batch, schema)
