"""Streaming encoder and decoder for byte-level BPE.

Whether two bytes end up in one token can depend on later bytes, but only through a chain of merges
of increasing rank. The merge list therefore has a lookahead beyond which no input changes a token
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers that many
bytes and emits the tokens before them, so its memory use is independent of the text length.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from array import array
from collections.abc import Iterable, Sequence

from landfall.llm.pieces import piece_splitter

# A piece (pre-token) is final once this many characters follow it.
PIECE_LOOKAHEAD = 2
# Trailing characters kept from an incomplete piece so the pattern finds the same end boundary.
PIECE_TAIL = 4

NO_MERGE = sys.maxsize
PIECE_CACHE_SIZE = 1 << 18
MAX_CACHED_PIECE_LENGTH = 32


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Printable ones, except space, map to themselves."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + index): byte for index, byte in enumerate(remapped)}


def compute_required_lookahead(
    merges: Iterable[tuple[int, int, int]], token_bytes: Sequence[bytes]
) -> int:
    """Return how many trailing bytes may be tokenised differently once more input arrives.

    ``merges`` are (left, right, merged) in rank order. ``lookaheads`` tracks how far from the end
    each token can start and still be unstable. If the right token of a merge is unstable, or lies
    past the end of the input, the left token is also unstable, whether merged or not.
    """
    lookaheads = [0] * len(token_bytes)
    used_ids = set()
    for left, right, merged in merges:
        if merged in used_ids:
            raise ValueError("a merge uses a token before the merge that makes it")
        used_ids.update((left, right))
        lookaheads[left] = max(
            lookaheads[left], lookaheads[right] + len(token_bytes[left])
        )
        lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
    return max(lookaheads, default=0)


class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges by rank and special token ids by text."""

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: dict[str, int],
    ) -> None:
        self.spellings = token_bytes
        self.special = special_tokens
        self.lookahead = compute_required_lookahead(merges, token_bytes)
        self.split = piece_splitter()
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        bytes_to_id = {
            token: id_
            for id_, token in enumerate(token_bytes)
            if id_ not in special_tokens.values()
        }
        self._byte_ids = [bytes_to_id[bytes([byte])] for byte in range(256)]

    @classmethod
    def from_json(cls, content: str | bytes) -> Vocabulary:
        """Load a plain byte-level BPE vocabulary from the ``tokenizers`` library's JSON format.

        Truncation, padding and post-processing settings are ignored.
        """
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or config["normalizer"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_bytes = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
        for token, id_ in (vocab | special_tokens).items():
            token_bytes[id_] = (
                token.encode()
                if token in special_tokens
                else bytes(map(alphabet.get, token))
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            token_bytes,
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            special_tokens,
        )

    def merge(self, window: bytes) -> list[int]:
        """Encode a short byte window as token ids, merging lowest rank first, leftmost on ties."""
        ids = [self._byte_ids[byte] for byte in window]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            index = ranks.index(min_rank)
            ids[index] = merged = self._merged[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], merged), NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, ids[index + 1]), NO_MERGE)
        return ids


class MergeWindow:
    """Tokenises one piece of any length, buffering little more than twice the lookahead."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.pending = vocabulary, b""

    def feed(self, data: bytes, final: bool) -> list[int]:
        """Return the token ids that later bytes cannot change, or all remaining if ``final``."""
        token_bytes = self.vocabulary.spellings
        lookahead = self.vocabulary.lookahead
        stable_ids: list[int] = []
        for start in range(0, len(data), lookahead + 1):
            self.pending += data[start : start + lookahead + 1]
            if len(self.pending) <= lookahead:
                continue
            consumed = 0
            for id_ in self.vocabulary.merge(self.pending):
                if consumed + len(token_bytes[id_]) + lookahead > len(self.pending):
                    break
                stable_ids.append(id_)
                consumed += len(token_bytes[id_])
            self.pending = self.pending[consumed:]
        if final:
            stable_ids += self.vocabulary.merge(self.pending)
            self.pending = b""
        return stable_ids


class _PieceCache(dict):
    """Bounded cache of packed token ids for complete pieces. Only short pieces are stored."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._window = MergeWindow(vocabulary)

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._window.feed(piece.encode(), final=True)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= PIECE_CACHE_SIZE:
                # Evict the newest entries, since frequent pieces tend to appear early.
                for _ in range(len(self) // 4):
                    self.popitem()
            self[piece] = packed_ids
        return packed_ids


class StreamingEncoder:
    """Encodes arbitrarily chunked text as token ids. Reusable after a ``final`` chunk.

    Text passes through three bounded buffers: one for a possible special token prefix, one for the
    tail of the last piece, and the merge window.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._special = vocabulary.special
        self._pieces_of = vocabulary.split
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._special_lookahead = max(map(len, self._special), default=1) - 1
        self._whole = _PieceCache(vocabulary)
        self._window = MergeWindow(vocabulary)
        self._unsearched = self._unsplit = ""
        self._within_piece = False

    @property
    def held(self) -> int:
        """The number of bytes buffered but not yet emitted."""
        return len((self._unsearched + self._unsplit).encode()) + len(
            self._window.pending
        )

    def feed(self, chunk: str, final: bool = False) -> array:
        """Return the token ids that later text cannot change, or all remaining if ``final``."""
        ids = array("i")
        text = self._unsearched + chunk
        consumed = 0
        stable_end = len(text) if final else len(text) - self._special_lookahead
        for match in self._special_pattern.finditer(text):
            if match.start() >= stable_end:
                break
            self._split(text[consumed : match.start()], True, ids)
            ids.append(self._special[match[0]])
            consumed = match.end()
        stable_end = max(stable_end, consumed)
        self._split(text[consumed:stable_end], final, ids)
        self._unsearched = text[stable_end:]
        return ids

    def _split(self, text: str, final: bool, ids: array) -> None:
        pieces = self._pieces_of(self._unsplit + text)
        remainder = ""
        while pieces and not final and len(remainder) < PIECE_LOOKAHEAD:
            remainder = pieces.pop() + remainder
        if pieces and self._within_piece:
            ids.extend(self._window.feed(pieces.pop(0).encode(), final=True))
            self._within_piece = False
        ids.frombytes(b"".join(map(self._whole.__getitem__, pieces)))

        head, self._unsplit = remainder[:-PIECE_TAIL], remainder[-PIECE_TAIL:]
        if head:
            ids.extend(self._window.feed(head.encode(), final=False))
            self._within_piece = True


class StreamingDecoder:
    """Decodes arbitrarily chunked token ids to text. Reusable after a ``final`` chunk.

    Its only state is ``pending``, which buffers up to three bytes of an incomplete character.
    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spelling_of = dict(enumerate(vocabulary.spellings)).get
        self.pending = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Decode ``ids`` and return the characters they complete."""
        data = self.pending + b"".join(filter(None, map(self._spelling_of, ids)))
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text
