"""Pre-tokenization: splitting text into the pieces that byte-level tokenizers never merge across."""

from __future__ import annotations

import re
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# The byte-level pre-tokenizer pattern, with L for letters, N for numbers and S for whitespace.
PIECE_PATTERN = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\p{White_Space}"}

BMP_SIZE = 1 << 16


@dataclass(frozen=True)
class PieceSplitter:
    """Splits any Unicode text, with a fast path for text within the Basic Multilingual Plane."""

    full: re.Pattern
    basic: re.Pattern

    def __call__(self, text: str) -> list[str]:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic if is_bmp else self.full).findall(text)


def _format_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def piece_splitter() -> PieceSplitter:
    """Build a splitter that matches the ``tokenizers`` library on every character.

    Libraries use different Unicode versions, so characters that are unassigned in ``unicodedata``
    are checked against ``tokenizers`` directly.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def is_known(character: str) -> bool:
        is_unassigned = unicodedata.category(character) == "Cn"
        return (
            not is_unassigned
            or len(pre_tokenizer.pre_tokenize_str(f"!{character}")) > 1
        )

    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    class_members = {
        name: np.fromiter(
            map(ord, filter(is_known, regex.findall(pattern, all_characters))), np.int64
        )
        for name, pattern in CHARACTER_CLASSES.items()
    }

    def compile_pattern(limit: int) -> re.Pattern:
        classes = {
            name: _format_regex_ranges(code_points[code_points < limit])
            for name, code_points in class_members.items()
        }
        return re.compile(PIECE_PATTERN.format(**classes))

    return PieceSplitter(
        compile_pattern(len(all_characters)), compile_pattern(BMP_SIZE)
    )
