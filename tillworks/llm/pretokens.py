r"""Vectorised pre-tokenization: split texts into the words that byte-level BPE encodes separately.

The words are any added tokens that appear literally in a text and, between those, the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tillworks.llm.arrays import to_binary_array, get_bytes_and_bounds
from tillworks.llm.texts import to_code_points

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@cache
def character_classes() -> np.ndarray:
    """Return each code point's class according to ``tokenizers``, as Unicode versions differ."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.zeros(code_points[-1] + 1, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        classes[to_code_points(pa.array([members]))[0]] = char_class
    return classes


class WordSplitter:
    def __init__(self, classes: np.ndarray, added_tokens: Collection[str]):
        self._classes = classes
        self._added = sorted(added_tokens, key=len, reverse=True)

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all words, and each text's bounds within it."""
        code_points, bounds = to_code_points(texts)
        added_spans = list(self._added_spans(texts, bounds))
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = is_boundary[np.array(added_spans, np.int64)] = True
        is_word_start = self._openings(code_points, is_boundary)
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False

        data, _ = get_bytes_and_bounds(texts)
        starts = np.flatnonzero(is_word_start)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return to_binary_array(data, byte_offsets[starts]), np.searchsorted(
            starts, bounds
        )

    def _added_spans(
        self, texts: pa.Array, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        matching_rows = (
            pc.indices_nonzero(pc.match_substring(texts, token))
            for token in self._added
        )
        for row in {row for rows in matching_rows for row in rows.to_pylist()}:
            for match in re.finditer(
                "|".join(map(re.escape, self._added)), texts[row].as_py()
            ):
                yield bounds[row] + match.start(), bounds[row] + match.end()

    def _openings(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of word starts. Words never cross a text or added-token boundary."""
        classes = self._classes.take(code_points)
        is_word_start = is_boundary.copy()
        class_changes = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
        # Split off the last character of a whitespace run. A space attaches to the next word.
        is_word_start[:-2] |= class_changes & (classes[:-1] == _SPACE)
        is_word_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        return is_word_start
