"""Vectorized word tokenization for a block of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import SpanHashes, lengths_to_bounds, get_bytes_and_bounds

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Character classes. MARK and above can be part of a natural-language word.
OTHER, PUNCTUATION, MARK, LETTER, CAPITAL = range(5)

# Unicode has no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x34000
# Polynomial hashes modulo a power of two collide on certain strings that are longer than this.
_LONG_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class Runs:
    """Start and end offsets of runs in a flat array, and the bounds of each text's runs."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """Number of runs in each text."""
        return np.diff(self.bounds)


def find_runs(labels: np.ndarray, bounds: np.ndarray) -> Runs:
    """Find maximal runs of the same nonzero label, split at text boundaries."""
    is_edge = np.ones(len(labels) + 1, bool)
    np.not_equal(labels[1:], labels[:-1], out=is_edge[1:-1])
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    nonzero_runs = np.flatnonzero(labels[edges[:-1]])
    starts = edges[nonzero_runs]
    return Runs(starts, edges[nonzero_runs + 1], np.searchsorted(starts, bounds))


def in_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match ``WORD_PATTERN``."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_word_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hashes = SpanHashes(data).of(starts, ends)
    for word_idx in np.flatnonzero(ends - starts > _LONG_WORD_THRESHOLD):
        digest = blake2b(
            data[starts[word_idx] : ends[word_idx]], digest_size=8
        ).digest()
        hashes[word_idx] = int.from_bytes(digest)
    return hashes


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, Runs]:
    """Split texts into words and return their hashes and offsets in the flat byte buffer."""
    data, bounds = get_bytes_and_bounds(texts)
    words = find_runs(in_word(data), bounds)
    return hash_word_spans(data, words.starts, words.ends), words


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the bounds of each text within it."""
    data, _ = get_bytes_and_bounds(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    return code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


@dataclass(frozen=True)
class CodePointTables:
    """Lookup tables indexed by code point. Access them with ``take(code_points, mode="clip")``."""

    kinds: np.ndarray
    lower_case: np.ndarray


@cache
def unicode_alphabet() -> CodePointTables:
    """Build the lookup tables once on the driver; they are serialized to tasks with the models."""
    characters = list(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
    class_by_category = {"L": LETTER, "M": MARK, "P": PUNCTUATION, "S": PUNCTUATION}
    char_classes = [
        CAPITAL if category == "Lu" else class_by_category.get(category[0], OTHER)
        for category in map(unicodedata.category, characters)
    ]
    lower_case = [ord(character.lower()[0]) for character in characters]
    return CodePointTables(
        np.array(char_classes, np.uint8), np.array(lower_case, np.uint32)
    )
