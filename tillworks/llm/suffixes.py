"""Find and remove duplicate passages using word-level sparse suffix arrays.

A window is ``min_words`` consecutive words. Its anchor is the start of its minimizer: the seed (a
short word n-gram) with the lowest hash. The choice depends only on content, so identical windows
have their anchors at the same offset, and comparing only the suffixes that start at anchors finds
every duplicate window. About twenty adjacent windows share an anchor and together form its context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm import arrays
from tillworks.llm.frames import Columns
from tillworks.llm.texts import (
    Runs,
    tokenize_and_hash,
    in_word,
    find_runs,
    hash_word_spans,
)

_POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Windows:
    min_words: int
    seed_words: int

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("a seed has at least one word, and no more than a passage")

    @property
    def _seeds(self) -> int:
        """Number of seeds per window."""
        return self.min_words - self.seed_words + 1

    def _starts(self, words: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every window."""
        counts = np.maximum(words.counts - self.min_words + 1, 0)
        return arrays.concat_ranges(words.bounds[:-1], counts), arrays.get_segment_ids(
            arrays.lengths_to_bounds(counts)
        )

    def anchors(self, documents: pa.RecordBatch) -> Columns:
        """Return each anchor's ``seed``, context byte range and preceding word count (``lead``).

        Contexts are deduplicated within each text; otherwise a text that repeats one word would
        have an anchor at every word. ``cut`` recovers the other occurrences.
        """
        hashes, words = tokenize_and_hash(documents["text"])
        span_hashes = arrays.SpanHashes(hashes)
        positions = np.arange(len(hashes) - self.seed_words + 1)
        seeds = span_hashes.of(positions, positions + self.seed_words)
        minimizers = _compute_sliding_minima(
            seeds & ~_POSITION_MASK | positions.astype(np.uint64), self._seeds
        )

        starts, text_idx = self._starts(words)
        anchor_pos = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        run_bounds = arrays.find_run_bounds(anchor_pos)
        first, end = (
            starts[run_bounds[:-1]],
            starts[run_bounds[1:] - 1] + self.min_words,
        )
        anchor_pos, text_idx = anchor_pos[run_bounds[:-1]], text_idx[run_bounds[:-1]]
        _, unique_idx = np.unique(
            span_hashes.of(first, end) + text_idx.astype(np.uint64), return_index=True
        )
        anchor_pos, text_idx, first, end = (
            values[np.sort(unique_idx)] for values in (anchor_pos, text_idx, first, end)
        )
        return {
            "id": documents["id"].take(text_idx),
            "version": documents["version"].take(text_idx),
            "seed": seeds[anchor_pos].view(np.int64),
            "offset": words.starts[first]
            - arrays.get_bytes_and_bounds(documents["text"])[1][text_idx],
            "length": words.ends[end - 1] - words.starts[first],
            "lead": anchor_pos - first,
        }

    def repeats(self, anchors: pa.RecordBatch) -> Columns:
        """Find runs of windows that also occur in a document with a lower id.

        Each run has a byte ``offset`` and a count of ``windows``. An anchor flagged ``is_split`` may
        have matches in other blocks, so its windows that are not duplicates within this block are
        also returned, one per row, with a ``digest`` for deduplicating them across blocks.
        """
        data, bounds = arrays.get_bytes_and_bounds(anchors["context"])
        word_mask = in_word(data)
        words = find_runs(word_mask, bounds)
        tokens = arrays.to_binary_array(
            data[word_mask], arrays.lengths_to_bounds(words.lengths)
        )
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        doc_ids = anchors["id"].to_numpy()
        is_duplicate = self._compare(
            token_ids + 1, words, anchors["lead"].to_numpy(), doc_ids
        )

        starts, anchor_idx = self._starts(words)
        runs = find_runs(is_duplicate, arrays.find_run_bounds(anchor_idx))
        is_split = anchors["is_split"].to_numpy(zero_copy_only=False)
        unresolved = np.flatnonzero(is_split[anchor_idx] & ~is_duplicate)
        digests = pa.nulls(len(runs.starts), pa.binary())
        if len(unresolved):
            digests = pa.concat_arrays(
                [digests, self._digests(encoded, starts[unresolved])]
            )

        window_idx = np.concatenate([runs.starts, unresolved])
        rows = anchor_idx[window_idx]
        return {
            "id": doc_ids[rows],
            "version": anchors["version"].take(rows),
            "offset": anchors["offset"].to_numpy()[rows]
            + words.starts[starts[window_idx]]
            - bounds[rows],
            "windows": np.concatenate([runs.lengths, np.ones_like(unresolved)]),
            "digest": digests,
        }

    def _compare(
        self,
        symbols: np.ndarray,
        words: Runs,
        words_before: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Flag the windows of each context that also occur in a document with a lower id.

        Anchors are sorted twice: by the words starting at the anchor, and by the words before it.
        Two anchors share a window if their common prefixes in the two orders are at least as long
        as the window's right and left parts, respectively.
        """
        anchor_pos = words.bounds[:-1] + words_before
        words_after = words.counts - words_before
        right = _SuffixArray(symbols, anchor_pos, words_after, self.min_words)
        left = _SuffixArray(
            symbols[::-1], len(symbols) - anchor_pos, words_before, self._seeds
        )
        window_bounds = arrays.lengths_to_bounds(words.counts - self.min_words + 1)
        is_duplicate = np.zeros(window_bounds[-1], bool)
        for left_len in range(self._seeds):
            right_len = self.min_words - left_len
            rows = np.flatnonzero(
                (words_before >= left_len) & (words_after >= right_len)
            )
            window_keys = (
                right.classes(right_len)[rows] * len(doc_ids)
                + left.classes(left_len)[rows]
            )
            _, group_ids = np.unique(window_keys, return_inverse=True)
            min_doc_ids = np.full(len(rows), doc_ids.max())
            np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
            is_duplicate[window_bounds[rows] + words_before[rows] - left_len] = (
                doc_ids[rows] > min_doc_ids[group_ids]
            )
        return is_duplicate

    def _digests(self, words: pa.DictionaryArray, starts: np.ndarray) -> pa.Array:
        data, bounds = arrays.get_bytes_and_bounds(words.dictionary)
        hashes = hash_word_spans(data, bounds[:-1], bounds[1:])[
            words.indices.to_numpy()
        ]
        halves = [
            arrays.SpanHashes(variant).of(starts, starts + self.min_words)
            for variant in (hashes, arrays.splitmix64_finalize(hashes))
        ]
        return arrays.rows_to_binary_array(np.column_stack(halves))

    def cut(self, rows: pa.StructArray) -> Columns:
        """Remove the words in ``repeats``, and their trailing whitespace, from each ``text``."""
        data, bounds = arrays.get_bytes_and_bounds(rows.field("text"))
        hashes, words = tokenize_and_hash(rows.field("text"))
        starts, text_idx = self._starts(words)
        keys = arrays.SpanHashes(hashes).of(starts, starts + self.min_words)
        keys += text_idx.astype(np.uint64)

        repeats = rows.field("repeats")
        offsets, counts = (field.to_numpy() for field in repeats.flatten().flatten())
        positions = offsets + np.repeat(
            bounds[:-1], repeats.value_lengths().fill_null(0).to_numpy()
        )
        window_idx = arrays.concat_ranges(
            np.searchsorted(words.starts[starts], positions), counts
        )
        duplicate_starts = starts[
            pc.is_in(keys, pa.array(keys[window_idx])).to_numpy(zero_copy_only=False)
        ]

        is_removed = _build_coverage_mask(
            duplicate_starts, duplicate_starts + self.min_words, len(hashes)
        )
        removed_runs = find_runs(is_removed, words.bounds)
        run_text_idx = arrays.get_segment_ids(removed_runs.bounds)
        span_starts = words.starts[removed_runs.starts]
        span_ends = np.minimum(
            np.append(words.starts, len(data))[removed_runs.ends],
            bounds[run_text_idx + 1],
        )
        output_lengths = np.diff(bounds) - arrays.reduce_segments(
            np.add, span_ends - span_starts, removed_runs.bounds
        )
        output_data = data[~_build_coverage_mask(span_starts, span_ends, len(data))]

        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        span_starts, span_ends, text_starts = (
            pos - np.searchsorted(continuations, pos)
            for pos in (span_starts, span_ends, bounds[run_text_idx])
        )
        spans = arrays.to_struct_array(
            start=span_starts - text_starts, end=span_ends - text_starts
        )
        return {
            "rest": arrays.to_binary_array(
                output_data, arrays.lengths_to_bounds(output_lengths)
            ),
            "removed_words": arrays.reduce_segments(
                np.add, removed_runs.lengths, removed_runs.bounds
            ),
            "removed_spans": arrays.to_list_array(spans, removed_runs.bounds),
        }


class _SuffixArray:
    """Sparse suffix array over positive symbols, with a longest common prefix (LCP) array."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
    ):
        prefixes = sliding_window_view(np.pad(symbols, (0, depth)), depth)[starts]
        prefixes *= np.arange(depth) < lengths[:, None]
        self._order = np.argsort(prefixes.astype(">u4").view(f"S{4 * depth}").ravel())
        sorted_prefixes = prefixes[self._order]
        mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per suffix, shared by those with the same first ``length`` symbols."""
        classes = np.zeros(len(self._order), np.int64)
        classes[self._order[1:]] = np.cumsum(self._common < length)
        return classes


def _compute_sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    shift = width // 2
    partial_minima = _compute_sliding_minima(values, width - shift)
    return np.minimum(partial_minima[:-shift], partial_minima[shift:])


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of positions covered by any span. Starts must be unique, as must ends."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
