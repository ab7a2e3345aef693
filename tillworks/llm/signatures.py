"""MinHash signatures of word shingles, and a sequential Bayesian test to prune candidate pairs.

The test compares two signatures batch by batch. After each batch it drops the pair if the posterior
probability that the similarity reaches the threshold is below the chosen miss probability. Most
false positives are thus pruned after one batch. See Satuluri and Parthasarathy, "Bayesian locality
sensitive hashing for fast similarity search", VLDB 2012.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import arrays
from tillworks.llm.frames import Columns
from tillworks.llm.texts import tokenize_and_hash

_BATCH_SIZE = 40
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words`` consecutive words have a
    Jaccard similarity of at least ``threshold``. A pair at exactly the default threshold shares no
    band with probability 2e-5; at a similarity of 0.8 that is 1e-7. ``miss_probability`` is split
    evenly across the batches of the sequential test.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_hashes: int = 5
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each shingle set's size, 128-bit digest, and signature (one byte per MinHash)."""
        shingles, bounds = self.distinct_shingles(texts)
        digest_halves = np.column_stack(
            [shingles, arrays.splitmix64_finalize(shingles)]
        )
        shingles32 = shingles.astype(np.uint32)
        factors = arrays.splitmix64_finalize(
            np.arange(1, self.hashes + 1, dtype=np.uint64)
        ).astype(np.uint32)
        minhashes = [
            arrays.reduce_segments(np.minimum, shingles32 * odd_factor, bounds)
            for odd_factor in factors | 1
        ]
        signatures = arrays.splitmix64_finalize(
            np.column_stack(minhashes).astype(np.uint64)
        ).astype(np.uint8)
        return {
            "n_shingles": np.diff(bounds),
            "digest": arrays.rows_to_binary_array(
                arrays.reduce_segments(np.add, digest_halves, bounds)
            ),
            "signature": arrays.rows_to_binary_array(signatures),
        }

    def distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in a flat array, with per-text bounds."""
        hashes, words = tokenize_and_hash(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        bounds = arrays.lengths_to_bounds(counts)
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        text_idx = arrays.get_segment_ids(bounds)
        ends = np.minimum(starts + self.shingle_words, words.bounds[text_idx + 1])
        shingles = arrays.SpanHashes(hashes).of(starts, ends)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        distinct_idx = arrays.find_run_bounds(text_idx, shingles)[:-1]
        return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of hashes compared.

        Under a uniform prior, m matches out of n give the match probability a posterior of
        Beta(m + 1, n - m + 1). Its mass above p equals the probability of at most m successes in
        n + 1 trials with success probability p.
        """
        # Different MinHash values collide in one byte with probability 1/256.
        p = self.threshold + (1 - self.threshold) / 256
        batch_ends = [*range(_BATCH_SIZE, self.hashes, _BATCH_SIZE), self.hashes]
        min_matches = {}
        for n in batch_ends:
            pmf = [comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)]
            min_matches[n] = int(
                np.searchsorted(np.cumsum(pmf), self.miss_probability / len(batch_ends))
            )
        return min_matches

    def survivors(self, tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the candidate pairs that pass the sequential test, as 2 x N arrays of row indices.

        Two rows in a tile are candidates if both their ``side`` and their ``component`` differ and
        the tile's band is the first in which their signatures match. A pair is therefore emitted
        for only one band.
        """
        signatures = arrays.get_bytes_and_bounds(tiles["signature"])[0].reshape(
            -1, self.hashes
        )
        band_keys = signatures.view(f"S{self.band_hashes}")
        tile, band, side, component = (
            tiles[name].to_numpy() for name in ("tile", "band", "side", "component")
        )
        for a, b in _iter_tile_pairs(arrays.find_run_bounds(tile)):
            pairs = np.stack([a, b])[
                :, (side[a] != side[b]) & (component[a] != component[b])
            ]
            a, b = pairs = self._sequential_test(signatures, pairs)
            yield pairs[:, (band_keys[a] == band_keys[b]).argmax(axis=1) == band[a]]

    def _sequential_test(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        matches, start = 0, 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches = matches + (batch[pairs[0]] == batch[pairs[1]]).sum(
                axis=1, dtype=np.int16
            )
            is_candidate = matches >= min_matches
            pairs = pairs[:, is_candidate]
            matches = matches[is_candidate]
            start = end
        return pairs

    def shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def holds_for(self, left: set, right: set) -> bool:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        shared, (numerator, denominator) = len(left & right), self._ratio
        return shared > 0 and shared * denominator >= numerator * (
            len(left) + len(right) - shared
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()


def _iter_tile_pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all row pairs (i, j) with i < j within each tile, in bounded batches."""
    rows = np.arange(bounds[-1])
    pair_counts = bounds[arrays.get_segment_ids(bounds) + 1] - rows - 1
    batch_bounds = arrays.find_run_bounds(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)
    for batch in np.split(rows, batch_bounds[1:-1]):
        yield np.repeat(batch, pair_counts[batch]), arrays.concat_ranges(
            batch + 1, pair_counts[batch]
        )
