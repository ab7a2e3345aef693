"""Aggregate counts of 64-bit keys across blocks and return results for each block's own keys.

This combines a group-by and a join on packed arrays. Keys must be uniformly distributed and are
range-partitioned into shards. A block sends each shard one request row with its keys in that range
and receives one reply row with values in the same order. Even a hot key is sent once per block.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import lengths_to_bounds, find_run_bounds
from tillworks.llm.frames import Columns

REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
REPLY_KEY_SCHEMA = "asking_block bigint, shard bigint"

_KEYS_PER_SHARD = 1 << 21


def estimate_shard_count(keys: int) -> int:
    """Return enough shards for each to fit in a task, given the total number of keys sent."""
    return keys // _KEYS_PER_SHARD + 1


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle followed by zstd."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    header = bytes([downcast.itemsize]) + len(downcast).to_bytes(4)
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    width, size = data[0], int.from_bytes(data[1:5])
    planes = np.frombuffer(
        pa.decompress(data[5:], width * size, "zstd", asbytes=True), np.uint8
    )
    return planes.reshape(width, size).T.ravel().view(f"u{width}").astype(np.uint64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode sorted integers for better compression, then ``pack`` them."""
    return pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(unpack(packed))


def build_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> Columns:
    """Build ``REQUEST_SCHEMA`` rows from a block's sorted, distinct keys."""
    shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
    bounds = find_run_bounds(shard_ids)
    return {
        "block": np.full(len(bounds) - 1, block),
        "shard": shard_ids[bounds[:-1]],
        "keys": [pack_sorted(keys[start:end]) for start, end in pairwise(bounds)],
        "counts": [pack(counts[start:end]) for start, end in pairwise(bounds)],
    }


class Shard:
    """All requests sent to one shard. Totals and reply values have one entry per distinct key."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        keys = [unpack_sorted(packed) for packed in rows["keys"]]
        self._bounds = lengths_to_bounds([len(request_keys) for request_keys in keys])
        keys, self._places = np.unique(np.concatenate(keys), return_inverse=True)
        self._size = len(keys)

    def totals(self, rows: np.ndarray) -> np.ndarray:
        """Sum the counts per key over the requests at the given row indices."""
        totals = np.zeros(self._size, np.uint64)
        for row in rows:
            totals[self._asked_by(row)] += unpack(self._rows["counts"][row])
        return totals

    def replies(self, rows: np.ndarray, **value_columns: np.ndarray) -> pa.Table:
        """Build a reply per given request: ``REPLY_KEY_SCHEMA`` columns plus its keys' values."""
        key_columns = {
            "asking_block": self._rows["block"],
            "shard": self._rows["shard"],
        }
        replies = pa.table(key_columns).take(rows)
        for name, values in value_columns.items():
            parts = [pack(values[self._asked_by(row)]) for row in rows]
            replies = replies.append_column(name, pa.array(parts, pa.binary()))
        return replies

    def _asked_by(self, row: int) -> np.ndarray:
        return self._places[self._bounds[row] : self._bounds[row + 1]]


def extract_reply_values(replies: pa.Table, name: str) -> np.ndarray:
    """Unpack one column of a block's replies in key order, skipping nulls."""
    parts = replies.select(["shard", name]).drop_null().sort_by("shard")[name]
    return np.concatenate([np.empty(0, np.uint64), *map(unpack, parts)])
