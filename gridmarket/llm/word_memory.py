"""A fixed-size, per-worker cache of values computed for recently seen words."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gridmarket.llm.batches import from_byte_buffer, to_byte_buffer

N_CACHE_SETS = 250_000

_SLOTS_PER_SET = 4
# A field stores a word or value as a one-byte prefix (length + 1), the data, and zero padding. Empty fields are all zero.
_FIELD_BYTES = 24
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=_FIELD_BYTES // 4, dtype=np.uint64
)


class WordCache:
    """A set-associative LRU cache from binary words to binary values, using 52 bytes and no Python objects per entry.

    Each word hashes to a set of four slots and evicts the least recently used entry, so the cache adapts as the
    corpus vocabulary shifts. Keys are compared in full, so hash collisions affect performance but never results.
    Words or values that exceed the field size are not cached and are recomputed on every call.
    """

    def __init__(self, n_sets: int = N_CACHE_SETS) -> None:
        self._words, self._values = np.zeros(
            (2, n_sets, _SLOTS_PER_SET, _FIELD_BYTES), np.uint8
        )
        self._last_call = np.zeros((n_sets, _SLOTS_PER_SET), np.uint32)
        self._n_calls = 0

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the equivalent of ``compute(words)``, passing only the cache misses to ``compute``."""
        self._n_calls += 1
        keys = _encode_fields(words)
        set_ids = (keys.view(np.uint32) @ _HASH_MULTIPLIERS >> np.uint64(32)) % len(
            self._words
        )
        differences = (
            self._words.view(np.uint64)[set_ids] ^ keys.view(np.uint64)[:, None]
        )
        matches = (reduce(np.bitwise_or, differences.T) == 0) & (keys[:, 0] > 0)
        is_hit = matches.any(axis=0)
        slots = set_ids[is_hit], matches.argmax(axis=0)[is_hit]
        cached, self._last_call[slots] = (
            _decode_fields(self._values[slots]),
            self._n_calls,
        )

        computed = compute(words.filter(~is_hit)).cast(pa.large_binary())
        self._store(set_ids[~is_hit], keys[~is_hit], _encode_fields(computed))
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(indices)

    def _store(self, set_ids: np.ndarray, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert at most one entry per set, so a burst of rare words cannot evict a whole set in one call."""
        cacheable = np.flatnonzero((keys[:, 0] > 0) & (values[:, 0] > 0))
        set_ids, first_indices = np.unique(set_ids[cacheable], return_index=True)
        slots = (set_ids, self._last_call[set_ids].argmin(axis=1))
        selected = cacheable[first_indices]
        self._words[slots], self._values[slots], self._last_call[slots] = (
            keys[selected],
            values[selected],
            self._n_calls,
        )


def _encode_fields(values: pa.Array) -> np.ndarray:
    """Encode each value as a fixed-width field. Oversized values produce an empty field."""
    data, offsets = to_byte_buffer(values)
    sizes = np.where(np.diff(offsets) < _FIELD_BYTES, np.diff(offsets) + 1, 0).astype(
        np.uint8
    )
    fields = sliding_window_view(np.pad(data, (1, _FIELD_BYTES)), _FIELD_BYTES)[
        offsets[:-1]
    ]
    fields *= np.arange(_FIELD_BYTES, dtype=np.uint8) < sizes[:, None]
    fields[:, 0] = sizes
    return fields


def _decode_fields(fields: np.ndarray) -> pa.Array:
    is_payload = np.arange(1, _FIELD_BYTES, dtype=np.uint8) < fields[:, :1]
    return from_byte_buffer(
        fields[:, 1:][is_payload],
        np.append(0, np.cumsum(fields[:, 0] - 1, dtype=np.int64)),
    )
