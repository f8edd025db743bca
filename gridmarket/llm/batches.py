"""NumPy and Arrow helpers for Python workers. They process one bounded slice of rows at a time."""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
MAX_CACHED_WORD_LENGTH = 40

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already configures a limit.

    By default a text batch can reach tens of megabytes, and each task holds several off-heap copies of it.
    DataFrames are evaluated lazily, so the setting must remain in place afterwards. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``[start, end)`` ranges whose total cost, excluding the last item, is below ``budget``."""
    if len(costs):
        preceding_costs = np.cumsum(costs) - costs
        yield from pairwise(
            [
                *np.flatnonzero(run_start_mask(preceding_costs // budget)).tolist(),
                len(costs),
            ]
        )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a few megabytes each. Texts are never split, and nulls become empty strings."""
    texts = texts.fill_null("")
    for start, end in chunk_by_cost(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 64, SLICE_BYTES
    ):
        yield texts.slice(start, end - start)


def iter_keyed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield ``(keys, texts)`` slices from batches with a key and a text column, split by ``iter_text_slices``."""
    for keys, texts in (batch.columns for batch in batches):
        for text_slice in iter_text_slices(texts):
            yield keys[: len(text_slice)], text_slice
            keys = keys[len(text_slice) :]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the ranges of ``data`` between consecutive ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and 0-based position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def remembered[K, V](
    memory: dict[K, V],
    capacity: int,
    words: Collection[K],
    compute: Callable[[list[K]], Sequence[V]],
) -> list[V]:
    """Look up distinct ``words`` in the ``memory`` cache, calling ``compute`` only for cache misses.

    Long words are evicted immediately. A cache over ``capacity`` evicts its newest entries first, since frequent words
    tend to be cached early.
    """
    for _ in range(len(memory) - capacity):
        memory.popitem()
    if cache_misses := [word for word in words if word not in memory]:
        memory.update(zip(cache_misses, compute(cache_misses), strict=True))
    values = list(map(memory.__getitem__, words))
    for word in cache_misses:
        if len(word) > MAX_CACHED_WORD_LENGTH:
            del memory[word]
    return values


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored in one contiguous buffer, with ASCII letters lowercased and a space after each word."""

    data: bytes
    word_bounds: (
        np.ndarray
    )  # Word i and its trailing space are data[word_bounds[i] : word_bounds[i + 1]].
    text_bounds: (
        np.ndarray
    )  # Text j spans the word indices [text_bounds[j], text_bounds[j + 1]).

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenize texts on any of the ASCII ``separators``, which must include the space character."""
        raw_bytes, offsets = to_byte_buffer(texts)
        delimited = np.insert(raw_bytes, offsets[1:], ord(" ")).tobytes()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = np.frombuffer(delimited.translate(translation_table), np.uint8)
        keep_mask = normalized != ord(" ")
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = normalized[keep_mask]
        word_bounds = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
        return cls(
            data.tobytes(),
            word_bounds,
            np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_bounds)

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the space-joined words for each ``[start, end)`` range of word indices."""
        data = self.data
        byte_starts = self.word_bounds[start_indices].tolist()
        byte_ends = (self.word_bounds[end_indices] - 1).tolist()
        return [
            data[start:stop] for start, stop in zip(byte_starts, byte_ends, strict=True)
        ]
