"""Training shards: token ids packed by best-fit decreasing and written as binary matrices (Ding et al., 2024).

Pieces are hash-partitioned into shards by id, which also mixes sources and spreads long documents and duplicates
across shards. Each shard is packed independently and saved as one NumPy ``.npz`` file with these arrays:

- ``input_ids``: shape (sequences, capacity), padded with the end-of-document id.
- ``position_ids``: the same shape; positions restart at 0 for each segment and are 0 in the padding.
- ``segment_bounds``: sequence ``i`` contains the segments from ``segment_bounds[i]`` up to ``segment_bounds[i + 1]``.
- ``cu_seqlens``: the cumulative length of the sequence at the end of each segment.
- ``doc_ids``, ``has_doc_id``, ``pieces``: the source document and piece of each segment.
"""

import io
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.batches import from_byte_buffer
from gridmarket.llm.corpus import text_or_empty
from gridmarket.llm.files import (
    group_by_output_file,
    prepare_output_folder,
    estimate_file_count,
    publishing,
    read_files,
    write_manifest,
)
from gridmarket.llm.tokens import Encoding, tokenize_documents

CAPACITY = 2048
SHARD_TEXT_BYTES = 16 << 20

_MANIFEST_SCHEMA = "file string, n_sequences long, n_segments long, n_tokens long"
_SEQUENCE_SCHEMA = (
    "file string, sequence int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, pieces array<int>"
)
_SEQUENCE_BATCH_SIZE = 512


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    capacity: int = CAPACITY,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize, pack and write all documents to a new folder, and return the shard manifest.

    Only documents longer than ``capacity`` are split, and no tokens are dropped. Each shard holds the tokens of about
    ``shard_text_bytes`` of text, which bounds task memory. Null or empty text yields only the end-of-document id.
    Duplicate rows and rows with a null id are written like any other, and other columns are ignored. Pieces of equal
    length are packed in id order. Empty input produces no shards. The output does not depend on input partitioning.
    """
    uri = prepare_output_folder(docs.sparkSession, folder)
    n_shards = estimate_file_count(
        docs, F.octet_length(text_or_empty()) + 64, shard_text_bytes
    )
    pack = partial(
        _build_shard_arrays,
        capacity=capacity,
        dtype=encoding.dtype,
        fill_id=encoding.end_id,
    )

    def write_shard(pieces: pa.Table) -> pa.Table:
        file_name = f"shard-{pieces['file_no'][0].as_py():08d}.npz"
        arrays = pack(pieces)
        with publishing(uri, file_name) as stream:
            _save_npz(stream, arrays)
        counts = {"n_sequences": len(arrays["input_ids"]), "n_segments": len(pieces)}
        return pa.Table.from_pylist(
            [
                {
                    "file": file_name,
                    **counts,
                    "n_tokens": pc.sum(pieces["length"]).as_py(),
                }
            ]
        )

    shards = group_by_output_file(
        tokenize_documents(docs, encoding, capacity).drop("start"),
        n_shards,
        "doc_id",
        "piece",
    )
    return write_manifest(shards.applyInArrow(write_shard, _MANIFEST_SCHEMA), folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in a folder, returning one row per packed sequence.

    ``input_ids`` and ``position_ids`` are the raw little-endian rows of the two matrices. ``cu_seqlens`` runs from 0 to
    the number of non-padding tokens, and ``doc_ids`` and ``pieces`` identify the segments between its entries.
    """
    return read_files(spark, folder, "shard-*.npz").mapInArrow(
        _read_sequences, _SEQUENCE_SCHEMA
    )


class OpenSequences:
    """Open sequences indexed by remaining capacity, with a segment tree for O(log capacity) best-fit lookup.

    Leaf ``r`` stores ``r`` while any sequence has exactly ``r`` free positions. Internal nodes store the maximum of
    their subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, remaining: int) -> None:
        """Add a sequence with ``remaining`` free positions."""
        self._by_room[remaining].append(sequence)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._n_leaves
        sequence = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return sequence, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._n_leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node = node // 2


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield ``(sequence, offset)`` for each length, using the fullest sequence that fits it or opening a new one."""
    open_sequences = OpenSequences(capacity)
    n_opened = 0
    for length in lengths:
        sequence, remaining = open_sequences.take_tightest(length) or (
            n_opened,
            capacity,
        )
        n_opened = max(n_opened, sequence + 1)
        open_sequences.put(sequence, remaining - length)
        yield sequence, capacity - remaining


def _build_shard_arrays(
    pieces: pa.Table, capacity: int, dtype: str, fill_id: int
) -> dict[str, np.ndarray]:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "ids")),
        ]
    )
    lengths = pieces["length"].to_numpy()
    sequences, offsets = np.array(list(pack_best_fit(lengths.tolist(), capacity))).T
    input_ids = np.full((sequences.max() + 1, capacity), fill_id, dtype)
    positions = np.arange(capacity, dtype="<u2" if capacity <= 1 << 16 else "<u4")
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    for sequence, offset, length, ids in zip(
        sequences, offsets, lengths, pieces["ids"], strict=True
    ):
        input_ids[sequence, offset : offset + length] = np.frombuffer(
            ids.as_buffer(), dtype
        )
        position_ids[sequence, offset : offset + length] = positions[:length]

    order = np.lexsort((offsets, sequences))
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "segment_bounds": np.searchsorted(
            sequences[order], np.arange(len(input_ids) + 1)
        ).astype(np.int32),
        "cu_seqlens": (offsets + lengths)[order].astype(np.int32),
        "doc_ids": pieces["doc_id"].fill_null(0).to_numpy()[order],
        "has_doc_id": pieces["doc_id"].is_valid().to_numpy()[order],
        "pieces": pieces["piece"].to_numpy()[order],
    }


def _save_npz(stream: BinaryIO, arrays: dict[str, np.ndarray]) -> None:
    """Like ``numpy.savez``, but store ``input_ids`` uncompressed for fast loading and deflate the compressible rest."""
    with zipfile.ZipFile(stream, "w") as archive:
        for name, array in arrays.items():
            np.save(buffer := io.BytesIO(), array)
            compression = (
                zipfile.ZIP_STORED if name == "input_ids" else zipfile.ZIP_DEFLATED
            )
            archive.writestr(
                zipfile.ZipInfo(f"{name}.npy"),
                buffer.getbuffer(),
                compression,
                compresslevel=1,
            )


def _read_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"], strict=True):
            shard = np.load(pa.BufferReader(content.as_buffer()))
            bounds = shard["segment_bounds"]
            indices = np.arange(len(bounds), dtype=np.int32)
            cu_seqlens = np.insert(shard["cu_seqlens"], bounds[:-1], 0)
            columns = {
                "file": pa.repeat(file_name, len(bounds) - 1),
                "sequence": indices[:-1],
                "input_ids": _rows_to_binary_array(shard["input_ids"]),
                "position_ids": _rows_to_binary_array(shard["position_ids"]),
                "cu_seqlens": pa.ListArray.from_arrays(bounds + indices, cu_seqlens),
                "doc_ids": pa.ListArray.from_arrays(
                    bounds, pa.array(shard["doc_ids"], mask=~shard["has_doc_id"])
                ),
                "pieces": pa.ListArray.from_arrays(bounds, shard["pieces"]),
            }
            yield from pa.table(columns).to_batches(_SEQUENCE_BATCH_SIZE)


def _rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        matrix.view(np.uint8).ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).cast(pa.binary())
