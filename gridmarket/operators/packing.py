"""Pack reading versions into one binary value per group, which shuffles far fewer bytes than one row per version."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A reading is keyed by step and source. Its latest version is the one with the greatest (published, reading).
VERSION_DTYPE = np.dtype(
    [("step", "<i8"), ("source", "<i8"), ("published", "<i8"), ("reading", "<f8")]
)
# Number of rows a task buffers at a time while packing.
_ROWS_PER_CHUNK = 250_000


def pack_versions(
    versions_df: DataFrame, keys: Sequence[str], keep_slice: slice = slice(None)
) -> DataFrame:
    """Pack rows with the ``VERSION_DTYPE`` fields into the keys and a binary ``versions`` column, without a shuffle.

    Each task deduplicates its own rows and packs only ``keep_slice`` of the latest versions, so large numbers of
    revisions are never shuffled. A group may produce several packed values, which must be merged and deduplicated.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            records = np.rec.fromarrays(
                [chunk[name].to_numpy() for name in VERSION_DTYPE.names], VERSION_DTYPE
            ).view(np.ndarray)
            indexed_keys = chunk.select(keys).append_column(
                "row", pa.array(np.arange(len(chunk)))
            )
            groups = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
                [("row", "list")]
            )
            group_records = (
                records.take(indices.values.to_numpy())
                for indices in groups["row_list"]
            )
            packed = pa.array(
                [
                    group.take(get_latest_version_indices(group)[keep_slice]).tobytes()
                    for group in group_records
                ],
                pa.binary(),
            )
            yield from groups.select(keys).append_column(
                "versions", packed
            ).to_batches()

    schema = f"{versions_df.select(*keys).schema.toDDL()}, versions binary"
    return versions_df.select(*keys, *VERSION_DTYPE.names).mapInArrow(
        pack_partition, schema
    )


def merge_packed_versions(packed_values: Iterable[bytes]) -> np.ndarray:
    """Merge one group's packed values and return the latest versions, sorted by step and source."""
    versions = np.frombuffer(b"".join(packed_values), VERSION_DTYPE)
    return versions.take(get_latest_version_indices(versions))


def get_latest_version_indices(versions: np.ndarray) -> np.ndarray:
    """Return the index of each reading's latest version, in step order. Among exact duplicates, the last is kept."""
    sort_order = np.lexsort([versions[name] for name in reversed(VERSION_DTYPE.names)])
    is_superseded = (np.diff(versions["step"][sort_order]) == 0) & (
        np.diff(versions["source"][sort_order]) == 0
    )
    return sort_order[np.append(~is_superseded, True)]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
