"""Near-duplicate detection using 64-bit SimHash and a byte-position inverted index with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index builds a posting
list for each (position, byte), counts the lists that each pair shares, keeps the pairs that reach that minimum and
verifies their distance.

A single index has only 2,048 posting lists, which would grow with the corpus. It is therefore sharded by the values of
three bytes, using enough position combinations that every close pair shares a shard. Thirty billion unrelated
fingerprints then give about seven entries per list. Shards skewed by near duplicates are split into bounded-size tiles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.llm.batches import (
    Words,
    chunk_by_cost,
    expand_counts,
    configure_arrow_batch_size,
    run_start_mask,
    iter_text_slices,
)
from gridmarket.llm.components import connected_components, find_local_roots
from gridmarket.llm.corpus import document_key
from gridmarket.llm.skew import salted_lookup_join
from gridmarket.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 512

_WHITESPACE = b" \t\n\v\f\r"
_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_TILE_COLUMNS = ("layout", "shard", "low_block", "high_block")
_BIT_COUNT_BATCH_SIZE = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one ``(doc_id, fingerprint, component_id)`` row for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints within Hamming
    distance ``max_distance``. Null and empty texts have fingerprint zero and are clustered like any other. Duplicate
    rows are preserved. Rows with null ids are clustered but never supply the ``component_id``, so it is null for a
    cluster containing only such rows. Other columns are ignored.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. If it is duplicated, keep one copy."""
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    min_id_rows = clusters.filter(
        F.col("document.doc_id").eqNullSafe(F.col("component_id"))
    )
    representatives = min_id_rows.groupBy("root").agg(
        F.min("document").alias("document")
    )
    rows = docs.select(document_key(), F.struct("*").alias("row")).join(
        representatives, "document", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(F.lit(0)))
    return (
        rows.withColumn("copy", row_number).filter(F.col("copy") == 1).select("row.*")
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    hashed = docs.select(
        document_key(), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("document.doc_id").alias("first_id")),
        "distinct",
    )
    roots = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "rooted")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = salted_lookup_join(
        with_roots.drop("first_id"), component_ids, "root", spread_by="fingerprint"
    )
    return salted_lookup_join(hashed, clusters, "fingerprint", spread_by="document")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(part, shingle_words)
                    for part in iter_text_slices(texts)
                ]
            )
        )

    return simhash(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(texts, _WHITESPACE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx, position = expand_counts(n_shingles)
    first_word = words.text_bounds[text_idx] + position
    shingles = words.phrases(first_word, first_word + widths[text_idx])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in _transpose_bytes(hashes)
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct ``fingerprint`` values that give the same components as all close pairs.

    Each tile holds about two blocks of ``block_rows`` rows and emits fewer edges than it has rows, regardless of how
    many pairs are close. Every pair of blocks in a shard shares a tile, so no close pair is missed.
    """
    masks = [
        sum(0xFF << 8 * position for position in layout)
        for layout in get_shard_layouts(max_distance)
    ]
    shards = F.array(
        *(
            F.col("fingerprint").bitwiseAND(mask)
            for mask in np.uint64(masks).view(np.int64).tolist()
        )
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(shards).alias("layout", "shard")
    )
    sizes = entries.groupBy("layout", "shard").count().filter(F.col("count") > 1)
    blocks = materialize(
        sizes.select("layout", "shard", F.ceil(F.col("count") / block_rows).alias("n")),
        "shards",
    )

    block = F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    tiles = (
        entries.join(blocks, ["layout", "shard"])
        .select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"),
        )
        .filter((F.col("block") != F.col("other")) | (F.col("n") == 1))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .select(*_TILE_COLUMNS, "fingerprint")
    )
    sorted_tiles = tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, "fingerprint"
    )
    return sorted_tiles.mapInArrow(
        partial(_find_edges_in_tiles, max_distance=max_distance), "a long, b long"
    )


def get_shard_layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily choose byte position sets so that fingerprints within ``max_distance`` match on at least one set."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, got {max_distance}"
        )
    min_matches = _FINGERPRINT_BYTES - max_distance
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    candidates = list(combinations(range(_FINGERPRINT_BYTES), min(3, min_matches)))
    layouts = []
    while uncovered:
        layouts.append(
            max(
                candidates,
                key=lambda layout: sum(
                    positions.issuperset(layout) for positions in uncovered
                ),
            )
        )
        uncovered = [
            positions
            for positions in uncovered
            if not positions.issuperset(layouts[-1])
        ]
    return layouts


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_tiles(batches):
        bounds = np.append(np.flatnonzero(run_start_mask(*rows[:-1])), rows.shape[1])
        sizes = np.diff(bounds)
        for start, end in chunk_by_cost(sizes * sizes // 2, _BIT_COUNT_BATCH_SIZE):
            hashes = rows[-1, bounds[start] : bounds[end]]
            roots = hashes[
                find_local_roots(
                    len(hashes),
                    *find_close_pairs(hashes, sizes[start:end], max_distance),
                )
            ]
            yield pa.record_batch(
                {"a": hashes[roots != hashes], "b": roots[roots != hashes]}
            )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into column arrays of whole tiles. Most tiles are too small to justify a call each."""
    carryover = np.empty((len(_TILE_COLUMNS) + 1, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_tile_start = np.flatnonzero(run_start_mask(*rows[:-1]))[-1]
        yield rows[:, :last_tile_start]
        carryover = rows[:, last_tile_start:]
    yield carryover


def find_close_pairs(
    hashes: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of fingerprint pairs within ``max_distance`` in each of the consecutive tiles."""
    tile_idx, position = expand_counts(tile_sizes)
    n_following = tile_sizes[tile_idx] - position - 1
    pair_offsets = np.cumsum(n_following) - n_following
    match_counts = np.zeros(n_following.sum(), np.uint8)
    tile_starts = np.flatnonzero(position == 0)
    required_matches = np.full(
        len(tile_sizes), _FINGERPRINT_BYTES - max_distance, np.int8
    )

    for byte in _transpose_bytes(hashes):
        # A byte that is constant across a tile, such as a shard key byte, counts as a match for all its pairs at once.
        is_constant = np.minimum.reduceat(byte, tile_starts) == np.maximum.reduceat(
            byte, tile_starts
        )
        required_matches -= is_constant
        postings = np.flatnonzero(~is_constant[tile_idx])
        postings = postings[
            np.argsort(tile_idx[postings] * 256 + byte[postings], kind="stable")
        ]
        keys = tile_idx[postings] * 256 + byte[postings]
        entry, offset = expand_counts(
            np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
        )
        a = postings[entry]
        b = postings[entry + offset + 1]
        match_counts[pair_offsets[a] + b - a - 1] += 1

    candidates = np.flatnonzero(
        match_counts >= np.repeat(required_matches[tile_idx], n_following)
    )
    a = np.searchsorted(pair_offsets, candidates, side="right") - 1
    b = candidates - pair_offsets[a] + a + 1
    is_close = np.bitwise_count((hashes[a] ^ hashes[b]).view(np.uint64)) <= max_distance
    return a[is_close], b[is_close]


def _transpose_bytes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
