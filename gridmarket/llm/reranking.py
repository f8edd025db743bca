"""Exact reranking within one tile of a vector index, scoring its rows against the queries that probe them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmarket.llm.batches import expand_counts, run_start_mask

HIT_SCHEMA = "query_id long, vec_id long, score double"

_ROW_BATCH_SIZE = 128
# Matrix multiplication may round differently from the exact score, so candidates within this tolerance of the
# threshold (relative to the product of the norms) are also scored exactly.
_SCORE_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding any shorter than ``n_dimensions``."""
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    if len(values) == len(vectors) * n_dimensions:
        return values.reshape(-1, n_dimensions)
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[expand_counts(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def best_in_tile(
    rows: pa.Table, probes: pa.Table, k: int, n_dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` rows from the buckets it probes, excluding scores below its ``floor``."""
    rows = rows.sort_by("bucket")
    vec_ids = rows["vec_id"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    vectors = as_matrix(rows["vector"], n_dimensions)
    queries = as_matrix(probes["vector"], n_dimensions)
    tolerance = (
        _SCORE_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    thresholds = probes["floor"].to_numpy() - tolerance

    def prune_to_top_k(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        query_idx, row_idx = np.hstack(pairs)
        is_not_self = query_ids[query_idx] != vec_ids[row_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        chunks = np.array_split(
            np.stack([query_idx, row_idx]),
            1 + len(query_idx) * n_dimensions // 100_000,
            axis=1,
        )
        scores = np.concatenate(
            [(queries[q_idx] * vectors[r_idx]).sum(axis=1) for q_idx, r_idx in chunks]
        )
        order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_idx[kth]] = scores[kth] - tolerance[query_idx[kth]]
        return np.stack([query_idx[top_k], row_idx[top_k]]), scores[top_k]

    pending = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for probe_idx, start, end in _iter_probed_buckets(
        rows["bucket"].to_numpy(), probes["buckets"]
    ):
        query_idx, row_idx = np.nonzero(
            queries[probe_idx] @ vectors[start:end].T >= thresholds[probe_idx, None]
        )
        if len(query_idx):
            pending.append(np.array([probe_idx[query_idx], start + row_idx]))
            if (n_pending := n_pending + len(query_idx)) > 3 * k * len(queries):
                pending = [prune_to_top_k(pending)[0]]
                n_pending = 0
    (query_idx, row_idx), scores = prune_to_top_k(pending)
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_ids[row_idx], "score": scores}
    )


def _iter_probed_buckets(
    row_buckets: np.ndarray, probed: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield ``(query indices, start row, end row)`` for each non-empty probed bucket, in bounded row batches."""
    keys, probe_idx = (
        pc.list_flatten(probed).to_numpy(),
        expand_counts(pc.list_value_length(probed).to_numpy())[0],
    )
    order = np.argsort(keys)
    keys, probe_idx = keys[order], probe_idx[order]
    bounds = np.append(np.flatnonzero(run_start_mask(row_buckets)), len(row_buckets))
    lefts, rights = (
        np.searchsorted(keys, row_buckets[bounds[:-1]], side)
        for side in ("left", "right")
    )
    for left, right, start, end in (
        np.stack([lefts, rights, bounds[:-1], bounds[1:]]).T[lefts < rights].tolist()
    ):
        for batch_start in range(start, end, _ROW_BATCH_SIZE):
            yield probe_idx[left:right], batch_start, min(
                end, batch_start + _ROW_BATCH_SIZE
            )
