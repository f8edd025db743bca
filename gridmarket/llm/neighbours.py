"""Approximate nearest neighbour search by inner product, using multi-probe p-stable locality-sensitive hashing (LSH).

Every row is indexed in every hash table. Each table's buckets are partitioned into cells of bounded size, and a query
is routed only to the cells containing buckets it probes. Candidates are scored exactly within their cell, and results
are merged across tables. The first table is searched first, and its results set a score threshold that prunes
candidates from the remaining tables.

To handle skew, a cell with many rows or queries is split into tiles, each pairing a row block with a query block.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridmarket.functions.numeric import is_finite
from gridmarket.llm.batches import run_start_mask
from gridmarket.llm.reranking import HIT_SCHEMA, as_matrix, best_in_tile
from gridmarket.llm.stable_hashing import HashTables, TuningSample
from gridmarket.operators.joins import join_per_series
from gridmarket.sources.folders import materialize


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the index size, the tuning sample and the per-task tile size limits.

    The bucket width and the number of hash functions are tuned so that a sample of ``trial_queries`` queries reaches
    ``min_recall`` against a brute-force search of all rows, at the lowest cost as estimated on ``trial_rows`` rows.
    """

    n_tables: int = 16
    n_probes: int = 128
    min_recall: float = 0.96
    trial_queries: int = 128
    trial_rows: int = 2048
    tile_rows: int = 16_384
    tile_queries: int = 8192


DEFAULT_SETTINGS = SearchSettings()


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` rows by inner product.

    Both DataFrames must have ``(vec_id, embedding)``; other columns are ignored. A query never matches its own id,
    scores are exact in double precision, and ties are broken by the smaller id. A query whose probes find fewer than
    ``k`` rows falls back to a brute-force search, so it returns fewer only if there are not enough eligible rows.

    Rows with a null id are ignored, as are vectors that are null, all zero or contain a null or non-finite value. Rows
    that share an id are deduplicated by keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    space = _Space.of(queries, rows, k, settings)
    sample_queries = materialize(
        space.queries.orderBy(F.xxhash64("query_id")).limit(settings.trial_queries),
        "trial-queries",
    )
    ground_truth = materialize(space.scan(sample_queries), "true-neighbours")
    if ground_truth.isEmpty():
        return _rank_top_k(space.scan(space.queries), k)
    tuning_sample = space.trial(sample_queries, ground_truth)
    tables = tuning_sample.cheapest_tables(
        space.max_norm, settings.n_tables, settings.n_probes, settings.min_recall
    )

    first_table_hits = materialize(
        _select_top_k(space.probe(space.queries, tables, [0]), k), "first-neighbours"
    )
    thresholds = first_table_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    other_table_hits = space.probe(
        space.queries.join(thresholds, "query_id", "left"),
        tables,
        range(1, settings.n_tables),
    )
    top_hits = materialize(
        _select_top_k(first_table_hits.union(other_table_hits), k), "neighbours"
    )

    complete_queries = top_hits.groupBy("query_id").count().filter(F.col("count") == k)
    incomplete_queries = materialize(
        space.queries.join(complete_queries, "query_id", "left_anti"), "short-queries"
    )
    return _rank_top_k(
        (
            top_hits
            if incomplete_queries.isEmpty()
            else top_hits.union(space.scan(incomplete_queries))
        ),
        k,
    )


def exact_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like ``nearest_neighbours``, but use a blocked brute-force search. Intended for measuring recall on a few queries."""
    space = _Space.of(queries, rows, k, settings)
    return _rank_top_k(space.scan(space.queries), k)


@dataclass(frozen=True)
class _Space:
    """The materialized queries and rows for one search."""

    queries: DataFrame
    rows: DataFrame
    n_rows: int
    n_dimensions: int
    max_norm: float
    k: int
    settings: SearchSettings

    @classmethod
    def of(
        cls, queries: DataFrame, rows: DataFrame, k: int, settings: SearchSettings
    ) -> "_Space":
        queries = materialize(
            _clean_vectors(queries).withColumnRenamed("vec_id", "query_id"), "queries"
        )
        # Identical vectors tie and ties are broken by the smaller id, so only the first k + 1 duplicates are needed.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        rows = materialize(
            _clean_vectors(rows)
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy"),
            "vectors",
        )
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
        n_rows, max_row_dimensions, max_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        n_dimensions = max(
            max_row_dimensions or 1,
            queries.agg(F.max(F.size("vector"))).first()[0] or 1,
        )
        return cls(queries, rows, n_rows, n_dimensions, max_norm or 1.0, k, settings)

    def scan(self, queries: DataFrame) -> DataFrame:
        """Return the exact neighbours of ``queries`` by probing one hash table whose single bucket contains every row."""
        return _select_top_k(
            self.probe(
                queries, HashTables.draw(self.n_dimensions, self.max_norm, 1, 0, 1), [0]
            ),
            self.k,
        )

    def trial(self, sample_queries: DataFrame, ground_truth: DataFrame) -> TuningSample:
        queries = sample_queries.toArrow().sort_by("query_id")
        neighbours = self.rows.join(F.broadcast(ground_truth), "vec_id").toArrow()
        rows = (
            self.rows.orderBy(F.xxhash64("vec_id"))
            .limit(self.settings.trial_rows)
            .toArrow()
        )
        matrices = [
            as_matrix(table["vector"], self.n_dimensions)
            for table in (queries, neighbours, rows)
        ]
        query_idx = np.searchsorted(
            queries["query_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        return TuningSample(matrices[0], matrices[1], query_idx, matrices[2])

    def probe(
        self, queries: DataFrame, tables: HashTables, numbers: Sequence[int]
    ) -> DataFrame:
        """Return each query's top candidates per tile, from the hash tables whose indices are in ``numbers``.

        If a query has a ``floor``, it is used as the minimum score.
        """
        min_score = (
            F.coalesce("floor", F.lit(-math.inf))
            if "floor" in queries.columns
            else F.lit(-math.inf)
        )
        queries = queries.select("query_id", "vector", min_score.alias("floor"))
        index_kwargs = {
            "tables": tables,
            "numbers": numbers,
            "n_cells": self.n_rows // self.settings.tile_rows + 1,
        }
        indexed_rows = self.rows.mapInArrow(
            partial(_index_vectors, **index_kwargs),
            f"{self.rows.schema.toDDL()}, cell long, bucket long",
        )
        routed_queries = queries.mapInArrow(
            partial(_route_queries, **index_kwargs),
            f"{queries.schema.toDDL()}, cell long, buckets array<long>",
        )

        row_blocks = _count_blocks_per_cell(indexed_rows, self.settings.tile_rows).toDF(
            "cell", "n_row_blocks"
        )
        query_blocks = _count_blocks_per_cell(
            routed_queries, self.settings.tile_queries
        ).toDF("cell", "n_query_blocks")
        block_counts = materialize(row_blocks.join(query_blocks, "cell"), "tiling")
        row_groups = _group_by_tile(
            indexed_rows, block_counts, "vec_id", "row_block", "query_block"
        )
        query_groups = _group_by_tile(
            routed_queries, block_counts, "query_id", "query_block", "row_block"
        )
        rerank = partial(best_in_tile, k=self.k, n_dimensions=self.n_dimensions)
        return row_groups.cogroup(query_groups).applyInArrow(
            lambda rows, probes: rerank(rows, probes), HIT_SCHEMA
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.forall("embedding", lambda value: is_finite(value)) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate each query's top ``k`` hits.

    A pair found in several hash tables always has the same score, so its duplicates share one dense rank.
    """
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        hits.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    return _rank_top_k(hits, k).drop("rank")


def _count_blocks_per_cell(df: DataFrame, block_size: int) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / block_size))


def _group_by_tile(
    df: DataFrame,
    block_counts: DataFrame,
    id_col: str,
    block_col: str,
    other_block_col: str,
) -> GroupedData:
    """Group by tile, hashing each record to one block on its own side and replicating it across the other side's blocks."""
    tiled_df = join_per_series(df, block_counts, ["cell"], spread_by=id_col).select(
        *df.columns,
        F.pmod(F.xxhash64(id_col), F.col(f"n_{block_col}s")).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{other_block_col}s") - 1)).alias(
            other_block_col
        ),
    )
    return tiled_df.groupBy("cell", "row_block", "query_block")


def _index_vectors(
    batches: Iterator[pa.RecordBatch],
    tables: HashTables,
    numbers: Sequence[int],
    n_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per hash table, with its bucket and that bucket's cell."""
    for batch in batches:
        vectors = as_matrix(batch["vector"], tables.n_dimensions)
        for table_idx in numbers:
            buckets = tables.buckets(vectors, table_idx)
            yield batch.append_column(
                "cell", table_idx * n_cells + buckets % n_cells
            ).append_column("bucket", buckets)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tables: HashTables,
    numbers: Sequence[int],
    n_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per cell it probes, with the list of buckets to probe in that cell."""
    for batch in (
        input_batch.slice(start, 512)
        for input_batch in batches
        for start in range(0, len(input_batch), 512)
    ):
        vectors = as_matrix(batch["vector"], tables.n_dimensions)
        for table_idx in numbers:
            probes = tables.probes(vectors, table_idx)
            buckets = np.take_along_axis(
                probes, np.argsort(probes % n_cells, axis=1, kind="stable"), axis=1
            ).ravel()
            query_idx = np.repeat(np.arange(len(batch)), probes.shape[1])
            cells = table_idx * n_cells + buckets % n_cells
            starts = np.flatnonzero(run_start_mask(query_idx, cells))
            bucket_lists = pa.ListArray.from_arrays(
                np.append(starts, len(buckets)).astype(np.int32), buckets
            )
            yield batch.take(query_idx[starts]).append_column(
                "cell", cells[starts]
            ).append_column("buckets", bucket_lists)
