"""Best-two-fit bin packing of document pieces into training sequences (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the pair of unpacked
pieces that best fits the available space, if such a pair reduces padding.

The algorithm depends only on piece lengths, and the number of distinct lengths is bounded by the sequence capacity.
Spark computes a length histogram, the driver turns it into a compact plan of repeated patterns, and Spark joins the
pieces to that plan. The result equals packing the whole corpus at once, while the plan size depends only on capacity.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.numeric import int_div
from gridmarket.llm.tokens import Encoding, tokenize_documents
from gridmarket.sources.folders import materialize

CAPACITY = 4096

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Split documents into pieces with ``tokenize_documents`` and assign each a ``sequence_id`` and ``offset``."""
    return pack_pieces(tokenize_documents(docs, encoding, capacity), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each ``(doc_id, piece, length, ...)`` row a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Every row is packed, including duplicates and rows with null ids. Pieces of equal length are assigned in a
    deterministic order based on id. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.

    Existing ``sequence_id`` and ``offset`` columns are overwritten. Other columns pass through and are shuffled once,
    so drop any that are not needed first.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("row")),
        "pieces",
    )
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(validated_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    histogram = spark.createDataFrame(
        pa.table({"length": np.arange(capacity + 1), "n_pieces": counts})
    )
    slots = spark.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, _build_packing_plan(counts).T, strict=True)))
    )
    joined = _rank_within_length(rows, histogram).join(F.broadcast(slots), "length")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return joined.filter(
        (rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "row.*",
        (F.col("first_sequence") + int_div(rank_in_slot, F.col("per_sequence"))).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + rank_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Pack ``counts[length]`` pieces of each length into sequences with a capacity of ``len(counts) - 1``.

    Yields each pattern (the piece lengths in a sequence) and the number of sequences that use it. A pattern is reused
    while enough pieces remain, since the algorithm would select it again each time.
    """
    remaining = counts.copy()
    while remaining.any():
        pattern, free_space = [], len(counts) - 1
        while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidate_lengths[-1])
            n_packed = min(int(remaining[length]), free_space // length)
            pattern += [length] * n_packed
            remaining[length] -= n_packed
            free_space -= n_packed * length
        if free_space:
            smallest = pattern.pop()
            remaining[smallest] += 1
            replacement = _find_best_fit_pair(
                remaining, smallest, smallest + free_space
            ) or [smallest]
            np.subtract.at(remaining, replacement, 1)
            pattern += replacement
        lengths, pattern_counts = np.unique(pattern, return_counts=True)
        n_repeats = int((remaining[lengths] // pattern_counts).min())
        remaining[lengths] -= n_repeats * pattern_counts
        yield pattern, n_repeats + 1


def _find_best_fit_pair(
    remaining: np.ndarray, lower_bound: int, upper_bound: int
) -> list[int]:
    """Return the two unpacked lengths with the largest sum in ``(lower_bound, upper_bound]``, or an empty list.

    Ties go to the most balanced pair, which saves short pieces for gaps that nothing else can fill.
    """
    lengths = np.flatnonzero(remaining[:upper_bound])
    shorter = lengths[2 * lengths <= upper_bound]
    longer = lengths[np.searchsorted(lengths, upper_bound - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if not len(sums) or sums.max() <= lower_bound:
        return []
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best_idx]), int(shorter[best_idx])]


def _build_packing_plan(counts: np.ndarray) -> np.ndarray:
    """Map rank ranges of each piece length to sequences and offsets, as rows of ``_SLOT_COLUMNS``."""
    slots = []
    next_rank = [0] * len(counts)
    first_sequence = 0
    for pattern, n_sequences in best_two_fit(counts):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            end_rank = next_rank[length] + per_sequence * n_sequences
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length], offset = end_rank, offset + per_sequence * length
        first_sequence += n_sequences
    return np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))


def _rank_within_length(rows: DataFrame, histogram: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting n pieces into sqrt(n) groups of about sqrt(n) to limit skew."""
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.floor(F.sqrt("n_pieces")))
    salted = rows.join(F.broadcast(histogram), "length").select(
        "length", salt.alias("salt"), "row"
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_before = F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0))
    group_offsets = salted.groupBy("length", "salt").agg(n_before.alias("n_before"))
    sort_columns = [
        F.col("row")[name]
        for name, dtype in rows.select("row.*").dtypes
        if "map<" not in dtype
    ]
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*sort_columns)
    )
    rank = F.col("n_before") + rank_in_group - 1
    return salted.join(group_offsets, ["length", "salt"]).select(
        "length", rank.alias("rank"), "row"
    )
