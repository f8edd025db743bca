"""Benchmark decontamination using a prefix-filtered set containment join.

Each benchmark item is split into sliding word windows, and each window is represented as a set of short shingles. A
document span that contains the window must contain all of its shingles, so with shingles ordered by ascending corpus
frequency, the prefix only needs the rarest one. Only these prefix shingles are joined. Length and position filters then
leave one span per candidate, which is verified against the window word for word, so hash collisions never affect results.

The corpus is scanned twice, once to count shingles and once to match them, and is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from gridmarket.llm.batches import (
    Words,
    from_byte_buffer,
    expand_counts,
    iter_keyed_slices,
    configure_arrow_batch_size,
    iter_text_slices,
)
from gridmarket.llm.corpus import document_key, text_or_empty
from gridmarket.llm.skew import salted_lookup_join
from gridmarket.sources.folders import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 32 << 20

_SHINGLE_WORDS = 3
_BLOOM_HASH_SHIFTS = (0, 6, 12)
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_CANDIDATE_FIELDS = {
    "shingle": pa.int64(),
    "position": pa.int64(),
    "lead": pa.int64(),
    "context": pa.string(),
}
_CANDIDATE_BATCH_SIZE = 20_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, windows, contaminated)`` for every row of ``docs``.

    Text is tokenized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. An item shorter than the
    window size produces a single window, and an item with no words produces none. ``windows`` lists the matches as word
    ranges ``[start, end)``, and ``n_hit`` counts the words covered by any of them. A document is contaminated if it has
    a match and at least ``1 / words_per_hit`` of its words are covered.

    Null text is treated as empty. Duplicate documents and documents with a null ID each get an output row. ``item_ids``
    is deduplicated and sorted ascending; an item with a null ID counts toward ``n_hit`` but is not listed. Other columns
    are ignored. The prefix table is broadcast if its estimated size is at most ``max_broadcast_bytes``; otherwise a
    salted join is used. Both strategies produce the same result.
    """
    overlaps = _compute_overlaps(
        docs, benchmark, window_words, words_per_hit, max_broadcast_bytes
    )
    return overlaps.select("document.doc_id", *overlaps.drop("document").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, preserving all columns."""
    overlaps = _compute_overlaps(
        docs, benchmark, window_words, words_per_hit, MAX_BROADCAST_BYTES
    )
    contaminated_keys = materialize(
        overlaps.where("contaminated").select("document"), "contaminated"
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "document", "left_anti").select("row.*")


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    words_per_hit: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    prefixes = materialize(
        _select_prefix_shingles(
            docs, _build_benchmark_windows(benchmark, window_words)
        ),
        "prefixes",
    )
    scanned = materialize(
        _scan_for_candidates(docs, _ShingleFilter.of(prefixes), window_words),
        "candidates",
    )

    candidates = scanned.where(F.isnotnull("shingle"))
    prefix_bytes = prefixes.agg(F.sum(F.octet_length("phrase") + 100)).first()[0] or 0
    if prefix_bytes <= max_broadcast_bytes:
        candidate_pairs = candidates.join(F.broadcast(prefixes), "shingle")
    else:
        candidate_pairs = salted_lookup_join(
            candidates, prefixes, "shingle", spread_by="document"
        )

    start = F.col("position") - F.col("offset")
    end = start + F.col("size")
    in_bounds = (
        (F.col("size") <= F.col("n_words")) & (start >= 0) & (end <= F.col("n_words"))
    )
    span_words = F.slice(
        F.split("context", " "), F.col("lead") - F.col("offset") + 1, F.col("size")
    )
    matches = candidate_pairs.where(
        F.when(in_bounds, F.array_join(span_words, " ") == F.col("phrase"))
    )
    matches_by_doc = matches.groupBy("document").agg(
        F.collect_set("item_id").alias("item_ids"),
        F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias(
            "windows"
        ),
    )

    sorted_arrays = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("item_ids", "windows")
    }
    word_counts = scanned.where(F.isnull("shingle")).select("document", "n_words")
    overlaps = word_counts.join(matches_by_doc, "document", "left").withColumns(
        sorted_arrays
    )
    overlaps = overlaps.select(
        "document",
        "n_words",
        _range_union_size(F.col("windows")).alias("n_hit"),
        "item_ids",
        "windows",
    )
    return overlaps.withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words")),
    )


def _range_union_size(ranges: Column) -> Column:
    """Return the size of the union of ``ranges``, which must be sorted by start."""

    def merge_range(acc: Column, next_range: Column) -> Column:
        max_end = F.greatest(acc.reach, next_range.end)
        size = acc.size + max_end - F.greatest(acc.reach, next_range.start)
        return F.struct(size.alias("size"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        ranges, F.struct(zero.alias("size"), zero.alias("reach")), merge_range
    ).size


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, size), " ")
    )
    return (
        items.withColumn("size", size)
        .select("item_id", "size", F.explode(phrases).alias("phrase"))
        .distinct()
    )


def _select_prefix_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window with its rarest ``shingle`` by corpus frequency and that shingle's ``offset`` in the window.

    Windows containing a shingle that is absent from the corpus cannot match and are dropped.
    """
    windows_with_width = windows.withColumn(
        "width", F.least("size", F.lit(_SHINGLE_WORDS))
    )
    exploded_shingles = F.posexplode(_phrase_shingles("phrase")).alias(
        "offset", "shingle"
    )
    shingles = materialize(
        windows_with_width.select("*", exploded_shingles), "window-shingles"
    )
    count_shingles = partial(_count_shingles, wanted=_ShingleFilter.of(shingles))
    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    shingle_counts = shingles.join(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle", "left"
    )
    rarest = F.min(
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    ).alias("rarest")
    prefixes = (
        shingle_counts.groupBy(*windows_with_width.columns)
        .agg(rarest)
        .where(F.col("rarest.n") > 0)
    )
    return prefixes.select(
        *windows_with_width.columns, "rarest.shingle", "rarest.offset"
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A blocked Bloom filter of at most 32 MB that prunes non-matching shingles before the join, with no false negatives.

    The low 18 bits of a shingle's hash select three bits within a 64-bit cell, and the next bits select the cell.
    """

    widths: list[int]
    cells: Broadcast

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        n_shingles, widths = shingles.agg(
            F.approx_count_distinct("shingle"), F.collect_set("width")
        ).first()
        cells = np.zeros(1 << min(max(n_shingles.bit_length() + 1, 15), 22), np.int64)
        cell_index = (
            F.shiftright("shingle", 18).bitwiseAND(len(cells) - 1).alias("cell")
        )
        bit_positions = F.explode(
            F.array(
                *(
                    F.shiftright("shingle", shift).bitwiseAND(63)
                    for shift in _BLOOM_HASH_SHIFTS
                )
            )
        )
        bitmask = F.bit_or(F.expr("shiftleft(1L, int(place))")).alias("bits")
        cell_masks = (
            shingles.select(cell_index, bit_positions.alias("place"))
            .groupBy("cell")
            .agg(bitmask)
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(sorted(widths), shingles.sparkSession.sparkContext.broadcast(cells))

    def passing(self, words: Words) -> np.ndarray:
        """Return the shingles that pass the filter as a 3 x N array of text index, position and hash, sorted by text index."""
        cells = self.cells.value
        chunks = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            text_idx, position, hashes = _hash_shingles(
                words, np.full(len(words.counts), width)
            )
            cell_bits = cells[(hashes >> 18) & (len(cells) - 1)]
            first, second, third = (
                cell_bits >> (hashes >> shift & 63) for shift in _BLOOM_HASH_SHIFTS
            )
            passing_idx = np.flatnonzero(first & second & third & 1)
            chunks.append(
                np.stack(
                    [text_idx[passing_idx], position[passing_idx], hashes[passing_idx]]
                )
            )
        shingles = np.hstack(chunks)
        return shingles[:, np.argsort(shingles[0], kind="stable")]


def _hash_shingles(
    words: Words, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position and hash of every shingle, given the shingle width for each text."""
    encoded = from_byte_buffer(
        np.frombuffer(words.data, np.uint8), words.word_bounds
    ).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    ).view(np.int64)
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    text_idx, position = expand_counts(np.maximum(words.counts - widths + 1, 0))
    first_word_idx = words.text_bounds[text_idx] + position
    max_offset = widths[text_idx] - 1
    hashes = max_offset
    for offset in range(_SHINGLE_WORDS):
        hashes = (
            hashes * 0x2545F4914F6CDD1D
            + word_hashes[first_word_idx + np.minimum(offset, max_offset)]
        )
    return text_idx, position, hashes


def _phrase_shingles(phrase_col: str) -> Column:
    @F.arrow_udf("array<long>")
    def hash_phrase_shingles(phrases: pa.Array) -> pa.Array:
        words = Words.split(phrases, _SEPARATORS)
        text_idx, _, hashes = _hash_shingles(
            words, np.minimum(words.counts, _SHINGLE_WORDS)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(phrases) + 1)).astype(np.int32),
            hashes,
        )

    return hash_phrase_shingles(phrase_col)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: _ShingleFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            wanted.passing(Words.split(texts, _SEPARATORS))[2]
            for texts in iter_text_slices(batch["text"])
        ]
        yield pa.record_batch(
            list(np.unique(np.concatenate(hashes), return_counts=True)),
            ["shingle", "n"],
        )


def _scan_for_candidates(
    docs: DataFrame, wanted: _ShingleFilter, window_words: int
) -> DataFrame:
    """Return one ``(document, n_words)`` row per document, plus one candidate row per shingle that may match a prefix.

    Candidate rows also contain the ``shingle``, its ``position``, the surrounding words as ``context``, and the number
    of context words before the shingle as ``lead``.
    """

    def build_batches(doc_keys: pa.Array, words: Words) -> Iterator[pa.RecordBatch]:
        null_columns = {
            name: pa.nulls(len(doc_keys), dtype)
            for name, dtype in _CANDIDATE_FIELDS.items()
        }
        yield pa.record_batch(
            {"document": doc_keys, "n_words": words.counts, **null_columns}
        )
        candidates = wanted.passing(words)
        for start in range(0, candidates.shape[1], _CANDIDATE_BATCH_SIZE):
            text_idx, position, hashes = candidates[
                :, start : start + _CANDIDATE_BATCH_SIZE
            ]
            word_idx = words.text_bounds[text_idx] + position
            lead = np.minimum(position, window_words - 1)
            contexts = words.phrases(
                word_idx - lead,
                np.minimum(word_idx + window_words, words.text_bounds[text_idx + 1]),
            )
            candidate_columns = dict(
                zip(
                    _CANDIDATE_FIELDS,
                    (hashes, position, lead, pa.array(contexts, pa.string())),
                    strict=True,
                )
            )
            yield pa.record_batch(
                {
                    "document": doc_keys.take(text_idx),
                    "n_words": words.counts[text_idx],
                    **candidate_columns,
                }
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_keys, texts in iter_keyed_slices(batches):
            yield from build_batches(doc_keys, Words.split(texts, _SEPARATORS))

    keyed_docs = docs.select(document_key(), "text")
    added_fields = from_arrow_schema(
        pa.schema({"n_words": pa.int64(), **_CANDIDATE_FIELDS})
    )
    return keyed_docs.mapInArrow(
        scan_partition, StructType([keyed_docs.schema["document"], *added_fields])
    )
