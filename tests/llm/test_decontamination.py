"""Tests for decontamination, checked against a brute-force n-gram search."""

import re

import pytest

from gridmarket.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_sorted_tuples,
    documents,
    random_text,
    with_clashing_columns,
)

QUESTION = random_text(1, 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:25])),
    (10, " ".join(QUESTION[10:25])),
    (2, "Five little words of ours"),
    (3, "Solitary"),
    (4, "Élan, VITAL"),
    (5, "la " * 15),
    (6, None),
    (7, "?!"),
    (None, "an item without an id"),
]
ROWS = [
    (1, ", ".join(QUESTION).upper()),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[3:16]) + " " + random_text(3, 247)),
    (4, random_text(4, 248) + " " + "_".join(QUESTION[17:])),
    (5, " ".join(QUESTION[:6] + ["other"] + QUESTION[7:19])),
    (6, " ".join(QUESTION[7:14] + QUESTION[:7])),
    (7, "five little words of ours; FIVE LITTLE WORDS OF theirs, solitary-solitary"),
    (8, "élan vital Élan vital"),
    (9, "la " * 12),
    (10, "la " * 40),
    (10, "la " * 40),
    (11, random_text(11, 700_000) + " " + " ".join(QUESTION)),
    (12, "words of ours"),
    (13, "la " * 50_000),
    (None, "An item without an id!"),
    *EDGE_CASE_ROWS,
]


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_overlaps(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_overlaps_match_brute_force(spark, max_broadcast_bytes):
    result = find_contamination(
        documents(spark, ROWS),
        benchmark(spark, BENCHMARK_ITEMS),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert to_sorted_tuples(result.drop("windows")) == to_sorted_tuples(
        reference_overlaps(ROWS, BENCHMARK_ITEMS)
    )


def test_drops_contaminated_documents_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    assert to_sorted_tuples(clean_docs.select("doc_id")) == to_sorted_tuples(
        (doc_id,) for doc_id in (2, 4, 5, 6, 9, 11, 12, *(i for i, _ in EDGE_CASE_ROWS))
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert to_sorted_tuples(result.drop("windows")) == to_sorted_tuples(
        reference_overlaps(EDGE_CASE_ROWS, [])
    )
