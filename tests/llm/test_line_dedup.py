"""Tests for line deduplication, checked against an in-memory reference, and for its levelled index."""

import pytest

from gridmarket.llm.line_dedup import LineIndex, dedup_batch, dedup_lines, hash_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_sorted_tuples,
    documents,
    random_text,
)
from tests.support import physical_plan

ROWS = [
    *(
        (
            n,
            f"{random_text(n % 7, 30)}\nA footer on every page\n{random_text(100 + n, 12)}\nshort\n",
        )
        for n in range(40)
    ),
    (
        50,
        "  a FOOTER on every page\t\r\nninechars\nten chars!\ntwice in one text\ntwice in one text",
    ),
    (
        51,
        "ninechars\nTEN CHARS!\ntwice in one text\ntwice in one text\nÉcole du soir\n😀😀😀😀😀😀😀😀😀",
    ),
    (52, "école du soir\nÉCOLE DU SOIR\n A footer on every page\n😀😀😀😀😀😀😀😀😀"),
    (53, "A footer on every page"),
    (None, "A footer on every page"),
    (60, random_text(60, 60_000, line_words=4)),
    (61, random_text(60, 60_008, line_words=4)),
    *EDGE_CASE_ROWS,
]


def reference_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            min_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or min_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def outcome(result):
    return to_sorted_tuples(result.select("doc_id", "text", "n_lines", "n_dropped"))


@pytest.mark.parametrize("n_batches", [1, 5])
def test_keeps_duplicate_lines_only_in_lowest_doc_id(spark, n_batches):
    result = dedup_lines(documents(spark, ROWS), n_batches=n_batches)
    assert outcome(result) == to_sorted_tuples(reference_dedup(ROWS))
    assert to_sorted_tuples(result.select("row", "dropped", "`a.b`").distinct()) == [
        ("row", "dropped", "a.b")
    ]
    assert "Python" not in physical_plan(result)


def test_index_is_compacted_and_batches_are_idempotent(spark, tmp_path):
    index_dir, rows = tmp_path / "an index", ROWS[:40]
    batches = [documents(spark, rows[start : start + 8]) for start in range(0, 40, 8)]
    level_sizes, results = [], []
    for batch in batches:
        index = LineIndex(spark, str(index_dir), runs_per_level=2)
        results += outcome(dedup_batch(batch, index))
        level_sizes.append([len(level) for level in index.levels])
    assert to_sorted_tuples(results) == to_sorted_tuples(reference_dedup(rows))
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    (index_dir / "manifest-000000006.json").write_text('{"version": 6, "lev')
    replayed = dedup_batch(
        batches[0], LineIndex(spark, str(index_dir), runs_per_level=2)
    )
    assert outcome(replayed) == to_sorted_tuples(reference_dedup(rows[:8]))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_anti_join_does_not_shuffle_bucketed_index_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "index"), n_buckets=5)
    lines = hash_lines(documents(spark, ROWS[:5]))
    baseline_shuffles = physical_plan(index.unclaimed(lines)).count("Exchange")
    for start in (5, 10):
        index.add(hash_lines(documents(spark, ROWS[start : start + 5])))
    plan = physical_plan(index.unclaimed(lines))
    assert (
        plan.count("SortMergeJoin")
        == plan.count("LeftAnti")
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Exchange") == baseline_shuffles


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
