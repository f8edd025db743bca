"""Tests for the predefined corpus queries and the pipeline, using the supplied tables and synthetic cases."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridmarket.llm import queries
from gridmarket.statements import build_statement
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, documents, random_text
from tests.llm.test_neighbours import reference_neighbours
from tests.llm.test_packing import reference_chunks
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_same_rows, run_statement, supplied


def read_table_rows(scale, table_name, *columns):
    table = pq.read_table(
        f"{supplied(scale)}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "benchmark_overlap", "archived_pages"]
)
def test_query_matches_reference_sql(spark, name):
    data_dir = supplied("sf0.01")
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        run_statement(build_statement(name), data_dir),
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    labels = dict(read_table_rows("sf0.1", "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, supplied("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    actual, predicted = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out]
    ).T
    assert actual[predicted == 1].mean() > 0.9
    assert predicted[actual == 1].mean() > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        Path(supplied("sf0.01"), "documents.parquet")
    )
    ids, labels = zip(
        *read_table_rows("sf0.01", "labels", "doc_id", "toxic"), strict=True
    )
    flipped_labels = [
        toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, toxic in zip(ids, labels, strict=True)
    ]
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": pa.array(flipped_labels, pa.int32())}),
        tmp_path / "labels.parquet",
    )
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, supplied("sf0.01")
    )


def test_fingerprints_are_hex_encoded(spark):
    texts = read_table_rows("sf0.001", "documents", "doc_id", "text")
    actual = queries.near_duplicates(spark, supplied("sf0.001")).select(
        "doc_id", "fingerprint"
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts
    )


def test_embedding_neighbours_meet_recall_target(spark):
    vectors = np.array(
        [
            vector
            for _, vector in read_table_rows(
                "sf0.1", "embeddings", "vec_id", "embedding"
            )
        ]
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_neighbours(vectors, 20)
    }
    actual = to_sorted_tuples(
        queries.embedding_neighbours(spark, supplied("sf0.1")).select(
            "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_packing_preserves_all_chunks_and_is_near_optimal(spark):
    chunks = reference_chunks(
        read_table_rows("sf0.01", "documents", "doc_id", "text"),
        "word_bpe_49k.json",
        1,
        False,
        4096,
    )
    expected = [
        (doc_id, n, 4096 * n, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, n, ids in chunks
    ]
    packed = queries.packed_pieces(spark, supplied("sf0.01")).collect()
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(expected)
    assert (
        len({row.sequence_id for row in packed})
        <= sum(row.length for row in packed) / 4096 + 2
    )


def test_shards_and_pseudonyms_cover_every_document(spark):
    texts = dict(read_table_rows("sf0.01", "documents", "doc_id", "text"))
    sequences = queries.training_shards(spark, supplied("sf0.01")).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == texts.keys()
    with pytest.warns(UserWarning, match="anyone can reverse"):
        pseudonymized = queries.pseudonymized_documents(
            spark, supplied("sf0.01")
        ).collect()
    assert len(pseudonymized) == len(texts) and any(
        row.n_replaced for row in pseudonymized
    )
    assert all(
        (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
        for row in pseudonymized
    )


def write_corpus(data_dir, rows):
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(docs, schema), data_dir / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": "int64", "toxic": "int32"}).empty_table(),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(77, 40)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insult is synthetic test data.
    rows = [
        (1, f"You stupid idiot.\n{random_text(2, 12)}"),
        (2, random_text(2, 240)),
        (3, f"{random_text(3, 240)}\n{random_text(2, 24)}"),
        (4, random_text(2, 240, line_words=7)),
        (5, f"{random_text(5, 240)}\n{random_text(77, 20)}"),
        (6, random_text(6, 5000)),
        (7, None),
        (8, random_text(3, 240)),
    ]
    expected_docs = [rows[1], (3, random_text(3, 240)), rows[5], rows[6]]
    chunks = reference_chunks(expected_docs, "word_bpe_49k.json", 1, False, 4096)
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).select(
        "doc_id", "piece", "ids_crc32"
    )
    assert to_sorted_tuples(packed) == to_sorted_tuples(
        (doc_id, n, zlib.crc32(np.array(ids, "<u4"))) for doc_id, n, ids in chunks
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_stages_preserve_schema_on_edge_case_documents(spark, tmp_path, rows):
    docs = documents(spark, rows)
    data_dir = write_corpus(tmp_path, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        assert set(result.collect()) <= set(docs.collect())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).count() == len(rows)
