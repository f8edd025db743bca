"""Tests for tokenization and sequence packing, checked against whole-text tokenization and naive reference packers."""

import os
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmarket.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from gridmarket.llm.token_shards import (
    pack_best_fit,
    read_token_shards,
    write_token_shards,
)
from gridmarket.llm.tokens import Encoding, tokenize_documents
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, documents, random_text

FRAGMENTS = [
    *" \n\t \u0085 ́\x1caZ7.é日Σ😀'<İ×,!\r",
    " ",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
ROWS = [
    *((n, random_text(n, 3 * n)) for n in range(40)),
    *(
        (1000 + n, "".join(random.Random(n).choices(FRAGMENTS, k=n % 60)))
        for n in range(900)
    ),
    (500, random_text(500, 20_000)),
    *EDGE_CASE_ROWS,
]
LENGTHS = st.lists(st.integers(1, 30), max_size=40)


def reference_chunks(rows, tokenizer_name, eos_id, literal_specials, chunk_size):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    tokenizer.encode_special_tokens = literal_specials
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield from (
            (doc_id, start // chunk_size, ids[start : start + chunk_size])
            for start in range(0, len(ids), chunk_size)
        )


def reference_best_two_fit(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        free_space = capacity - sum(packed[:-1])
        candidates = [
            length for length, n in Counter(remaining).items() for _ in range(min(n, 2))
        ]
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted([*remaining, packed.pop()], reverse=True)
            for length in pair:
                packed.append(length)
                remaining.remove(length)
        yield packed


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("literal_specials", [True, False])
def test_chunks_match_whole_text_tokenization(spark, name, literal_specials):
    encoding = Encoding.load(name, 1, dtype="<u4", literal_specials=literal_specials)
    chunks = tokenize_documents(documents(spark, ROWS), encoding, 50).collect()
    assert all(
        row.start == 50 * row.piece and 4 * row.length == len(row.ids) for row in chunks
    )
    actual = (
        (row.doc_id, row.piece, np.frombuffer(row.ids, "<u4").tolist())
        for row in chunks
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_chunks(ROWS, name, 1, literal_specials, 50)
    )


@given(LENGTHS)
def test_best_two_fit_patterns_match_reference(lengths):
    patterns = best_two_fit(np.bincount(np.array(lengths * 3, int), minlength=31))
    assert [pattern for pattern, n in patterns for _ in range(n)] == list(
        reference_best_two_fit(lengths * 3, 30)
    )


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit(np.bincount([4, 4, 3, 3, 3, 3], minlength=11))) == [
        ([4, 3, 3], 2)
    ]


def test_packed_sequences_are_contiguous_and_complete(spark):
    packed = pack_documents(
        documents(spark, ROWS), Encoding.load("word_bpe_49k.json", 1), 64
    )
    chunks = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    expected = list(reference_chunks(ROWS, "word_bpe_49k.json", 1, True, 64))
    tokens_by_sequence = {
        sequence_id: np.frombuffer(row.ids, "<u2").tolist()
        for sequence_id, row in sequences.items()
    }
    actual = (
        (
            row.doc_id,
            row.piece,
            tokens_by_sequence[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in chunks
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    layout = [sequences[sequence_id].lengths for sequence_id in range(len(sequences))]
    assert layout == list(
        reference_best_two_fit([len(ids) for _, _, ids in expected], 64)
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, rank string, salt map<int, int>, offset string"
    packed = pack_pieces(spark.createDataFrame([(1, 0, 5, "a", None, "c")], schema), 8)
    assert to_sorted_tuples(packed) == [(1, 0, 5, "a", None, 0, 0)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length, "", {}, "") for length in (None, 0, 9, 8)], schema
            ),
            8,
        )


@given(LENGTHS)
def test_best_fit_selects_fullest_sequence_that_fits(lengths):
    fill_levels = []
    for length, (sequence_id, offset) in zip(
        lengths, pack_best_fit(lengths, 30), strict=True
    ):
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 30), default=0
        )
        fill_levels += [] if best_fill else [0]
        assert fill_levels[sequence_id] == offset == best_fill
        fill_levels[sequence_id] += length


def test_token_shards_round_trip(spark, tmp_path):
    encoding = Encoding.load("byte_bpe_50k.json", 50256)
    shard_dir = tmp_path / "my shards"
    manifest = write_token_shards(
        documents(spark, ROWS), str(shard_dir), encoding, 64, shard_text_bytes=40_000
    ).collect()
    assert len(manifest) > 2

    actual = []
    for row in read_token_shards(spark, str(shard_dir)).collect():
        ids, positions = (
            np.frombuffer(data, "<u2").tolist()
            for data in (row.input_ids, row.position_ids)
        )
        segments, n_padding = list(pairwise(row.cu_seqlens)), 64 - row.cu_seqlens[-1]
        assert (
            positions
            == [position for start, end in segments for position in range(end - start)]
            + [0] * n_padding
        )
        assert ids[row.cu_seqlens[-1] :] == [50256] * n_padding
        actual += zip(
            row.doc_ids,
            row.pieces,
            (ids[start:end] for start, end in segments),
            strict=True,
        )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_chunks(ROWS, "byte_bpe_50k.json", 50256, True, 64)
    )
    assert sum(row.n_tokens for row in manifest) > 0.98 * 64 * sum(
        row.n_sequences for row in manifest
    )

    longest_doc_tokens = [
        token
        for _, _, ids in sorted(chunk for chunk in actual if chunk[0] == 500)
        for token in ids
    ]
    assert Tokenizer.from_str(encoding.definition).decode(
        longest_doc_tokens[:-1]
    ) == random_text(500, 20_000)

    write_token_shards(
        documents(spark, ROWS[::-1]).repartition(5),
        str(tmp_path / "again"),
        encoding,
        64,
        40_000,
    )
    assert all(
        (shard_dir / row.file).read_bytes()
        == (tmp_path / "again" / row.file).read_bytes()
        for row in manifest
    )
    assert np.load(shard_dir / manifest[0].file)["input_ids"].shape == (
        manifest[0].n_sequences,
        64,
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), str(shard_dir), encoding)


def test_handles_empty_input(spark, tmp_path):
    encoding = Encoding.load("byte_bpe_50k.json", 50256)
    assert pack_documents(documents(spark, []), encoding).collect() == []
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), encoding).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
