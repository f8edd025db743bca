"""Tests for fuzzy lexicon matching, context-aware toxicity scoring and model training. All insults are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmarket.llm import toxicity
from gridmarket.llm.lexicon import Lexicon, max_edit_distance
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, documents, random_text


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("aéc", max_size=12), max_size=30),
)
def test_lexicon_matches_nearest_term_by_edit_distance(terms, words):
    for word, match in zip(words, Lexicon(terms).match(words), strict=True):
        candidates = {
            term: edit_distance(word, term)
            for term in terms
            if edit_distance(word, term) <= max_edit_distance(term)
        }
        assert match in (
            [
                (term, edits)
                for term, edits in candidates.items()
                if edits == min(candidates.values())
            ]
            or [None]
        )


def test_stems_match_words_of_any_length():
    matches = Lexicon(["grob-", "grobian"]).match(
        ["grob", "grob" + "x" * 500, "gro", "agrob", "gorbian", "x" * 500]
    )
    assert matches == [("grob-", 0), ("grob-", 0), None, None, ("grobian", 1), None]


def test_distinguishes_abuse_from_quotation_despite_misspellings(spark):
    abusive = [
        "You are an idiot.",
        "you idoit, you stupd moorn",
        "What a 1d10t and an id*ot, such an imbeccille.",
        'She said "good day" and went. Then again, you are a moron. "Bye" for now.',
        random_text(1, 20_000)
        + "\nYou stupid idiot, you moron, you loser.\n"
        + random_text(2, 20_000),
    ]
    benign = [
        'The witness said "you are an idiot" was shouted twice.',
        "Il a dit « idiot » hier, und sie sagte „moron“ dazu.",
        "> you are an idiot\nPlease do not write such things here.",
        "The word moron was once a medical term.",
        "You are very kind.",
    ]
    docs = documents(spark, list(enumerate(abusive + benign)))
    scores = dict(
        toxicity.score_documents(docs, toxicity.ToxicityModel())
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[n] >= toxicity.THRESHOLD for n in range(10)] == [True] * 5 + [
        False
    ] * 5

    filtered = toxicity.drop_toxic(docs, toxicity.ToxicityModel())
    assert filtered.columns == docs.columns
    assert to_sorted_tuples(filtered.select("text")) == to_sorted_tuples(
        (text,) for text in benign
    )


def make_synthetic_example(doc_id):
    rng = random.Random(doc_id)
    words = random_text(doc_id, 60).split()
    is_toxic = doc_id % 5 == 0
    toxic_words = (
        [rng.choice(["blockhead", "dolt" + rng.choice("abcdefgh")]) for _ in range(2)]
        if is_toxic
        else []
    )
    return (
        doc_id,
        " ".join(rng.sample([*words, *toxic_words, "blockade"], 61 + len(toxic_words))),
        int(is_toxic),
    )


def test_training_learns_terms_and_ignores_lookalikes_and_near_duplicates(spark):
    examples = [make_synthetic_example(doc_id) for doc_id in range(300)]
    examples += [(1000 + n, f"{examples[0][1]} copy{n}", 1) for n in range(60)]
    examples += [
        (2000, None, 0),
        (2001, "", 1),
        (2002, "no label", None),
        (None, "no id", 1),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
    labels = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, _, toxic in examples * 2], "doc_id long, toxic int"
    )
    model = toxicity.train(docs, labels, starter_terms=())
    assert model.terms == ("blockhead", "dolt-")
    assert model == toxicity.train(docs.repartition(5), labels, starter_terms=())

    seeded_model = toxicity.train(docs, labels, starter_terms=["blockage"])
    assert seeded_model.ordinary_words == ("blockade",)
    texts = [
        f"{random_text(7, 60)} {words}"
        for words in ("blokhead doltish", "blockade blockade blockade")
    ]
    filtered = toxicity.drop_toxic(
        documents(spark, list(enumerate(texts))), seeded_model
    )
    assert to_sorted_tuples(filtered.select("doc_id")) == [(1,)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_labels(spark, rows):
    model = toxicity.train(
        documents(spark, rows), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model == toxicity.ToxicityModel()
    scored = toxicity.score_documents(documents(spark, rows), model).collect()
    assert to_sorted_tuples((row.doc_id,) for row in scored) == to_sorted_tuples(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 < row.score < 0.1 for row in scored)
