"""Tests for the word cache, checked against uncached computation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmarket.llm.word_memory import WordCache

# Words that differ only in trailing null bytes or past the end of a cache field, with lengths around the field size.
EDGE_CASE_WORDS = [
    b"",
    b"\0",
    b"\0\0",
    b"a",
    b"a\0",
    *(b"x" * n + suffix for n in (21, 22, 23, 255, 256) for suffix in (b"y", b"z")),
]
WORDS = st.lists(st.sampled_from(EDGE_CASE_WORDS) | st.binary(max_size=30), max_size=30)


def value_of(word):
    return word[::-1] * (len(word) % 3)


def look_up(cache, words):
    cache_misses = []

    def compute(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pa.array(map(value_of, cache_misses), pa.binary())

    return (
        cache.look_up(pa.array(words, pa.binary()), compute).to_pylist(),
        cache_misses,
    )


@settings(deadline=None)
@given(st.lists(WORDS, max_size=5), st.sampled_from([1, 7, 1000]))
def test_hash_collisions_and_long_words_do_not_affect_results(batches, n_slots):
    cache = WordCache(n_slots)
    for words in batches * 2:
        assert look_up(cache, words)[0] == [value_of(word) for word in words]


def test_only_new_and_oversized_entries_miss_the_cache():
    cache = WordCache()
    long_word = b"x" * 24
    word_with_long_value = b"y" * 14
    look_up(cache, [b"", b"one", b"four", long_word, word_with_long_value])
    assert look_up(
        cache, [b"four", b"new", b"", long_word, word_with_long_value, b"one"]
    )[1] == [b"new", long_word, word_with_long_value]


def test_full_cache_evicts_old_entries_for_new_words():
    cache = WordCache(1000)
    new_words = [b"neu%d" % n for n in range(50)]
    for _ in range(5):
        look_up(cache, [b"old%d" % n for n in range(20_000)])
    look_up(cache, new_words)
    assert len(look_up(cache, new_words)[1]) <= 5
