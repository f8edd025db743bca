"""Detection of lexicon term mentions in text, with context flags that indicate the intent of each mention."""

import re
from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridmarket.llm.batches import (
    remembered,
    configure_arrow_batch_size,
    iter_text_slices,
)
from gridmarket.llm.lexicon import Lexicon

CONTEXT_WORDS = 6
QUOTE_WORDS = 60

_WORD_CACHE_SIZE = 150_000

# English, German, French and Spanish cue words for reported speech, negation and second-person address.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called calls quoted quote word term slur insult insulted "
    "sagte schrieb nannte wort zitat dit écrit traité mot dijo escribió llamó palabra".split()
)
_NEGATION_WORDS = frozenset(
    "not never isn aren wasn nicht kein keine nie pas jamais nunca".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein deine toi vous tu tú eres usted".split()
)

# Digits and symbols that are substituted for letters to evade filters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

_QUOTE_PAIRS = {'"': '"', "“": "”", "„": "“", "«": "»", "»": "«"}
_DELIMITER_TOKENS = frozenset(("\n", ">", *_QUOTE_PAIRS, *_QUOTE_PAIRS.values()))
_TOKEN_PATTERN = re.compile(
    rf"[\w@$]+(?:\*+\w+)*|[{''.join(sorted(_DELIMITER_TOKENS))}]"
)

_CONTEXT_FLAGS = ("quoted", "reported", "negated", "addressed")
_MENTION_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
    }
    | dict.fromkeys(_CONTEXT_FLAGS, pa.bool_())
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "mentions": pa.list_(_MENTION_TYPE)}
)

TermMatch = tuple[str, int] | None


def scan_mentions(
    spark: SparkSession,
    text: Column,
    terms: Collection[str],
    ordinary: Collection[str] = (),
) -> Column:
    """Return a struct column with the full text's ``n_words`` and its ``mentions`` of ``terms``, in order of occurrence.

    Each mention has its token ``position`` (counting words and delimiters), the ``word``, the matched ``term``, their
    edit distance as ``edits``, and the context flags ``quoted``, ``reported``, ``negated`` and ``addressed`` (directed
    at someone). Words in ``ordinary`` are excluded from fuzzy matching. Null text is treated as empty.
    """
    configure_arrow_batch_size(spark)
    # Workers reuse their copy of a broadcast value across tasks, so the word lookup cache persists with it.
    broadcast_state = spark.sparkContext.broadcast(
        (list(terms), frozenset(ordinary), {})
    )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon_terms, ordinary_words, cache = broadcast_state.value
        match_words = partial(_match_words, Lexicon(lexicon_terms), ordinary_words)
        cached_lookup = partial(
            remembered, cache, _WORD_CACHE_SIZE, compute=match_words
        )
        for texts in batches:
            yield pa.concat_arrays(
                [
                    pa.array(
                        _scan_texts(chunk.to_pylist(), cached_lookup), _SCAN_RESULT_TYPE
                    )
                    for chunk in iter_text_slices(texts)
                ]
            )

    return scan_batches(text)


def _match_words(
    lexicon: Lexicon, ordinary: frozenset[str], words: list[str]
) -> list[TermMatch]:
    normalized_words = [
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE)
        for word in words
    ]
    matches = zip(words, lexicon.match(normalized_words), strict=True)
    return [
        None if match and match[1] and word in ordinary else match
        for word, match in matches
    ]


def _scan_texts(
    texts: list[str], match_words: Callable[[Collection[str]], list[TermMatch]]
) -> Iterator[dict]:
    tokenized = [_TOKEN_PATTERN.findall(text.lower()) for text in texts]
    vocabulary = set().union(*tokenized)
    matches = {
        word: match
        for word, match in zip(vocabulary, match_words(vocabulary), strict=True)
        if match
    }
    for text, tokens in zip(texts, tokenized, strict=True):
        positions = (
            ()
            if matches.keys().isdisjoint(tokens)
            else (i for i, token in enumerate(tokens) if token in matches)
        )
        yield {
            "n_words": len(tokens) - sum(map(text.count, _DELIMITER_TOKENS)),
            "mentions": [
                (i, tokens[i], *matches[tokens[i]], *_get_context_flags(tokens, i))
                for i in positions
            ],
        }


def _get_context_flags(tokens: list[str], position: int) -> tuple[bool, ...]:
    """Return a mention's context flags, based on the surrounding tokens on the same line.

    ``before`` and ``after`` are both ordered nearest token first.
    """
    start = max(0, position - QUOTE_WORDS)
    before = [*reversed(tokens[start:position]), *(() if start else "\n")]
    after = [*tokens[position + 1 : position + 1 + QUOTE_WORDS], "\n"]
    after = after[: after.index("\n")]
    in_block_quote = False
    if "\n" in before:
        before = before[: before.index("\n")]
        in_block_quote = before[-1:] == [">"]

    closing_quote = None
    for delimiter in filter(_DELIMITER_TOKENS.__contains__, reversed(before)):
        closing_quote = (
            None
            if delimiter == closing_quote
            else closing_quote or _QUOTE_PAIRS.get(delimiter)
        )
    context_tokens = before[:CONTEXT_WORDS] + after[:CONTEXT_WORDS]
    return (
        in_block_quote or closing_quote in after,
        not _REPORTING_WORDS.isdisjoint(context_tokens),
        not _NEGATION_WORDS.isdisjoint(before[:3]),
        not _SECOND_PERSON_WORDS.isdisjoint(context_tokens),
    )
