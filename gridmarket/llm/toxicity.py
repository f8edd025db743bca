"""Lexicon-based toxicity scoring with fuzzy matching, where each mention is weighted by its context.

Training runs three steps on a bounded sample of labelled documents: select the words and stems that indicate toxicity,
build an allowlist of ordinary words that fuzzy-match them, and fit a logistic regression on the mention features.
Scoring is a single pass over the full texts, without a shuffle.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridmarket.functions.columns import with_pushdown_barrier
from gridmarket.llm.corpus import text_or_empty
from gridmarket.llm.lexicon import MAX_TERM_LENGTH, STEM_MARKER
from gridmarket.llm.mentions import scan_mentions
from gridmarket.operators.joins import join_per_series
from gridmarket.sources.folders import materialize, scratch_space

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
MAX_ORDINARY_WORDS = 200_000

# Common English insults, used to seed the lexicon for corpora with few labels.
SEED_TERMS = (
    *("asshole", "bastard", "bitch", "cretin", "dumbass", "fuck-", "idiot", "imbecile"),
    *("jerk", "loser", "moron", "scumbag", "shithead", "slut", "stupid", "whore"),
)

# Mention weight multipliers per context and per edit. An exact match with no context flags has weight 1.
_CONTEXT_FACTORS = {"quoted": 0.15, "reported": 0.3, "negated": 0.6, "addressed": 2.0}
_EDIT_FACTOR = 0.8
_BURST_WORDS = 100
_DENSITY_SMOOTHING_WORDS = 50  # Added to word counts so one match in a very short text does not give an extreme rate.

_STEM_LENGTHS = (3, 8)
_MIN_TOXIC_DOCUMENTS = 3
_MAX_VOTES_PER_DOCUMENT = 3
_MIN_LOG_LIKELIHOOD_RATIO = 14.0  # About one false positive per million candidates.
_MIN_RATE_RATIO = 12.0
_RATE_COLUMNS = ("toxic_rate", "clean_rate")

# Prior for the intercept and the total, density and burst weights. Used as is when there are no labels.
_PRIOR_WEIGHTS = (-5.0, 0.5, 1.5, 2.5)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of similar ordinary words, and logistic weights. The default model needs no labels."""

    terms: tuple[str, ...] = SEED_TERMS
    ordinary_words: tuple[str, ...] = ()
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    starter_terms: Collection[str] = SEED_TERMS,
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Documents are sampled by a hash of their id. Null labels and labels with no matching document are ignored, and
    conflicting labels resolve to toxic. Texts are approximately deduplicated. With no labels, the default model is
    returned.
    """
    spark = docs.sparkSession
    with scratch_space(spark):
        examples = materialize(
            _sample_training_examples(docs, labels, max_rows), "toxicity-examples"
        )
        terms = tuple(sorted({*starter_terms, *_select_discriminative_terms(examples)}))
        scanned = examples.select(
            "toxic", scan_mentions(spark, F.col("text"), terms).alias("scan")
        )
        scanned = materialize(scanned.select("toxic", "scan.*"), "toxicity-mentions")

        fuzzy_matches = F.filter("mentions", lambda mention: mention.edits > 0)["word"]
        false_positives = scanned.filter(F.col("toxic") == 0).select(
            F.explode(F.array_distinct(fuzzy_matches)).alias("word")
        )
        ordinary_counts = dict(
            false_positives.groupBy("word")
            .count()
            .orderBy(F.desc("count"), "word")
            .take(MAX_ORDINARY_WORDS)
        )

        # Hold out ordinary words seen in only one example, to simulate the unseen words in new documents.
        training_allowlist = [
            word for word, count in ordinary_counts.items() if count > 1
        ]
        rescanned = examples.select(
            "toxic",
            scan_mentions(spark, F.col("text"), terms, training_allowlist).alias(
                "scan"
            ),
        )
        training_data = np.array(
            rescanned.select("toxic", *_build_features(F.col("scan"))).collect(), float
        )
    training_data = training_data.reshape(-1, 1 + len(_PRIOR_WEIGHTS))
    return ToxicityModel(
        terms,
        tuple(ordinary_counts),
        _fit_weights(training_data[np.lexsort(training_data.T)]),
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, n_words, mentions)`` for every row. The score is in [0, 1] and depends only on the text.

    Null or empty text scores the same as any text without mentions. Duplicate rows and rows with a null id are scored
    like any other, and other columns are ignored.
    """
    scanned = docs.select("doc_id", _scan_documents(docs, model).alias("scan"))
    return scanned.select(
        "doc_id", _compute_score(F.col("scan"), model).alias("score"), "scan.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scanned = docs.select(
        F.struct("*").alias("row"), _scan_documents(docs, model).alias("scan")
    )
    return scanned.filter(_compute_score(F.col("scan"), model) < threshold).select(
        "row.*"
    )


def _scan_documents(docs: DataFrame, model: ToxicityModel) -> Column:
    return scan_mentions(
        docs.sparkSession, F.col("text"), model.terms, model.ordinary_words
    )


def _compute_score(scan: Column, model: ToxicityModel) -> Column:
    logit = sum(
        weight * feature
        for weight, feature in zip(model.weights, _build_features(scan), strict=True)
    )
    return 1 / (1 + F.exp(-logit))


def _build_features(scan: Column) -> list[Column]:
    """Return the intercept term and three features that are 0 without mentions: total weight, density and peak burst.

    The burst is a running sum that decays exponentially with distance, so an abusive passage is detected regardless of
    document length.
    """

    def add_mention(acc: Column, mention: Column) -> Column:
        context_factor = math.prod(
            F.when(mention[flag], factor).otherwise(1.0)
            for flag, factor in _CONTEXT_FACTORS.items()
        )
        weight = context_factor * F.pow(F.lit(_EDIT_FACTOR), mention.edits)
        decayed_sum = weight + acc.heat * F.exp(
            (acc.position - mention.position) / _BURST_WORDS
        )
        return make_accumulator(
            acc.total + weight,
            decayed_sum,
            F.greatest(acc.burst, decayed_sum),
            mention.position,
        )

    def make_accumulator(
        total: Column, decayed_sum: Column, burst: Column, position: Column
    ) -> Column:
        return F.struct(
            total.alias("total"),
            decayed_sum.alias("heat"),
            burst.alias("burst"),
            position.alias("position"),
        )

    stats = F.aggregate(
        scan.mentions,
        make_accumulator(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0)),
        add_mention,
    )
    per_thousand_words = 1000 * stats.total / (scan.n_words + _DENSITY_SMOOTHING_WORDS)
    return [
        F.lit(1.0),
        F.log1p(stats.total),
        F.log1p(per_thousand_words),
        F.log1p(stats.burst),
    ]


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_@$]+"), 0)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by a MinHash of word trigrams.

    Without deduplication, every word of a heavily duplicated toxic text would look toxic.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    trigram_hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    hashed = texts.withColumn("words", _words()).select(
        "toxic", "text", F.array_min(trigram_hashes).alias("minhash")
    )
    return (
        hashed.groupBy("minhash", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("minhash")
    )


def _select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems with a much higher, statistically significant rate in toxic than in clean examples."""
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return []
    example_id = F.xxhash64("text", "toxic").alias("example")
    tokenized = examples.select(
        example_id, "toxic", with_pushdown_barrier({"words": _words()})
    )
    class_size = F.when(F.col("toxic") == 1, class_sizes[1]).otherwise(class_sizes[0])
    weighted = tokenized.withColumn(
        "rate", 1 / (F.size("words") + _DENSITY_SMOOTHING_WORDS) / class_size
    )
    occurrences = weighted.select(
        "example", "toxic", "rate", F.explode("words").alias("word")
    )

    word_terms = materialize(_expand_words_to_terms(occurrences), "word-terms")
    term_rates = word_terms.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic_uses", *_RATE_COLUMNS))
    )
    is_frequent = F.col("toxic_uses") >= _MIN_TOXIC_DOCUMENTS
    candidate_terms = term_rates.filter(
        is_frequent & (F.col("toxic_rate") >= _MIN_RATE_RATIO * F.col("clean_rate"))
    )
    candidate_words = materialize(
        word_terms.select("word", "term").join(candidate_terms, "term"), "suspect-words"
    )

    # Count per example only for the small candidate set, capping counts so repetition in one text cannot dominate.
    candidate_occurrences = join_per_series(
        occurrences, candidate_words, ["word"], spread_by="example"
    )
    capped_count = F.least("count", F.lit(_MAX_VOTES_PER_DOCUMENT))
    term_stats = (
        candidate_occurrences.groupBy("example", "toxic", "term", *_RATE_COLUMNS)
        .count()
        .groupBy("term", *_RATE_COLUMNS)
        .agg(
            F.sum("toxic").alias("toxic_documents"),
            F.sum(capped_count * F.col("toxic")).alias("toxic_votes"),
            F.sum(capped_count).alias("votes"),
        )
    )
    llr = _log_likelihood_ratio(
        F.col("toxic_votes"),
        F.col("votes"),
        class_sizes[1] / (class_sizes[0] + class_sizes[1]),
    )
    significant_terms = term_stats.filter(
        (F.col("toxic_documents") >= _MIN_TOXIC_DOCUMENTS)
        & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return _prune_redundant_terms(
        significant_terms.orderBy(llr.desc(), "term").take(MAX_TERMS)
    )


def _expand_words_to_terms(occurrences: DataFrame) -> DataFrame:
    """Compute per-class rates for each distinct word, with one row per ``term``: the word itself and each stem."""
    word, (min_length, max_length) = F.col("word"), _STEM_LENGTHS
    word_rates = (
        occurrences.filter(F.length(word) <= MAX_TERM_LENGTH)
        .groupBy(word)
        .agg(
            F.sum("toxic").alias("toxic_uses"),
            F.sum(F.col("rate") * F.col("toxic")).alias("toxic_rate"),
            F.sum(F.col("rate") * (1 - F.col("toxic"))).alias("clean_rate"),
        )
    )
    stems = (
        F.when(
            F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(STEM_MARKER))
        )
        for n in range(min_length, max_length + 1)
    )
    return word_rates.withColumn("term", F.explode(F.array(word, *stems))).filter(
        F.isnotnull("term")
    )


def _log_likelihood_ratio(
    successes: Column, trials: Column, base_rate: float
) -> Column:
    outcomes = (successes, base_rate), (trials - successes, 1 - base_rate)
    return sum(
        F.when(n > 0, n * F.log(n / (trials * expected))).otherwise(0.0)
        for n, expected in outcomes
    )


def _prune_redundant_terms(candidates: list[Row]) -> list[str]:
    """Replace longer terms with their stem if any extra words it matches also indicate toxicity, else drop the stem."""
    selected: list[Row] = []
    # This sort order places the terms covered by a stem immediately before it.
    for row in sorted(
        candidates,
        key=lambda row: (row.term.rstrip(STEM_MARKER), -len(row.term)),
        reverse=True,
    ):
        start = len(selected)
        while (
            start
            and row.term.endswith(STEM_MARKER)
            and selected[start - 1].term.startswith(row.term[:-1])
        ):
            start -= 1
        added_toxic_rate = row.toxic_rate - sum(
            covered.toxic_rate for covered in selected[start:]
        )
        added_clean_rate = row.clean_rate - sum(
            covered.clean_rate for covered in selected[start:]
        )
        adds_toxic_words = added_toxic_rate >= max(
            _MIN_RATE_RATIO * added_clean_rate, row.toxic_rate / 100
        )
        only_merges_terms = (
            len(selected) - start > 2 and added_clean_rate <= row.clean_rate / 100
        )
        if adds_toxic_words or only_merges_terms:
            selected[start:] = [row]
    return [row.term for row in selected]


def _fit_weights(training_data: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior weights.

    Feature weights are constrained to be non-negative so that more evidence never lowers a score.
    """
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    prior = np.array(_PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + np.square(
            weights - prior
        ).sum() / 2

    lower_bounds, weights = np.array([-np.inf, 0, 0, 0]), prior
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + weights - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        is_free, step = (weights > lower_bounds) | (gradient < 0), np.zeros(len(prior))
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        weights = min(
            (np.maximum(weights - step / 4**n, lower_bounds) for n in range(6)),
            key=loss,
        )
    return tuple(weights.round(6).tolist())
