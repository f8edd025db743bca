"""Queries that run the corpus operators with production settings over the full tables in a data directory."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm import (
    credentials,
    decontamination,
    line_dedup,
    packing,
    simhash,
    token_shards,
    toxicity,
    warc,
)
from gridmarket.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    text_or_empty,
)
from gridmarket.llm.neighbours import nearest_neighbours
from gridmarket.llm.pseudonyms import pseudonymize
from gridmarket.llm.tokens import Encoding, tokenize_documents
from gridmarket.sources.catalog import read_table
from gridmarket.sources.folders import new_scratch_path

N_NEIGHBOURS = 20
QUERY_STRIDE = 20
PSEUDONYM_KEY_SETTING = "spark.gridmarket.pseudonym.secret"

_DEMO_KEY = "public key for demonstrations only"


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.train(
        _read_document_texts(spark, data_dir),
        read_table(spark, data_dir, LABELS).filter(~_is_holdout()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A third of the ids are held out for evaluation."""
    return toxicity.score_documents(
        _read_document_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("mentions").alias("n_mentions"),
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed matrices of byte-level BPE token ids, then read all sequences back."""
    path = output_dir or new_scratch_path(spark, "token-shards")
    token_shards.write_token_shards(
        _read_document_texts(spark, data_dir),
        path,
        Encoding.load("byte_bpe_50k.json", end_id=50256),
    )
    return token_shards.read_token_shards(spark, path)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    deduplicated = line_dedup.dedup_lines(_read_document_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and hash of matched items, and contamination flag."""
    overlap = decontamination.find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, BENCHMARK)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(_read_document_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose id is a multiple of ``QUERY_STRIDE``."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings, N_NEIGHBOURS
    )


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with word-level BPE into pieces that fit a sequence, each with an ``ids_crc32`` checksum."""
    encoding = Encoding.load(
        "word_bpe_49k.json", end_id=1, dtype="<u4", literal_specials=False
    )
    return tokenize_documents(docs, encoding, packing.CAPACITY).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum in place of its token ids."""
    return packing.pack_pieces(
        tokenize_into_pieces(_read_document_texts(spark, data_dir)).drop("ids")
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with per-kind counts and a SHA-256 of the spans.

    The counts and hash exclude weak matches, which are only reported together with another part of a credential.
    """

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(rule.name)
            for rule in credentials.CREDENTIAL_RULES
            if not rule.is_weak
        ),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: ~span.is_weak)), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each record's metadata."""
    path = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, PAGES), path)
    records = warc.read_archives(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced.

    ``key`` defaults to the ``PSEUDONYM_KEY_SETTING`` session config, then falls back to a public key with a warning.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(
        _read_document_texts(spark, data_dir), key or _DEMO_KEY
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_replaced")
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS, ["doc_id", "text"])


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
