"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet on shared storage and read back, so
losing an executor recomputes at most part of one stage.

Every stage accepts empty tables and nulls in any column, and all but the last pass extra columns through. Duplicate
rows are processed identically until the near-duplicate stage keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm import (
    decontamination,
    line_dedup,
    packing,
    queries,
    simhash,
    toxicity,
)
from gridmarket.llm.corpus import BENCHMARK, DOCUMENTS
from gridmarket.session import build_session
from gridmarket.sources.catalog import read_table
from gridmarket.sources.folders import new_scratch_path, scratch_space, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id. Documents are kept even if no lines remain.

    ``n_chars`` is recomputed where the text changed; all other values, including null texts, are preserved.
    """
    deduplicated = line_dedup.dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, the one with the smallest id. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its token ids and position in a training sequence.

    A null or empty text yields only the end token. ``packing.assemble_sequences`` concatenates each sequence's chunks.
    """
    return packing.pack_pieces(queries.tokenize_into_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Stage outputs are kept; their intermediate tables are deleted."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    checkpoint_dir = new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Write the training sequences of a corpus as a Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the sequences")
    arguments = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        sequences = write_table(
            packing.assemble_sequences(run(spark, arguments.data)),
            f"{arguments.output}/sequences",
        )
    print(f"Wrote {sequences.count()} sequences to {arguments.output}/sequences")


if __name__ == "__main__":
    main()
