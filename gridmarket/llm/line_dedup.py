"""Cross-document line deduplication, backed by an LSM-style index of sorted runs of line hashes.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased. The first document that
contains a key owns it and keeps all its lines with that key; those lines are removed from every other document. Lines
whose key is shorter than a minimum length are always kept. The implementation uses only DataFrame and SQL functions.
"""

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.corpus import document_key, text_or_empty
from gridmarket.session import session_settings, get_shuffle_partitions
from gridmarket.sources.bucketed import SORTED_BUCKET_SCAN_SETTINGS, BucketedTable
from gridmarket.sources.folders import (
    list_names,
    materialize,
    new_scratch_path,
    read_marker,
    scratch_space,
    write_note,
    write_table,
)

MIN_KEY_LENGTH = 10
N_BATCHES = 4
RUNS_PER_LEVEL = 3

_WHITESPACE = " \t\n\v\f\r"
_RUN_SCHEMA = "line_hash binary, doc_id long"


def dedup_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH, n_batches: int = N_BATCHES
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed from ``text``, adding ``n_lines`` and ``n_dropped``.

    Documents are added to a new index in ``n_batches`` ascending id ranges, so the smallest id owns each key regardless
    of the number of batches. Null or empty text counts as one empty line and is left unchanged. Rows that share an id
    count as one owner, and all of them are returned. A row with a null id owns no keys and keeps all its lines. Other
    columns pass through, except that existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    spark = docs.sparkSession
    duplicates_path = new_scratch_path(spark, "dropped-lines")
    quantiles = docs.agg(
        F.percentile_approx("doc_id", [i / n_batches for i in range(n_batches)])
    ).first()[0]
    bounds = sorted(set((quantiles or [])[1:]))
    batch_col = sum(
        ((F.col("document.doc_id") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    with scratch_space(spark):
        lines = hash_lines(docs, min_key_length).withColumn("batch", batch_col)
        lines = write_table(lines, new_scratch_path(spark, "line-hashes"), "batch")
        index = LineIndex(spark, new_scratch_path(spark, "line-index"))
        owners = [
            index.add(lines.filter(F.col("batch") == batch_no))
            for batch_no in range(len(bounds) + 1)
        ]
        duplicates = write_table(
            _find_duplicate_lines(lines, reduce(DataFrame.unionByName, owners)),
            duplicates_path,
        )
    return _remove_lines(docs, duplicates)


def dedup_batch(
    docs: DataFrame, index: "LineIndex", min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Apply ``dedup_lines`` semantics to one incremental batch. Earlier batches take precedence, then the smallest id.

    Reprocessing a batch gives the same result, so a failed job can safely be retried.
    """
    lines = materialize(hash_lines(docs, min_key_length), "line-hashes")
    return _remove_lines(docs, _find_duplicate_lines(lines, index.add(lines)))


def hash_lines(docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``(document, line_no, line_hash)`` for each line eligible for deduplication.

    The hash is the first 128 bits of the SHA-256 of the line's key.
    """
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(document_key(), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    keys = lines.select(
        "document", "line_no", F.btrim("line", F.lit(_WHITESPACE)).alias("key")
    )
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    is_ascii = F.length("key") == F.octet_length("key")
    lowercase_key = F.when(is_ascii, F.lower("key")).otherwise(
        F.translate("key", ascii_uppercase, ascii_lowercase)
    )
    line_hash = F.unhex(F.substring(F.sha2(lowercase_key, 256), 1, 32))
    return keys.filter(F.length("key") >= min_key_length).select(
        "document", "line_no", line_hash.alias("line_hash")
    )


class LineIndex:
    """A single-writer index of line hashes and their owning documents, stored in a folder as immutable sorted runs.

    A run is a Parquet table bucketed and sorted by hash, so a batch can be merge-joined against it without shuffling or
    sorting the run. Each batch adds a run at level 0, and ``runs_per_level`` runs are compacted into one at the next
    level, which keeps the number of runs logarithmic. Versioned manifests list the active runs, so an interrupted write
    leaves the index unchanged. Runs not listed in the latest manifest may be expired. ``n_buckets`` is fixed by the
    first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs_per_level: int = RUNS_PER_LEVEL,
        n_buckets: int | None = None,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError(f"runs_per_level must be at least 2, got {runs_per_level}")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        manifests = (
            read_marker(spark, f"{folder}/{name}")
            for name in reversed(list_names(spark, folder, "manifest-*"))
        )
        empty_manifest = {
            "version": 0,
            "n_buckets": n_buckets or get_shuffle_partitions(spark),
            "levels": [[]],
        }
        self._manifest = next(filter(None, manifests), empty_manifest)

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, grouped by level."""
        return [list(level) for level in self._manifest["levels"]]

    def unclaimed(self, lines: DataFrame) -> DataFrame:
        """Return ``(line_hash, doc_id)`` with the smallest id per hash, excluding hashes owned by another document."""
        first_occurrences = lines.groupBy("line_hash").agg(
            F.min("document.doc_id").alias("doc_id")
        )
        candidates = first_occurrences.repartition(
            self._manifest["n_buckets"], "line_hash"
        )
        has_other_owner = (F.col("line_hash") == F.col("known_hash")) & (
            F.col("doc_id") != F.col("owner")
        )
        for name in (name for level in reversed(self.levels) for name in level):
            candidates = candidates.join(
                self._read(name).toDF("known_hash", "owner").hint("merge"),
                has_other_owner,
                "left_anti",
            )
        return candidates

    def add(self, lines: DataFrame) -> DataFrame:
        """Write the unclaimed hashes in a batch of ``hash_lines`` output as a new run, and return that run."""
        levels = self.levels
        new_run = self._write(self.unclaimed(lines))
        levels[0].append(new_run)
        depth = 0
        while len(levels[depth]) >= self._runs_per_level:
            if depth + 1 == len(levels):
                levels.append([])
            levels[depth + 1].append(self._compact(levels[depth]))
            levels[depth], depth = [], depth + 1
        manifest = {
            **self._manifest,
            "version": self._manifest["version"] + 1,
            "levels": levels,
        }
        write_note(
            self._spark,
            f"{self._folder}/manifest-{manifest['version']:09d}.json",
            manifest,
        )
        self._manifest = manifest
        return self._read(new_run)

    def _compact(self, run_names: list[str]) -> str:
        """Merge runs into one, removing the duplicate entries that a reprocessed batch writes to a newer run."""
        entries = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(self._run(name).folder for name in run_names)
        )
        return self._write(
            entries.repartition(self._manifest["n_buckets"], "line_hash").distinct()
        )

    def _write(self, owners: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        with session_settings(self._spark, SORTED_BUCKET_SCAN_SETTINGS):
            self._run(name).write(owners)
        return name

    def _read(self, name: str) -> DataFrame:
        return self._run(name).read(self._spark)

    def _run(self, name: str) -> BucketedTable:
        return BucketedTable(
            f"{self._folder}/{name}",
            _RUN_SCHEMA,
            ("line_hash",),
            self._manifest["n_buckets"],
        )


def _split_lines(column: str) -> Column:
    return F.split(text_or_empty(column), "\n")


def _find_duplicate_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the line numbers to drop per document. Including ``doc_id`` in the join key avoids skew on common lines."""
    duplicates = lines.withColumn("doc_id", F.col("document.doc_id")).join(
        owners, ["line_hash", "doc_id"], "left_anti"
    )
    return duplicates.groupBy("document").agg(F.collect_set("line_no").alias("dropped"))


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined_docs = docs.select(document_key(), F.struct("*").alias("row")).join(
        duplicates, "document", "left"
    )
    split_docs = joined_docs.select(
        "row", "dropped", _split_lines("row.text").alias("lines")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in ("n_lines", "n_dropped")
    }
    columns["text"] = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        deduped_text
    )
    columns["n_lines"] = F.size("lines").cast("long")
    columns["n_dropped"] = F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    return split_docs.select(*(column.alias(name) for name, column in columns.items()))
