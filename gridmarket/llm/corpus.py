"""Corpus table schemas and the key used to join results back to their source rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType

from gridmarket.sources.catalog import Table

_ID, _TEXT = LongType(), StringType()

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": LongType(),
    },
)
LABELS = Table("labels", {"doc_id": _ID, "toxic": IntegerType()})
BENCHMARK = Table("benchmark", {"item_id": _ID, "text": _TEXT})
EMBEDDINGS = Table("embeddings", {"vec_id": _ID, "embedding": ArrayType(FloatType())})
PAGES = Table("pages", {"page_id": _ID, "url": _TEXT, "html": _TEXT})


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def document_key() -> Column:
    """Build the composite join key ``document`` from the document ID and a hash of the text.

    Unlike ``doc_id`` alone, it is null-safe and distinguishes different texts that share an ID.
    """
    # Keep the hash nullable so the key's type matches its type when read back, avoiding a cast and a shuffle in joins.
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    ).alias("document")
