"""Small synthetic corpora and helpers for the tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for temporary and output columns, used to test for column name collisions.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "scan",
        "salt",
        "score",
        "spans",
        "copy",
        "count",
        "batch",
        "key",
        "lines",
        "dropped",
    ),
    *(
        "n_lines",
        "n_words",
        "fingerprint",
        "length",
        "ids",
        "offset",
        "shard",
        "archive",
        "payload",
        "toxic",
        "a.b",
    ),
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n \n"),
    (903, "One"),
    (904, "ÉCOLE İstanbul K ſ ΟΔΟΣ é ́x 😀 a b  c 　 日本語 \x00 \x1c end"),
    (905, "The same row is given twice, with one id."),
    (905, "The same row is given twice, with one id."),
    (906, "Two texts share an id, and this is the first."),
    (906, "Here comes the second, which is quite unlike it."),
    (None, "This row has no id at all, but it has a text."),
    (None, None),
    (-(2**63), "The smallest id that there can be."),
    (2**63 - 1, "The largest id that there can be."),
]


def random_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate ``n_words`` random words, ``line_words`` per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ghnpqrvwxyzaeiou", k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions and extra columns that test for name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES``, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison, preserving duplicates and nulls."""
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=repr,
    )
