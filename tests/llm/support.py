"""Synthetic documents for the corpus tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate or result columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "fingerprint",
    "first",
    "found",
    "kept",
    "key",
    "length",
    "marks",
    "n_words",
    "offset",
    "rank",
    "result",
    "scores",
    "spans",
    "toxic",
    "version",
    "words",
    "with.dot",
)


def prose(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of random lowercase words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "w" + "".join(chr(97 + int(digit)) for digit in str(n)) for n in word_ids
    )


def generate_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs with nulls, blanks, unusual characters, duplicates and long texts."""
    duplicate_text = prose("repeated", 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "Ünï CÖDE\xa0joined too \x1c\x00 😀 字 <|endoftext|> <s> ▁a  b "),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, prose("same id", 70) + " " + duplicate_text),
        (None, duplicate_text),
        (None, None),
        (-7, prose("negative", 60)),
        (9007, prose("long", 60_000)),
        (9008, "x" * 50_000),
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs with null metadata and conflicting columns."""
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows per distinct combination of values in ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
