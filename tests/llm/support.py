"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMN_NAMES = (
    "key",
    "record",
    "runs",
    "found",
    "score",
    "count",
    "n",
    "row",
    "group",
    "hash",
    "item",
    "data",
    "Kept",
)


def prose(
    seed: object,
    n_words: int,
    alphabet: str = "abcdefghiklmnoprstu",
    n_distinct: int = 5_000,
) -> str:
    """Generate random text from a vocabulary that is built from ``alphabet`` and independent of ``seed``."""
    rng = random.Random(str(seed))
    word_rngs = (random.Random(rng.randrange(n_distinct)) for _ in range(n_words))
    return " ".join(
        "".join(word_rng.choices(alphabet, k=word_rng.randint(3, 8)))
        for word_rng in word_rngs
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    return create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value ``mine`` for each name in ``CLASHING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMN_NAMES, F.lit("mine")))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` to get a deterministic order for any value types."""
    return sorted(rows, key=repr)
