"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes the session, the previous stage's output, and the data directory, which also contains
the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, including
extra columns and nulls. Texts are never truncated, and empty input produces empty output.

Run as a script to publish each stage's output: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import byte_bpe, cli, decontamination, pseudonyms, simhash, toxicity
from orderloom.llm.queries import (
    get_pseudonym_secret,
    read_table,
    read_vocabulary,
    train_toxicity,
)
from orderloom.sources.scratch import intermediates


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document predicted to be toxic.

    Null and empty texts are kept, and duplicate rows get the same prediction. Nothing is dropped unless
    the labels cover both classes.
    """
    return toxicity.drop_toxic(docs, train_toxicity(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each near-duplicate cluster.

    Null ids sort last, duplicate rows collapse to one, and null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Nothing is dropped
    if the benchmark is empty.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and keeps its ``n_chars``.
    """
    masked_df = docs.withColumn(
        "text", pseudonyms.pseudonymize_text(F.col("text"), get_pseudonym_secret(spark))
    )
    return masked_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, plus digests of the ids and of their decoded bytes.

    All rows are kept, and a null or empty text has no tokens. Existing columns of the same name are overwritten.
    """
    return byte_bpe.round_trip(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymize),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared scratch directory, so losing an executor
    recomputes at most part of one stage. A checkpoint is deleted once the next stage has written its own.
    """

    def run_first_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        with intermediates() as scope:
            _, last_stage = STAGES[n_stages - 1]
            return scope.result(
                last_stage(spark, run_first_stages(n_stages - 1), sf_dir)
            )

    return run_first_stages(len(STAGES))


if __name__ == "__main__":
    sys.exit(cli.run_stages(STAGES))
