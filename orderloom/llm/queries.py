"""Corpus queries over a data directory containing ``documents``, ``labels``, ``benchmark`` and ``pages``."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    byte_bpe,
    decontamination,
    language_id,
    main_text,
    perplexity,
    pseudonyms,
    repeated_spans,
    rule_ledger,
    simhash,
    toxicity,
)
from orderloom.llm.runtime import utf8_bytes, broadcast_or_salted_join
from orderloom.sources.scratch import stage

RANK_FILE = "byte_bpe_50k.tiktoken"

# Spark config key for the pseudonymization secret. If unset, a public demo secret is used, which offers no protection.
SECRET_SETTING = "spark.orderloom.pseudonym.secret"
DEMO_SECRET = "for demonstration only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of the document ids held out from training to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Read the 50k byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or log a warning and fall back to the public demo secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or DEMO_SECRET


def train_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract(pages, main_text.train(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.predict_language(
        docs, language_id.train(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its toxic sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, train_toxicity(docs, data_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_sentences"
    )


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule ledger metrics and the filtering decision under the current policy."""
    ledger = stage(
        rule_ledger.build_ledger(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return rule_ledger.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rule_ledger.fails_policy(rule_ledger.BASE_POLICY).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
        F.array_join("reasons", ",").alias("reasons"),
    )


def cut_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    deduped = repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.length(utf8_bytes()).cast("bigint")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contained_items(docs, benchmark)


def judge_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, training on the high-quality non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    train_ids = (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~held_out())
        .select("doc_id")
    )
    model = perplexity.train(
        broadcast_or_salted_join(
            docs, train_ids, "doc_id", train_ids.count(), "left_semi"
        )
    )
    return perplexity.flag_low_perplexity(perplexity.score_perplexity(docs, model))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_replaced"),
        "pii_kinds",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (edges: Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
