"""Rule-based quality filtering, with rule results stored as a bitmask so that each text is scanned only once.

:func:`build_ledger` computes each text's quality metrics and sets one bit per failed rule. A policy is a
mask over those bits, so :func:`apply_policy`, :func:`rule_ablation` and :func:`compare_policies` need
only the stored ledger, which is a small fraction of the size of the corpus.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import utf8_bytes, batched_text_udf, with_struct_fields

REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


class QualityMetrics(NamedTuple):
    """Per-document metrics used by the rules. Words are split on ASCII whitespace and lines on ``\\n``."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among #*$%&|<>
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: (
        int  # words covered by repeated 8-grams, including the first occurrence
    )
    n_lines: int  # non-blank lines
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_letterless_words: int
    n_stutter_words: int  # words identical to the previous word
    n_upper: int  # A to Z
    n_lower: int  # a to z


class Rule(NamedTuple):
    """A quality rule, defined by a SQL predicate on the metrics that is true when a document fails."""

    bit: int
    name: str
    fails_if: str


# Stored ledgers depend on these bit positions, so assign a new bit to any new or changed rule.
RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "duplicate_lines", "n_dup_lines >= 5 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
    Rule(6, "few_letters", "100 * n_letterless_words > 30 * n_words"),
    Rule(7, "shouting", "n_upper > n_lower"),
    Rule(8, "stutter", "100 * n_stutter_words > 20 * n_words"),
    Rule(9, "bullet_list", "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "teasers", "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines"),
)


class Policy(NamedTuple):
    """The rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return the bitmask of the policy's rules. Raises ``KeyError`` for an unknown rule name."""
        bits = {rule.name: rule.bit for rule in rules}
        return sum({1 << bits[name] for name in self.rules})


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
MARKUP_POLICY = Policy(
    2, (*BASE_POLICY.rules, "symbols", "duplicate_lines", "short_words", "long_words")
)
CURRENT_POLICY = Policy(
    3,
    (
        *MARKUP_POLICY.rules,
        "few_letters",
        "shouting",
        "stutter",
        "bullet_list",
        "teasers",
    ),
)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace ``text`` with its :class:`QualityMetrics` and ``failed_bits``, a bitmask of the failed rules.

    A null or empty text has all-zero metrics and fails only ``too_short``. Returns one row per input
    row, including duplicates.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    metrics_schema = ", ".join(f"{name} bigint" for name in QualityMetrics._fields)
    metrics = batched_text_udf(
        docs.sparkSession, lambda texts: map(measure, texts), metrics_schema
    )(utf8_bytes())
    failure_flags = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    failed_bits = reduce(
        lambda acc, flag: acc.bitwiseOR(flag), failure_flags, F.lit(0).cast("bigint")
    )
    return (
        with_struct_fields(docs, metrics)
        .drop("text")
        .withColumn("failed_bits", failed_bits)
    )


def fails_policy(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Return a boolean column that is true when a ledger row fails any rule in ``policy``."""
    return F.col("failed_bits").bitwiseAND(policy.mask(rules)) != 0


def apply_policy(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``reasons``, the names of the policy's rules that the row fails."""
    reasons = (
        F.when(fails_policy(policy._replace(rules=(name,)), rules), name)
        for name in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": ~fails_policy(policy, rules),
            "policy_version": F.lit(policy.version),
            "reasons": F.array_compact(F.array(*reasons).cast("array<string>")),
        }
    )


def rule_ablation(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report the impact of toggling each rule individually. Returns no rows for an empty ledger.

    ``n_decided`` and ``words_decided`` count the documents, and their words, that fail the rule but no
    other rule in the policy. They would be kept if an ``in_policy`` rule were removed, or filtered out
    if a rule outside the policy were added. ``fails_with`` and ``always_fails_with`` are bitmasks of
    the other rules failed by any and by all of the rule's ``n_failed`` documents, respectively.
    """
    policy_mask = policy.mask(rules)
    rule_structs = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for rule in rules
    )
    fails_rule = F.col("failed_bits").bitwiseAND(F.col("bit")) != 0
    other_failed_bits = F.col("failed_bits").bitwiseAND(F.bitwise_not("bit"))
    is_sole_failure = fails_rule & (other_failed_bits.bitwiseAND(policy_mask) == 0)
    return (
        _aggregate_by_failed_bits(ledger)
        .select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule", (F.col("bit").bitwiseAND(policy_mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_sole_failure, F.col("n_docs")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(F.when(is_sole_failure, F.col("n_words")).otherwise(0)).alias(
                "words_decided"
            ),
            F.coalesce(F.bit_or(F.when(fails_rule, other_failed_bits)), F.lit(0)).alias(
                "fails_with"
            ),
            F.coalesce(
                F.bit_and(F.when(fails_rule, other_failed_bits)), F.lit(0)
            ).alias("always_fails_with"),
        )
    )


def compare_policies(
    ledger: DataFrame,
    old_policy: Policy,
    new_policy: Policy,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count documents and words by outcome under the old (``kept_before``) and new (``kept_after``) policy."""
    outcome_cols = (~fails_policy(old_policy, rules)).alias("kept_before"), (
        ~fails_policy(new_policy, rules)
    ).alias("kept_after")
    return (
        _aggregate_by_failed_bits(ledger)
        .groupBy(*outcome_cols)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def measure(text: bytes) -> QualityMetrics:
    """Compute the quality metrics of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letterless_candidates = (
        word.decode(errors="replace") for word in words if not word[:1].isalpha()
    )
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(
            text.translate(None, string.whitespace.encode() + _CONTINUATION_BYTES)
        ),
        n_symbols=_count_matching_bytes(text, _SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_letterless_words=sum(
            not _LETTER_PATTERN.search(word) for word in letterless_candidates
        ),
        n_stutter_words=sum(map(eq, words, words[1:])),
        n_upper=_count_matching_bytes(text, string.ascii_uppercase.encode()),
        n_lower=_count_matching_bytes(text, string.ascii_lowercase.encode()),
    )


def _aggregate_by_failed_bits(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _count_matching_bytes(text: bytes, target_bytes: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    n_repeated = previous_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_repeated += start + REPEAT_WINDOW - max(start, previous_end)
            previous_end = start + REPEAT_WINDOW
    return n_repeated
