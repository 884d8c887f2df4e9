"""Tests for the rule ledger against hand-computed metrics and the reference SQL."""

import pytest

from orderloom.llm import queries
from orderloom.llm import rule_ledger as ledgers
from orderloom.llm.rule_ledger import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    Rule,
    measure,
)
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_query_plan, sorted_tuples, tuples

CLEAN_TEXT = prose(0, 60)
EXPECTED_REASONS = {
    CLEAN_TEXT: [],
    prose(1, 100_000): [],
    None: ["too_short"],
    "": ["too_short"],
    prose(2, 19): ["too_short"],
    prose(2, 20): [],
    f"{prose(3, 15)} {prose(4, 70)} {prose(3, 15)}": [],
    f"{prose(3, 15)} {prose(4, 69)} {prose(3, 15)}": ["repeated_passages"],
    CLEAN_TEXT + "######": [],
    CLEAN_TEXT + "#######": ["symbols"],
    CLEAN_TEXT.upper(): ["shouting"],
    CLEAN_TEXT.upper().replace(" ", " | "): ["symbols", "few_letters", "shouting"],
    CLEAN_TEXT + "\nmenu item" * 6: ["duplicate_lines"],
    " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()): ["stutter"],
    "\n".join(f"- {prose(line, 9)}" for line in range(6)): ["bullet_list"],
    "\n".join(f"{prose(line, 9)}…" for line in range(6)): ["teasers"],
}


@pytest.fixture(scope="module")
def ledger(session):
    return ledgers.build_ledger(
        with_clashing_columns(
            create_documents_df(
                session,
                [*enumerate(EXPECTED_REASONS), (0, CLEAN_TEXT), (None, CLEAN_TEXT)],
            )
        )
    ).cache()


def test_computes_base_text_metrics():
    assert measure("é x  📦#\x0b<b>\n\n \né x  📦#\x0b<b>\n ".encode())[:5] == (
        6,
        16,
        6,
        1,
        0,
    )
    assert measure(b"a " * 8).n_repeat_words == 0
    assert measure(b"a " * 9).n_repeat_words == 9
    assert (
        measure(b"1 2 3 4 5 6 7 8 9 x 1 2 3 4 5 6 7 8 y 2 3 4 5 6 7 8").n_repeat_words
        == 16
    )


def test_documents_fail_expected_rules(ledger):
    expected = [*enumerate(EXPECTED_REASONS.values()), (0, []), (None, [])]
    actual = tuples(ledgers.apply_policy(ledger), "doc_id", "reasons", "kept", "record")
    assert sort_rows(actual) == sort_rows(
        [(doc_id, reasons, not reasons, "mine") for doc_id, reasons in expected]
    )


def test_ablation_matches_toggling_each_rule(ledger):
    policy = Policy(9, ("too_short", "symbols", "stutter"))
    failures = [*map(set, EXPECTED_REASONS.values()), set(), set()]

    def count_passing(rule_names: set[str]) -> int:
        return sum(not failed_rules & rule_names for failed_rules in failures)

    deltas = {
        rule.name: abs(
            count_passing({*policy.rules} ^ {rule.name})
            - count_passing({*policy.rules})
        )
        for rule in RULES
    }
    ablation = ledgers.rule_ablation(ledger, policy).toArrow()
    assert dict(tuples(ablation, "rule", "n_decided")) == deltas
    assert ("shouting", False, 2, 0b1000100, 0) in tuples(
        ablation, "rule", "in_policy", "n_failed", "fails_with", "always_fails_with"
    )


def test_stricter_policy_only_removes_documents(ledger):
    changes = sorted_tuples(
        ledgers.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY),
        "kept_before",
        "kept_after",
        "n_docs",
    )
    assert changes == [(False, False, 4), (True, False, 7), (True, True, 7)]


def test_filter_does_not_duplicate_udf_evaluation(session):
    filtered_df = ledgers.apply_policy(
        ledgers.build_ledger(create_documents_df(session, []))
    ).filter("kept")
    assert get_query_plan(filtered_df, "simple").count("ArrowEvalPython") == 1
    assert filtered_df.isEmpty()


def test_rejects_duplicate_rule_bits(session):
    with pytest.raises(ValueError, match="bit of its own"):
        ledgers.build_ledger(
            create_documents_df(session, []), [*RULES, Rule(0, "again", "true")]
        )


def test_query_matches_reference_sql(session, small_dir):
    result_df = queries.judge_by_rules(session, small_dir).drop(
        "failed_bits", "policy_version", "reasons"
    )
    assert_matches_sql(result_df, "judge_by_rules", small_dir)
