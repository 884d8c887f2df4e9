"""Test the sharded Kneser-Ney model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from orderloom.llm import perplexity
from tests.llm.support import create_documents_df, sort_rows, with_clashing_columns
from tests.support import create_df, tuples


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.levels = []
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for _ in range(order):
            counts_by_context = defaultdict(dict)
            lower_order_counts = Counter()
            for ngram, n in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = n
                lower_order_counts[ngram[1:]] += n if ngram[1:2] == ("<s>",) else 1
            self.levels.insert(
                0, (counts_by_context, self.discounts(Counter(counts.values())))
            )
            counts = lower_order_counts
        self.vocabulary = list(self.levels[0][0][()])

    @staticmethod
    def discounts(count_of_counts: Counter) -> list[float]:
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        return [
            0,
            *(
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ),
        ]

    def ngrams(self, text: str | None) -> list[tuple]:
        words = ["<s>"] * (self.order - 1) + (text or "").encode().split() + ["</s>"]
        return [
            tuple(words[pos : pos + self.order])
            for pos in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        prob = 1 / (len(self.vocabulary) + 1)
        for length, (counts_by_context, discounts) in enumerate(self.levels, 1):
            if counts := counts_by_context.get(ngram[-length:-1]):
                count = counts.get(ngram[-1], 0)
                backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
                prob = (count - discounts[min(count, 3)] + backoff_mass * prob) / sum(
                    counts.values()
                )
        return prob

    def perplexity(self, text: str | None) -> float | None:
        ngram_counts = Counter(self.ngrams(text))
        log_likelihood = sum(
            n * math.log(self.probability(ngram)) for ngram, n in ngram_counts.items()
        )
        return (
            math.exp(-log_likelihood / ngram_counts.total())
            if ngram_counts.total() > 1
            else None
        )


def generate_zipf_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.35))}" for _ in range(n_words))


TRUSTED_TEXTS = [
    *(generate_zipf_text(seed, 80) for seed in range(60)),
    generate_zipf_text(0, 80),
    None,
    "",
]


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference(session, order):
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    for context in [("<s>", "<s>"), (b"w1", b"w1"), (b"new", b"w2")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.vocabulary, b"new"]
        ) == pytest.approx(1)

    rows = [(seed, generate_zipf_text(seed, 50), "en") for seed in range(55, 70)]
    rows += [
        (1, None, None),
        (2, "", "en"),
        (3, " \n", "en"),
        (None, " w1\tw1 é\n", "fr"),
        rows[0],
        (4, "w1 w2 " * 200_000, "en"),
    ]
    model = perplexity.train(
        with_clashing_columns(
            create_documents_df(session, list(enumerate(TRUSTED_TEXTS)))
        ),
        order,
    )
    scored_df = perplexity.score_perplexity(
        with_clashing_columns(create_documents_df(session, rows)),
        model,
        passes=order - 1,
    )
    expected = [
        (doc_id, lang, len((text or "").encode().split()), reference.perplexity(text))
        for doc_id, text, lang in rows
    ]
    for actual_row, expected_row in zip(
        sort_rows(tuples(scored_df)), sort_rows(expected), strict=True
    ):
        assert actual_row == (
            *expected_row[:3],
            expected_row[3] and pytest.approx(expected_row[3], rel=1e-5),
        )


def test_threshold_is_per_language_and_includes_ties(session):
    rows = (
        [("en", 10.0 * rank) for rank in range(1, 11)]
        + [("de", 1000.0)] * 4
        + [(None, 5.0), (None, 7.0), ("en", None), ("xx", None)]
    )
    flagged_df = perplexity.flag_low_perplexity(
        with_clashing_columns(
            create_df(session, "lang string, perplexity double", rows)
        ),
        quantile=0.5,
    )
    retained_rows = [
        (lang, value)
        for lang, value, is_kept in tuples(flagged_df, "lang", "perplexity", "kept")
        if is_kept
    ]
    assert sort_rows(retained_rows) == sort_rows([*rows[:5], *rows[10:15]])
    thresholds = dict(tuples(flagged_df, "lang", "threshold"))
    assert thresholds.pop("xx") is None
    assert thresholds == pytest.approx({"en": 50, "de": 1000, None: 5}, rel=7e-4)


def test_handles_empty_input(session):
    model = perplexity.train(create_documents_df(session, []))
    assert tuples(
        perplexity.score_perplexity(
            create_documents_df(session, [(1, "a b")]), model, passes=1
        ),
        "perplexity",
    ) == [(1.0,)]
    assert perplexity.flag_low_perplexity(
        perplexity.score_perplexity(create_documents_df(session, []), model, passes=1)
    ).isEmpty()
