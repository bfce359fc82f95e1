"""Test that expected token counts per domain meet their targets, including under soft domain membership."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.domains import fit_domain_model
from feedgauge.llm.mixing import MixtureConfig, resample_documents, build_mixing_report
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    edge_case_rows,
    sample_rows,
    make_corpus_df,
)
from tests.tables import assert_same_rows, get_sample_dir

# Synthetic domains with overlapping vocabularies, so that a short text belongs to several domains.
VOCABULARIES = {"code": "a a b c d", "news": "a b b c d", "talk": "a b c c d d"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((words, domain) for domain, words in VOCABULARIES.items()),
        ("a", None),
        (None, "code"),
        ("", "mute"),
    ]
    return fit_domain_model(
        make_corpus_df(spark, rows, text=pa.string(), domain=pa.string()),
        [*VOCABULARIES, "mute", "x"],
    )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    vocabularies = rng.choices(list(VOCABULARIES.values()), weights=[6, 3, 1], k=600)
    texts = (
        " ".join(rng.choices(words.split(), k=rng.randint(1, 40)))
        for words in vocabularies
    )
    return make_documents_df(spark, enumerate(texts))


def compute_domain_tokens_and_rates(
    rows: list, domains: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's posterior-weighted token count per domain, and its sampling rate."""
    tokens = np.array(
        [[row.tokens * row.posteriors[domain] for domain in domains] for row in rows]
    )
    return tokens, np.array([row.rate for row in rows])


def test_sample_corpus_mixture_matches_language_weights(spark):
    rows = queries.domain_mixing_rates(spark, get_sample_dir("sf0.01")).collect()
    true_labels = dict(sample_rows("sf0.01", "documents", "doc_id", "lang"))
    assert (
        np.mean(
            [
                max(row.posteriors, key=row.posteriors.get) == true_labels[row.doc_id]
                for row in rows
            ]
        )
        > 0.98
    )
    tokens, rates = compute_domain_tokens_and_rates(
        rows, list(queries.LANGUAGE_WEIGHTS)
    )
    assert rates @ tokens / tokens.sum() == pytest.approx(
        list(queries.LANGUAGE_WEIGHTS.values()), abs=1e-4
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == pytest.approx(rates.sum(), rel=0.05)


def test_soft_membership_rates_meet_targets_that_per_domain_scaling_misses(
    model, documents
):
    weights = {"code": 0.30, "news": 0.32, "talk": 0.38}
    report_df = build_mixing_report(
        documents, model, MixtureConfig(weights, tokens=8000)
    )
    tokens, rates = compute_domain_tokens_and_rates(report_df.collect(), list(weights))
    targets = 8000 * np.array(list(weights.values()))
    assert model.domains == tuple(weights)
    assert (
        rates @ tokens == pytest.approx(targets, rel=2e-3)
        and 0 <= rates.min() <= rates.max() <= 4
    )

    naive_rates = (
        tokens / tokens.sum(axis=1, keepdims=True) @ (targets / tokens.sum(axis=0))
    )
    assert naive_rates @ tokens != pytest.approx(targets, rel=0.05)


def test_infeasible_targets_yield_least_squares_rates(model, documents):
    config = MixtureConfig({"talk": 1}, max_rate=2, tokens=6000, tolerance=1e-2)
    tokens, rates = compute_domain_tokens_and_rates(
        build_mixing_report(documents, model, config).collect(), list(VOCABULARIES)
    )
    targets = np.array([0, 0, 6000])
    domain_totals = tokens.sum(axis=0)
    optimal_rates = np.ones(len(rates))
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            - tokens
            @ ((optimal_rates @ tokens - targets) / domain_totals)
            / tokens.sum(axis=1),
            0,
            2,
        )

    def compute_loss(candidate_rates: np.ndarray) -> float:
        return ((candidate_rates @ tokens - targets) ** 2 / domain_totals).sum()

    assert (rates.min(), rates.max()) == (0, 2)
    assert compute_loss(rates) == pytest.approx(compute_loss(optimal_rates), rel=0.01)


def test_report_matches_token_counts_and_resampling_for_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), *[(20, "a a a a")] * 3, (21, "c d c")]
    documents_df = make_documents_df(spark, rows)
    config = MixtureConfig({"code": 1, "talk": 1}, tokens=1.5e5, max_steps=3)
    report_df = build_mixing_report(documents_df, model, config)
    assert_same_rows(
        report_df.select("doc_id", "tokens"),
        [(doc_id, len((text or "").encode().split())) for doc_id, text in rows],
    )
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) for row in report_df.collect()
    )

    resampled_df = resample_documents(documents_df, model, config)
    assert_same_rows(
        resampled_df.groupBy("doc_id").count(),
        report_df.groupBy("doc_id").sum("copies"),
    )
    assert_preserves_input_columns(resampled_df, documents_df)


def test_empty_domain_model_samples_every_row_once(spark):
    empty_model = fit_domain_model(
        make_corpus_df(spark, [("a", "other")], text=pa.string(), domain=pa.string()),
        ["code"],
    )
    report_df = build_mixing_report(
        make_documents_df(spark, [(1, "a"), (2, None)]),
        empty_model,
        MixtureConfig({"code": 1}),
    )
    assert sorted(report_df.collect()) == [(1, 1, {}, 1.0, 1), (2, 0, {}, 1.0, 1)]
