"""Resample a corpus to match target domain weights, with soft assignment of documents to domains.

A document of ``n`` tokens sampled at rate ``r`` contributes ``r * n * p`` expected tokens to each domain, where ``p``
is its posterior for that domain. Starting from uniform rates, projected gradient descent minimizes the squared errors
between expected and target totals, each divided by the domain's available tokens. Rates stay in ``[0, max_rate]``.

Each step is one aggregation over all documents and returns one total per domain. Rates are not persisted between
steps: they are recomputed per document from the short gradient history. No Python runs on the executors.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.domains import DomainModel, compute_domain_posteriors
from feedgauge.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    with_lookup_struct,
    with_temp_column,
)
from feedgauge.llm.selection import hash_uniform
from feedgauge.operators.skew import broadcast_if_small
from feedgauge.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimizer settings.

    ``weights`` are relative. A learned domain with no weight has a target of zero, and weights for unknown domains are
    ignored. If ``tokens`` is unset, the mixture size is the corpus size, capped by what the scarcest domain allows.
    Descent stops when the largest error or change in domain totals is within ``tolerance`` times the mixture size.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_rate <= 0 or min([self.tokens or 0, *self.weights.values()]) < 0:
            raise ValueError(
                "Weights and tokens can't be negative, and max_rate must be positive"
            )


def fit_sampling_rates(
    documents: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Return ``compute_domain_posteriors`` with each document's sampling ``rate`` and integer number of ``copies``.

    Infeasible targets are approximated as closely as the bounds allow. If the corpus has no tokens or no learned
    domain has a positive weight, optimization is skipped and every rate is ``min(1, max_rate)``.
    """
    posteriors_df = materialize(compute_domain_posteriors(documents, model))

    def compute_domain_totals(rate: Column) -> list[float]:
        expected_tokens_df = posteriors_df.select(
            "posteriors", (rate * F.col("rows") * F.col("tokens")).alias("drawn")
        )
        sums = [
            F.sum(F.col("drawn") * F.col("posteriors")[i])
            for i in range(len(model.domains))
        ]
        return (
            [total or 0.0 for total in expected_tokens_df.agg(*sums).first()]
            if sums
            else []
        )

    available_tokens = compute_domain_totals(F.lit(1.0))
    weights = [config.weights.get(domain, 0.0) for domain in model.domains]
    rate = F.lit(min(1.0, config.max_rate))
    if any(available_tokens) and any(weights):
        targets = _compute_domain_targets(available_tokens, weights, config)
        initial_rate = min(sum(targets) / sum(available_tokens), config.max_rate)
        gradients = []
        totals = prev_totals = [
            initial_rate * available for available in available_tokens
        ]
        for step in range(config.max_steps):
            lookahead = [
                _apply_momentum(*pair, step) for pair in zip(totals, prev_totals)
            ]
            gradients.append(
                [
                    (total - target) / max(available, 1)
                    for total, target, available in zip(
                        lookahead, targets, available_tokens
                    )
                ]
            )
            rate = _replay_gradient_steps(initial_rate, gradients, config.max_rate)
            prev_totals, totals = totals, compute_domain_totals(rate)
            max_error, max_change = (
                max(abs(a - b) for a, b in zip(totals, reference))
                for reference in (targets, prev_totals)
            )
            if min(max_error, max_change * (step + 1)) <= config.tolerance * sum(
                targets
            ):
                break
    uniform_sample = hash_uniform(*DOCUMENT_KEY, F.lit(config.seed))
    return posteriors_df.withColumn("rate", rate).withColumn(
        "copies", F.floor(F.col("rate") + uniform_sample).cast("int")
    )


def build_mixing_report(
    documents: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Return ``doc_id, tokens, posteriors, rate, copies`` for every row, with posteriors as a map keyed by domain.

    Null or empty text has zero tokens and gets the rate of a document with uniform posteriors. Null ids are preserved.
    Duplicate rows each count toward the totals and get the same result. Token counts of long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    joined_df, lookup = with_lookup_struct(
        documents.select("doc_id", "text"),
        document_key_columns(),
        fit_sampling_rates(documents, model, config),
    )
    domains = F.lit(list(model.domains)).cast("array<string>")
    return joined_df.select(
        "doc_id",
        lookup["tokens"].alias("tokens"),
        F.map_from_arrays(domains, lookup["posteriors"]).alias("posteriors"),
        lookup["rate"].alias("rate"),
        lookup["copies"].alias("copies"),
    )


def resample_documents(
    documents: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Repeat each row ``copies`` times, as reported by ``build_mixing_report``, preserving all columns."""
    copy_overrides_df = materialize(
        fit_sampling_rates(documents, model, config)
        .where(F.col("copies") != 1)
        .select(*DOCUMENT_KEY, "copies")
    )
    joined_df, lookup = with_lookup_struct(
        documents, document_key_columns(), broadcast_if_small(copy_overrides_df)
    )
    exploded_df, temp_col = with_temp_column(
        joined_df,
        F.explode(F.array_repeat(F.lit(0), F.coalesce(lookup["copies"], F.lit(1)))),
    )
    return exploded_df.drop(lookup, temp_col)


def _compute_domain_targets(
    available_tokens: list[float], weights: list[float], config: MixtureConfig
) -> list[float]:
    shares = [weight / sum(weights) for weight in weights]
    # A domain with less than one token can't meet its target at any mixture size, so it doesn't cap the size.
    size_limits = [
        config.max_rate * available / share
        for available, share in zip(available_tokens, shares)
        if share and available >= 1
    ]
    total_tokens = (
        min([sum(available_tokens), *size_limits])
        if config.tokens is None
        else config.tokens
    )
    return [total_tokens * share for share in shares]


def _apply_momentum(
    current: float | Column, previous: float | Column, step: int | Column
) -> float | Column:
    """Apply Nesterov momentum. The update is linear, so it holds for both domain totals and individual rates."""
    return current + step / (step + 3) * (current - previous)


def _replay_gradient_steps(
    initial_rate: float, gradients: list[list[float]], max_rate: float
) -> Column:
    """Compute a document's rate from the gradient history. Posteriors sum to 1, so a step size of 1 is stable."""

    def make_state(rate: Column, prev_rate: Column, step: Column) -> Column:
        return F.struct(
            rate.alias("rate"), prev_rate.alias("before"), step.alias("step")
        )

    def apply_gradient(state: Column, gradient: Column) -> Column:
        rate_gradient = sum(
            F.col("posteriors")[i] * gradient[i] for i in range(len(gradients[0]))
        )
        unclipped_rate = (
            _apply_momentum(state["rate"], state["before"], state["step"])
            - rate_gradient
        )
        return make_state(
            F.least(F.greatest(unclipped_rate, F.lit(0.0)), F.lit(max_rate)),
            state["rate"],
            state["step"] + 1,
        )

    gradients_col = F.from_json(F.lit(json.dumps(gradients)), "array<array<double>>")
    initial_col = F.lit(float(initial_rate))
    return F.aggregate(
        gradients_col, make_state(initial_col, initial_col, F.lit(0)), apply_gradient
    )["rate"]
