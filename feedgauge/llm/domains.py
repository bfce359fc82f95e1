"""A naive Bayes domain classifier for text, trained on a labelled table using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.rows import DOCUMENT_KEY, select_with_document_key
from feedgauge.llm.selection import hash_uniform
from feedgauge.workspace import materialize

EXAMPLES_PER_DOMAIN = 2000

# Words are hashed into this many buckets, which also caps the row count of the broadcast model.
_NUM_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.05
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DomainModel:
    """The learned domains, and a table of per-domain log-probabilities for each word ``bucket``."""

    domains: tuple[str, ...]
    log_chances: DataFrame


def fit_domain_model(
    labelled: DataFrame,
    domains: Sequence[str],
    examples_per_domain: int = EXAMPLES_PER_DOMAIN,
) -> DomainModel:
    """Train on (``text``, ``domain``) rows, sampling up to about ``examples_per_domain`` for each of ``domains``.

    Examples are sampled by text hash and deduplicated. Rows with a null or an unlisted domain are ignored, and a
    domain whose examples contain no words is omitted from the model.
    """
    domain = F.col("domain").cast("string")
    domain_sizes = dict(
        labelled.where(domain.isin(list(domains))).groupBy(domain).count().collect()
    )
    if not domain_sizes:
        return DomainModel((), labelled.select(_hash_bucket(F.col("text"))).limit(0))

    observed_domains = sorted(domain_sizes)
    sample_fraction = F.coalesce(
        *(
            F.when(domain == name, examples_per_domain / domain_sizes[name])
            for name in observed_domains
        )
    )
    counts = materialize(
        labelled.where(hash_uniform("text") < sample_fraction)
        .select(domain.alias("domain"), "text")
        .distinct()
        .select("domain", F.explode(F.split("text", _WHITE_SPACE)).alias("word"))
        .where(F.col("word") != "")
        .groupBy(_hash_bucket(F.col("word")))
        .agg(
            F.array(*(F.count_if(domain == name) for name in observed_domains)).alias(
                "counts"
            )
        )
    )
    totals = counts.agg(
        *(F.sum(F.col("counts")[index]) for index in range(len(observed_domains)))
    ).first()
    # Smoothing is proportional to each domain's word count, so that rare words don't favour the smallest domain.
    log_probs_by_domain = {
        name: F.log(
            (1 - _SMOOTHING) * F.col("counts")[index] / total
            + _SMOOTHING / _NUM_HASH_BUCKETS
        )
        for index, (name, total) in enumerate(zip(observed_domains, totals))
        if total
    }
    log_probs = F.array(*log_probs_by_domain.values()).cast("array<double>")
    return DomainModel(
        tuple(log_probs_by_domain),
        counts.select("bucket", log_probs.alias("log_chances")),
    )


def compute_domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Return each document's key, row count (``rows``), word count (``tokens``) and domain ``posteriors``.

    Posteriors follow the order of ``model.domains`` and sum to 1. Words are far from independent, so log-likelihoods
    are divided by the square root of the word count. A null or empty text has no tokens and uniform posteriors.
    """
    word = F.col("word")
    row_count = F.col("rows")
    token_count = F.col("tokens")
    words = select_with_document_key(
        documents, F.split(F.coalesce("text", F.lit("")), _WHITE_SPACE).alias("words")
    ).select(*DOCUMENT_KEY, F.posexplode("words").alias("place", "word"))
    log_prob_sums = (
        F.coalesce(F.sum(F.col("log_chances")[index]), F.lit(0.0))
        for index in range(len(model.domains))
    )
    log_likelihoods = F.col("evidence")
    max_log_likelihood = F.array_max("evidence")
    odds = F.transform(
        log_likelihoods,
        lambda x: F.exp(
            (x - max_log_likelihood)
            / row_count
            / F.sqrt(F.greatest(token_count, F.lit(1)))
        ),
    )
    return (
        words.select(
            *DOCUMENT_KEY,
            "place",
            F.when(word != "", _hash_bucket(word)).alias("bucket")
        )
        .join(F.broadcast(model.log_chances), "bucket", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count_if(F.col("place") == 0).alias("rows"),
            F.count("bucket").alias("tokens"),
            F.array(*log_prob_sums).cast("array<double>").alias("evidence"),
        )
        .withColumn("tokens", (token_count / row_count).cast("long"))
        .withColumn("odds", odds)
        .withColumn(
            "all_odds", F.aggregate("odds", F.lit(0.0), lambda total, x: total + x)
        )
        .select(
            *DOCUMENT_KEY,
            row_count,
            token_count,
            F.transform("odds", lambda x: x / F.col("all_odds")).alias("posteriors")
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(_NUM_HASH_BUCKETS - 1).alias("bucket")
