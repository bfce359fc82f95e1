"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains ``documents`` (with a ``lang`` column), ``labels``, ``pages`` and ``embeddings``, each stored
as ``<name>.parquet``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import (
    domains,
    extraction,
    language,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    urls,
)
from feedgauge.llm.boosting import GradientBoostedTrees
from feedgauge.llm.tokens import tokenize_documents
from feedgauge.sources.tables import Warehouse

# Target proportion of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

# Crawl policy rules as (host, path prefix, verdict).
SITE_POLICY = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)
# Keywords that indicate gambling, pharmaceutical and adult spam. They block a URL only if no policy rule matches it.
SPAM_PATTERNS = (
    "^bets^",
    "^betting^",
    "^casino^",
    "^pills^",
    "^porn^",
    "^viagra^",
    "^xxx^",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Warehouse(spark, data_dir).path(name))


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def fit_corpus_quality_model(
    spark: SparkSession, data_dir: str
) -> GradientBoostedTrees:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def fit_language_domain_model(documents: DataFrame) -> domains.DomainModel:
    """Fit a domain model with languages as domains, since language can be inferred from text but crawl source can't."""
    return domains.fit_domain_model(
        documents.select("text", F.col("lang").alias("domain")), list(LANGUAGE_WEIGHTS)
    )


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target proportion of tokens."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.build_mixing_report(
        documents,
        fit_language_domain_model(documents),
        mixing.MixtureConfig(LANGUAGE_WEIGHTS),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the crawl policy ``rule`` or fallback ``spam_pattern`` that determined it."""
    site_rules = urls.build_site_rules(
        _build_literal_table(spark, SITE_POLICY).toDF("host", "path", "verdict")
    )
    spam_patterns = _build_literal_table(
        spark, [(pattern, urls.BLOCK) for pattern in SPAM_PATTERNS]
    ).toDF("pattern", "verdict")
    verdicts = urls.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        site_rules.unionByName(urls.build_wildcard_rules(spam_patterns)),
    )
    rule = F.col("rule")
    is_spam = F.col("rule").isin(*SPAM_PATTERNS)
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(~is_spam, rule).alias("rule"),
        "verdict",
        F.when(is_spam, rule).alias("spam_pattern"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    text = extraction.extract_main_text("html", extraction.fit_block_classifier(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 100 == 0)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words from each document and report the removed spans."""
    return passages.build_passage_report(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    prediction = language.predict_language(
        "text", language.fit_language_model(documents.where(~held_out()))
    )
    return documents.select("doc_id", held_out(), prediction.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the holdout labels."""
    score = quality.quality_score("text", fit_corpus_quality_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def _build_literal_table(
    spark: SparkSession, rows: Iterable[tuple[str, ...]]
) -> DataFrame:
    """Build a DataFrame of config rows from literals, which avoids running Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
    )
