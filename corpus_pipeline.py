"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All but the last preserve the ``documents`` schema. Nulls, empty texts, duplicate rows and extra
columns are handled as documented by each stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import mixing, packing, passages, quality, queries, simhash
from feedgauge.session import build_session
from feedgauge.workspace import replace_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels. Null text is treated as empty."""
    return quality.filter_by_quality_score(
        docs, queries.fit_corpus_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate cluster. All blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Documents with no remaining text are dropped."""
    deduped_df = passages.remove_duplicate_passages(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains that exceed their target weight. Upsampling would reintroduce duplicates."""
    return mixing.resample_documents(
        docs,
        queries.fit_language_domain_model(docs),
        mixing.MixtureConfig(queries.LANGUAGE_WEIGHTS, max_rate=1.0),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document chunk. Null text yields only the EOS token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_to_target_weights", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = replace_materialized(stage(spark, docs, sf_dir), *materialized)
        materialized = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args()
    packing.build_training_sequences(
        run(build_session(master=args.master), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
