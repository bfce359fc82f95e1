"""Graph analysis of messenger users."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import graph, outreach
from feedgauge.sources.tables import Warehouse


def messenger_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the message graph and count the feed users in each."""
    warehouse = Warehouse(spark, data_dir)
    return graph.summarize_messenger_components(warehouse.messages, warehouse.feed)


def messenger_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each messenger user's PageRank, weighted by message count."""
    return graph.compute_pagerank(Warehouse(spark, data_dir).messages)


def messenger_adoption_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sender's inviter and trace the adoption chain back to its root."""
    return graph.build_adoption_chains(Warehouse(spark, data_dir).messages)


def spam_wave_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that messaged three or more new contacts within an hour, and count how many replied."""
    return outreach.detect_contact_bursts(Warehouse(spark, data_dir).messages)
