"""Graph algorithms on the messenger's sender-receiver graph.

Each iteration is a join and an aggregation, with intermediate results materialized in the shared folder.
Sums and minima over a high-degree node's neighbours combine map-side, and no join sends all its edges to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import integer_divide
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import (
    cached,
    checkpoint_dataframe,
    drop_materialized,
    materialize,
    replace_materialized,
)

# To limit skew, a user's outgoing links are sharded across join keys of about this many links each.
LINKS_PER_SHARD = 10_000
_STEPS_PER_CHECKPOINT = 5


def label_connected_components(links: DataFrame) -> DataFrame:
    """Return a materialized ``node, label`` table for the nodes of ``links`` (two id columns) that have a neighbour.

    Nodes share a label if and only if they are connected, and the label is one of their ids. Each iteration merges
    every node into its minimum-hash neighbour, contracting the graph by a constant factor regardless of topology,
    so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    edges, mappings = materialize(_normalize_edges(links)), []
    while (max_nodes := 2 * edges.count()) or not mappings:
        mapping = materialize(
            _find_min_hash_neighbours(edges, seed=F.lit(len(mappings)))
        )
        mappings.append((mapping, max_nodes))
        lookups = [
            (mapping.toDF(endpoint, f"label_{endpoint}"), [endpoint])
            for endpoint in edges.columns
        ]
        relabelled = join_lookups(edges, *lookups, at_most=max_nodes)
        edges = replace_materialized(
            _normalize_edges(relabelled.select("label_a", "label_b")), edges
        )
    drop_materialized(edges)

    labels, max_labels = mappings.pop()
    for mapping, max_nodes in reversed(mappings):
        resolved = join_lookups(
            mapping,
            (labels.toDF("label", "final"), ["label"]),
            how="left",
            at_most=max_labels,
        )
        labels = replace_materialized(
            resolved.select("node", F.coalesce("final", "label").alias("label")),
            labels,
            mapping,
        )
        max_labels = max_nodes
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: Column) -> DataFrame:
    """Return ``node, label``, where the label is the id with the lowest hash among the node and its neighbours."""
    min_hash_node = F.when(
        F.xxhash64(seed, "a") < F.xxhash64(seed, "b"), F.col("a")
    ).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("label")
        )
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64(seed, "label")).alias("label"))
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    source, target = (F.col(name) for name in links.columns)
    endpoints = [
        F.least(source, target).alias("a"),
        F.greatest(source, target).alias("b"),
    ]
    return links.where(source != target).select(endpoints).distinct()


def summarize_messenger_components(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``component_id, users, feed_users`` for each connected component of the message graph."""
    links = messages.select("user_id", "receiver_id")
    messenger_nodes = links.select(
        F.explode(F.array(links.columns)).alias("node"), F.lit(False).alias("in_feed")
    )
    feed_nodes = feed.select(
        F.col("user_id").alias("node"), F.lit(True).alias("in_feed")
    )
    users = (
        messenger_nodes.unionByName(feed_nodes)
        .dropna()
        .groupBy("node")
        .agg(
            F.bool_or(~F.col("in_feed")).alias("in_messenger"),
            F.bool_or("in_feed").alias("in_feed"),
        )
        .where("in_messenger")
    )
    return (
        users.join(label_connected_components(links), "node", "left")
        .groupBy(F.coalesce("label", "node").alias("label"))
        .agg(
            F.min("node").alias("component_id"),
            F.count("*").alias("users"),
            F.count_if("in_feed").alias("feed_users"),
        )
        .drop("label")
    )


def compute_pagerank(
    messages: DataFrame,
    num_iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute PageRank weighted by message count, returning ``user_id, score``.

    Runs ``num_iterations`` iterations from uniform scores. The scores of dangling nodes (users who never send)
    are redistributed to all users. A virtual pool node with a null id tracks their sum, so each iteration is
    one join with a fixed transition table and one sum. That table is partitioned once, so only the scores
    are shuffled between iterations.
    """
    links = materialize(
        messages.where(F.col("user_id") != F.col("receiver_id"))
        .groupBy(F.col("user_id").alias("source"), F.col("receiver_id").alias("target"))
        .agg(F.count("*").alias("messages"))
    )
    senders = links.select(F.col("source").alias("node"), "messages")
    users = materialize(
        senders.unionByName(
            links.select(F.col("target").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.sum("messages").alias("sent"),
            (integer_divide(F.count("messages"), links_per_shard) + 1).alias("shards"),
        )
    )
    num_users, num_dangling = users.agg(
        F.count("*"), F.count_if(F.col("sent").isNull())
    ).first()
    initial_score = 1 / max(num_users, 1)
    pool_shards = num_users // links_per_shard + 1
    pool_node = messages.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("node"),
        F.lit(num_dangling * initial_score).alias("score"),
        F.lit(pool_shards).alias("shards"),
    )
    scores = users.select(
        "node", F.lit(initial_score).alias("score"), "shards"
    ).unionByName(pool_node)

    # The initial scores are also each node's share of the dangling mass and of the teleport probability.
    pool_transitions = scores.select(
        *_shard_join_key(F.lit(None), F.pmod(F.xxhash64("node"), pool_shards)),
        F.col("node").alias("target"),
        (damping * F.col("score")).alias("weight"),
        ((1 - damping) * F.col("score")).alias("base"),
        "shards",
    )
    transitions = pool_transitions.unionByName(
        _build_transition_weights(links, users, damping), allowMissingColumns=True
    )
    with cached(
        transitions.repartition("source", "shard").sortWithinPartitions(
            "source", "shard"
        )
    ) as cached_transitions:
        for iteration in range(1, num_iterations + 1):
            scores = _run_pagerank_iteration(scores, cached_transitions)
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
                scores = checkpoint_dataframe(scores)
    return scores.dropna(subset="node").select(F.col("node").alias("user_id"), "score")


def _shard_join_key(node: Column, shard: Column) -> list[Column]:
    """Build the join key for one shard of a node's outgoing transitions. The pool node uses negative shard ids."""
    signed_shard = F.when(node.isNull(), -1 - shard).otherwise(shard)
    return [
        F.coalesce(node, F.lit(0)).cast("long").alias("source"),
        signed_shard.alias("shard"),
    ]


def _build_transition_weights(
    links: DataFrame, users: DataFrame, damping: float
) -> DataFrame:
    """Compute each link's share of its sender's score. Links to dangling nodes also contribute to the pool node."""
    senders = users.withColumnRenamed("node", "source")
    receivers = users.select(
        F.col("node").alias("target"), F.col("sent").isNull().alias("silent")
    )
    targets = F.when(F.col("silent"), F.array("target", F.lit(None))).otherwise(
        F.array("target")
    )
    return (
        join_lookups(links, (senders, ["source"]), (receivers, ["target"]))
        .select(
            *_shard_join_key(
                F.col("source"), F.pmod(F.xxhash64("target"), F.col("shards"))
            ),
            (damping * F.col("messages") / F.col("sent")).alias("weight"),
            F.lit(0.0).alias("base"),
            targets.alias("targets"),
        )
        .withColumn("target", F.explode("targets"))
        .drop("targets")
    )


def _run_pagerank_iteration(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    sharded = scores.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return (
        sharded.select(*_shard_join_key(F.col("node"), F.col("part")), "score")
        .join(transitions, ["source", "shard"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.sum(F.col("score") * F.col("weight") + F.col("base")).alias("score"),
            F.max("shards").alias("shards"),
        )
    )


def build_adoption_chains(messages: DataFrame) -> DataFrame:
    """Trace each sender's invitation chain, returning ``user_id, first_sent, inviter_id, root_id, depth``.

    The inviter sent the last message the user received before sending their first. Roots are found by pointer
    jumping: each iteration replaces a user's known ancestor with that ancestor's own, doubling the distance covered.
    """
    is_root = F.col("inviter_id").isNull()
    is_resolved = F.col("settled")
    initial_cols = {
        "root_id": F.coalesce("inviter_id", "user_id"),
        "depth": (~is_root).cast("int"),
        "settled": is_root,
    }
    chains = materialize(_find_inviters(messages).withColumns(initial_cols))
    while not chains.where(~is_resolved).isEmpty():
        ancestors = chains.select(
            F.col("user_id").alias("root_id"), F.struct(*initial_cols).alias("above")
        )
        updates = {
            "root_id": F.col("above.root_id"),
            "depth": F.col("depth") + F.col("above.depth"),
            "settled": F.col("above.settled"),
        }
        updated_chains = (
            join_lookups(chains.where(~is_resolved), (ancestors, ["root_id"]))
            .withColumns(updates)
            .drop("above")
        )
        chains = replace_materialized(
            chains.where(is_resolved).unionByName(updated_chains), chains
        )
    return chains.drop("settled")


def _find_inviters(messages: DataFrame) -> DataFrame:
    """Return ``user_id, first_sent, inviter_id`` for each sender."""
    valid_messages = messages.dropna(subset=["user_id", "time"])
    first_sent_times = materialize(
        valid_messages.groupBy("user_id").agg(F.min("time").alias("first_sent"))
    )
    received_messages = materialize(
        valid_messages.dropna(subset="receiver_id")
        .groupBy("receiver_id", "time")
        .agg(F.min("user_id").alias("inviter_id"))
        .withColumnRenamed("receiver_id", "user_id")
    )
    invitations = (
        join_lookups(received_messages, (first_sent_times, ["user_id"]))
        .where(F.col("time") < F.col("first_sent"))
        .groupBy("user_id")
        .agg(F.max_by("inviter_id", "time").alias("inviter_id"))
    )
    return first_sent_times.join(invitations, "user_id", "left")
