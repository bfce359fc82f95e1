"""Tests for graph jobs on topologies that are rare in messaging data: long chains, hubs and loops."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators import graph, outreach
from feedgauge.plans import network
from feedgauge.sources.schemas import FEED, MESSAGES
from tests.tables import (
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
)

START = at("2025-01-01")


def make_messages_df(spark, edges):
    """Build a messages DataFrame from ``(sender, receiver)`` or ``(sender, receiver, minute)`` tuples."""
    rows = [
        {
            "user_id": sender,
            "receiver_id": receiver,
            "time": START + timedelta(minutes=sum(minute)),
        }
        for sender, receiver, *minute in edges
    ]
    return make_df(spark, MESSAGES, rows)


def test_connected_components_of_long_chain_hub_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(300)]
    hub = [(n, 1500) for n in range(1000, 1200)]
    isolated = [(-5, -5), (-6, None), (None, -7), (None, None)]
    feed_df = make_df(
        spark, FEED, [{"user_id": user} for user in (0, 0, 300, 1500, -7, 99_999, None)]
    )
    assert_same_rows(
        graph.summarize_messenger_components(
            make_messages_df(spark, chain + hub + isolated), feed_df
        ),
        [(0, 301, 2), (1000, 201, 1), (-5, 1, 0), (-6, 1, 0), (-7, 1, 1)],
    )


def test_component_labels_match_reference_implementation(spark):
    rng = random.Random(2)
    edges = [tuple(rng.sample(range(300), 2)) for _ in range(170)] + [
        (-n, -n - 1) for n in range(1, 100)
    ]
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [
            *(component for component in components if not component & edge),
            edge.union(*overlapping),
        ]

    labels_df = graph.label_connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    actual_df = (
        labels_df.groupBy("label")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("label")
    )
    assert_same_rows(actual_df, [(sorted(component),) for component in components])


@pytest.mark.parametrize("links_per_shard", [3, graph.LINKS_PER_SHARD])
def test_pagerank_matches_dense_power_iteration(spark, links_per_shard):
    rng = random.Random(3)
    num_nodes = 40
    iterations = 7
    edges = [(0, n) for n in range(num_nodes)] + [
        (rng.randrange(25), rng.randrange(num_nodes)) for _ in range(150)
    ]

    adjacency = np.zeros((num_nodes, num_nodes))
    for sender, receiver in edges:
        adjacency[sender, receiver] += sender != receiver
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    pagerank_df = graph.compute_pagerank(
        make_messages_df(spark, edges), iterations, links_per_shard=links_per_shard
    )
    assert_same_rows(pagerank_df, list(enumerate(scores.tolist())))


def test_long_adoption_chain_resolves_to_root(spark):
    chains_df = graph.build_adoption_chains(
        make_messages_df(spark, [(n, n + 1, n) for n in range(100)])
    )
    assert_same_rows(
        chains_df.select("user_id", "root_id", "depth"), [(n, 0, n) for n in range(100)]
    )


def test_inviter_is_latest_sender_before_first_outgoing_message(spark):
    incoming = [
        (1, 9, 5),
        (4, 9, 70),
        (3, 9, 70),
        (None, 9, 75),
        (2, 9, 80),
        (5, 9, 90),
        (6, 9, 200),
    ]
    inviter_in_previous_hour = [(1, 8, 5), (2, 8, 90)]
    chains_df = graph.build_adoption_chains(
        make_messages_df(
            spark, [*incoming, *inviter_in_previous_hour, (9, None, 80), (8, 8, 80)]
        )
    )
    assert_same_rows(
        chains_df.where("user_id >= 8").select("user_id", "inviter_id", "depth"),
        [(9, 3, 1), (8, 1, 1)],
    )


def test_bursts_count_only_first_contacts(spark):
    new_conversations = [
        (9, 1, 0),
        (9, 1, 1),
        (9, 2, 30),
        (9, 10, 59),
        (9, 4, 60),
        (2, 9, 500),
        (10, 9, 59),
    ]
    excluded_messages = [
        (5, 9, -1),
        (9, 5, 10),
        (6, 9, 20),
        (9, 6, 20),
        (9, 9, 5),
        (9, None, 5),
        (None, 9, 5),
    ]
    bursts_df = outreach.detect_contact_bursts(
        make_messages_df(spark, new_conversations + excluded_messages)
    )
    assert_same_rows(bursts_df, [(9, START, 3, 2)])


def test_burst_can_span_hour_boundary(spark):
    cross_boundary = [
        (1, 10 + n, minute)
        for n, minute in enumerate([58, 59, 60, 61, 500, 500, 559.99])
    ]
    spanning_full_hour = [(2, 20 + n, minute) for n, minute in enumerate([30, 60, 90])]
    bursts_df = outreach.detect_contact_bursts(
        make_messages_df(spark, cross_boundary + spanning_full_hour)
    )
    assert_same_rows(
        bursts_df,
        [
            (1, START + timedelta(minutes=58), 4, 0),
            (1, START + timedelta(minutes=500), 3, 0),
        ],
    )


def test_contact_bursts_overlap_labeled_spam_waves(spark):
    folder = get_sample_dir("sf0.1")
    hour = timedelta(hours=1)
    spam_waves = collect_sorted_rows(
        run_sql(
            folder,
            "SELECT started_at, ended_at FROM incident_labels WHERE kind = 'spam_wave'",
        )
    )
    overlaps = np.array(
        [
            [
                start < burst.ts + hour and burst.ts < (end or start + hour)
                for start, end in spam_waves
            ]
            for burst in network.spam_wave_senders(spark, folder).collect()
        ]
    )
    precision = overlaps.any(axis=1).mean()
    recall = overlaps.any(axis=0).mean()
    assert precision > 0.9 and recall > 0.8
