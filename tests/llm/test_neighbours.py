"""Test the adaptive nearest-neighbour scan against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.dimension_scan import QueryBatch, Shard
from feedgauge.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.corpus import sample_rows, make_corpus_df
from tests.tables import assert_same_rows, collect_sorted_rows, get_sample_dir


def make_embeddings_df(spark, rows):
    return make_corpus_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def reference_neighbours(
    rows: list[tuple], query_ids: list[int], k: int = 10
) -> list[tuple]:
    vectors, neighbours = dict(rows), []
    for query_id in query_ids:
        ranking = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranking[:k], start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_sample_embeddings_meet_recall_target_with_exact_distances(spark):
    rows = sample_rows("sf0.1", "embeddings", "vec_id", "embedding")
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, get_sample_dir("sf0.1"))
    )
    vectors = dict(rows)
    assert (
        recall(
            actual,
            reference_neighbours(
                rows, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
            ),
        )
        >= 0.93
    )
    assert all(
        score == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]), 1e-12)
        for query_id, _, vec_id, score in actual
    )


def test_recall_on_clustered_vectors_with_duplicates_and_small_shards(spark):
    rng = np.random.default_rng(0)
    points = 5 * rng.normal(size=(12, 40))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 40)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    query_ids = list(range(0, 1500, 25))
    embeddings_df = make_embeddings_df(spark, rows)
    config = SearchConfig(shard_rows=64, group_queries=7)
    actual = collect_sorted_rows(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.where("vec_id % 25 = 0"), config
        )
    )
    assert recall(actual, reference_neighbours(rows, query_ids)) >= 0.95
    assert [row[2:] for row in actual if row[0] == 75] == [
        (vec_id, 0.0) for vec_id in range(0, 30, 3)
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [0, 1]),
        (3, [0, -1]),
        (4, [1e30, 1e-30]),
        (-5, [1, 0]),
    ]
    invalid_vectors = [
        [0, 0],
        [-0.0, 0],
        None,
        [],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (2, [7, 7]),
            (None, [1, 1]),
            *enumerate(invalid_vectors, start=10),
        ],
    )
    assert_same_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df),
        reference_neighbours(valid_rows, [vec_id for vec_id, _ in valid_rows]),
    )


@pytest.mark.parametrize("rows", [[(1, None)], [(1, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert find_nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    ).isEmpty()


def test_first_block_prunes_most_distant_candidates_and_keeps_all_near_ones():
    vectors = np.random.default_rng(1).normal(size=(2000, 128))
    vectors *= np.repeat([1.0, 2.5], 1000)[:, None] / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    shard = Shard(np.arange(2000), vectors, [vectors[:, :16]])
    origin = np.zeros((1, 128))
    bounds = np.array([1.1])
    _, candidates = shard.survivors(slice(None), origin, bounds, confidence=2.1)
    assert (candidates < 1000).sum() == 1000 and (candidates >= 1000).sum() < 100
    assert (
        len(shard.survivors(slice(None), origin, bounds, confidence=math.inf)[1]) > 1800
    )


@pytest.mark.parametrize("offset", [0, 1e9])
def test_scan_without_statistical_pruning_is_exact_with_ties_and_large_offsets(offset):
    vectors = np.random.default_rng(2).integers(3, size=(700, 12)) + float(offset)
    ids = np.random.default_rng(3).permutation(700)
    shard = Shard(ids, vectors, np.split(vectors, 3, axis=1))
    actual = shard.nearest(
        QueryBatch(ids[:40], vectors[:40], vectors[:40], np.full(40, math.inf)),
        10,
        math.inf,
    )
    expected = reference_neighbours(list(zip(ids, vectors)), list(ids[:40]))
    assert list(zip(*actual[:2])) == [row[::2] for row in expected]


def test_cells_without_vectors_or_queries_do_not_drop_neighbours(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(9, 3)).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df, SearchConfig(shard_rows=1, group_queries=1)
    )
    assert_same_rows(result_df, reference_neighbours(rows, list(range(9))))
