"""Tests that weighted MinHash collision rates estimate generalised Jaccard similarity."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedgauge.llm.weighted_sampling import (
    SAMPLES,
    signature_similarity,
    minhash_signature,
    compute_signatures,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tests.tables import assert_same_rows


def generalised_jaccard(*texts: str) -> float:
    left, right = (
        Counter(
            {word: 1 + math.log(n) for word, n in Counter(t.lower().split()).items()}
        )
        for t in texts
    )
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    "texts",
    [
        ("a", "a " * 20),
        ("a " * 3, "a " * 400),
        ("a b " * 50 + "c", "a " * 2 + "b " * 50 + "c d " * 7),
        (
            random_text(1, 100) + " " + random_text(2, 100),
            random_text(1, 100) + " " + random_text(3, 50),
        ),
        (random_text(1, 100), random_text(1, 100).upper()),
        ("nothing in", "common here"),
    ],
    ids=["weights only", "large weights", "mixed", "overlap", "case", "disjoint"],
)
def test_collision_rate_approximates_generalised_jaccard_similarity(texts):
    num_samples = 4000
    expected = generalised_jaccard(*texts)
    left, right = compute_signatures(pa.array(texts), num_samples)
    standard_error = math.sqrt(expected * (1 - expected) / num_samples)
    assert (left == right).mean() == pytest.approx(
        expected, abs=4 * standard_error + 1 / num_samples
    )


def test_signature_is_independent_of_other_rows(spark):
    actual_df = make_documents_df(spark, edge_case_rows()).select(
        "doc_id", minhash_signature("text")
    )
    expected = [
        (doc_id, compute_signatures(pa.array([text], pa.string())).tobytes())
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(actual_df, expected)
    assert expected[0][1] == expected[1][1] == expected[2][1] == bytes(2 * SAMPLES)


def test_long_text_is_not_truncated():
    prefix = "the same words again " * 100_000
    left, right = compute_signatures(
        pa.array([prefix + random_text(1, 200), prefix + random_text(2, 200)])
    )
    assert (left == right).mean() < 0.4


def test_similarity_is_fraction_of_matching_samples(spark):
    pairs = [
        (b"aabbccdd", b"aabbccdd"),
        (b"aabbccdd", b"aabXXcdd"),
        (b"aa", b"bb"),
        (None, b"aa"),
        (b"aa", None),
    ]
    actual_df = spark.createDataFrame(pairs, "one binary, other binary").select(
        signature_similarity(F.col("one"), F.col("other"))
    )
    assert [similarity for (similarity,) in actual_df.collect()] == [
        1.0,
        0.5,
        0.0,
        None,
        None,
    ]
