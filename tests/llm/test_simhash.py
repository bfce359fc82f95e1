"""Tests for SimHash grouping against a reference that fingerprints bit by bit and compares all pairs."""

import random
import re
from collections.abc import Iterable

import pytest
import xxhash

from feedgauge.llm import queries, simhash
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.tables import assert_same_rows, collect_sorted_rows, get_sample_dir


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a != b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows: list[tuple], shingle_size: int = 3) -> list[tuple]:
    fingerprints = [reference_fingerprint(text, shingle_size) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    min_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        if doc_id is not None:
            min_ids[components[fp]] = min(min_ids.get(components[fp], doc_id), doc_id)
    return [
        (doc_id, f"{fp:016x}", min_ids.get(components[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_sample_corpus_matches_reference(spark):
    expected = reference_duplicate_groups(
        sample_rows("sf0.01", "documents", "doc_id", "text")
    )
    assert len(expected) > len({row[2] for row in expected})
    assert_same_rows(
        queries.simhash_components(spark, get_sample_dir("sf0.01")), expected
    )


@pytest.mark.parametrize("size", [3, 5])
def test_edge_cases_and_progressively_truncated_texts_match_reference(spark, size):
    words = random_text("drift", 1500).split()
    rows = edge_case_rows() + [
        (100 + offset, " ".join(words[offset:])) for offset in range(0, 60, 2)
    ]
    expected = reference_duplicate_groups(rows, size)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(
        simhash.find_near_duplicate_groups(make_documents_df(spark, rows), size),
        expected,
    )


@pytest.mark.parametrize("bits", range(5))
def test_edges_are_within_hamming_distance_and_preserve_connected_components(
    spark, bits
):
    rng, fingerprints = random.Random(bits), [0, -1]
    for _ in range(150):
        bit_masks = rng.sample(
            [-(2**63), *(1 << bit for bit in range(20))], rng.randint(1, 5)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(bit_masks))
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), bits
        )
    )
    pairs = find_near_duplicate_pairs(set(fingerprints), bits)
    assert set(edges) <= set(pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_keeps_one_row_per_duplicate_group(spark):
    documents_df = make_documents_df(spark, edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (-(2**63), 1, 3, 4, 5, 6, 8, 8, None, 2**63 - 2)],
    )
    assert_preserves_input_columns(deduplicated_df, documents_df)


def test_rejects_hamming_distance_above_limit(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        simhash.find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 5)
