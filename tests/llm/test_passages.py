"""Tests for sparse suffix array deduplication against a brute-force sliding-window reference."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from feedgauge.llm import passages, queries
from feedgauge.llm.suffixes import SparseSuffixes
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.tables import assert_same_rows, get_sample_dir


def reference_spans(
    rows: list[tuple], window_size: int
) -> dict[tuple, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, duplicate_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(words[start : start + window_size]))
            if window_hash in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window_hash)
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(sorted(duplicate_positions)), lambda pair: pair[1] - pair[0]
            )
        )
        spans[doc_id, text] = [(run[0][1], run[-1][1] + 1) for run in runs]
    return spans


def assert_matches_reference(report_df, rows: list[tuple], window_size: int) -> None:
    spans = reference_spans(rows, window_size)
    expected = []
    for doc_id, text in rows:
        removed_positions = {
            pos for span in spans[doc_id, text] for pos in range(*span)
        }
        remaining = [
            word
            for pos, word in enumerate((text or "").encode().split())
            if pos not in removed_positions
        ]
        expected.append(
            (doc_id, remaining, len(removed_positions), spans[doc_id, text])
        )
    actual = [
        (
            row.doc_id,
            (row.text or "").encode().split(),
            row.removed_words,
            list(map(tuple, row.removed_spans)),
        )
        for row in report_df.collect()
    ]
    assert any(row[2] for row in expected)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_corpus_matches_reference(spark):
    rows = sample_rows("sf0.01", "documents", "doc_id", "text")
    assert_matches_reference(
        queries.repeated_passage_cuts(spark, get_sample_dir("sf0.01")), rows, 50
    )


def test_edge_cases_match_reference(spark):
    assert_matches_reference(
        passages.build_passage_report(make_documents_df(spark, edge_case_rows())),
        edge_case_rows(),
        50,
    )


@pytest.mark.parametrize(
    ("size", "letters", "batch"),
    [(1, "abcdefg", 1000), (8, "abc", 37), (13, "ab", 10_000)],
)
def test_repetitive_texts_match_reference_across_batch_boundaries(
    spark, configure, size, letters, batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(size)
    rows = [
        (n, " ".join(rng.choices(letters, k=rng.randrange(60)))) for n in range(100)
    ] + [(100, "z " * 300)]
    assert_matches_reference(
        passages.build_passage_report(make_documents_df(spark, rows), size), rows, size
    )


def test_removes_only_duplicate_passages_of_at_least_50_words(spark):
    shared = random_text("shared", 50)
    rows = [
        (1, f"First  {shared} end"),
        (2, f"Kept\tas is\n{shared.replace(' ', '  ')}\nand  this\n"),
        (3, f"{shared} then more"),
        (4, f"Opening. {shared}\n"),
        (5, f" {shared} "),
        (6, f"Almost {shared.partition(' ')[2]}"),
        (7, None),
        (8, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = passages.remove_duplicate_passages(documents_df)
    expected = [
        rows[0],
        (2, "Kept\tas is\nand  this\n"),
        (3, "then more"),
        (4, "Opening."),
        *rows[5:],
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_preserves_input_columns(deduplicated_df, documents_df)


def test_keeps_only_first_occurrence_of_high_frequency_passage(spark):
    passage = random_text("hot", 60)
    rows = [(n, f"before{n} {passage} after{n}") for n in range(4000)]
    report_df = passages.build_passage_report(make_documents_df(spark, rows))
    assert_same_rows(
        report_df.groupBy("removed_words").agg({"doc_id": "min"}), [(0, 0), (60, 1)]
    )


def test_duplicate_rows_emit_suffixes_once():
    rows = [
        {"doc": doc, "digest": digest, "text": random_text(digest, 80)}
        for doc, digest in [(1, 1), (1, 2), (2, 1)]
    ]
    unique_batch, duplicated_batch = (
        pa.RecordBatch.from_pylist(rows * copies) for copies in (1, 500)
    )
    suffixes = SparseSuffixes(window=50, head=12)
    (heads,) = suffixes.heads([unique_batch])
    assert list(suffixes.heads([duplicated_batch])) == [heads]
    assert len({(row["doc"], row["digest"]) for row in heads.to_pylist()}) == len(rows)
