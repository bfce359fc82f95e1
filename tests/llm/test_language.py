"""Test PPM code lengths against a byte-by-byte reference, and language predictions against held-out labels."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import language, queries
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_rows,
    make_corpus_df,
)
from tests.tables import assert_same_rows, get_sample_dir

# Synthetic languages.
TRAINING_ROWS = [
    ("abra cadabra, abra! Cad", "ab"),
    ("abra cadabra, abra! Cad", "ab"),
    (random_text("ab", 300), "ab"),
    ("  Über ölige Süße 12 öl", "üb"),
    ("", "üb"),
    (None, "üb"),
    ("never learned", None),
    ("", "only blanks"),
]


def make_labelled_df(spark, rows):
    return make_corpus_df(spark, rows, text=pa.string(), lang=pa.string())


def as_read(text: str | None) -> bytes:
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", (text or "").lower().encode())


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(as_read, training_texts):
        for pos, byte in enumerate(data):
            for depth in range(min(order, pos) + 1):
                counts_by_context[data[pos - depth : pos]][byte] += 1
    bits, data = 0.0, as_read(text)
    for pos, byte in enumerate(data):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            counts = {
                symbol: n
                for symbol, n in counts_by_context[data[pos - depth : pos]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    model = language.fit_language_model(make_labelled_df(spark, TRAINING_ROWS), order)
    texts = [
        "",
        "a",
        None,
        "Abracadabra cad",
        " ölige -- süße, zzz 日本",
        random_text("ab", 40),
        random_text("new", 40),
        "!",
    ]
    expected = [
        [
            reference_code_length(
                [sample for sample, label in TRAINING_ROWS if label == lang],
                text,
                order,
            )
            for lang in ("ab", "üb")
        ]
        for text in texts
    ]
    assert list(model.trees) == ["ab", "üb"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(spark):
    model = language.fit_language_model(
        make_labelled_df(spark, TRAINING_ROWS), max_grams=120
    )
    assert sum(len(tree.grams) for tree in model.trees.values()) == 120
    for tree in model.trees.values():
        for context in (b"", b"a", b"abr", b"ra ", b"???"):
            ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark):
    true_labels = dict(sample_rows("sf0.01", "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, get_sample_dir("sf0.01")).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark):
    prediction = language.predict_language(
        "text", language.fit_language_model(make_labelled_df(spark, TRAINING_ROWS))
    )
    predictions_df = (
        make_documents_df(spark, edge_case_rows())
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )
    assert_same_rows(
        predictions_df.where("lang = 'und'"),
        [(doc_id, "und", 0.0) for doc_id in (-(2**63), -1, 0, 4, None)],
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = language.fit_language_model(
        make_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    predictions = (
        language.predict_language("text", model)
        for model in (tied_model, language.LanguageModel(3, {}))
    )
    assert make_documents_df(spark, [(1, "some")]).select(*predictions).first() == (
        ("a", 0.5),
        ("und", 0.0),
    )
