"""Test that sequence packing preserves every document's tokens and uses a near-minimal number of sequences."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm import packing, patterns, queries, tokens
from feedgauge.llm.encoder import Encoder
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sample_rows,
    make_corpus_df,
)
from tests.tables import assert_same_rows, get_sample_dir


def load(filename: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


@pytest.fixture(scope="module")
def tokenizer():
    return load(tokens.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder.of(tokenizer.to_str())


def reference_chunks(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    np.array(ids[start:stop], "<u4").tobytes(),
                )
            )
    return chunks


def count_gapless_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZ9'.é߿日🙂",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none()
        | st.text(max_size=8)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_encoding_deduplicated_words_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_both_fast_paths_are_enabled_and_match_tokenizer_on_latin_characters(
    tokenizer, encoder
):
    texts = [
        f"a{char}b {char * 3} 1{char}. {char}'s\n{char} "
        for char in map(chr, range(0x260))
    ]
    ids, _ = encoder.encode(pa.array(texts))
    assert encoder.splits_at_spaces and encoder.ranks
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = load("word_bpe_49k.json")
    texts = ["Hello,  World", " ", "it's É"]
    ids, _ = Encoder.of(word_tokenizer.to_str()).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in word_tokenizer.encode(text, add_special_tokens=False).ids
    ]


@settings(deadline=None)
@given(counts=st.lists(st.integers(0, 3) | st.integers(0, 60), min_size=1, max_size=40))
def test_packing_plan_assigns_one_slot_per_chunk(counts):
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, count, first_sequence, per_sequence, offset in patterns.plan_packing(
            np.array([0, *counts])
        )
        for n in range(count)
    ]
    assert Counter(length for *_, length in placements) == +Counter(
        dict(enumerate(counts, start=1))
    )
    count_gapless_sequences(placements, len(counts))


def test_pattern_packing_is_near_optimal_where_best_fit_is_not():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [40, 30, 30] * 900 + [44, 28, 28] * 300, minlength=101
    )
    plan = patterns.plan_packing(histogram)
    assert (
        max(slots.first_sequence + slots.count // slots.per_sequence for slots in plan)
        <= 1801
    )


def test_packs_sample_corpus_losslessly_with_minimal_padding(spark, tokenizer):
    chunks = reference_chunks(
        tokenizer, sample_rows("sf0.01", "documents", "doc_id", "text"), 2048
    )
    packed_df = queries.packed_pieces(spark, get_sample_dir("sf0.01"))
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    num_sequences = count_gapless_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert num_sequences <= 1.005 * sum(chunk[3] for chunk in chunks) / 2048 + 1


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    boundary_rows = [
        (50 + n, " a" * size) for n, size in enumerate((62, 63, 64, 127, 128))
    ]
    packed_df = packing.pack_documents(
        make_documents_df(spark, edge_case_rows() + boundary_rows), capacity=64
    )
    sequences = dict(
        packing.build_training_sequences(packed_df)
        .select("sequence_id", "ids")
        .collect()
    )
    rows = packed_df.collect()
    count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert Counter(unpacked) == Counter(
        reference_chunks(tokenizer, edge_case_rows() + boundary_rows, 64)
    )


def test_assigns_distinct_slots_to_hot_key_duplicates_and_none_to_empty_chunks(spark):
    rows = [(3, "x")] * 30_000 + [(None, "x"), (0, "x")]
    chunks_df = make_corpus_df(spark, rows, length=pa.int64(), offset=pa.string())
    packed_df = packing.pack_pieces(chunks_df, 9, key=["length"]).select(
        "sequence_id", "offset", "length"
    )
    assert count_gapless_sequences(packed_df.where("length > 0").collect(), 9) == 10_000
    assert_same_rows(
        packed_df.where("sequence_id IS NULL"), [(None, None, None), (None, None, 0)]
    )
    with pytest.raises(ValueError, match="30000 pieces"):
        packing.pack_pieces(chunks_df, 2, key=["length"])


def test_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 17 AS length"
    )
    assert_same_rows(
        packing.pack_pieces(chunks_df, 20),
        packing.pack_pieces(chunks_df.repartition(5), 20),
    )
