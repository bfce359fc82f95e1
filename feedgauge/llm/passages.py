"""Remove duplicate passages from a corpus using a sparse suffix array.

1. Keep only the suffixes at minimiser positions, about one word in twenty (see ``suffixes``).
2. Drop suffixes with a unique prefix, which can't be part of a duplicate. Only their prefix hash is shuffled.
3. Sort the remaining suffixes globally, compare adjacent ones, and extend matches in both directions.
4. Match by hash the few windows that adjacent comparisons can't resolve.

The result is equivalent to an all-pairs comparison of windows. Sort ties are broken by document key, so the
occurrences of a frequent passage spread across partitions instead of causing skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.rows import (
    DOCUMENT_KEY,
    select_with_document_key,
    document_key_columns,
    with_lookup_struct,
)
from feedgauge.llm.suffixes import (
    MATCH_SCHEMA,
    HEAD_SCHEMA,
    SUFFIX_SCHEMA,
    SparseSuffixes,
)
from feedgauge.llm.texts import MEGABYTE, is_white_space
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize, replace_materialized

MIN_WORDS = 50

_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
# Estimated memory per row and per span. The row count alone wouldn't bound the broadcast size.
_ROW_BYTES, _SPAN_BYTES = 128, 32
_MAX_BROADCAST_BYTES = 32 * MEGABYTE


def find_duplicate_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the key and ``spans`` of each document with duplicate passages, as zero-based, half-open word ranges.

    A word is in a span if it belongs to a sequence of ``min_words`` words that also starts earlier in the corpus:
    in a document with a smaller id, or earlier in the same document. Matching is sensitive to case and punctuation
    but ignores differences in whitespace.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    suffix_search = SparseSuffixes(window=min_words, head=max(1, min_words // 4))
    texts = select_with_document_key(documents, "text")

    prefixes = materialize(texts.mapInArrow(suffix_search.heads, HEAD_SCHEMA))
    duplicate_prefixes = materialize(
        prefixes.groupBy("head").count().where(F.col("count") > 1).select("head")
    )
    candidates = replace_materialized(
        join_lookups(prefixes, (duplicate_prefixes, ["head"]))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("positions")),
        prefixes,
        duplicate_prefixes,
    )
    matches = replace_materialized(
        texts.join(candidates, list(DOCUMENT_KEY))
        .mapInArrow(suffix_search.suffixes, SUFFIX_SCHEMA)
        .repartitionByRange("onward", *DOCUMENT_KEY, "position")
        .sortWithinPartitions("onward", "backward")
        .mapInArrow(suffix_search.findings, MATCH_SCHEMA),
        candidates,
    )

    location = F.struct(*DOCUMENT_KEY, "start")
    unresolved = matches.where(F.col("window").isNotNull())
    first_occurrences = materialize(
        unresolved.groupBy("window")
        .agg(F.min(location).alias("first"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    duplicate_windows = join_lookups(unresolved, (first_occurrences, ["window"])).where(
        location != F.col("first")
    )

    @F.arrow_udf("array<struct<start: long, stop: long>>")
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        return _merge_spans(spans)

    return replace_materialized(
        matches.where(F.col("window").isNull())
        .unionByName(duplicate_windows.select(matches.columns))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            merge_spans_udf(
                F.sort_array(F.collect_set(F.struct("start", "stop")))
            ).alias("spans")
        ),
        matches,
        first_occurrences,
    )


def build_passage_report(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id, text, removed_words, removed_spans`` for every row, with duplicate spans removed from the text.

    The first occurrence of a passage is kept (see ``find_duplicate_spans``). Texts without duplicates, including
    null and empty texts, are unchanged; fully duplicated texts become empty. Null ids sort last. Rows with the same
    id and text are treated as one document: they get the same result and don't count as duplicates of each other.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    joined, match = _with_spans(documents.select("doc_id", "text"), min_words)
    spans = F.coalesce(match["spans"], F.array())
    removed_words = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return joined.select(
        "doc_id",
        _text_without_spans(match["spans"]).alias("text"),
        removed_words.alias("removed_words"),
        spans.alias("removed_spans"),
    )


def remove_duplicate_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate texts as in ``build_passage_report``, preserving all columns and dropping fully duplicated texts."""
    joined, match = _with_spans(documents, min_words)
    first_span = match["spans"][0]
    has_remaining_words = (first_span["start"] > 0) | (
        first_span["stop"] < F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    )
    return (
        joined.where(match.isNull() | has_remaining_words)
        .withColumn("text", _text_without_spans(match["spans"]))
        .drop(match)
    )


def _with_spans(documents: DataFrame, min_words: int) -> tuple[DataFrame, Column]:
    """Join documents to their duplicate spans, broadcasting the spans if small to avoid reshuffling the texts."""
    spans = find_duplicate_spans(documents, min_words)
    estimated_bytes = (
        spans.agg(
            F.sum(_ROW_BYTES + _SPAN_BYTES * F.size("spans").cast("long"))
        ).first()[0]
        or 0
    )
    return with_lookup_struct(
        documents,
        document_key_columns(),
        F.broadcast(spans) if estimated_bytes <= _MAX_BROADCAST_BYTES else spans,
    )


def _text_without_spans(spans: Column) -> Column:
    """Return the text column with ``spans`` removed. Only texts with spans are sent to the Python workers."""

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()).to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _remove_spans(text, text_spans) for text, text_spans in rows],
            pa.binary(),
        ).view(pa.string())

    return F.coalesce(
        remove_spans_udf(F.when(spans.isNotNull(), F.col("text")), spans), F.col("text")
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove each span and its trailing whitespace, plus its leading whitespace if the span ends the text."""
    whitespace_mask = is_white_space(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(
        np.flatnonzero(whitespace_mask[:-1] & ~whitespace_mask[1:]), len(text)
    )
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text.rstrip() if boundaries[-2] == len(text) else remaining_text


def _merge_spans(span_lists: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans within each list. Spans must be sorted by start position."""
    row_indices = span_lists.value_parent_indices().to_numpy()
    starts, stops = (
        row_indices << 32 | span_lists.flatten().field(field).to_numpy()
        for field in ("start", "stop")
    )
    group_starts = np.flatnonzero(
        starts > np.concatenate([[-1], np.maximum.accumulate(stops)[:-1]])
    )
    endpoints = [
        starts[group_starts] & 0xFFFFFFFF,
        np.maximum.reduceat(stops, group_starts) & 0xFFFFFFFF,
    ]
    offsets = np.searchsorted(
        row_indices[group_starts], np.arange(len(span_lists) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, fields=list(_SPAN))
    )
