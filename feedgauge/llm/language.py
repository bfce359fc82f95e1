"""Language identification using prediction by partial matching (PPM).

Each language has a tree counting the bytes that follow every context of up to ``order`` bytes. A byte is encoded in the
longest context where it was observed; each longer context costs an escape (method C), and its observed bytes are
then excluded. Counts are fixed after training, and a text is assigned the language that encodes it in the fewest bits.

Texts are lowercased, and each run of ASCII digits, punctuation and whitespace is collapsed to one space. An *n-gram*
packs up to seven bytes into an integer, last byte least significant, with a leading sentinel bit marking its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.selection import select_k_smallest
from feedgauge.llm.texts import run_starts, iter_batch_slices, utf8_bytes
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import drop_materialized, materialize

ORDER = 3
MAX_NGRAMS = 500_000
UNDETERMINED = "und"

_MAX_ORDER = 6
_SPACE = 0x20


@dataclass(frozen=True)
class ContextTree:
    """One language's n-gram counts, stored in sorted arrays.

    For each context, ``totals`` is how often a byte followed it, ``kinds`` is the number of distinct such bytes, and
    ``in_parent`` is how often those same bytes followed the parent context, which is one byte shorter.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    in_parent: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        sort_order = np.argsort(ngrams)
        ngrams = ngrams[sort_order]
        counts = counts[sort_order]
        starts = run_starts(ngrams >> 8)
        (parent_counts,) = _lookup_sorted(
            ngrams, _ngram_suffixes(ngrams, _ngram_lengths(ngrams) - 1), counts
        )
        totals = np.add.reduceat(counts, starts)
        parent_totals = np.add.reduceat(parent_counts, starts)
        return cls(
            ngrams,
            counts,
            ngrams[starts] >> 8,
            totals,
            np.diff(starts, append=len(ngrams)),
            parent_totals,
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        lengths = _ngram_lengths(ngrams)
        bits, excluded_total, excluded_distinct = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for length in range(lengths.max(initial=0), 0, -1):
            rows = np.flatnonzero(is_pending & (lengths >= length))
            suffixes = _ngram_suffixes(ngrams[rows], length)
            (count,) = _lookup_sorted(self.grams, suffixes, self.counts)
            total, num_distinct, parent_total = _lookup_sorted(
                self.contexts, suffixes >> 8, self.totals, self.kinds, self.in_parent
            )
            # Escaping costs no bits if the context is unseen or all of its bytes are already excluded.
            escape_count = np.maximum(num_distinct - excluded_distinct[rows], 1)
            bits[rows] += np.log2(
                (total - excluded_total[rows] + escape_count)
                / np.where(count > 0, count, escape_count)
            )
            excluded_total[rows], excluded_distinct[rows], is_pending[rows] = (
                parent_total,
                num_distinct,
                count == 0,
            )
        bits[is_pending] += np.log2(256 - excluded_distinct[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total code length in bits, with one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for batch_slice in iter_batch_slices(texts):
            ngrams, offsets = _extract_ngrams(texts[batch_slice], self.order)
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            non_empty = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits[batch_slice.start + non_empty, column] = np.add.reduceat(
                    tree.code_lengths(distinct)[indices], offsets[non_empty]
                )
        return bits


def fit_language_model(
    labelled: DataFrame, order: int = ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModel:
    """Fit a model by counting the n-grams in every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    The model is shipped to every task, so it is pruned to the ``max_grams`` n-grams with the highest relative
    frequency within their language. Pruned n-grams back off to a shorter context, just like unseen ones.
    An empty input yields a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"A context has from 0 to {_MAX_ORDER} bytes, not {order}")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                ngrams, counts = _count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    counts = materialize(
        labelled.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    lang_totals = materialize(counts.groupBy("lang").agg(F.sum("count").alias("size")))
    # An n-gram is never more frequent than its shorter forms, which also sort first, so pruning preserves the tree.
    inverse_frequency = F.col("size") / F.col("count")
    top_ngrams = (
        select_k_smallest(
            join_lookups(counts, (lang_totals, ["lang"])),
            max_grams,
            inverse_frequency,
            "gram",
            "lang",
        )
        .drop("size")
        .toArrow()
    )
    drop_materialized(counts, lang_totals)
    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        trees[lang] = ContextTree.of(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` and its ``score``, the posterior probability under a uniform prior.

    Ties resolve to the first language by name. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Long texts are not truncated. Other rows and columns have no effect,
    so duplicates get the same result.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.trees:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            bits = model.code_lengths(texts)[has_letters]
            langs[has_letters] = np.array(list(model.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letters] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    return predict(text)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte of the normalised texts, and the offsets that delimit each text."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    # Keep a separator only if it follows a word or starts a text.
    keep_mask = np.append(in_word, False) | np.append(False, in_word)
    keep_mask[offsets] = True
    data = np.where(in_word, data, _SPACE)[keep_mask[:-1]]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    padded = np.append(np.zeros(order, np.uint8), data)
    ngrams = np.ones(len(data), np.int64)
    for shift in range(order + 1):
        ngrams <<= 8
        ngrams |= padded[shift : shift + len(data)]
    for position in range(order):
        prefix_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[prefix_indices] = _ngram_suffixes(ngrams[prefix_indices], position + 1)
    return ngrams, offsets


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of 1 to ``order + 1`` bytes in the texts, and their counts."""
    batch_counts = [
        np.unique(_extract_ngrams(texts[batch_slice], order)[0], return_counts=True)
        for batch_slice in iter_batch_slices(texts)
    ]
    longest_ngrams, counts = _merge_ngram_counts(
        *map(np.concatenate, zip(*batch_counts))
    )
    lengths = _ngram_lengths(longest_ngrams)
    suffix_counts = [
        (_ngram_suffixes(longest_ngrams[lengths >= n], n), counts[lengths >= n])
        for n in range(1, order + 2)
    ]
    return _merge_ngram_counts(*map(np.concatenate, zip(*suffix_counts)))


def _merge_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, indices = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(indices, counts).astype(np.int64)


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(1, _MAX_ORDER + 2), ngrams, side="right")


def _ngram_suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 256**length
    return (ngrams & (sentinel_bit - 1)) | sentinel_bit


def _lookup_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Find ``lookup_keys`` in the sorted ``keys`` and return their values from each column, or zero if missing."""
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    found = keys[indices] == lookup_keys
    return [column[indices] * found for column in columns]
