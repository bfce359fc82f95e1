"""Vectorised operations for ``passages``: sampling sparse suffixes and comparing adjacent sorted suffixes.

A *window* is a sequence of ``window`` words, the shortest passage that counts as a duplicate. Its *minimiser* is
the n-gram of ``head`` words with the smallest hash. Equal windows select the same minimiser, so every duplicate
is found among the suffixes that start at minimisers. Words are compared by 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.rows import DOCUMENT_KEY
from feedgauge.llm.texts import Words, run_starts, splitmix64_mix, iter_batch_slices

HEAD_SCHEMA = "doc long, digest long, position long, head long"
SUFFIX_SCHEMA = "doc long, digest long, position long, onward binary, backward binary"
MATCH_SCHEMA = "doc long, digest long, start long, stop long, window long"

_WORD_BYTES = 4
_SUFFIXES_PER_BATCH = 10_000


@dataclass(frozen=True)
class _Minimisers:
    """The minimisers of a batch of texts, whose word hashes are concatenated in ``words``.

    For each minimiser, ``owners`` holds the index of its text, ``positions`` its offset in that text and ``places``
    its offset in ``words``. ``starts`` and ``stops`` bound the range of ``words`` covered by the windows that
    selected it.
    """

    words: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class SparseSuffixes:
    """The ``mapInArrow`` stages of the duplicate search. About ``2 / (window - head)`` of the suffixes are sampled."""

    window: int
    head: int

    def heads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``HEAD_SCHEMA`` batches with the hash of the first ``head`` words of each sampled suffix."""
        for batch, minimisers in self._scanned(batches):
            prefix_hashes = _hash_word_sequences(
                minimisers.words[minimisers.places[:, None] + np.arange(self.head)]
            )
            yield _build_keyed_batch(
                batch,
                minimisers.owners,
                position=minimisers.positions,
                head=prefix_hashes.view(np.int64),
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SUFFIX_SCHEMA`` batches for the suffixes at each text's ``positions``.

        Each suffix includes the left and right context covered by its windows.
        """
        for batch, minimisers in self._scanned(batches):
            candidate_keys = (
                batch["positions"].value_parent_indices().to_numpy() << 32
                | batch["positions"].flatten().to_numpy()
            )
            candidate_indices = np.flatnonzero(
                np.isin(minimisers.owners << 32 | minimisers.positions, candidate_keys)
            )
            for offset in range(0, len(candidate_indices), _SUFFIXES_PER_BATCH):
                indices = candidate_indices[offset : offset + _SUFFIXES_PER_BATCH]
                context_ranges = np.column_stack(
                    [
                        minimisers.starts[indices],
                        minimisers.places[indices],
                        minimisers.stops[indices],
                    ]
                ).tolist()
                yield _build_keyed_batch(
                    batch,
                    minimisers.owners[indices],
                    position=minimisers.positions[indices],
                    onward=[
                        minimisers.words[anchor:stop].tobytes()
                        for _, anchor, stop in context_ranges
                    ],
                    backward=[
                        minimisers.words[start:anchor][::-1].tobytes()
                        for start, anchor, _ in context_ranges
                    ],
                )

    def findings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``MATCH_SCHEMA`` batches of half-open word spans from slices of the sorted suffix array.

        A span with a null ``window`` hash duplicates an earlier one. A span with a hash is a single unresolved
        window: it is the earliest among its adjacent matches, but may have more matches in a neighbouring slice,
        or past a suffix with the same right context and a different left context. Emitting these windows allows
        the suffix array to be partitioned at any point.
        """
        for batch in batches:
            for offset in range(0, batch.num_rows, _SUFFIXES_PER_BATCH):
                yield from self._compared(batch.slice(offset, _SUFFIXES_PER_BATCH))

    def _scanned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _Minimisers]]:
        for batch in map(_deduplicate_documents, batches):
            for batch_slice in iter_batch_slices(batch["text"]):
                words = Words.of(batch["text"][batch_slice])
                if len(words.codes) >= self.window:
                    yield batch[batch_slice], self._minimisers(words)

    def _minimisers(self, words: Words) -> _Minimisers:
        word_hashes = words.vocabulary_hashes().astype(np.uint32)[words.codes]
        prefix_hashes = _hash_word_sequences(
            np.lib.stride_tricks.sliding_window_view(word_hashes, self.head)
        )
        # Pack the offset into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        packed_hashes = prefix_hashes >> 32 << 32 | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        window_minima = _sliding_minimum(packed_hashes, self.window - self.head + 1)
        window_starts = np.flatnonzero(
            words.owners[: len(window_minima)] == words.owners[self.window - 1 :]
        )
        window_argmins = (window_minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
        group_starts = run_starts(window_argmins)
        offsets = window_argmins[group_starts]
        starts = window_starts[group_starts]
        stops = (
            starts + np.diff(group_starts, append=len(window_argmins)) - 1 + self.window
        )
        doc_indices = words.owners[offsets]
        return _Minimisers(
            word_hashes,
            doc_indices,
            offsets - np.searchsorted(words.owners, doc_indices),
            offsets,
            starts,
            stops,
        )

    def _compared(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        max_left_words = self.window - self.head
        right_context, right_lengths = _unpack_word_hashes(batch["onward"], self.window)
        left_context, left_lengths = _unpack_word_hashes(
            batch["backward"], max_left_words + 1
        )
        right_lcp = _common_prefix_lengths(right_context, right_lengths)
        left_lcp = _common_prefix_lengths(left_context, left_lengths)
        positions = batch["position"].to_numpy()
        corpus_ranks = _dense_ranks(
            *(batch[name].to_numpy() for name in DOCUMENT_KEY), positions
        )

        starts, stops = positions.copy(), positions.copy()
        for left_words in range(max_left_words + 1):
            # Each suffix represents the window starting ``left_words`` words earlier, if it is that window's minimiser.
            right_words = self.window - left_words
            is_minimiser = (left_lengths >= left_words) & (right_lengths >= right_words)
            right_mismatch = right_lcp < right_words
            mismatch = right_mismatch | (left_lcp < left_words)
            run_ids = np.cumsum(mismatch) - 1
            interval_ids = np.cumsum(right_mismatch) - 1
            is_duplicate = (
                corpus_ranks
                > np.minimum.reduceat(corpus_ranks, np.flatnonzero(mismatch))[run_ids]
            )
            starts[is_duplicate] = positions[is_duplicate] - left_words
            stops[is_duplicate] = np.maximum(stops, positions + right_words)[
                is_duplicate
            ]

            is_unresolved = (
                np.bincount(
                    interval_ids[mismatch & is_minimiser],
                    minlength=interval_ids[-1] + 1,
                )
                > 1
            )
            is_unresolved[[0, -1]] = True
            if len(
                indices := np.flatnonzero(
                    is_minimiser & ~is_duplicate & is_unresolved[interval_ids]
                )
            ):
                hashes = _hash_word_sequences(
                    np.hstack(
                        [
                            left_context[indices, :left_words][:, ::-1],
                            right_context[indices, :right_words],
                        ]
                    )
                ).view(np.int64)
                yield _build_keyed_batch(
                    batch,
                    indices,
                    start=positions[indices] - left_words,
                    stop=positions[indices] + right_words,
                    window=hashes,
                )

        indices = np.flatnonzero(stops > starts)
        yield _build_keyed_batch(
            batch,
            indices,
            start=starts[indices],
            stop=stops[indices],
            window=pa.nulls(len(indices), pa.int64()),
        )


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per document key. Duplicates share every key, so no shuffle could spread them across tasks."""
    _, first_indices = np.unique(
        _dense_ranks(*(batch[name].to_numpy() for name in DOCUMENT_KEY)),
        return_index=True,
    )
    return batch if len(first_indices) == batch.num_rows else batch.take(first_indices)


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(row_indices) for name in DOCUMENT_KEY}, **columns}
    )


def _hash_word_sequences(sequences: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of word hashes."""
    total = np.zeros(len(sequences), np.uint64)
    for column, factor in zip(
        sequences.T,
        splitmix64_mix(np.arange(1, sequences.shape[1] + 1, dtype=np.uint64)) | 1,
    ):
        total += column * factor
    return splitmix64_mix(total)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _unpack_word_hashes(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into rows padded to ``width``, and return them with their unpadded lengths."""
    padded = packed.to_numpy(zero_copy_only=False).astype(f"S{_WORD_BYTES * width}")
    return (
        padded.view(np.uint32).reshape(-1, width),
        pc.binary_length(packed).to_numpy() // _WORD_BYTES,
    )


def _common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length, in words, of each row's longest common prefix (LCP) with the previous row."""
    padded_lcp = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.concatenate(
        [[0], np.minimum.reduce([padded_lcp, lengths[1:], lengths[:-1]])]
    )


def _dense_ranks(*keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys[::-1])
    key_changed = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(key_changed)
    return ranks
