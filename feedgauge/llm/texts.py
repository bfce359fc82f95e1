"""Arrow arrays of texts as NumPy arrays of bytes or words, for the work inside a task.

Here and elsewhere in the package, ``a << 32 | b`` packs two indices into one integer that sorts as the pair does.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEGABYTE = 1 << 20


def iter_batch_slices(texts: pa.Array, size: int = 2 * MEGABYTE) -> Iterator[slice]:
    """Cut a batch between texts into parts of about ``size`` bytes, which bounds the working memory.

    That memory is handed back after the last part, since a Python worker outlives its task.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(lengths) - lengths) // size)
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *starts[1:].tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts followed by where the last ends. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits well mixed, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order: each one's place in ``vocabulary``, and the text it is in."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Words":
        """From texts that are already split. Empty strings are left out."""
        strings = lists.flatten()
        filled = pc.greater(pc.binary_length(strings), 0)
        encoded = strings.filter(filled).dictionary_encode()
        owners = lists.value_parent_indices().filter(filled)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            owners.to_numpy(),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, code and number of occurrences for the distinct words of each text, ordered by text."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
