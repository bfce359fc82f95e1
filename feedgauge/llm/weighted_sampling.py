"""Weighted MinHash signatures using consistent weighted sampling (Ioffe, 2010).

A document is a weighted set of its lowercased words. A word that occurs ``n`` times has weight ``1 + ln n``, so that
frequent words don't make all texts in a language look similar. The probability that two signatures match in a sample
equals the generalised Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.llm.texts import (
    MEGABYTE,
    Words,
    run_starts,
    splitmix64_mix,
    iter_batch_slices,
)

SAMPLES = 96

# Each sample is stored as a 16-bit hash, so the collision probability is 1 in 65,536.
_SAMPLE_BYTES = 2
_UNIFORM_BITS = 21
# Chunk size small enough to fit in the CPU cache.
_TERMS_AT_ONCE = 1 << 14


def minhash_signature(
    text: Column | str, num_samples: int = SAMPLES, seed: int = 0
) -> Column:
    """Return the signature of the full, untruncated text, encoded as two bytes per sample.

    The signature is independent of other rows, so identical texts get identical signatures in any table. A null
    text, or one with no words, gets all zeros.
    """
    if num_samples < 1:
        raise ValueError("A fingerprint needs at least one sample")

    @F.arrow_udf("binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            compute_signatures(texts[rows], num_samples, seed)
            for rows in iter_batch_slices(texts, 6 * MEGABYTE)
        )
        return pa.array(
            [signature.tobytes() for chunk in chunks for signature in chunk],
            pa.binary(),
        )

    return signature_udf(text)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two signatures, from 0 to 1. Two empty texts have similarity 1."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(_SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda i: F.substring(left, i, _SAMPLE_BYTES)
        == F.substring(right, i, _SAMPLE_BYTES),
    )
    return F.when(right.isNotNull(), F.array_size(matches) / F.array_size(positions))


def compute_signatures(
    texts: pa.Array, num_samples: int = SAMPLES, seed: int = 0
) -> np.ndarray:
    """Return a row of ``num_samples`` hashes per text. Draws for each (word, weight) pair are reused across texts."""
    words = Words.of(pc.utf8_lower(texts))
    text_indices, codes, counts = words.term_counts()
    signatures = np.zeros((len(texts), num_samples), ">u2")
    if not len(text_indices):
        return signatures

    encoded_terms = pa.array(codes << 32 | counts).dictionary_encode()
    term_indices = encoded_terms.indices.to_numpy().astype(np.intp)
    terms = encoded_terms.dictionary.to_numpy()
    hashes = words.vocabulary_hashes()[terms >> 32]
    log_weights = np.log1p(np.log(terms & 0xFFFFFFFF)).astype(np.float32)
    starts = run_starts(text_indices)
    draws = np.empty(len(terms), np.uint64)
    for sample, sample_seed in enumerate(
        splitmix64_mix(np.arange(1, num_samples + 1, dtype=np.uint64) + (seed << 32))
    ):
        for offset in range(0, len(terms), _TERMS_AT_ONCE):
            chunk = slice(offset, offset + _TERMS_AT_ONCE)
            draws[chunk] = _draw_weighted_samples(
                hashes[chunk] ^ sample_seed, log_weights[chunk]
            )
        signatures[text_indices[starts], sample] = (
            np.minimum.reduceat(draws[term_indices], starts) & 0xFFFF
        )
    return signatures


def _draw_weighted_samples(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return one draw per weighted term, with its rank in the high bits and a (term, level) hash in the low 16."""
    first_hash = splitmix64_mix(seeds)
    second_hash = splitmix64_mix(first_hash)
    step = _gamma_variate(first_hash)
    scale = _gamma_variate(second_hash)
    shift = _uniform_variate(first_hash, 2)
    level = np.floor(log_weights / step + shift)
    rank = scale * np.exp(step * (shift - level - 1))
    sample_hash = ((second_hash >> 48) + level.astype(np.uint32)) & 0xFFFF
    # Positive floats sort in the same order as their bit patterns.
    return rank.view(np.uint32).astype(np.uint64) << 16 | sample_hash


def _gamma_variate(bits: np.ndarray) -> np.ndarray:
    """Return Gamma(2, 1) variates, each the sum of two exponential variates."""
    return -np.log(_uniform_variate(bits, 0) * _uniform_variate(bits, 1))


def _uniform_variate(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Return uniform variates in the open interval (0, 1) from one of three random bit fields."""
    field_value = (bits >> (field_index * _UNIFORM_BITS)).astype(np.int32) & (
        2**_UNIFORM_BITS - 1
    )
    return (field_value.astype(np.float32) + 0.5) / 2**_UNIFORM_BITS
