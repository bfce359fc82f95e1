"""Fast batch encoding that produces exactly the same token ids as a ``tokenizers`` definition file.

Two optimisations apply when the definition guarantees they are safe. Texts are split at spaces so each distinct word is
encoded once. Short Latin-script words are encoded by ``tiktoken``, which runs the same BPE merges several times faster.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from feedgauge.llm.texts import utf8_bytes

ID_TYPE = np.dtype("<u4")

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters whose classes are stable across Unicode versions, excluding the "<" that starts an added token.
_PLAIN_WORD = r"^[\x00-;=-\x{24F}]{1,64}$"
_SEPARATOR = "\uffff"
_WORDS_PER_CALL = 5000


@dataclass(frozen=True)
class Encoder:
    """A tokenizer ``definition`` and the optimisations it supports. Each backend is initialised lazily."""

    definition: str
    splits_at_spaces: bool
    ranks: dict[bytes, int] | None

    @classmethod
    def of(cls, definition: str) -> "Encoder":
        tokenizer = Tokenizer.from_str(definition)
        can_split = _splits_before_spaces(tokenizer)
        return cls(
            definition,
            can_split,
            (
                _build_token_ranks(tokenizer)
                if can_split and _supports_rank_merging(tokenizer)
                else None
            ),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            is_boundary[1:-1] = (
                (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
            )
            # Two-byte UTF-8 characters with a lead byte above 0xC2 are never whitespace either.
            is_boundary[2:-1] |= (data[2:] == 0x20) & (data[:-2] > 0xC2)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        token_ids = self._id_lists(encoded.dictionary).take(encoded.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _id_lists(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        ) & bool(self.ranks)
        batches = [(np.zeros(0, ID_TYPE), np.zeros(1, np.int64))]
        for encode_func, subset in (
            (self._by_tokenizer, words.filter(~is_plain)),
            (self._by_rank, words.filter(is_plain)),
        ):
            for start in range(0, len(subset), _WORDS_PER_CALL):
                batches.append(
                    encode_func(
                        subset.slice(start, _WORDS_PER_CALL)
                        .to_numpy(zero_copy_only=False)
                        .tolist()
                    )
                )
        ids, token_counts = map(np.concatenate, zip(*batches))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.LargeListArray.from_arrays(np.cumsum(token_counts), ids).take(indices)

    def _by_tokenizer(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _by_rank(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._merger.encode_to_numpy(
            _SEPARATOR.join([*words, ""]), allowed_special="all"
        )
        is_separator = ids == self._merger.max_token_value
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_tokens = {_SEPARATOR: max(self.ranks.values()) + 1}
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )


def _build_token_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each token's bytes to its id. The vocabulary stores printable bytes as is and the rest from U+0100 up."""
    byte_decoder = dict(
        enumerate(
            sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), start=256
        )
    )
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token_id not in added_tokens
    }


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether a space after non-whitespace always starts a new token, regardless of the preceding text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )


def _supports_rank_merging(tokenizer: Tokenizer) -> bool:
    """Return whether greedily merging the adjacent pair that yields the lowest id matches the BPE merge list.

    This holds if ids increase in merge order and each token's text encodes to exactly that token.
    """
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not isinstance(model, BPE) or model.dropout or model.ignore_merges:
        return False
    vocabulary = {
        token: token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }
    merged_ids = [
        vocabulary.get("".join(pair), -1)
        for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    return (
        all("<" in token.content for token in added_tokens.values())
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            previous_id < next_id
            for previous_id, next_id in pairwise([-1, *merged_ids])
        )
        and all(
            [piece.id for piece in model.tokenize(token)] == [token_id]
            for token, token_id in vocabulary.items()
        )
    )
