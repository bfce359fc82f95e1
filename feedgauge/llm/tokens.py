"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Ids are stored in a binary column as little-endian unsigned 32-bit integers. Decode with ``np.frombuffer(ids, "<u4")``.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.encoder import ID_TYPE, Encoder
from feedgauge.llm.texts import MEGABYTE, iter_batch_slices

SEQUENCE_TOKENS = 2048
DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into pieces of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``start`` is the piece's token offset in the document.
    Only a document's first piece can be shorter than ``max_length``. A null or empty text yields only the EOS
    token. Rows are processed independently, so a null ``doc_id`` stays null and duplicate rows yield duplicate pieces.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file and defaults to ``DEFAULT_VOCABULARY`` in
    ``TOKENIZER_DIR``. It is read on the driver and shipped to the executors with the tasks.
    """
    if max_length < 1:
        raise ValueError("A sequence holds at least one token")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    encoder = Encoder.of(path.read_text("utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], 3 * MEGABYTE):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    stops = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(stops, max_length)
    offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )
