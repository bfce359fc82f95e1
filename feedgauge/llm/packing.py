"""Bin-pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver, where ``patterns`` computes a packing plan. Each piece is then
numbered among pieces of the same length and assigned to the slot with that number.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import integer_divide
from feedgauge.llm.patterns import MAX_CAPACITY, Slots, plan_packing
from feedgauge.llm.tokens import SEQUENCE_TOKENS, tokenize_documents
from feedgauge.operators.skew import has_hot_key, join_lookups
from feedgauge.workspace import materialize

# Pieces of each length are numbered in shards: minimum target shard size, and approximate cap on the total shard count.
_MIN_SHARD_PIECES = 32
_MAX_SHARDS = 1 << 16


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents into pieces with ``tokenize_documents`` and assign them to sequences with ``pack_pieces``.

    Other columns are ignored, and empty input returns no rows.
    """
    return pack_pieces(
        tokenize_documents(documents, tokenizer_file, capacity), capacity
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns of any DataFrame with a ``length`` column.

    Sequence ids start at 0, and pieces are contiguous from offset 0. Pieces of equal length are assigned by a hash
    of ``key``, so packing is deterministic if the key is unique. Duplicate rows each get their own slot. Pieces with
    null or zero length get nulls in both columns. A length above ``capacity`` raises ``ValueError``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity is from 1 to {MAX_CAPACITY}, not {capacity}")
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length")
    keyed_df = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            length.cast("long"),
            F.xxhash64(*key).alias("key"),
        )
    )
    histogram = _length_histogram(keyed_df, capacity)
    pieces_per_shard = max(_MIN_SHARD_PIECES, histogram.sum() // _MAX_SHARDS)

    # The file and row index in the materialized table distinguish duplicate rows and are stable across task retries.
    row_id = F.struct(
        F.xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    shard_hash = F.when(has_hot_key(keyed_df, ["key"]), F.xxhash64(row_id)).otherwise(
        F.col("key")
    )
    shard = F.pmod(
        shard_hash, F.get(F.lit(histogram // pieces_per_shard + 1), length.cast("int"))
    )
    sharded_df = keyed_df.where(length > 0).select(
        "piece", length, "key", row_id.alias("origin"), shard.alias("shard")
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy(length).orderBy("shard")
    ) - F.col("count")
    shard_offsets_df = materialize(
        sharded_df.groupBy(length, "shard")
        .count()
        .select(length, "shard", shard_offset.alias("before"))
    )

    index_in_shard = (
        F.row_number().over(
            Window.partitionBy(length, "shard").orderBy("key", "origin")
        )
        - 1
    )
    numbered_df = sharded_df.join(
        F.broadcast(shard_offsets_df), ["length", "shard"]
    ).select("piece", length, (F.col("before") + index_in_shard).alias("number"))
    slot = F.col("number") - F.col("first_number")
    packed_df = (
        join_lookups(numbered_df, (_build_slot_table(spark, histogram), ["length"]))
        .where((slot >= 0) & (slot < F.col("count")))
        .select(
            "piece",
            (
                F.col("first_sequence") + integer_divide(slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (F.col("first_offset") + slot % F.col("per_sequence") * length).alias(
                "offset"
            ),
        )
    )
    empty_pieces_df = keyed_df.where(length.isNull() | (length == 0)).select("piece")
    return packed_df.unionByName(empty_pieces_df, allowMissingColumns=True).select(
        "piece.*", "sequence_id", "offset"
    )


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per sequence: ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length = F.col("length")
    counts = dict(
        df.where(length != 0)
        .groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have a length below 0 or above {capacity}"
        )
    return np.array([counts.get(size, 0) for size in range(capacity + 1)], np.int64)


def _build_slot_table(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Build a DataFrame of the planned ``Slots``, each with the number of the first piece assigned to it."""
    plan = np.array(sorted(plan_packing(histogram)), np.int64).reshape(
        -1, len(Slots._fields)
    )
    columns = dict(zip(Slots._fields, plan.T))
    num_shorter_pieces = (np.cumsum(histogram) - histogram)[columns["length"]]
    return spark.createDataFrame(
        pa.table(
            {
                **columns,
                "first_number": np.cumsum(columns["count"])
                - columns["count"]
                - num_shorter_pieces,
            }
        )
    )
