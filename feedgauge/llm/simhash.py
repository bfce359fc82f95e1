"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within Hamming distance ``d`` share a variant within ``ceil(d / 2)`` bits of both. Each distinct
fingerprint emits every variant in that Hamming ball, and a shuffle on the variant co-locates the candidate pairs.
There are no hot keys: a variant's group is at most the size of the ball, however many duplicates a text has.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.rows import (
    DOCUMENT_KEY,
    select_with_document_key,
    document_key_columns,
    with_lookup_struct,
    with_temp_column,
)
from feedgauge.operators.graph import label_connected_components
from feedgauge.operators.skew import broadcast_if_small, join_lookups
from feedgauge.workspace import materialize, replace_materialized

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
# The Hamming ball has 65 variants for distances up to 2, 2,081 for up to 4, and at least 43,745 beyond that.
_MAX_SUPPORTED_DISTANCE = 4


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than the shingle size
    is treated as one shingle. Null texts and texts without words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    return simhash_udf(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return enough ``fingerprint, hub`` edges within ``max_distance`` bits to preserve the connected components.

    Fingerprints that share a variant are linked only to the one nearest to it, the hub. This preserves connectivity:
    if two fingerprints are within ``max_distance`` via that variant, each is also within that distance of the hub.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"Ball hashing serves distances from 0 to {_MAX_SUPPORTED_DISTANCE} bits, not {max_distance}"
        )
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), num_bits)
    ]
    flip_masks_col = F.lit(np.array(flip_masks, np.uint64).view(np.int64))

    fingerprint = F.col("fingerprint")
    variant = F.col("variant")
    variant_window = Window.partitionBy(variant).orderBy(
        F.bit_count(fingerprint.bitwiseXOR(variant)), fingerprint
    )
    return (
        fingerprints.select(fingerprint)
        .distinct()
        # Repartition before the explode, or Spark would coalesce these small partitions. Hash the key, since
        # Spark would eliminate a second shuffle on the same key.
        .repartition(
            int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            F.xxhash64(fingerprint),
        )
        .select(fingerprint, F.explode(flip_masks_col).alias("flip"))
        .select(fingerprint, fingerprint.bitwiseXOR(F.col("flip")).alias("variant"))
        .select(
            fingerprint,
            F.first(fingerprint)
            .over(variant_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("hub"),
        )
        .where(
            F.bit_count(fingerprint.bitwiseXOR(F.col("hub"))).between(1, max_distance)
        )
        .distinct()
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, ``doc_id``, ``fingerprint`` and ``leader`` (its component's first document)."""
    fingerprints = materialize(
        select_with_document_key(
            documents,
            "doc_id",
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    document_struct = F.struct(*DOCUMENT_KEY, "doc_id")
    labels = label_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    duplicates = replace_materialized(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(document_struct).alias("first"), F.count("*").alias("rows"))
        .join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
        .where(F.col("label").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint", F.coalesce("label", "fingerprint").alias("label"), "first"
        ),
        labels,
    )
    components = materialize(
        duplicates.groupBy("label").agg(F.min("first").alias("leader"))
    )
    leaders = replace_materialized(
        join_lookups(duplicates, (components, ["label"])).select(
            "fingerprint", "leader"
        ),
        duplicates,
        components,
    )
    return join_lookups(
        fingerprints, (leaders, ["fingerprint"]), how="left"
    ).withColumn("leader", F.coalesce("leader", document_struct))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, with the fingerprint as 16 hexadecimal digits.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are linked like any others.
    Rows with null ids are included; ``component_id`` is null only if every id in the component is null. Duplicate
    rows are preserved. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from ``find_near_duplicate_groups``.

    Ties between rows with the same id and text are broken arbitrarily. All columns are passed through.
    """
    is_leader = (F.col("leader.doc") == F.col("doc")) & (
        F.col("leader.digest") == F.col("digest")
    )
    duplicate_keys = materialize(
        _assign_components(documents, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, is_leader.alias("leads"))
        .count()
        .where(~F.col("leads") | (F.col("count") > 1))
        .drop("count")
    )
    joined, match = with_lookup_struct(
        documents, document_key_columns(), broadcast_if_small(duplicate_keys)
    )
    unique_leaders = joined.where(match.isNull()).drop(match)
    if duplicate_keys.where("leads").isEmpty():
        return unique_leaders
    dedup_window = Window.partitionBy(*document_key_columns().values()).orderBy(
        "doc_id"
    )
    numbered, row_number = with_temp_column(
        joined.where(match["leads"]).drop(match), F.row_number().over(dedup_window)
    )
    return unique_leaders.union(numbered.where(row_number == 1).drop(row_number))
