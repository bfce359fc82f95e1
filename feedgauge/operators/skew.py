"""Joins on skewed data, where one key, such as a day, a hub account or a pinned post, can dominate the rows.

A table is broadcast only after its row count has been checked. For larger tables the hot keys are salted, since
Spark only splits a skewed join automatically when no downstream step relies on the join's partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables have a few narrow columns, so this many rows take about 10 MB.
BROADCAST_ROWS = 100_000

# A key is hot if it has more than HOT_KEY_ROWS rows and is among the MAX_HOT_KEYS most frequent keys.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1000
_SKETCH_COUNTERS = 10 * MAX_HOT_KEYS

# A materialized table with few rows per key, and its join key columns.
Lookup = tuple[DataFrame, Sequence[str]]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small. Larger tables are left to Spark's shuffle join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    at_most: float = math.inf,
) -> DataFrame:
    """Join ``df`` to each lookup in turn, using a broadcast or salted join to avoid skew.

    A lookup that is too large to broadcast costs an extra pass over ``df`` to find the hot keys. Only those are
    salted. The salt is a hash of the row, so it is deterministic across task retries. Duplicate rows therefore
    land in the same partition and should be aggregated beforehand.

    ``at_most`` is a caller-verified upper bound on each lookup's row count. If it is within ``broadcast_rows``,
    the count is skipped.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    joined_df = df
    for lookup, keys in lookups:
        if at_most <= broadcast_rows or lookup.count() <= broadcast_rows:
            joined_df = joined_df.join(F.broadcast(lookup), list(keys), how)
        else:
            num_salts = _salts_per_key(df, keys)
            salted_df = joined_df.withColumn(
                "salt", F.pmod(F.hash(*df.columns), num_salts)
            )
            replicated_lookup = lookup.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            joined_df = salted_df.join(replicated_lookup, [*keys, "salt"], how).drop(
                "salt"
            )
    return joined_df


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching hot keys, detected with a frequent-items sketch in one pass over ``df``."""
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema.toNullable()[key].dataType) for key in keys)
    )
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(MAX_HOT_KEYS), F.lit(_SKETCH_COUNTERS)
    )
    return key_hash.isin(
        [key for key, count in df.agg(top_keys).first()[0] if count > HOT_KEY_ROWS]
    )


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt values: enough to cover every shuffle partition for a hot key, otherwise 1."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.when(has_hot_key(df, keys), 4 * num_partitions).otherwise(1)
