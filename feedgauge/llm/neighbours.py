"""Approximate Euclidean nearest neighbour search using an inverted file (IVF) index scanned by ``dimension_scan``.

Input tables have ``vec_id`` and ``embedding`` columns. Each vector is assigned to the inverted list of its nearest
centroid. A query first scans its nearest list to get a distance bound, then uses that bound to prune most candidates
in the other probed lists. Work is partitioned by (list, shard, query group), so a skewed list produces more tasks
rather than larger ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.dimension_scan import (
    QueryBatch,
    Quantiser,
    Shard,
    assign_nearest_centroids,
    rank_centroids,
)
from feedgauge.llm.selection import select_k_smallest, hash_uniform
from feedgauge.workspace import materialize, replace_materialized

NEIGHBOURS = 10

_HIT_DDL = "query_id long, vec_id long, score double"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Indexing and search settings.

    Centroids are fitted on a hash-based sample, capped at ``sample_rows`` vectors and ``sample_values`` total
    components. The number of probes is tuned to reach ``recall`` on that sample. Higher ``confidence`` makes the
    hypothesis tests more conservative; at infinity, a candidate is pruned only if its partial distance exceeds the bound.
    """

    neighbours: int = NEIGHBOURS
    recall: float = 0.98
    confidence: float = 2.1
    block_columns: int = 16
    sample_rows: int = 50_000
    sample_values: int = 2_000_000
    shard_rows: int = 1024
    group_queries: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id, list, vector`` and one column per block, plus each inverted list's size."""

    search: SearchConfig
    quantiser: Quantiser
    rows: DataFrame
    sizes: np.ndarray


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's neighbours, ranked by exact distance.

    The query's own id is excluded, ties go to the smaller id, and all candidates are returned if there are too few.
    Rows are dropped from both inputs if the id is null or the vector is null, is zero, has a null or non-finite
    component, or doesn't have the most common length in ``vectors``. Ids are deduplicated by keeping the
    lexicographically smallest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    index = build_index(vectors, config)
    if index is None:
        return _top_k_hits(
            vectors.sparkSession.createDataFrame([], _HIT_DDL), config.neighbours
        )
    return search_index(index, queries)


def build_index(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> VectorIndex | None:
    """Build an IVF index over the valid vectors, or return ``None`` if there are none."""
    length_counts_df = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dimensions, num_vectors = most_common
    valid_df = materialize(_deduplicate_vectors(vectors, dimensions))
    sample_rows = max(1, min(config.sample_rows, config.sample_values // dimensions))
    sample = _to_matrix(
        select_k_smallest(
            valid_df, sample_rows, hash_uniform("vec_id"), "vec_id"
        ).toArrow()["vector"]
    )
    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // 16))
    quantiser = Quantiser.fit(
        sample, num_lists, config.neighbours, config.recall, config.seed
    )
    blocks = {
        f"block_{start}": slice(start, start + config.block_columns)
        for start in range(0, dimensions, config.block_columns)
    }

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = _to_matrix(batch["vector"]) @ quantiser.rotation
            index_columns = [
                assign_nearest_centroids(rotated, quantiser.centres),
                *(_to_list_array(rotated[:, block]) for block in blocks.values()),
            ]
            yield pa.record_batch(
                [*batch.columns, *index_columns], [*batch.column_names, "list", *blocks]
            )

    schema = ", ".join(
        [
            "vec_id long, vector array<double>, list long",
            *(f"{name} array<double>" for name in blocks),
        ]
    )
    index_df = replace_materialized(
        valid_df.mapInArrow(index_batches, schema), valid_df
    )
    list_sizes = dict(index_df.groupBy("list").count().collect())
    return VectorIndex(
        config,
        quantiser,
        index_df,
        np.array([list_sizes.get(n, 0) for n in range(len(quantiser.centres))]),
    )


def search_index(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Search a prebuilt index for ``queries``. See ``find_nearest_neighbours`` for the output."""
    quantiser = index.quantiser
    list_sizes = index.sizes
    k = index.search.neighbours

    @F.arrow_udf("array<long>")
    def select_probe_lists(vectors: pa.Array) -> pa.Array:
        """Return the lists to probe, nearest first, adding extra lists when needed to get enough candidates."""
        probe_lists = []
        for batch in np.array_split(
            _to_matrix(vectors), len(vectors) // _QUERIES_PER_BATCH + 1
        ):
            rankings = rank_centroids(batch @ quantiser.rotation, quantiser.centres)
            probe_counts = np.maximum(
                (np.cumsum(list_sizes[rankings], axis=1) <= k).sum(axis=1) + 1,
                quantiser.probes,
            )
            probe_lists += [
                ranking[:num_probes].copy()
                for ranking, num_probes in zip(rankings, probe_counts)
            ]
        return pa.array(probe_lists, pa.list_(pa.int64()))

    valid_queries_df = _deduplicate_vectors(queries, len(quantiser.rotation)).toDF(
        "query_id", "query"
    )
    valid_queries_df = materialize(
        valid_queries_df.withColumn("lists", select_probe_lists("query"))
    )
    initial_probes_df = valid_queries_df.select(
        "query_id",
        "query",
        F.col("lists")[0].alias("list"),
        F.lit(math.inf).alias("bound"),
    )
    initial_hits_df = materialize(_top_k_hits(_scanned(index, initial_probes_df), k))

    bounds_df = initial_hits_df.where(F.col("rank") == k).select("query_id", "score")
    remaining_probes_df = valid_queries_df.join(bounds_df, "query_id", "left").select(
        "query_id",
        "query",
        F.explode(F.slice("lists", 2, len(list_sizes))).alias("list"),
        F.coalesce("score", F.lit(math.inf)).alias("bound"),
    )
    return _top_k_hits(
        _scanned(index, remaining_probes_df).unionByName(initial_hits_df.drop("rank")),
        k,
    )


def _scanned(index: VectorIndex, probes: DataFrame) -> DataFrame:
    """Return the hits for each probe (``query_id, query, list, bound``) from every shard of its inverted list."""
    config = index.search
    rotation = index.quantiser.rotation
    probes_per_list = dict(probes.groupBy("list").count().collect())
    num_shards = _lookup_by_list(-(-index.sizes // config.shard_rows))
    num_groups = _lookup_by_list(
        np.array(
            [
                -(-probes_per_list.get(n, 0) // config.group_queries)
                for n in range(len(index.sizes))
            ]
        )
    )

    def scan_shard(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not (shard_table.num_rows and query_table.num_rows):
            return _HIT_SCHEMA.empty_table()
        blocks = [
            _to_matrix(shard_table[name])
            for name in shard_table.column_names
            if name.startswith("block_")
        ]
        shard = Shard(
            shard_table["vec_id"].to_numpy(), _to_matrix(shard_table["vector"]), blocks
        )
        vectors = _to_matrix(query_table["query"])
        queries = QueryBatch(
            query_table["query_id"].to_numpy(),
            vectors,
            vectors @ rotation,
            query_table["bound"].to_numpy(),
        )
        return pa.table(
            list(shard.nearest(queries, config.neighbours, config.confidence)),
            schema=_HIT_SCHEMA,
        )

    def repartition_and_group(df: DataFrame, **partition_keys: Column) -> DataFrame:
        # Each cogroup is compute-heavy for its size in bytes, so Spark must not coalesce partitions by size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed_df = df.where(num_shards * num_groups > 0).select(
            "*", *(column.alias(name) for name, column in partition_keys.items())
        )
        return keyed_df.repartition(num_partitions, "list", *partition_keys).groupBy(
            "list", *partition_keys
        )

    grouped_vectors = repartition_and_group(
        index.rows,
        shard=F.pmod(F.xxhash64("vec_id"), num_shards),
        group=_explode_range(num_groups),
    )
    grouped_queries = repartition_and_group(
        probes,
        shard=_explode_range(num_shards),
        group=F.pmod(F.xxhash64("query_id"), num_groups),
    )
    return grouped_vectors.cogroup(grouped_queries).applyInArrow(scan_shard, _HIT_DDL)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .where(F.col("vec_id").isNotNull())
        .where(
            F.forall("vector", lambda value: F.abs(value) < math.inf)
            & F.exists("vector", lambda value: value != 0)
        )
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .where(F.size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _lookup_by_list(values: np.ndarray) -> Column:
    return F.get(F.lit(values), F.col("list").cast("int"))


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
