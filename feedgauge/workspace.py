"""Durable storage for intermediate results, so that they survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from feedgauge.session import is_local, overridden

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by ``materialize`` to its Parquet directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on the Hadoop file system it resolves to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that downstream actions don't rescan its sources."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, partitions: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, a table has accurate size statistics. Spark therefore broadcasts it only if
    it is under the session's broadcast join threshold, and size estimates don't compound across
    loop iterations. Each table gets its own directory, which is deleted on application exit or by
    ``drop_materialized``. Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = frame.sparkSession
    path = new_temp_path(spark, "intermediate")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind materialized DataFrames. Call only once nothing will read them again.

    Raises ``ValueError`` if a DataFrame was not returned by ``materialize`` or was already dropped.
    """
    for df in dfs:
        if df not in _materialized_paths:
            raise ValueError(
                "Only a table that stored() returned can be discarded, and only once"
            )
        fs, hadoop_path = _get_filesystem_and_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def replace_materialized(frame: DataFrame, *previous_dfs: DataFrame) -> DataFrame:
    """Materialize ``frame``, then drop the materialized DataFrames it replaces."""
    materialized_df = materialize(frame)
    drop_materialized(*previous_dfs)
    return materialized_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
