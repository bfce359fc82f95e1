"""SparkSession factory and the configuration that the jobs are tuned for."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A task builds a few hundred 8 KB sketches; by default Spark falls back to sort-based aggregation after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders would recompile generated code every time a streaming query starts.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Tables are small in local mode, so per-task and per-file overhead outweighs per-row cost.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "2m",
    # Write one shuffle file per task instead of writing one per partition and merging them.
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    # The local file system already checksums every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Streaming state grows with the number of users, so keep it on disk rather than on the executor heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(master: str) -> bool:
    """Return whether the master URL specifies local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def build_session(
    name: str = "feedgauge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting. Streaming queries started in the block keep it until they stop."""
    previous_value = spark.conf.get(setting, None)
    if previous_value == str(value):
        yield
        return
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)
