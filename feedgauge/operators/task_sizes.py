"""Scale the number of shuffle partitions with the input size.

Spark coalesces small shuffle partitions, but never splits one that feeds a window or an aggregate. With the session's
fixed partition count, an operator that buffers all of its rows would need more memory per task as the logs grow.
"""

import math

from pyspark.sql import DataFrame

# Grouping this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 500_000


def compute_num_partitions(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return a partition count targeting ``rows_per_task`` rows each, with a minimum to keep small inputs parallel.

    This triggers a count, so pass the source of a transformation rather than a DataFrame that is expensive to compute.
    """
    spark = df.sparkSession
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(min_partitions, math.ceil(df.count() / rows_per_task))
