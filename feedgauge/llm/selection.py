"""Bounded row sampling for models that are fitted on a single node."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 8


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def select_k_smallest(
    df: DataFrame, k: int, sort_key: Column, *tiebreakers: Column | str
) -> DataFrame:
    """Return the ``k`` rows with the smallest ``sort_key``, which must be positive.

    A plain sort and limit would send ``k`` rows from every partition to a single task. To avoid that, a histogram
    of the sort key first finds a cutoff that keeps only slightly more than ``k`` rows. ``df`` is scanned twice.
    """
    band = F.floor(_BANDS_PER_DOUBLING * F.log2(sort_key))
    band_counts = dict(sorted(df.groupBy(band).count().collect()))
    cutoff = next(
        (
            band_id
            for band_id, running_total in zip(
                band_counts, accumulate(band_counts.values())
            )
            if running_total >= k
        ),
        None,
    )
    return (
        (df if cutoff is None else df.where(band <= cutoff))
        .orderBy(sort_key, *tiebreakers)
        .limit(k)
    )
