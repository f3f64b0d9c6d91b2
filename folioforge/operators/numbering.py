"""Running sums, running maxima and row numbers without a window over a whole group.

A window partitioned by a group sorts the whole group in one task, so a group
holding a large share of the rows (a hot run, one huge table) stalls one task
and can run it out of memory.  The functions here instead range-partition the
rows on (group, order), aggregate inside each range partition, and add what the
partitions before it hold.  Every task then holds at most one range partition,
and the only per-group state is one row per (group, range partition).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioforge.session import checkpoint_root, cut_lineage


def _running(df: DataFrame, value: Column, fold: Callable[[Column], Column], order: Sequence[str],
             groups: Sequence[str], partitions: int | None) -> DataFrame:
    """Add ``__inside`` and ``__before``: ``fold`` of ``value`` over the earlier rows
    of the same range partition, and over the partitions before it.

    ``groups`` plus ``order`` must identify a row, so the order is total.
    Null group values form their own group.  The range-partitioned rows are
    written to the checkpoint folder with their partition number, so both passes
    over them read the same stored copy and nothing stays in the cache.
    """
    keys = [*groups, *order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    placed = cut_lineage(df.repartitionByRange(n, *keys).withColumn("__pid", F.spark_partition_id()))
    inside = Window.partitionBy(*groups, "__pid").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "__pid").agg(fold(value).alias("__total"))
    earlier = Window.partitionBy(*groups).orderBy("__pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*[F.col(g).alias(f"__g_{g}") for g in groups],
                          F.col("__pid").alias("__bpid"), fold(F.col("__total")).over(earlier).alias("__before"))
    on = F.col("__pid") == F.col("__bpid")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    return placed.withColumn("__inside", fold(value).over(inside)).join(bases, on, "left")


def exclusive_running_sum(df: DataFrame, value: str, order: Sequence[str],
                          groups: Sequence[str] = (), out: str = "offset",
                          partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``groups``
    that come before this row in ``order`` (0 for the first row).

    The order must be total; null values count as 0.
    """
    running = _running(df, F.coalesce(F.col(value), F.lit(0)), F.sum, order, groups, partitions)
    total = F.coalesce("__before", F.lit(0)) + F.coalesce("__inside", F.lit(0))
    return running.select(*df.columns, total.alias(out))


def exclusive_running_max(df: DataFrame, value: str, order: Sequence[str],
                          groups: Sequence[str] = (), out: str = "max_before",
                          partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` of the rows of the same ``groups`` that
    come before this row in ``order``, which must be total (null if there is none)."""
    running = _running(df, F.col(value), F.max, order, groups, partitions)
    return running.select(*df.columns, F.greatest("__before", "__inside").alias(out))


def row_numbers(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (),
                out: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... within ``groups`` in ``order`` (which must be total)."""
    counted = df.withColumn("__one", F.lit(1).cast("long"))
    numbered = exclusive_running_sum(counted, "__one", order, groups, out="__before")
    return numbered.select(*df.columns, (F.col("__before") + 1).alias(out))

