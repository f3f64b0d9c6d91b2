"""Key and reference checks as table-wide operators.

Parquet tables do not enforce primary keys, NOT NULL or foreign keys, so the
loads apply these operators to whole DataFrames: each returns the accepted rows
(and, where useful, the rejected ones) instead of failing row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` passing ``left_col NOT IN (SELECT right_col FROM right)``.

    SQL three-valued logic: an empty right side lets every row through (null
    keys included); a null anywhere on the right lets nothing through;
    otherwise a row passes when its key is not null and matches nothing.

    Spark's own plan for NOT IN broadcasts the whole right side.  Here the
    right side is reduced to its distinct keys and hash-joined with a
    ``left_anti`` join, and the null rules come from a one-row count of the
    right side evaluated as a scalar subquery.
    """
    keys = right.select(F.col(right_col).alias("__k"))
    guard = keys.agg(F.count(F.lit(1)).alias("rows"), F.count("__k").alias("filled"))
    rows = guard.select("rows").scalar()
    filled = guard.select("filled").scalar()
    distinct_keys = keys.where(F.col("__k").isNotNull()).distinct()
    kept = left.join(distinct_keys, left[left_col] == distinct_keys["__k"], "left_anti")
    return kept.where((rows == 0) | ((rows == filled) & F.col(left_col).isNotNull()))


def split_foreign_key(child: DataFrame, column: str, parent: DataFrame,
                      parent_column: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``column`` has a parent, rows whose parent is missing).

    The parent side is reduced to distinct keys first, so the join moves one
    row per parent key however skewed the child is.  Null child values are
    neither accepted nor orphaned by this operator: callers check nulls first.
    """
    keys = parent.select(F.col(parent_column).alias("__pk")).where("__pk is not null").distinct()
    cond = child[column] == keys["__pk"]
    return child.join(keys, cond, "left_semi"), child.join(keys, cond, "left_anti")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under ``order`` (a primary-key dedupe).

    Written as an aggregation (``min_by`` of the row under the ordering key)
    rather than a ranked window, so each map partition keeps one candidate
    per key before the shuffle: a key repeated millions of times costs one
    row per partition, not one sorted group in a single task.  ``order`` must
    be unique within a key (file position, feed position).
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), ordering).alias("__row"))
    return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def orphan_counts(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """One row: orphan_rows, orphan_values and null_rows of a reference.

    The child column is pre-aggregated to (value, rows) before the join, so a
    hot value crosses the network as one row, not as all of its rows.
    """
    values = child.groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("__pk")).distinct()
    orphans = values.where("__v is not null").join(keys, F.col("__v") == F.col("__pk"), "left_anti")
    nulls = values.where("__v is null").agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n"))
    return orphans.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_values"),
    ).select("*", nulls.select(F.col("n").cast("long")).scalar().alias("null_rows"))

