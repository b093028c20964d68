"""Exact positions and running sums within ordered groups, without one task per group.

Frequency codes (a value's position in descending-count order) and the
exact ROC area (negatives scoring below each positive) both need, for
every row, how many rows - or how much of some measure - come before it in
its group.  A window partitioned by the group does that, but puts a whole
group into a single task.  That is fine for a group whose size has been
checked, and wrong for a group that may hold a third of the data.

Beyond the checked size the rows are range-partitioned on (group, order)
into slices, the slice assignment is frozen with a reliable checkpoint,
positions are computed inside each (group, slice) and offset by the
totals of the earlier slices of the same group.  The table of slice
totals has at most (groups + slices) rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintab.session import ensure_checkpoint_dir

# Largest group handed to one window task; above it the sliced plan is used.
SINGLE_TASK_GROUP_LIMIT = 2_000_000
# Largest slice-offset table joined by broadcast.
BROADCAST_ROWS_LIMIT = 1_000_000


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Later reads see exactly these rows in exactly these partitions, even
    if executors are lost, so several branches of a plan agree.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      sums: Sequence[str] = (), position_col: str = "_pos",
                      group_limit: int = SINGLE_TASK_GROUP_LIMIT) -> DataFrame:
    """Add a 0-based ``position_col`` and ``_before_<c>`` for each ``c`` in ``sums``.

    ``position_col`` counts earlier rows of the same group in ``order``;
    ``_before_<c>`` sums ``c`` over those rows.  ``order`` must be a total
    order within a group for positions to be unique.  The input should be
    cheap to read again (aggregated or frozen), as it is read more than once.
    """
    stats = (df.groupBy(*group_cols).count()
             .agg(F.max("count").alias("largest"), F.count(F.lit(1)).alias("groups"),
                  F.sum("count").alias("rows"))
             .first())
    largest = stats["largest"] or 0
    if largest <= group_limit:
        return _windowed(df, list(group_cols), list(order), sums, position_col)
    return _sliced(df, list(group_cols), list(order), sums, position_col,
                   int(stats["rows"]), int(stats["groups"]), group_limit)


def _windowed(df, group_cols, order, sums, position_col):
    w = Window.partitionBy(*group_cols).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(position_col, F.row_number().over(w) - 1)
    for c in sums:
        out = out.withColumn(f"_before_{c}", F.coalesce(F.sum(c).over(before), F.lit(0)))
    return out


def _sliced(df, group_cols, order, sums, position_col, rows, groups, group_limit):
    spark = df.sparkSession
    slice_rows = max(group_limit // 4, 1)
    n_slices = max(spark.sparkContext.defaultParallelism, math.ceil(rows / slice_rows))
    ranged = freeze(df.repartitionByRange(n_slices, *[F.col(c) for c in group_cols], *order)
                    .withColumn("_slice", F.spark_partition_id()))
    inner = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    inner_before = inner.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.row_number().over(inner) - 1)
    for c in sums:
        local = local.withColumn(f"_local_{c}", F.coalesce(F.sum(c).over(inner_before), F.lit(0)))

    totals = ranged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_slice",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums])
    if groups + n_slices <= BROADCAST_ROWS_LIMIT:
        offsets = F.broadcast(offsets)
    # A NULL group is a group like any other, so the join has to match NULLs.
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in [*group_cols, "_slice"]})
    same = F.lit(True)
    for c in [*group_cols, "_slice"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    joined = local.join(offsets, same).drop(*[f"_of_{c}" for c in [*group_cols, "_slice"]])
    out = joined.withColumn(position_col, F.col("_off") + F.col("_local"))
    for c in sums:
        out = out.withColumn(f"_before_{c}", F.col(f"_off_{c}") + F.col(f"_local_{c}"))
    drop = ["_slice", "_local", "_off"] + [f"_local_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)
