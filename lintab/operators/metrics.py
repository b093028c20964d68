"""Classification and regression metrics as DataFrames.

Counts are one aggregation with a ``count_if`` per cell, so a report is a
single scan with map-side partial aggregation however the groups are
skewed.  The exact ROC area is computed from distinct (group, score)
points and their exact running totals (see
:mod:`lintab.operators.ranking`); the binned one needs no sort at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintab.functions.columns import is_valid_double
from lintab.operators.ranking import freeze, ordered_positions

CONFUSION_COLUMNS = ["total", "labelled", "tn", "fp", "fn", "tp", "correct", "wrong"]
# Groups whose threshold arrays (up to 1,000 doubles each) are broadcast: at most ~16 MB.
BROADCAST_THRESHOLD_GROUPS = 2_000


def confusion_aggs(label: str, prediction: str, positive: float = 1.0,
                   negative: float = 0.0) -> list[Column]:
    """Aggregates for total, labelled, tn, fp, fn, tp, correct and wrong.

    ``labelled`` rows have both values non-NULL and not NaN; ``wrong`` is
    counted directly, never as total minus correct.
    """
    y, p = F.col(label), F.col(prediction)
    lab = is_valid_double(y) & is_valid_double(p)

    def cell(yv, pv):
        return F.count_if(lab & (y == F.lit(yv)) & (p == F.lit(pv)))

    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab).alias("labelled"),
        cell(negative, negative).alias("tn"),
        cell(negative, positive).alias("fp"),
        cell(positive, negative).alias("fn"),
        cell(positive, positive).alias("tp"),
        F.count_if(lab & (y == p)).alias("correct"),
        F.count_if(lab & (y != p)).alias("wrong"),
    ]


def confusion_counts(df: DataFrame, label: str, prediction: str,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Confusion cells per group (or over all rows); empty cells are 0."""
    aggs = confusion_aggs(label, prediction)
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def with_ratios(counts: DataFrame) -> DataFrame:
    """Append ratio_correct and ratio_wrong over ``total`` (NULL when total is 0)."""
    return (counts
            .withColumn("ratio_correct", F.try_divide(F.col("correct").cast("double"), F.col("total")))
            .withColumn("ratio_wrong", F.try_divide(F.col("wrong").cast("double"), F.col("total"))))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """One row: total, correct, wrong, tn, fp, fn, tp, ratio_correct, ratio_wrong."""
    counts = with_ratios(confusion_counts(scored, label, prediction))
    return counts.select("total", "correct", "wrong", "tn", "fp", "fn", "tp",
                         "ratio_correct", "ratio_wrong")


def _score_points(df: DataFrame, score: str, label: str, group_cols: Sequence[str]) -> DataFrame:
    """Distinct (group, score) points with positive and negative counts.

    Rows that do not count (score NULL/NaN, label not 0 or 1) collapse into
    one NULL-score point per group with zero counts, so every group of the
    input keeps a row.
    """
    y = F.col(label)
    counted = is_valid_double(F.col(score)) & y.isin(0.0, 1.0)
    return df.groupBy(*group_cols, F.when(counted, F.col(score)).alias("_score")).agg(
        F.count_if(counted & (y == 1.0)).alias("_positive"),
        F.count_if(counted & (y == 0.0)).alias("_negative"))


def _auc_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Area from points carrying ``_before__negative`` (negatives strictly below)."""
    agg = [F.sum("_positive").alias("positives"), F.sum("_negative").alias("negatives"),
           F.sum(F.col("_positive") * (F.col("_before__negative") + F.col("_negative") * 0.5))
           .alias("_u")]
    per = points.groupBy(*group_cols).agg(*agg) if group_cols else points.agg(*agg)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return per.select(*group_cols, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))


def auc_exact(df: DataFrame, score: str, label: str,
              group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half.

    Equals the share of (positive, negative) pairs where the positive
    scores higher.  NULL when a group has no positives or no negatives.
    """
    group_cols = list(group_cols)
    keys = group_cols or ["_all"]
    points = _score_points(df if group_cols else df.withColumn("_all", F.lit(0)),
                           score, label, keys)
    points = freeze(points)
    ranked = ordered_positions(points, keys, [F.asc_nulls_first("_score")], sums=["_negative"],
                               position_col="_rank")
    return _auc_from_points(ranked, group_cols)


def best_cutoff(df: DataFrame, score: str, label: str, group_cols: Sequence[str]) -> DataFrame:
    """The score of each group from which calling rows positive balances best.

    Maximises sensitivity + specificity over the group's own scores; ties go to the lowest.
    With P positives and N negatives, that sum is largest where ``tn * P - fn * N`` is, which
    is compared as whole numbers. Returns cutoff, tn, fp, fn, tp, sensitivity and specificity,
    all NULL for a group that lacks positives or negatives. A large group is ranked in slices.
    """
    keys = list(group_cols)
    points = freeze(_score_points(df, score, label, keys))
    ranked = ordered_positions(points, keys, [F.asc_nulls_first("_score")], sums=["_negative", "_positive"],
                               position_col="_rank")
    totals = points.groupBy(*[F.col(c).alias(f"_of_{c}") for c in keys]).agg(
        F.sum("_positive").alias("_p"), F.sum("_negative").alias("_n"))
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    balance = whole("_before__negative") * whole("_p") - whole("_before__positive") * whole("_n")
    usable = F.col("_score").isNotNull() & (F.col("_p") > 0) & (F.col("_n") > 0)
    cells = F.struct(F.col("_score").alias("cutoff"), F.col("_before__negative").alias("tn"),
                     (F.col("_n") - F.col("_before__negative")).alias("fp"), F.col("_before__positive").alias("fn"),
                     (F.col("_p") - F.col("_before__positive")).alias("tp"))
    best = ranked.join(totals, same).groupBy(*keys).agg(
        F.max_by(cells, F.when(usable, F.struct(balance, -F.col("_score")))).alias("_best")).select(*keys, "_best.*")
    return (best.withColumn("sensitivity", F.col("tp") / (F.col("tp") + F.col("fn")))
                .withColumn("specificity", F.col("tn") / (F.col("tn") + F.col("fp"))))


def _bin_index(df: DataFrame, value: str, thresholds: str, out: str, size: int) -> DataFrame:
    """Number of ``thresholds`` entries below ``value`` by binary search (O(log size))."""
    lo, hi, mid, step = f"{out}_lo", f"{out}_hi", f"{out}_mid", f"{out}_step"
    df = df.withColumn(lo, F.lit(0)).withColumn(hi, F.size(thresholds))
    for _ in range(int(math.ceil(math.log2(size + 1))) + 1):
        df = df.withColumn(mid, F.floor((F.col(lo) + F.col(hi)) / 2).cast("int"))
        # 1: the value lies above thresholds[mid]; 2: at or below it; 0: search done
        df = df.withColumn(step, F.when(
            F.col(lo) < F.col(hi),
            F.when(F.element_at(F.col(thresholds), F.col(mid) + 1) < F.col(value), F.lit(1))
            .otherwise(F.lit(2))).otherwise(F.lit(0)))
        df = (df.withColumn(lo, F.when(F.col(step) == 1, F.col(mid) + 1).otherwise(F.col(lo)))
                .withColumn(hi, F.when(F.col(step) == 2, F.col(mid)).otherwise(F.col(hi))))
    return df.withColumnRenamed(lo, out).drop(hi, mid, step)


def auc_binned(df: DataFrame, score: str, label: str, group_cols: Sequence[str],
               max_thresholds: int = 1000, exact_below: int = 100,
               accuracy: int = 10_000) -> DataFrame:
    """ROC area per group from at most ``max_thresholds`` score thresholds.

    Thresholds are approximate quantiles of each group's scores (one
    aggregation pass, no sort; ``accuracy`` 10,000 places each within 1/10,000
    of its rank, ten times finer than the bins); points in the same bin
    count as ties.
    Groups with fewer than ``exact_below`` positives or negatives get the
    exact area instead, since a few rows make a coarse curve.
    """
    group_cols = list(group_cols)
    y = F.col(label)
    counted = is_valid_double(F.col(score)) & y.isin(0.0, 1.0)
    probs = [k / max_thresholds for k in range(1, max_thresholds)]
    stats = df.groupBy(*group_cols).agg(
        F.count_if(counted & (y == 1.0)).alias("_p"),
        F.count_if(counted & (y == 0.0)).alias("_n"),
        F.percentile_approx(F.when(counted, F.col(score)), probs, accuracy).alias("_th"))
    stats = freeze(stats)
    large = stats.where((F.col("_p") >= exact_below) & (F.col("_n") >= exact_below))
    small = stats.where(~((F.col("_p") >= exact_below) & (F.col("_n") >= exact_below)))

    thresholds = large.select(*group_cols, F.array_distinct("_th").alias("_th"))
    if large.count() <= BROADCAST_THRESHOLD_GROUPS:
        thresholds = F.broadcast(thresholds)
    rows = df.where(counted).join(thresholds, group_cols)
    rows = _bin_index(rows, score, "_th", "_bin", max_thresholds)
    bins = rows.groupBy(*group_cols, "_bin").agg(
        F.count_if(y == 1.0).alias("_positive"), F.count_if(y == 0.0).alias("_negative"))
    w = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_before__negative", F.coalesce(F.sum("_negative").over(w), F.lit(0)))
    binned = _auc_from_points(bins, group_cols)

    small_groups = small.select(*group_cols)
    if small.count() <= BROADCAST_THRESHOLD_GROUPS * 1000:
        small_groups = F.broadcast(small_groups)
    exact = auc_exact(df.join(small_groups, group_cols, "left_semi"), score, label, group_cols)
    return binned.unionByName(exact)


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction", group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group: rows, rmse and r2 (NULL when all labels are equal), in one scan."""
    r = F.col(label).cast("double") - F.col(prediction)
    stats = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(r * r).alias("_sse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"))
    sst = F.col("_var") * F.col("rows")
    return stats.select(
        *group_cols, F.col("rows"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("rows").cast("double"))).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))
