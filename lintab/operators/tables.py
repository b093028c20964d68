"""Projections, cleaning filters, row counts and inspection reports.

Every function returns a lazy DataFrame so filters and projections reach
the Parquet scan (``PushedFilters`` / ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lintab.functions.columns import complete


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cluster's cores).

    A source stored as a few large row groups is read by a few tasks, and
    everything up to the first shuffle runs on them.  When the scan has
    fewer splits than cores, a round-robin repartition lets the per-row
    work (parsing, encoding, model passes) use the whole cluster.  A source
    that already has enough splits is returned as is, so large inputs are
    never shuffled for this.  Call it on a scan (it reads the split count
    at planning time).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[F.col(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name, matching regardless of case.

    Names that match no column are ignored; the remaining columns keep
    their stored order.
    """
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None,
                    nan_is_missing: bool = False) -> DataFrame:
    """Keep rows with no NULL (and, if asked, no NaN) in ``columns`` (default all)."""
    return df.where(complete(df, columns, nan_is_missing))


def equal(a: str, b: str) -> Column:
    """Both non-NULL and equal (Spark SQL equality: NaN equals NaN)."""
    return F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) == F.col(b))


def not_equal(a: str, b: str) -> Column:
    """Both non-NULL and unequal; a NULL on either side is in neither set."""
    return F.col(a).isNotNull() & F.col(b).isNotNull() & ~(F.col(a) == F.col(b))


def filter_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where columns ``a`` and ``b`` hold equal values."""
    return df.where(equal(a, b))


def filter_not_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where columns ``a`` and ``b`` hold different values."""
    return df.where(not_equal(a, b))


def filter_chained(df: DataFrame, column: str, value, second: Column) -> DataFrame:
    """A literal comparison followed by a second filter; Catalyst merges both."""
    return df.where(F.col(column) == F.lit(value)).where(second)


def count_rows(df: DataFrame, predicates: dict[str, Column] | None = None) -> DataFrame:
    """One row: ``total`` and one ``count_if`` per named predicate, in a single scan."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, pred in (predicates or {}).items():
        aggs.append(F.count_if(pred).alias(name))
    return df.agg(*aggs)


def first_rows(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``: a distributed top-k, never a full sort."""
    return df.orderBy(*[F.col(c) for c in order]).limit(n)


def schema_report(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """Columns as rows: table_name, position (1-based), column_name, data_type, nullable."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` persisted while the block runs, then release it.

    For data read several times in a row, such as the rows of an
    iterative fit.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
