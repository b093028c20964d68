"""Frequency-ordered category dictionaries and encoding with them.

A dictionary is an ordinary DataFrame ``(column_name, value, code,
row_count)``.  For each column, non-NULL values get codes 0.0, 1.0, ... by
descending row count, ties by ascending code-point order of the text (so
upper case first).  Text is compared exactly: case, spaces and accents
make distinct values.

* Fitting scans the input once for all columns (``unpivot`` then one
  ``groupBy``); partial aggregation collapses a hot value map-side, so a
  value held by a third of the rows costs one row per task in the shuffle.
  The counts are materialised like any fitted model.
* Codes come from :func:`lintab.operators.ranking.ordered_positions`, so a
  column with very many distinct values is ranked across many tasks.
* Encoding joins each column with its dictionary.  Dictionaries that are
  counted to fit into ``BROADCAST_DICTIONARY_BYTES`` together, smallest
  first, are broadcast (one stage, no shuffle of the data); the others are
  joined by shuffle, where adaptive execution splits partitions skewed by
  a hot value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lintab.operators.ranking import freeze, ordered_positions

BROADCAST_DICTIONARY_BYTES = 256 << 20
ENTRY_BYTES = 64  # of a broadcast entry beside its text

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("code", T.DoubleType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, row_count)`` for every non-NULL value of each column."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    pairs = text.unpivot([], list(columns), "column_name", "value")
    return (pairs.where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def fit_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit one frequency dictionary per column in a single pass.

    Eager, like any model fit: the value counts are computed and frozen,
    ranked, and the dictionary frozen in turn, so every later join, save
    or report re-reads only that small table.
    """
    counts = freeze(value_counts(df, columns))
    ranked = ordered_positions(counts, ["column_name"],
                               [F.desc("row_count"), F.asc("value")])
    return freeze(ranked.select("column_name", "value",
                                F.col("_pos").cast("double").alias("code"),
                                F.col("row_count").cast("long").alias("row_count")))


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Bytes that each column's dictionary takes when broadcast."""
    sizes = dictionary.groupBy("column_name").agg(F.sum(F.octet_length("value") + ENTRY_BYTES).alias("bytes"))
    return {r["column_name"]: r["bytes"] for r in sizes.collect()}


def encode(df: DataFrame, dictionary: DataFrame, outputs: Mapping[str, str],
           sizes: Mapping[str, int] | None = None) -> DataFrame:
    """Append ``outputs[c]`` = code of column ``c``; NULL when missing or unseen.

    Columns are appended in the order of ``outputs``; the sources stay.
    """
    sizes = dict(sizes) if sizes is not None else dictionary_sizes(dictionary)
    sent, total = set(), 0
    for src in sorted(outputs, key=lambda c: sizes.get(c, 0)):
        total += sizes.get(src, 0)
        if total <= BROADCAST_DICTIONARY_BYTES:
            sent.add(src)
    out = df
    for i, (src, dst) in enumerate(outputs.items()):
        key = f"__dict_value_{i}"
        entries = (dictionary.where(F.col("column_name") == F.lit(src))
                   .select(F.col("value").alias(key), F.col("code").alias(dst)))
        if src in sent:
            entries = F.broadcast(entries)
        out = (out.join(entries, F.col(f"`{src}`").cast("string") == F.col(key), "left")
               .drop(key))
    return out


def failure_reason(outputs: Mapping[str, str], required: Sequence[str] = ()) -> Column:
    """First reason a row cannot be encoded, or NULL when it can.

    ``missing <col>`` for a NULL in a required or encoded column,
    ``unseen <col>`` for a value the dictionary does not hold.
    """
    checks = []
    for c in required:
        checks.append(F.when(F.col(f"`{c}`").isNull(), F.lit(f"missing {c}")))
    for src, dst in outputs.items():
        checks.append(F.when(F.col(f"`{src}`").isNull(), F.lit(f"missing {src}"))
                      .when(F.col(dst).isNull(), F.lit(f"unseen {src}")))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def encode_or_quarantine(df: DataFrame, dictionary: DataFrame, outputs: Mapping[str, str],
                         required: Sequence[str] = (),
                         sizes: Mapping[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode, splitting rows into (encoded, quarantined with ``reason``)."""
    encoded = encode(df, dictionary, outputs, sizes).withColumn(
        "_reason", failure_reason(outputs, required))
    good = encoded.where(F.col("_reason").isNull()).drop("_reason")
    bad = encoded.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def label_index(df: DataFrame, column: str, output: str = "label") -> DataFrame:
    """Re-code a column by frequency into ``output`` (most frequent value -> 0.0).

    The column's values are treated as text (``1.0`` for a double), rows
    with a NULL are dropped, and the label has exactly as many values as
    the column.
    """
    dictionary = fit_dictionaries(df, [column])
    return encode(df.where(F.col(column).isNotNull()), dictionary, {column: output})
