"""Column expressions shared by the operators.  All run inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)
# Up to this many weights a dense dot product is written out term by term.
EXPLICIT_DOT_LIMIT = 64


def keyed_unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) fixed by ``seed`` and the key's text.

    It is the first 8 hex digits of MD5 of ``"<seed>:<key>"`` read as an
    unsigned 32-bit integer and divided by 2^32.  Unlike ``randomSplit`` it
    does not depend on partitioning, row order or cluster size.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2 ** 32))


def missing(col: Column, dtype: T.DataType, nan_is_missing: bool = True) -> Column:
    """True where the value is NULL (or NaN for floating columns)."""
    if nan_is_missing and isinstance(dtype, _FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete(df: DataFrame, columns: Sequence[str] | None = None,
             nan_is_missing: bool = False) -> Column:
    """True where none of ``columns`` (default: all) is missing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(fields)
    cond = F.lit(True)
    for name in names:
        cond = cond & ~missing(F.col(name), fields[name], nan_is_missing)
    return cond


def complete_codes(columns: Sequence[str]) -> Column:
    """True where none of ``columns`` is NULL."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def is_valid_double(col: Column) -> Column:
    """Non-NULL and not NaN."""
    return col.isNotNull() & ~F.isnan(col)


def dense_dot(features: Column, weights: Sequence[float]) -> Column:
    """``sum_i weights[i] * features[i]`` for an array<double> column.

    The weights travel in the plan as literals, so scoring runs in the JVM
    with no Python and no UDF: written out term by term for a few weights,
    as higher-order array functions for many.
    """
    if len(weights) <= EXPLICIT_DOT_LIMIT:
        # Plain arithmetic, fully code-generated; same left-to-right order as below.
        total = F.lit(0.0)
        for i, x in enumerate(weights):
            total = total + F.element_at(features, i + 1) * F.lit(float(x))
        return total
    w = F.array(*[F.lit(float(x)) for x in weights])
    products = F.zip_with(features, w, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sparse_dot(indices: Column, values: Column, weights: Sequence[float]) -> Column:
    """``sum_k weights[indices[k]] * values[k]`` over a sparse point (0-based indices).

    Terms are added in ascending index order starting from 0.0, the same
    order MLlib uses for a dense-times-sparse product, so margins agree
    bit for bit with the library scorer.
    """
    w = F.array(*[F.lit(float(x)) for x in weights])
    products = F.zip_with(indices, values, lambda i, v: F.element_at(w, i + 1) * v)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(margin: Column) -> Column:
    """Probability of the positive class for a logistic margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
