"""Feature assembly: ordered numeric columns packed into one value per row.

Rows carry features as ``array<double>``: it is an ordinary SQL type, so
scoring, filters and writers handle it inside generated code.  MLlib
estimators get a vector column made by ``array_to_vector`` (a JVM
function) right before fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(columns: Sequence[str]) -> Column:
    """``array<double>`` of the columns in the given order, no scaling."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in columns])


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Append ``output`` = the columns packed in order as ``array<double>``."""
    return df.withColumn(output, feature_array(columns))


def with_vector(df: DataFrame, array_col: str = "features", output: str = "features_vec") -> DataFrame:
    """Append an MLlib dense vector made from an ``array<double>`` column."""
    return df.withColumn(output, array_to_vector(F.col(array_col)))


def assemble_vector(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """The stock ``VectorAssembler``: numeric columns into one MLlib vector.

    It rejects NULLs, so drop incomplete rows first.
    """
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def vector_as_array(col: str) -> Column:
    """An MLlib vector column unpacked into ``array<double>``."""
    return vector_to_array(F.col(col))
