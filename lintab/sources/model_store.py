"""Saving and loading fitted models together with what they need to score.

A saved model is a folder:

* ``model/``        - the MLlib model in its own format, if it has one that can
                      be overwritten; otherwise (SVMs, plain weights) ``weights/``,
                      a table ``(position, term, value)`` with the intercept last
* ``dictionaries/`` - the category dictionaries as Parquet (if any)
* ``meta/``         - one JSON row: model kind and class, feature order, label,
                      which column each code column encodes

Everything is written with Spark writers, so the folder can live on any
file system the cluster reads (HDFS, S3, ...).  An existing folder is
refused unless ``overwrite`` is asked.  Weights are stored as doubles, so
a reloaded model scores bit for bit like the one that was saved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.mllib.classification import SVMModel
from pyspark.mllib.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lintab.operators.linear_models import LinearWeights

META_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("features", T.ArrayType(T.StringType()), False),
    T.StructField("label", T.StringType(), True),
    T.StructField("encode_sources", T.ArrayType(T.StringType()), False),
    T.StructField("encode_outputs", T.ArrayType(T.StringType()), False),
    T.StructField("model_class", T.StringType(), True),
])
WEIGHTS_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("term", T.StringType(), False),
    T.StructField("value", T.DoubleType(), False),
])


@dataclass
class SavedModel:
    kind: str
    weights: LinearWeights
    label: str | None
    encodings: dict[str, str] = field(default_factory=dict)
    dictionaries: DataFrame | None = None
    model: object = None


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def save_model(spark: SparkSession, path: str, kind: str, weights: LinearWeights,
               model=None, label: str | None = None, dictionaries: DataFrame | None = None,
               encodings: Mapping[str, str] | None = None, overwrite: bool = False) -> None:
    """Save weights (``kind`` = logistic, linear or svm), the MLlib model if any, and metadata."""
    encodings = dict(encodings or {})
    if model is None or kind == "svm":
        rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(weights.features,
                                                                       weights.weights))]
        rows.append((len(rows), "intercept", float(weights.intercept)))
        (spark.createDataFrame(rows, WEIGHTS_SCHEMA).coalesce(1).write.mode(_mode(overwrite))
         .parquet(f"{path}/weights"))
    else:
        writer = model.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(f"{path}/model")
    if dictionaries is not None:
        dictionaries.write.mode(_mode(overwrite)).parquet(f"{path}/dictionaries")
    meta = spark.createDataFrame(
        [(kind, list(weights.features), label, list(encodings.keys()), list(encodings.values()),
          None if model is None else type(model).__name__)], META_SCHEMA)
    meta.coalesce(1).write.mode(_mode(overwrite)).json(f"{path}/meta")


def _model_class(name: str):
    from pyspark.ml import classification, regression

    return getattr(classification, name, None) or getattr(regression, name)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a folder written by :func:`save_model`.

    When an MLlib model was saved it is loaded too (an SVM is set to return
    raw margins) and its weights are used.
    """
    meta = spark.read.schema(META_SCHEMA).json(f"{path}/meta").first()
    kind = meta["kind"]
    features = tuple(meta["features"])
    encodings = dict(zip(meta["encode_sources"], meta["encode_outputs"]))
    model = None
    if meta["model_class"] and kind != "svm":
        model = _model_class(meta["model_class"]).load(f"{path}/model")
        weights = LinearWeights(features, tuple(model.coefficients.toArray().tolist()), float(model.intercept))
    else:
        terms = sorted(spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights").collect())
        values = [r["value"] for r in terms]
        weights = LinearWeights(features, tuple(values[:-1]), values[-1])
        if meta["model_class"]:
            model = SVMModel(Vectors.dense(values[:-1]), values[-1])
            model.clearThreshold()
    dictionaries = spark.read.parquet(f"{path}/dictionaries") if encodings else None
    return SavedModel(kind, weights, meta["label"], encodings, dictionaries, model)


def save_dictionaries(dictionaries: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a dictionary table as Parquet."""
    dictionaries.write.mode(_mode(overwrite)).parquet(path)


def load_dictionaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
