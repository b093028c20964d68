"""CSV folders with a header: the exchange format of the encoding jobs.

The writer keeps leading and trailing spaces (Spark trims them by default), quotes fields
holding commas or quotes, and refuses an existing folder unless ``overwrite`` is asked.
Inside text, a backslash is written as ``\\\\`` and line breaks as ``\\n`` and ``\\r``. So
``\\N`` can only mean NULL, which no text is mistaken for, and no field spans lines: large
files split into many tasks. Timestamps are written as ISO text with microseconds and an
offset, so the instant survives the round trip.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text of a NULL field.
NULL_TOKEN = "\\N"
LINE_BREAKS = {"\n": "\\n", "\r": "\\r"}

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, written in LINE_BREAKS.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _restored(text: Column) -> Column:
    """The text that :func:`_escaped` was given; pairs of backslashes are taken from the left."""

    def breaks(part: Column) -> Column:
        for plain, written in LINE_BREAKS.items():
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    whole = F.array_join(F.transform(F.split(text, r"\\\\", -1), breaks), "\\")
    return F.when(F.contains(text, F.lit("\\")), whole).otherwise(text)


def _on_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as a folder of CSV parts with a header line each."""
    (_on_text(df, _escaped).write.mode("overwrite" if overwrite else "errorifexists")
     .options(**_COMMON).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False, escapes: bool = True,
             text_columns: Collection[str] = ()) -> DataFrame:
    """Read a CSV folder with a header; types are inferred unless ``schema`` is given.

    Inference leaves ``text_columns`` as they are written, so ``007`` stays apart from
    ``7``. For files of other programs, ``multiline`` allows quoted fields that span lines
    (each file is then read by one task), and ``escapes=False`` leaves backslashes alone.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true" if multiline else "false")
    if schema is None:
        found = reader.option("inferSchema", "true").csv(path).schema
        schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType)
                               for f in found])
    rows = reader.schema(schema).csv(path)
    return _on_text(rows, _restored) if escapes else rows


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types.

    Inference picks the narrowest type that fits the values (an id column
    of small numbers comes back as ``int``); this restores the declared ones.
    """
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
