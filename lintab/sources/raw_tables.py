"""Declared schemas of the five raw tables and a Parquet reader for them.

Reading with a declared schema skips inference, fixes column order and
types, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lintab.operators.tables import spread
from lintab.sources.csv import read_csv

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SURVEY_RESPONSES = _schema(
    ("response_id", L), ("submitted", S), ("gender", S), ("age", I), ("course", S),
    ("study_year", S), ("cgpa", S), ("marital", S), ("depression", S), ("anxiety", S),
    ("panic_attack", S), ("sought_specialist", S), ("received_at", T.TimestampType()))

SCREENING_SCORES = _schema(
    ("screen_id", L), ("response_id", L), ("screener", S), ("score", D),
    ("predicted", D), ("outcome", D), ("scored_at", T.TimestampType()))

COUNTRY_STATS = _schema(
    ("country", S), ("year", I), ("sex", S), ("age", S), ("suicides_no", I), ("population", I))

FLU_WEEKLY = _schema(
    ("row_id", L), ("week_ending", T.DateType()), ("area", S), ("county", S), ("region", S),
    ("disease", S), ("season", S), ("year", I), ("month", I), ("week", I),
    ("avg_household_size", D), ("population", I), ("under_18", I), ("age_18_24", I),
    ("age_25_44", I), ("age_45_64", I), ("above_65", I), ("median_age", D),
    ("number_households", I), ("beds_adult_facility_care", I), ("beds_hospital", I),
    ("county_served_hospital", S), ("service_hospital", S),
    ("discharges_other_hospital_intervention", I),
    ("discharges_respiratory_system_interventions", I),
    ("total_charge_other_hospital_intervention", D),
    ("total_charge_respiratory_system_interventions", D),
    ("unemp_rate", D), ("median_family_income", I), ("infected", I),
    ("reported_at", T.TimestampType()))

LIBSVM_LINES = _schema(("line_id", L), ("line", S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "survey_responses": SURVEY_RESPONSES,
    "screening_scores": SCREENING_SCORES,
    "country_stats": COUNTRY_STATS,
    "flu_weekly": FLU_WEEKLY,
    "libsvm_lines": LIBSVM_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True,
               spread_out: bool = True) -> DataFrame:
    """Read one stored table; with ``declared`` the known schema is imposed.

    With ``spread_out`` a table stored in fewer splits than the cluster has
    cores is spread over all of them (see :func:`lintab.operators.tables.spread`).
    """
    schema = RAW_SCHEMAS.get(name) if declared else None
    return read_parquet(spark, table_path(tables_dir, name), schema, spread_out)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 spread_out: bool = True) -> DataFrame:
    """Read Parquet at ``path``, with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return spread(df) if spread_out else df


def read_raw(spark: SparkSession, path: str, schema: T.StructType, input_format: str = "parquet") -> DataFrame:
    """Read a raw table of known columns from Parquet or from a CSV folder with a header."""
    if input_format == "csv":
        return read_csv(spark, path, schema)
    if input_format != "parquet":
        raise ValueError(f"unknown input format {input_format!r}; use 'parquet' or 'csv'")
    return read_parquet(spark, path, schema)
