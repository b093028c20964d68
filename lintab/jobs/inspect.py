"""Inspection jobs over all five raw tables: schemas and row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintab.functions.columns import complete
from lintab.operators.tables import schema_report
from lintab.sources.raw_tables import RAW_SCHEMAS, read_table

RAW_TABLES = list(RAW_SCHEMAS)


def raw_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw table's columns as stored: position, name, type, nullability."""
    reports = [schema_report(spark, read_table(spark, tables_dir, t, declared=False), t)
               for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, reports)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows and complete rows (no NULL, no NaN) of each raw table, one scan each."""
    counts = []
    for t in RAW_TABLES:
        df = read_table(spark, tables_dir, t, spread_out=False)
        counts.append(df.agg(F.count(F.lit(1)).alias("total_rows"),
                             F.count_if(complete(df, nan_is_missing=True)).alias("complete_rows"))
                      .select(F.lit(t).alias("table_name"), "total_rows", "complete_rows"))
    return reduce(DataFrame.unionByName, counts)


def _complete_sql(table: str) -> str:
    checks = []
    for f in RAW_SCHEMAS[table].fields:
        check = f"{f.name} IS NOT NULL"
        if f.dataType.simpleString() == "double":
            check += f" AND NOT isnan({f.name})"
        checks.append(check)
    return " AND ".join(checks)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {_complete_sql(t)}) AS complete_rows FROM {t}"
    for t in RAW_TABLES)
