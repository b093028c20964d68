"""SQL text for expected results: frequency dictionaries and encoded tables.

Plain SQL (window functions, joins) that an independent engine runs over
the raw tables registered as views, to check the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence


def dictionary_sql(table: str, columns: Sequence[str], row_filter: str | None = None) -> str:
    """``(column_name, value, code, row_count)``: codes by descending count, then value."""
    where = f"WHERE {row_filter}" if row_filter else ""
    pairs = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table} {where}"
        for c in columns)
    return f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1
            AS DOUBLE) AS code,
       row_count
FROM (SELECT column_name, value, count(*) AS row_count
      FROM ({pairs}) p
      WHERE value IS NOT NULL
      GROUP BY column_name, value) c
"""


def encoded_sql(table: str, codes: Mapping[str, str], keep: Sequence[str],
                row_filter: str | None = None, dictionary_filter: str | None = None) -> str:
    """Rows of ``table`` passing ``row_filter`` with each column replaced by its code.

    Inner joins: a row whose value is missing from a dictionary is left out.
    """
    dictionary = dictionary_sql(table, list(codes), dictionary_filter)
    joins = "\n".join(
        f"JOIN d AS d{i} ON d{i}.column_name = '{src}' AND d{i}.value = t.{src}"
        for i, src in enumerate(codes))
    cols = ", ".join([*(f"t.{k}" for k in keep),
                      *(f"d{i}.code AS {dst}" for i, dst in enumerate(codes.values()))])
    where = f"WHERE {row_filter}" if row_filter else ""
    return f"""
WITH d AS ({dictionary})
SELECT {cols}
FROM (SELECT * FROM {table} {where}) t
{joins}
"""
