"""Data-quality reports over the raw tables: repeats, re-scores, revisions, bad lines.

Each is one or two aggregations keyed by what identifies a repeat; partial
aggregation combines a very common key map-side, and joins back to the
rows are equi-joins that adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintab.sources.libsvm import parse_lines


def _content_key(columns: Sequence[str]) -> F.Column:
    """A digest of the values of ``columns`` (NULLs included) that equal rows share."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def double_submissions(responses: DataFrame, id_col: str = "response_id",
                       arrival_col: str = "received_at") -> DataFrame:
    """Responses repeating an earlier response's answers (and typed time) under a new id.

    One row per later copy: response_id, first_response_id (the earliest
    received copy, then the smallest id) and copies (size of the group).
    """
    content = [c for c in responses.columns if c not in (id_col, arrival_col)]
    keyed = responses.select(id_col, arrival_col, _content_key(content).alias("_key"))
    groups = (keyed.groupBy("_key")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min_by(F.col(id_col), F.struct(arrival_col, id_col)).alias("first_response_id"))
              .where(F.col("copies") > 1))
    return (keyed.join(groups, "_key")
            .where(F.col(id_col) != F.col("first_response_id"))
            .select(id_col, "first_response_id", "copies"))


def rescored_responses(scores: DataFrame) -> DataFrame:
    """Responses scored more than once by the same instrument with different results."""
    return (scores.groupBy("response_id", "screener")
            .agg(F.count(F.lit(1)).alias("scores"),
                 F.count_distinct("predicted").alias("distinct_calls"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"))
            .where((F.col("scores") > 1)
                   & ((F.col("distinct_calls") > 1)
                      | ~F.col("min_score").eqNullSafe(F.col("max_score")))))


def revision_history(reports: DataFrame) -> DataFrame:
    """Per area, week and disease sent more than once: revisions and how the count moved."""
    order = F.struct("reported_at", "row_id")
    return (reports.groupBy("area", "week_ending", "disease")
            .agg(F.count_distinct("row_id").alias("versions"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min_by("infected", order).alias("first_infected"),
                 F.max_by("infected", order).alias("latest_infected"),
                 F.min("reported_at").alias("first_reported_at"),
                 F.max("reported_at").alias("latest_reported_at"))
            .where(F.col("versions") > 1))


def quarantine_summary(lines: DataFrame, binary_labels: bool = True) -> DataFrame:
    """Quarantined LIBSVM lines per reason, with the first and last line id."""
    bad = parse_lines(lines, binary_labels=binary_labels).quarantine
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                     F.min("line_id").alias("first_line_id"),
                                     F.max("line_id").alias("last_line_id"))
