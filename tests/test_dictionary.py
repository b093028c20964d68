"""Frequency dictionaries: ordering rules, fit order, laws, and the sliced ranking plan."""

from pyspark.sql import functions as F

from lintab.operators import ranking
from lintab.operators.dictionary import encode, encode_or_quarantine, fit_dictionaries, label_index
from lintab.operators.tables import drop_incomplete

# Invented rows: a trailing space and a case variant are separate values,
# and the incomplete row 2 decides a tie in "band".
ROWS = [
    (1, 20, "Art", "low"),
    (2, None, "Art", "low"),
    (3, 21, "art", "mid"),
    (4, 22, "Art ", "mid"),
    (5, 23, "Zoo", "top"),
    (6, 19, "Zoo", "top"),
    (7, 20, "Art", "top"),
]
SCHEMA = "id int, age int, course string, band string"


def _codes(df, column):
    return {r["id"]: r[column] for r in df.collect()}


def test_encode_then_clean_codes(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    d = fit_dictionaries(raw, ["course", "band"])
    out = encode(drop_incomplete(raw), d, {"course": "c", "band": "b"})
    assert _codes(out, "c") == {1: 0.0, 3: 3.0, 4: 2.0, 5: 1.0, 6: 1.0, 7: 0.0}
    assert _codes(out, "b") == {1: 1.0, 3: 2.0, 4: 2.0, 5: 0.0, 6: 0.0, 7: 0.0}


def test_clean_then_encode_codes(spark):
    clean = drop_incomplete(spark.createDataFrame(ROWS, SCHEMA))
    d = fit_dictionaries(clean, ["course", "band"])
    out = encode(clean, d, {"course": "c", "band": "b"})
    assert _codes(out, "c") == {1: 0.0, 3: 3.0, 4: 2.0, 5: 1.0, 6: 1.0, 7: 0.0}
    assert _codes(out, "b") == {1: 2.0, 3: 1.0, 4: 1.0, 5: 0.0, 6: 0.0, 7: 0.0}


def test_ties_break_by_code_point_upper_case_first(spark):
    rows = [("b",), ("B",), ("a",), ("A",), ("é",), ("e",)]
    d = fit_dictionaries(spark.createDataFrame(rows, "v string"), ["v"])
    order = [r["value"] for r in d.orderBy("code").collect()]
    assert order == ["A", "B", "a", "b", "e", "é"]


def test_codes_dense_and_partitioning_free(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).cast("string").alias("k"),
                                     (F.col("id") % 5).cast("string").alias("j"))
    one = fit_dictionaries(df.coalesce(1), ["k", "j"]).collect()
    many = fit_dictionaries(df.repartition(13), ["k", "j"]).collect()
    assert sorted(one) == sorted(many)
    for col in ("k", "j"):
        codes = sorted(r["code"] for r in one if r["column_name"] == col)
        assert codes == [float(i) for i in range(len(codes))]
        by_code = sorted((r["code"], r["row_count"]) for r in one if r["column_name"] == col)
        counts = [c for _, c in by_code]
        assert counts == sorted(counts, reverse=True)


def test_sliced_ranking_equals_windowed(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise(F.lit("cold")).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"))
    frozen = ranking.freeze(df)
    order = [F.asc("v")]
    windowed = ranking.ordered_positions(frozen, ["g"], order, sums=["v"])
    sliced = ranking.ordered_positions(frozen, ["g"], order, sums=["v"], group_limit=100)
    key = ["g", "v", "_pos", "_before_v"]
    assert sorted(windowed.select(key).collect()) == sorted(sliced.select(key).collect())


def test_quarantine_reports_missing_and_unseen(spark):
    fit_rows = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    d = fit_dictionaries(fit_rows, ["v"])
    new = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "id int, v string")
    good, bad = encode_or_quarantine(new, d, {"v": "code"})
    assert [r["id"] for r in good.collect()] == [1]
    assert {r["id"]: r["reason"] for r in bad.collect()} == {2: "missing v", 3: "unseen v"}


def test_label_index_majority_first(spark):
    rows = [(float(v),) for v in [1, 1, 1, 0]] + [(None,)]
    out = label_index(spark.createDataFrame(rows, "outcome double"), "outcome")
    pairs = {(r["outcome"], r["label"]) for r in out.collect()}
    assert pairs == {(1.0, 0.0), (0.0, 1.0)}
    assert out.count() == 4


def test_sliced_positions_keep_null_groups(spark, scratch):
    rows = [(None if i % 3 else "a", i) for i in range(80)]
    df = spark.createDataFrame(rows, "g string, v int")
    plain, sliced = (ranking.ordered_positions(df, ["g"], [F.col("v")], sums=["v"], group_limit=limit)
                     for limit in (1000, 10))
    assert sorted(map(repr, sliced.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))
    assert sliced.count() == 80
