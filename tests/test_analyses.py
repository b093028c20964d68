"""Reports and searches against independent calculations, on rows made up for the tests and on the small tables."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintab.jobs import flu as flu_jobs
from lintab.jobs import screening as screening_jobs
from lintab.jobs import survey as survey_jobs
from lintab.operators import metrics, ranking
from lintab.operators.penalty_search import search_penalty
from lintab.plans import country, flu, survey
from lintab.sources import csv as csv_io
from lintab.sources.model_store import load_model
from lintab.sources.raw_tables import read_table


def elastic_net(x, y, penalty, share):
    """Coordinate descent on the rows themselves; columns without variation keep weight 0."""
    mean, std, centre, scale = x.mean(0), x.std(0), y.mean(), y.std()
    z, w = (x - mean) / np.where(std > 0, std, 1), np.zeros(x.shape[1])
    for _ in range(3000):
        for j in np.flatnonzero(std > 0):
            pull = z[:, j] @ (y - centre - z @ w + z[:, j] * w[j]) / len(y)
            w[j] = np.sign(pull) * max(abs(pull) - penalty * share, 0) / (1 + penalty * (1 - share) / scale)
    w = w / np.where(std > 0, std, 1)
    return w, centre - mean @ w


def test_penalty_search_equals_one_fit_per_fold(spark):
    rng = np.random.default_rng(5)
    fold = np.repeat([0, 1, 2], 70)
    x = rng.normal(size=(210, 3)) * [1, 30, 1] + [0, 2000, 0]
    x[fold != 2, 2] = 4.0  # constant wherever fold 2 is held out
    y = 3 * x[:, 0] + 0.1 * x[:, 1] + rng.normal(size=210)
    df = spark.createDataFrame([(int(f), r.tolist(), float(v)) for f, r, v in zip(fold, x, y)],
                               "fold int, features array<double>, label double")
    found = search_penalty(df, ["a", "b", "c"], [0.05, 1.0, 20.0], elastic_net=0.9)
    for penalty, error in found.errors.items():
        rest = np.zeros(210)
        for k in range(3):
            w, intercept = elastic_net(x[fold != k], y[fold != k], penalty, 0.9)
            rest[fold == k] = (y - x @ w - intercept)[fold == k]
        assert math.isclose(error, math.sqrt((rest ** 2).mean()), rel_tol=1e-6)
    assert found.best == min(found.errors, key=found.errors.get)
    w, intercept = elastic_net(x, y, found.best, 0.9)
    assert np.allclose([*found.weights.weights, found.weights.intercept], [*w, intercept], rtol=1e-5, atol=1e-8)
    with pytest.raises(ValueError):
        search_penalty(df.where("fold = 1"), ["a", "b", "c"], [1.0])


def test_country_search_saves_the_chosen_model(spark, sf001, scratch):
    rows = country.run_penalty_search(spark, f"{sf001}/country_stats.parquet", f"{scratch}/model").collect()
    assert [r.chosen for r in rows].count(True) == 1
    assert min(rows, key=lambda r: r.rmse).chosen
    saved = load_model(spark, f"{scratch}/model")
    assert saved.weights.features == tuple(country.FEATURES) and saved.dictionaries.count() > 0


def test_case_regression_is_at_its_minimum(spark, sf001, scratch):
    report = {r.term: r.value for r in flu.run_case_regression(spark, f"{sf001}/flu_weekly.parquet", f"{scratch}/m").collect()}
    rows = flu_jobs._rows(spark, sf001, flu.case_count_label).toPandas()
    x, y = np.array(rows["features"].tolist()), rows["label"].to_numpy()
    w, sx, sy = np.array([report[f] for f in flu.FEATURES]), x.std(0), y.std()
    rest = y - x @ w - report["intercept"]
    slope = (x - x.mean(0)).T @ rest / len(y) / sx - 0.05 * 0.01 / sy * w * sx
    assert abs(rest.mean()) < 1e-6 and (np.abs(slope) <= 0.05 * 0.99 + 1e-6).all()
    assert np.allclose(slope[w != 0], 0.05 * 0.99 * np.sign(w[w != 0]), atol=1e-6)
    assert load_model(spark, f"{scratch}/m").dictionaries.count() > 0


def best_by_hand(points):
    p, n = sum(y for _, y in points), sum(1 - y for _, y in points)
    cells = lambda c: (sum(s < c and not y for s, y in points), sum(s < c and y for s, y in points))
    return max({s for s, _ in points}, key=lambda c: (cells(c)[0] * p - cells(c)[1] * n, -c)) if p and n else None


@pytest.mark.parametrize("limit", [ranking.SINGLE_TASK_GROUP_LIMIT, 8])
def test_best_cutoff_with_ties_and_large_groups(spark, monkeypatch, limit):
    monkeypatch.setattr(ranking.ordered_positions, "__defaults__", (*ranking.ordered_positions.__defaults__[:-1], limit))
    rng = random.Random(8)
    groups = {g: [(rng.randint(-5, 20) / 2, rng.randint(0, 1)) for _ in range(60)] for g in ("a", "b", None)}
    groups |= {"one class": [(1.0, 1), (2.0, 1)], "tie": [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)]}
    rows = [(g, s, float(y)) for g, points in groups.items() for s, y in points]
    rows += [("a", None, 1.0), ("a", float("nan"), 0.0), ("a", 99.0, None), ("none", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, s double, y double")
    got = {r.g: r for r in metrics.best_cutoff(df, "s", "y", ["g"]).collect()}
    assert {g: r.cutoff for g, r in got.items()} == {g: best_by_hand(p) for g, p in groups.items()} | {"none": None}
    assert got["tie"].cutoff == 2.0 and got["one class"].tp is None
    moved = metrics.best_cutoff(df.withColumn("s", F.exp("s")), "s", "y", ["g"]).drop("cutoff").collect()
    assert {r.g: tuple(r) for r in moved} == {g: (g, *r[2:]) for g, r in got.items()}


def test_odds_ratios_equal_newton_steps_and_invert(spark, sf001):
    raw = read_table(spark, sf001, "survey_responses")
    got = {r.term: r for r in survey.odds_ratios(raw).collect()}
    names = ["age", *survey.YES_NO_FEATURES]
    frame = raw.select("depression", *names).toPandas().dropna()
    answers = frame.drop(columns="age")
    frame = frame[answers.isin(["Yes", "No"]).all(axis=1)]
    x = np.column_stack([frame["age"], *[frame[c] == "Yes" for c in survey.YES_NO_FEATURES], np.ones(len(frame))]).astype(float)
    y, w = (frame["depression"] == "Yes").to_numpy(float), np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        information = (x * (p * (1 - p))[:, None]).T @ x
        w += np.linalg.solve(information, x.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    for i, name in enumerate([*names, "intercept"]):
        assert np.allclose([got[name].weight, got[name].standard_error], [w[i], errors[i]], rtol=1e-5)
        assert math.isclose(got[name].lower, math.exp(w[i] - 1.959964 * errors[i]), rel_tol=1e-4)
    swapped = raw.withColumn("anxiety", F.when(F.col("anxiety") == "Yes", "No").when(F.col("anxiety") == "No", "Yes"))
    other = {r.term: r.odds_ratio for r in survey.odds_ratios(swapped).collect()}
    assert math.isclose(other["anxiety"] * got["anxiety"].odds_ratio, 1, rel_tol=1e-6)
    assert math.isclose(other["marital"], got["marital"].odds_ratio, rel_tol=1e-6)


def test_months_like_the_baseline_have_not_moved(spark):
    texts = ["x", "x", "y", None, "z"]
    day = lambda text: F.to_timestamp(F.lit(text))
    old = spark.createDataFrame([(t,) for t in texts], "a string").withColumn("received_at", day("2022-05-01 00:00:00Z"))
    same = old.unionAll(old).withColumn("received_at", day("2023-01-31 23:30:00Z"))
    new = old.where("a = 'x'").withColumn("a", F.lit("new")).withColumn("received_at", day("2023-02-01 00:00:00Z"))
    empty = old.where("a IS NULL").withColumn("received_at", day("2023-03-01 00:00:00Z"))
    table = old.unionAll(same).unionAll(new).unionAll(empty)
    got = sorted(map(tuple, survey.answer_drift(table, day("2023-01-01 00:00:00Z"), ["a"]).collect()))
    assert [(str(m)[:7], *rest) for m, *rest in got] == [
        ("2023-01", "a", 10, 2, 0, 0.0), ("2023-02", "a", 2, 0, 2, 1.0), ("2023-03", "a", 1, 1, 0, None)]


def test_totals_over_gender_are_those_of_the_instrument(spark, sf001):
    cells = ["total", "tn", "fp", "fn", "tp"]
    by_gender = screening_jobs.accuracy_by_gender(spark, sf001).groupBy("screener").agg(*[F.sum(c).alias(c) for c in cells])
    assert sorted(by_gender.collect()) == sorted(screening_jobs.confusion_counts(spark, sf001).select("screener", *cells).collect())


def test_reports_sent_again_leave_the_season_as_it_is(spark, sf001):
    raw = read_table(spark, sf001, "flu_weekly")
    key = lambda r: tuple(map(str, r))
    assert sorted(flu.season_report(raw).collect(), key=key) == sorted(flu.season_report(raw.unionAll(raw)).collect(), key=key)


def test_later_and_repeated_reports_leave_excess_weeks_alone(spark, sf001):
    raw = read_table(spark, sf001, "flu_weekly")
    key = lambda r: (str(r.region), str(r.disease), r.week_ending)
    rows = lambda df: [(*key(r), r.cases, r.baseline_weeks, r.excess) for r in sorted(flu.excess_weeks(df).collect(), key=key)]
    everything = rows(raw)
    assert rows(raw.unionAll(raw)) == everything
    last = sorted(r[2] for r in everything)[len(everything) // 2]
    assert rows(raw.where(raw.week_ending <= last)) == [r for r in everything if r[2] <= last]


def test_equal_rates_in_all_age_bands_stay_as_they_are(spark):
    # Made-up figures: one death per 1,000 people in every band, in populations of different age.
    rows = [("A", 2000, "male", "5-14 years", 1, 1_000), ("A", 2000, "male", "75+ years", 9, 9_000),
            (" a", 2000, "Male", "75+ years", 9, 9_000), ("B", 2000, "male", "5-14 years", 8, 8_000), ("B", 2000, None, "75+ years", 5, 10)]
    df = spark.createDataFrame(rows, "country string, year int, sex string, age string, suicides_no int, population int")
    got = {r.country: r for r in country.standardised_rates(df).collect()}
    assert (got["a"].deaths, got["a"].population) == (10, 10_000) and got["b"].deaths == 8
    for r in got.values():
        assert r.standard_rate == pytest.approx(r.crude_rate) == pytest.approx(100)
    assert got["a"].coverage == pytest.approx(1) and got["b"].coverage == pytest.approx(0.5)


def test_csv_keeps_every_text_apart(spark, scratch):
    # Made-up texts that CSV readers tend to mix up.
    texts = ["007", "7", "1.50", "", None, "\\N", "\\\\N", "\\n", "a\nb", "a\r\nb\\", "\\\n\\r\r", '"', '\\"', ",", " x ", "\\", "#", "é\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    csv_io.write_csv(df.coalesce(1), f"{scratch}/t")
    back = csv_io.read_csv(spark, f"{scratch}/t", text_columns=["text"])
    assert dict(back.dtypes) == {"id": "int", "text": "string"}
    assert [r.text for r in back.orderBy("id").collect()] == texts
    assert [r.text for r in csv_io.read_csv(spark, f"{scratch}/t", df.schema).orderBy("id").collect()] == texts


def test_survey_through_files_gives_the_report_of_the_table(spark, sf001, scratch):
    csv_io.write_csv(read_table(spark, sf001, "survey_responses"), f"{scratch}/raw")
    encoded = survey.run_encode_then_clean(spark, f"{scratch}/raw", f"{scratch}/encoded", input_format="csv")
    assert sorted(encoded.collect()) == sorted(survey_jobs.encode_then_clean(spark, sf001).collect())
    report = survey.run_encoded_logistic_report(spark, f"{scratch}/encoded", f"{scratch}/model")
    assert report.collect() == survey_jobs.logistic_report(spark, sf001).collect()


def test_survey_evaluation_counts_what_it_sets_aside(spark, sf001, scratch):
    raw = read_table(spark, sf001, "survey_responses")
    early = raw.where("received_at < '2023-01-01'")
    late = raw.where("received_at >= '2023-01-01'")
    odd = late.limit(3).withColumn("course", F.lit("a course nobody has named before"))
    alone = survey.evaluation_report(early, f"{scratch}/a").collect()
    both = {r.part: r for r in survey.evaluation_report(early, f"{scratch}/b", late.unionAll(odd)).collect()}
    assert alone == [both["training"]] and list(both) != ["training"]
    assert all(r.rows == r.set_aside + r.total and r.total == r.tn + r.fp + r.fn + r.tp for r in both.values())
    scored = survey.score_raw_with_saved(spark, late.unionAll(odd).where("depression IS NOT NULL"), f"{scratch}/b")
    assert both["evaluation"].total == scored.count() and both["evaluation"].set_aside >= 3
    nothing = {r.part: r for r in survey.evaluation_report(early, f"{scratch}/c", late.limit(0)).collect()}["evaluation"]
    assert (nothing.rows, nothing.total, nothing.auc, nothing.ratio_correct) == (0, 0, None, None)


def test_country_evaluation_from_csv(spark, sf001, scratch):
    raw = read_table(spark, sf001, "country_stats")
    parts = raw.where("year <= 2005"), raw.where("year > 2005")
    for name, part in zip(("old", "new"), parts):
        csv_io.write_csv(part, f"{scratch}/{name}")
    got = {r.part: r for r in country.run_evaluation_report(spark, f"{scratch}/old", f"{scratch}/m", f"{scratch}/new", "csv").collect()}
    saved = load_model(spark, f"{scratch}/m")
    codes = {(r.column_name, r.value): r.code for r in saved.dictionaries.collect()}
    for name, part in zip(("training", "evaluation"), parts):
        frame = part.dropna().toPandas()
        x = np.column_stack([frame["year"], frame["population"], [codes.get(("country", v), np.nan) for v in frame["country"]],
                             [codes.get(("age", v), np.nan) for v in frame["age"]]]).astype(float)
        ready, y = ~np.isnan(x).any(1), frame["suicides_no"].to_numpy(float)
        assert (got[name].rows, got[name].set_aside) == (len(frame), (~ready).sum())
        if name == "training":
            w, intercept = elastic_net(x, y, 0.05, 0.99)
            assert np.allclose(saved.weights.weights, w, rtol=1e-4)
        rest = (y - x @ w - intercept)[ready]
        assert math.isclose(got[name].rmse, math.sqrt((rest ** 2).mean()), rel_tol=1e-5)
        assert math.isclose(got[name].r2, 1 - (rest ** 2).mean() / y[ready].var(), rel_tol=1e-4)
