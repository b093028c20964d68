"""Streaming jobs: restarts give the same table as one run and as a batch job."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lintab.operators.dictionary import encode_or_quarantine
from lintab.operators.metrics import confusion_counts
from lintab.plans import survey as survey_plan
from lintab.sources.model_store import load_dictionaries
from lintab.sources.raw_tables import FLU_WEEKLY, SCREENING_SCORES, SURVEY_RESPONSES, read_table
from lintab.streaming import flu as flu_stream
from lintab.streaming import screening as screening_stream
from lintab.streaming import survey as survey_stream
from lintab.streaming.runner import file_stream

CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _drop_in(df, folder, part):
    """A producer adds the files of one arrival to the watched folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _arrivals(df, ts, n=3):
    ordered = df.withColumn("_q", F.ntile(n).over(Window.orderBy(ts)))
    return [ordered.where(F.col("_q") == i + 1).drop("_q") for i in range(n)]


def test_survey_merge_restart_equals_single_run(spark, sf001, scratch):
    raw = read_table(spark, sf001, "survey_responses")
    survey_stream.prepare_dictionaries(raw, CUTOFF, f"{scratch}/dict")
    parts = _arrivals(raw, "received_at")

    def run(src, out):
        stream = file_stream(spark, src, SURVEY_RESPONSES)
        survey_stream.encode_merge(spark, stream, f"{scratch}/dict", f"{out}/table",
                                   f"{out}/quarantine", f"{out}/ckpt")

    for i, p in enumerate(parts[:1]):
        _drop_in(p, f"{scratch}/src_a", i)
    run(f"{scratch}/src_a", f"{scratch}/a")
    for i, p in enumerate(parts[1:], start=1):
        _drop_in(p, f"{scratch}/src_a", i)
    run(f"{scratch}/src_a", f"{scratch}/a")
    restarted = survey_stream.encoded_table(spark, f"{scratch}/a/table").collect()

    for i, p in enumerate(parts):
        _drop_in(p, f"{scratch}/src_b", i)
    run(f"{scratch}/src_b", f"{scratch}/b")
    single = survey_stream.encoded_table(spark, f"{scratch}/b/table").collect()
    assert sorted(restarted) == sorted(single)

    dictionaries = load_dictionaries(spark, f"{scratch}/dict")
    good, _ = encode_or_quarantine(raw, dictionaries, survey_plan.ANSWER_CODES, required=["age"])
    batch = good.select(*survey_plan.ENCODED_COLUMNS).collect()
    assert sorted(single) == sorted(batch)
    assert len({r.response_id for r in single}) == len(single)


def test_screening_stream_equals_batch(spark, sf001, scratch):
    raw = read_table(spark, sf001, "screening_scores")
    for i, p in enumerate(_arrivals(raw, "scored_at")):
        _drop_in(p, f"{scratch}/src", i)
        stream = file_stream(spark, f"{scratch}/src", SCREENING_SCORES, max_files_per_trigger=1)
        screening_stream.confusion(spark, stream, f"{scratch}/table", f"{scratch}/ckpt")
    got = screening_stream.confusion_table(spark, f"{scratch}/table").collect()
    want = confusion_counts(raw, "outcome", "predicted", ["screener"]).collect()
    assert sorted(got) == sorted(want)


def test_flu_late_revision_never_loses(spark, sf001, scratch):
    base = read_table(spark, sf001, "flu_weekly").where(F.col("infected").isNotNull()).limit(3)
    rows = base.collect()
    later = [r.asDict() | {"reported_at": r.reported_at + dt.timedelta(days=30),
                           "row_id": r.row_id + 10 ** 9, "infected": 777} for r in rows]
    # The later revision arrives first; the earlier one arrives late, plus a re-sent copy
    # and a row with a negative count (made up for the test).
    bad = rows[0].asDict() | {"row_id": 5, "infected": -1, "area": "nowhere"}
    _drop_in(spark.createDataFrame(later, FLU_WEEKLY), f"{scratch}/src", 0)
    stream = file_stream(spark, f"{scratch}/src", FLU_WEEKLY)
    flu_stream.ingest(spark, stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ckpt")
    _drop_in(spark.createDataFrame([r.asDict() for r in rows] * 2 + [bad], FLU_WEEKLY),
             f"{scratch}/src", 1)
    stream = file_stream(spark, f"{scratch}/src", FLU_WEEKLY)
    flu_stream.ingest(spark, stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ckpt")
    table = flu_stream.latest_revisions(spark, f"{scratch}/t").collect()
    assert len(table) == 3 and all(r.infected == 777 for r in table)
    assert [r.reason for r in spark.read.parquet(f"{scratch}/q").collect()] == ["negative infected"]


def test_keyed_table_latest_and_compact(spark, scratch):
    from lintab.streaming.keyed_table import compact, read_latest, write_batch
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], "k int, v string, t int")
    second = spark.createDataFrame([(1, "c", 5), (3, "d", 7)], "k int, v string, t int")
    write_batch(first, f"{scratch}/t", 0)
    write_batch(second, f"{scratch}/t", 1)
    write_batch(second, f"{scratch}/t", 1)  # a replayed batch replaces itself
    by_batch = {r.k: r.v for r in read_latest(spark, f"{scratch}/t", ["k"]).collect()}
    assert by_batch == {1: "c", 2: "b", 3: "d"}
    by_time = {r.k: r.v for r in read_latest(spark, f"{scratch}/t", ["k"], [F.col("t")]).collect()}
    assert by_time == {1: "a", 2: "b", 3: "d"}
    compact(spark, f"{scratch}/t", ["k"], f"{scratch}/compacted", [F.col("t")])
    assert sorted((r.k, r.v) for r in read_latest(spark, f"{scratch}/compacted", ["k"]).collect()) == [
        (1, "a"), (2, "b"), (3, "d")]
    write_batch(spark.createDataFrame([(2, "e", 11)], "k int, v string, t int"), f"{scratch}/compacted", 2)
    assert sorted((r.k, r.v) for r in read_latest(spark, f"{scratch}/compacted", ["k"]).collect()) == [
        (1, "a"), (2, "e"), (3, "d")]


def test_flu_score_restart_equals_batch_scoring(spark, tables_root, scratch):
    from lintab.functions.columns import complete
    from lintab.operators.dictionary import encode
    from lintab.operators.linear_models import logistic_scores
    from lintab.operators.vectors import feature_array
    from lintab.plans import flu as flu_plan
    from lintab.sources.model_store import load_model

    cutoff = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
    raw = read_table(spark, f"{tables_root}/sf0.001", "flu_weekly")
    flu_stream.prepare_scoring(spark, raw, cutoff, f"{scratch}/model")
    for i, part in enumerate(_arrivals(raw, "reported_at", 2)):
        _drop_in(part, f"{scratch}/src", i)
        stream = file_stream(spark, f"{scratch}/src", FLU_WEEKLY)
        flu_stream.score(spark, stream, f"{scratch}/model", cutoff, f"{scratch}/pred",
                         f"{scratch}/quarantine", f"{scratch}/ckpt")
    got = flu_stream.predictions(spark, f"{scratch}/pred").collect()
    assert len({r.row_id for r in got}) == len(got)

    saved = load_model(spark, f"{scratch}/model")
    late = raw.where(F.col("reported_at") >= F.lit(cutoff))
    encoded = encode(late, saved.dictionaries, saved.encodings)
    kept = encoded.where(complete(encoded, flu_plan.FEATURES, nan_is_missing=True))
    rows = kept.select("row_id", feature_array(saved.weights.features).alias("features"))
    want = logistic_scores(rows, saved.weights).select(
        "row_id", "probability", "prediction").distinct().collect()
    assert sorted(got) == sorted(want)


def test_survey_score_restart_equals_batch_scoring(spark, tables_root, scratch):
    from lintab.sources.model_store import load_model
    from lintab.operators.linear_models import logistic_scores
    from lintab.operators.vectors import feature_array

    raw = read_table(spark, f"{tables_root}/sf0.001", "survey_responses")
    survey_stream.prepare_scoring(spark, raw, CUTOFF, f"{scratch}/model")
    for i, part in enumerate(_arrivals(raw, "received_at", 2)):
        _drop_in(part, f"{scratch}/src", i)
        stream = file_stream(spark, f"{scratch}/src", SURVEY_RESPONSES)
        survey_stream.score(spark, stream, f"{scratch}/model", CUTOFF, f"{scratch}/pred",
                            f"{scratch}/quarantine", f"{scratch}/ckpt")
    got = survey_stream.predictions(spark, f"{scratch}/pred").collect()

    saved = load_model(spark, f"{scratch}/model")
    late = raw.where(F.col("received_at") >= F.lit(CUTOFF))
    good, _ = encode_or_quarantine(late, saved.dictionaries, saved.encodings, required=["age"])
    rows = good.select("response_id", feature_array(saved.weights.features).alias("features"))
    want = logistic_scores(rows, saved.weights).select(
        "response_id", "probability", "prediction").collect()
    assert sorted(got) == sorted(want)
    assert len(got) > 0


def test_stream_reads_tables_stored_as_folder_or_file(spark, tables_root, scratch):
    from lintab.jobs import streams
    source = f"{tables_root}/sf0.001/screening_scores.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(f"{scratch}/folder/screening_scores.parquet")
    results = [sorted(map(repr, streams.screening_confusion(spark, where).collect()))
               for where in (f"{tables_root}/sf0.001", f"{scratch}/folder")]
    assert results[0] == results[1] and results[0]
