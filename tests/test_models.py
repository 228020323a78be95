"""Training, the model store and serving, checked by properties on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from fundcast.operators import serving as sv
from fundcast.plans import model_jobs, modelling, panel_jobs, serving_jobs, stream_jobs
from fundcast.plans.stages import stages_for
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def models(spark, folder):
    return modelling.trained_models(spark, folder)


def test_catalog_covers_every_group(spark, folder, models):
    cat = model_jobs.train_all(spark, folder)
    keys = {r.model_key for r in cat.collect()}
    groups = {r.model_key for r in model_jobs.model_key(spark, folder).collect()}
    assert keys == groups | {"pooled"}
    counts = {(r.segment, r.variant): r.n for r in panel_jobs.training_samples(spark, folder).groupBy("segment", "variant").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in cat.where(F.col("segment").isNotNull()).collect():
        assert r.n_train + r.n_test == counts[(r.segment, r.variant)]
        assert r.r2 is None or r.r2 <= 1
        assert r.mae is None or r.mae >= 0


def test_predictions_stay_in_training_label_range(spark, folder, models):
    split = stages_for(spark, folder).split.where(F.col("split") == "train")
    ranges = {
        (r.segment, r.variant): (r.lo, r.hi)
        for r in split.groupBy("segment", "variant").agg(F.min("dy_target").alias("lo"), F.max("dy_target").alias("hi")).collect()
    }
    cat = {r.model_key: (r.segment, r.variant) for r in models.routes.collect()}
    rules = {r.segment: r.normalized for r in stages_for(spark, folder).rules.collect()}
    pred = serving_jobs.predict_next_month(spark, folder).where(F.col("status") == "ok").collect()
    assert pred
    for r in pred:
        if r.model_key == "pooled" or rules.get(r.segment):
            continue
        lo, hi = ranges[cat[r.model_key]]
        assert lo - 1e-6 <= r.dy_pred <= hi + 1e-6


def test_step_one_equals_one_step_forecast(spark, folder, models):
    one = {r.request_id: (r.model_key, r.dy_pred) for r in serving_jobs.predict_next_month(spark, folder).where(F.col("status") == "ok").collect()}
    series = serving_jobs.forecast_series_query(spark, folder).where(F.col("step") == 1).collect()
    same = [(one[r.request_id][1], r.dy_pred) for r in series if r.request_id in one and one[r.request_id][0] == r.model_key]
    assert same
    for a, b in same:
        assert a == pytest.approx(b, abs=1e-12)


def test_series_rows_follow_horizon(spark, folder, models):
    acc = serving_jobs.validate_requests(spark, folder).where(F.col("status") == "ok")
    want = {r.request_id: r.horizon_used for r in acc.collect()}
    got = {}
    for r in serving_jobs.forecast_series_query(spark, folder).collect():
        got[r.request_id] = got.get(r.request_id, 0) + 1
    assert got == want


def test_importances_sum_to_one(spark, folder, models):
    imp = model_jobs.feature_importance(spark, folder).groupBy("variant").agg(F.sum("importance").alias("s")).collect()
    assert imp
    for r in imp:
        assert r.s == pytest.approx(1.0, abs=1e-9)


def test_loaded_models_score_like_saved_ones(spark, folder, models):
    again = modelling.TrainedModels(spark, folder)  # knows no model from memory
    a = serving_jobs.predict_next(serving_jobs.Serving(spark, folder, models=models))
    b = serving_jobs.predict_next(serving_jobs.Serving(spark, folder, models=again))
    assert sorted((r.request_id, r.dy_pred) for r in a.collect()) == sorted((r.request_id, r.dy_pred) for r in b.collect())


def test_refused_requests_keep_reason_and_no_prediction(spark, folder, models):
    rows = serving_jobs.predict_next_month(spark, folder).where(F.col("status") == "refused").collect()
    assert rows
    assert all(r.reason and r.dy_pred is None for r in rows)


def test_stream_ingest_resumes_without_doubling(spark, folder, scratch):
    table, ckpt = f"{scratch}/obs", f"{scratch}/obs_ckpt"
    first = stream_jobs.stream_history_ingest(spark, folder, table, ckpt).count()
    second = stream_jobs.stream_history_ingest(spark, folder, table, ckpt).count()
    assert first == second == panel_jobs.read_indicator_history(spark, folder).count()


def test_route_prefers_variant_then_full_then_pooled(spark, folder, models):
    routes = serving_jobs.route_model(spark, folder).collect()
    keys = {r.model_key for r in models.routes.collect()}
    for r in routes:
        assert (r.model_key is None) == (r.route == "no_model")
        assert r.model_key is None or r.model_key in keys
        if r.route == "segment_full":
            assert r.model_key.endswith("_full")


def test_calendar_rolls_over_year(spark):
    df = spark.createDataFrame([(1, 13)], "request_id long, horizon_used int")
    months = [r.label for r in sv.forecast_calendar(df).orderBy("step").collect()]
    assert months[0] == "2025-01" and months[11] == "2025-12" and months[12] == "2026-01"


def test_stream_scoring_matches_batch_and_cleans_staging(spark, folder, models, scratch):
    import os

    from fundcast.session import work_path

    runs = work_path(spark, "runs")
    staged_before = {d for d in os.listdir(runs)} if os.path.isdir(runs) else set()
    table, ckpt = f"{scratch}/preds", f"{scratch}/preds_ckpt"
    streamed = stream_jobs.stream_forecast_requests(spark, folder, table, ckpt)
    batch = serving_jobs.predict_next_month(spark, folder)
    cols = batch.columns
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.collect()))
    left = {d for d in os.listdir(runs) if os.path.isdir(os.path.join(runs, d, "stream_staging"))} - staged_before
    assert not left
