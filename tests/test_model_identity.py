"""Models of segments whose keys are the same text, failing fits and changed inputs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fundcast.config import DEFAULT
from fundcast.operators import training as tr
from fundcast.plans import modelling, serving_jobs
from fundcast.plans.stages import STAGE_TABLES, stages_for
from tests.conftest import data_root

SMALL = DEFAULT.with_(num_trees=2)


@pytest.fixture(scope="module")
def models(spark, scratch):
    return modelling.TrainedModels(spark, f"{data_root()}/sf0.01", SMALL, f"{scratch}/identity")


def test_requests_are_scored_by_the_model_of_their_segment(spark, models):
    serving = serving_jobs.Serving(spark, models.folder, SMALL, models)
    own = {r.model_id: r for r in models.catalog().collect()}
    segments = {r.request_id: (r.segment, r.model_id) for r in serving.routed("one_step").collect()}
    got = serving_jobs.predict_next(serving).where(F.col("status") == "ok").collect()
    assert got
    for r in got:
        segment, identity = segments[r.request_id]
        assert own[identity].segment in (segment, None)
        assert (r.model_key, r.r2, r.mape, r.cv_r2) == (own[identity].model_key, own[identity].r2, own[identity].mape, own[identity].cv_r2)


def test_a_stopped_training_is_carried_on(spark, scratch, monkeypatch):
    fit, calls = tr.fit_forest, []

    def breaks(*args, **kwargs):
        calls.append(args)
        if len(calls) > 2:
            raise OSError("no space")
        return fit(*args, **kwargs)

    folder, path = f"{data_root()}/sf0.001", f"{scratch}/stopped"
    monkeypatch.setattr(tr, "fit_forest", breaks)
    with pytest.raises(RuntimeError, match="failed"):
        _ = modelling.TrainedModels(spark, folder, SMALL, path).segment_models
    groups = len(calls)
    calls.clear()
    monkeypatch.setattr(tr, "fit_forest", lambda *args, **kwargs: calls.append(args) or fit(*args, **kwargs))
    resumed = modelling.TrainedModels(spark, folder, SMALL, path)
    assert len(resumed.segment_models) == groups and len(calls) == groups - 2
    assert len(resumed.store.load_models(resumed.segment_models)) == groups


def test_median_of_one_group_spread_over_many_partitions(spark):
    for size in (1, 2, 999, 1000):
        rows = spark.range(size).select(F.lit("a").alias("g"), F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.pmod(F.hash("id"), F.lit(700)) / 7).alias("value"))
        rows = rows.unionByName(spark.createDataFrame([("a", None), ("b", 2.0), ("c", None)], "g string, value double"))
        want = {r.g: r.m for r in rows.groupBy("g").agg(F.median("value").alias("m")).collect() if r.m is not None}
        assert {r.g: r.median for r in tr.exact_medians(rows, ["g"]).collect()} == want


def test_stages_follow_the_input_files(spark, tmp_path):
    folder = f"{tmp_path}/landed"
    os.makedirs(folder)
    for table in STAGE_TABLES:  # contents only: the originals may be read-only
        shutil.copyfile(f"{data_root()}/sf0.001/{table}.parquet", f"{folder}/{table}.parquet")
    first = stages_for(spark, folder)
    assert stages_for(spark, folder) is first
    spark.read.parquet(f"{data_root()}/sf0.01/rate_readings.parquet").limit(5).toPandas().to_parquet(f"{tmp_path}/rates.parquet")
    shutil.copyfile(f"{tmp_path}/rates.parquet", f"{folder}/rate_readings.parquet")
    assert stages_for(spark, folder) is not first
