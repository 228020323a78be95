"""Model reports, forecasts of all funds and written side reports, recomputed from the catalogue."""

import pytest
from pyspark.sql import functions as F
from fundcast.plans import model_jobs, modelling, panel_jobs, serving_jobs
from fundcast.plans.stages import stages_for
from fundcast.sources.panel_io import read_panel_csv, write_panel_csv
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def catalog(spark, folder):
    return model_jobs.train_all(spark, folder).collect()


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_summary_and_health_follow_the_catalogue(spark, folder, catalog):
    segments = [r for r in catalog if r.segment]
    total = stages_for(spark, folder).scoped.select("ticker").distinct().count()
    summary = {r.variant: r for r in model_jobs.training_summary(spark, folder).collect()}
    for variant, r in summary.items():
        own = [m.r2 for m in segments if m.variant == variant]
        assert (r.n_models, r.n_funds_total) == (len(own), total) and r.mean_r2 == pytest.approx(mean(own), abs=6e-5)
    health = {r.segment: r for r in model_jobs.model_health(spark, folder).collect()}
    full = {r.segment: r for r in segments if r.variant == "full"}
    assert health.keys() == full.keys()
    for segment, r in health.items():
        assert (r.r2, r.mae, r.mape, r.cv_r2, r.n_funds, r.mean_r2_full) == (*[full[segment][c] for c in ("r2", "mae", "mape", "cv_r2", "n_funds")], summary["full"].mean_r2)
    listed = {r.segment: r for r in model_jobs.segment_catalog(spark, folder).collect()}
    for rule in stages_for(spark, folder).rules.collect():
        r = listed.pop(rule.segment)
        assert r.has_model == (not rule.excluded and rule.segment in full) and r.status == ("excluded" if rule.excluded else "configured")
    assert not listed


def test_cross_validation_refits_before_each_fold(spark, folder, catalog):
    got = {(r.segment, r.variant): (r.folds, r.cv_r2) for r in model_jobs.cross_validate(spark, folder).collect()}
    for r in catalog:
        if r.segment:
            assert got[r.segment, r.variant] == ((5, r.cv_r2) if r.n_train >= 50 else (0, None))
    folds = modelling.trained_models(spark, folder).store.published("models/folds")
    assert len(folds) == 5 * sum(f == 5 for f, _ in got.values()) and not any("folder" in f for f in folds.values())


def test_pooled_model_and_strategies(spark, folder, catalog):
    pooled = model_jobs.train_pooled_model(spark, folder).first()
    assert pooled.n_rows == next(r.n_train for r in catalog if r.model_key == "pooled") and 0 < pooled.train_r2 <= 1
    strategies = {r.strategy: r for r in model_jobs.compare_modelling_strategies(spark, folder).collect()}
    assert set(strategies) == {"pooled", "pooled_zscore", "per_segment"}
    assert {r.n_segments for r in strategies.values()} == {sum(r.variant == "full" for r in catalog)}


def test_feature_vectors_fill_gaps_with_training_medians(spark, folder):
    medians = {(r.segment, r.variant, r.column): r.median for r in model_jobs.impute_median(spark, folder).collect()}
    close = {(r.segment, r.variant, r.column): r.median for r in model_jobs.impute_median_approx(spark, folder).collect()}
    assert medians.keys() == close.keys() and all(close[k] == pytest.approx(v, rel=0.1) for k, v in medians.items())
    split = {(r.segment, r.variant, r.ticker, r.month, r.dy_target): r for r in stages_for(spark, folder).split.collect()}
    rows = model_jobs.assemble_features(spark, folder).collect()
    assert len(rows) == stages_for(spark, folder).split.count()
    for r in rows:
        own = split[r.segment, r.variant, r.ticker, r.month, r.label]
        pvp = own.pvp_lag1 if own.pvp_lag1 is not None else medians.get((r.segment, r.variant, "pvp_lag1"))
        assert r.features[:3] == [own.dy_lag1, own.dy_lag2, own.dy_lag3] and (pvp is None or r.features[3] == pvp)


def test_variants_beside_each_other(spark, folder, catalog):
    models = {(r.segment, r.variant): r for r in catalog if r.segment}
    accepted = {r.request_id: r.segment for r in serving_jobs.Serving(spark, folder).accepted().collect()}
    got = serving_jobs.compare_period_variants(spark, folder).collect()
    assert {(r.request_id, r.variant) for r in got} == {(i, v) for i, s in accepted.items() for t, v in models if s == t}
    assert all((r.r2, r.cv_r2) == (models[accepted[r.request_id], r.variant].r2, models[accepted[r.request_id], r.variant].cv_r2) for r in got)


def test_forecasts_beside_actuals(spark, folder, catalog, scratch):
    forecasts = serving_jobs.forecast_all_funds(spark, folder).collect()
    funds = {r.ticker for r in stages_for(spark, folder).snapshot.where("dy_lag2 is not null").collect()}
    assert {(r.ticker, r.step) for r in forecasts} == {(t, s) for t in funds for s in range(1, 13)} and len(forecasts) == 12 * len(funds)
    rows = serving_jobs.backtest_forecasts(spark, folder, f"{scratch}/errors").collect()
    assert len(rows) == len(forecasts) and all((r.error is None) == (r.actual is None) for r in rows)
    for r in spark.read.parquet(f"{scratch}/errors").collect():
        errors = [abs(x.error) for x in rows if x.segment == r.segment and x.error is not None]
        assert (r.n, r.mae) == (len(errors), pytest.approx(mean(errors), abs=1e-6))
    assert serving_jobs.backtest_summary(spark, folder).count() == spark.read.parquet(f"{scratch}/errors").count()
    timeline = serving_jobs.history_with_forecast_query(spark, folder).collect()
    assert sum(r.kind == "forecast" for r in timeline) == len(forecasts)
    actual = stages_for(spark, folder).observations.where((F.year("month") == 2024) & F.col("dy").isNotNull() & F.col("ticker").isin(list(funds)))
    assert sum(r.kind == "actual" for r in timeline) == actual.count()


def test_curation_writes_its_reports(spark, folder, scratch):
    panel_jobs.curate_fund_panel(spark, folder, f"{scratch}/reports")
    for job in (panel_jobs.cleaning_audit, panel_jobs.override_audit, panel_jobs.unresolved_funds, panel_jobs.funds_by_type_segment):
        assert sorted(spark_rows(spark.read.parquet(f"{scratch}/reports/{job.__name__}"))) == sorted(spark_rows(job(spark, folder)))


def test_panel_text_round_trip(spark, folder, scratch):
    panel = panel_jobs.build_fund_panel(spark, folder)
    write_panel_csv(panel, f"{scratch}/panel.csv")
    back = read_panel_csv(spark, f"{scratch}/panel.csv")
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(panel), key=repr)
