"""Serving jobs: forecast requests in, predictions out, for whole tables of requests.

Models are trained once per input state and settings (see ``modelling.TrainedModels``). Every
request table is answered with joins against the catalogue and one scoring pass per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.operators import serving as sv
from fundcast.operators.actuals import clean_actuals
from fundcast.operators.training import Recipe, regression_metrics
from fundcast.plans.modelling import TrainedModels, trained_models
from fundcast.plans.stages import stages_for
from fundcast.session import run_path
from fundcast.sources.landed import read_indicator_history
from fundcast.sources.tables import Landed


def scorers_of(models: TrainedModels) -> dict:
    """A scorer per trained model, with the medians and categories it was trained with."""
    return {key: sv.ForestScorer(model, Recipe.from_facts(models.entries[key])) for key, model in models.models.items()}


class Serving:
    """Requests of one folder prepared for scoring against one set of trained models.

    Validating, routing and building features need no fitted model, so none is trained for them.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT, models: TrainedModels | None = None, requests: DataFrame | None = None):
        self.spark = spark
        self.settings = settings
        self.landed = Landed(spark, folder)
        self.models = models or trained_models(spark, folder, settings)
        self.raw_requests = requests if requests is not None else self.landed.forecast_requests

    @property
    def rules(self) -> DataFrame:
        return self.landed.segment_rules

    def validated(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return sv.validate_requests(sv.sanitize_requests(self.raw_requests, keep), self.rules, self.settings, keep)

    def accepted(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return sv.accepted(self.validated(keep))

    def features(self, requests: DataFrame | None = None) -> DataFrame:
        base = self.accepted() if requests is None else requests
        return sv.request_features(base, self.rules, self.models.stats, self.models.snapshot, self.settings)

    def routed(self, mode: str, requests: DataFrame | None = None) -> DataFrame:
        base = self.accepted() if requests is None else requests
        return self.features(sv.route_model(base, self.models.routes, mode, self.settings))


def predict_next(serving: Serving, scorers: dict | None = None, staging: str | None = None) -> DataFrame:
    """One row per request: refused ones with their reason, accepted ones scored one step.

    ``staging`` names the folder for the routed requests (a fresh run folder by default)."""
    metrics = sv.model_metrics(serving.models.catalog() if scorers is None else serving.models.routes)
    scorers = scorers_of(serving.models) if scorers is None else scorers
    ok = F.col("status") == "ok"
    # Refused requests go along without a model, so that no join has to bring them back.
    routed = serving.routed("one_step", serving.validated())
    routed = routed.withColumns({c: F.when(ok, F.col(c)) for c in ("model_key", "model_id")})
    rules = serving.rules.select(F.col("segment").alias("_rs"), "macro", F.col("normalized").alias("_rn"))
    scored = sv.with_units(sv.score_once(routed, scorers, staging)).drop("normalized")
    return (
        scored.join(F.broadcast(rules), F.col("segment") == F.col("_rs"), "left")
        .join(F.broadcast(metrics), "model_id", "left")
        .withColumn("normalized", F.coalesce("_rn", F.lit(False)))
        .withColumn("status", F.when(ok & F.col("dy_pred_raw").isNull(), F.lit("no_model")).otherwise(F.col("status")))
        .select(*sv.PREDICTION_COLUMNS)
    )


def forecast_series(serving: Serving, scorers: dict | None = None, keep: tuple[str, ...] = (), with_model: bool = False) -> DataFrame:
    """One row per accepted request and step, with month, status and the scoring model's metrics.

    ``keep`` names further columns of the requests that the result carries; ``with_model`` adds the
    model's identity."""
    metrics = sv.model_metrics(serving.models.catalog(validated=False) if scorers is None else serving.models.routes)
    scorers = scorers_of(serving.models) if scorers is None else scorers
    steps = sv.forecast_recursive(serving.routed("series", serving.accepted(keep)), scorers, serving.settings, keep=keep)
    return sv.with_units(steps).join(F.broadcast(metrics), "model_id", "left").select(*sv.STEP_COLUMNS, *keep, *["model_id"] * with_model)


def compare_variants(serving: Serving) -> DataFrame:
    """Each accepted request scored by both variant models of exactly its segment."""
    catalog = serving.models.catalog()
    models = catalog.where(F.col("segment").isNotNull() & F.col("is_best")).select(F.col("segment").alias("_cs"), "variant", "model_key", "model_id")
    rows = serving.features().join(F.broadcast(models), F.col("segment") == F.col("_cs"), "inner").drop("_cs")
    scored = sv.score_once(rows, scorers_of(serving.models))
    bad = F.col("dy_pred_raw").isNull() | F.isnan("dy_pred_raw")
    scored = scored.withColumns({"dy_pred_raw": F.when(~bad, F.col("dy_pred_raw")), "status": F.when(bad, F.lit("error")).otherwise(F.lit("ok"))})
    return sv.with_units(scored).join(F.broadcast(sv.model_metrics(catalog)), "model_id", "left").select(
        "request_id", "variant", "model_key", "status", "dy_pred", "pct_month", "pct_year", "r2", "mape", "cv_r2"
    )


def snapshot_requests(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One twelve-month request per snapshot fund with all three lags. ``fund`` and ``fund_segment``
    keep the fund's own spelling beside the request's cleaned one."""
    rows = snapshot.where(F.col("dy").isNotNull() & F.col("dy_lag1").isNotNull() & F.col("dy_lag2").isNotNull())
    return rows.select(
        F.xxhash64("ticker").alias("request_id"),
        F.col("ticker"),
        F.col("segment"),
        F.col("dy").alias("dy_lag1"),
        F.col("dy_lag1").alias("dy_lag2"),
        F.col("dy_lag2").alias("dy_lag3"),
        F.col("pvp_lag1").alias("pvp"),
        F.col("fund_type"),
        F.lit(None).cast("date").alias("reference_date"),
        F.lit(False).alias("exclude_period"),
        F.lit(settings.algorithm).alias("algorithm"),
        F.lit(settings.max_horizon).cast("int").alias("horizon"),
        F.col("ticker").alias("fund"),
        F.col("segment").alias("fund_segment"),
    )


def forecast_all(spark: SparkSession, folder: str, settings: Settings = DEFAULT, models: TrainedModels | None = None) -> DataFrame:
    """Twelve-month recursive forecast for every snapshot fund, with the fund's own ticker and segment."""
    models = models or trained_models(spark, folder, settings)
    requests = snapshot_requests(models.snapshot, settings)
    steps = forecast_series(Serving(spark, folder, settings, models, requests), keep=("fund", "fund_segment"))
    return steps.select(F.col("fund").alias("ticker"), "step", "month", "model_key", "status", "dy_pred", F.col("fund_segment").alias("segment"))


def mean_actuals(observations: DataFrame) -> DataFrame:
    """The realised yield of every fund and month, repeats averaged."""
    known = observations.where(F.col("dy").isNotNull() & F.col("month").isNotNull())
    return known.groupBy("ticker", "month").agg(F.avg("dy").alias("actual"))


def backtest(forecasts: DataFrame, observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecast beside the realised mean yield of the same fund and month, and per-segment errors."""
    rows = forecasts.join(mean_actuals(observations), ["ticker", "month"], "left").select(
        "ticker", "segment", "month", "dy_pred", "actual", (F.col("actual") - F.col("dy_pred")).alias("error")
    )
    summary = regression_metrics(
        rows.where(F.col("actual").isNotNull()), ["segment"], label="actual", prediction="dy_pred"
    )
    return rows, summary


def history_with_forecast(observations: DataFrame, forecasts: DataFrame, year: int = 2024) -> DataFrame:
    """Per forecast fund: the year's actual yields, one row per observation, then the forecast months."""
    funds = forecasts.select("ticker").distinct()
    actual = clean_actuals(observations, year).join(funds, "ticker", "left_semi").select("ticker", "month", F.lit("actual").alias("kind"), "dy")
    fc = forecasts.select("ticker", "month", F.lit("forecast").alias("kind"), F.col("dy_pred").alias("dy"))
    return actual.unionByName(fc)


# -- queries ----------------------------------------------------------------------------------


def sanitize_requests(spark: SparkSession, folder: str) -> DataFrame:
    return sv.sanitize_requests(Landed(spark, folder).forecast_requests)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return sv.validate_requests(sv.sanitize_requests(t.forecast_requests), t.segment_rules).select(
        "request_id", "status", "reason", "horizon_used"
    )


def route_model(spark: SparkSession, folder: str) -> DataFrame:
    serving = Serving(spark, folder)
    acc = serving.accepted()
    parts = [
        sv.route_model(acc, serving.models.routes, mode).select("request_id", F.lit(mode).alias("mode"), "model_key", "route")
        for mode in ("one_step", "series")
    ]
    return parts[0].unionByName(parts[1])


def build_request_features(spark: SparkSession, folder: str) -> DataFrame:
    return sv.normalised_lags(Serving(spark, folder).features()).select(
        "request_id", "normalized", "dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1", "rate", "fund_type"
    )


def forecast_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    acc = sv.accepted(sv.validate_requests(sv.sanitize_requests(t.forecast_requests), t.segment_rules))
    return sv.forecast_calendar(acc)


def flag_untrained_requests(spark: SparkSession, folder: str) -> DataFrame:
    snap = stages_for(spark, folder).snapshot
    return sv.flag_untrained(sv.sanitize_requests(Landed(spark, folder).forecast_requests), snap)


def predict_next_month(spark: SparkSession, folder: str) -> DataFrame:
    return predict_next(Serving(spark, folder))


def forecast_series_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_series(Serving(spark, folder))


def compare_period_variants(spark: SparkSession, folder: str) -> DataFrame:
    return compare_variants(Serving(spark, folder))


def forecast_all_funds(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_all(spark, folder).drop("segment")


def backtest_forecasts(spark: SparkSession, folder: str, summary_path: str | None = None) -> DataFrame:
    """Forecasts beside realised yields. Their errors per segment are written to ``summary_path`` (a
    folder of this run by default)."""
    forecasts = forecast_all(spark, folder).checkpoint(eager=True)
    rows, summary = backtest(forecasts, read_indicator_history(Landed(spark, folder).indicator_history))
    summary.write.parquet(summary_path or run_path(spark, "backtest_summary"))
    return rows


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    path = run_path(spark, "backtest_summary")
    backtest_forecasts(spark, folder, path)
    return spark.read.parquet(path)


def history_with_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    obs = read_indicator_history(Landed(spark, folder).indicator_history)
    return history_with_forecast(obs, forecast_all(spark, folder), 2024)
