"""Jobs of the data preparation flow: parse landed data, build and curate the panel, derive
the training scope, lag features and per-group decisions.

Every job takes a session and the folder of landed tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.functions.dates import to_month as to_month_expr
from fundcast.functions.numbers import clean_number, yield_units as yield_units_expr
from fundcast.functions.text import blank_to_null
from fundcast.operators import curation, features, history, panel, summaries
from fundcast.operators.history import refresh_history
from fundcast.plans.stages import Stages, stages_for
from fundcast.session import run_path
from fundcast.sources import landed
from fundcast.sources.panel_io import read_panel
from fundcast.sources.tables import PANEL_COLUMNS, Landed
from fundcast.sources.versioned import VersionedTables

# -- sources ------------------------------------------------------------------------------


def read_fund_registry(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_fund_registry(Landed(spark, folder).fund_registry)


def drop_invalid_funds(spark: SparkSession, folder: str) -> DataFrame:
    return panel.drop_invalid_funds(read_fund_registry(spark, folder))


def read_indicator_history(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_indicator_history(Landed(spark, folder).indicator_history)


def read_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_rate_series(Landed(spark, folder).rate_readings)


def to_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month of every vendor date text of the history and the rate series."""
    t = Landed(spark, folder)
    history = t.indicator_history.select(
        F.lit("history").alias("source"), F.col("item_id").alias("id"), F.col("reference_date").alias("text")
    )
    rates = t.rate_readings.select(F.lit("rate").alias("source"), F.col("reading_id").alias("id"), F.col("data").alias("text"))
    return history.unionByName(rates).withColumn("month", to_month_expr("text"))


def yield_units(spark: SparkSession, folder: str) -> DataFrame:
    obs = read_indicator_history(spark, folder).where(F.col("dy").isNotNull())
    fraction, pct_month, pct_year = yield_units_expr("dy")
    return obs.select("item_id", fraction.alias("dy_fraction"), pct_month.alias("pct_month"), pct_year.alias("pct_year"))


def _in_period_observations(stages: Stages) -> DataFrame:
    s = stages.settings
    return panel.filter_period(stages.observations.select("item_id", "ticker", "month", "dy", "pvp"), s.period_start, s.period_end)


def attach_registry(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    return panel.attach_registry(_in_period_observations(stages), stages.valid_registry).select(
        "item_id", "ticker", "month", "dy", "pvp", "listing_id", "segment", "fund_type"
    )


def attach_rate(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    return panel.attach_rate(_in_period_observations(stages), stages.rates).select(
        "item_id", "ticker", "month", "dy", "pvp", "rate"
    )


# -- panel ------------------------------------------------------------------------------


def build_fund_panel(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The panel, written as a table ordered by ticker then month and read back."""
    return stages_for(spark, folder, settings).panel


def filter_min_history(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages_for(spark, folder, settings).history_report


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.panel_summary(stages_for(spark, folder).panel)


def funds_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.funds_by(stages_for(spark, folder).panel, "segment")


def funds_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.funds_by(stages_for(spark, folder).panel, "fund_type")


def preview_panel(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return panel.preview_panel(stages_for(spark, folder).panel, n)


def write_panel(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the panel to ``output`` (or a fresh run folder), replacing it, and read it back."""
    stages = stages_for(spark, folder)
    from fundcast.sources.panel_io import write_panel as write

    path = output or run_path(spark, "panel_copy")
    write(stages.panel, path)
    return read_panel(spark, path)


# -- curation ---------------------------------------------------------------------------


def curate_fund_panel(spark: SparkSession, folder: str, reports_path: str | None = None) -> DataFrame:
    """The curated panel, written as a table and read back.

    What the curation removed, changed and left open is written beside it: one table per report
    under ``reports_path`` (a folder of this run by default)."""
    path = reports_path or run_path(spark, "curation_reports")
    for report in (cleaning_audit, override_audit, unresolved_funds, funds_by_type_segment):
        report(spark, folder).write.parquet(f"{path}/{report.__name__}")
    return stages_for(spark, folder).curated


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    return curation.apply_overrides(stages.panel, stages.landed.label_overrides)


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    return curation.standardize_labels(stages.panel, stages.landed.label_synonyms)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    fund_lags = stages.fund_lags
    return (
        curation.step_counts("denied", stages.panel, stages.undenied_panel)
        .unionByName(curation.step_counts("missing_type", stages.undenied_panel, stages.typed_panel))
        .unionByName(curation.step_counts("incomplete_samples", fund_lags, features.complete_samples(fund_lags)))
    )


def override_audit(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    return curation.override_audit(stages.typed_panel, stages.landed.label_overrides)


def unresolved_funds(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return curation.unresolved_funds(stages_for(spark, folder, settings).curated, settings.catch_all_segment)


def funds_by_type_segment(spark: SparkSession, folder: str, types: list[str] | None = None) -> DataFrame:
    return summaries.funds_by(stages_for(spark, folder).curated, "fund_type", "segment", types=types)


# -- training scope and features --------------------------------------------------------


def scope_training_panel(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).scoped.select(*PANEL_COLUMNS)


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.segment_profile(stages_for(spark, folder).scoped)


def segment_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).segment_lags.select(*features.SEGMENT_LAG_COLUMNS)


def training_samples(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).samples.select(*features.SEGMENT_LAG_COLUMNS)


def filter_min_samples(spark: SparkSession, folder: str) -> DataFrame:
    return features.sample_counts(stages_for(spark, folder).segment_lags)


def fund_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).fund_lags.select(*features.FUND_LAG_COLUMNS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).snapshot


def list_funds(spark: SparkSession, folder: str, segment: str | None = None) -> DataFrame:
    """Modelled funds with their latest yield and lags, as served: rounded numbers, clean text.

    The snapshot carries no rate, so ``rate`` is NULL.
    """
    snap = stages_for(spark, folder).snapshot
    if segment is not None:
        snap = snap.where(F.col("segment") == segment)
    return snap.select(
        blank_to_null("ticker").alias("ticker"),
        blank_to_null("segment").alias("segment"),
        blank_to_null("fund_type").alias("fund_type"),
        *[clean_number(c).alias(c) for c in ["dy", "dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1"]],
        (clean_number("rate") if "rate" in snap.columns else F.lit(None).cast("double")).alias("rate"),
    )


def yield_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).stats


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return stages_for(spark, folder).feature_spec


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.split_report(stages_for(spark, folder).split)


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    return features.expanding_folds(stages_for(spark, folder).train_positions)


# -- history ------------------------------------------------------------------------------


def refresh_fund_history(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge the landed history into the stored figures at ``table_path`` (a fresh store by default)."""
    return refresh_history(VersionedTables(spark, table_path or run_path(spark, "figures")), read_indicator_history(spark, folder))


def segment_yield_trend(spark: SparkSession, folder: str) -> DataFrame:
    stages = stages_for(spark, folder)
    return history.segment_yield_trend(refresh_fund_history(spark, folder), stages.snapshot, stages.rates)


def quarantine_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write refused and accepted items of the history as two tables under ``path`` and return the
    refused ones."""
    path = path or run_path(spark, "judged_history")
    judged = history.judge_items(read_indicator_history(spark, folder))
    judged.withColumn("refused", F.col("reason").isNotNull()).write.partitionBy("refused").parquet(path)
    return spark.read.schema(judged.schema).parquet(f"{path}/refused=true").select("item_id", "batch_id", "ticker", "month", "dy", "typical_dy", "reason")


def trace_fund_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How far every fund of the landed history gets towards a forecast.

    All stages are stacked and reduced once per fund, so there is no join per stage."""
    stages = stages_for(spark, folder)
    names = ["history", "usable", "panel", "curated", "scoped", "snapshot"]
    tables = [stages.observations, stages.history_report, stages.panel, stages.curated, stages.scoped, stages.snapshot]
    none = F.lit(0).cast("long")
    seen = stages.landed.denied_funds.select("ticker", F.lit(-1).alias("stage"), none.alias("rows"), none.alias("months"), F.lit(True).alias("denied"))
    for i, table in enumerate(tables):
        months = F.col("distinct_months") if "distinct_months" in table.columns else none
        seen = seen.unionByName(table.select("ticker", F.lit(i).alias("stage"), F.lit(int(i == 0)).cast("long").alias("rows"), months.alias("months"), F.lit(False).alias("denied")))
    found = seen.groupBy("ticker").agg(F.max("stage").alias("stage"), F.sum("rows").alias("rows"), F.max("months").alias("months"), F.max("denied").alias("denied"))
    return found.where("rows > 0").select(
        "ticker", F.get(F.array(*[F.lit(n) for n in names]), F.col("stage")).alias("stage"), F.col("rows").alias("history_rows"), F.col("months").alias("usable_months"), "denied"
    )
