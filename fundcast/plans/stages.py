"""The shared intermediate results of the panel and training jobs, built once per job run.

Each stage is a lazy DataFrame built on first use. Stages that later steps read more than
once (the panel, the curated panel, the training scope, the lag features and the samples)
are cut from their lineage: the panel and curated panel as written tables, the others with
``checkpoint()`` into the shared checkpoint folder, so a lost executor recomputes only
from the last cut.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.operators import curation, features, panel
from fundcast.session import checkpoint_root, input_fingerprint, run_path
from fundcast.sources import landed
from fundcast.sources.panel_io import read_panel, write_panel
from fundcast.sources.tables import Landed, table_path


class Stages:
    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.landed = Landed(spark, folder)
        checkpoint_root(spark)

    # -- parsed sources -------------------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return landed.read_fund_registry(self.landed.fund_registry)

    @cached_property
    def valid_registry(self) -> DataFrame:
        return panel.drop_invalid_funds(self.registry)

    @cached_property
    def observations(self) -> DataFrame:
        return landed.read_indicator_history(self.landed.indicator_history)

    @cached_property
    def rates(self) -> DataFrame:
        return landed.read_rate_series(self.landed.rate_readings)

    @cached_property
    def rules(self) -> DataFrame:
        return self.landed.segment_rules

    # -- panel ------------------------------------------------------------------------------
    @cached_property
    def panel_candidates(self) -> DataFrame:
        return panel.panel_candidates(self.observations, self.valid_registry, self.rates, self.settings)

    @cached_property
    def history_report(self) -> DataFrame:
        """One row per candidate ticker: distinct months and whether it passes (small)."""
        return panel.min_history_report(self.panel_candidates, self.settings).checkpoint(eager=True)

    @cached_property
    def panel_path(self) -> str:
        path = run_path(self.spark, "panel")
        built = panel.build_panel(self.observations, self.valid_registry, self.rates, self.settings, self.history_report)
        write_panel(built, path)
        return path

    @cached_property
    def panel(self) -> DataFrame:
        return read_panel(self.spark, self.panel_path)

    @cached_property
    def undenied_panel(self) -> DataFrame:
        return curation.exclude_tickers(self.panel, self.landed.denied_funds)

    @cached_property
    def typed_panel(self) -> DataFrame:
        return curation.drop_untyped(self.undenied_panel)

    @cached_property
    def curated_path(self) -> str:
        path = run_path(self.spark, "curated_panel")
        curated = curation.standardize_labels(
            curation.apply_overrides(self.typed_panel, self.landed.label_overrides), self.landed.label_synonyms
        )
        write_panel(curated, path)
        return path

    @cached_property
    def curated(self) -> DataFrame:
        return read_panel(self.spark, self.curated_path)

    # -- training scope and features ------------------------------------------------------
    @cached_property
    def scoped(self) -> DataFrame:
        return features.scope_training_panel(self.curated, self.rules, self.settings).checkpoint(eager=True)

    @cached_property
    def segment_lags(self) -> DataFrame:
        return features.segment_lag_features(self.scoped, self.settings).checkpoint(eager=True)

    @cached_property
    def fund_lags(self) -> DataFrame:
        return features.fund_lag_features(self.scoped).checkpoint(eager=True)

    @cached_property
    def samples(self) -> DataFrame:
        return features.training_samples(self.segment_lags, self.settings).checkpoint(eager=True)

    @cached_property
    def split(self) -> DataFrame:
        return features.temporal_split(self.samples, self.settings).checkpoint(eager=True)

    @cached_property
    def feature_spec(self) -> DataFrame:
        return features.select_features(self.samples, self.settings)

    @cached_property
    def snapshot(self) -> DataFrame:
        return features.latest_snapshot(self.fund_lags).checkpoint(eager=True)

    @cached_property
    def stats(self) -> DataFrame:
        return features.yield_stats(self.segment_lags, self.rules, self.settings)

    @cached_property
    def positioned_split(self) -> DataFrame:
        return features.add_positions(self.split).checkpoint(eager=True)

    @property
    def train_positions(self) -> DataFrame:
        return self.positioned_split.where(F.col("split") == "train")


#: The landed tables behind the stages.
STAGE_TABLES = [
    "fund_registry", "indicator_history", "rate_readings", "denied_funds",
    "label_overrides", "label_synonyms", "segment_rules",
]


def stage_inputs(spark: SparkSession, folder: str, extra: dict | None = None) -> str:
    """Fingerprint of the files that the stages read; it changes when data lands."""
    return input_fingerprint(spark, [table_path(folder, t) for t in STAGE_TABLES], extra)


_OPEN: dict = {}


def stages_for(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> Stages:
    """The job's stages for one session, folder and settings, built once per state of the input
    files and then shared.

    Queries of the same run reuse the written panel, curated panel and checkpoints instead of
    rebuilding them.
    """
    key = (id(spark), spark.sparkContext.applicationId, folder.rstrip("/"), settings)
    state = stage_inputs(spark, folder)
    if key not in _OPEN or _OPEN[key][0] != state:
        _OPEN[key] = (state, Stages(spark, folder, settings))
    return _OPEN[key][1]
