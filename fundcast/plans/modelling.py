"""The trained models of one state of the landed tables, each made when it is first asked for.

Per-group facts (feature lists, medians, categories, cuts) are computed for all groups at once as
DataFrames. Only the short list of groups reaches the driver, which then launches one distributed
fit per group from a small thread pool. Every model, every score of a validation fold and every
table is saved by itself as soon as it is ready, so a job waits only for what it returns, and a run
that stops is carried on by the next one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.functions.keys import model_id, model_id_text, model_key
from fundcast.operators import features as feat
from fundcast.operators import training as tr
from fundcast.plans.stages import Stages, stage_inputs, stages_for
from fundcast.session import work_path
from fundcast.sources.model_store import ModelStore

#: Part of a store's fingerprint: raise it when training gives other models for the same inputs.
STORE_VERSION = 5
GROUP = ["segment", "variant"]
POOLED = "pooled"
POOLED_FEATURES = (["dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1"], ["segment", "fund_type"])

CATALOG_COLUMNS = [
    "segment", "variant", "algorithm", "model_key", "is_best", "num_cols", "cat_cols",
    "n_train", "n_test", "n_funds", "r2", "mae", "mape", "cv_r2",
]


def key_of(*values) -> str:
    """The key of a part of the store, as text."""
    return json.dumps(values, ensure_ascii=False, default=str)


def equals(**values) -> Column:
    """Rows whose columns have exactly these values."""
    return reduce(and_, (F.col(c) == F.lit(v) for c, v in values.items()))


def fit_and_test(
    fit: Callable, recipe: tr.Recipe, train: DataFrame, test: DataFrame | None, n_rows: int, settings: Settings,
    label: str = "dy_target", min_leaf: int | None = None, prediction: Column | None = None, truth: str | None = None,
    extra: Mapping[str, Column] | None = None,
) -> tuple[object, dict]:
    """A model fitted on ``train`` and its unrounded metrics on ``test``.

    ``prediction`` turns the model's own output into what is compared with the column ``truth``
    (the label by default). ``extra`` names further aggregates over the scored rows.
    """
    if not recipe.sources or n_rows == 0:
        raise tr.NothingToFit("no usable features or training rows")
    model = fit(train.select("ticker", "month", F.col(label).alias("label"), recipe.features.alias("features")), len(recipe.sources), settings, min_leaf, n_rows)
    facts = recipe.facts()
    if test is not None:
        scored = tr.predict(model, test.withColumn("features", recipe.features))
        scored = scored if prediction is None else scored.withColumn("prediction", prediction)
        facts |= tr.regression_metrics(scored, [], label=truth or label, rounded=False, extra=extra).first().asDict()
    return model, facts


def model_inputs(train_rows: DataFrame, spec: DataFrame, by: list[str]) -> DataFrame:
    """Medians and categories of every group, learnt from its training rows only."""
    return tr.model_inputs(spec, tr.impute_medians(train_rows, spec, by), tr.one_hot_categories(train_rows, spec, by), by)


def pooled_spec(spark: SparkSession, by: str = "_group") -> DataFrame:
    return spark.createDataFrame([(POOLED, *POOLED_FEATURES)], f"{by} string, num_cols array<string>, cat_cols array<string>")


class TrainedModels:
    """Models, scores and serving tables for one folder of landed tables and one set of settings."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT, path: str | None = None):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        inputs = stage_inputs(spark, folder, {"settings": repr(settings), "version": STORE_VERSION})
        self.store = ModelStore(spark, path or work_path(spark, "store", inputs))

    @cached_property
    def stages(self) -> Stages:
        return stages_for(self.spark, self.folder, self.settings)

    # -- tables that need no fitted model ------------------------------------------------------
    @cached_property
    def stats(self) -> DataFrame:
        return self.store.table("stats", lambda: self.stages.stats)

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.store.table("snapshot", lambda: self.stages.snapshot)

    @cached_property
    def fund_total(self) -> DataFrame:
        """One row: distinct funds of the training scope."""
        return self.store.table("fund_total", lambda: self.stages.scoped.agg(F.count_distinct("ticker").alias("n_funds_total")))

    @cached_property
    def samples(self) -> DataFrame:
        """Split samples with their position, partitioned by group: every fit reads only its own."""
        return self.store.table("samples", lambda: self.stages.positioned_split, GROUP, ["ticker", "month"])

    @cached_property
    def segment_cards(self) -> DataFrame:
        """One row per segment model: identity, features with medians and categories, and counts."""

        def build() -> DataFrame:
            split, spec = self.stages.split, self.stages.feature_spec.checkpoint(eager=True)
            counts = feat.split_report(split).select(*GROUP, "cut_day", F.col("train_rows").alias("n_train"), F.col("test_rows").alias("n_test"))
            funds = self.stages.scoped.groupBy("segment").agg(F.count_distinct("ticker").alias("n_funds"))
            algorithm = F.lit(self.settings.algorithm)
            return (
                model_inputs(split.where(F.col("split") == "train"), spec, GROUP).join(counts, GROUP).join(funds, "segment", "left")
                .withColumns({"algorithm": algorithm, "model_key": model_key(*GROUP), "model_id": model_id(*GROUP, algorithm)})
                .coalesce(1)
            )

        return self.store.table("segment_cards", build)

    @cached_property
    def pooled_card(self) -> DataFrame:
        """The pooled model's features and row count; no row when there is nothing to learn from."""

        def build() -> DataFrame:
            rows = self.pooled_rows
            n = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n_train"))
            return model_inputs(rows, pooled_spec(self.spark), ["_group"]).join(n, "_group").drop("_group").coalesce(1)

        return self.store.table("pooled_card", build)

    @property
    def pooled_rows(self) -> DataFrame:
        return feat.complete_samples(self.stages.fund_lags).withColumn("_group", F.lit(POOLED))

    @cached_property
    def routes(self) -> DataFrame:
        """The catalogue without metrics: which models there are, known before any is fitted."""
        segments = self.segment_cards.withColumn("is_best", F.col("n_train") > 0)
        pooled = self.pooled_card.withColumns({
            "segment": F.lit(None).cast("string"), "variant": F.lit(None).cast("string"), "algorithm": F.lit(self.settings.algorithm),
            "model_key": F.lit(POOLED), "model_id": F.lit(POOLED), "is_best": F.lit(True), "n_test": F.lit(0).cast("long"), "n_funds": F.lit(None).cast("long"),
        })
        columns = [*CATALOG_COLUMNS[:10], "model_id"]
        return segments.select(*columns).unionByName(pooled.select(*columns))

    # -- fitted models ---------------------------------------------------------------------------
    @cached_property
    def segment_models(self) -> dict[str, dict]:
        """Facts and test metrics of every segment model by identity, fitting those that are missing."""
        return self.candidates(self.settings.algorithm, tr.fit_forest)

    def candidates(self, algorithm: str, fit: Callable) -> dict[str, dict]:
        """The same for any algorithm; ``fit`` is called like :func:`training.fit_forest`."""
        jobs = {}
        for card in self.segment_cards.where("n_train > 0").collect():
            rows = self.samples.where(equals(segment=card.segment, variant=card.variant))
            jobs[model_id_text(card.segment, card.variant, algorithm)] = partial(
                fit_and_test, fit, tr.Recipe.of(card), rows.where("split = 'train'"), rows.where("split = 'test'"), card.n_train, self.settings
            )
        return self.store.fit_missing(f"segments/{algorithm}", jobs)

    @cached_property
    def pooled_model(self) -> dict[str, dict]:
        """The fallback forest on all complete samples, with its metrics on these same rows."""
        rows = self.pooled_rows if POOLED not in self.store.published("models/pooled") else None
        jobs = {
            POOLED: partial(fit_and_test, tr.fit_forest, tr.Recipe.of(card), rows, rows, card.n_train, self.settings, min_leaf=self.settings.pooled_min_leaf)
            for card in self.pooled_card.collect()
        }
        return self.store.fit_missing("pooled", jobs)

    @cached_property
    def fold_scores(self) -> DataFrame:
        """R² of every validation fold: each refits medians, categories and forest on the rows before it."""
        found, failed = {}, {}
        bounds = self.store.table("fold_bounds", lambda: feat.fold_bounds(self.samples.where("split = 'train'"), self.settings).coalesce(1))
        by = [*GROUP, "fold"]

        def build() -> DataFrame:
            spec = bounds.select(*by).join(self.segment_cards.select(*GROUP, "num_cols", "cat_cols"), GROUP)
            earlier = self.samples.where("split = 'train'").join(F.broadcast(bounds.select(*by, "start")), GROUP).where(F.col("_pos") < F.col("start"))
            return model_inputs(earlier, spec, by).join(bounds, by).coalesce(1)

        jobs = {}
        for fold in self.store.table("fold_cards", build).collect():
            rows = self.samples.where(equals(segment=fold.segment, variant=fold.variant, split="train"))
            train, test = rows.where(F.col("_pos") < fold.start), rows.where(F.col("_pos").between(fold.start, fold.end))
            found[key := key_of(fold.segment, fold.variant, fold.fold)] = (fold.segment, fold.variant)
            jobs[key] = partial(score_only, partial(fit_and_test, tr.fit_forest, tr.Recipe.of(fold), train, test, fold.start, self.settings))
        scores = self.store.fit_missing("folds", jobs, failed=failed)
        return self.spark.createDataFrame([(*found[k], scores.get(k, {}).get("r2")) for k in found], "segment string, variant string, r2 double")

    @cached_property
    def cross_validation(self) -> DataFrame:
        """Mean R² over the folds of each group; NULL and no folds when it has too few rows or one fails."""
        s = self.settings
        mean = self.fold_scores.groupBy(*GROUP).agg(F.avg("r2").alias("_mean"), F.count("r2").alias("_scored"))
        scored = F.col("_scored") == s.cv_folds
        return self.segment_cards.select(*GROUP).join(F.broadcast(mean), GROUP, "left").select(
            *GROUP, F.when(scored, s.cv_folds).otherwise(0).cast("int").alias("folds"), F.when(scored, F.round("_mean", 4)).alias("cv_r2")
        )

    def catalog(self, validated: bool = True) -> DataFrame:
        """One row per model with its metrics. Without ``validated``, ``cv_r2`` is NULL and no fold is fitted."""
        tested = self.spark.createDataFrame(
            [(key, m["r2"], m["mae"], m["mape"]) for key, m in self.segment_models.items()], "model_id string, r2 double, mae double, mape double"
        ).select("model_id", F.round("r2", 4).alias("r2"), F.round("mae", 6).alias("mae"), F.round("mape", 2).alias("mape"))
        cv = self.cross_validation.drop("folds") if validated else self.segment_cards.select(*GROUP, F.lit(None).cast("double").alias("cv_r2"))
        return self.routes.join(F.broadcast(tested), "model_id", "left").join(F.broadcast(cv), GROUP, "left").select(*CATALOG_COLUMNS, "model_id")

    def summary(self) -> DataFrame:
        return training_summary(self.catalog(validated=False), self.fund_total, self.settings)

    def train_all(self) -> DataFrame:
        """Train and save whatever is missing; the complete catalogue."""
        _ = self.stats, self.snapshot, self.pooled_model
        self.store.table("summary", lambda: self.summary().coalesce(1))
        return self.store.table("catalog", lambda: self.catalog().coalesce(1))

    @cached_property
    def entries(self) -> dict[str, dict]:
        """Facts of the segment models and the pooled one by identity."""
        return {**self.segment_models, **self.pooled_model}

    @cached_property
    def models(self) -> dict[str, object]:
        return self.store.load_models(self.entries)


def score_only(job: Callable) -> tuple[None, dict]:
    """Facts of a fit whose model nobody needs."""
    return None, job()[1]


def training_summary(catalog: DataFrame, fund_total: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per variant: segment models with r2 above -999 and the mean of their stored r2."""
    variants = catalog.sparkSession.createDataFrame([(settings.full_variant,), (settings.ex_variant,)], "variant string")
    per = catalog.where(F.col("segment").isNotNull() & (F.col("r2") > -999)).groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_models"), F.round(F.avg("r2"), 4).alias("mean_r2")
    )
    return variants.join(per, "variant", "left").crossJoin(fund_total).select(
        "variant", F.coalesce("n_models", F.lit(0)).cast("long").alias("n_models"), "mean_r2", "n_funds_total"
    )


_OPEN: dict = {}


def trained_models(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> TrainedModels:
    """The models trained on exactly these inputs and settings, shared by all jobs of a session."""
    models = TrainedModels(spark, folder, settings)
    return _OPEN.setdefault((spark.sparkContext.applicationId, models.store.path), models)
