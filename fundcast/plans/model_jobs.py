"""Training and model-report jobs over the landed tables.

Preprocessing facts (medians, vocabularies, feature vectors) are recomputed from the stages;
everything else asks :class:`modelling.TrainedModels` for just the models and scores it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.functions.keys import model_key as model_key_expr
from fundcast.operators import features as feat
from fundcast.operators import reports
from fundcast.operators import training as tr
from fundcast.plans import modelling
from fundcast.plans.modelling import trained_models
from fundcast.plans.stages import stages_for
from fundcast.sources.model_store import ModelStore

GROUP = ["segment", "variant"]


def model_key(spark: SparkSession, folder: str) -> DataFrame:
    groups = stages_for(spark, folder).samples.select(*GROUP).distinct()
    return groups.select(*GROUP, model_key_expr("segment", "variant").alias("model_key"))


def _train_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    st = stages_for(spark, folder)
    return st.split.where(F.col("split") == "train"), st.feature_spec


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    train, spec = _train_rows(spark, folder)
    return tr.impute_medians(train, spec, GROUP, method="exact")


def impute_median_approx(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    train, spec = _train_rows(spark, folder)
    return tr.impute_medians(train, spec, GROUP, method="approx", rank_error=settings.median_rank_error)


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    train, spec = _train_rows(spark, folder)
    return tr.one_hot_categories(train, spec, GROUP)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    split = stages_for(spark, folder).split
    inputs = modelling.model_inputs(*_train_rows(spark, folder), GROUP)
    return tr.assemble_features(split, inputs, GROUP).select(
        "variant", "segment", "ticker", "month", "split", "features", F.col("dy_target").alias("label")
    )


def train_all(spark: SparkSession, folder: str) -> DataFrame:
    """Train every model and save the whole store; its catalogue."""
    return trained_models(spark, folder).train_all().select(*modelling.CATALOG_COLUMNS)


def train_segment_forests(spark: SparkSession, folder: str) -> DataFrame:
    return trained_models(spark, folder).catalog().where(F.col("segment").isNotNull()).select(*modelling.CATALOG_COLUMNS)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    return trained_models(spark, folder).cross_validation


def train_pooled_model(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled model's row counts and feature lists, and its R² on the rows it was fitted on."""
    models = trained_models(spark, folder)
    r2 = [facts["r2"] for facts in models.pooled_model.values()]
    return models.pooled_card.select(
        F.lit(modelling.POOLED).alias("model_key"), F.col("n_train").alias("n_rows"), "num_cols", "cat_cols", F.round(F.lit(r2[0] if r2 else None).cast("double"), 4).alias("train_r2")
    )


def load_model_store(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's models and whether each one loads from the store."""
    models = trained_models(spark, folder)
    store = ModelStore(spark, models.store.path)  # knows no model from memory
    loaded = list(store.load_models(models.entries))
    return models.routes.select("model_key", "segment", "variant", "algorithm", F.col("model_id").isin(loaded).alias("loaded"))


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trained_models(spark, folder).summary()


def variant_delta(spark: SparkSession, folder: str) -> DataFrame:
    return reports.variant_delta(trained_models(spark, folder).catalog(validated=False))


def model_health(spark: SparkSession, folder: str) -> DataFrame:
    models = trained_models(spark, folder)
    return reports.model_health(models.catalog(), stages_for(spark, folder).rules, models.summary())


def segment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_catalog(stages_for(spark, folder).rules, trained_models(spark, folder).catalog(validated=False))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    models = trained_models(spark, folder)
    sources = {key: tr.Recipe.from_facts(facts).sources for key, facts in models.segment_models.items()}
    return reports.feature_importance(spark, models.routes, sources, models.store.load_models(models.segment_models))


def compare_modelling_strategies(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Mean test R² over segments of a pooled forest, a pooled forest on per-fund z-scores and the
    segments' own forests, all scored on the same rows."""
    models = trained_models(spark, folder, settings)
    st = models.stages
    cuts = models.segment_cards.where(F.col("variant") == settings.full_variant).select("segment", "cut_day", "model_id")
    role = F.when(F.unix_date("month") < F.col("cut_day"), F.lit("train")).otherwise(F.lit("test"))
    rows = feat.complete_samples(st.fund_lags).join(F.broadcast(cuts), "segment").withColumns({"split": role, "_group": F.lit(modelling.POOLED)})
    rows = feat.standardized(rows, ["_group"]).checkpoint(eager=True)
    test = rows.where("split = 'test'")

    def pooled(rows: DataFrame) -> DataFrame:
        train = rows.where("split = 'train'")
        recipe = tr.Recipe.of(modelling.model_inputs(train, modelling.pooled_spec(spark), ["_group"]).first())
        model, _ = modelling.fit_and_test(tr.fit_forest, recipe, train, None, train.count(), settings, min_leaf=settings.pooled_min_leaf)
        return tr.predict(model, rows.where("split = 'test'").withColumn("features", recipe.features))

    own = [
        tr.predict(model, test.where(F.col("model_id") == key).withColumn("features", tr.Recipe.from_facts(models.segment_models[key]).features))
        for key, model in models.store.load_models(models.segment_models).items()
    ]
    scored = {
        "pooled": pooled(rows),
        "pooled_zscore": pooled(feat.use_standardized(rows)).withColumns({"prediction": feat.raw_scale("prediction"), "dy_target": F.col("raw_target")}),
        "per_segment": reduce(DataFrame.unionByName, own),
    }
    means = [
        tr.regression_metrics(part, ["segment"], label="dy_target", rounded=False).where(F.col("r2").isNotNull())
        .agg(F.count(F.lit(1)).alias("n_segments"), F.round(F.avg("r2"), 4).alias("mean_r2")).select(F.lit(name).alias("strategy"), "n_segments", "mean_r2")
        for name, part in scored.items()
    ]
    return reduce(DataFrame.unionByName, means)
