"""Tree ensembles whose Python objects stay cheap however many trees they have.

The library's ensemble models build one Python object per tree whenever their parameters are
listed, which happens at every fit, copy and load, one thread at a time. For 200 trees that
takes longer than growing a small forest. The models here build these objects only when
``trees`` is read.

Forests for many rows are grown by :mod:`tree_growing` and become models of the library as well,
which scores, saves and loads them.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyspark
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.session import remove_own_folder, run_path


class _Scoring:
    """Scoring with the column names set at the fit, in one call instead of one per parameter."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return DataFrame(self._java_obj.transform(dataset._jdf), dataset.sparkSession)


class ForestModel(_Scoring, RandomForestRegressionModel):
    @property
    def trees(self):
        return RandomForestRegressionModel(self._java_obj).trees


class BoostedModel(_Scoring, GBTRegressionModel):
    @property
    def trees(self):
        return GBTRegressionModel(self._java_obj).trees


class Forest(RandomForestRegressor):
    """A random forest regressor that returns a :class:`ForestModel`."""

    def _create_model(self, java_model):
        return ForestModel(java_model)


class BoostedTrees(GBTRegressor):
    """A boosted tree regressor that returns a :class:`BoostedModel`."""

    def _create_model(self, java_model):
        return BoostedModel(java_model)


#: Model classes by the name that a saved model is listed under.
MODELS = {
    "forest": (ForestModel, RandomForestRegressionModel),
    "boosted": (BoostedModel, GBTRegressionModel),
}


def model_kind(model) -> str:
    return next(kind for kind, (light, _) in MODELS.items() if isinstance(model, light))


def load_model(kind: str, path: str):
    """A saved model of ``kind``, without one Python object per tree."""
    light, plain = MODELS[kind]
    return light(plain.read()._jread.load(path))


def _described(kind: str, params: dict, **facts) -> str:
    """The line that describes a saved model."""
    params = {"paramMap": {"featuresCol": "_vec", "labelCol": "label", **params}, "defaultParamMap": {"predictionCol": "prediction", "leafCol": "", "impurity": "variance"}}
    name = {"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": 0, "sparkVersion": pyspark.__version__, "uid": f"{kind}_{uuid.uuid4().hex[:12]}"}
    return json.dumps({**name, **params, **facts})


def forest_of(spark: SparkSession, nodes: pa.Table, n_features: int) -> ForestModel:
    """The model with the trees of :func:`tree_growing.grow`, taken in as a saved model.

    It has no impurities of single nodes; neither predictions nor importances need them.
    """
    path, n_trees = run_path(spark, "forest"), nodes["tree"][-1].as_py() + 1
    number, none = F.col("rows"), F.lit(0.0)
    split = F.struct(
        F.col("feature").cast("int").alias("featureIndex"),
        F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        F.col("id").cast("int").alias("id"), "prediction", none.alias("impurity"), F.array(number, number * F.col("prediction"), none).alias("impurityStats"),
        number.cast("long").alias("rawCount"), "gain", F.col("left").cast("int").alias("leftChild"), F.col("right").cast("int").alias("rightChild"), split.alias("split"),
    )
    trees = spark.range(0, n_trees, 1, 1).select(F.col("id").cast("int").alias("_1"), F.lit(_described("DecisionTreeRegressionModel", {})).alias("_2"), F.lit(1.0).alias("_3"))
    try:
        spark.createDataFrame(nodes).coalesce(1).select(F.col("tree").cast("int").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
        trees.write.parquet(f"{path}/treesMetadata")
        about = _described("RandomForestRegressionModel", {"numTrees": n_trees}, numFeatures=n_features, numTrees=n_trees)
        spark.range(0, 1, 1, 1).select(F.lit(about).alias("value")).write.text(f"{path}/metadata")
        return load_model("forest", path)
    finally:
        remove_own_folder(spark, path)
