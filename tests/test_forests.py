"""Forests against the best possible single split, and how they spread over partitions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fundcast.config import Settings
from fundcast.operators import training as tr
from fundcast.operators.forests import forest_of, load_model
from fundcast.operators.tree_growing import Growth, grow

GROWTH = Growth(trees=40, depth=3, min_leaf=3, features_per_split=2, seed=42)


def rows(spark, n, parts):
    noise, kind = F.rand(1), F.col("id") % 4
    features = F.array(kind.cast("double"), noise, F.lit(1.0))
    return spark.range(0, n, 1, parts).select(features.alias("features"), F.when(kind < 2, 1.0).otherwise(5.0).alias("label"))


def scored(forest, data):
    return np.array([tuple(r) for r in forest.transform(data.withColumn("_vec", array_to_vector("features"))).select("label", "prediction").collect()]).T


def test_forest_finds_the_telling_feature(spark):
    data = rows(spark, 4000, 5)
    nodes = grow(data, 3, GROWTH)
    forest = forest_of(spark, nodes, 3)
    assert forest.getNumTrees == 40
    label, prediction = scored(forest, data)
    assert np.abs(label - prediction).mean() < 0.5 and prediction.min() >= 1 and prediction.max() <= 5
    importances = forest.featureImportances.toArray()
    assert importances[0] > 0.95 and importances[2] == 0 and importances.sum() == pytest.approx(1)
    # Every tree has its own sample, about as large as the rows; leaves keep their least size.
    table = nodes.to_pandas()
    roots = table[table.id == 0].rows
    assert len(set(roots)) > 20 and abs(roots.mean() - 4000) < 60
    assert table.rows.min() >= 3
    assert table.equals(grow(data, 3, GROWTH).to_pandas())


def test_no_pass_sends_rows_to_one_place(spark):
    """What the partitions send is as large as the forest, not as the rows."""
    sent = {n: grow(rows(spark, n, 4), 3, GROWTH).nbytes for n in (2000, 40_000)}
    assert sent[40_000] < 2 * sent[2000]


def test_forest_of_equal_rows_is_their_mean(spark):
    equal = spark.createDataFrame([([1.0, 2.0], 3.0)] * 6 + [([1.0, 2.0], 6.0)] * 3, "features array<double>, label double")
    assert set(scored(forest_of(spark, grow(equal, 2, GROWTH), 2), equal)[1]) == {4.0}
    same_label = spark.createDataFrame([([float(i), 2.0], 0.1) for i in range(30)], "features array<double>, label double")
    nodes = grow(same_label, 2, GROWTH).to_pandas()
    assert len(nodes) == 40 and np.allclose(nodes.prediction, 0.1)


def test_large_and_small_fits_agree_and_can_be_saved(spark, scratch):
    data = rows(spark, 600, 3).withColumns({"ticker": F.lit("A"), "month": F.monotonically_increasing_id()})
    means = []
    for small in (0, 1000):
        settings = Settings(num_trees=20, max_depth=3, small_fit_rows=small)
        model = tr.fit_forest(data, 3, settings, n_rows=600)
        path = f"{scratch}/forest-{small}"
        model.write().save(path)
        label, prediction = scored(model, data)
        assert (scored(load_model("forest", path), data)[1] == prediction).all()
        means.append(np.abs(label - prediction).mean())
    assert max(means) < 0.5
