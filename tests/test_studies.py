"""Other ways to train and test the segment models, with few trees on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from fundcast.config import DEFAULT
from fundcast.operators import features as feat
from tests.conftest import data_root

SMALL = DEFAULT.with_(num_trees=5, boosting_rounds=3)


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


def test_standardised_rows_ignore_later_rows(spark):
    rows = spark.createDataFrame(
        [("A", "train", 1.0), ("A", "train", 3.0), ("A", "test", 900.0), ("B", "test", 7.0), ("C", "train", 2.0), ("C", "train", 2.0)], "ticker string, split string, dy double"
    ).select("*", F.lit("g").alias("g"), *[F.lit(5.0).alias(c) for c in feat.STANDARDIZED])
    got = {r.ticker: (r.dy_mean, r.dy_std, r.z_dy_lag1) for r in feat.standardized(rows, ["g"]).collect()}
    assert got == {"A": (2.0, pytest.approx(2**0.5), pytest.approx(3 / 2**0.5)), "B": (0.0, 1.0, 5.0), "C": (2.0, 1.0, 3.0)}
