"""The partitioned staging table reads back exactly what was written."""

import os

from pyspark.sql import functions as F

from fundcast.sources.staging import stage_partitioned


def test_round_trip_keeps_rows_types_and_order_of_columns(spark, scratch):
    rows = [
        ("a", 1, 0.5, [1.0, 2.0]),
        ("a", 1, 0.5, [1.0, 2.0]),  # a repeated row stays twice
        ("007", 2, None, []),  # a key that looks like a number stays a string
        (None, 3, -1.0, None),  # a NULL key has its own folder
        ("b c/d", 4, float("nan"), [0.0]),  # a key that needs escaping in a path
    ]
    df = spark.createDataFrame(rows, "key string, id int, value double, feats array<double>")
    staged = stage_partitioned(df, ["key"], ["id"], "staging_test", path=os.path.join(scratch, "staged"))
    assert staged.schema == df.schema
    assert sorted(map(repr, staged.collect())) == sorted(map(repr, df.collect()))
    assert staged.where(F.col("key") == "007").count() == 1
    assert staged.where(F.col("key").isNull()).count() == 1
