"""Tables written once and read back partitioned by a group key.

Jobs that run one step per group (one forest per segment, one scoring pass per model)
write their input once, partitioned by the group columns, so each group's step reads only
its own folders, and the plan behind the input runs once rather than once per group. The
written table also cuts the lineage: a lost executor recomputes from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundcast.session import run_path


def stage_partitioned(rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` partitioned by ``by`` and read them back with the same schema.

    The rows are range-partitioned on ``by`` then ``order`` first: the partitioner samples
    the whole key, so a group holding a large share of the rows is cut across many tasks,
    small groups share one, and the number of files stays near the partition count plus
    the number of groups.
    """
    spark = rows.sparkSession
    path = path or run_path(spark, name)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(n, *by, *order).write.partitionBy(*by).parquet(path)
    # The declared schema keeps the group columns' types whatever their values look like.
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
