"""Tables that a job writes to the shared checkpoint folder and reads back.

A written table cuts the lineage: what is lost with an executor is read again instead of
computed again, and a plan that is used twice runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundcast.session import remove_own_folder, run_path


class Written:
    """A DataFrame written once by this run; ``drop`` deletes the files when no later step
    reads them."""

    def __init__(self, rows: DataFrame, name: str):
        self.spark = rows.sparkSession
        self.path = run_path(self.spark, name)
        rows.write.parquet(self.path)
        self.rows = self.spark.read.schema(rows.schema).parquet(self.path)

    def drop(self) -> None:
        remove_own_folder(self.spark, self.path)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written and read back."""
    return Written(rows, name).rows
