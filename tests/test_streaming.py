"""Streams over landed tables, as one file and as a folder of part files."""

from __future__ import annotations

from fundcast.plans import panel_jobs
from fundcast.streaming import jobs
from tests.compare import spark_rows
from tests.conftest import data_root


def test_ingest_of_a_folder_of_files_resumes(spark, tmp_path):
    source = f"{data_root()}/sf0.001"
    history = spark.read.parquet(f"{source}/indicator_history.parquet")
    landed, table, checkpoint = (f"{tmp_path}/{x}" for x in ("landed", "table", "checkpoint"))
    first, second = (history.where(f"pmod(xxhash64(item_id), 2) = {k}") for k in (0, 1))
    first.repartition(3).write.parquet(f"{landed}/indicator_history.parquet")
    jobs.ingest_history(spark, jobs.landing_files(spark, landed, "indicator_history"), table, checkpoint, max_files=1)
    n = jobs.read_observations(spark, table).count()
    second.repartition(2).write.mode("append").parquet(f"{landed}/indicator_history.parquet")
    jobs.ingest_history(spark, jobs.landing_files(spark, landed, "indicator_history"), table, checkpoint)
    got = jobs.read_observations(spark, table)
    want = panel_jobs.read_indicator_history(spark, source)
    assert 0 < n < got.count()
    assert sorted(map(str, spark_rows(got.select(*want.columns)))) == sorted(map(str, spark_rows(want)))


def test_a_table_in_one_file(spark):
    source = f"{data_root()}/sf0.001"
    assert jobs.landing_files(spark, source, "indicator_history") == (source, "indicator_history.parquet")
