"""Structured Streaming jobs: history ingest and request scoring as data lands.

Both read a landing folder (or glob) of Parquet files as a stream and append to a Parquet
table. Progress lives in a checkpoint folder, so a stopped job resumes where it left off:

- history ingest uses the file sink, whose commit log makes each micro-batch land exactly
  once;
- request scoring runs the batch scoring of each micro-batch in ``foreachBatch`` and writes
  it to a folder named by the batch id, replacing that folder; a batch replayed after a
  crash therefore overwrites its own earlier output instead of doubling it.

Rows are scored one by one against the fixed model store, so a request's prediction never
depends on which batch it arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcast.sources.landed import read_indicator_history
from fundcast.sources.tables import SCHEMAS


def _source(spark: SparkSession, landing: tuple[str, str | None], table: str, max_files: int | None) -> DataFrame:
    folder, pattern = landing
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def ingest_history(spark: SparkSession, landing: tuple[str, str | None], table_path: str, checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Parse landed history files into the observations table at ``table_path``.

    With ``available_now`` the query processes everything present and stops; otherwise it
    keeps running and the caller owns the returned query.
    """
    parsed = read_indicator_history(_source(spark, landing, "indicator_history", max_files))
    writer = parsed.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint).outputMode("append")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """The observations table written by :func:`ingest_history` (only committed files)."""
    return spark.read.parquet(table_path)


def score_requests_stream(
    spark: SparkSession,
    landing: tuple[str, str | None],
    table_path: str,
    checkpoint: str,
    score_batch,
    max_files: int | None = None,
    available_now: bool = True,
    after_write=None,
):
    """Score landed request files with ``score_batch(requests_df) -> predictions_df`` and
    append the predictions under ``table_path/batch=<id>``; ``after_write()`` (if given)
    runs once each batch's predictions are written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = score_batch(batch)
        out.write.mode("overwrite").parquet(f"{table_path}/batch={int(batch_id)}")
        if after_write is not None:
            after_write()

    stream = _source(spark, landing, "forecast_requests", max_files)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("batch")


def landing_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Folder and file-name filter of a landed table: ``<table>.parquet`` is one file, or a folder
    whose part files are all read."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, None) if files.getFileStatus(target).isDirectory() else (folder.rstrip("/"), f"{table}.parquet")
