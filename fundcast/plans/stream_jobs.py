"""Streaming jobs over a folder of landed tables, each run to completion in its own run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcast.config import DEFAULT, Settings
from fundcast.plans.modelling import trained_models
from fundcast.plans.serving_jobs import Serving, predict_next
from fundcast.session import remove_own_folder, run_path
from fundcast.streaming import jobs


def stream_history_ingest(spark: SparkSession, folder: str, table_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Ingest the landed history as a stream into an observations table and read it back.

    Rerunning with the same ``table_path`` and ``checkpoint`` resumes from the recorded
    progress: files already committed are not read again.
    """
    table_path = table_path or run_path(spark, "observations")
    checkpoint = checkpoint or table_path + "_checkpoint"
    jobs.ingest_history(spark, jobs.landing_files(spark, folder, "indicator_history"), table_path, checkpoint)
    return jobs.read_observations(spark, table_path)


def stream_forecast_requests(
    spark: SparkSession, folder: str, table_path: str | None = None, checkpoint: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Score landed requests as a stream with the trained models and read the predictions back."""
    models = trained_models(spark, folder, settings)
    table_path = table_path or run_path(spark, "predictions")
    checkpoint = checkpoint or table_path + "_checkpoint"

    # Each micro-batch stages its routed requests in a folder of its own, removed once the
    # batch's predictions are written (batches run one at a time).
    staging: list[str] = []

    def score(batch: DataFrame) -> DataFrame:
        staging.append(run_path(spark, "stream_staging"))
        return predict_next(Serving(spark, folder, settings, models, batch), staging=staging[-1])

    def written() -> None:
        while staging:
            remove_own_folder(spark, staging.pop())

    jobs.score_requests_stream(
        spark, jobs.landing_files(spark, folder, "forecast_requests"), table_path, checkpoint, score, after_write=written
    )
    return jobs.read_predictions(spark, table_path)
