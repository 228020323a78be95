"""The model store: trained models, their scores and the tables that serving needs.

Every part is saved by itself, in a new folder, and counts only when a small file that names
it is published. So a run that stops leaves all finished parts to the next one, a reader never
meets a half-written part, and sessions that train the same models at once share the work
instead of damaging each other's files. If two sessions finish the same part, all readers take
the same one of the two.

Layout under the store's folder:

- ``tables/``, ``models/``  the parts, each in a folder of its own
- ``published/<kind>/``     one line of JSON per finished part: its key, folder and facts

Facts are model-sized: metrics, feature names, medians and categories. Rows are never in them.
"""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.operators.forests import load_model, model_kind
from fundcast.sources.staging import stage_partitioned

#: Parts that a session works on before it looks again for those that other sessions finished,
#: as a multiple of its workers.
_LOOK_AGAIN = 4


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables: dict[str, DataFrame] = {}
        self._models: dict[str, object] = {}

    # -- published parts -------------------------------------------------------------------
    def published(self, kind: str) -> dict[str, dict]:
        """Facts of every finished part of ``kind`` by its key."""
        try:
            lines = self.spark.read.text(f"{self.path}/published/{kind}/*").collect()
        except Exception as exc:  # nothing of this kind yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return {}
        parts = sorted((json.loads(line.value) for line in lines), key=lambda part: part["part"], reverse=True)
        return {part["key"]: part for part in parts}

    def publish(self, kind: str, key: str, part: str, facts: dict) -> dict:
        entry = {**facts, "key": key, "part": part}
        self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(entry)).alias("value")).write.text(f"{self.path}/published/{kind}/{part}")
        return entry

    # -- tables ------------------------------------------------------------------------------
    def table(self, name: str, build: Callable[[], DataFrame], by: Sequence[str] = (), order: Sequence[str] = ()) -> DataFrame:
        """The saved table ``name``, built and saved if it isn't there; with ``by``, it is
        partitioned by these columns, so that a reader of one group reads only its files."""
        if name not in self._tables:
            entry = self.published(f"tables/{name}").get(name)
            if entry is None:
                part = uuid.uuid4().hex
                folder, rows = f"{self.path}/tables/{name}/{part}", build()
                if by:
                    stage_partitioned(rows, by, order, name, folder)
                else:
                    rows.write.parquet(folder)
                entry = self.publish(f"tables/{name}", name, part, {"folder": folder, "schema": rows.schema.jsonValue()})
            schema = T.StructType.fromJson(entry["schema"])
            self._tables[name] = self.spark.read.schema(schema).parquet(entry["folder"]).select(*schema.names)
        return self._tables[name]

    # -- models ------------------------------------------------------------------------------
    def save_model(self, family: str, key: str, model: object | None, facts: dict) -> dict:
        """Save a fitted model (or only facts about it, when it is None) and publish it."""
        part = uuid.uuid4().hex
        if model is not None:
            folder = f"{self.path}/models/{family}/{part}"
            model.write().save(folder)
            self._models[folder] = model
            facts = {**facts, "folder": folder, "kind": model_kind(model)}
        return self.publish(f"models/{family}", key, part, facts)

    def model(self, entry: dict) -> object | None:
        """The fitted model of a published part: the one in memory, or loaded from its folder."""
        folder = entry.get("folder")
        if folder is not None and folder not in self._models:
            self._models[folder] = load_model(entry["kind"], folder)
        return self._models.get(folder)

    def fit_missing(self, family: str, jobs: dict[str, Callable[[], tuple[object | None, dict]]], workers: int | None = None, failed: dict | None = None) -> dict[str, dict]:
        """Facts of all ``jobs`` by key; only those that nobody has finished are run.

        A job returns a fitted model (or None) and facts. Its result is published at once. When
        a job fails, the others are finished first; then the error is raised, or kept in
        ``failed`` under the job's key if that is given.
        """
        # Each fit is distributed but short, so several at once keep the cluster busy.
        workers = workers or min(32, max(4, self.spark.sparkContext.defaultParallelism))
        errors: dict[str, Exception] = {} if failed is None else failed
        done = self.published(f"models/{family}")
        pending = [key for key in jobs if key not in done]
        random.shuffle(pending)  # sessions that train the same models begin with different ones

        def run(key: str) -> None:
            try:
                done[key] = self.save_model(family, key, *jobs[key]())
            except Exception as exc:
                errors[key] = exc

        with ThreadPoolExecutor(max_workers=workers) as pool:
            while pending:
                now, pending = pending[: _LOOK_AGAIN * workers], pending[_LOOK_AGAIN * workers :]
                list(pool.map(run, now))
                if pending:
                    done = {**done, **self.published(f"models/{family}")}
                    pending = [key for key in pending if key not in done]
        if errors and failed is None:
            key, error = next(iter(errors.items()))
            raise RuntimeError(f"fitting {key} of {family} failed") from error
        return {key: done[key] for key in jobs if key in done}

    def load_models(self, entries: dict[str, dict]) -> dict[str, object]:
        """The fitted models of published parts, loaded side by side."""
        with ThreadPoolExecutor(max_workers=max(1, min(16, len(entries)))) as pool:
            models = pool.map(partial(self.model), entries.values())
            return {key: model for key, model in zip(entries, models) if model is not None}
