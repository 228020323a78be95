"""Where jobs keep the tables they write: under the cluster's shared checkpoint folder.

The folder named by ``spark.checkpoint.dir`` is reachable from every executor, so it holds
checkpoints, per-run tables and the model store. Only a local session with no such setting
falls back to a folder under the machine's temporary directory, shared by local runs so
that a model store trained on the same inputs is reused.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; sets the context's checkpoint folder if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = os.path.join(tempfile.gettempdir(), "fundcast-local")
        os.makedirs(root, exist_ok=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), "fundcast", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's table, so concurrent runs never share files."""
    return work_path(spark, "runs", uuid.uuid4().hex, name)


def input_fingerprint(spark: SparkSession, paths: list[str], extra: dict | None = None) -> str:
    """Hash of the input files' names, sizes and modification times (not their content)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", F.col("modificationTime").cast("string").alias("mtime"))
        .orderBy("path")
        .collect()
    )
    payload = json.dumps([[r.path, r.length, r.mtime] for r in listing] + [extra or {}], sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run (never a
    folder named by an argument, a setting or the data), through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
