"""Run settings and session helpers."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def run_time(run_ts: datetime | None = None) -> datetime:
    """The run's load time: the given one, else now (UTC, whole seconds)."""
    if run_ts is not None:
        return run_ts
    return datetime.now(timezone.utc).replace(microsecond=0)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`); where none is set, a
    folder under the warehouse (shared storage on a cluster) is set and returned."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's state under the cluster's shared checkpoint folder.

    The folder named by `spark.checkpoint.dir` is used; where the session has none, a
    folder under the warehouse (which is shared storage on a cluster) is set as the
    checkpoint folder first.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/cellarflow/{job}/{uuid.uuid4().hex}"


def stored_once(frame: DataFrame, job: str) -> DataFrame:
    """The same rows, read from a fresh shared folder: several uses of them don't work them out again."""
    spark = frame.sparkSession
    folder = shared_state_dir(spark, job)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def build_session(master: str | None = None, app_name: str = "cellarflow") -> SparkSession:
    """A session with the settings the jobs rely on: UTC session time and AQE."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (builder
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .getOrCreate())
