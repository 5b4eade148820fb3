"""Spark session settings and the shared storage folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall-clock timestamps and adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerloom", shared_folder: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on; for local runs and tests.

    Jobs write below ``shared_folder``, unless the cluster names a folder in ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if shared_folder and not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(shared_folder)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings on an existing session (time zone, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and stream progress below it, so every executor and a restarted
    driver see the same files. Raises when the session names no such folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/ledgerloom/{purpose}/{uuid.uuid4().hex}"
