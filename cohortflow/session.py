"""Session helpers and the shared work folder.

Jobs that write tables (normalized tables, cohorts, CSV outputs, stream state)
put them under the session's checkpoint folder, ``spark.checkpoint.dir``. On a
cluster that setting names shared storage, so a lost executor or a restarted
job finds the data again. The folder is read from the session; it is never
invented here.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "cohortflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with adaptive execution and UTC time on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    return root.rstrip("/")


def use_configured_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``DataFrame.checkpoint`` at ``spark.checkpoint.dir`` when only the conf is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    use_configured_checkpoint_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/cohortflow/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
