"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Trip times carry no zone and mean UTC wall-clock time; date and hour
    keys are only right when the session zone is UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, used for stored tables and state.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    local = tempfile.mkdtemp(prefix="farelane-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one run.

    Nothing is created here: Spark's writers create folders on first write,
    whatever the file system behind the URI.
    """
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
