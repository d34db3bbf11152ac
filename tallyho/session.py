"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tallyho")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without that setting gets a private temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyho-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a fresh folder for this run under the shared folder."""
    if out:
        return out.rstrip("/")
    return f"{shared_dir(spark)}/tallyho-out/{job}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module) -> None:
    """Send a module's functions to Python workers by value, so tasks that run
    them (``mapInArrow`` bodies) work on executors without this package
    installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
