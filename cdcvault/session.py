"""Spark session settings and scratch folders.

Jobs keep intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors and survives the
loss of one.  Only when no such folder is configured (a local session, as in
tests) is a private temporary folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

# Settings the loads rely on: UTC session time, adaptive execution with skew
# splitting, and ANSI casts (a bad cast raises instead of giving NULL).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


class NoSharedFolder(RuntimeError):
    """A cluster session names no shared folder for intermediate tables."""


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def drops_shuffles(job: Callable) -> Callable:
    """Make ``job(spark, ...)`` remove the shuffle files of each of its queries as soon as that query ends.

    Spark otherwise keeps them until the driver collects garbage, so a job of many writes fills the disks with files
    that nothing reads again.  Only for jobs that run no DataFrame twice.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **options):
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return job(spark, *args, **options)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)

    return run


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cdcvault") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one only for a local session that has none.

    On a cluster a folder of the driver's machine would be out of the executors' reach, so a
    missing setting is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|\Z)", spark.sparkContext.master):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="cdcvault-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
