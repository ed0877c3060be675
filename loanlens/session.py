"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic (a division
# by zero fails the job), adaptive execution with skew-join splitting.  Tables
# partitioned by month are written with one open file per month, since sorting
# by month would hold all rows of a task in memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


# The folder that holds this package, for Python workers on the same machine.
PACKAGE_PARENT = str(Path(__file__).resolve().parents[1])


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)
    return share_package(spark)


def share_package(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package from where the session imported it.

    Executors on other machines need it installed or sent with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    if PACKAGE_PARENT not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [PACKAGE_PARENT, environment.get("PYTHONPATH")]))
    return spark


def local_session(cores: int = 8, app_name: str = "loanlens") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.PYTHONPATH", PACKAGE_PARENT)
    )
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """URI of the folder that the driver and all executors share.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset, a
    session on a single machine gets a new folder there; a cluster gets an
    error, because its executors could not read each other's files.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = Path(tempfile.gettempdir(), f"loanlens-{uuid.uuid4().hex}").as_uri()
        context.setCheckpointDir(root)
    return root if ":" in root else _qualified(spark, root)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the session's default file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()


def run_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder under the shared root that no other run uses."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared root and read back, for plans that use it several times.

    Each use then reads only the columns it needs, and a lost executor costs no
    more than reading them again.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
