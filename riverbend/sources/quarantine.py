"""Rejected rows of a load, stored so that they can be inspected, repaired and loaded again."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import job_dir

LOG = logging.getLogger(__name__)


def store_quarantine(rejected: DataFrame, job: str, path: str | None = None) -> str:
    """Append rejected rows to the Parquet folder ``path`` and return it.

    Without a ``path`` they go to a fresh folder of ``job`` below the shared checkpoint folder.
    """
    path = path or job_dir(rejected.sparkSession, f"{job}-quarantine")
    rejected.write.mode("append").parquet(path)
    LOG.info("rejected rows of %s are in %s", job, path)
    return path


# The one form that rejected records of all loads share.
REJECTED_SCHEMA = "input string, id long, rec_no int, record string"


def replace_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Store ``rejected`` as the current content of the quarantine at ``path`` and read it back.

    Every run has a folder of its own and readers take the latest, so a reader never sees half a
    run, and earlier runs stay until somebody removes them.
    """
    run = time.time_ns() // 1000
    rejected.write.parquet(f"{path}/run={run}")
    LOG.info("rejected records are in %s/run=%d", path, run)
    return read_quarantine(rejected.sparkSession, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The records that the latest run at ``path`` rejected."""
    stored = spark.read.schema(f"{REJECTED_SCHEMA}, run long").parquet(path)
    latest = stored.agg(F.max("run")).first()[0]
    return stored.where(F.col("run") == latest).drop("run")
