"""Session settings and the shared folder where jobs keep what they write.

Jobs write their tables, quarantines and streaming checkpoints under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on
a cluster), each run in a fresh sub-folder. Only when the session names no
such folder, as in a local test, is a local one created and set; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
# Rows that one task of a shuffle should hold at most, and the setting for the number of such tasks before small ones are joined.
PART_ROWS = 200_000
FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def use_utc(spark: SparkSession) -> None:
    """Make the session print and truncate times in UTC, as all trade times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shuffle_parts(rows: DataFrame, count: int | None = None) -> int:
    """Number of parts in which to shuffle ``rows``, counted here unless their ``count`` is known, so that a task's memory does not grow with the input.

    It is never below the session's number. Later shuffles of the session start with as many parts too; Spark joins those that turn out small.
    """
    conf = rows.sparkSession.conf
    parts = max(int(conf.get("spark.sql.shuffle.partitions")), -(-(rows.count() if count is None else count) // PART_ROWS))
    if parts > int(conf.get(FIRST_PARTS, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(FIRST_PARTS, str(parts))
    return parts


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only when none is set."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines share.")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstream-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "tickstream", job, uuid.uuid4().hex)



def home_dir(spark: SparkSession, name: str) -> str:
    """The folder under the shared one where every run of a job finds what the last one left."""
    return os.path.join(shared_dir(spark), "tickstream", "tables", name)
