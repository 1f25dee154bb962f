"""Session helpers: a tuned local or cluster session and a shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every fleetlens job relies on: UTC so zone-less times read as UTC,
#: AQE so joins and skewed keys are re-planned at run time, and JSON objects that repeat a
#: member name are read, the last one counting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the fleetlens defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a laptop or in a test, a fresh local folder is made and
    becomes the session's checkpoint folder, so later calls agree. On a cluster, whose executors
    could not see that folder, a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="fleetlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared scratch location for one job run."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def write_output(df, name: str, target: str | None = None) -> None:
    """Write a job's side output ``name`` under ``target``, or under a new folder of its own; a rerun replaces it."""
    df.write.mode("overwrite").parquet(f"{target or run_dir(df.sparkSession, name)}/{name}")


def materialize(df):
    """Checkpoint ``df`` to the shared folder and continue from that copy.

    Used where a plan reads the same intermediate several times (the update log in the
    snapshot fold, flattened trees in diff and apply): the work runs once, the lineage
    is cut, and a lost executor does not force a recomputation from the raw tables.
    The frame is persisted while the checkpoint is written so it is computed in a
    single pass; the checkpoint keeps its partitioning.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
