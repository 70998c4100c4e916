"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write tables (enriched CSV folders, quarantines, saved models, streaming
outputs) and operators that cut lineage place their files under the folder the cluster
names in ``spark.checkpoint.dir``. On a local master with no such setting, a fresh
folder is created for the session, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}
_FRESH_FOLDERS: set[str] = set()

# Rows per partition for frames that are read many times over (model fits, folds,
# searches): enough work per task that task start-up stays small beside it, and little
# enough (about 100 MB of features) to sit in one task's memory.
REUSE_ROWS_PER_PARTITION = 250_000


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="fraudscope-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for a job's durable output under the shared folder.

    With ``fresh=True`` a new, unique folder is returned, so that concurrent or repeated
    runs never read each other's files.
    """
    base = f"{shared_dir(spark)}/fraudscope"
    if fresh:
        folder = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
        _FRESH_FOLDERS.add(folder)
        return folder
    return f"{base}/{name}"


def remove_finished(spark: SparkSession, folder: str, name: str) -> None:
    """Delete the table ``name`` that this run wrote into one of its own fresh folders."""
    if folder not in _FRESH_FOLDERS or not name or "/" in name or name.startswith("."):
        raise ValueError(f"{folder}/{name} is no table of this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where a plan is consumed twice and must give identical rows both times, and
    where long iterative lineages would otherwise grow with each step.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_for_reuse(df: DataFrame, rows_per_partition: int = REUSE_ROWS_PER_PARTITION) -> DataFrame:
    """Cut lineage, then merge the saved partitions down to ceil(rows / rows_per_partition).

    Model inputs are small samples of a large table (the balanced sample keeps about two
    rows per fraud row) that every fit and every fold reads again; keeping the partition
    count in step with their size avoids paying thousands of near-empty tasks per pass,
    while a large sample still keeps one partition per ``rows_per_partition`` rows. The
    merge is a coalesce of saved files, so it adds no shuffle.
    """
    cut = cut_lineage(df)
    parts = max(1, math.ceil(cut.count() / rows_per_partition))
    return cut.coalesce(parts)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with the local file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
