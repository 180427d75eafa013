"""Where jobs keep what they write: result tables, checkpoints and stream progress.

Everything goes under one shared folder that every executor can reach.  It is taken from the
session: ``lotlens.storage.dir`` if set, else the cluster's ``spark.checkpoint.dir``.  Only a
local-mode session (tests, a laptop) may have neither; then a fresh temporary folder is created and
set as the checkpoint folder, since on a single machine a local folder is shared by all tasks.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "lotlens.storage.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating one only for a local-mode session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = _conf(spark, CHECKPOINT_CONF)
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} (a folder shared by all executors) before running lotlens jobs"
            )
        path = tempfile.mkdtemp(prefix="lotlens-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def storage_dir(spark: SparkSession) -> str:
    """Root folder for tables and stream progress written by jobs."""
    path = _conf(spark, STORAGE_CONF)
    if path:
        return path.rstrip("/")
    path = _conf(spark, CHECKPOINT_CONF)
    if path:
        return path.rstrip("/") + "/lotlens"
    # Local mode without a configured folder: the checkpoint folder made for this session.
    return checkpoint_dir(spark).rstrip("/") + "/lotlens"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one source.

    Keyed by the source location, so rerunning a job over the same source resumes or replaces its
    own output and never mixes in another source's.
    """
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{storage_dir(spark)}/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used by iterative jobs so the plan does not grow with every round, and so a lost executor
    recomputes from the checkpoint instead of from the first round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
