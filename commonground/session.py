"""Session-level helpers: where jobs keep durable intermediate files.

Jobs that write results, cut lineage or keep streaming state use the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be on
shared storage, so an unset value is an error there. Only a local session, as
in tests, gets a fresh private folder when none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
            )
        configured = tempfile.mkdtemp(prefix="commonground-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex}"
