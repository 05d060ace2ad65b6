"""Where jobs keep their outputs: the shared folder named by the session.

On a cluster, ``spark.checkpoint.dir`` names storage every executor and the
driver can reach; job outputs and lineage cuts go below it, never to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the cluster names none."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as checkpoint folder only when the session names none."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        spark.conf.set(CHECKPOINT_KEY, default)
        spark.sparkContext.setCheckpointDir(default)
        current = default
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def dataset_tag(tables_dir: str) -> str:
    """A short, stable folder name for the outputs of one input folder."""
    path = os.path.abspath(tables_dir.rstrip("/"))
    digest = hashlib.sha1(path.encode()).hexdigest()[:10]
    return f"{os.path.basename(path) or 'tables'}-{digest}"


def job_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Output folder of ``job`` run over the tables in ``tables_dir``."""
    return f"{checkpoint_root(spark)}/ledgerwatch/{dataset_tag(tables_dir)}/{job}"
