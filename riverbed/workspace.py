"""Shared folders for jobs that write tables, checkpoints or staged rewrites.

Every writing job takes a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that executors on any machine see the same files and a
rerun never collides with an earlier one. Only in local mode, and only when the setting
is absent, a temporary folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return (spark.sparkContext.master or "").startswith("local")
    except Exception:
        return (spark.conf.get("spark.master", "") or "").startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's scratch output.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local folder
    would be invisible to other executors.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="riverbed-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_root(spark).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
