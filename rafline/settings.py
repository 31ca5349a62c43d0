"""Session-level settings: the pseudonymization salt and the shared work folder.

Jobs read both from the Spark session so a cluster sets them once:

- ``spark.rafline.phiSalt``: salt appended to patient ids before hashing. The
  fallback is a development value meant for synthetic data only; production
  runs must set their own secret salt.
- ``spark.checkpoint.dir``: shared folder where jobs write the tables they
  materialize (Silver, scores, models) and cut lineage. When it is unset and
  the session runs in local mode, a fresh local folder is used instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SALT_CONF = "spark.rafline.phiSalt"
DEV_SALT = "rafline-dev-salt"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def phi_salt(spark: SparkSession) -> str:
    """Salt configured for this session, or the development salt."""
    return spark.conf.get(SALT_CONF, None) or DEV_SALT


def work_dir(spark: SparkSession) -> str:
    """Shared folder for materialized tables, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. Only
    a local-mode session without the setting gets a private local folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="rafline-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
