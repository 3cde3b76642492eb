"""Where jobs keep the tables they write.

Lake tables, stream checkpoints and staged files must live in a folder that
every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never guessed.
Only a local-mode session without the setting gets a fresh private folder,
which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lakeloom-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder that all executors share"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
