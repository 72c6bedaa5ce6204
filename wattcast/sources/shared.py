"""Output folders in the cluster's shared storage.

Jobs write intermediate and result tables under the folder the cluster names
in ``spark.checkpoint.dir`` (shared by all executors, so a lost executor never
takes a written table with it).  The setting is read from the session; the
library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder, for one run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
