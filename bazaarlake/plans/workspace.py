"""Where jobs that write intermediate tables put them.

Jobs that must write (builds, landing zones, loads, stream checkpoints) use a
fresh folder under the shared folder the cluster names in
`spark.checkpoint.dir`, never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique id for one run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder that no earlier run used: `<checkpoint dir>/bazaarlake/<label>/<run id>`."""
    return f"{checkpoint_root(spark)}/bazaarlake/{label}/{run_id()}"
