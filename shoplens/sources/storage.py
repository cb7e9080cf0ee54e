"""Where jobs write their tables, stream checkpoints and lineage cuts.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint`` uses), so every executor and a
restarted driver see the same files. Each run takes a fresh sub-folder, so runs
never overwrite each other. A caller that wants a fixed place passes it.

Only where a local session names no such folder (a test, a trial on one machine)
does the library pick one itself: ``shoplens-checkpoints`` under the session's
warehouse folder. On a cluster that folder may lie on one machine, so there a
missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.sql.warehouse.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session may leave it unset."""
    folder = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        # The setting itself is fixed at start-up; the context's folder can still be set.
        folder = spark.conf.get(WAREHOUSE_KEY).rstrip("/") + "/shoplens-checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; returns that folder."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/shoplens/{name}-{uuid.uuid4().hex[:12]}"
