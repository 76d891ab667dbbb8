"""Where jobs keep their intermediate and persisted state.

Lineage is cut and models are stored under the shared folder the cluster
names in ``spark.checkpoint.dir``. When the setting is absent and the
session runs in local mode, a fresh folder is created so local runs work
without configuration; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="sparktab-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/sparktab/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df, purpose: str):
    """Write ``df`` once as a table and return the table: later steps read only the columns that they need."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the re-read plan.

    Reliable checkpoints survive executor loss, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
