"""Tables that an operator writes between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparktab.config import scratch_path


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return the table read back.

    The written copy outlives lost executors, keeps its true size for the
    optimiser and spares later steps from repeating the work.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    # Shuffle files stay on disk until the JVM collects the plan that wrote them, which may take it long.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
