"""Latest-version-wins state in the streaming state store, upserted into a written table.

Per key the stream keeps one row of the latest arrival, that with the largest
fingerprint, and the smallest fingerprint there. Equal fingerprints mean one current
version; different ones mean two different rows share the latest arrival. The state
lies in files on the executors' disks, not in their memory, as it holds every key. In update mode each micro-batch emits only the
keys it changed; ``foreachBatch`` merges them into the previous version of
the written table and writes a new version named by the micro-batch id, so
a replayed micro-batch rewrites the same version and nothing is counted
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparktab.functions.hashing import row_fingerprint
from sparktab.sources import versioned

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_state(source: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    t = F.unix_micros(F.col(order_col))
    row, digest = F.struct(*[F.col(c) for c in value_cols]), row_fingerprint(*value_cols)
    return source.groupBy(key).agg(
        F.max(F.struct(t.alias("t"), digest.alias("h"), row.alias("r"))).alias("hi"),
        F.min(F.struct((-t).alias("t"), digest.alias("h"))).alias("lo"))


def same_version() -> Column:
    return F.col("hi.h") == F.col("lo.h")


def start_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state is kept on disk. A checkpoint that has begun otherwise goes on as it was."""
    conf = spark.conf
    before = conf.get(PROVIDER_KEY, None)
    conf.set(PROVIDER_KEY, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(PROVIDER_KEY, before) if before else conf.unset(PROVIDER_KEY)


def previous(spark: SparkSession, path: str, epoch_id: int):
    done = [v for v in versioned.finished_versions(spark, path) if v < epoch_id]
    return versioned.read_version(spark, path, done[-1]) if done else None


def merge_version(spark: SparkSession, path: str, epoch_id: int, key: str, changed_keys: DataFrame,
                  new_rows: DataFrame) -> None:
    """Previous version minus the changed keys, plus the new rows, written as version ``epoch_id``."""
    prev = previous(spark, path, epoch_id)
    merged = new_rows if prev is None else prev.join(changed_keys, key, "left_anti").unionByName(new_rows)
    versioned.write_version(merged, path, epoch_id)


def stage_batch(batch: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """Write a micro-batch's changed keys and read them back as a plain table.

    The staged copy is keyed by micro-batch id, so a replay overwrites it;
    reading it back gives later steps a fresh plan instead of the stream's.
    """
    target = versioned.version_path(path, epoch_id)
    batch.write.mode("overwrite").parquet(target)
    return batch.sparkSession.read.parquet(target)
