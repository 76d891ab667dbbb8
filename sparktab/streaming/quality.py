"""Per-batch quality summary of survey rows, maintained while rows arrive.

Two streaming aggregations share the source: one over every row (counts,
'?' cells, nulls, bad targets, first and last arrival per batch) and one
over rows de-duplicated by a 128-bit fingerprint in Spark's state store
(distinct rows per batch, across micro-batches). Both keep their state in
the checkpoint, so a restart resumes without counting a row twice; each
micro-batch rewrites the small per-batch table, so a replayed micro-batch
writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sparktab import schemas
from sparktab.functions.hashing import row_fingerprint


def _row_metrics(df: DataFrame) -> DataFrame:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    q = sum((F.coalesce((F.col(c) == schemas.MISSING_MARKER).cast("int"), F.lit(0)) for c in strings), F.lit(0))
    n = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    b = (~F.coalesce(F.col(schemas.TARGET).isin(*schemas.CLASSES), F.lit(False))).cast("int")
    return df.select("batch_id", "received_at", q.alias("q"), n.alias("n"), b.alias("b"))


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start(source: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start both aggregations; returns the two streaming queries."""
    per_batch = _row_metrics(source).groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("q").cast("bigint").alias("question_cells"),
        F.sum("n").cast("bigint").alias("null_cells"),
        F.sum("b").cast("bigint").alias("bad_target_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    distinct = (source.select("batch_id", row_fingerprint(*source.columns).alias("fp"))
                .dropDuplicates(["batch_id", "fp"])
                .groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))
    out = []
    for name, agg in (("rows", per_batch), ("distinct", distinct)):
        w = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out_dir}/{name}"))
             .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w
        out.append(w.start())
    return out


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/rows")
    distinct = spark.read.parquet(f"{out_dir}/distinct")
    return rows.join(distinct, "batch_id", "left").select(
        "batch_id", "row_count", "distinct_rows", "question_cells", "null_cells", "bad_target_rows",
        "first_received", "last_received")
