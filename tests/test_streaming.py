from pyspark.sql import functions as F

from sparktab import schemas
from sparktab.plans import census_queries as cq
from sparktab.streaming import quality


def _feed(spark, df, landing, start_fn, slices=4):
    """Land the rows in time-ordered files, stopping and restarting the stream halfway."""
    lo, hi = [x.timestamp() for x in df.agg(F.min("received_at"), F.max("received_at")).first()]
    width = (hi - lo) / slices or 1.0
    piece = F.least(F.floor((F.unix_micros("received_at") / 1e6 - lo) / width), F.lit(slices - 1))
    for first, last in ((0, slices // 2), (slices // 2, slices)):
        for i in range(first, last):
            df.where(piece == i).coalesce(1).write.mode("append").parquet(landing)
        started = start_fn(spark.readStream.schema(schemas.CENSUS_RECORDS).option("maxFilesPerTrigger", 1)
                           .parquet(landing))
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()


def test_quality_stream_equals_batch(spark, sf0001, tmp_out):
    df = cq.census_scan(spark, sf0001)
    _feed(spark, df, f"{tmp_out}/landing", lambda s: quality.start(s, f"{tmp_out}/out", f"{tmp_out}/ck"))
    streamed = quality.read(spark, f"{tmp_out}/out")
    batch = cq.batch_quality_report(spark, sf0001).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
