"""Exact ranks and quotas in hash order without a global sort.

Rows are counted per (group, hash bucket); a window over that bounded
histogram gives every bucket's offset, and a window inside each bucket gives
the rest of the rank. Work per task stays bounded by the bucket size
whatever the group sizes, so a group holding a third of the table never
funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


BUCKETS = 1 << 16
HASH_RANGE = (1 << 63) - 1


def hash_rank(df: DataFrame, group_cols: list[str], u_col: str, tiebreak_cols: list[str],
              rank_col: str = "hash_rank", size_col: str | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in its group by (u, tiebreak).

    ``u_col`` must lie in [0, 1). With ``size_col`` the group's row count is
    added as well.
    """
    b = F.least(F.floor(F.col(u_col) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
    tagged = df.withColumn("__bucket", b)
    hist = tagged.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(*group_cols, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
                          F.sum("__n").over(Window.partitionBy(*group_cols)).alias("__size"))
    inside = Window.partitionBy(*group_cols, "__bucket").orderBy(F.col(u_col), *[F.col(c) for c in tiebreak_cols])
    local = tagged.withColumn("__local", F.row_number().over(inside))
    # Rows are dealt and sorted by bucket already, so a merge moves none, and wide rows are never broadcast.
    ranked = local.join(offsets.hint("merge"), group_cols + ["__bucket"], "inner")
    ranked = ranked.withColumn(rank_col, F.col("__off") + F.col("__local"))
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("__size"))
    return ranked.drop("__bucket", "__local", "__off", "__size")


def flag_lowest(df: DataFrame, group_cols: list[str], u_col: str, tiebreak_cols: list[str],
                quotas: DataFrame, quota_col: str = "quota", flag_col: str = "in_quota") -> DataFrame:
    """Add ``flag_col``: true for the ``quota`` rows of each group lowest in (u, tiebreak)."""
    ranked = hash_rank(df, group_cols, u_col, tiebreak_cols, "__rank")
    q = quotas.select(*group_cols, F.col(quota_col).alias("__q"))
    out = ranked.join(q, group_cols, "left")
    return out.withColumn(flag_col, F.coalesce(F.col("__rank") <= F.col("__q"), F.lit(False))).drop("__rank", "__q")


def hash_cuts(hashes: DataFrame, share: float, tolerance: float = 2e-5) -> list[tuple]:
    """(stratum, part, cut) such that a ``share`` of each part's rows has a hash up to ``cut``.

    ``hashes`` holds ``stratum``, ``part`` and ``hash``, a non-negative long. Rows are only
    counted: each pass is one small histogram, and the next one looks closer at
    the bucket that holds the cut until it is one hash value or at most ``tolerance``
    of its part. Parts' quotas are rounded so that they add up to the stratum's.
    One row per part reaches the driver, so strata and parts must be few.
    """
    by_part = Window.partitionBy("stratum", "part")
    cuts, ranges = [], None
    while ranges is None or ranges:
        if ranges is None:
            rows = hashes.withColumn("bucket", F.expr(f"hash div {HASH_RANGE // BUCKETS + 1}"))
        else:
            found = hashes.sparkSession.createDataFrame(ranges, hashes.select("stratum", "part").schema.simpleString()[7:-1]
                                                        + ",lo long,hi long,rest long,size long")
            rows = (hashes.join(F.broadcast(found), ["stratum", "part"]).where(F.col("hash").between(F.col("lo"), F.col("hi")))
                    .withColumn("bucket", F.expr(f"(hash - lo) div ((hi - lo) div {BUCKETS} + 1)")))
        known = [F.first("rest").alias("rest"), F.first("size").alias("size")] if ranges else []
        counts = rows.groupBy("stratum", "part", "bucket").agg(
            F.count("*").alias("n"), F.min("hash").alias("lo"), F.max("hash").alias("hi"), *known)
        if not ranges:
            upto = F.sum("n").over(Window.partitionBy("stratum").orderBy("part"))
            counts = (counts.withColumn("size", F.sum("n").over(by_part)).withColumn("upto", upto)
                      .withColumn("rest", (F.round(F.col("upto") * share) - F.round((F.col("upto") - F.col("size")) * share)).cast("long")))
        counts = counts.withColumn("before", F.sum("n").over(by_part.orderBy("bucket")) - F.col("n"))
        ranges = []
        for r in counts.where("before < rest and rest <= before + n").collect():
            rest = r.rest - r.before
            if r.lo < r.hi and r.n > max(1, tolerance * r.size):
                ranges.append((r.stratum, r.part, r.lo, r.hi, rest, r.size))
            else:
                cuts.append((r.stratum, r.part, r.hi if 2 * rest >= r.n else r.lo - 1))
    return cuts
