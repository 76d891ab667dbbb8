"""Mixing sources to target weights: how many words of every document a training mix takes.

Each source gets a share of all words by its weight, at most ``max_epochs``
times its own size; what a small source can't use goes to the others by
weight. Within a source documents stand in the order of a hash-random key and
the mix takes whole passes over them, then a last part pass up to the exact
budget. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose running sum one task works out; sources are cut into key ranges of this size.
RANGE_ROWS = 2000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources by code point, null last, weigh ``weights`` in turn. In the order of
    limit / weight, sources are full up to the first whose limit exceeds the level
    at which the rest of the words, dealt by weight, would stand.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).cast("double"))
    limit = max_epochs * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = ((F.sum("source_size").over(everything) - before)
             / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    open_level = F.when(level * F.col("weight") < limit, level)
    return (ranked.withColumn("open_level", open_level)
            .withColumn("level", F.first("open_level", ignorenulls=True).over(everything))
            .withColumn("target", F.least(limit.cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))))
            .select("source", "source_size", "source_rows", "target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """One row per document: id, size, source_size, target of its source and words taken.

    A null text has size 0; a null source is a source of its own; documents of
    an empty source take nothing. Words taken of a source add up to its target,
    rounded. Repeated ids are documents of their own. Other columns are ignored.
    """
    sizes = materialise(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)).alias("key")), "mix-sizes")
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")),
        weights, max_epochs).withColumnRenamed("source", "of_source")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    # The key's place in its whole span picks the range, so ranges are in key order and even.
    place = F.col("key") / F.lit(2.0 ** 64) + 0.5
    ranged = (sizes.join(targets, same_source).drop("of_source")
              .withColumn("range", F.floor(place * F.ceil(F.col("source_rows") / RANGE_ROWS)).cast("long")))
    in_order = Window.partitionBy("of_source").orderBy("of_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(F.col("source").alias("of_source"), F.col("range").alias("of_range"))
               .agg(F.sum("size").alias("range_size"))
               .select("of_source", "of_range", F.coalesce(F.sum("range_size").over(in_order), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("before")
    return (ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, same_source & (F.col("range") == F.col("of_range")))
            .withColumn("before", F.col("before") + F.col("offset"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).cast("long").alias("taken")))
