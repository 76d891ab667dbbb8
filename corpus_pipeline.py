"""From raw documents to a training mix, in five stages.

Each stage takes what the one before kept and returns rows with the columns of
``documents``; the last adds how many words the mix takes of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm import decontaminate, minhash_dedup, mix_sources, suffix_dedup, toxicity
from sparktab.llm.storage import materialise
from sparktab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely not toxic, by a model of the labelled ones; all texts without words."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables, "labels"))
    worded = docs.where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
    rejected = toxicity.score_toxicity(worded, model).where(F.col("score") >= 0.5).select("doc_id")
    return docs.join(materialise(rejected, "toxic"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; all texts without words."""
    groups = minhash_dedup.near_duplicates(docs, width=5, percent=80)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(materialise(copies, "copies"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without their repeated 200-byte strings; those of which nothing is left go.

    Bytes of a character that a cut went through go as well.
    """
    left = suffix_dedup.remove_repeats(docs).where(F.size("removed") > 0)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    changed = materialise(left.select("doc_id", text.alias("left")), "cut-texts")
    return (docs.join(changed, "doc_id", "left").withColumn("text", F.coalesce("left", "text"))
            .where(F.col("left").isNull() | (F.trim("left") != ""))
            .withColumn("n_chars", F.when(F.col("left").isNull(), F.col("n_chars")).otherwise(F.length("left").cast("long")))
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontaminate.find_benchmark_items(docs, read_table(spark, tables, "benchmark"))
    return docs.join(materialise(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in the mix, with their words (``size``) and the words taken, repeats counted (``taken``)."""
    plan = mix_sources.mix_plan(docs).where(F.col("taken") > 0).select("doc_id", "size", "taken")
    return docs.join(plan, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of the folder ``tables``, each written before the next reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), name)
    return docs
