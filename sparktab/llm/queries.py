"""The corpus operators applied to the standard tables, each over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.config import scratch_path
from sparktab.llm import (decontaminate, embedding_dedup, filter_audit, language_id, minhash_dedup, mix_sources, quality,
                          suffix_dedup, token_counts, url_filter, warc)
from sparktab.llm.samples import fold
from sparktab.sources.tables import read_table

#: Sites whose pages are taken or left whatever the reputation of their host.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the two thirds of documents that are not held out."""
    docs = documents(spark, tables)
    model = language_id.fit_language_model(docs, trainable=fold("doc_id", 3) != 1)
    return (language_id.identify_language(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a training mix takes of every document, sources weighing 5, 2 and 1 in turn."""
    return mix_sources.mix_plan(documents(spark, tables))


def document_tokens(spark: SparkSession, tables: str, vocabulary_file: str | None = None,
                    limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = token_counts.count_tokens(documents(spark, tables), vocabulary_file or token_counts.default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from good documents that are not held out and unlabelled text."""
    docs, labels = documents(spark, tables), read_table(spark, tables, "labels")
    model = quality.fit_quality_model(docs, labels.where((fold("doc_id", 5) != 0) & (F.col("quality") == 1)))
    return (quality.score_quality(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it comes back from WARC archives: size, digest, and the page that holds its payload."""
    path = scratch_path(spark, "warc")
    warc.write_captures(read_table(spark, tables, "pages"), path)
    found, stored = F.col("response"), F.col("response.type") == "response"
    return warc.read_captures(spark, path).select(
        F.col("capture_id").cast("long").alias("page_id"),
        F.when(stored, found["stored_bytes"]).otherwise(found["payload_bytes"]).alias("payload_bytes"),
        F.when(stored, found["stored_digest"]).otherwise(found["digest"]).alias("payload_digest"),
        found["type"].alias("record_type"),
        F.regexp_extract(found["refers_to"], r"capture:(.*):response", 1).cast("long").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how similar the passage is."""
    return decontaminate.find_benchmark_items(documents(spark, tables), read_table(spark, tables, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the first of each group is kept."""
    groups = minhash_dedup.near_duplicates(documents(spark, tables), width=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with equal label and cosine similarity of 0.98 or more; the first of each is kept."""
    groups = embedding_dedup.near_duplicate_vectors(read_table(spark, tables, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the bytes of any 200-byte string that stands anywhere else as well."""
    left = suffix_dedup.remove_repeats(documents(spark, tables), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source at every place of every order, and the good and toxic texts lost."""
    labels = (read_table(spark, tables, "labels").groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    failures = filter_audit.document_failures(documents(spark, tables)).join(labels, "id", "left")
    return filter_audit.audit_filters(failures, "ABCDE", marks=["good", "toxic"])


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page with its host and path, and whether the site rules or the reputation of its host allow it."""
    return url_filter.judge_pages(read_table(spark, tables, "pages"), SITE_RULES)
