"""Readers for the workflow's Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktab import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def census_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw survey rows with declared types; no inference, every stored row kept."""
    return read_table(spark, base_dir, "census_records", schemas.CENSUS_RECORDS)


def imputed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "imputed_rows", schemas.IMPUTED_ROWS)


def scoring_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scoring_requests", schemas.SCORING_REQUESTS)


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores", schemas.MODEL_SCORES)


def param_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "param_grid", schemas.PARAM_GRID)


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embeddings", schemas.EMBEDDINGS)


def split_pair(spark: SparkSession, base_dir: str, split_col: str = "split",
               train_value: str = "train", test_value: str = "test"):
    """Train and test parts of the cleaned extract, addressed by name.

    Both parts come from one declared-schema scan, so they share a schema and
    do not depend on how files are listed; values other than the two names
    belong to neither part.
    """
    rows = imputed_rows(spark, base_dir)
    train = rows.where(rows[split_col] == train_value)
    test = rows.where(rows[split_col] == test_value)
    return train, test
