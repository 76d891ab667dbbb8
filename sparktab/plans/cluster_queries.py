"""Clustering and imputation jobs: Cao start, K-Prototypes, cluster profiles, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparktab import schemas
from sparktab.config import scratch_path, written
from sparktab.operators import clean, kprototypes, split, versions
from sparktab.operators.impute import ClusterImputer, ClusterImputerModel
from sparktab.operators.modes import group_modes
from sparktab.sources import tables

K = 5


def train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.imputed_rows(spark, base_dir).where(F.col("split") == "train")


def _fit_train(spark, base_dir, max_iter=100):
    df = train_rows(spark, base_dir)
    return df, kprototypes.fit_kprototypes(df, "record_id", schemas.NUMERIC_FEATURES,
                                           schemas.CATEGORICAL_FEATURES, K, max_iter)


def cao_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k = 5 Cao starting prototypes of the training rows, in the order chosen."""
    df = train_rows(spark, base_dir).select("record_id", *schemas.NUMERIC_FEATURES,
                                            *schemas.CATEGORICAL_FEATURES).persist()
    ids, _ = kprototypes.cao_init(df, "record_id", schemas.NUMERIC_FEATURES, schemas.CATEGORICAL_FEATURES, K)
    df.unpersist()
    return spark.createDataFrame(list(enumerate(ids)), "prototype_no int, record_id bigint")


def kprototypes_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster number (0-4) of every training row."""
    df, result = _fit_train(spark, base_dir)
    return df.select("record_id", result.cluster_column().cast("int").alias("cluster"))


def kprototypes_cost_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total cost and moved rows of every clustering pass."""
    _, result = _fit_train(spark, base_dir)
    return spark.createDataFrame([(int(p), float(c), int(m)) for p, c, m in result.trace],
                                 "pass int, cost double, moved bigint")


def cluster_prototypes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, numeric means and categorical modes of each non-empty cluster."""
    df, result = _fit_train(spark, base_dir)
    assigned = df.withColumn("cluster", result.cluster_column().cast("int"))
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in schemas.NUMERIC_FEATURES])
    cats = group_modes(assigned, ["cluster"], schemas.CATEGORICAL_FEATURES, suffix="")
    return sizes.join(cats, "cluster", "inner").select(
        "cluster", "size", *schemas.NUMERIC_FEATURES, *schemas.CATEGORICAL_FEATURES)


def current_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current census records under workflow names with '?' as null."""
    current, _ = versions.latest_versions(tables.census_records(spark, base_dir), "record_id", "received_at")
    renamed = clean.to_workflow_names(current).select("record_id", *schemas.WORKFLOW_FIELDS)
    return clean.sentinel_to_null(renamed)


def cluster_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls filled with the mode of the record's K-Prototypes cluster."""
    df = written(current_survey(spark, base_dir), "current-survey")
    model = ClusterImputer(idCol="record_id", excludeCols=[schemas.TARGET], k=K).fit(df)
    return model.transform(df).select("record_id", *schemas.WORKFLOW_FIELDS)


def cluster_impute_fit_on_train(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test imputed with the clusters and modes fitted on train, the model saved and reloaded."""
    df = written(current_survey(spark, base_dir), "current-survey")
    parts = split.stratified_split(df, "record_id", classes=schemas.CLASSES)
    train = parts.where(F.col("split") == "train").drop("split")
    model = ClusterImputer(idCol="record_id", excludeCols=[schemas.TARGET, "split"], k=K).fit(train)
    path = model_dir or scratch_path(spark, "imputer")
    model.write().overwrite().save(path)
    loaded = ClusterImputerModel.load(path)
    return loaded.transform(parts).select("record_id", "split", *schemas.WORKFLOW_FIELDS)
