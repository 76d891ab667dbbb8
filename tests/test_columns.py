"""Result columns that readers of these jobs rely on."""

from pyspark.sql import functions as F

from sparktab.functions.hashing import row_fingerprint
from sparktab.plans import census_queries, feature_queries, score_queries


def test_columns(spark, sf0001):
    assert census_queries.table_profile(spark, sf0001).columns == [
        "column_name", "position", "data_type", "non_null_count", "row_count"]
    assert feature_queries.vector_densify(spark, sf0001).columns == ["record_id", "size", "dense", "nonzero_count"]
    assert score_queries.threshold_metrics(spark, sf0001).columns == [
        "run_id", "model", "split", "threshold", "accuracy", "weighted_f1"]


def test_union_has_only_the_two_classes(spark, odd):
    income = census_queries.union_all(spark, odd).select("income").distinct()
    assert {r.income for r in income.collect()} == {">50K", "<=50K"}


def test_fingerprint_tells_which_column_is_null(spark):
    rows = spark.createDataFrame([(0, None), (None, 0)], "a int, b int")
    assert rows.select(row_fingerprint("a", "b").alias("f")).distinct().count() == 2
    assert rows.select(row_fingerprint("a", "b").alias("f")).where(F.col("f").isNotNull()).count() == 2
