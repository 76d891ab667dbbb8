from pyspark.sql import functions as F

from sparktab.plans import model_queries as mq


def test_stack_persists_and_scores_like_bases(spark, sf0001):
    out = mq.model_persist_reload(spark, sf0001)
    assert out.where(~F.col("same")).count() == 0
    assert out.count() == mq.tables.imputed_rows(spark, sf0001).where("split = 'test'").count()


def test_predictions_follow_probability(spark, sf0001):
    out = mq.logistic_regression(spark, sf0001)
    bad = out.where(((F.col("probability") > 0.5).cast("int") != F.col("prediction"))
                    | (F.col("probability") < 0) | (F.col("probability") > 1))
    assert bad.count() == 0


def test_short_rows_are_dealt_out_for_fits(spark):
    rows = spark.range(1000).coalesce(1)
    assert mq.dealt_for_fits(rows, "id", least=100).rdd.getNumPartitions() == 10
    assert mq.dealt_for_fits(rows, "id").rdd.getNumPartitions() == 1
    assert mq.dealt_for_fits(rows, "id", least=100).count() == 1000


def test_boosted_trees_learn_from_dealt_rows(spark, sf0001, monkeypatch):
    dealt, deal = [], mq.dealt_for_fits
    monkeypatch.setattr(mq, "dealt_for_fits", lambda *a, **k: dealt.append(a[1:]) or deal(*a, **k))
    out = mq.gbt_classifier(spark, sf0001)
    assert dealt == [("run_id", "record_id")]
    assert out.count() == out.where((F.col("probability") > 0.5).cast("int") == F.col("prediction")).count() > 0
