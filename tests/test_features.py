import pytest
from pyspark.sql import functions as F

from sparktab.operators.encoding import FeatureEncoder
from sparktab.plans import feature_queries as fq
from tests.oracle import assert_matches


@pytest.mark.parametrize("name,sql", [
    ("class_counts", fq.CLASS_COUNTS_SQL), ("split_pair_scan", fq.SPLIT_PAIR_SCAN_SQL),
    ("imputed_csv_roundtrip", fq.IMPUTED_CSV_ROUNDTRIP_SQL), ("random_split", fq.RANDOM_SPLIT_SQL),
    ("assemble_vector", fq.ASSEMBLE_VECTOR_SQL), ("minmax_scale", fq.MINMAX_SCALE_SQL),
    ("feature_slot_map", fq.FEATURE_SLOT_MAP_SQL), ("one_hot", fq.ONE_HOT_SQL),
    ("feature_encoding", fq.FEATURE_ENCODING_SQL),
])
def test_matches_sql(spark, sf001, name, sql):
    assert_matches(getattr(fq, name)(spark, sf001), sf001, sql)


def test_minmax_constant_and_unclipped(spark):
    train = spark.createDataFrame([(0.0, 7.0, "a"), (10.0, 7.0, "b")], "x double, y double, c string")
    enc = FeatureEncoder(numericCols=["x", "y"], categoricalCols=["c"], targetCol="", vectorCol="").fit(train)
    new = spark.createDataFrame([(20.0, 9.0, "zzz")], "x double, y double, c string")
    assert enc.transform(new).first().features == [2.0, 0.5, 0.0]


def test_one_category_is_an_error(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "a")], "x double, c string")
    with pytest.raises(ValueError):
        FeatureEncoder(numericCols=["x"], categoricalCols=["c"], targetCol="").fit(train)


def test_frequency_then_code_point_order(spark):
    train = spark.createDataFrame([(1.0, "b"), (1.0, "a"), (1.0, "b"), (1.0, "a"), (1.0, "c")], "x double, c string")
    enc = FeatureEncoder(numericCols=["x"], categoricalCols=["c"], targetCol="", vectorCol="").fit(train)
    assert enc.getOrDefault("vocabularies") == [["a", "b", "c"]]


def test_folds_balanced_and_repeatable(spark, sf001):
    a = fq.fold_assignment(spark, sf001)
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    n = sum(sizes)
    assert len(sizes) == 5 and all(abs(s - n / 5) <= 0.01 * n / 5 + 10 for s in sizes)
    assert a.exceptAll(fq.fold_assignment(spark, sf001)).count() == 0


def test_encoder_saves_and_loads(spark, sf0001, tmp_out):
    enc, model = fq.encoded(spark, sf0001, vectorCol="")
    model.write().overwrite().save(tmp_out)
    from sparktab.operators.encoding import FeatureEncoderModel
    again = FeatureEncoderModel.load(tmp_out).transform(fq.imputed(spark, sf0001))
    left = enc.select("record_id", "features")
    assert left.exceptAll(again.select("record_id", "features")).count() == 0


def test_sparse_features_hold_the_dense_ones(spark, odd):
    dense = {r.record_id: r for r in fq.feature_encoding(spark, odd).collect()}
    rows = fq.sparse_features(spark, odd).collect()
    assert len(rows) == len(dense)
    for r in rows:
        want = dense[r.record_id]
        assert r["size"] == len(want.features) and (r.split, r.label) == (want.split, want.label)
        assert list(zip(r.indices, r["values"])) == [(i, v) for i, v in enumerate(want.features) if v]
    assert_matches(fq.sparse_features(spark, odd), odd, fq.SPARSE_FEATURES_SQL)


def test_sparse_entries_of_both_storage_forms(spark):
    from pyspark.ml.linalg import Vectors
    from sparktab.functions.vectors import sparse_entries
    rows = spark.createDataFrame(
        [(0, Vectors.dense([0, 2.5, 0])), (1, Vectors.sparse(9, {7: 0.0, 8: 1.0})), (2, Vectors.dense([]))], ["id", "v"])
    got = {r.id: [tuple(e) for e in r.e] for r in rows.select("id", sparse_entries("v").alias("e")).collect()}
    assert got == {0: [(1, 2.5)], 1: [(8, 1.0)], 2: []}
