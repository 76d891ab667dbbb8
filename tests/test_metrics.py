import pytest
from pyspark.sql import functions as F

from sparktab.operators import metrics
from sparktab.plans import score_queries as sq
from tests.oracle import assert_matches


@pytest.fixture
def scored(spark):
    labels = [0, 0, 0, 0, 1, 1]
    scores = [0.1, 0.2, 0.3, 0.6, 0.6, 0.9]
    rows = [("m", i, float(y), float(s > 0.5), [1 - s, s]) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "g string, id long, label double, prediction double, probability array<double>")


def test_hand_checked_metrics(scored):
    acc = metrics.accuracy(scored, ["g"]).first()
    assert acc.accuracy == pytest.approx(5 / 6)
    f1 = metrics.weighted_f1(scored, ["g"]).first()
    assert f1.weighted_f1 == pytest.approx(0.838095, abs=1e-6)
    auc = metrics.auc_exact(scored, ["g"], F.col("probability")[1]).first()
    assert auc.auc == pytest.approx(0.9375)
    pr = {r.class_label: (r.precision, r.recall) for r in metrics.precision_recall_by_label(scored, ["g"]).collect()}
    assert pr[0.0] == pytest.approx((1.0, 0.75))
    assert pr[1.0] == pytest.approx((2 / 3, 1.0))


def test_roc_curve_ends(scored):
    roc = metrics.roc_curve(scored, ["g"], F.col("probability")[1]).collect()
    pts = sorted((r.fpr, r.tpr) for r in roc)
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert len(roc) == 1 + 5


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {(r.run_id, r.model, r.split): r.auc for r in sq.metrics_report(spark, sf001).collect()}
    for r in sq.auc_roc_binned(spark, sf001).collect():
        assert abs(r.auc - exact[(r.run_id, r.model, r.split)]) <= 0.002


@pytest.mark.parametrize("name,sql", [
    ("confusion_counts", sq.CONFUSION_COUNTS_SQL), ("accuracy", sq.ACCURACY_SQL),
    ("weighted_f1", sq.WEIGHTED_F1_SQL), ("precision_recall_by_label", sq.PRECISION_RECALL_BY_LABEL_SQL),
    ("auc_roc", sq.AUC_ROC_SQL), ("roc_curve", sq.ROC_CURVE_SQL), ("metrics_report", sq.METRICS_REPORT_SQL),
    ("positive_probability", sq.POSITIVE_PROBABILITY_SQL), ("stack_meta_features", sq.STACK_META_FEATURES_SQL),
    ("cv_results", sq.CV_RESULTS_SQL),
])
def test_matches_sql(spark, odd, name, sql):
    assert_matches(getattr(sq, name)(spark, odd), odd, sql)
