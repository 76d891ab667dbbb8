"""Evaluation jobs over the model score log.

Rows of the log that are equal in their identifying columns are copies and
count once. Each function takes a Spark session and the tables folder and
returns one labelled table; the SQL constants state the same results for
checking against an independent engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparktab.functions.vectors import class_probability
from sparktab.operators import metrics
from sparktab.sources import tables

GROUP = ["run_id", "model", "split", "fold", "setting_id"]
RUN_SPLIT = ["run_id", "model", "split"]
KEY = GROUP + ["record_id"]


def _p1():
    """P(class 1): the second element of the probability array."""
    return class_probability("probability", 1)


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.model_scores(spark, base_dir)


def _dedup(df: DataFrame) -> DataFrame:
    return metrics.distinct_scores(df, KEY, ["label", "prediction", "probability"])


def _train_test(spark, base_dir) -> DataFrame:
    df = _scores(spark, base_dir)
    return _dedup(df.where(F.col("split").isin("train", "test")))


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label and predicted class for every run, split, fold and setting."""
    return metrics.confusion_counts(_dedup(_scores(spark, base_dir)), GROUP)


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of labelled rows predicted correctly, per run, split, fold and setting."""
    return metrics.accuracy(_dedup(_scores(spark, base_dir)), GROUP)


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class F1 weighted by class size, per run, split, fold and setting."""
    return metrics.weighted_f1(_dedup(_scores(spark, base_dir)), GROUP)


def auc_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of P(class 1), ties one half, per run, split, fold and setting."""
    return metrics.auc_exact(_dedup(_scores(spark, base_dir)), GROUP, _p1())


def auc_roc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC from at most 1,000 score intervals per run, model and split."""
    return metrics.auc_binned(_train_test(spark, base_dir), RUN_SPLIT, _p1())


def precision_recall_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of classes 0 and 1, each under its own class."""
    return metrics.precision_recall_by_label(_dedup(_scores(spark, base_dir)), GROUP)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """(fpr, tpr) at every distinct score, per run, model and split."""
    return metrics.roc_curve(_train_test(spark, base_dir), RUN_SPLIT, _p1())


def metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """rows, accuracy, weighted F1 and AUC for every model on train and test in each run."""
    return metrics.metrics_report(_train_test(spark, base_dir), RUN_SPLIT, _p1())


def positive_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """P(class 1) of each distinct scored row, copied from the model output."""
    d = _dedup(_scores(spark, base_dir))
    return d.select(*KEY, _p1().alias("probs_1"))


def threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 when P(class 1) is cut at each logistic search threshold.

    The thresholds come from the parameter grid (a fixed, small table) and
    are expanded per row, so every (run, model, split, threshold) is one group
    of a single aggregate.
    """
    grid = tables.param_grid(spark, base_dir)
    ts = [r[0] for r in grid.where((F.col("model") == "logistic_regression") & (F.col("purpose") == "search"))
          .select(F.col("params.threshold")).where(F.col("threshold").isNotNull()).distinct().collect()]
    ts = sorted(ts)
    d = _train_test(spark, base_dir).where(_p1().isNotNull())
    cut = d.select(*RUN_SPLIT, "record_id", "label", _p1().alias("p"),
                   F.explode(F.array(*[F.lit(float(t)) for t in ts])).alias("threshold"))
    cut = cut.withColumn("prediction", (F.col("p") > F.col("threshold")).cast("double"))
    groups = RUN_SPLIT + ["threshold"]
    acc = metrics.accuracy(cut, groups)
    f1 = metrics.weighted_f1(cut, groups)
    return acc.join(f1, groups, "left").select(*groups, "accuracy", "weighted_f1")


def stack_meta_features(spark: SparkSession, base_dir: str,
                        base_models=("logistic_regression", "decision_tree", "random_forest")) -> DataFrame:
    """Each base model's P(class 1) beside the common label, per run, split and record."""
    d = _train_test(spark, base_dir).where(F.col("model").isin(*base_models))
    p = _p1()
    aggs = [F.max(F.when(F.col("model") == m, p)).alias(f"probs_{i}") for i, m in enumerate(base_models)]
    agg = d.groupBy("run_id", "split", "record_id").agg(
        *aggs, F.min("label").alias("__lo"), F.max("label").alias("__hi"))
    probs = [F.col(f"probs_{i}") for i in range(len(base_models))]
    any_null = F.lit(False)
    for c in probs:
        any_null = any_null | c.isNull()
    return agg.select(
        "run_id", "split", "record_id", *[f"probs_{i}" for i in range(len(base_models))],
        F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).alias("label"),
        F.when(~any_null, F.array(*probs)).alias("features"))


def cv_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean validation AUC per (run, setting) from logged fold scores."""
    d = _dedup(_scores(spark, base_dir).where(F.col("split") == "validation"))
    fold_auc = metrics.auc_exact(d, ["run_id", "setting_id", "fold"], _p1())
    per = fold_auc.groupBy("run_id", "setting_id").agg(
        F.count("auc").cast("int").alias("folds"), F.avg("auc").alias("mean_auc"))
    grid = tables.param_grid(spark, base_dir).select("setting_id", "model", "purpose")
    return per.join(grid, "setting_id", "left").select(
        "run_id", "setting_id", "model", "purpose", "folds", "mean_auc")


_DEDUP_SQL = ("SELECT DISTINCT run_id, model, split, fold, setting_id, record_id, label, prediction, "
              "probability[2] AS s FROM model_scores")

CONFUSION_COUNTS_SQL = f"""
WITH d AS ({_DEDUP_SQL})
SELECT run_id, model, split, fold, setting_id, label, prediction, CAST(count(*) AS BIGINT) AS row_count
FROM d GROUP BY ALL
"""

ACCURACY_SQL = f"""
WITH d AS ({_DEDUP_SQL})
SELECT run_id, model, split, fold, setting_id, CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM d WHERE label IS NOT NULL GROUP BY ALL
"""

_PER_CLASS_SQL = """
per AS (
  SELECT run_id, model, split, fold, setting_id, c, sum(ln) AS ln, sum(pn) AS pn, sum(tp) AS tp FROM (
    SELECT run_id, model, split, fold, setting_id, label AS c, 1 AS ln, 0 AS pn,
           CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp FROM d
    UNION ALL
    SELECT run_id, model, split, fold, setting_id, prediction AS c, 0, 1, 0 FROM d) GROUP BY ALL)
"""

WEIGHTED_F1_SQL = f"""
WITH d AS (SELECT * FROM ({_DEDUP_SQL}) WHERE label IS NOT NULL),
{_PER_CLASS_SQL}
SELECT run_id, model, split, fold, setting_id,
       sum(CASE WHEN ln + pn > 0 THEN 2.0 * tp / (ln + pn) ELSE 0 END * ln) / sum(ln) AS weighted_f1
FROM per GROUP BY ALL
"""

PRECISION_RECALL_BY_LABEL_SQL = f"""
WITH d AS (SELECT * FROM ({_DEDUP_SQL}) WHERE label IS NOT NULL),
{_PER_CLASS_SQL},
g AS (SELECT DISTINCT run_id, model, split, fold, setting_id FROM d),
cl AS (SELECT g.*, v.class_label FROM g CROSS JOIN (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) v(class_label))
SELECT cl.run_id, cl.model, cl.split, cl.fold, cl.setting_id, cl.class_label,
       per.tp / NULLIF(per.pn, 0) AS precision, per.tp / NULLIF(per.ln, 0) AS recall
FROM cl LEFT JOIN per
  ON cl.run_id IS NOT DISTINCT FROM per.run_id AND cl.model IS NOT DISTINCT FROM per.model
 AND cl.split IS NOT DISTINCT FROM per.split AND cl.fold IS NOT DISTINCT FROM per.fold
 AND cl.setting_id IS NOT DISTINCT FROM per.setting_id AND cl.class_label = per.c
"""

AUC_ROC_SQL = f"""
WITH d AS (SELECT * FROM ({_DEDUP_SQL}) WHERE label IS NOT NULL AND s IS NOT NULL AND NOT isnan(s)),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, model, split, fold, setting_id ORDER BY s)
              + (count(*) OVER (PARTITION BY run_id, model, split, fold, setting_id, s) - 1) / 2.0 AS ar
      FROM d)
SELECT run_id, model, split, fold, setting_id,
       CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
         (sum(CASE WHEN label = 1 THEN ar ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
         / (sum(label) * sum(1 - label)) END AS auc
FROM r GROUP BY ALL
"""

ROC_CURVE_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, split, record_id, label, probability[2] AS s FROM model_scores
           WHERE split IN ('train', 'test') AND label IS NOT NULL AND probability[2] IS NOT NULL),
t AS (SELECT run_id, model, split, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS P,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS N FROM d GROUP BY ALL HAVING P > 0 AND N > 0),
ps AS (SELECT run_id, model, split, s, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
              sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM d GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM ps
      WINDOW w AS (PARTITION BY run_id, model, split ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT c.run_id, c.model, c.split, c.s AS threshold, cn / N AS fpr, cp / P AS tpr
FROM c JOIN t USING (run_id, model, split)
UNION ALL
SELECT run_id, model, split, NULL, 0.0, 0.0 FROM t
"""

METRICS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, split, record_id, label, prediction, probability[2] AS s
           FROM model_scores WHERE split IN ('train', 'test') AND label IS NOT NULL),
acc AS (SELECT run_id, model, split, CAST(count(*) AS BIGINT) AS rows,
               avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM d GROUP BY ALL),
per AS (SELECT run_id, model, split, c, sum(ln) AS ln, sum(pn) AS pn, sum(tp) AS tp FROM (
          SELECT run_id, model, split, label AS c, 1 AS ln, 0 AS pn,
                 CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp FROM d
          UNION ALL SELECT run_id, model, split, prediction, 0, 1, 0 FROM d) GROUP BY ALL),
f1 AS (SELECT run_id, model, split,
              sum(CASE WHEN ln + pn > 0 THEN 2.0 * tp / (ln + pn) ELSE 0 END * ln) / sum(ln) AS weighted_f1
       FROM per GROUP BY ALL),
a AS (SELECT * FROM d WHERE s IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, model, split ORDER BY s)
              + (count(*) OVER (PARTITION BY run_id, model, split, s) - 1) / 2.0 AS ar FROM a),
auc AS (SELECT run_id, model, split,
               CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
                 (sum(CASE WHEN label = 1 THEN ar ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                 / (sum(label) * sum(1 - label)) END AS auc FROM r GROUP BY ALL)
SELECT acc.run_id, acc.model, acc.split, acc.rows, acc.accuracy, f1.weighted_f1, auc.auc
FROM acc LEFT JOIN f1 USING (run_id, model, split) LEFT JOIN auc USING (run_id, model, split)
"""

POSITIVE_PROBABILITY_SQL = """
SELECT DISTINCT run_id, model, split, fold, setting_id, record_id, probability[2] AS probs_1 FROM model_scores
"""

STACK_META_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, split, record_id, label, probability[2] AS s FROM model_scores
           WHERE split IN ('train', 'test')
             AND model IN ('logistic_regression', 'decision_tree', 'random_forest')),
a AS (SELECT run_id, split, record_id,
             max(CASE WHEN model = 'logistic_regression' THEN s END) AS probs_0,
             max(CASE WHEN model = 'decision_tree' THEN s END) AS probs_1,
             max(CASE WHEN model = 'random_forest' THEN s END) AS probs_2,
             min(label) AS lo, max(label) AS hi
      FROM d GROUP BY ALL)
SELECT run_id, split, record_id, probs_0, probs_1, probs_2,
       CASE WHEN lo = hi THEN lo END AS label,
       CASE WHEN probs_0 IS NOT NULL AND probs_1 IS NOT NULL AND probs_2 IS NOT NULL
            THEN [probs_0, probs_1, probs_2] END AS features
FROM a
"""

CV_RESULTS_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, split, fold, setting_id, record_id, label, probability[2] AS s
           FROM model_scores WHERE split = 'validation' AND label IS NOT NULL AND probability[2] IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, setting_id, fold ORDER BY s)
              + (count(*) OVER (PARTITION BY run_id, setting_id, fold, s) - 1) / 2.0 AS ar FROM d),
f AS (SELECT run_id, setting_id, fold,
             CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
               (sum(CASE WHEN label = 1 THEN ar ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
               / (sum(label) * sum(1 - label)) END AS auc FROM r GROUP BY ALL),
m AS (SELECT run_id, setting_id, CAST(count(auc) AS INT) AS folds, avg(auc) AS mean_auc FROM f GROUP BY ALL)
SELECT m.run_id, m.setting_id, g.model, g.purpose, m.folds, m.mean_auc
FROM m LEFT JOIN param_grid g USING (setting_id)
"""
