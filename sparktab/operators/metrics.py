"""Grouped classification metrics over any scored table.

Every metric is an aggregate keyed by a group (model run, split, fold,
setting, ...), so one job evaluates every group at once. Null group values
form groups of their own: groups are carried as one struct column, whose
equality treats inner nulls as equal.

Exact AUC and the ROC curve need, for every distinct score, how many rows of
each label score below it. A window over a whole group would put the group
in one task, so the cumulative counts are built in two levels: rows are
counted per (group, score), the distinct scores are dealt into ranges of about
equal numbers, a window over the ranges' totals gives each range's offset, and a
window inside each range gives the rest. However closely the scores of a model
crowd together, no task holds more than its share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sparktab.config import written

G = "__g"


def with_group(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.withColumn(G, F.struct(*[F.col(c) for c in group_cols]))


def expand_group(df: DataFrame, group_cols: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c != G]
    return df.select(*[F.col(f"{G}.{c}").alias(c) for c in group_cols], *rest)


def distinct_scores(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Rows equal in ``key_cols`` are copies: keep one of each.

    Copies are equal in every column, so a distinct over the needed columns
    is exact and partially aggregated before the shuffle.
    """
    return df.select(*key_cols, *value_cols).distinct()


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    return df.groupBy(*group_cols, label, prediction).agg(F.count(F.lit(1)).alias("row_count"))


def accuracy(df: DataFrame, group_cols: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    rows = df.where(F.col(label).isNotNull())
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))


def _class_totals(df: DataFrame, group_cols: list[str], label: str, prediction: str) -> DataFrame:
    """Per (group, class): labelled rows, predicted rows, true positives."""
    conf = with_group(df.where(F.col(label).isNotNull()), group_cols).groupBy(G, label, prediction).agg(
        F.count(F.lit(1)).alias("n"))
    as_label = F.struct(F.col(label).alias("c"), F.col("n").alias("ln"), F.lit(0).cast("bigint").alias("pn"),
                        F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0).alias("tp"))
    as_pred = F.struct(F.col(prediction).alias("c"), F.lit(0).cast("bigint").alias("ln"),
                       F.col("n").alias("pn"), F.lit(0).cast("bigint").alias("tp"))
    per_class = conf.select(G, F.inline(F.array(as_label, as_pred)))
    return per_class.groupBy(G, "c").agg(F.sum("ln").alias("ln"), F.sum("pn").alias("pn"),
                                          F.sum("tp").alias("tp"))


def weighted_f1(df: DataFrame, group_cols: list[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by each class's share of labelled rows (0 for empty ratios)."""
    per = _class_totals(df, group_cols, label, prediction)
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("ln") + F.col("pn")), F.lit(0.0))
    tot = per.groupBy(G).agg(
        F.sum(f1 * F.col("ln")).alias("num"), F.sum("ln").alias("den"))
    return expand_group(tot.select(G, F.try_divide(F.col("num"), F.col("den")).alias("weighted_f1")),
                        group_cols)


def precision_recall_by_label(df: DataFrame, group_cols: list[str], classes=(0.0, 1.0),
                              label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision and recall of each listed class per group; empty denominators give null."""
    per = _class_totals(df, group_cols, label, prediction)
    groups = per.select(G).distinct()
    wanted = groups.select(G, F.explode(F.array(*[F.lit(float(c)) for c in classes])).alias("class_label"))
    joined = wanted.join(per.withColumnRenamed("c", "class_label"), [G, "class_label"], "left")
    out = joined.select(G, "class_label",
                        F.try_divide(F.col("tp"), F.col("pn")).cast("double").alias("precision"),
                        F.try_divide(F.col("tp"), F.col("ln")).cast("double").alias("recall"))
    return expand_group(out, group_cols)


def score_label_counts(df: DataFrame, group_cols: list[str], score: Column, label: str = "label") -> DataFrame:
    """Per (group, distinct score): rows labelled 1 (pos) and 0 (neg)."""
    rows = with_group(df, group_cols).select(G, score.alias("s"), F.col(label).alias("y"))
    rows = rows.where(F.col("s").isNotNull() & F.col("y").isNotNull() & ~F.isnan(F.col("s")))
    return rows.groupBy(G, "s").agg(
        F.count_if(F.col("y") == 1.0).alias("pos"), F.count_if(F.col("y") == 0.0).alias("neg"))


def cumulative_below(per_score: DataFrame) -> DataFrame:
    """Add pos_below and neg_below: labelled rows of the same group scoring strictly lower."""
    ranged = written(per_score.repartitionByRange(G, "s").withColumn("__r", F.spark_partition_id()), "score-ranges")
    totals = ranged.groupBy(G, "__r").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    before = Window.partitionBy(G).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(G, "__r", F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"))
    inside = Window.partitionBy(G, "__r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(G, "__r", "s", "pos", "neg",
                          F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("lp"),
                          F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("ln"))
    return (local.join(offsets, [G, "__r"], "inner")
            .select(G, "s", "pos", "neg", (F.col("op") + F.col("lp")).alias("pos_below"),
                    (F.col("on") + F.col("ln")).alias("neg_below")))


def auc_exact(df: DataFrame, group_cols: list[str], score: Column, label: str = "label") -> DataFrame:
    """P(score of a 1 > score of a 0), ties one half; null when a label is absent."""
    cum = cumulative_below(score_label_counts(df, group_cols, score, label))
    agg = cum.groupBy(G).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("num") / (F.col("P").cast("double") * F.col("N")))
    return expand_group(agg.select(G, auc.alias("auc")), group_cols)


def roc_curve(df: DataFrame, group_cols: list[str], score: Column, label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus a (null, 0, 0) start row.

    Only groups holding both labels have a curve.
    """
    per = score_label_counts(df, group_cols, score, label)
    totals = per.groupBy(G).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where(
        (F.col("P") > 0) & (F.col("N") > 0))
    cum = cumulative_below(per).join(totals, G, "inner")
    points = cum.select(G, F.col("s").alias("threshold"),
                        ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
                        ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"))
    start = totals.select(G, F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return expand_group(start.unionByName(points), group_cols)


def auc_binned(df: DataFrame, group_cols: list[str], score: Column, label: str = "label",
               bins: int = 1000) -> DataFrame:
    """AUC from at most ``bins`` equal-width score intervals over [0, 1].

    Pairs in one interval count one half, as the trapezoid between interval
    ends does; the whole computation is two small aggregates per group.
    """
    binned = with_group(df, group_cols).select(
        G, F.least(F.greatest(F.floor(score * bins), F.lit(0)), F.lit(bins - 1)).alias("s"),
        F.col(label).alias("y"))
    binned = binned.where(F.col("s").isNotNull() & F.col("y").isNotNull())
    per = binned.groupBy(G, "s").agg(F.count_if(F.col("y") == 1.0).alias("pos"),
                                     F.count_if(F.col("y") == 0.0).alias("neg"))
    before = Window.partitionBy(G).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    cum = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    agg = cum.groupBy(G).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    out = agg.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        G, (F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))
    return expand_group(out, group_cols)


def metrics_report(df: DataFrame, group_cols: list[str], score: Column, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """rows, accuracy, weighted_f1 and exact auc per group, as one labelled table."""
    acc = with_group(accuracy(df, group_cols, label, prediction), group_cols).select(G, "rows", "accuracy")
    f1 = with_group(weighted_f1(df, group_cols, label, prediction), group_cols).select(G, "weighted_f1")
    auc = with_group(auc_exact(df, group_cols, score, label), group_cols).select(G, "auc")
    out = acc.join(f1, G, "left").join(auc, G, "left")
    return expand_group(out, group_cols)
