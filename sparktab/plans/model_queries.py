"""Training, stacking, tuning and scoring jobs on the cleaned, split extract.

Shared preparation (the training job's first steps): fit the encoding on
train rows, encode both splits, oversample the encoded train rows with
SMOTE (5 neighbours, seed 42), and materialise the oversampled table in the
checkpoint folder, since every model iterates over it many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparktab import schemas
from sparktab.config import cut_lineage, scratch_path, written
from sparktab.functions.vectors import bracketed_text, parse_bracketed, to_vector, vector_class_probability
from sparktab.operators import metrics, models, smote as smote_op, split, stacking, tuning
from sparktab.operators.encoding import FeatureEncoder, FeatureEncoderModel
from sparktab.sources import csv_io, model_store, tables

SEED = 42
PARTITION_ROWS = 1500
SEARCH_PARTITION_ROWS = 15_000
WIDE_PARTITION_ROWS = 50_000
META_PARTITION_ROWS = 20_000
BASES = schemas.BASE_MODELS


@dataclass
class Prepared:
    encoder: FeatureEncoderModel
    train: DataFrame  # oversampled: record_id, sample, label, features, features_vec[, fold]
    test: DataFrame   # encoded test rows with features, features_vec and label
    grid: DataFrame

    def release(self) -> None:
        """Drop the cached rows once nothing that reads them is left to run."""
        self.train.unpersist()
        self.grid.unpersist()


def prepare(spark: SparkSession, base_dir: str, with_folds: bool = False, oversample: bool = True,
            least: int = PARTITION_ROWS) -> Prepared:
    return prepare_rows(tables.imputed_rows(spark, base_dir), tables.param_grid(spark, base_dir), with_folds, oversample, least)


def prepare_for_search(spark: SparkSession, base_dir: str) -> Prepared:
    """Balanced training rows with folds, in few partitions: the fits of a search run side by side and fill the cluster together."""
    return prepare(spark, base_dir, with_folds=True, least=SEARCH_PARTITION_ROWS)


def prepare_rows(rows: DataFrame, grid: DataFrame, with_folds: bool = False, oversample: bool = True,
                 least: int = PARTITION_ROWS) -> Prepared:
    """Encode both splits of imputed rows and balance the training rows, in partitions of ``least`` rows or more."""
    train_rows = rows.where(F.col("split") == "train")
    test_rows = rows.where(F.col("split") == "test")
    encoder = FeatureEncoder().fit(train_rows)
    enc_train = encoder.transform(train_rows).select("record_id", "label", "features")
    if oversample:
        train = smote_op.smote(enc_train, "record_id", "label", "features", 5, SEED)
    else:
        train = enc_train.withColumn("sample", F.lit(0))
    train = train.withColumn("features_vec", to_vector("features"))
    if with_folds:
        ids = split.fold_assignment(train_rows.select("record_id"), "record_id", 5, SEED)
        train = train.join(ids.hint("merge"), "record_id", "inner")
    train = dealt_for_fits(cut_lineage(train), "record_id", "sample", least=least).persist()
    return Prepared(encoder, train, encoder.transform(test_rows), grid.persist())


def dealt_for_fits(rows: DataFrame, *keys: str, least: int = PARTITION_ROWS) -> DataFrame:
    """Stored ``rows`` over as many partitions as a fit can use, in an order fixed by ``keys``.

    Iterative fits run a job per step, so partitions of less than ``least`` rows cost more than they save. Spark
    deals rows out by their bytes, which leaves few partitions of short rows. Their order decides what trees draw.
    """
    n = rows.count()
    parts = min(-(-n // least), 24 + n // WIDE_PARTITION_ROWS)
    return rows.repartition(parts, *keys).sortWithinPartitions(*keys) if parts > 1 else rows.coalesce(1)


def _scored_rows(model_name: str, split_name: str, scored: DataFrame, prob_col: str = "probability",
                 pred_col: str = "prediction") -> DataFrame:
    return scored.select(F.lit(model_name).alias("model"), F.lit(split_name).alias("split"), "record_id",
                         F.col("label").cast("double").alias("label"),
                         F.col(pred_col).cast("double").alias("prediction"),
                         vector_to_array(prob_col).alias("probability"))


def _report(scored: DataFrame) -> DataFrame:
    rep = metrics.metrics_report(scored, ["model", "split"], F.col("probability")[1])
    return rep.select("model", "split", "accuracy", "weighted_f1", "auc")


def _test_predictions(model, test: DataFrame) -> DataFrame:
    s = model.transform(test)
    return s.select("record_id", F.col("label").cast("int").alias("label"),
                    vector_class_probability("probability").alias("probability"),
                    F.col("prediction").cast("int").alias("prediction"))


def _fit_preset(p: Prepared, family: str, purpose: str = "base"):
    _, est = models.preset(p.grid, family, purpose)
    return est.fit(p.train)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-preset logistic regression on oversampled train; one prediction per test row."""
    p = prepare(spark, base_dir)
    return _test_predictions(_fit_preset(p, "logistic_regression"), p.test)


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-preset decision tree (entropy, depth 15, 128 bins); test predictions."""
    p = prepare(spark, base_dir)
    return _test_predictions(_fit_preset(p, "decision_tree"), p.test)


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-preset random forest (50 trees, depth 15, sqrt subsets); test predictions."""
    p = prepare(spark, base_dir)
    return _test_predictions(_fit_preset(p, "random_forest"), p.test)


def _fit_models(p: Prepared, purpose: str) -> dict:
    return {f: _fit_preset(p, f, purpose) for f in BASES}


def _both_splits(p: Prepared, fitted: dict) -> DataFrame:
    parts = []
    for name, m in fitted.items():
        parts.append(_scored_rows(name, "train", m.transform(p.train)))
        parts.append(_scored_rows(name, "test", m.transform(p.test)))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def compare_base_learners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and AUC of the three base presets on train and test."""
    p = prepare(spark, base_dir)
    return _report(_both_splits(p, _fit_models(p, "base")))


def benchmark_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untuned benchmark presets: metrics with per-class precision and recall."""
    p = prepare(spark, base_dir)
    scored = _both_splits(p, _fit_models(p, "benchmark")).persist()
    rep = _report(scored)
    pr = metrics.precision_recall_by_label(scored, ["model", "split"])
    wide = pr.groupBy("model", "split").agg(
        *[F.max(F.when(F.col("class_label") == c, F.col(m))).alias(f"{m}_{int(c)}")
          for c in (0.0, 1.0) for m in ("precision", "recall")])
    return rep.join(wide, ["model", "split"], "left").select(
        "model", "split", "accuracy", "weighted_f1", "auc", "precision_0", "recall_0", "precision_1", "recall_1")


def training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fitted logistic model's own training accuracy and AUC, for the benchmark and base presets."""
    p = prepare(spark, base_dir)
    rows = []
    for purpose in ("benchmark", "base"):
        sid, est = models.preset(p.grid, "logistic_regression", purpose)
        s = est.fit(p.train).summary
        rows.append((sid, int(s.totalIterations), float(s.accuracy), float(s.areaUnderROC)))
    return spark.createDataFrame(rows, "setting_id bigint, iterations int, "
                                       "train_accuracy double, train_auc double")


def _fit_stack(p: Prepared, bases: list | None = None) -> PipelineModel:
    """The stack of the base presets, or of ``bases``, which may be fitted models."""
    bases = bases or [models.preset(p.grid, f, "base")[1] for f in BASES]
    return stacking.fit_stack(p.train, bases, models.preset(p.grid, schemas.META_MODEL, "meta")[1])


def _stack_scores(stack: PipelineModel, rows: DataFrame, split_name: str) -> DataFrame:
    """Scores of the bases and the stack in one pass, one row per model and record."""
    columns = [(f, stacking.base_columns(i)["prob"], stacking.base_columns(i)["pred"]) for i, f in enumerate(BASES)]
    columns.append(("stack", "probability", "prediction"))
    scores = [F.struct(F.lit(m).alias("model"), F.col(pred).alias("prediction"), vector_to_array(prob).alias("probability"))
              for m, prob, pred in columns]
    return stack.transform(rows).select(F.lit(split_name).alias("split"), "record_id", F.col("label").cast("double").alias("label"),
                                        F.inline(F.array(*scores)))


def stack_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four fitted components of the stack, with their in-sample AUC."""
    p = prepare(spark, base_dir)
    model = _fit_stack(p)
    scored = model.transform(p.train)
    parts = []
    for i in range(len(BASES)):
        parts.append(scored.select(F.lit(i).alias("component"), "label",
                                   vector_class_probability(stacking.base_columns(i)["prob"]).alias("s")))
    parts.append(scored.select(F.lit(len(BASES)).alias("component"), "label",
                               vector_class_probability("probability").alias("s")))
    allp = parts[0]
    for x in parts[1:]:
        allp = allp.unionByName(x)
    auc = metrics.auc_exact(allp, ["component"], F.col("s"))
    n_rows = p.train.count()
    size = p.encoder.vector_size()
    meta = spark.createDataFrame(
        [(i, f, size, n_rows) for i, f in enumerate(BASES)] + [(len(BASES), schemas.META_MODEL, len(BASES), n_rows)],
        "component int, model string, n_features int, train_rows bigint")
    return meta.join(auc.withColumnRenamed("auc", "train_auc"), "component", "left").orderBy("component")


def stack_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows without their label scored by the stack, with each base's probability."""
    p = prepare(spark, base_dir)
    model = _fit_stack(p)
    unlabelled = tables.imputed_rows(spark, base_dir).where(F.col("split") == "test").drop(schemas.TARGET)
    scored = model.transform(p.encoder.transform(unlabelled))
    return scored.select("record_id", *stacking.stack_outputs(scored, len(BASES)))


def out_of_fold_stacking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stack whose meta-learner learns from out-of-fold base probabilities; test predictions."""
    p = prepare(spark, base_dir, with_folds=True)
    bases = [models.preset(p.grid, f, "base")[1] for f in BASES]
    model = stacking.fit_out_of_fold(p.train, bases, models.preset(p.grid, schemas.META_MODEL, "meta")[1])
    return _test_predictions(model, p.test)


def save_scorer(p: Prepared, stack: PipelineModel, store: str, key: str) -> str:
    """Save encoder and stack as one deployable model; returns its folder."""
    return model_store.save_model(PipelineModel(stages=[p.encoder, *stack.stages]), store, key, p.train.sparkSession)


def training_key(spark: SparkSession, base_dir: str) -> str:
    return key_of(tables.imputed_rows(spark, base_dir), tables.param_grid(spark, base_dir))


def key_of(rows: DataFrame, grid: DataFrame) -> str:
    """What the preset stack depends on: the training rows and the presets."""
    return model_store.content_key(rows.where(F.col("split") == "train"), grid.where(F.col("purpose").isin("base", "meta")))


def stored_scorer(spark: SparkSession, base_dir: str, store: str | None = None) -> PipelineModel:
    """Encoder and preset stack for the current training rows, trained only if ``store`` has no model for them yet."""
    store, key = store or model_store.default_store(spark), training_key(spark, base_dir)
    model = model_store.find_model(spark, store, key)
    if model is None:
        p = prepare(spark, base_dir)
        save_scorer(p, _fit_stack(p), store, key)
        p.release()
        model = model_store.find_model(spark, store, key)
    return model


def model_persist_reload(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Scores before saving and after loading in a new session agree exactly."""
    p = prepare(spark, base_dir)
    stack = _fit_stack(p)
    path = save_scorer(p, stack, store or model_store.default_store(spark), training_key(spark, base_dir))
    before = stack.transform(p.test).select("record_id", vector_class_probability("probability").alias("probability_saved"))
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    test2 = tables.imputed_rows(fresh, base_dir).where(F.col("split") == "test")
    after = loaded.transform(test2).select("record_id",
                                           vector_class_probability("probability").alias("probability_loaded"))
    # The reloaded scores are written and read back in the original session to be compared.
    after_local = spark.read.parquet(_write_tmp(after, spark))
    joined = before.join(after_local, "record_id", "inner")
    return joined.select("record_id", "probability_saved", "probability_loaded",
                         (F.col("probability_saved") == F.col("probability_loaded")).alias("same"))


def _write_tmp(df: DataFrame, spark: SparkSession) -> str:
    path = scratch_path(spark, "scores")
    df.write.mode("overwrite").parquet(path)
    return path


def gbt_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meta-learner on logged base probabilities: fitted on each run's train rows, scoring its test rows."""
    from sparktab.plans.score_queries import stack_meta_features
    feats = stack_meta_features(spark, base_dir).where(F.col("features").isNotNull() & F.col("label").isNotNull())
    feats = dealt_for_fits(written(feats, "meta-features"), "run_id", "record_id", least=META_PARTITION_ROWS)
    feats = feats.withColumn("features_vec", to_vector("features")).withColumn("label", F.col("label").cast("int")).persist()
    grid = tables.param_grid(spark, base_dir)
    runs = sorted(r[0] for r in feats.where(F.col("split") == "train").select("run_id").distinct().collect())
    out = None
    for run in runs:
        _, meta = models.preset(grid, schemas.META_MODEL, "meta")
        m = meta.fit(feats.where((F.col("run_id") == run) & (F.col("split") == "train")))
        s = m.transform(feats.where((F.col("run_id") == run) & (F.col("split") == "test")))
        part = s.select("run_id", "record_id", "label", vector_class_probability("probability").alias("probability"),
                        F.col("prediction").cast("int").alias("prediction"))
        out = part if out is None else out.unionByName(part)
    return out


def _search(p: Prepared, family: str) -> tuning.Search:
    return tuning.grid_search(p.train, family, models.grid_rows(p.grid, family, "search"))


def cv_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold search over the logistic settings; mean AUC per setting, winner refitted."""
    return tuning.results_frame(spark, _search(prepare_for_search(spark, base_dir), "logistic_regression").scores)


def cv_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold search over the tree settings."""
    return tuning.results_frame(spark, _search(prepare_for_search(spark, base_dir), "decision_tree").scores)


def cv_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold search over the forest settings."""
    return tuning.results_frame(spark, _search(prepare_for_search(spark, base_dir), "random_forest").scores)


def _test_report(scored: DataFrame) -> DataFrame:
    return _report(scored).withColumnsRenamed({c: f"test_{c}" for c in ("accuracy", "weighted_f1", "auc")})


def _with_settings(report: DataFrame, found: dict[str, tuning.Search], id_col: str) -> DataFrame:
    """Add each family's winning setting and its mean AUC in the search; null for models that no search chose."""
    won = report.sparkSession.createDataFrame([(f, s.best_id, s.scores[s.best_id]) for f, s in found.items()],
                                              f"model string, {id_col} bigint, mean_cv_auc double")
    return report.join(won, "model", "left")


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search's winner, refitted on all train rows, scored on train and test."""
    p = prepare_for_search(spark, base_dir)
    found = {f: _search(p, f) for f in BASES}
    report = _report(_both_splits(p, {f: s.best_model for f, s in found.items()}))
    return _with_settings(report, found, "setting_id").select("model", "split", "setting_id", "accuracy", "weighted_f1", "auc")


def stack_tuned_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stack of the three search winners compared with its bases on test."""
    p = prepare_for_search(spark, base_dir)
    found = {f: _search(p, f) for f in BASES}
    stack = _fit_stack(p, [found[f].best_model for f in BASES])
    report = _test_report(_stack_scores(stack, p.test, "test"))
    return _with_settings(report, found, "setting_id").select("model", "setting_id", "test_accuracy", "test_weighted_f1", "test_auc")


def cv_smote_per_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic search where only the four training folds are oversampled, never the held-out fold."""
    p = prepare(spark, base_dir, with_folds=True, oversample=False)
    settings = models.grid_rows(p.grid, "logistic_regression", "search")
    shared, evaluator, est = tuning.shared_fits(settings), tuning.auc_evaluator(), models.new_estimator("logistic_regression")
    scores = dict.fromkeys(dict(settings), 0.0)
    for f in range(5):
        fit_rows = p.train.where(F.col("fold") != f).select("record_id", "label", "features")
        over = smote_op.smote(fit_rows, "record_id", "label", "features", 5, SEED)
        over = cut_lineage(over.withColumn("features_vec", to_vector("features"))).persist()
        held = p.train.where(F.col("fold") == f)
        for first, others in shared.items():
            model = est.copy(models.param_map(est, "logistic_regression", dict(settings)[first])).fit(over)
            auc = evaluator.evaluate(model.transform(held))
            scores |= {sid: scores[sid] + auc / 5 for sid in others}
        over.unpersist()
    return tuning.results_frame(spark, scores)


def train_stacked_ensemble(spark: SparkSession, base_dir: str, out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """The whole training job: encode, oversample, fit bases and stack once each, save them, write feature tables, report.

    The saved model is the one that the scoring jobs find in ``store`` for the same training rows.
    """
    return train_on(prepare(spark, base_dir), out_dir or scratch_path(spark, "training"),
                    store or model_store.default_store(spark), training_key(spark, base_dir))


def train_on(p: Prepared, out_dir: str, store: str, key: str) -> DataFrame:
    """Train on prepared rows: model into the store, feature tables into ``out_dir``, metrics per model and split returned."""
    export_features(p, out_dir)
    stack = _fit_stack(p)
    save_scorer(p, stack, store, key)
    return _report(_stack_scores(stack, p.train, "train").unionByName(_stack_scores(stack, p.test, "test")))


def export_features(p: Prepared, out_dir: str) -> dict:
    """Oversampled train and encoded test as CSV: bracketed feature text and label."""
    train_txt = p.train.select("record_id", "sample", bracketed_text("features").alias("features"), "label")
    test_txt = p.test.select("record_id", bracketed_text("features").alias("features"),
                             F.col("label").cast("int").alias("label"))
    csv_io.write_csv(train_txt, f"{out_dir}/train_features")
    csv_io.write_csv(test_txt, f"{out_dir}/test_features")
    return {"train": f"{out_dir}/train_features", "test": f"{out_dir}/test_features"}


def feature_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both feature tables as CSV and read the test rows back."""
    p = prepare(spark, base_dir)
    paths = export_features(p, out_dir or scratch_path(spark, "feature-csv"))
    back = csv_io.read_csv(spark, paths["test"], "record_id bigint, features string, label int")
    return back


def parse_feature_text(df: DataFrame) -> DataFrame:
    return df.withColumn("values", parse_bracketed("features"))


def tuning_session(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tuning flow: three searches, winners refitted, compared on test with the preset stack.

    ``out_dir`` keeps the mean AUC of every setting in ``search_scores``, to see how close the others came.
    """
    p = prepare_for_search(spark, base_dir)
    found = {f: _search(p, f) for f in BASES}
    scores = [tuning.results_frame(spark, s.scores).withColumn("model", F.lit(f)) for f, s in found.items()]
    split.union_all(scores).write.parquet(f"{out_dir or scratch_path(spark, 'tuning')}/search_scores")
    tuned = [_scored_rows(f, "test", s.best_model.transform(p.test)) for f, s in found.items()]
    stack = _scored_rows("stack", "test", _fit_stack(p).transform(p.test))
    report = _with_settings(_test_report(split.union_all([*tuned, stack])), found, "best_setting_id")
    return report.select("model", "best_setting_id", "mean_cv_auc", "test_accuracy", "test_weighted_f1", "test_auc")
