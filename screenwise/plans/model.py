"""No-show model queries and the training job over a folder of raw extracts.

Model artifacts live in the session's shared work folder under a fingerprint
of the input files, so they are reused exactly while the input is unchanged:

* the model rows are written once and read back, which persists the feature
  table and cuts the lineage of the master joins (every fit, and every refit
  after a lost executor, re-reads committed files);
* fitted models are saved together with their encoding, so scoring queries load
  the model the training job fitted instead of refitting.
"""

from __future__ import annotations

import json

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.histogram import equal_width_histogram
from ..functions.logistic import LinearModel
from ..operators import master as M
from ..operators import model as ML
from ..sources import store
from ..sources.tables import load_tables, table_path
from .jobs import run_concurrently

_MASTER_TABLES = ("appointment", "patient", "insurance_type", "clinic_location", "provider", "screening_type",
                  "screening")
_DONE = "done/_SUCCESS"
_LINEAR_SCHEMA = "coefficients array<double>, intercept double"


def _model_dir(spark: SparkSession, path: str) -> str:
    key = f"{store.input_fingerprint(spark, [table_path(path, t) for t in _MASTER_TABLES])}-{ML.settings_key()}"
    return f"{store.work_root(spark)}/screenwise/model/{key}"


def model_records(spark: SparkSession, path: str) -> DataFrame:
    """All master rows of this input shaped for the model, those without age or lead time included, written once."""
    rows_dir = f"{_model_dir(spark, path)}/rows"
    stored = store.read_latest(spark, rows_dir)
    if stored is not None:
        return stored
    master = M.build_master(load_tables(spark, path), ML.MODEL_MASTER_COLUMNS)
    return spark.read.parquet(store.write_version(ML.model_rows(master, keep_null_numeric=True), rows_dir))


def model_table(spark: SparkSession, path: str) -> DataFrame:
    """The model rows (key, status, features, label) of this input: the records whose numeric features are known."""
    return model_records(spark, path).where(F.col("age").isNotNull() & F.col("lead_time_days").isNotNull())


def _save(spark: SparkSession, fitted: ML.FittedModel, model_dir: str) -> None:
    enc = fitted.encoding
    version = store.version_path(model_dir, store.next_version(spark, model_dir))
    if isinstance(fitted.model, LinearModel):
        spark.createDataFrame([(fitted.model.coefficients, fitted.model.intercept)], _LINEAR_SCHEMA).write.parquet(f"{version}/model")
    else:
        fitted.model.write().save(f"{version}/model")
    payload = json.dumps({"means": enc.means, "sds": enc.sds, "levels": enc.levels})
    spark.createDataFrame([(payload,)], "encoding string").write.parquet(f"{version}/encoding")
    spark.createDataFrame([], "done boolean").write.parquet(f"{version}/done")


def _load(spark: SparkSession, model_dir: str, kind) -> ML.FittedModel | None:
    version = store.latest_version(spark, model_dir, marker=_DONE)
    if version is None:
        return None
    base = store.version_path(model_dir, version)
    enc = json.loads(spark.read.parquet(f"{base}/encoding").first()["encoding"])
    if kind is LinearModel:
        model = LinearModel(**spark.read.parquet(f"{base}/model").first().asDict())
    else:
        model = kind.load(f"{base}/model")
    return ML.FittedModel(ML.Encoding(enc["means"], enc["sds"], enc["levels"]), model)


def fitted_logistic(spark: SparkSession, path: str) -> ML.FittedModel:
    """The logistic model fitted on all model rows of this input (loaded when already saved)."""
    model_dir = f"{_model_dir(spark, path)}/logistic"
    fitted = _load(spark, model_dir, LinearModel)
    if fitted is None:
        fitted = ML.fit_logistic_model(model_table(spark, path))
        _save(spark, fitted, model_dir)
    return fitted


def fitted_tree(spark: SparkSession, path: str) -> ML.FittedModel:
    """The decision tree fitted on all model rows of this input (loaded when already saved)."""
    model_dir = f"{_model_dir(spark, path)}/tree"
    fitted = _load(spark, model_dir, DecisionTreeRegressionModel)
    if fitted is None:
        fitted = ML.fit_tree_model(model_table(spark, path))
        _save(spark, fitted, model_dir)
    return fitted


def prepare_features(spark: SparkSession, path: str) -> DataFrame:
    """Model rows: the eight features and the no-show label."""
    return ML.prepare_features(M.build_master(load_tables(spark, path), ML.MODEL_MASTER_COLUMNS))


def feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Standardized and one-hot encoded feature arrays with their names."""
    rows = ML.prepare_features(M.build_master(load_tables(spark, path), ML.MODEL_MASTER_COLUMNS))
    return ML.feature_matrix(rows)


def balanced_weights(spark: SparkSession, path: str) -> DataFrame:
    """Class weights balancing no-shows against other visits."""
    rows = ML.prepare_features(M.build_master(load_tables(spark, path), ML.MODEL_MASTER_COLUMNS))
    return ML.balanced_weights(rows).select("appointment_id", ML.LABEL, "weight")


def stratified_folds(spark: SparkSession, path: str, k: int = ML.FOLDS, seed: int = ML.SEED) -> DataFrame:
    """Five stratified, shuffled cross-validation folds."""
    rows = ML.prepare_features(M.build_master(load_tables(spark, path), ML.MODEL_MASTER_COLUMNS))
    return ML.stratified_folds(rows, k, seed).select("appointment_id", ML.LABEL, "fold")


def fit_logistic(spark: SparkSession, path: str) -> DataFrame:
    """Coefficients of the logistic model fitted on all model rows."""
    return ML.coefficients(spark, fitted_logistic(spark, path))


def top_coefficients(spark: SparkSession, path: str, k: int | None = 10) -> DataFrame:
    """Largest logistic coefficients with display names."""
    return ML.top_coefficients(fit_logistic(spark, path), k)


def fit_tree(spark: SparkSession, path: str) -> DataFrame:
    """Leaf probabilities of the decision tree fitted on all model rows."""
    return ML.tree_scores(model_table(spark, path), fitted_tree(spark, path))


def cross_validated_auc(spark: SparkSession, path: str) -> DataFrame:
    """Held-out AUC per model and fold."""
    return ML.cross_validated_auc(model_table(spark, path))


def temporal_validation(spark: SparkSession, path: str) -> DataFrame:
    """The logistic model as it would be used: fitted on resolved visits of earlier years, judged on the next."""
    master = M.build_master(load_tables(spark, path), (*ML.MODEL_MASTER_COLUMNS, "year"))
    resolved = master.where(F.col("status").isin(M.COMPLETED, M.NO_SHOW))
    return ML.temporal_validation(store.materialize(ML.model_rows(resolved, also=("year",))))


def score_appointments(spark: SparkSession, path: str) -> DataFrame:
    """Logistic probability and prediction for every model row."""
    return ML.score_appointments(model_table(spark, path), fitted_logistic(spark, path))


def confusion_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Actual against predicted no-show on the training rows."""
    return ML.confusion_matrix(score_appointments(spark, path))


def classification_report(spark: SparkSession, path: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages."""
    return ML.classification_report(confusion_matrix(spark, path))


def score_histogram_by_status(spark: SparkSession, path: str, bins: int = 30) -> DataFrame:
    """Histogram of modelled probability per actual status on a shared grid."""
    scored = score_appointments(spark, path).where(F.col("status").isNotNull()).select("status", "probability")
    return equal_width_histogram(scored, "probability", bins, by=["status"])


def score_scheduled_appointments(spark: SparkSession, path: str) -> DataFrame:
    """No-show and show probabilities and risk tier of appointments still scheduled."""
    fitted = fitted_logistic(spark, path)
    return ML.score_records(model_records(spark, path).where(F.col("status") == M.SCHEDULED), fitted)


def calibrated_noshow_risk(spark: SparkSession, path: str) -> DataFrame:
    """True no-show probability and risk tier of resolved visits, from models that haven't seen them.

    Keeps the model of all resolved visits with its calibration, and writes score,
    probability and risk tier of the visits still scheduled.
    """
    master = M.build_master(load_tables(spark, path), ML.MODEL_MASTER_COLUMNS)
    rows = store.materialize(ML.model_rows(master.where(F.col("status").isin(M.COMPLETED, M.NO_SHOW, M.SCHEDULED))))
    calibrated = ML.calibrate(rows.where(F.col("status") != M.SCHEDULED))
    base = f"{_model_dir(spark, path)}/calibrated"
    _save(spark, calibrated.model, f"{base}/logistic")
    calibrated.calibration.write().save(store.version_path(f"{base}/calibration", store.next_version(spark, f"{base}/calibration")))
    waiting = rows.where(F.col("status") == M.SCHEDULED).select("appointment_id", ML.linear_probability(calibrated.model).alias("score"))
    store.write_version(calibrated.probability(waiting), f"{base}/scheduled")
    return calibrated.probability(calibrated.held_out)


def train_and_evaluate(spark: SparkSession, path: str) -> DataFrame:
    """Train and evaluate both models; save them and write scores, confusion matrix, report and coefficients."""
    model_dir = _model_dir(spark, path)
    result = ML.train_and_evaluate(model_table(spark, path))
    run_concurrently(
        [
            lambda: _save(spark, result.logistic, f"{model_dir}/logistic"),
            lambda: _save(spark, result.tree, f"{model_dir}/tree"),
            lambda: store.write_version(result.scores, f"{model_dir}/scores"),
            lambda: store.write_version(result.tree_scores, f"{model_dir}/tree_scores"),
            lambda: store.write_version(result.confusion, f"{model_dir}/confusion_matrix"),
            lambda: store.write_version(result.report, f"{model_dir}/classification_report"),
            lambda: store.write_version(result.coefficients, f"{model_dir}/coefficients"),
            lambda: store.write_version(result.folds, f"{model_dir}/cv_auc"),
        ]
    )
    return result.metrics
