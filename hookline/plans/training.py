"""Training jobs: fit, evaluate, save and load the scoring model.

The scoring model is the three-fold calibrated squared-hinge SVM over the
feature space fitted on the cleaned train split. It is saved with a copy of
its feature extractor as one published version (see
:mod:`hookline.sources.store`): the extractor tables and the model table are
written first, then the version is marked complete, so a failed retrain
leaves the previous model in use and a half-written one is never loaded.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.operators import evaluation, splits
from hookline.operators.features import FeatureSpace, featurize
from hookline.operators.models import LinearModel, model_from_table, model_table_rows, score_all_models
from hookline.operators.training import (
    calibrated_svm,
    check_labels,
    class_balance_weights,
    fit_both_models,
    fit_logistic_regression,
    fit_sigmoid,
    fit_squared_hinge_svm,
    heldout_margins,
    suspect_labels,
    training_rows,
    weight_rows,
)
from hookline.plans.dataset import MailDataset, load_feature_space, save_feature_space
from hookline.session import HadoopFS, cut_lineage, work_dir
from hookline.sources.store import is_complete, new_version, publish

log = logging.getLogger(__name__)
_LOCK = threading.RLock()

MODEL_TABLE_SCHEMA = "fold int, name string, weight double"
WEIGHT_SCHEMA = "feature_idx int, name string, weight double"


@dataclass
class SavedModel:
    version: str
    space: FeatureSpace
    model: LinearModel


def _ds(spark: SparkSession, root: str) -> MailDataset:
    return MailDataset.open(spark, root)


def _train_rows(ds: MailDataset) -> DataFrame:
    train = ds.split("train")
    check_labels(train)
    return training_rows(train, ds.feature_space())


def _folded_rows(ds: MailDataset) -> DataFrame:
    """Stored training rows with their calibration fold."""
    return splits.with_folds(cut_lineage(_train_rows(ds)), splits.fold_cuts(ds.split("train")))


# -- single fits ------------------------------------------------------------------

def class_balance_weights_job(spark: SparkSession, root: str) -> DataFrame:
    return class_balance_weights(_ds(spark, root).split("train"))


def fit_logistic_regression_job(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    rows = cut_lineage(_train_rows(ds))
    model = fit_logistic_regression(rows, ds.feature_space())
    return spark.createDataFrame(weight_rows(model, ds.feature_space()), WEIGHT_SCHEMA)


def fit_linear_svm_job(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    rows = cut_lineage(_train_rows(ds))
    model = fit_squared_hinge_svm(rows, ds.feature_space())
    return spark.createDataFrame(weight_rows(model, ds.feature_space()), WEIGHT_SCHEMA)


def assign_calibration_folds_job(spark: SparkSession, root: str) -> DataFrame:
    return splits.calibration_folds(_ds(spark, root).split("train"))


def fit_calibration_sigmoid_job(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    """Sigmoid per fold of a given model, fitted on that fold's held-out training rows."""
    ds = _ds(spark, root)
    given = ds.given_models()[model]
    rows = _folded_rows(ds)
    out = []
    for fold_model in given.folds:
        held = rows.filter(F.col("fold") == fold_model.fold)
        slope, offset, n = fit_sigmoid(heldout_margins(held, fold_model))
        out.append((fold_model.fold, n, slope, offset))
    return spark.createDataFrame(out, "fold int, n_heldout long, slope double, offset double")


def _fit_calibrated(ds: MailDataset) -> LinearModel:
    return calibrated_svm(_folded_rows(ds), ds.feature_space())


def _model_frame(spark: SparkSession, model: LinearModel, space: FeatureSpace) -> DataFrame:
    return spark.createDataFrame(model_table_rows(model, space), MODEL_TABLE_SCHEMA)


def calibrated_svm_job(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return _model_frame(spark, _fit_calibrated(ds), ds.feature_space())


def suspect_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Training messages whose label a model trained without them contradicts, for review."""
    ds = _ds(spark, root)
    return suspect_labels(_folded_rows(ds), ds.feature_space())


# -- saved scoring model -------------------------------------------------------------

def model_store(spark: SparkSession, root: str) -> str:
    """Folder of the models trained for ``root``; finding it needs no look at the corpus."""
    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/models/{key}"


def _has_both(spark: SparkSession, version: str) -> bool:
    fs = HadoopFS(spark, version)
    return (
        is_complete(spark, version)
        and fs.exists(f"{version}/model/_SUCCESS")
        and fs.exists(f"{version}/extractor/catalog/_SUCCESS")
    )


def save_model(spark: SparkSession, store: str, model: LinearModel, space: FeatureSpace) -> SavedModel:
    """Write extractor and model into a new version, then publish it."""
    version = new_version(store)
    save_feature_space(spark, space, f"{version}/extractor")
    _model_frame(spark, model, space).coalesce(1).write.parquet(f"{version}/model")
    publish(spark, version)
    return SavedModel(version, space, model)


def load_model(spark: SparkSession, version: str) -> SavedModel:
    space = load_feature_space(spark, f"{version}/extractor")
    rows = spark.read.parquet(f"{version}/model").collect()
    model = model_from_table("svm", [(r["fold"], r["name"], r["weight"]) for r in rows], space)
    return SavedModel(version, space, model)


def train_and_save(spark: SparkSession, root: str) -> SavedModel:
    ds = _ds(spark, root)
    model = _fit_calibrated(ds)
    return save_model(spark, model_store(spark, root), model, ds.feature_space())


def load_or_train(spark: SparkSession, root: str, retrain: bool = False) -> SavedModel:
    """Load the newest saved model with its extractor, or train and save one."""
    with _LOCK:
        store = model_store(spark, root)
        if not retrain:
            fs = HadoopFS(spark, store)
            for name in sorted((d for d in fs.list_dirs(store) if d.startswith("v-")), reverse=True):
                if _has_both(spark, f"{store}/{name}"):
                    return load_model(spark, f"{store}/{name}")
        return train_and_save(spark, root)


def train_scoring_model(spark: SparkSession, root: str) -> DataFrame:
    saved = train_and_save(spark, root)
    return spark.read.parquet(f"{saved.version}/model")


def load_or_train_model(spark: SparkSession, root: str, retrain: bool = False) -> DataFrame:
    saved = load_or_train(spark, root, retrain)
    return spark.read.parquet(f"{saved.version}/model")


def score_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    from hookline.operators.scoring import SCORE_COLUMNS, normalise_messages, score_normalised
    from hookline.plans.queries import INBOX_KEYS, write_scored

    saved = load_or_train(spark, root)
    normal = normalise_messages(_ds(spark, root).inbox(), INBOX_KEYS)
    scored = score_normalised(normal, saved.space, saved.model, INBOX_KEYS).select(*INBOX_KEYS, *SCORE_COLUMNS)
    return write_scored(spark, scored, "inbox-trained")


# -- the training and evaluation job -------------------------------------------------

def train_evaluate_models(spark: SparkSession, root: str, n_top: int = 15, n_errors: int = 3) -> DataFrame:
    """Fit both models on train, score test, report metrics, weights and worst errors."""
    ds = _ds(spark, root)
    space = ds.feature_space()
    rows = _folded_rows(ds)
    n_train = rows.count()
    models = fit_both_models(rows, space)

    test = ds.split("test")
    feats = featurize(test, space, keep_signals=False)
    preds = cut_lineage(score_all_models(feats, models, ["row_id", "label", "dataset_name"]))
    n_test = test.count()
    names = spark.createDataFrame([(m,) for m in models], "model string")
    metrics = evaluation.compare_models(preds, names)

    _write_training_reports(spark, ds, models, space, preds, test, n_top, n_errors)
    return metrics.select(
        "model",
        F.lit(n_train).cast("long").alias("n_train"),
        F.lit(n_test).cast("long").alias("n_test"),
        "auc",
        "tp",
        "fp",
        "tn",
        "fn",
    )


def _write_training_reports(spark, ds, models, space, preds, test, n_top, n_errors) -> None:
    names = space.names
    weights = spark.createDataFrame(
        [(m, i, names[i], float(w)) for m, model in models.items() for i, w in enumerate(model.avg_weights)],
        "model string, feature_idx int, name string, weight double",
    )
    version = new_version(f"{work_dir(spark)}/reports/training")
    evaluation.top_features(weights, n_top).write.parquet(f"{version}/top_features")
    evaluation.signal_weight_ranking(weights).write.parquet(f"{version}/signal_weights")
    evaluation.worst_errors(preds, test, n_errors, True).write.parquet(f"{version}/worst_false_positives")
    evaluation.worst_errors(preds, test, n_errors, False).write.parquet(f"{version}/worst_false_negatives")
    publish(spark, version)
    log.info("training reports written to %s", version)
