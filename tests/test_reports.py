"""Reports against plain pandas statements of their rules, and what they give for missing input."""

from __future__ import annotations

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hookline.functions.vocabulary import SIGNAL_NAMES
from hookline.operators import evaluation
from hookline.plans import queries as q

PREDICTIONS = "model string, row_id long, label int, dataset_name string, margin double, probability double, prediction int"


@pytest.fixture(scope="module")
def cleaned(spark, tiny):
    return q.prepare_corpus(spark, tiny).toPandas()


@pytest.fixture(scope="module")
def signals(spark, tiny, cleaned):
    block = q.signal_block(spark, tiny).toPandas()
    return block.merge(cleaned[["row_id", "label", "split", "dataset_name"]], on="row_id")


@pytest.fixture(scope="module")
def predictions(spark, tiny, cleaned):
    return q.predict_test_split(spark, tiny).toPandas().merge(cleaned[["row_id", "dataset_name"]], on="row_id")


def test_split_source_statistics(spark, tiny, cleaned):
    got = q.split_source_statistics(spark, tiny).toPandas()
    whole = got[got.level == "all"].iloc[0]
    assert (whole.n, whole.n_phishing) == (len(cleaned), (cleaned.label == 1).sum())
    assert whole.avg_text_length == pytest.approx(cleaned.text.str.len().mean())
    for (split, source), rows in cleaned.groupby(["split", "dataset_name"]):
        r = got[(got.level == "pair") & (got.split == split) & (got.dataset_name == source)].iloc[0]
        assert (r.n, r.n_phishing, r.n_with_sender) == (len(rows), rows.label.sum(), rows.sender_email.notna().sum())
        assert r.avg_text_length == pytest.approx(rows.text.str.len().mean())


def test_signal_reports(spark, tiny, signals):
    train = signals[signals.split == "train"]
    scales = q.signal_scale_factors(spark, tiny).toPandas().set_index("signal")
    means = train.groupby("label")[list(SIGNAL_NAMES)].mean()
    gaps = (means.loc[1] - means.loc[0])
    contrast = q.signal_class_contrast(spark, tiny).toPandas().set_index("signal")
    assert set(contrast.index) == set(gaps[gaps.abs() > 0.01].index)
    for name in SIGNAL_NAMES:
        assert scales.loc[name, "max_abs"] == pytest.approx(train[name].abs().max())
        assert scales.loc[name, "divisor"] == pytest.approx(train[name].abs().max() or 1.0)
        if name in contrast.index:
            assert contrast.loc[name, "diff"] == pytest.approx(gaps[name])
    profile = q.source_signal_profile(spark, tiny).toPandas()
    want = signals.groupby(["dataset_name", "label"])["url_count"].mean()
    for r in profile[(profile.signal == "url_count") & profile.dataset_name.notna()].itertuples():
        assert r.mean_value == pytest.approx(want[r.dataset_name, r.label])


def test_model_reports(spark, tiny, predictions):
    table = q.compare_models(spark, tiny).toPandas().set_index("model")
    for model, rows in predictions.groupby("model"):
        score = rows.probability.round(9)
        bad, good = score[rows.label == 1].to_numpy(), score[rows.label == 0].to_numpy()
        wins = (bad[:, None] > good).sum() + 0.5 * (bad[:, None] == good).sum()
        assert table.loc[model, "auc"] == pytest.approx(wins / (len(bad) * len(good)))
        assert table.loc[model, "accuracy"] == pytest.approx((rows.label == rows.prediction).mean())
    by_source = q.error_analysis_by_source(spark, tiny).toPandas()
    assert by_source.n.sum() == len(predictions)
    for r in by_source[by_source.dataset_name.notna()].itertuples():
        rows = predictions[(predictions.model == r.model) & (predictions.dataset_name == r.dataset_name)]
        assert (r.n, r.fn) == (len(rows), ((rows.label == 1) & (rows.prediction == 0)).sum())
        assert r.mean_probability == pytest.approx(rows.probability.mean())


@pytest.mark.parametrize("report, label", [(q.worst_false_positives, 0), (q.worst_false_negatives, 1)])
def test_worst_errors(spark, tiny, predictions, report, label):
    got = report(spark, tiny).toPandas()
    wrong = predictions[(predictions.label == label) & (predictions.prediction != label)]
    for model, rows in wrong.assign(score=wrong.probability.round(9)).groupby("model"):
        want = rows.sort_values(["score", "row_id"], ascending=[label == 1, True]).head(3)
        assert got[got.model == model].sort_values("rank").row_id.tolist() == want.row_id.tolist()


def test_every_model_is_reported_without_test_rows(spark):
    none = spark.createDataFrame([], PREDICTIONS)
    models = spark.createDataFrame([("a",), ("b",)], "model string")
    counts = evaluation.with_every_model(evaluation.confusion_matrix(none), models)
    assert sorted(map(tuple, counts.collect())) == [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]
    assert evaluation.classification_report(counts).count() == 10
    areas = evaluation.with_every_model(evaluation.roc_auc(none), models)
    assert sorted(map(tuple, areas.collect())) == [("a", None, 0, 0), ("b", None, 0, 0)]


def test_new_model_weights_are_noticed(spark, tiny, tmp_path):
    for name in ("mail_corpus", "model_weights", "model_folds"):
        shutil.copyfile(f"{tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    root = str(tmp_path)
    before = q.predict_test_split(spark, root).toPandas().set_index(["model", "row_id"]).margin
    folds = pd.read_parquet(f"{root}/model_folds.parquet")
    folds["intercept"] += 2.0
    folds.to_parquet(f"{root}/model_folds.parquet", coerce_timestamps="us")
    after = q.predict_test_split(spark, root).toPandas().set_index(["model", "row_id"]).margin
    assert np.allclose(after.loc[before.index], before + 2.0)


def test_duplicate_report_shuffles_no_text(spark, tiny):
    plan = q.duplicate_message_groups(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "message" in exchange and "text" not in exchange


def test_probability_calibration(spark, tiny, predictions):
    got = q.probability_calibration(spark, tiny).toPandas().set_index(["model", "bin"]).sort_index()
    score = predictions.probability.round(9)
    tenths = predictions.assign(score=score, bin=np.minimum((score * 10).astype(int), 9))
    want = tenths.groupby(["model", "bin"]).agg(n=("label", "size"), n_phishing=("label", "sum"), mean=("score", "mean"))
    assert got.n.to_dict() == want.n.to_dict() and got.n_phishing.to_dict() == want.n_phishing.to_dict()
    assert np.allclose(got.mean_probability, want["mean"]) and np.allclose(got.phishing_rate, want.n_phishing / want.n)


def test_scores_on_a_border_belong_to_the_upper_tenth(spark):
    scores = [b / 10 for b in range(11)] + [0.299999999, 0.999999999]
    rows = spark.createDataFrame([(s,) for s in scores], "s double").select("s", evaluation.tenth(F.col("s")).alias("b"))
    assert [r["b"] for r in rows.collect()] == [*range(10), 9, 2, 9]


def test_drift_between_saved_versions(spark, tiny, cleaned):
    there = q.model_drift_by_source(spark, tiny, 1, 3).toPandas().fillna({"dataset_name": ""}).set_index("dataset_name")
    back = q.model_drift_by_source(spark, tiny, 3, 1).toPandas().fillna({"dataset_name": ""}).set_index("dataset_name").loc[there.index]
    sizes = cleaned[cleaned.split == "test"].dataset_name.fillna("").value_counts().to_dict()
    assert there.n.to_dict() == sizes and [sum(h) for h in there.old_histogram] == [sum(h) for h in there.new_histogram] == there.n.tolist()
    assert there.to_phishing.tolist() == back.to_legitimate.tolist() and there.old_mean.tolist() == pytest.approx(back.new_mean.tolist())
    assert list(map(list, there.new_histogram)) == list(map(list, back.old_histogram))
    same = q.model_drift_by_source(spark, tiny, 2, 2).toPandas()
    assert same.to_phishing.sum() == same.to_legitimate.sum() == 0
    with pytest.raises(ValueError, match="77"):
        q.model_drift_by_source(spark, tiny, 77)
