"""Plan shape and persistence: scoring never shuffles; saved models score identically."""

from __future__ import annotations

from hookline.operators.scoring import normalise_messages, score_normalised
from hookline.plans import training
from hookline.plans.dataset import MailDataset

KEYS = ["message_id", "received_at"]


def test_scoring_plan_has_no_shuffle(spark, small):
    ds = MailDataset.open(spark, small)
    normal = normalise_messages(ds.inbox(), KEYS)
    scored = score_normalised(normal, ds.feature_space(), ds.given_models()["svm"], KEYS)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_saved_model_scores_identically(spark, tiny):
    first = training.load_or_train(spark, tiny)
    again = training.load_or_train(spark, tiny)
    assert again.version == first.version
    assert [f.weights for f in again.model.folds] == [f.weights for f in first.model.folds]
    a = training.score_with_trained_model(spark, tiny).orderBy(*KEYS).collect()
    b = training.score_with_trained_model(spark, tiny).orderBy(*KEYS).collect()
    assert [(r.probability, r.verdict, r.explanation) for r in a] == [(r.probability, r.verdict, r.explanation) for r in b]
    assert all(50.0 <= r.confidence <= 100.0 for r in a)
    assert all(len(r.signals) == 5 for r in a)
    retrained = training.load_or_train(spark, tiny, retrain=True)
    assert retrained.version != first.version
    for f_old, f_new in zip(first.model.folds, retrained.model.folds):
        assert max(abs(x - y) for x, y in zip(f_old.weights, f_new.weights)) < 1e-6


def test_transform_before_fit_fails(spark, tiny):
    import pytest

    from hookline.operators.features import FeatureExtractor

    with pytest.raises(RuntimeError):
        FeatureExtractor().transform(MailDataset.open(spark, tiny).split("test"))
