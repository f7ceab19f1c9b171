"""TF-IDF space, given-model scoring and evaluation against brute-force Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hookline.plans import queries as q
from rules import tfidf, vocabulary


@pytest.fixture(scope="module")
def cleaned(spark, small):
    return q.prepare_corpus(spark, small).toPandas()


def test_vocabularies_match(spark, small, cleaned):
    train = cleaned[cleaned.split == "train"]
    for query, col, min_df, cap in [
        (q.fit_body_vocabulary, "text", 5, 10_000),
        (q.fit_subject_vocabulary, "subject", 3, 2_000),
    ]:
        want = vocabulary(train[col].tolist(), min_df, cap)
        got = query(spark, small).toPandas()
        assert list(got.term) == sorted(want)
        assert list(got.term_index) == list(range(len(got)))
        for r in got.itertuples():
            d, total, idf = want[r.term]
            assert (r.df, r.total) == (d, total)
            assert r.idf == pytest.approx(idf, rel=1e-12)


def test_test_terms_never_enter_vocabulary(spark, small, cleaned):
    from rules import terms

    train_terms = set()
    for t in cleaned[cleaned.split == "train"].text:
        train_terms.update(terms(t))
    body = set(q.fit_body_vocabulary(spark, small).toPandas().term)
    assert body <= train_terms


def test_featurize_corpus_matches(spark, small, cleaned):
    train = cleaned[cleaned.split == "train"]
    body = vocabulary(train.text.tolist(), 5, 10_000)
    subj = vocabulary(train.subject.tolist(), 3, 2_000)
    b_order = {t: i for i, t in enumerate(sorted(body))}
    s_order = {t: i for i, t in enumerate(sorted(subj))}
    got = q.featurize_corpus(spark, small).toPandas()
    width_text = len(body) + len(subj)
    by_row = defaultdict(dict)
    for r in got.itertuples():
        if r.feature_idx < width_text:
            by_row[r.row_id][r.feature_idx] = r.value
    for r in cleaned.itertuples():
        want = tfidf(r.text, body, 0, b_order)
        want.update(tfidf(r.subject, subj, len(body), s_order))
        have = by_row.get(r.row_id, {})
        assert set(have) == set(want), r.row_id
        for k, v in want.items():
            assert have[k] == pytest.approx(v, rel=1e-9)
        sq = sum(v * v for k, v in have.items() if k < len(body))
        assert sq == pytest.approx(1.0) or sq == 0


def _brute_predictions(spark, small):
    feats = q.featurize_corpus(spark, small).toPandas()
    test_ids = set(q.prepare_corpus(spark, small).filter("split = 'test'").toPandas().row_id)
    weights = pd.read_parquet(f"{small}/model_weights.parquet").drop_duplicates(["model", "fold", "feature"])
    folds = pd.read_parquet(f"{small}/model_folds.parquet").drop_duplicates(["model", "fold"])
    w = {(r.model, r.fold, r.feature): r.weight for r in weights.itertuples()}
    out = {}
    rows = defaultdict(list)
    for r in feats.itertuples():
        if r.row_id in test_ids:
            rows[r.row_id].append((r.name, r.value))
    for model, fs in folds.groupby("model"):
        for row_id in test_ids:
            ps, ms = [], []
            for f in fs.itertuples():
                m = f.intercept + sum(w.get((model, f.fold, n), 0.0) * v for n, v in rows.get(row_id, []))
                ms.append(m)
                ps.append(1.0 / (1.0 + math.exp(f.slope * m + f.offset)))
            out[(model, row_id)] = (float(np.mean(ms)), float(np.mean(ps)))
    return out


def test_predict_test_split_matches(spark, small):
    want = _brute_predictions(spark, small)
    got = q.predict_test_split(spark, small).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        m, p = want[(r.model, r.row_id)]
        assert r.margin == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.probability == pytest.approx(p, rel=1e-9, abs=1e-12)
        assert r.prediction == int(r.probability > 0.5)


def test_roc_auc_is_exact(spark, small):
    preds = q.predict_test_split(spark, small).toPandas()
    got = q.roc_auc(spark, small).toPandas().set_index("model")
    approx = q.approx_roc_auc(spark, small).toPandas().set_index("model")
    for model, g in preds.groupby("model"):
        s = g.probability.round(9)
        pos, neg = s[g.label == 1].to_numpy(), s[g.label == 0].to_numpy()
        wins = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
        assert got.loc[model, "auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert abs(approx.loc[model, "est_auc"] - got.loc[model, "auc"]) <= 0.005


def test_confusion_and_report(spark, small):
    preds = q.predict_test_split(spark, small).toPandas()
    cm = q.confusion_matrix(spark, small).toPandas().set_index("model")
    rep = q.classification_report(spark, small).toPandas()
    for model, g in preds.groupby("model"):
        tp = int(((g.label == 1) & (g.prediction == 1)).sum())
        fp = int(((g.label == 0) & (g.prediction == 1)).sum())
        fn = int(((g.label == 1) & (g.prediction == 0)).sum())
        tn = int(((g.label == 0) & (g.prediction == 0)).sum())
        assert tuple(cm.loc[model, ["tn", "fp", "fn", "tp"]]) == (tn, fp, fn, tp)
        r = rep[rep.model == model].set_index("row_name")
        p1 = tp / (tp + fp) if tp + fp else 0.0
        r1 = tp / (tp + fn) if tp + fn else 0.0
        assert r.loc["Phishing", "precision"] == pytest.approx(p1)
        assert r.loc["Phishing", "recall"] == pytest.approx(r1)
        assert r.loc["accuracy", "f1"] == pytest.approx((tp + tn) / len(g))
        assert r.loc["weighted avg", "support"] == len(g)


def test_minmax_scores_law(spark, small):
    got = q.minmax_scores(spark, small).toPandas()
    for _, g in got.groupby("model"):
        assert g.score.min() == 0.0 and g.score.max() == 1.0
        assert (g.sort_values("margin").score.diff().dropna() >= 0).all()


def test_top_features_and_signal_weights(spark, small):
    top = q.top_features(spark, small).toPandas()
    assert set(top.side) == {"phishing", "legitimate"}
    for (model, side), g in top.groupby(["model", "side"]):
        assert list(g.sort_values("rank")["rank"]) == list(range(1, 16))
        w = g.sort_values("rank").weight.to_numpy()
        assert (np.diff(w) <= 0).all() if side == "phishing" else (np.diff(w) >= 0).all()
    sig = q.signal_weights(spark, small).toPandas()
    assert sig.groupby("model").size().eq(22).all()


def test_worst_errors(spark, small):
    preds = q.predict_test_split(spark, small).toPandas()
    fp = q.worst_false_positives(spark, small).toPandas()
    for model, g in preds.groupby("model"):
        cand = g[(g.label == 0) & (g.prediction == 1)].assign(s=lambda d: d.probability.round(9))
        want = cand.sort_values(["s", "row_id"], ascending=[False, True]).row_id.head(3).tolist()
        assert fp[fp.model == model].sort_values("rank").row_id.tolist() == want
