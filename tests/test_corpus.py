"""Cleaning, audit and duplicate reports against a plain pandas statement of the rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hookline.operators import cleaning
from hookline.plans import corpus
from hookline.plans import queries as q
from rules import clean, signals

COLUMNS = ["row_id", "text", "subject", "label", "sender", "sender_name", "sender_email", "sender_domain",
           "receiver", "receiver_email", "receiver_domain", "urls", "dataset_name", "split"]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, small):
    import os

    return small if request.param == "sf0.01" else os.path.join(os.path.dirname(small), "odd")


def test_prepare_corpus_matches_rules(spark, root):
    raw = pd.read_parquet(f"{root}/mail_corpus.parquet")
    expected = clean(raw)
    got = q.prepare_corpus(spark, root).toPandas()
    assert len(got) == len(expected)
    exp = {r.row_id: tuple(_norm(getattr(r, c)) for c in COLUMNS) for r in expected.itertuples()}
    for r in got.itertuples():
        assert tuple(_norm(getattr(r, c)) for c in COLUMNS) == exp[r.row_id]


def test_cleaning_is_idempotent(spark, root):
    from hookline.operators.cleaning import clean_corpus

    once = q.prepare_corpus(spark, root)
    again = clean_corpus(once)
    cols = ["row_id", "text", "subject", "label", "sender", "sender_email", "split"]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, once.select(*cols).collect()))


def test_audit_law_and_counts(spark, root):
    audit = q.corpus_cleaning_audit(spark, root).toPandas().set_index("split")
    kept = q.prepare_corpus(spark, root).groupBy("split").count().toPandas().set_index("split")["count"]
    raw = pd.read_parquet(f"{root}/mail_corpus.parquet")
    for split, row in audit.iterrows():
        assert row.rows_in == (raw["split"] == split).sum()
        assert row.rows_in == row.dropped_placeholder + row.dropped_null_label + row.dropped_duplicate + row.rows_kept
        assert row.rows_kept == kept.get(split, 0)


def test_duplicate_groups(spark, root):
    raw = pd.read_parquet(f"{root}/mail_corpus.parquet")
    from rules import STRIPPED, _s

    df = raw.copy()
    for c in STRIPPED:
        df[c] = df[c].map(_s).astype(object)
    df = df[~df["text"].map(lambda v: (v or "").lower() in {"", "null", "empty", "nan", "none"})]
    df = df[df["label"].notna()]
    key = df[["text", "subject", "sender"]].astype(str).agg("\x00".join, axis=1)
    sizes = key.map(key.value_counts())
    expected_groups = key[sizes > 1].nunique()
    got = q.duplicate_message_groups(spark, root).toPandas()
    assert len(got) == expected_groups
    assert (got["copies"] >= 2).all()
    kept = set(q.prepare_corpus(spark, root).select("row_id").toPandas()["row_id"])
    assert set(got["kept_row_id"]) <= kept


def test_signal_block_matches_rules(spark, small):
    cleaned = q.prepare_corpus(spark, small).toPandas().set_index("row_id")
    got = q.signal_block(spark, small).toPandas().set_index("row_id")
    for row_id, r in cleaned.iterrows():
        want = signals(r.text, r.subject, r.sender_domain, r.sender_name, r.urls)
        have = got.loc[row_id].tolist()
        assert have == pytest.approx(want, rel=1e-12, abs=1e-12), row_id


def test_statistics_on_empty_input(spark):
    from hookline.operators.stats import corpus_statistics
    from hookline.plans.corpus import CLEAN_SCHEMA

    row = corpus_statistics(spark.createDataFrame([], CLEAN_SCHEMA)).first()
    assert (row.n_total, row.n_phishing, row.pct_phishing, row.avg_text_length, row.n_with_sender) == (0, 0, 0.0, 0.0, 0)


def test_audit_from_stored_table_equals_recomputed(spark, root):
    from hookline.operators.cleaning import cleaning_audit

    raw = spark.read.parquet(f"{root}/mail_corpus.parquet")
    stored = sorted(map(tuple, cleaning_audit(raw, q.prepare_corpus(spark, root)).collect()))
    recomputed = sorted(map(tuple, cleaning_audit(raw).collect()))
    assert stored == recomputed


def test_corpus_from_splits_stored_apart(spark, tiny, tmp_path):
    raw = spark.read.parquet(f"{tiny}/mail_corpus.parquet")
    train, test = (raw.where(F.col("split") == name).drop("split") for name in ("train", "test"))
    paths = {name: str(tmp_path / name) for name in ("test", "train", "late")}
    # Column order differs, and only one dataset has a column of its own.
    train.select(*reversed(train.columns)).write.parquet(paths["train"])
    test.withColumn("extra", F.lit(1)).write.parquet(paths["test"])
    test.limit(0).write.parquet(paths["late"])
    got = q.prepare_corpus_from_splits(spark, paths)
    expected = q.prepare_corpus(spark, tiny)
    assert got.schema == expected.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))

    report = corpus.prepare_corpus_from_splits(spark, dict(reversed(paths.items())), str(tmp_path / "store"))
    assert report.rows_read == {"late": 0, "train": train.count(), "test": test.count(), corpus.OTHER_SPLITS: 0}
    assert report.rows_kept == expected.count() and not report.reused
    assert corpus.prepare_corpus_from_splits(spark, paths, str(tmp_path / "store")).reused

    with pytest.raises(FileNotFoundError, match="'gone'"):
        q.prepare_corpus_from_splits(spark, paths | {"gone": str(tmp_path / "gone")})
    test.drop("urls").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="urls"):
        q.prepare_corpus_from_splits(spark, {"test": str(tmp_path / "narrow")})


def test_deliveries_in_any_order_equal_one_cleaning(spark, tiny, tmp_path):
    raw = spark.read.parquet(f"{tiny}/mail_corpus.parquet").where("row_id % 4 < 3 or split = 'test'")
    expected = sorted(map(str, cleaning.clean_corpus(raw).collect()))
    parts = [str(tmp_path / f"part-{i}") for i in range(3)]
    for i, path in enumerate(parts):
        raw.where(F.pmod(F.hash("row_id"), F.lit(3)) == i).write.parquet(path)
    for order in ([0, 1, 2], [2, 0, 1]):
        store = str(tmp_path / f"store-{order[0]}")
        before = {r["row_id"] for r in corpus.read_cleaned(spark, corpus.prepare_corpus(spark, parts[order[0]], store).path).collect()}
        for i in order[1:]:
            changes = {r["row_id"]: (r["change"], r["counterpart"]) for r in q.apply_corpus_delivery(spark, parts[i], store).collect()}
            after = {r["row_id"] for r in corpus.read_cleaned(spark, corpus.prepare_corpus(spark, parts[i], store).path).collect()}
            assert {k for k, v in changes.items() if v[0] == "added"} == after - before
            removed = {k: v[1] for k, v in changes.items() if v[0] == "removed"}
            assert set(removed) == before - after
            assert removed == {v[1]: k for k, v in changes.items() if v[0] == "added" and v[1] is not None}
            before = after
            assert q.apply_corpus_delivery(spark, parts[i], store).count() == 0
        path = corpus.prepare_corpus(spark, parts[0], store).path
        assert sorted(map(str, corpus.read_cleaned(spark, path).select(*cleaning.CLEAN_COLUMNS).collect())) == expected


def test_failed_deliveries_leave_the_stored_corpus(spark, tiny, tmp_path):
    store = str(tmp_path / "store")
    before = corpus.prepare_corpus(spark, f"{tiny}/mail_corpus.parquet", store)
    raw = spark.read.parquet(f"{tiny}/mail_corpus.parquet")
    with pytest.raises(ValueError, match="urls"):
        corpus.apply_delivery(spark, raw.drop("urls"), store)
    broken = raw.withColumn("row_id", F.col("row_id") + 10**9).withColumn("subject", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        corpus.apply_delivery(spark, broken, store)
    assert corpus.prepare_corpus(spark, f"{tiny}/mail_corpus.parquet", store).path == before.path
    with pytest.raises(FileNotFoundError):
        corpus.apply_delivery(spark, raw, str(tmp_path / "nothing"))
