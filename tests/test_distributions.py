"""Signal drift, thresholds and sender campaigns against plain statements of their rules."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hookline.functions.vocabulary import SIGNAL_NAMES
from hookline.operators import campaigns, distributions
from hookline.plans import queries as q

SIGNALS = ", ".join(f"{n} double" for n in SIGNAL_NAMES)


def signal_rows(spark, columns: list[list[float]]):
    """Rows with these values in the first signals; the others are 0."""
    rows = [tuple(map(float, r)) + (0.0,) * (len(SIGNAL_NAMES) - len(r)) for r in zip(*columns)]
    return spark.createDataFrame(rows, SIGNALS)


def distance(a: list[float], b: list[float]) -> float:
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def test_drift_is_the_exact_distance(spark):
    rng = random.Random(4)
    train = [[rng.choice([0, 1, 1, 5, 1e-9, 3e5]) for _ in range(90)], [rng.random() for _ in range(90)], [-rng.random() for _ in range(90)]]
    inbox = [[rng.choice([0, 1, 2, 5]) for _ in range(40)], [rng.random() ** 2 for _ in range(40)], [rng.gauss(0, 1) for _ in range(40)]]
    there = distributions.signal_drift(signal_rows(spark, train), signal_rows(spark, inbox)).toPandas().set_index("signal")
    back = distributions.signal_drift(signal_rows(spark, inbox), signal_rows(spark, train)).toPandas().set_index("signal")
    assert sorted(there.index) == sorted(SIGNAL_NAMES)
    for name, a, b in zip(SIGNAL_NAMES, train, inbox):
        assert there.distance[name] == pytest.approx(distance(a, b), abs=1e-12) == back.distance[name]
        assert there.train_mean[name] == pytest.approx(np.mean(a)) and there.inbox_mean[name] == pytest.approx(np.mean(b))
    assert (there.distance[list(SIGNAL_NAMES[3:])] == 0).all()


def test_drift_without_mail_is_unknown(spark):
    some = signal_rows(spark, [[1.0, 2.0]])
    got = distributions.signal_drift(some, some.limit(0)).toPandas()
    assert len(got) == len(SIGNAL_NAMES) and got.distance.isna().all() and got.inbox_mean.isna().all() and got.train_mean.notna().all()


def test_redelivered_messages_count_once(spark, tiny):
    day = datetime(2026, 3, 1)
    rows = [(1, day, "first"), (1, day + timedelta(hours=2), "again"), (1, day, "first"), (2, day, None)]
    got = distributions.earliest(spark.createDataFrame(rows, "message_id long, received_at timestamp, sender string"), ["sender"])
    assert sorted((r["message_id"], r["sender"]) for r in got.collect()) == [(1, "first"), (2, None)]
    assert q.inbox_signal_drift(spark, tiny).where("distance between 0 and 1").count() == len(SIGNAL_NAMES)


def threshold(rows: list[tuple[int, float]], limit: float) -> tuple:
    neg, pos = sum(y == 0 for y, _ in rows), sum(y == 1 for y, _ in rows)
    for t in sorted({round(p, 9) for _, p in rows}):
        tp, fp = (sum(y == k and round(p, 9) >= t for y, p in rows) for k in (1, 0))
        if not neg or fp / neg <= limit:
            return t, tp, fp, tp / pos if pos else None, tp / (tp + fp)
    return None, 0, 0, 0 / pos if pos else None, None


def test_operating_points(spark):
    rng = random.Random(6)
    models = {
        "mixed": [(rng.randrange(2), round(rng.random(), 1)) for _ in range(60)] + [(1, 1.0), (0, 0.3 + 1e-12)],
        "legitimate on top": [(0, 1.0), (1, 0.5), (0, 0.2)],
        "only phishing": [(1, 0.2), (1, 0.9)],
        "only legitimate": [(0, 0.2), (0, 0.9)],
        "no rows": [],
    }
    preds = spark.createDataFrame([(m, y, p) for m, rows in models.items() for y, p in rows], "model string, label int, probability double")
    names = spark.createDataFrame([(m,) for m in models], "model string")
    limits = (0.001, 0.05, 0.2, 0.5, 1.0)
    got = {(r["model"], r["max_fpr"]): tuple(r)[2:] for r in distributions.operating_points(preds, names, limits).collect()}
    assert got == {(m, x): threshold(rows, x) for m, rows in models.items() for x in limits}


def test_thresholds_of_given_models(spark, tiny):
    got = q.operating_points(spark, tiny).orderBy("model", "max_fpr").toPandas()
    assert len(got) == 6
    assert all(rows.tp.is_monotonic_increasing and rows.fp.is_monotonic_increasing for _, rows in got.groupby("model"))


def test_bursts_of_senders(spark):
    rng, start = random.Random(8), datetime(2026, 3, 1)
    hours = [(rng.choice(["a@x.org", "b@y.org", None]), int(rng.expovariate(0.03))) for _ in range(150)] + [("a@x.org", 200)] * 9
    rows = [(i, start + timedelta(hours=h, minutes=rng.randrange(60)), s, rng.choice(["PHISHING", "LEGITIMATE"])) for i, (s, h) in enumerate(hours)]
    df = spark.createDataFrame(rows, "message_id long, received_at timestamp, sender_email string, verdict string")
    got = {(r["sender_email"], r["hour"]): r for r in campaigns.sender_hours(df).withColumn("hour", (F.unix_seconds("hour_start") - F.unix_seconds(F.lit(start))) / 3600).collect()}
    counts = Counter(hours)
    assert {k: r["n_messages"] for k, r in got.items()} == counts
    for (sender, hour), n in counts.items():
        prior = sum(m for (s, h), m in counts.items() if s == sender and hour - 24 <= h < hour)
        r = got[sender, hour]
        assert (r["prior_messages"], r["burst"]) == (prior, n >= 2 and n > 3 * prior / 24)
        assert math.isclose(r["phishing_share"], r["n_phishing"] / n)
    assert sum(r["n_phishing"] for r in got.values()) == sum(r[3] == "PHISHING" for r in rows)


def test_campaigns_count_every_message_once(spark, tiny):
    ids = spark.read.parquet(f"{tiny}/inbox_messages.parquet").select("message_id").distinct().count()
    assert q.inbox_sender_campaigns(spark, tiny).agg(F.sum("n_messages")).first()[0] == ids
