"""Explanations, warnings, message-file parsing and streaming jobs."""

from __future__ import annotations

from datetime import datetime, timedelta
from email.message import EmailMessage

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hookline.operators.scoring import explanation, warnings
from hookline.plans import queries as q

SIG = "array<struct<name:string,contribution:double,direction:string>>"


@pytest.mark.parametrize(
    "signals,phishing,sentence",
    [
        ([("url_count", 0.4), ("subject_len", -0.3)], True, "The strongest signal was multiple URLs."),
        ([("url_count", 0.4), ("subject_len", -0.3)], False, "The strongest signal was subject len."),
        ([("url_count", 0.4)], False, "The strongest signal was multiple URLs."),
        ([("url_count", 0.4), ("text_has_html", 0.2)], True, "The strongest signals were multiple URLs and HTML-heavy message body."),
        (
            [("url_count", 0.4), ("text_has_html", 0.2), ("subject_len", 0.1), ("text_caps_ratio", 0.05)],
            True,
            "The strongest signals were multiple URLs, HTML-heavy message body, and subject len.",
        ),
        ([("url_count", 0.0)], True, "The strongest signal was multiple URLs."),
    ],
)
def test_explanations(spark, signals, phishing, sentence):
    arr = [(n, c, "phishing" if c >= 0 else "legitimate") for n, c in signals]
    df = spark.createDataFrame([(arr, phishing)], f"s {SIG}, p boolean")
    assert df.select(explanation(F.col("s"), F.col("p"))).first()[0] == sentence


def test_warning_thresholds(spark):
    df = spark.createDataFrame([(49, 9), (50, 10), (0, 0)], "w long, h long")
    got = [r[0] for r in df.select(warnings(F.col("w"), F.col("h"))).collect()]
    assert len(got[0]) == 2 and got[0][0].startswith("Very short email (49 words).")
    assert got[0][1].startswith("Only 9 vocabulary terms matched")
    assert got[1] == []
    assert got[2][0].startswith("Very short email (0 words).")


def _mime(kind: str) -> bytes:
    # messages made up for the test
    msg = EmailMessage()
    msg["Subject"] = "=?utf-8?q?Caf=C3=A9_notice?=" if kind == "encoded" else "Notice"
    msg["From"] = "Desk <desk@example.org>"
    if kind == "alternative":
        msg.set_content("plain body")
        msg.add_alternative("<p>html body</p>", subtype="html")
    elif kind == "html_only":
        msg.set_content("<p>only html</p>", subtype="html")
        msg.make_mixed()
    elif kind == "single_html":
        msg.set_content("<p>single</p>", subtype="html")
    elif kind == "attachment":
        msg.set_content("first")
        msg.add_attachment("second inline")
        msg.get_payload()[1].replace_header("Content-Disposition", "inline")
        msg.add_attachment("attached text", filename="a.txt")
    elif kind == "encoded":
        msg.set_content("café body", cte="base64")
    elif kind == "binary":
        msg.set_content(b"\x00\x01", maintype="application", subtype="octet-stream")
    elif kind == "bad_charset":
        raw = b"Subject: x\nContent-Type: text/plain; charset=unknown-8\n\nbody\n"
        return raw
    return bytes(msg)


@pytest.mark.parametrize("merge_every", [2, 100])
def test_streams_lose_nothing_over_many_files(spark, tmp_path, merge_every):
    """Files out of arrival order, one far future send time, another time zone and a restart between batches."""
    from hookline.streaming import inbox

    at = datetime(2026, 3, 1)
    # messages made up for the test
    rows = [(i % 20, at + timedelta(hours=7 * (23 - i)), at + timedelta(days=60 * (i == 3)), f"text {i}", "s", "a@x.com") for i in range(24)]
    schema = "message_id long, received_at timestamp, sent_at timestamp, text string, subject string, sender string"
    table = str(tmp_path / "inbox")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        sink = inbox.dedup_sink(str(tmp_path / "sink"), merge_every)
        for part in (rows[:10], rows[10:]):
            spark.createDataFrame(part, schema).repartition(5).write.mode("append").parquet(table)
            stream = inbox.read_stream(spark, table, spark.read.parquet(table).schema, files_per_batch=1)
            inbox.run_to_end(inbox.stream_dedup(stream, sink, str(tmp_path / "checkpoint")))
        got = {r["message_id"]: r for r in inbox.read_dedup(spark, sink).collect()}
        want = spark.read.parquet(table).groupBy("message_id").agg(F.min("received_at").alias("a"), F.max("received_at").alias("b"), F.count("*").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(got) == 20 and sum(r["deliveries"] for r in got.values()) == 24
    assert all((got[w["message_id"]]["first_received_at"], got[w["message_id"]]["last_received_at"], got[w["message_id"]]["deliveries"]) == (w["a"], w["b"], w["n"]) for w in want)


def test_stream_scoring_equals_batch(spark, small):
    batch = q.score_messages(spark, small).select("message_id", "received_at", "probability", "verdict").toPandas()
    stream = q.stream_score_inbox(spark, small).select("message_id", "received_at", "probability", "verdict").toPandas()
    key = ["message_id", "received_at"]
    pd.testing.assert_frame_equal(
        batch.sort_values(key).reset_index(drop=True), stream.sort_values(key).reset_index(drop=True)
    )
    again = q.stream_score_inbox(spark, small)
    assert again.count() == len(batch)


def test_stream_dedup_equals_grouping(spark, small):
    raw = pd.read_parquet(f"{small}/inbox_messages.parquet")
    want = raw.groupby("message_id").received_at.agg(["min", "max", "count"])
    got = q.stream_dedup_inbox(spark, small).toPandas().set_index("message_id")
    assert len(got) == len(want)
    assert (got.deliveries == want["count"].reindex(got.index)).all()


def test_stream_hourly_equals_batch(spark, small):
    scored = q.score_messages(spark, small).join(
        spark.read.parquet(f"{small}/inbox_messages.parquet").select("message_id", "received_at", "sent_at"),
        ["message_id", "received_at"],
    )
    once = scored.filter("sent_at is not null").dropDuplicates(["message_id"])
    want = (
        once.groupBy(F.window("sent_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict") == "PHISHING").alias("p"))
        .toPandas()
        .set_index("window_start")
    )
    got = q.stream_hourly_verdicts(spark, small).toPandas().set_index("window_start")
    assert len(got) == len(want)
    assert (got.n_messages == want.n.reindex(got.index)).all()
    assert (got.n_phishing == want.p.reindex(got.index)).all()


def test_cut_off_batch_is_written_anew(spark, tmp_path):
    from hookline.streaming.inbox import BatchSink

    sink = BatchSink(str(tmp_path), "id long", ["id"], lambda rows: rows)
    half = tmp_path / "batch=000000000003-cut"
    spark.range(5).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    sink(spark.range(7), 3)
    sink(spark.range(9), 3)
    sink(spark.range(2), 4)
    assert sink.read(spark).count() == 9


def test_reads_leave_settled_batches_alone(spark, tmp_path):
    """Made-up mail, a batch an hour: each message is sent again within three hours, and one after days."""
    from hookline.streaming.inbox import hourly_sink, read_hourly

    sink, start = hourly_sink(str(tmp_path), merge_every=4), datetime(2026, 3, 1)
    schema = "window_start timestamp, window_end timestamp, message_id long, probability double, phishing boolean, last_received_at timestamp"
    hours = {b: [m for m in (b, b - 2) if m >= 0] + [1] * (b == 21) for b in range(22)}
    for b, ids in hours.items():
        rows = [(start + timedelta(hours=m // 3), start + timedelta(hours=m // 3 + 1), m, m / 40, m % 2 == 0, start + timedelta(hours=b)) for m in ids]
        sink(spark.createDataFrame(rows, schema), b)
        sink(spark.createDataFrame(rows, schema), b)  # repeated after a restart
    got = {r["window_start"]: (r["n_messages"], r["n_phishing"], round(r["avg_probability"], 9)) for r in read_hourly(spark, sink).collect()}
    want = {}
    for m in range(22):
        want.setdefault(start + timedelta(hours=m // 3), []).append(m)
    assert got == {h: (len(ms), sum(m % 2 == 0 for m in ms), round(sum(ms) / len(ms) / 40, 9)) for h, ms in want.items()}
    read = {f.split("/")[-2 if "batch=" in f else -3].split("-")[0] for f in sink.read(spark).inputFiles()}
    assert {r for r in read if r.startswith("batch")} == {"batch=000000000020", "batch=000000000021"}
