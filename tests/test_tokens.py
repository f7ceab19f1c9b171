"""Tokens and term counts of text against plain Python."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import rules
from hookline.functions.terms import count_terms, terms_py, tokenize_py, with_tokens
from hookline.operators.features import block_term_counts


def _compare(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    for r in with_tokens(df, "s", "t").collect():
        assert r["t"] == tokenize_py(values[r["i"]]), repr(values[r["i"]][:200])


def test_tokens_on_corpus_and_inbox(spark, small):
    root = os.path.join(os.path.dirname(small), "sf0.1")
    corpus = spark.read.parquet(f"{root}/mail_corpus.parquet").select("text", "subject").collect()
    inbox = spark.read.parquet(f"{root}/inbox_messages.parquet").select("text", "subject").collect()
    values = [v for r in corpus + inbox for v in (r["text"], r["subject"]) if v is not None]
    _compare(spark, values)
    assert all(terms_py(v) == rules.terms(v) for v in values)


def test_tokens_on_random_unicode(spark):
    rng = random.Random(11)
    pools = [
        range(0x20, 0x250), range(0x370, 0x500), range(0x1E00, 0x2000), range(0x2000, 0x2200),
        range(0x3000, 0x3100), range(0xAC00, 0xAC40), range(0xFB00, 0xFB10), range(0xFF00, 0xFF70),
        range(0x300, 0x370), range(0x1F600, 0x1F610),
    ]
    values = []
    for _ in range(3000):
        pool = rng.choice(pools)
        values.append("".join(chr(rng.choice(pool)) if rng.random() < 0.8 else " " for _ in range(rng.randint(0, 40))))
    _compare(spark, values)
    assert all(terms_py(v) == rules.terms(v) for v in values)


def test_terms_are_added_up_before_they_leave_a_task(spark):
    df = spark.range(0, 2000, 1, 2).selectExpr("id as row_id", "'pay the bill now' as text", "if(id % 2 = 0, 'bill', null) as subject")
    got = count_terms(df, {"body": "text", "subject": "subject"})
    assert got.count() == 2 * (7 + 1)
    assert {tuple(r) for r in got.groupBy("block").sum("df", "total").collect()} == {("body", 14000, 14000), ("subject", 1000, 1000)}


def test_terms_of_a_message_are_counted_where_it_is_read(spark):
    df = spark.createDataFrame([(1, "pay pay now"), (2, "pay"), (3, None)], "row_id long, text string")
    counts = block_term_counts(df, {"body": "text"})
    assert sorted(map(tuple, counts.collect())) == [(1, "body", "now", 1), (1, "body", "pay", 2), (1, "body", "pay now", 1), (1, "body", "pay pay", 1), (2, "body", "pay", 1)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    twice = block_term_counts(df.union(df), {"body": "text"})
    assert {tuple(r) for r in twice.collect()} == {(i, b, t, 2 * n) for i, b, t, n in counts.collect()}
