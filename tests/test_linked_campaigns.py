"""Linked campaigns against a plain union of sets. All mail in here is made up for the tests."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hookline.operators.campaigns import link_hosts, linked_campaigns
from hookline.operators.linking import link_groups
from hookline.plans import queries as q


@pytest.fixture
def store(spark, tmp_path):
    def write(df):
        path = str(tmp_path / uuid.uuid4().hex)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return write


def joined(groups: list[set]) -> list[set]:
    """Sets united until no two share a member."""
    out: list[set] = []
    for g in groups:
        touching = [o for o in out if o & g]
        out = [o for o in out if not o & g] + [set(g).union(*touching)]
    return out


def test_groups_of_chains_stars_and_random_links(spark, store):
    rng = random.Random(2)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5000, i) for i in range(4900, 5050)] + [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(9000, 9000)]
    rows = spark.createDataFrame(links + [(None, 7777), (7778, None)] + links[:5], "a long, b long")
    got = {r["node"]: r["root"] for r in link_groups(rows, store).collect()}
    assert got == {n: min(g) for g in joined([set(x) for x in links]) for n in g}
    assert link_groups(rows.limit(0), store).count() == 0


def test_hosts_of_links(spark):
    bodies = {
        "see HTTP://WWW.Bank.example/login?x=1 and www.bank.example.": ["bank.example"],
        "https://user@evil.example:8080/a@b, https://bücher.example#top": ["evil.example", "bücher.example"],
        'href="http://a-b.example"> http://www. http://... www.www.c.example': ["a-b.example", "www.c.example"],
        "no links": [],
        None: [],
    }
    rows = spark.createDataFrame([(k,) for k in bodies], "body string").select("body", link_hosts(F.col("body")).alias("hosts"))
    assert {r["body"]: r["hosts"] for r in rows.collect()} == bodies


def test_campaigns_equal_united_sets(spark, store):
    rng, start = random.Random(5), datetime(2026, 3, 1)
    mail = []
    for i in range(120):
        sender = rng.choice([None, *[f"s{k}@x.example" for k in range(60)]])
        hosts = rng.sample([f"h{k}.example" for k in range(90)], rng.choice([0, 0, 1, 2])) + (["known.example"] if rng.random() < 0.4 else [])
        mail.append((i * 7 % 1000, start + timedelta(minutes=rng.randrange(9999)), sender, hosts))
    messages = spark.createDataFrame(mail, "message_id long, received_at timestamp, sender_email string, hosts array<string>")
    found, members = linked_campaigns(messages, spark.createDataFrame([("known.example",)], "host string"), store)
    groups = joined([{("m", m), *[("h", h) for h in hosts if h != "known.example"], *([("s", s)] if s else [])} for m, _, s, hosts in mail])
    times = {m: at for m, at, _, _ in mail}
    expected = set()
    for g in groups:
        ids = [v for k, v in g if k == "m"]
        at = [times[i] for i in ids]
        expected.add((min(ids), len(ids), sum(k == "s" for k, _ in g), sum(k == "h" for k, _ in g), min(at), max(at)))
    assert {tuple(r) for r in found.collect()} == expected
    assert {(r["message_id"], r["campaign_id"]) for r in members.collect()} == {(v, min(x for k, x in g if k == "m")) for g in groups for kind, v in g if kind == "m"}


def test_campaigns_of_the_inbox_can_be_opened(spark, tiny):
    found = q.linked_phishing_campaigns(spark, tiny).orderBy(F.desc("n_messages")).collect()
    judged = q.inbox_sender_campaigns(spark, tiny).agg(F.sum("n_phishing")).first()[0]
    assert sum(r["n_messages"] for r in found) == judged
    inside = q.campaign_messages(spark, tiny, found[0]["campaign_id"])
    assert inside.select("message_id").distinct().count() == found[0]["n_messages"]
