"""Personal data: strict spans against Python, looser forms by what they hold."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from hookline.llm import pii

BASE = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def card(rng: random.Random) -> str:
    body = "4" + "".join(rng.choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def strict_spans(text: str | None) -> list[tuple[int, int, int]]:
    spans = []
    for kind, pattern in enumerate(BASE):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split(".")) or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def found(spark):
    # All persons, numbers and addresses are made up for the test.
    rng = random.Random(4)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(120):
        n = lambda k: "".join(rng.choices("0123456789", k=k))
        four = card(rng)
        rows.append((i, f"ünd word\U0001f600 user.{i}@mail{i % 7}.example.com or {rng.randrange(256)}.{rng.randrange(300)}.{rng.randrange(256)}.7, {four[:4]} {four[4:8]}-{four[8:12]} {four[12:]} then {n(16)}; call +1 ({n(3)}) {n(3)}-{n(4)} +{n(4)} x"))
    good = card(rng)
    loose = {
        1000: ("write to anna.b (at) example dot org today", "email"), 1001: ("or anna at example dot org today", "email"),
        1002: ("host 2001:db8:85a3:12:0:8a2e:370:7334 is up", "ip"), 1003: ("seen at 192[.]168[.]7[.]21 again", "ip"),
        1004: (f"paid by {good[:4]}.{good[4:8]}.{good[8:12]}.{good[12:]} now", "card"), 1005: (f"order 12 {good[:4]} {good[4:8]} {good[8:12]} {good[12:]} now", "card"),
        1006: ("call (017) 555-7713 now", "phone"),
    }
    plain = {2000: "on 2024-03-05 at 12:30:45 we met", 2001: "look at the dot there", 2002: "from 05.03.2024 on", 2003: None, 2004: "", 2005: "std::vector and a::b"}
    rows += [(i, t) for i, (t, _) in loose.items()] + list(plain.items()) + [(None, "x@y.z"), (7, rows[7][1])]
    got = pii.find_personal_data(spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key int, strict string")).collect()
    return rows, loose, plain, got


def test_strict_spans_equal_python(found):
    rows, _, _, got = found
    order = lambda x: (x[0] is None, x[0] or 0)
    result = sorted(((r["doc_id"], [(s["start"], s["kind"], s["end"]) for s in r["strict"]]) for r in got), key=order)
    assert result == sorted(((i, strict_spans(t)) for i, t in rows), key=order)
    assert all(set(r["strict"]) <= set(r["spans"]) for r in got)


def test_looser_forms_are_found_and_dates_are_not(found):
    _, loose, plain, got = found
    spans = {r["doc_id"]: [pii.KINDS[s["kind"]] for s in r["spans"]] for r in got}
    strict = {r["doc_id"]: r["strict"] for r in got}
    assert not any(strict[i] for i in loose)
    assert {i: spans[i] for i in loose} == {i: [kind] for i, (_, kind) in loose.items()}
    assert {i: spans[i] for i in plain} == {i: [] for i in plain}


def test_labelled_findings_replace_the_corpus_as_examples(spark):
    # Numbers made up for the test.
    right = [(3, f"(0{i}) 555-{1000 + i}", " call ", " ", True) for i in range(40)]
    wrong = [(3, f"{10 + i}/{2000 + i}", " in ", " ", False) for i in range(40)]
    findings = spark.createDataFrame(right + wrong, "kind int, found string, before string, after string, truth boolean")
    docs = spark.createDataFrame([(1, "call (017) 555-7713 or in 12/2013 x"), (2, None), (None, "")], "doc_id long, text string")
    got = {r["doc_id"]: [s["found"] for s in r["spans"]] for r in pii.find_personal_data(docs, findings).collect()}
    assert got == {1: ["(017) 555-7713"], 2: [], None: []}


def test_every_strict_match_is_learned_from(spark):
    # Made-up addresses of a reserved domain.
    tried = spark.range(1000).select(F.col("id").alias("key"), F.lit(0).alias("kind"), F.lit(0).alias("start"), F.format_string("user%d@example.org", "id").alias("found"), F.lit("").alias("before"), F.lit("").alias("after"))
    learned = pii._examples(tried).where("kind = 0 and truth").groupBy("found").agg(F.sum("weight").alias("weight")).collect()
    assert {f"user{i} at example dot org" for i in range(1000)} <= {r["found"] for r in learned}
    assert sum(r["weight"] for r in learned) == pytest.approx(3 * pii.MOST_WEIGHT)
