"""Spelling variants, filter audits and page extraction on small tables built here."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hookline.llm import extraction, filter_audit, spelling


# -- spelling variants ----------------------------------------------------------

def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> dict:
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in known if abs(len(x) - len(w)) <= 1 and one_edit(w, x)] for w in known}
    best = {w: min(near[w], key=lambda x: (-known[x], x)) for w in known if near[w]}
    form = {w: x for w, x in best.items() if known[x] >= 5 * known[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.mark.parametrize("cell", [20_000, 7])
def test_variants_equal_brute_force(spark, cell):
    """Also when cells are so small that words of equal letter counts have to be sliced."""
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    counts = Counter({"normal": 700, "normale": 130, "normalea": 26, "normaleaz": 5, "short": 90, "rarely": 4})
    counts.update({"".join(p): 6 for p in itertools.islice(itertools.permutations("abcdef"), 60)})
    for w in base:
        counts[w] += rng.choice([5, 30, 200])
        for _ in range(3):
            i = rng.randrange(len(w))
            counts[w[:i] + rng.choice(["", "b", "é"]) + w[i + 1 :]] += rng.choice([5, 6])
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, times int, form string")
    typed = rows.withColumn("n", F.explode(F.sequence(F.lit(1), "times")))
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(typed, cell=cell).collect()}
    assert got == variants(counts)
    assert got["normaleaz"][:2] == ("normalea", "normal")


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError, match="circle"):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), ratio=1)


def test_latin_words_keep_accented_capitals(spark):
    df = spark.createDataFrame([("École ÉCOLE don't×x ĀB",), (None,), ("",)], "text string").select(spelling.latin_words(F.col("text")).alias("w"))
    assert [r["w"] for r in df.collect()] == [["École".replace("C", "c"), "École".replace("cole", "cole"), "don", "t×x", "b"], [], []]


# -- filter audit -----------------------------------------------------------------

def test_measures_equal_python_on_any_text():
    rng = random.Random(5)
    texts = ["", " ", "a", "É #x y\x0b\x1cZ Z", *("".join(rng.choice("ab AB\n\té€𝄞#&|") for _ in range(rng.randrange(60))) for _ in range(300))]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)), len(text))
        assert filter_audit.measure(text.encode()) == expected


def test_audit_plays_every_order(spark):
    prose = lambda k, n: " ".join(f"w{i * k % 997}" for i in range(n))
    texts = [prose(1, 250), prose(1, 250), prose(2, 150), "AB " * 250, "# " + prose(3, 260), "", None, prose(2, 150), "AB # " * 20, prose(5, 300), prose(1, 250)]
    rows = [(i, t, [None, "", "web", "book"][i % 4], 7) for i, t in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, 1), (2, None, 1), (3, 0, None), (4, 1, 0), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    marks, seen, expected = {i: (q == 1, t == 1) for i, q, t in labels}, set(), defaultdict(lambda: [0] * 6)
    shares = Counter()
    for i, text, source, _ in rows:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        fails = {f for f, x in zip("ABCDE", failed) if x}
        seen.add(text)
        good, toxic = marks.get(i, (False, False))
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                row = expected[part, order, step]
                here = f in fails and not gone
                gone = gone or here
                for k, x in enumerate((not gone, here, f in fails and not here, fails == {f}, here and good, here and toxic)):
                    row[k] += x
                shares[part, f] += here
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, known).collect()}
    assert got == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


# -- page extraction ----------------------------------------------------------------

def extracted(spark, pages: list[tuple[int, str | None, str | None]]) -> dict[int, str]:
    df = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, text string, host string")
    rows = extraction.extract_main_text(df).collect()
    assert all(r["n_chars"] == len(r["text"]) for r in rows) and len(rows) == len(pages)
    return {r["page_id"]: r["text"] for r in rows}


def test_template_of_a_host_is_found_without_marks(spark):
    """No element says what it is: only comparing the pages tells a notice from the text."""
    page = "<html><body><div>We value your time.</div><div><a href=/{0}>next {0}</a></div><div><h2>Title {0}</h2><p>Story {0}.<p>Once &amp; again</div><div>Made by us</div></body>"
    got = extracted(spark, [(i, f"https://Me@Site.example:80/{i}", page.format(i)) for i in range(8)] + [(8, "https://other.example/", page.format(8))])
    assert got[3] == "Title 3\nStory 3.\nOnce & again"
    assert got[8].splitlines() == ["We value your time.", "Title 8", "Story 8.", "Once & again", "Made by us"]


def test_marked_furniture_never_counts(spark):
    html = (
        "<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav><!-- <p>no</p> --><div class='box ad-top'>Buy<p>now</div>"
        "<script>var t='</p><p>x';</script><article><header><h1>Head&shy;line &lt;1&gt;</h1></header><p><b>One\n  two<br>three<p>a &lt; b, <i>c</i>d <a href='>'>link</a><form><p>Mail?</form>"
        "<ul><li>x<li>y</ul><section id=comments><p>First!</section></article><aside>More</aside><footer>(c)</footer>"
    )
    got = extracted(spark, [(1, None, html), (2, "not a url", html), (3, "http://a.example", None), (4, "http://a.example", ""), (5, None, "just text"), (6, None, "<nav>menu</nav>"), (7, None, "<div>" * 3000 + "deep")])
    text = "Head­line <1>\nOne two three\na < b, cd link\nx\ny"
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "just text", 6: "", 7: "deep"}


def test_trees_align_in_order():
    shape = lambda *nodes: "\n".join(nodes)
    template = shape("-1 ", "0 body", "1 div", "1 div", "1 p", "3 h1")
    assert extraction.align(template, template) == {i: i for i in range(6)}
    # A page without the first container: the one with the heading finds its place.
    page = shape("-1 ", "0 body", "1 div", "1 table", "2 h1")
    assert extraction.align(page, template) == {0: 0, 1: 1, 2: 3, 4: 5}


def test_no_pages(spark):
    assert extracted(spark, []) == {}
