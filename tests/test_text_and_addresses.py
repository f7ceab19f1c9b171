"""Native whitespace, word, URL and address expressions agree with Python's rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from hookline.functions.text import strip_ws, url_count, word_count

URL = re.compile(r"https?://\S+|www\.\S+", re.IGNORECASE)

# characters that exercise every whitespace class plus ordinary text
ALPHABET = st.sampled_from(
    list("ab Z!?<>/:.@w") + ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ", " ", "　", "​"]
)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=40), min_size=200, max_size=200))
def test_strip_words_urls_match_python(spark, values):
    values = values + ["", "  http://a.b/c www.x.y ", "HTTPS://Q wwW.e"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", strip_ws(F.col("s")).alias("st"), word_count(F.col("s")).alias("w"), url_count(F.col("s")).alias("u")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["st"] == v.strip()
        assert r["w"] == len(v.split())
        assert r["u"] == len(URL.findall(v))


# addresses made up for the test
ADDRESS_TABLE = [
    ("Sam Doe <sam@eve-team.example>", "Sam Doe", "sam@eve-team.example", "eve-team.example"),
    ("alert@news.example.com", None, "alert@news.example.com", "news.example.com"),
    ('"Doe, Sam" <sdoe@x.com>', "Doe, Sam", "sdoe@x.com", "x.com"),
    ("null", None, None, None),
    (None, None, None, None),
    ("<A@X.COM>", None, "a@x.com", "x.com"),
    ("bob@x.com (Bob B)", "Bob B", "bob@x.com", "x.com"),
    ("root@localhost", None, "root@localhost", None),
    ("John Smith", None, "john", None),
    ("a@x.com, b@y.com", None, None, None),
    ("Doe, Sam <r@x.com>", None, None, None),
    ("undisclosed-recipients:;", None, None, None),
    ("  NaN \t", None, None, None),
    ("Help  Desk <u1@gmail.com>　", "Help Desk", "u1@gmail.com", "gmail.com"),
]
