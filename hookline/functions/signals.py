"""The 22 hand-crafted message signals.

Every signal is a plain projection of one row, without a shuffle: body
structure, keyword pressure, subject style, sender shape and URL load. The
result is a double per signal, in the order of :data:`SIGNAL_NAMES`. Bodies are
long and looked through for dozens of phrases, so a small Arrow function reads
them; all else are native column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from hookline.functions.vocabulary import (
    ACTION_WORDS,
    FINANCIAL_WORDS,
    FREE_PROVIDERS,
    PRIZE_WORDS,
    SIGNAL_NAMES,
    THREAT_WORDS,
    URGENCY_WORDS,
)


# Whole words of two or more ASCII capitals.
_CAPS = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z]++(?!\w)")
# The start of a tag-like span: '<' then a letter or '/'; it ends at the next '>'.
_TAG = re.compile(r"<[a-zA-Z/]")

_BODY_KEYWORDS = (URGENCY_WORDS, FINANCIAL_WORDS, ACTION_WORDS, THREAT_WORDS, PRIZE_WORDS)
_BODY_COUNTS = ("words", "exclamations", "questions", "caps", "html", "urgency", "financial", "action", "threat", "prize")


def _body_counts(text: str) -> list[int]:
    lowered, tag = text.lower(), _TAG.search(text)
    html = tag is not None and text.find(">", tag.end()) >= 0
    return [len(text.split()), text.count("!"), text.count("?"), len(_CAPS.findall(text)), html, *[sum([k in lowered for k in words]) for words in _BODY_KEYWORDS]]


@arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in _BODY_COUNTS]))
def body_counts(texts: pa.Array) -> pa.Array:
    """What a body holds of words, marks, capitals, tags and the phrases of each keyword list."""
    counts = np.array([_body_counts(t) for t in texts.to_pylist()], np.float64).reshape(-1, len(_BODY_COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in counts.T.copy()], list(_BODY_COUNTS))


def keyword_score(lowered: Column, keywords: Sequence[str]) -> Column:
    """How many distinct phrases of ``keywords`` occur anywhere in ``lowered``.

    No word boundaries apply ('unlocked' contains 'locked') and a phrase
    counts once however often it occurs.
    """
    total = F.lit(0)
    for kw in keywords:
        total = total + lowered.contains(kw).cast("int")
    return total.cast("double")


def with_signals(
    df: DataFrame,
    text: str = "text",
    subject: str = "subject",
    sender_domain: str = "sender_domain",
    sender_name: str = "sender_name",
    urls: str = "urls",
) -> DataFrame:
    """Append the 22 signal columns, computed from the named input columns.

    Null text, subject and sender domain read as '', null urls as 0, and the
    sender domain is lower-cased before use.
    """
    base = df.withColumns(
        {
            "__t": F.coalesce(F.col(text), F.lit("")),
            "__s": F.coalesce(F.col(subject), F.lit("")),
            "__d": F.lower(F.coalesce(F.col(sender_domain), F.lit(""))),
            "__u": F.coalesce(F.col(urls).cast("double"), F.lit(0.0)),
            "__has_name": F.col(sender_name).isNotNull(),
        }
    )
    base = base.withColumns(
        {
            "__b": body_counts(F.make_valid_utf8("__t")),
            "__sl": F.lower(F.col("__s")),
            "__chars": F.length("__t").cast("double"),
        }
    )
    s, sl, body = F.col("__s"), F.col("__sl"), F.col("__b")
    chars, words, u, d = F.col("__chars"), F.greatest(body["words"], F.lit(1.0)), F.col("__u"), F.col("__d")
    signals = {
        "text_char_count": chars,
        "text_word_count": words,
        "text_avg_word_len": chars / words,
        "text_exclamation_count": body["exclamations"],
        "text_question_count": body["questions"],
        "text_caps_ratio": body["caps"] / words,
        "text_has_html": body["html"],
        "text_urgency_kw": body["urgency"],
        "text_financial_kw": body["financial"],
        "text_action_kw": body["action"],
        "text_threat_kw": body["threat"],
        "text_prize_kw": body["prize"],
        "subject_len": F.length(s).cast("double"),
        "subject_exclamation": F.regexp_count(s, F.lit("!")).cast("double"),
        "subject_all_caps": ((F.upper(s) == s) & (F.length(s) > 3)).cast("double"),
        "subject_urgency_kw": keyword_score(sl, URGENCY_WORDS),
        "subject_action_kw": keyword_score(sl, ACTION_WORDS),
        "sender_free_provider": d.isin(*FREE_PROVIDERS).cast("double"),
        "sender_domain_has_digits": d.rlike(r"\p{Nd}").cast("double"),
        "sender_has_display_name": F.col("__has_name").cast("double"),
        "url_count": u,
        "url_density": u / words,
    }
    assert tuple(signals) == SIGNAL_NAMES
    out = base.withColumns(signals)
    return out.drop("__t", "__s", "__d", "__u", "__has_name", "__b", "__sl", "__chars")

