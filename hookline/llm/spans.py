"""Places of pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches in order, each with its start, kind, end and text.

    Positions are code points: the lengths of the pieces between matches and of
    the matches themselves add up to them. Null if ``text`` is null.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern).alias("gap"))

    def add(done: Column, p: Column) -> Column:
        start = F.when(F.size(done) > 0, F.element_at(done, -1)["end"]).otherwise(0) + F.length(p["gap"])
        return F.concat(done, F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(p["found"])).alias("end"), p["found"].alias("found"))))

    return F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), F.array().cast(SPANS), add)


def context(text: Column, span: Column, width: int) -> tuple[Column, Column]:
    """Up to ``width`` characters before and after ``span``."""
    first = F.greatest(span["start"] - width, F.lit(0))
    return F.substring(text, first + 1, span["start"] - first), F.substring(text, span["end"] + 1, F.lit(width))


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])
