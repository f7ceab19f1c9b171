"""Native string expressions that reproduce Python's whitespace and regex rules.

Spark's ``trim`` only removes ASCII spaces and Java's ``\\s`` knows six
whitespace characters, while the message data is cleaned and counted with
Python's definition (29 characters). The patterns below state that class
explicitly so every expression stays inside the JVM.

Patterns are passed with ``F.lit`` because SQL string literals would eat the
backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() characters: \t \n \v \f \r, the four information
# separators \x1c-\x1f, space, NEL (\x85) and every Unicode separator (Z*).
WS_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NONWS_CLASS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

# The same characters one by one, for trimming: it looks at the ends of a string only.
WS_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# URL pattern of the scoring path: http(s) links and bare www. hosts.
URL_PATTERN = r"(?i)https?://" + NONWS_CLASS + r"+|www\." + NONWS_CLASS + r"+"

# A domain after the '@' of an address.
DOMAIN_PATTERN = r"@([A-Za-z0-9.\-]+\.[A-Za-z]{2,})"

# Line breaks as Python's str.splitlines() sees them.
LINES_PATTERN = r"\r\n|[\n\x0b\f\r\x1c-\x1e\x85\x{2028}\x{2029}]"


def strip_ws(col: Column) -> Column:
    """Strip Python whitespace from both ends; null stays null."""
    return F.btrim(col, F.lit(WS_CHARS))


def word_count(col: Column) -> Column:
    """Number of maximal non-whitespace runs (``len(s.split())``); null counts 0."""
    return F.coalesce(F.regexp_count(col, F.lit(NONWS_CLASS + "+")), F.lit(0)).cast("long")


def url_count(col: Column) -> Column:
    """Non-overlapping URL matches in the body; null counts 0."""
    return F.coalesce(F.regexp_count(col, F.lit(URL_PATTERN)), F.lit(0)).cast("long")


def is_placeholder_body(col: Column) -> Column:
    """True for a body that carries no message: null, empty or a placeholder word."""
    lowered = F.lower(F.coalesce(col, F.lit("")))
    return lowered.isin("", "null", "empty", "nan", "none")


def preview(col: Column, n: int) -> Column:
    """The first ``n`` code points of a string; null stays null."""
    return F.substring(col, 1, n)
