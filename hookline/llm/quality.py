"""Line-first quality rules.

Each line is judged by itself: symbol noise, navigation bars, shouting,
boilerplate phrases. Failing lines are removed from the text first; a document
goes when it has lost too much. Base counts over the text as it came reject
documents that are too short or repeat themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.words import WHITE, words

SYMBOLS = "[#*$%&|<>]"
NOISE = "[#*$%&|<>!?]"
SEPARATORS = "[|»›•]"
WINDOW = 5

# Phrases of page furniture; a line with one of them fails, unless it is long enough to be prose about it.
FURNITURE_WORDS = 20
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "sign up for our newsletter",
    "terms of service",
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _furnished(text: Column) -> Column:
    """True when ``text`` holds a boilerplate phrase in any case."""
    low = F.lower(text)
    return reduce(lambda a, b: a | b, [low.contains(x) for x in BOILERPLATE])


def line_fails(line: Column) -> Column:
    """True when a line with words is noise rather than prose.

    Fails: more than one symbol or exclamation mark for every two words
    (punctuation), three or more bars or arrows with under four words for each
    (navigation), or a boilerplate phrase in a line of up to FURNITURE_WORDS words.
    """
    gaps = _count(line, WHITE + "+") + 1
    noisy = _count(line, NOISE) * 2 > gaps + 2
    separators = _count(line, SEPARATORS)
    return noisy | ((separators >= 3) & (separators * 4 > gaps)) | ((gaps <= FURNITURE_WORDS) & _furnished(line))


def score_quality(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), least_words: int = 10, most_repeated: int = 20, most_lost: float = 0.3) -> DataFrame:
    """Quality counts and verdict of each document.

    Takes ``text`` and the columns to ``carry`` along, ``doc_id`` by default;
    more than one come back as the struct ``doc``. Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_words, text``, where ``text`` has the lines that
    pass and the counts are those of the text as it came. ``n_repeat_words``
    counts the words inside a 5-word sequence that the text holds twice or more.
    A document fails the base with under ``least_words`` words or over
    ``most_repeated`` percent repeated ones, and the line rules when failing
    lines hold more than ``most_lost`` of its words. A null or empty text has
    zero counts, comes back empty and isn't kept. Equal rows give equal results;
    an empty table gives none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = carry[0] if len(carry) == 1 else "doc"
    carried = F.col(key) if len(carry) == 1 else F.struct(*carry).alias(key)
    # Windows are compared by 64-bit hash. Counting distinct hashes shows that most
    # texts repeat nothing; only the others sort their windows to find positions.
    # Each step is a column of its own, so that no expression runs once per element.
    hashed = (
        docs.select(carried, text.alias("text"))
        .withColumn("tokens", words(F.col("text")))
        .withColumn("n_words", F.size("tokens"))
        .withColumn("hashes", F.transform("tokens", lambda w: F.xxhash64(w)))
        .withColumn("starts", F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.col("n_words") - WINDOW)))
        .withColumn("windows", F.transform("starts", lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
        .withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
    )
    sorted_windows = F.sort_array(F.transform("windows", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def again(p: Column, k: Column) -> Column:
        return (p.g == F.get("placed", k - 1).g) | (p.g == F.get("placed", k + 1).g)

    placed = (
        hashed.withColumn("placed", F.when(F.col("repeats"), sorted_windows))
        .withColumn("marked", F.transform("placed", lambda p, k: F.when(again(p, k), p.i)))
        .withColumn("at", F.sort_array(F.array_compact("marked")))
        .withColumn("covers", F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW)))))
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    # A line fails only with two marks or a phrase in it, so most texts need no look at their lines.
    suspect = (_count(F.col("text"), "[#*$%&|<>!?»›•]") >= 2) | _furnished(F.col("text"))
    judged = F.when(suspect, F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("line"), line_fails(x).alias("fails"))))
    lost = F.aggregate(F.filter("judged", lambda x: x["fails"]), F.lit(0), lambda n, x: n + F.size(words(x["line"])))
    passing = F.array_join(F.transform(F.filter("judged", lambda x: ~x["fails"]), lambda x: x["line"]), "\n")
    counted = placed.withColumn("lines", lines).withColumn("judged", judged).select(
        key,
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate("covers", F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("lost_words"),
        F.coalesce(passing, F.col("text")).alias("text"),
    )
    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    kept = ~base_failed & (F.col("lost_words") <= F.col("n_words") * most_lost)
    extra = ["lost_words", "text"]
    judged = counted.select(*[c for c in counted.columns if c not in extra], base_failed.alias("base_failed"), kept.alias("kept"), *extra)
    # Leaving through a one-row generator keeps the optimizer from moving filters on the
    # result below the steps above, where it would compute them anew for each element.
    return judged.select(F.inline(F.array(F.struct("*"))))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows and lines that the quality rules reject; all columns stay.

    Null and empty texts go; repeated rows are judged alike.
    """
    others = [c for c in docs.columns if c != "text"]
    # The struct keeps names apart from those of the counts.
    scored = score_quality(docs.select(F.struct(*others).alias("doc"), "text"), ("doc",))
    return scored.where("kept").select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdicts of the ``documents`` table."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
