"""How corpus filters interact: what each one removes, depending on their order.

One pass of a byte transducer over a text measures all that the filters need.
A table turns every UTF-8 byte into its kind; two states, inside and between
words, turn the kinds into word spans, which go into a hash table that compares
the words themselves. The filters' verdicts then collapse to a few counts per
source, and all orders are played through on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.storage import stored

FILTERS = {
    "A": "fewer than 200 words",
    "B": "under half of the words are distinct",
    "C": "over two percent of the characters are capitals",
    "D": "holds a symbol of markup or tables",
    "E": "the same text has a smaller id elsewhere",
}
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2

WHITE, CAPITAL, SYMBOL, FOLLOWING, OTHER = range(5)


def _kind(byte: int) -> int:
    """Kind of a UTF-8 byte; all but the first byte of a character are FOLLOWING."""
    if byte == 0x20 or 0x09 <= byte <= 0x0D:
        return WHITE
    if 0x41 <= byte <= 0x5A:
        return CAPITAL
    if byte in b"#$%&*|":
        return SYMBOL
    return FOLLOWING if byte & 0xC0 == 0x80 else OTHER


KINDS = bytes(map(_kind, range(256)))
SCAN = "doc_id long, part string, fails string, digest binary"


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, symbols and code points of a text."""
    kinds = np.frombuffer(text.translate(KINDS), np.uint8)
    counts = np.bincount(kinds, minlength=5)
    inside = np.concatenate(([False], kinds != WHITE, [False]))
    # The state changes where a word starts and where it ends.
    spans = np.flatnonzero(inside[1:] != inside[:-1])
    distinct = {text[a:b] for a, b in zip(spans[::2].tolist(), spans[1::2].tolist())}
    return len(spans) // 2, len(distinct), int(counts[CAPITAL]), int(counts[SYMBOL]), len(text) - int(counts[FOLLOWING])


def text_failures(text: bytes) -> str:
    """Letters of the filters that a text fails by itself."""
    words, distinct, capitals, symbols, points = measure(text)
    failed = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * capitals > MOST_CAPITALS * points, symbols > 0)
    return "".join(letter for letter, fails in zip("ABCD", failed) if fails)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        fails = pa.array([text_failures(t) for t in texts], pa.string())
        digests = pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], fails, digests], ["doc_id", "part", "fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: documents per source and set of failed filters."""
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic"),
    )
    rows = slim.mapInArrow(_scan, SCAN).join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Of equal texts, the one with the smallest id passes E. Without looking at the
    # copies one by one: all rows fail E, except for one row of each text.
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    rows = stored(rows.select("digest", F.struct(order.alias("order"), "part", "fails", "good", "toxic").alias("row")))
    per_text = rows.groupBy("digest").agg(F.min("row").alias("row")).select("row")
    total = lambda df: df.groupBy("row.part", "row.fails").agg(F.count("*").alias("n"), F.sum("row.good").alias("good"), F.sum("row.toxic").alias("toxic"))
    every, first = total(rows), total(per_text)
    copied = F.concat("fails", F.lit("E"))
    taken = first.select("part", copied.alias("fails"), *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")])
    split = every.withColumn("fails", copied).unionByName(taken).unionByName(first)
    return split.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every order of the filters keeps, removes and loses, step by step.

    Takes documents (``doc_id, text, source``) and labels (``doc_id, quality,
    toxic``); other columns are ignored. Returns for each source, each order of
    the letters of FILTERS and each step ``part, filter_order, step`` with the
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing its
    filter, but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here, with that label), and
    ``shapley``: what its filter removes, summed over all orders.

    A null text counts as empty and a null source as the empty string. Rows
    without an id come after all others when copies are looked for; of repeated
    rows one passes. A missing label, or a null one, counts as none. An empty
    table has no sources and gives no rows.
    """
    orders = F.array([F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = failure_counts(docs, labels).select("*", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("letter", F.expr("substring(filter_order, step, 1)")).withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)"))
    gone = F.expr("translate(earlier, fails, '') <> earlier")
    fails = F.expr("contains(fails, letter)")
    count = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    # A document that fails k filters is removed by each of them in one k-th of the orders.
    share = F.col("n") * F.lit(len(list(permutations(FILTERS)))) / F.length("fails")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~gone & ~fails).alias("kept"),
        count(~gone & fails).alias("removed"),
        count(gone & fails).alias("redundant"),
        count(F.col("fails") == F.col("letter")).alias("unique_fails"),
        count(~gone & fails, "good").alias("good_lost"),
        count(~gone & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.round(share)).otherwise(0)).cast("long").alias("shapley"),
    )


def audited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of the filters over the ``documents`` and ``labels`` tables."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
