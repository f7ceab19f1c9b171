"""Toxicity scores from a linear classifier that ignores identity terms.

Labelled texts are seen as written, with each identity term swapped for another
group's, and without these terms. Training fits the labels and penalises the
differences between the scores, so a neutral mention of a group doesn't raise a
score. Words are swapped before features are derived, so stems change with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.storage import stored

# At most about so many labelled texts are learned from, picked by a hash of their ids.
SAMPLE = 10_000
# A word is a feature if its share differs between the classes by so many standard errors.
CLEAR = 5.0
FEATURES = 20_000  # the clearest of them, at most
RIDGE, SWAP = 0.3, 1.0
STEMS = (4, 5, 6, 7)  # letters
EDGES = ".,;:!?\"'()[]{}<>#*$%&|-"

# Terms of one row name groups of one kind; each is swapped for the next of its row.
IDENTITIES = (
    ("men", "women"),
    ("man", "woman"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrant", "native", "refugee"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "blind", "deaf"),
    ("young", "old"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITIES for i, term in enumerate(row)}


class _Parts(dict):
    """Word bytes to features: the plain word, and the stems it may be an inflection of.

    With ``known``, features outside it are left out.
    """

    def __init__(self, known: dict[str, float] | None = None):
        self.known = known

    def __missing__(self, word: bytes) -> tuple[str, ...]:
        plain = word.decode(errors="replace").lower().strip(EDGES)
        parts = (plain, *[plain[:k] + "*" for k in STEMS if k < len(plain)]) if plain else ()
        value = self[word] = parts if self.known is None else tuple(p for p in parts if p in self.known)
        return value

    def of(self, text: bytes) -> set[str]:
        return {p for w in set(text.split()) for p in self[w]}


class _Swaps(dict):
    """Word bytes to the same word for another group; None for words that name no group."""

    def __missing__(self, word: bytes) -> bytes | None:
        plain = word.decode(errors="replace").lower().strip(EDGES)
        term = plain.removesuffix("'s").removesuffix("’s")
        value = self[word] = (SWAPS[term] + plain[len(term) :]).encode() if term in SWAPS else None
        return value


# Features of a text; those that it loses and gains by the swap; those that only identity terms give it.
VERSIONS = ("words", "lost", "gained", "alone")


def _versions(text: bytes, parts: _Parts, swaps: _Swaps) -> tuple[set[str], ...]:
    words = set(text.split())
    named = {w for w in words if swaps[w]}
    rest = {p for w in words - named for p in parts[w]}
    present = rest.union(*[parts[w] for w in named])
    swapped = rest.union(*[parts[swaps[w]] for w in named])
    return present, present - swapped, swapped - present, present - rest


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, swaps = _Parts(), _Swaps()
        rows = [[list(v) for v in _versions(t or b"", parts, swaps)] for t in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], *[pa.array([r[i] for r in rows], pa.list_(pa.string())) for i in range(len(VERSIONS))]], ["toxic", *VERSIONS])


def _numbered(number: dict[str, int]):
    """Replaces words by their feature numbers in tasks, so that no text reaches the driver."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([[number[w] for w in words if w in number] for words in batch[v].to_pylist()], pa.list_(pa.int32())) for v in VERSIONS]
            yield pa.RecordBatch.from_arrays([batch["toxic"], *found], ["toxic", *VERSIONS])

    return pick


def _fit(present: np.ndarray, changed: np.ndarray, labels: np.ndarray, width: int, rounds: int = 2000) -> np.ndarray:
    """Weights of ``width`` features, then the constant, by accelerated gradient steps.

    ``present`` has (row, feature) pairs in two columns; ``changed`` has (version,
    feature, sign) for each feature that a version of a text loses or gains.
    """
    rows, versions = len(labels), int(changed[:, 0].max(initial=-1)) + 1

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(present[:, 0], w[present[:, 1]], rows) + w[-1]

    count = lambda pairs, k, n: np.bincount(pairs[:, k], minlength=n)
    scale = 1 / np.sqrt(np.append(count(present, 1, width) + count(changed, 1, width), rows) + 1)
    # With columns scaled to unit length, the features of the fullest row bound the curvature.
    step = 1 / (0.25 * (count(present, 0, rows).max(initial=0) + 1) + SWAP * count(changed, 0, versions).max(initial=0) + RIDGE)
    v, last = np.zeros(width + 1), np.zeros(width + 1)
    for t in range(rounds):
        ahead = v + t / (t + 3) * (v - last)
        w = ahead * scale
        error = 1 / (1 + np.exp(-margins(w))) - labels
        slope = np.append(np.bincount(present[:, 1], error[present[:, 0]], width), error.sum())
        gap = np.bincount(changed[:, 0], w[changed[:, 1]] * changed[:, 2], versions)
        slope[:-1] += SWAP * np.bincount(changed[:, 1], gap[changed[:, 0]] * changed[:, 2], width)
        slope[:-1] += RIDGE * w[:-1]
        last, v = v, ahead - step * slope * scale
    return v * scale


def train_toxicity(labelled: DataFrame) -> dict[str, float]:
    """Weights by word, and the constant under ''. Takes ``doc_id, text, toxic`` rows, nulls in ``toxic`` left out."""
    known = labelled.where("toxic is not null")
    total = known.count()
    part = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(total, 1))) < SAMPLE)
    sample = stored(part.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(_distinct_words, "toxic int, " + ", ".join(f"{v} array<string>" for v in VERSIONS)).dropDuplicates())
    sizes = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, bad = int(sizes[0]), int(sizes[1])
    if not 0 < bad < n:
        share = (bad + 0.5) / (n + 1)
        return {"": float(np.log(share / (1 - share)))}
    by_word = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("c"))
    in_bad, in_good = F.col("a") / bad, (F.col("c") - F.col("a")) / (n - bad)
    share = (F.col("c") + 1) / (n + 2)
    clear = F.abs(in_bad - in_good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / (n - bad)))
    words = [r.word for r in by_word.where(F.col("c") >= 5).select("word", clear.alias("z")).where(F.col("z") >= CLEAR).orderBy(F.desc("z"), "word").limit(FEATURES).collect()]
    number = {w: i for i, w in enumerate(sorted({*words, *SWAPS}))}
    kept = sample.mapInArrow(_numbered(number), "toxic int, " + ", ".join(f"{v} array<int>" for v in VERSIONS)).toPandas()

    def pairs(version: str) -> np.ndarray:
        rows = np.repeat(np.arange(len(kept)), kept[version].map(len))
        return np.c_[rows, np.concatenate(kept[version].to_list())].astype(np.int64)

    # Even numbers are texts with swapped terms, odd ones texts without them.
    parts = [(pairs(v), odd, sign) for v, odd, sign in (("lost", 0, 1), ("gained", 0, -1), ("alone", 1, 1))]
    changed = np.concatenate([np.c_[2 * p[:, 0] + odd, p[:, 1], np.full(len(p), sign)] for p, odd, sign in parts])
    weights = _fit(pairs("words"), changed, kept["toxic"].to_numpy(float), len(number))
    return {**{w: float(weights[i]) for w, i in number.items()}, "": float(weights[-1])}


def toxicity_score(weights: dict[str, float], text: Column) -> Column:
    """Probability that ``text`` is toxic, from the whole text; null counts as empty."""
    constant = weights[""]

    def score(texts: pd.Series) -> pd.Series:
        parts = _Parts(weights)
        out = np.full(len(texts), constant)
        for i, t in enumerate(texts):
            out[i] += sum(weights[p] for p in sorted(parts.of((t or "").encode())))
        return pd.Series(1 / (1 + np.exp(-out)))

    return F.pandas_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, hold_out: int = 2) -> DataFrame:
    """Score every document; labels teach, but those of one quarter of the ids stay unseen.

    Takes ``doc_id, text`` and ``doc_id, toxic`` (other columns are ignored) and
    returns ``doc_id, held_out, score, predicted``. Ids whose CRC-32 leaves
    ``hold_out`` when divided by four are held out of training. Null and empty
    texts get the score of a text without telling words. Without labels of both
    classes each text gets the smoothed share of toxic ones. Repeated rows are
    scored each; an empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == hold_out, F.lit(False))
    marked = labels.select(F.col("doc_id").alias("of"), "toxic")
    seen = docs.select("doc_id", "text").where(~held_out).join(marked, F.col("doc_id") == F.col("of")).select("doc_id", "text", "toxic")
    score = toxicity_score(train_toxicity(seen), F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each row of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
