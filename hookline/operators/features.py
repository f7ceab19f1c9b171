"""The fitted feature space: body and subject TF-IDF blocks plus 22 scaled signals.

Fitting reads only training rows. Both vocabularies come from one scan and
one shuffle: tasks count the terms of their rows and pass on one row for each
distinct ``(block, term)`` among thousands of messages, and Spark adds these up.
Only the kept vocabulary (bounded by ``max_terms``) and the 22 signal maxima
reach the driver.

Transforming is narrow: an Arrow function looks each message's terms up in the
vocabulary and returns ``(1 + ln(tf)) * idf`` with L2 norm 1 for each block, and
the scaled signals are appended. The feature vector is kept as two arrays
(indices, values); :func:`to_vector` turns them into an MLlib sparse vector.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from hookline.functions.signals import with_signals
from hookline.functions.terms import count_row_terms, count_terms, terms_py
from hookline.functions.vocabulary import SIGNAL_NAMES
from hookline.session import cut_lineage

BODY_MIN_DF = 5
BODY_MAX_TERMS = 10_000
SUBJECT_MIN_DF = 3
SUBJECT_MAX_TERMS = 2_000

N_SIGNALS = len(SIGNAL_NAMES)

# The vocabularies: text column, least document frequency and most terms of each block.
BLOCKS = {"body": ("text", BODY_MIN_DF, BODY_MAX_TERMS), "subject": ("subject", SUBJECT_MIN_DF, SUBJECT_MAX_TERMS)}

SKETCH_ROWS = 2
CELLS_PER_ROW = 256  # a message brings fewer new terms than this
MOST_CELLS = 10_000_000  # of the sketch, sent to every executor


def const_array(values: list, element_type: str) -> Column:
    """An array constant, folded by the optimizer into a single literal."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


@dataclass
class Vocabulary:
    """A fitted TF-IDF block: terms in ascending order with df, total and idf."""

    block: str
    terms: list[str]
    doc_freq: list[int]
    total: list[int]
    idf: list[float]
    n_docs: int

    def __len__(self) -> int:
        return len(self.terms)


@dataclass
class FeatureSpace:
    """Vocabularies and signal scales fitted on training rows."""

    body: Vocabulary
    subject: Vocabulary
    max_abs: list[float]
    params: dict = field(default_factory=dict)

    @property
    def divisors(self) -> list[float]:
        return [m if m != 0 else 1.0 for m in self.max_abs]

    @property
    def width(self) -> int:
        return len(self.body) + len(self.subject) + N_SIGNALS

    @property
    def names(self) -> list[str]:
        return (
            [f"body_{t}" for t in self.body.terms]
            + [f"subj_{t}" for t in self.subject.terms]
            + list(SIGNAL_NAMES)
        )

    def catalog_rows(self) -> list[tuple]:
        rows = []
        for i, t in enumerate(self.body.terms):
            rows.append((i, "body", f"body_{t}", self.body.total[i], self.body.doc_freq[i], self.body.idf[i], None))
        b = len(self.body)
        for i, t in enumerate(self.subject.terms):
            rows.append(
                (b + i, "subject", f"subj_{t}", self.subject.total[i], self.subject.doc_freq[i], self.subject.idf[i], None)
            )
        s = b + len(self.subject)
        for i, name in enumerate(SIGNAL_NAMES):
            rows.append((s + i, "signal", name, None, None, None, float(self.max_abs[i])))
        return rows


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("block", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("term_count", T.LongType()),
        T.StructField("doc_freq", T.LongType()),
        T.StructField("idf", T.DoubleType()),
        T.StructField("max_abs", T.DoubleType()),
    ]
)

VOCAB_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("term_index", T.IntegerType()),
        T.StructField("df", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("idf", T.DoubleType()),
    ]
)


def block_term_counts(df: DataFrame, blocks: dict[str, str]) -> DataFrame:
    """Long form ``(row_id, block, term, tf)`` of every message and text block.

    A message is counted where it is read. Only if row ids repeat are the counts of
    such rows added up, which needs a shuffle of all terms.
    """
    counts = count_row_terms(df, blocks, "row_id")
    if df.groupBy("row_id").count().where("count > 1").isEmpty():
        return counts
    return counts.groupBy("row_id", "block", "term").agg(F.sum("tf").alias("tf"))


def block_term_stats(df: DataFrame, blocks: dict[str, str]) -> DataFrame:
    """``(block, term, df, total)`` over all rows, in one shuffle on the term."""
    return count_terms(df, blocks).groupBy("block", "term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))


def _cell(row: int, cells: int) -> Column:
    """Cell of a term in one row of the sketch."""
    return F.pmod(F.xxhash64(F.lit(row), "block", "term"), F.lit(cells))


def _minimum(min_df: dict[str, int]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in min_df.items() for x in pair]), F.col("block"))


def frequent_cells(df: DataFrame, blocks: dict[str, str], min_df: dict[str, int], cells: int) -> DataFrame:
    """The cells ``block, row, cell`` of a count-min sketch that may hold a frequent term.

    Each block has SKETCH_ROWS rows of ``cells`` counters of document frequency.
    Tasks add up their own counters, so only these are shuffled.
    """
    rows = F.array(*[F.struct(F.lit(r).alias("row"), _cell(r, cells).alias("cell")) for r in range(SKETCH_ROWS)])
    counters = count_terms(df, blocks).select("block", "df", F.inline(rows)).groupBy("block", "row", "cell").agg(F.sum("df").alias("df"))
    return counters.where(F.col("df") >= _minimum(min_df)).select("block", "row", "cell")


def frequent_term_stats(df: DataFrame, blocks: dict[str, str], min_df: dict[str, int], cells: int | None = None) -> DataFrame:
    """:func:`block_term_stats` of the terms in at least ``min_df`` rows, by block.

    Terms that a sketch shows to be rarer are dropped before the shuffle, at the
    price of a second pass over the text. ``cells`` follows the number of rows by
    default. If the list of cells grows too long for a broadcast, all terms are
    counted; the result is the same.
    """
    cells = cells or max(1 << 20, CELLS_PER_ROW * df.count())
    heavy = cut_lineage(frequent_cells(df, blocks, min_df, cells))
    counts = count_terms(df, blocks)
    if heavy.count() <= MOST_CELLS:
        for row in range(SKETCH_ROWS):
            listed = heavy.where(F.col("row") == row).select("block", "cell")
            counts = counts.withColumn("cell", _cell(row, cells)).join(F.broadcast(listed), ["block", "cell"], "left_semi").drop("cell")
    counted = counts.groupBy("block", "term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))
    return counted.where(F.col("df") >= _minimum(min_df))


def fit_vocabularies(
    train: DataFrame,
    blocks: dict[str, tuple[str, int, int]],
    stats: DataFrame | None = None,
    n_docs: int | None = None,
) -> dict[str, Vocabulary]:
    """Fit one vocabulary per block: ``{block: (column, min_df, max_terms)}``.

    ``stats`` and ``n_docs`` are the term statistics and the size of ``train``,
    where they are known already.

    A term is kept when it occurs in at least ``min_df`` rows; of those the
    ``max_terms`` with the largest total count, ties by term ascending. The
    IDF is ``ln((1 + n) / (1 + df)) + 1`` with ``n`` counting every row.
    """
    n_docs = train.count() if n_docs is None else n_docs
    if stats is None:
        columns = sorted({c for c, _, _ in blocks.values()})
        stats = block_term_stats(train.select("row_id", *columns), {b: c for b, (c, _, _) in blocks.items()})
    frequent = stats.filter(F.col("df") >= _minimum({b: m for b, (_, m, _) in blocks.items()})).persist()
    try:
        out = {}
        for block, (_, _, max_terms) in blocks.items():
            top = (
                frequent.filter(F.col("block") == block)
                .orderBy(F.desc("total"), F.asc("term"))
                .limit(max_terms)
                .collect()
            )
            if not top:
                raise ValueError(f"empty {block} vocabulary: no term reaches the minimum document frequency")
            top.sort(key=lambda r: r["term"])
            out[block] = Vocabulary(
                block=block,
                terms=[r["term"] for r in top],
                doc_freq=[int(r["df"]) for r in top],
                total=[int(r["total"]) for r in top],
                idf=[math.log((1 + n_docs) / (1 + r["df"])) + 1.0 for r in top],
                n_docs=n_docs,
            )
        return out
    finally:
        frequent.unpersist()


def signal_maxima(train: DataFrame) -> list[float]:
    """Largest absolute value of each signal over the training rows (0 when none)."""
    signals = with_signals(train)
    row = signals.agg(*[F.coalesce(F.max(F.abs(F.col(n))), F.lit(0.0)).alias(n) for n in SIGNAL_NAMES]).first()
    return [float(row[n]) for n in SIGNAL_NAMES]


def fit_feature_space(
    train: DataFrame,
    body_min_df: int = BODY_MIN_DF,
    body_max_terms: int = BODY_MAX_TERMS,
    subject_min_df: int = SUBJECT_MIN_DF,
    subject_max_terms: int = SUBJECT_MAX_TERMS,
) -> FeatureSpace:
    """Fit vocabularies and signal scales on cleaned training rows."""
    vocab = fit_vocabularies(
        train,
        {
            "body": ("text", body_min_df, body_max_terms),
            "subject": ("subject", subject_min_df, subject_max_terms),
        },
    )
    return FeatureSpace(
        body=vocab["body"],
        subject=vocab["subject"],
        max_abs=signal_maxima(train),
        params={
            "body_min_df": body_min_df,
            "body_max_terms": body_max_terms,
            "subject_min_df": subject_min_df,
            "subject_max_terms": subject_max_terms,
        },
    )


def vocabulary_frame(spark: SparkSession, vocab: Vocabulary) -> DataFrame:
    rows = [
        (t, i, vocab.doc_freq[i], vocab.total[i], vocab.idf[i]) for i, t in enumerate(vocab.terms)
    ]
    return spark.createDataFrame(rows, VOCAB_SCHEMA)


def catalog_frame(spark: SparkSession, space: FeatureSpace) -> DataFrame:
    return spark.createDataFrame(space.catalog_rows(), CATALOG_SCHEMA)


def _text_features(space: FeatureSpace) -> Callable[..., Column]:
    """A function of body and subject: their TF-IDF entries and the number of each block's.

    Values are ``(1 + ln tf) * idf``, with L2 norm 1 in each block.
    """
    b, width = len(space.body), len(space.body) + len(space.subject)
    places = [{t: i for i, t in enumerate(space.body.terms)}, {t: b + i for i, t in enumerate(space.subject.terms)}]
    idf = np.array(space.body.idf + space.subject.idf)

    @arrow_udf("idx array<int>, val array<double>, body_hits long, subject_hits long")
    def text_features(body: pa.Array, subject: pa.Array) -> pa.Array:
        found, sizes = array("q"), []
        for texts in zip(body.to_pylist(), subject.to_pylist()):
            before = len(found)
            for text, place in zip(texts, places):
                found.extend([place[t] for t in terms_py(text) if t in place])
            sizes.append(len(found) - before)
        entries, tf = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + np.frombuffer(found, np.int64), return_counts=True)
        row, idx = np.divmod(entries, max(width, 1))
        raw = (1.0 + np.log(tf)) * idf[idx]
        group = 2 * row + (idx >= b)
        norm = np.sqrt(np.bincount(group, weights=raw**2, minlength=2 * len(sizes)))
        hits = np.bincount(group, minlength=2 * len(sizes)).reshape(-1, 2)
        ends = pa.array(np.append(0, np.cumsum(hits.sum(axis=1))).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (idx.astype(np.int32), raw / norm[group])]
        return pa.StructArray.from_arrays([*lists, pa.array(hits[:, 0].astype(np.int64)), pa.array(hits[:, 1].astype(np.int64))], ["idx", "val", "body_hits", "subject_hits"])

    return text_features


def with_parts(df: DataFrame, text: str = "text", subject: str = "subject") -> DataFrame:
    """Append what features are made of, whatever the feature space: both texts and the signals."""
    return with_signals(df, text=text, subject=subject).withColumns({"__bt": F.make_valid_utf8(text), "__st": F.make_valid_utf8(subject)})


def featurize(
    df: DataFrame,
    space: FeatureSpace,
    text: str = "text",
    subject: str = "subject",
    keep_signals: bool = True,
) -> DataFrame:
    """Append the feature vector as ``fx_idx``/``fx_val`` arrays.

    Also appends ``body_hits`` and ``subject_hits`` (non-zero TF-IDF entries)
    and ``signals_scaled`` (the 22 scaled signal values, zeros included). The
    input needs ``text``, ``subject``, ``sender_domain``, ``sender_name`` and
    ``urls`` columns.
    """
    return place_parts(with_parts(df, text, subject), space, keep_signals)


def place_parts(staged: DataFrame, space: FeatureSpace, keep_signals: bool = True) -> DataFrame:
    """The second half of :func:`featurize`, on rows from :func:`with_parts`."""
    b, s = len(space.body), len(space.subject)
    divisors = space.divisors
    scaled = F.array(*[F.col(name) / F.lit(divisors[i]) for i, name in enumerate(SIGNAL_NAMES)])
    staged = staged.withColumns({"__tf": _text_features(space)("__bt", "__st"), "signals_scaled": scaled})
    nonzero = F.filter(
        F.zip_with(
            F.sequence(F.lit(b + s), F.lit(b + s + N_SIGNALS - 1)),
            F.col("signals_scaled"),
            lambda i, v: F.named_struct(F.lit("i"), i, F.lit("v"), v),
        ),
        lambda x: x["v"] != 0,
    )
    staged = staged.withColumn("__sig", nonzero)
    out = staged.withColumns(
        {
            "fx_idx": F.concat("__tf.idx", F.transform("__sig", lambda x: x["i"])),
            "fx_val": F.concat("__tf.val", F.transform("__sig", lambda x: x["v"])),
            "body_hits": F.col("__tf.body_hits"),
            "subject_hits": F.col("__tf.subject_hits"),
        }
    )
    drop = ["__bt", "__st", "__tf", "__sig"]
    if not keep_signals:
        drop += list(SIGNAL_NAMES)
    return out.drop(*drop)


def long_form(df: DataFrame, space: FeatureSpace, keys: list[str]) -> DataFrame:
    """One row per key and non-zero feature: ``feature_idx``, ``name``, ``value``."""
    names = const_array(space.names, "string")
    exploded = df.select(*keys, F.explode(F.arrays_zip(F.col("fx_idx").alias("i"), F.col("fx_val").alias("v"))).alias("x"))
    return exploded.select(
        *keys,
        F.col("x.i").cast("int").alias("feature_idx"),
        F.element_at(names, F.col("x.i") + 1).alias("name"),
        F.col("x.v").alias("value"),
    )


_VECTOR_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def to_vector(idx: Column, val: Column, size: int) -> Column:
    """An MLlib sparse vector from index and value arrays, without Python."""
    st = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        idx.alias("indices"),
        val.alias("values"),
    )
    return F.from_json(F.to_json(F.struct(st.alias("v"))), _VECTOR_SCHEMA)["v"]


class FeatureExtractor:
    """Fit-then-transform wrapper over :class:`FeatureSpace`.

    ``fit`` learns the vocabularies and signal scales from training rows;
    ``transform`` appends the feature arrays and fails if called first.
    """

    def __init__(self, **params):
        self.params = params
        self.space: FeatureSpace | None = None

    def fit(self, train: DataFrame) -> "FeatureExtractor":
        self.space = fit_feature_space(train, **self.params)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        if self.space is None:
            raise RuntimeError("fit the feature extractor before transforming")
        return featurize(df, self.space, keep_signals=False)

    def fit_transform(self, train: DataFrame) -> DataFrame:
        return self.fit(train).transform(train)
