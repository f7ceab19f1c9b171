"""Scoring arriving messages: verdict, confidence, top signals, explanation, warnings.

Scoring is a chain of projections over each message row: normalise, build
the feature arrays, apply the model's folds, rank the 22 signal
contributions inside the row, and phrase the explanation. Nothing is
shuffled, so the same plan serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.addresses import parse_address
from hookline.functions.text import url_count, word_count
from hookline.functions.vocabulary import (
    LEGITIMATE,
    MIN_VOCAB_HITS,
    MIN_WORDS,
    PHISHING,
    SIGNAL_NAMES,
    SIGNAL_PHRASES,
)
from hookline.operators.features import FeatureSpace, const_array, featurize
from hookline.operators.models import LinearModel, model_scores, signal_weights, with_fold_margins

SIGNAL_STRUCT = "array<struct<name:string,contribution:double,direction:string>>"

SCORE_COLUMNS = ("probability", "prediction", "verdict", "confidence", "signals", "explanation", "warnings")


def normalise_messages(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring messages into the inference row shape without dropping any.

    Null text and subject become ''; an empty sender becomes null; sender
    fields are parsed; ``urls`` is the body's URL count; receiver fields and
    date are null and ``dataset_name`` is 'inference'.
    """
    sender = F.when(F.col("sender") == "", F.lit(None).cast("string")).otherwise(F.col("sender"))
    staged = df.select(
        *keys,
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("subject"), F.lit("")).alias("subject"),
        sender.alias("sender"),
    )
    staged = staged.withColumn("__a", parse_address(F.col("sender")))
    null_str = F.lit(None).cast("string")
    return staged.select(
        *keys,
        "text",
        "subject",
        "sender",
        F.col("__a.name").alias("sender_name"),
        F.col("__a.email").alias("sender_email"),
        F.col("__a.domain").alias("sender_domain"),
        null_str.alias("receiver"),
        null_str.alias("receiver_email"),
        null_str.alias("receiver_domain"),
        F.lit(None).cast("timestamp").alias("date"),
        url_count(F.col("text")).cast("double").alias("urls"),
        F.lit("inference").alias("dataset_name"),
    )


def ranked_contributions(weights: list[float], k: int) -> Column:
    """Top ``k`` signals by absolute contribution (weight x scaled value).

    Returns ``array<struct<name, contribution, direction, order>>``; ties break
    by signal order, zero contributions are eligible and read 'phishing'.
    """
    names = const_array(list(SIGNAL_NAMES), "string")
    w = const_array([float(x) for x in weights], "double")
    items = F.zip_with(
        F.col("signals_scaled"),
        F.sequence(F.lit(1), F.lit(len(SIGNAL_NAMES))),
        lambda v, i: F.named_struct(
            F.lit("name"), F.element_at(names, i),
            F.lit("contribution"), F.element_at(w, i) * v,
            F.lit("order"), i,
        ),
    )

    def compare(a: Column, b: Column) -> Column:
        aa, bb = F.abs(a["contribution"]), F.abs(b["contribution"])
        return (
            F.when(aa > bb, -1)
            .when(aa < bb, 1)
            .when(a["order"] < b["order"], -1)
            .when(a["order"] > b["order"], 1)
            .otherwise(0)
        )

    top = F.slice(F.array_sort(items, compare), 1, k)
    return F.transform(
        top,
        lambda x: F.named_struct(
            F.lit("name"), x["name"],
            F.lit("contribution"), x["contribution"],
            F.lit("direction"), F.when(x["contribution"] >= 0, F.lit("phishing")).otherwise(F.lit("legitimate")),
            F.lit("order"), x["order"],
        ),
    )


def explanation(signals: Column, is_phishing: Column) -> Column:
    """One sentence naming up to three signals that agree with the verdict."""
    phrases = F.create_map(*[F.lit(x) for kv in SIGNAL_PHRASES.items() for x in kv])
    agreeing = F.when(
        is_phishing, F.filter(signals, lambda s: s["contribution"] > 0)
    ).otherwise(F.filter(signals, lambda s: s["contribution"] < 0))
    chosen = F.slice(agreeing, 1, 3)
    chosen = F.when(F.size(chosen) == 0, F.slice(signals, 1, 1)).otherwise(chosen)
    words = F.transform(
        chosen, lambda s: F.coalesce(F.element_at(phrases, s["name"]), F.replace(s["name"], F.lit("_"), F.lit(" ")))
    )
    one = F.concat(F.lit("The strongest signal was "), F.element_at(words, 1), F.lit("."))
    two = F.concat(F.lit("The strongest signals were "), F.element_at(words, 1), F.lit(" and "), F.element_at(words, 2), F.lit("."))
    three = F.concat(
        F.lit("The strongest signals were "),
        F.element_at(words, 1),
        F.lit(", "),
        F.element_at(words, 2),
        F.lit(", and "),
        F.element_at(words, 3),
        F.lit("."),
    )
    n = F.size(words)
    return F.when(n == 1, one).when(n == 2, two).otherwise(three)


def warnings(words: Column, hits: Column) -> Column:
    """Reliability warnings: short body, low vocabulary overlap (in that order)."""
    short = F.concat(
        F.lit("Very short email ("),
        words.cast("string"),
        F.lit(" words). The model was trained on full-length emails; predictions on short messages are less reliable."),
    )
    sparse = F.concat(
        F.lit("Only "),
        hits.cast("string"),
        F.lit(" vocabulary terms matched the training data. The email text may be too different from the training corpus."),
    )
    return F.array_compact(F.array(F.when(words < MIN_WORDS, short), F.when(hits < MIN_VOCAB_HITS, sparse)))


def score_normalised(
    df: DataFrame,
    space: FeatureSpace,
    model: LinearModel,
    keys: list[str],
    k: int = 5,
    extra: list[str] | None = None,
) -> DataFrame:
    """Score normalised message rows; returns ``keys`` plus the score columns.

    Also keeps ``word_count``, ``vocab_hits``, ``ranked`` (signals with their
    order) and ``margin`` for the reports built on top.
    """
    extra = extra or []
    feats = with_fold_margins(featurize(df, space, keep_signals=False), {model.name: model})
    scored = feats.select(
        "*",
        F.inline(F.array(model_scores(model))),
        ranked_contributions(signal_weights(model, space), k).alias("ranked"),
        word_count(F.col("text")).alias("word_count"),
        (F.col("body_hits") + F.col("subject_hits")).alias("vocab_hits"),
    )
    p = F.col("probability")
    pred = F.col("prediction")
    is_phish = pred == 1
    signals = F.transform(
        "ranked",
        lambda x: F.named_struct(
            F.lit("name"), x["name"], F.lit("contribution"), x["contribution"], F.lit("direction"), x["direction"]
        ),
    )
    return scored.select(
        *keys,
        *extra,
        p.alias("probability"),
        pred.alias("prediction"),
        F.when(is_phish, F.lit(PHISHING)).otherwise(F.lit(LEGITIMATE)).alias("verdict"),
        (F.when(is_phish, p).otherwise(F.lit(1.0) - p) * 100.0).alias("confidence"),
        signals.cast(SIGNAL_STRUCT).alias("signals"),
        explanation(F.col("ranked"), is_phish).alias("explanation"),
        warnings(F.col("word_count"), F.col("vocab_hits")).alias("warnings"),
        F.col("margin"),
        "ranked",
        "word_count",
        "vocab_hits",
    )


def top_contributions_long(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per message and rank: signal, contribution, direction."""
    exploded = scored.select(*keys, F.posexplode("ranked").alias("pos", "x"))
    return exploded.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("x.name").alias("signal"),
        F.col("x.contribution").alias("contribution"),
        F.col("x.direction").alias("direction"),
    )
