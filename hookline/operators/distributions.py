"""Exact comparisons of whole distributions: signal drift and decision thresholds.

Both need running counts over all distinct values in order. One window over
them would be a single task, so values go into ranges that are fixed in
advance: a window runs inside each range, and another over the few totals of
the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.functions.vocabulary import SIGNAL_NAMES
from hookline.operators.evaluation import AUC_BUCKETS, rounded_score, with_every_model

STEPS = 1024  # ranges for each doubling of a value


def value_range(value: Column) -> Column:
    """A range number that never falls as ``value`` rises: STEPS ranges for each doubling, one for zero."""
    size = F.floor(F.log2(F.abs(value)) * STEPS) + 1100 * STEPS  # positive for every double
    return F.when(value > 0, size).when(value < 0, -size).otherwise(0)


def running_counts(values: DataFrame, group: str, value: str, span: Column, counts: Sequence[str]) -> DataFrame:
    """Append ``<count>_upto``: each of ``counts`` summed over the group's values up to this one.

    ``values`` has one row per group and value. ``span`` is a range number that
    never falls as the value rises.
    """
    ranged = values.withColumn("span", span)
    totals = ranged.groupBy(group, "span").agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("g"), F.col("span").alias("s"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    inside = Window.partitionBy(group, "span").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(offsets, (F.col(group) == F.col("g")) & (F.col("span") == F.col("s")))
    upto = [(F.sum(c).over(inside) + F.col(f"{c}_before")).alias(f"{c}_upto") for c in counts]
    return joined.select(*values.columns, *upto)


def earliest(inbox: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``message_id, received_at`` and ``columns`` of each message's earliest row."""
    first = F.min_by(F.struct(*columns), "received_at")
    return inbox.groupBy("message_id").agg(F.min("received_at").alias("received_at"), first.alias("first")).select("message_id", "received_at", "first.*")


def signal_drift(train: DataFrame, inbox: DataFrame) -> DataFrame:
    """``signal, train_mean, inbox_mean, distance`` for each of the 22 signals.

    The distance is the largest difference between the shares of training and of
    inbox messages with a value up to some v: 0 for equal distributions, at most 1.
    Every value counts. Without rows on a side, its mean and the distance are null.
    """
    names = F.array(*[F.struct(F.lit(n).alias("signal"), F.col(n).cast("double").alias("value")) for n in SIGNAL_NAMES])
    sides = train.select(F.inline(names), F.lit(1).alias("train"), F.lit(0).alias("inbox")).unionByName(inbox.select(F.inline(names), F.lit(0).alias("train"), F.lit(1).alias("inbox")))
    counts = sides.groupBy("signal", "value").agg(F.sum("train").alias("train"), F.sum("inbox").alias("inbox"))
    running = running_counts(counts, "signal", "value", value_range(F.col("value")), ("train", "inbox"))
    totals = counts.groupBy("signal").agg(
        F.sum("train").alias("n_train"),
        F.sum("inbox").alias("n_inbox"),
        F.sum(F.col("value") * F.col("train")).alias("train_sum"),
        F.sum(F.col("value") * F.col("inbox")).alias("inbox_sum"),
    )
    share = lambda side: F.try_divide(f"{side}_upto", f"n_{side}")
    # One row per signal on the broadcast side.
    gaps = running.join(F.broadcast(totals), "signal").groupBy("signal").agg(F.max(F.abs(share("train") - share("inbox"))).alias("distance"))
    signals = train.sparkSession.createDataFrame([(n,) for n in SIGNAL_NAMES], "signal string")
    found = signals.join(totals, "signal", "left").join(gaps, "signal", "left")
    return found.select("signal", F.try_divide("train_sum", "n_train").alias("train_mean"), F.try_divide("inbox_sum", "n_inbox").alias("inbox_mean"), "distance")


def operating_points(preds: DataFrame, models: DataFrame, max_fpr: Sequence[float]) -> DataFrame:
    """Each model's lowest threshold that flags at most a share of legitimate rows, and what it catches.

    Rows with a rounded probability of the threshold or more are flagged, so equal
    scores go together. Without a threshold, nothing is flagged: ``threshold`` and
    ``precision`` are null. ``recall`` is null if a model has no phishing rows.
    """
    scores = preds.where(F.col("label").isin(0, 1)).groupBy("model", rounded_score().alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    running = running_counts(scores, "model", "score", F.floor(F.col("score") * AUC_BUCKETS), ("pos", "neg"))
    totals = with_every_model(scores.groupBy("model").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")), models)
    flagged = running.join(F.broadcast(totals), "model").select(
        "model",
        "score",
        (F.col("n_pos") - F.col("pos_upto") + F.col("pos")).alias("tp"),
        (F.col("n_neg") - F.col("neg_upto") + F.col("neg")).alias("fp"),
        "n_neg",
    )
    limits = F.array(*[F.lit(float(x)) for x in max_fpr])
    allowed = flagged.select("*", F.explode(limits).alias("max_fpr")).where(F.coalesce(F.try_divide("fp", "n_neg"), F.lit(0.0)) <= F.col("max_fpr"))
    best = allowed.groupBy("model", "max_fpr").agg(F.min(F.struct("score", "tp", "fp")).alias("at"))
    every = totals.select("*", F.explode(limits).alias("max_fpr")).join(best, ["model", "max_fpr"], "left")
    tp, fp = (F.coalesce(f"at.{c}", F.lit(0)).cast("long") for c in ("tp", "fp"))
    return every.select(
        "model", "max_fpr", F.col("at.score").alias("threshold"), tp.alias("tp"), fp.alias("fp"), F.try_divide(tp, F.col("n_pos")).alias("recall"), F.try_divide(tp, tp + fp).alias("precision")
    )
