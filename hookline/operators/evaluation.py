"""Held-out evaluation of scored rows: confusion counts, report, AUC, rankings.

Inputs are prediction tables with ``model``, ``label``, ``probability``,
``margin`` and ``prediction`` columns. Everything is an aggregate grouped by
model; per-model top-k lists use a ranked window with a ``rank <= n`` filter,
which Spark plans with a partial group limit before the shuffle so only
``n`` rows per map task and model move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.functions.text import preview
from hookline.functions.vocabulary import SIGNAL_NAMES

SCORE_DECIMALS = 9
AUC_BUCKETS = 4096


def rounded_score(col: str = "probability") -> Column:
    return F.round(F.col(col), SCORE_DECIMALS)


def tenth(score: Column) -> Column:
    """Which tenth of the unit interval a rounded score lies in, from 0; a score of 1 is in the last."""
    # Whole numbers keep scores on a border, such as 0.3, on the right side of it.
    return F.least(F.floor(F.round(score * 10**SCORE_DECIMALS) / 10 ** (SCORE_DECIMALS - 1)), F.lit(9)).cast("int")


def probability_calibration(preds: DataFrame) -> DataFrame:
    """Predicted against observed share of phishing, per model and tenth of probability that occurs."""
    scored = preds.select("model", "label", rounded_score().alias("score"))
    bins = scored.groupBy("model", tenth(F.col("score")).alias("bin")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_phishing"), F.avg("score").alias("mean_probability")
    )
    return bins.withColumn("phishing_rate", F.col("n_phishing") / F.col("n"))


def score_drift(scored: DataFrame) -> DataFrame:
    """How a new model's scores differ from an old one's, per source.

    Takes ``dataset_name`` and the structs ``old`` and ``new`` of ``probability,
    prediction`` for each row. Histograms count rows by tenth of probability.
    """

    def counts(side: str) -> Column:
        place = tenth(F.round(F.col(f"{side}.probability"), SCORE_DECIMALS))
        return F.array(*[F.count_if(place == b) for b in range(10)])

    changed = lambda side, other: F.count_if((F.col(f"{side}.prediction") == 1) & (F.col(f"{other}.prediction") == 0))
    return scored.groupBy("dataset_name").agg(
        F.count("*").alias("n"),
        F.avg("old.probability").alias("old_mean"),
        F.avg("new.probability").alias("new_mean"),
        counts("old").alias("old_histogram"),
        counts("new").alias("new_histogram"),
        changed("new", "old").alias("to_phishing"),
        changed("old", "new").alias("to_legitimate"),
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """``tn, fp, fn, tp`` per model; empty cells are 0."""
    y, p = F.col("label"), F.col("prediction")
    return preds.groupBy("model").agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def with_every_model(report: DataFrame, models: DataFrame) -> DataFrame:
    """``report`` with a row for each of ``models``; counts of a model without scored rows are 0."""
    counts = [f.name for f in report.schema if f.dataType.typeName() == "long"]
    return models.join(report, "model", "left").fillna(0, counts)


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, fn + tp

    def row(name: str, precision: Column, recall: Column, f1v: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1v.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("Legitimate", p0, r0, f0, s0),
        row("Phishing", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    )
    return confusion.select("model", F.inline(rows))


def roc_auc(preds: DataFrame, buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per model of probabilities rounded to 9 places; ties count half.

    Scores are grouped to distinct values, placed in fixed-width buckets of
    the unit interval, and ranked within a bucket; bucket totals (at most
    ``buckets`` rows per model) supply the negatives ranked below. A bucket
    holds at most ``1e9 / buckets`` distinct rounded scores, so no window
    partition grows with the data.
    """
    score = rounded_score()
    per_score = (
        preds.filter(F.col("label").isin(0, 1))
        .groupBy("model", score.alias("score"))
        .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
        .withColumn("bucket", F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets - 1)))
    )
    within = Window.partitionBy("model", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_before", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    per_bucket = ranked.groupBy("model", "bucket").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("inside"),
    )
    lower = Window.partitionBy("model").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("neg_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    totals = per_bucket.groupBy("model").agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(F.col("inside") + F.col("pos").cast("double") * F.col("neg_lower")).alias("wins"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("wins") / F.col("n_pos") / F.col("n_neg"))
    return totals.select("model", auc.cast("double").alias("auc"), "n_pos", "n_neg")


def approx_roc_auc(preds: DataFrame, bins: int = 1 << 20) -> DataFrame:
    """AUC per model from a fixed histogram of probabilities.

    One aggregation into at most ``bins`` cells per model, whatever the row
    count; pairs sharing a cell count half, which bounds the error by half
    the share of positive-negative pairs that share a cell.
    """
    cell = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("long")
    hist = (
        preds.filter(F.col("label").isin(0, 1))
        .groupBy("model", cell.alias("cell"))
        .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    )
    lower = Window.partitionBy("model").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    totals = hist.groupBy("model").agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_lower") + F.col("neg") * 0.5)).alias("wins"),
    )
    est = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("wins") / F.col("n_pos") / F.col("n_neg"))
    return totals.select("model", "n_pos", "n_neg", est.cast("double").alias("est_auc"))


def compare_models(preds: DataFrame, model_names: DataFrame) -> DataFrame:
    """AUC and confusion counts side by side, best AUC first."""
    cm = confusion_matrix(preds)
    auc = roc_auc(preds).select("model", "auc")
    out = model_names.join(cm, "model", "left").join(auc, "model", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("tp", "fp", "tn", "fn")}
    out = out.withColumns(counts)
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    accuracy = F.when(total > 0, (F.col("tp") + F.col("tn")) / total)
    return out.select("model", "auc", "tp", "fp", "tn", "fn", accuracy.cast("double").alias("accuracy")).orderBy(
        F.desc_nulls_last("auc"), F.asc("model")
    )


def minmax_scores(preds: DataFrame) -> DataFrame:
    """Margins rescaled to [0, 1] per model; null when all margins are equal."""
    bounds = preds.groupBy("model").agg(F.min("margin").alias("lo"), F.max("margin").alias("hi"))
    joined = preds.join(F.broadcast(bounds), "model")
    score = F.when(F.col("hi") > F.col("lo"), (F.col("margin") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return joined.select("model", "row_id", "margin", score.cast("double").alias("score"))


def worst_errors(preds: DataFrame, rows: DataFrame, n: int, false_positives: bool) -> DataFrame:
    """The ``n`` most confident mistakes per model with short previews.

    False positives rank by rounded probability descending, false negatives
    ascending; ties by row_id.
    """
    score = rounded_score()
    if false_positives:
        wrong = preds.filter((F.col("label") == 0) & (F.col("prediction") == 1))
        order = [score.desc(), F.col("row_id").asc()]
    else:
        wrong = preds.filter((F.col("label") == 1) & (F.col("prediction") == 0))
        order = [score.asc(), F.col("row_id").asc()]
    w = Window.partitionBy("model").orderBy(*order)
    top = wrong.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    detail = rows.select("row_id", "subject", "sender_email", "text")
    if "dataset_name" not in top.columns:
        detail = rows.select("row_id", "dataset_name", "subject", "sender_email", "text")
    # ``n`` rows per model: sending them to the message table moves no message text.
    joined = detail.join(F.broadcast(top), "row_id")
    return joined.select(
        "model",
        F.col("rank").cast("int").alias("rank"),
        "row_id",
        score.alias("score"),
        "dataset_name",
        preview(F.col("subject"), 80).alias("subject_preview"),
        preview(F.col("sender_email"), 60).alias("sender_preview"),
        preview(F.col("text"), 120).alias("text_preview"),
    )


def error_analysis_by_source(preds: DataFrame) -> DataFrame:
    """Confusion counts, accuracy and mean probability per model and source."""
    y, p = F.col("label"), F.col("prediction")
    out = preds.groupBy("model", "dataset_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.avg("probability").alias("mean_probability"),
    )
    return out.select(
        "model", "dataset_name", "n", "tp", "fp", "tn", "fn",
        ((F.col("tp") + F.col("tn")) / F.col("n")).cast("double").alias("accuracy"),
        "mean_probability",
    )


def top_features(weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest and ``n`` smallest weights per model.

    ``weights`` has ``model, feature_idx, name, weight`` covering the whole
    catalogue. Ties break by feature_idx ascending.
    """
    up = Window.partitionBy("model").orderBy(F.desc("weight"), F.asc("feature_idx"))
    down = Window.partitionBy("model").orderBy(F.asc("weight"), F.asc("feature_idx"))
    high = weights.withColumn("rank", F.row_number().over(up)).filter(F.col("rank") <= n).withColumn("side", F.lit("phishing"))
    low = weights.withColumn("rank", F.row_number().over(down)).filter(F.col("rank") <= n).withColumn("side", F.lit("legitimate"))
    both = high.unionByName(low)
    return both.select("model", "side", F.col("rank").cast("int"), "feature_idx", "name", "weight")


def signal_weight_ranking(weights: DataFrame) -> DataFrame:
    """All 22 signal weights per model, strongest toward phishing first."""
    order = F.create_map(*[x for i, n in enumerate(SIGNAL_NAMES) for x in (F.lit(n), F.lit(i + 1))])
    sig = weights.filter(F.col("name").isin(*SIGNAL_NAMES)).withColumn("signal_order", F.element_at(order, F.col("name")))
    w = Window.partitionBy("model").orderBy(F.desc("weight"), F.asc("signal_order"))
    return sig.select(
        "model",
        F.col("name").alias("signal"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("signal_order").cast("int"),
        "weight",
    )
