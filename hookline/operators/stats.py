"""Corpus statistics: totals, sources, splits, senders and approximate profiles.

All of these are single aggregations over the cleaned table with map-side
partial aggregation, so hot groups (one campaign sender, one large source)
collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stats_aggs(text_length: Column | None = None, has_sender: Column | None = None) -> list[Column]:
    n = F.count(F.lit(1))
    phish = F.count_if(F.col("label") == 1)
    length = F.length("text") if text_length is None else text_length
    sender = F.count("sender_email") if has_sender is None else F.count_if(has_sender)
    return [
        n.alias("n_total"),
        phish.alias("n_phishing"),
        (n - phish).alias("n_legit"),
        F.coalesce(F.try_divide(phish.cast("double"), n.cast("double")), F.lit(0.0)).alias("pct_phishing"),
        F.coalesce(F.avg(length.cast("double")), F.lit(0.0)).alias("avg_text_length"),
        sender.alias("n_with_sender"),
    ]


def corpus_statistics(cleaned: DataFrame) -> DataFrame:
    """One row of totals; ratios are 0.0 on empty input."""
    return cleaned.agg(*_stats_aggs())


def count_by_source(cleaned: DataFrame) -> DataFrame:
    """Rows per non-null source, largest first, then by name."""
    return (
        cleaned.filter(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("dataset_name"))
    )


def split_source_statistics(cleaned: DataFrame) -> DataFrame:
    """Size, phishing rate, body length and senders per split, source, pair and overall."""
    n = F.count(F.lit(1))
    phish = F.count_if(F.col("label") == 1)
    # The cube repeats each row per level, so it gets the length and not the body.
    slim = cleaned.select("split", "dataset_name", "label", "sender_email", F.length("text").alias("text_length"))
    cube = slim.cube("split", "dataset_name").agg(
        F.grouping_id("split", "dataset_name").alias("gid"),
        n.alias("n"),
        phish.alias("n_phishing"),
        (phish / n).cast("double").alias("pct_phishing"),
        F.avg("text_length").alias("avg_text_length"),
        F.count("sender_email").alias("n_with_sender"),
    )
    level = (
        F.when(F.col("gid") == 0, "pair")
        .when(F.col("gid") == 1, "split")
        .when(F.col("gid") == 2, "source")
        .otherwise("all")
    )
    return cube.select(
        level.alias("level"), "split", "dataset_name", "n", "n_phishing", "pct_phishing", "avg_text_length", "n_with_sender"
    )


def report_columns(cleaned: DataFrame) -> DataFrame:
    """The few columns the corpus report needs, so no text crosses a shuffle."""
    return cleaned.select(
        "row_id", "label", "split", "dataset_name",
        F.length("text").alias("text_length"), F.col("sender_email").isNotNull().alias("has_sender"),
    )


def corpus_report(cleaned_with_role: DataFrame) -> DataFrame:
    """Statistics per report part (full, train, validation, test) with per-source counts.

    The input is :func:`report_columns` plus ``role`` ('train' or
    'validation' for train rows, null otherwise). Each part has a totals row
    (``dataset_name`` null) and one row per non-null source; every row
    repeats the part's statistics and ``n_source`` counts the part's rows of
    that source.
    """
    part = (
        F.when(F.col("split") == "train", F.col("role"))
        .when(F.col("split") == "test", F.lit("test"))
    )
    parts = cleaned_with_role.withColumn("part", F.explode(F.array_compact(F.array(F.lit("full"), part))))
    totals = parts.groupBy("part").agg(*_stats_aggs(F.col("text_length"), F.col("has_sender")))
    sources = (
        parts.filter(F.col("dataset_name").isNotNull())
        .groupBy("part", "dataset_name")
        .agg(F.count(F.lit(1)).alias("n_source"))
    )
    cols = ["n_total", "n_phishing", "n_legit", "pct_phishing", "avg_text_length", "n_with_sender"]
    per_source = sources.join(F.broadcast(totals), "part").select("part", "dataset_name", *cols, "n_source")
    total_rows = totals.select(
        "part", F.lit(None).cast("string").alias("dataset_name"), *cols, F.lit(None).cast("long").alias("n_source")
    )
    return per_source.unionByName(total_rows)


def sender_domain_risk(cleaned: DataFrame) -> DataFrame:
    """Volume, phishing share, senders, sources and date range per sender domain."""
    n = F.count(F.lit(1))
    phish = F.count_if(F.col("label") == 1)
    return cleaned.groupBy("sender_domain").agg(
        n.alias("n"),
        phish.alias("n_phishing"),
        (phish / n).cast("double").alias("pct_phishing"),
        F.countDistinct("sender_email").alias("n_senders"),
        # sources are a handful of names; a set avoids a second DISTINCT expansion
        F.size(F.collect_set("dataset_name")).cast("long").alias("n_sources"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_senders(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest sender addresses with phishing share and raw forms."""
    n = F.count(F.lit(1))
    phish = F.count_if(F.col("label") == 1)
    per = (
        cleaned.filter(F.col("sender_email").isNotNull())
        .groupBy("sender_email")
        .agg(
            n.alias("n"),
            phish.alias("n_phishing"),
            (phish / n).cast("double").alias("pct_phishing"),
            F.countDistinct("sender").alias("n_forms"),
        )
    )
    # the distributed top-k keeps k rows per task; only those k are numbered
    top = per.orderBy(F.desc("n"), F.asc("sender_email")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("sender_email"))
    ranked = top.withColumn("rank", F.row_number().over(w))
    return ranked.select(F.col("rank").cast("int"), "sender_email", "n", "n_phishing", "pct_phishing", "n_forms")


def approx_distinct_senders(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct sender addresses per source."""
    return cleaned.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("sender_email", rsd).cast("long").alias("est_senders"),
    )


def approx_body_length_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length per source."""
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    out = cleaned.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "dataset_name",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
