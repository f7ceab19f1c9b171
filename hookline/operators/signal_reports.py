"""Reports over the hand-crafted signals: block, class contrast, scales, source profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.signals import with_signals
from hookline.functions.vocabulary import SIGNAL_NAMES


def signal_block(cleaned: DataFrame) -> DataFrame:
    """``row_id`` and the 22 unscaled signals of every message."""
    return with_signals(cleaned).select("row_id", *SIGNAL_NAMES)


def _long(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the 22 signal columns to ``signal, signal_order, value``."""
    items = F.array(
        *[F.struct(F.lit(n).alias("signal"), F.lit(i + 1).alias("signal_order"), F.col(n).alias("value")) for i, n in enumerate(SIGNAL_NAMES)]
    )
    return df.select(*keys, F.inline(items))


def signal_class_contrast(train: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Signals whose phishing and legitimate training means differ by more than ``threshold``."""
    signals = with_signals(train)
    is_phish = F.col("label") == 1
    aggs = []
    for n in SIGNAL_NAMES:
        aggs.append(F.avg(F.when(is_phish, F.col(n))).alias(f"p__{n}"))
        aggs.append(F.avg(F.when(~is_phish, F.col(n))).alias(f"l__{n}"))
    means = signals.agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(n).alias("signal"),
                F.lit(i + 1).alias("signal_order"),
                F.col(f"p__{n}").alias("phishing_mean"),
                F.col(f"l__{n}").alias("legit_mean"),
            )
            for i, n in enumerate(SIGNAL_NAMES)
        ]
    )
    out = means.select(F.inline(items)).withColumn("diff", F.col("phishing_mean") - F.col("legit_mean"))
    return out.filter(F.abs(F.col("diff")) > threshold).select(
        "signal", F.col("signal_order").cast("int"), "phishing_mean", "legit_mean", "diff"
    )


def signal_scale_factors(max_abs: list[float], spark) -> DataFrame:
    """Per-signal maximum absolute training value and the divisor used for scaling."""
    rows = [(n, i + 1, float(max_abs[i]), float(max_abs[i]) if max_abs[i] != 0 else 1.0) for i, n in enumerate(SIGNAL_NAMES)]
    return spark.createDataFrame(rows, "signal string, signal_order int, max_abs double, divisor double")


def source_signal_profile(cleaned: DataFrame) -> DataFrame:
    """Mean of each signal per source and class (null source is its own group)."""
    signals = with_signals(cleaned)
    grouped = signals.groupBy("dataset_name", "label").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(n) for n in SIGNAL_NAMES]
    )
    long = _long(grouped, ["dataset_name", "label", "n"])
    return long.select("dataset_name", "label", "signal", "n", F.col("value").alias("mean_value"))
