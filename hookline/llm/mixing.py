"""Mix sources to target weights with hash thresholds instead of a sort.

Every document gets a stable hash. Word counts are summed by source and hash
bucket; running sums show in which bucket a source reaches its budget. Only
that boundary bucket is split again by further hash bits. The result is one
threshold per source, and a filter on it decides each document alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.llm.storage import stored
from hookline.llm.words import word_count

BITS = 10


def _bucket(level: int) -> Column:
    """The ``level``-th group of BITS bits of the document hash, highest first."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1).cast("int")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources in code-point order, null last, take the ``weights`` in turn.
    Together they get ``share`` times all words. A source never gets more than
    ``most`` times its own words; what it can't use goes to the others by
    weight. That is ``min(most * size, level * weight)`` with one common level:
    ordered by the level at which they fill up, the first source that stays
    below its limit fixes it.
    """
    one = F.lit(0)
    order = Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    full = totals.withColumn("limit", F.col("source_size") * float(most)).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_level = Window.partitionBy(one).orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(one)
    budget = F.sum("source_size").over(every) * float(share)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = full.withColumn("level", level).withColumn("common", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every))
    return leveled.select("source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Takes ``doc_id, source, text`` (other columns are ignored) and returns
    ``doc_id, size, source_size, target, taken, copies``. Every document of a
    source gets the same number of whole copies, and those below the source's
    hash threshold get one more. Texts that are null or empty have size 0 and
    nothing taken. An empty table gives an empty result. Equal rows get equal
    copies, and reruns agree because the hash depends on ``doc_id`` and
    ``seed`` alone.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("hash")))
    # The remainder after whole copies is the budget that the threshold has to meet.
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budgets = source_targets(sized, weights, share, most).withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = budgets.select(F.col("source").alias("of"), "source_size", "target", "whole", "left")
    rows = sized
    for level in range(2):
        name = f"cut{level}"
        inside = rows if level == 0 else rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).where(_bucket(0) == F.col("cut0")).select("source", "size", "hash")
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = sums.withColumn("through", running).join(cuts.select("of", "left"), F.col("source").eqNullSafe(F.col("of")))
        # The first bucket that doesn't fit is the boundary; the last level rounds to the nearer side.
        beyond = F.col("through") - (F.lit(0) if level == 0 else F.col("words") / 2) > F.col("left")
        found = reached.where(beyond).groupBy("source").agg(F.min("bucket").alias("first"), F.min(F.col("through") - F.col("words")).alias("used"))
        cuts = (
            cuts.join(found.withColumnRenamed("source", "found"), F.col("of").eqNullSafe(F.col("found")), "left")
            .withColumn(name, F.coalesce("first", F.lit(1 << BITS)))
            .withColumn("left", F.col("left") - F.coalesce("used", F.lit(0)))
            .drop("found", "first", "used")
        )
        cuts = stored(cuts)
    more = (_bucket(0) < F.col("cut0")) | ((_bucket(0) == F.col("cut0")) & (_bucket(1) < F.col("cut1")))
    copies = (F.col("whole") + F.when(more & (F.col("whole") < most), 1).otherwise(0)).cast("int")
    return (
        sized.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the ``documents`` table: words taken from each document."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
