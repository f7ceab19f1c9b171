"""Materialise the cleaned corpus once and reuse it.

``prepare_corpus`` reads the raw labelled corpus, cleans it and writes the
result as Parquet partitioned by split into a new version folder, publishing
it only when complete. Later calls reuse the newest complete version unless
a rebuild is forced; readers of a split touch only that split's files.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.operators.cleaning import check_columns, clean_corpus, delivery_changes
from hookline.sources.store import latest_version, new_version, publish
from hookline.sources.tables import read_corpus, read_splits

log = logging.getLogger(__name__)

OTHER_SPLITS = "(other)"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("sender", T.StringType()),
        T.StructField("sender_name", T.StringType()),
        T.StructField("sender_email", T.StringType()),
        T.StructField("sender_domain", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("receiver_email", T.StringType()),
        T.StructField("receiver_domain", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("urls", T.DoubleType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)


@dataclass
class PreparedCorpus:
    path: str
    rows_read: dict[str, int] | None  # by split; None if a stored table was reused
    rows_kept: int | None
    reused: bool

    @property
    def rows_dropped(self) -> int | None:
        if self.rows_read is None or self.rows_kept is None:
            return None
        return sum(self.rows_read.values()) - self.rows_kept


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def _store_cleaned(spark: SparkSession, raw: DataFrame, store_root: str, splits: list[str]) -> PreparedCorpus:
    """Clean ``raw`` into a new version below ``store_root``, counting rows on the way."""
    seen, kept = Observation("rows_read"), Observation("rows_kept")
    names = splits + [OTHER_SPLITS]
    other = ~F.coalesce(F.col("split").isin(*splits), F.lit(False))
    counts = [F.count_if(other if name == OTHER_SPLITS else F.col("split") == name).alias(f"n{i}") for i, name in enumerate(names)]
    cleaned = clean_corpus(raw.observe(seen, *counts)).observe(kept, F.count("*").alias("n"))
    version = new_version(store_root)
    cleaned.write.mode("errorifexists").partitionBy("split").parquet(f"{version}/table")
    read = {name: int(seen.get[f"n{i}"]) for i, name in enumerate(names)}
    report = PreparedCorpus(f"{version}/table", read, int(kept.get["n"]), reused=False)
    publish(spark, version, json.dumps({"rows_read": read, "rows_kept": report.rows_kept}))
    log.info("cleaned corpus: read %s, kept %s, dropped %s", read, report.rows_kept, report.rows_dropped)
    return report


def _stored(spark: SparkSession, store_root: str) -> PreparedCorpus | None:
    current = latest_version(spark, store_root)
    return PreparedCorpus(f"{current}/table", None, None, reused=True) if current else None


def prepare_corpus(
    spark: SparkSession,
    raw_path: str,
    store_root: str,
    force: bool = False,
    fmt: str = "parquet",
) -> PreparedCorpus:
    """Build (or reuse) the cleaned corpus below ``store_root``."""
    found = None if force else _stored(spark, store_root)
    if found:
        return found
    raw = read_corpus(spark, raw_path, fmt)
    check_columns(raw)
    return _store_cleaned(spark, raw, store_root, ["train", "test"])


def prepare_corpus_from_splits(
    spark: SparkSession,
    datasets: dict[str, str],
    store_root: str,
    force: bool = False,
    fmt: str = "parquet",
) -> PreparedCorpus:
    """Build (or reuse) the cleaned corpus of a delivery that stores each split apart.

    ``datasets`` names the path of each split. Their order doesn't matter, and a
    split without rows adds nothing. Fails for a missing dataset, or when no dataset
    has a required column, naming it.
    """
    raw = read_splits(spark, datasets, fmt)
    check_columns(raw)
    found = None if force else _stored(spark, store_root)
    return found or _store_cleaned(spark, raw, store_root, list(datasets))


def apply_delivery(spark: SparkSession, delivery: DataFrame, store_root: str) -> DataFrame:
    """Add newly delivered raw rows to the cleaned corpus stored below ``store_root``.

    Afterwards the stored table equals the cleaning of all rows ever delivered, in
    whatever order they came; row ids must be unique across deliveries. Only the
    delivery is cleaned: stored rows are compared by digest and copied as they are.
    Returns the rows that entered or left the table, see
    :func:`~hookline.operators.cleaning.delivery_changes`; a delivery applied again
    changes nothing. The update is a new version of the table, so readers keep the old
    one until it is complete, and also if the update fails.
    """
    check_columns(delivery)
    current = latest_version(spark, store_root)
    if current is None:
        raise FileNotFoundError(f"no cleaned corpus below {store_root}")
    version = new_version(store_root)
    clean_corpus(delivery).write.parquet(f"{version}/delivery")
    stored, delivered = read_cleaned(spark, f"{current}/table"), read_cleaned(spark, f"{version}/delivery")
    delivery_changes(stored, delivered).write.parquet(f"{version}/changes")
    changes = spark.read.parquet(f"{version}/changes")
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    log.info("delivery: %s rows added, %s removed", counts.get("added", 0), counts.get("removed", 0))
    if not counts:
        return changes
    staying = stored.join(changes.where("change = 'removed'"), "row_id", "left_anti")
    entering = delivered.join(changes.where("change = 'added'"), "row_id", "left_semi")
    staying.unionByName(entering).write.partitionBy("split").parquet(f"{version}/table")
    if latest_version(spark, store_root) != current:
        raise RuntimeError(f"another update of {store_root} was published meanwhile; apply the delivery again")
    publish(spark, version, json.dumps(counts))
    return changes
