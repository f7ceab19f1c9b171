"""Readers for the mail tables of one dataset folder.

A dataset folder holds one Parquet table per name: the labelled corpus
(``mail_corpus``), arriving messages (``inbox_messages``), a listing of raw
message files (``mail_files``), a fixed linear model (``model_weights``, ``model_folds``) and
the saved versions of a model (``model_version_weights``,
``model_version_folds``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.session import HadoopFS

CORPUS = "mail_corpus"
INBOX = "inbox_messages"
FILES = "mail_files"
WEIGHTS = "model_weights"
FOLDS = "model_folds"
VERSION_WEIGHTS = "model_version_weights"
VERSION_FOLDS = "model_version_folds"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_corpus(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw labelled corpus from a file or folder of any Spark format."""
    return spark.read.format(fmt).load(path)


def read_inbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INBOX)


def read_model_weights(spark: SparkSession, root: str) -> DataFrame:
    """Model weights with repeated copies of a (model, fold, feature) removed."""
    return read_table(spark, root, WEIGHTS).dropDuplicates(["model", "fold", "feature"])


def read_model_folds(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold intercept and calibration, one row per (model, fold)."""
    return read_table(spark, root, FOLDS).dropDuplicates(["model", "fold"])


def read_splits(spark: SparkSession, datasets: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """All rows of datasets stored apart, given as ``{split: path}``, with their split's name in ``split``.

    Columns are matched by name; one that a dataset lacks is null in its rows.
    Fails for a dataset that doesn't exist, naming it.
    """
    if not datasets:
        raise ValueError("no splits given")
    frames = []
    for name, path in datasets.items():
        if not HadoopFS(spark, path).exists(path):
            raise FileNotFoundError(f"dataset of split {name!r} not found: {path}")
        frames.append(read_corpus(spark, path, fmt).withColumn("split", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
