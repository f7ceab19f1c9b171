"""One dataset folder and the artifacts derived from it.

``MailDataset`` resolves the mail tables of a folder and builds, once per
input version, the cleaned corpus and the feature space fitted on its train
split. Both are stored in the session's work folder (see
:mod:`hookline.session`) as published versions, so a second job, or a second
session, reuses them instead of recomputing.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.vocabulary import SIGNAL_NAMES
from hookline.operators.features import (
    FeatureSpace,
    Vocabulary,
    catalog_frame,
    featurize,
    fit_feature_space,
)
from hookline.operators.models import LinearModel, align_models, score_all_models
from hookline.plans.corpus import prepare_corpus, read_cleaned
from hookline.session import HadoopFS, work_dir
from hookline.sources import tables
from hookline.sources.store import latest_version, new_version, publish

_LOCK = threading.RLock()
_OPEN: dict[tuple[str, str], "MailDataset"] = {}


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def save_feature_space(spark: SparkSession, space: FeatureSpace, version: str) -> None:
    """Write vocabularies, signal scales and the catalogue as Parquet tables."""
    vocab_rows = []
    for vocab in (space.body, space.subject):
        for i, t in enumerate(vocab.terms):
            vocab_rows.append((vocab.block, t, i, vocab.doc_freq[i], vocab.total[i], vocab.idf[i], vocab.n_docs))
    spark.createDataFrame(
        vocab_rows, "block string, term string, term_index int, df long, total long, idf double, n_docs long"
    ).write.parquet(f"{version}/vocabulary")
    scale_rows = [
        (n, i + 1, space.max_abs[i], space.divisors[i]) for i, n in enumerate(SIGNAL_NAMES)
    ]
    spark.createDataFrame(scale_rows, "signal string, signal_order int, max_abs double, divisor double").write.parquet(
        f"{version}/signal_scales"
    )
    catalog_frame(spark, space).write.parquet(f"{version}/catalog")


def load_feature_space(spark: SparkSession, version: str) -> FeatureSpace:
    """Read a stored feature space (its size is bounded by the vocabulary limits)."""
    rows = spark.read.parquet(f"{version}/vocabulary").orderBy("block", "term_index").collect()
    blocks: dict[str, Vocabulary] = {}
    for r in rows:
        v = blocks.setdefault(r["block"], Vocabulary(r["block"], [], [], [], [], int(r["n_docs"])))
        v.terms.append(r["term"])
        v.doc_freq.append(int(r["df"]))
        v.total.append(int(r["total"]))
        v.idf.append(float(r["idf"]))
    scales = spark.read.parquet(f"{version}/signal_scales").orderBy("signal_order").collect()
    return FeatureSpace(body=blocks["body"], subject=blocks["subject"], max_abs=[float(r["max_abs"]) for r in scales])


class MailDataset:
    """The mail tables below ``root`` and their cleaned and fitted derivatives."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cleaned_path: str | None = None
        self._store: str | None = None
        self._space: FeatureSpace | None = None
        self._models: dict[str, LinearModel] | None = None
        self._model_files = ""

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "MailDataset":
        key = (spark.sparkContext.applicationId, root.rstrip("/"))
        with _LOCK:
            if key not in _OPEN:
                _OPEN[key] = cls(spark, root)
            return _OPEN[key]

    # -- raw tables -------------------------------------------------------
    def path(self, name: str) -> str:
        return tables.table_path(self.root, name)

    def raw_corpus(self) -> DataFrame:
        return tables.read_table(self.spark, self.root, tables.CORPUS)

    def inbox(self) -> DataFrame:
        return tables.read_inbox(self.spark, self.root)

    def files(self) -> DataFrame:
        return tables.read_table(self.spark, self.root, tables.FILES)

    def model_weights(self) -> DataFrame:
        return tables.read_model_weights(self.spark, self.root)

    def model_folds(self) -> DataFrame:
        return tables.read_model_folds(self.spark, self.root)

    # -- cleaned corpus ---------------------------------------------------
    def corpus_store(self) -> str:
        raw = self.path(tables.CORPUS)
        return f"{work_dir(self.spark)}/cleaned/{_digest(HadoopFS(self.spark, raw).fingerprint(raw))}"

    def cleaned(self, force: bool = False) -> DataFrame:
        with _LOCK:
            store = self.corpus_store()  # changes with the corpus files
            if force or store != self._store:
                prepared = prepare_corpus(self.spark, self.path(tables.CORPUS), store, force=force)
                self._store = store
                if force or prepared.path != self._cleaned_path:
                    self._space = None
                    self._models = None
                self._cleaned_path = prepared.path
            return read_cleaned(self.spark, self._cleaned_path)

    def split(self, name: str) -> DataFrame:
        return self.cleaned().filter(F.col("split") == name)

    # -- feature space ----------------------------------------------------
    def feature_store(self) -> str:
        self.cleaned()
        return f"{work_dir(self.spark)}/features/{_digest(self._cleaned_path or '')}"

    def feature_space(self) -> FeatureSpace:
        with _LOCK:
            self.cleaned()  # forgets the space if the corpus has changed
            if self._space is None:
                store = self.feature_store()
                current = latest_version(self.spark, store)
                if current is None:
                    space = fit_feature_space(self.split("train"))
                    version = new_version(store)
                    save_feature_space(self.spark, space, version)
                    publish(self.spark, version)
                    current = version
                self._space = load_feature_space(self.spark, current)
            return self._space

    def feature_version(self) -> str:
        self.feature_space()
        current = latest_version(self.spark, self.feature_store())
        assert current is not None
        return current

    # -- the given linear models -----------------------------------------
    def model_files(self) -> str:
        """Fingerprint of the given model tables."""
        paths = [self.path(name) for name in (tables.WEIGHTS, tables.FOLDS)]
        return "|".join(HadoopFS(self.spark, p).fingerprint(p) for p in paths)

    def given_models(self) -> dict[str, LinearModel]:
        with _LOCK:
            space, files = self.feature_space(), self.model_files()
            if self._models is None or files != self._model_files:
                self._models = align_models(self.model_weights(), self.model_folds(), space)
                self._model_files = files
            return self._models

    def test_predictions(self) -> DataFrame:
        """Scores of the test split under every given model, stored once per input."""
        with _LOCK:
            models, space = self.given_models(), self.feature_space()
            store = f"{work_dir(self.spark)}/predictions/{_digest(self.feature_version() + self._model_files)}"
            current = latest_version(self.spark, store)
            if current is None:
                feats = featurize(self.split("test"), space, keep_signals=False)
                current = new_version(store)
                score_all_models(feats, models, ["row_id", "label", "dataset_name"]).write.parquet(f"{current}/table")
                publish(self.spark, current)
            return self.spark.read.parquet(f"{current}/table")
