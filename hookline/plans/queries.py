"""Named jobs over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the mail tables (see :mod:`hookline.sources.tables`).
Jobs share the cleaned corpus and the fitted feature space through
:class:`~hookline.plans.dataset.MailDataset`, which builds each once.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from hookline.functions.signals import with_signals
from hookline.functions.text import word_count
from hookline.functions.vocabulary import PHISHING, SIGNAL_NAMES
from hookline.operators import campaigns, cleaning, distributions, evaluation, signal_reports, stats
from hookline.operators.features import (
    BLOCKS,
    block_term_counts,
    block_term_stats,
    catalog_frame,
    featurize,
    frequent_term_stats,
    long_form,
    signal_maxima,
    vocabulary_frame,
)
from hookline.operators.models import FoldModel, LinearModel, align_models, model_scores, with_fold_margins
from hookline.operators.models import fold_average_weights as _fold_average_weights
from hookline.operators.scoring import SCORE_COLUMNS, normalise_messages, score_normalised, top_contributions_long, warnings
from hookline.plans import corpus
from hookline.plans.dataset import MailDataset
from hookline.session import HadoopFS, work_dir
from hookline.sources import tables
from hookline.streaming import inbox as inbox_streams
from hookline.sources.store import latest_version, new_version, publish

log = logging.getLogger(__name__)

INBOX_KEYS = ["message_id", "received_at"]


def _ds(spark: SparkSession, root: str) -> MailDataset:
    return MailDataset.open(spark, root)


# -- corpus preparation -------------------------------------------------------

def prepare_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, deduplicated, address-enriched corpus, stored by split."""
    return _ds(spark, root).cleaned()


def prepare_corpus_from_splits(spark: SparkSession, datasets: dict[str, str], force: bool = False) -> DataFrame:
    """The cleaned corpus of a delivery that stores each split apart, given as ``{split: path}``.

    The table is stored and reused as long as the datasets stay the same.
    """
    files = [f"{name}={HadoopFS(spark, path).fingerprint(path)}" for name, path in sorted(datasets.items()) if HadoopFS(spark, path).exists(path)]
    key = hashlib.sha1("|".join(files).encode("utf-8")).hexdigest()[:16]
    return corpus.read_cleaned(spark, corpus.prepare_corpus_from_splits(spark, datasets, f"{work_dir(spark)}/cleaned-splits/{key}", force).path)


def apply_corpus_delivery(spark: SparkSession, delivery: str, store_root: str) -> DataFrame:
    """Add the raw labelled mail at ``delivery`` to a stored cleaned corpus; lists the rows that entered and left it."""
    return corpus.apply_delivery(spark, tables.read_corpus(spark, delivery), store_root)


def corpus_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, dropped per reason and kept, per split."""
    ds = _ds(spark, root)
    return cleaning.cleaning_audit(ds.raw_corpus(), ds.cleaned())


def duplicate_message_groups(spark: SparkSession, root: str) -> DataFrame:
    """Messages occurring more than once, with the surviving copy."""
    return cleaning.duplicate_groups(_ds(spark, root).raw_corpus())


def cross_split_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Messages present in both train and test, and whether labels disagree."""
    return cleaning.cross_split_conflicts(_ds(spark, root).raw_corpus())


def url_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Upstream URL count against the body-derived count."""
    return cleaning.url_audit(_ds(spark, root).cleaned())


# -- corpus statistics ----------------------------------------------------------

def corpus_statistics(spark: SparkSession, root: str) -> DataFrame:
    return stats.corpus_statistics(_ds(spark, root).cleaned())


def count_by_source(spark: SparkSession, root: str) -> DataFrame:
    return stats.count_by_source(_ds(spark, root).cleaned())


def split_source_statistics(spark: SparkSession, root: str) -> DataFrame:
    return stats.split_source_statistics(_ds(spark, root).cleaned())


def sender_domain_risk(spark: SparkSession, root: str) -> DataFrame:
    return stats.sender_domain_risk(_ds(spark, root).cleaned())


def top_senders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return stats.top_senders(_ds(spark, root).cleaned(), k)


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_distinct_senders(_ds(spark, root).cleaned())


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_body_length_quantiles(_ds(spark, root).cleaned())


# -- signals -------------------------------------------------------------------

def signal_block(spark: SparkSession, root: str) -> DataFrame:
    return signal_reports.signal_block(_ds(spark, root).cleaned())


def signal_class_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Signals that separate the classes; logs the rows per split and the widths of the feature blocks."""
    ds = _ds(spark, root)
    rows = {r["split"]: r["count"] for r in ds.cleaned().groupBy("split").count().collect()}
    widths = {r["block"]: r["width"] for r in feature_space_summary(spark, root).collect()}
    log.info("rows: %s; feature block widths: %s", rows, widths)
    return signal_reports.signal_class_contrast(ds.split("train"))


def signal_scale_factors(spark: SparkSession, root: str) -> DataFrame:
    return signal_reports.signal_scale_factors(signal_maxima(_ds(spark, root).split("train")), spark)


def source_signal_profile(spark: SparkSession, root: str) -> DataFrame:
    return signal_reports.source_signal_profile(_ds(spark, root).cleaned())


# -- terms and feature space ------------------------------------------------------

def extract_terms(spark: SparkSession, root: str) -> DataFrame:
    cleaned = _ds(spark, root).cleaned().select("row_id", "text", "subject")
    return block_term_counts(cleaned, {"body": "text", "subject": "subject"})


def fit_body_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_frame(spark, _ds(spark, root).feature_space().body)


def fit_subject_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_frame(spark, _ds(spark, root).feature_space().subject)


def vocabulary_prefilter(spark: SparkSession, root: str) -> DataFrame:
    """Exact counts of the training terms that reach the vocabularies' least document frequency."""
    train = _ds(spark, root).split("train").select("row_id", "text", "subject")
    return frequent_term_stats(train, {b: column for b, (column, _, _) in BLOCKS.items()}, {b: least for b, (_, least, _) in BLOCKS.items()})


def feature_catalog(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return spark.read.parquet(f"{ds.feature_version()}/catalog")


def feature_space_summary(spark: SparkSession, root: str) -> DataFrame:
    catalog = feature_catalog(spark, root)
    per = catalog.groupBy("block").agg(F.count(F.lit(1)).alias("width"))
    total = catalog.agg(F.lit("total").alias("block"), F.count(F.lit(1)).alias("width"))
    return per.unionByName(total)


def featurize_corpus(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    space = ds.feature_space()
    feats = featurize(ds.cleaned(), space, keep_signals=False)
    return long_form(feats, space, ["row_id"])


def normalise_inbox(spark: SparkSession, root: str) -> DataFrame:
    return normalise_messages(_ds(spark, root).inbox(), INBOX_KEYS)


def featurize_messages(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    space = ds.feature_space()
    feats = featurize(normalise_messages(ds.inbox(), INBOX_KEYS), space, keep_signals=False)
    return long_form(feats, space, INBOX_KEYS)


def test_vocabulary_coverage(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    feats = featurize(ds.split("test"), ds.feature_space(), keep_signals=False)
    hits = F.col("body_hits") + F.col("subject_hits")
    return feats.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(hits.cast("double")).alias("avg_hits"),
        F.count_if(hits < 10).alias("n_low_coverage"),
        F.count_if(word_count(F.col("text")) < 50).alias("n_short"),
    )


def approx_frequent_terms(spark: SparkSession, root: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Body terms in at least ``support`` of training messages (document frequencies are exact)."""
    train = _ds(spark, root).split("train").select("row_id", "text")
    n = train.count()
    stats = block_term_stats(train, {"body": "text"})
    return stats.filter(F.col("df") >= F.lit(support * n)).select("term", F.col("df").alias("est_df"))


# -- the given linear models -------------------------------------------------------

def fold_average_weights(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return _fold_average_weights(ds.model_weights(), ds.model_folds())


def _test_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _ds(spark, root).test_predictions()


def _given_model_names(spark: SparkSession, root: str) -> DataFrame:
    return _ds(spark, root).model_folds().select("model").distinct()


def predict_test_split(spark: SparkSession, root: str) -> DataFrame:
    preds = _test_predictions(spark, root)
    return preds.select("model", "row_id", "label", "margin", "probability", "prediction")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    counts = evaluation.confusion_matrix(_test_predictions(spark, root))
    return evaluation.with_every_model(counts, _given_model_names(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.classification_report(confusion_matrix(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    areas = evaluation.roc_auc(_test_predictions(spark, root))
    return evaluation.with_every_model(areas, _given_model_names(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.with_every_model(evaluation.approx_roc_auc(_test_predictions(spark, root)), _given_model_names(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.compare_models(_test_predictions(spark, root), _given_model_names(spark, root))


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether each given model's probabilities can be believed on held-out mail."""
    return evaluation.probability_calibration(_test_predictions(spark, root))


def model_drift_by_source(spark: SparkSession, root: str, old_version: int | None = None, new_version: int | None = None) -> DataFrame:
    """Where a retrain changed scores and verdicts on held-out mail, by source.

    Compares the two newest saved versions by default; with fewer than two there is
    nothing to compare and the result is empty.
    """
    ds = _ds(spark, root)
    weights, folds = (tables.read_table(spark, root, t).withColumn("model", F.col("version").cast("string")) for t in (tables.VERSION_WEIGHTS, tables.VERSION_FOLDS))
    known = sorted(r["version"] for r in folds.select("version").distinct().collect())
    old, new = old_version or (known[-2:-1] or [None])[0], new_version or (known[-1:] or [None])[0]
    wanted = F.col("version").isin([v for v in (old, new) if v is not None])
    unique = lambda df, *keys: df.where(wanted).dropDuplicates(["model", "fold", *keys])
    saved = align_models(unique(weights, "feature"), unique(folds), ds.feature_space())
    missing = [v for v in (old_version, new_version) if v is not None and str(v) not in saved]
    if missing:
        raise ValueError(f"no saved model of version {missing[0]}")
    nothing = LinearModel("", [FoldModel(0, 0.0, -1.0, 0.0, [0.0])])
    models = {side: replace(saved.get(str(v), nothing), name=side) for side, v in (("old", old), ("new", new))}
    rows = ds.split("test") if old is not None else ds.split("test").limit(0)
    scored = with_fold_margins(featurize(rows, ds.feature_space(), keep_signals=False), models)
    return evaluation.score_drift(scored.select("dataset_name", *[model_scores(m).alias(side) for side, m in models.items()]))


def operating_points(spark: SparkSession, root: str, max_fpr: tuple[float, ...] = (0.001, 0.01, 0.05)) -> DataFrame:
    """Lowest threshold of each given model that flags at most a tolerated share of legitimate mail."""
    return distributions.operating_points(_test_predictions(spark, root), _given_model_names(spark, root), max_fpr)


def minmax_scores(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.minmax_scores(_test_predictions(spark, root))


def worst_false_positives(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return evaluation.worst_errors(_test_predictions(spark, root), _ds(spark, root).split("test"), n, True)


def worst_false_negatives(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return evaluation.worst_errors(_test_predictions(spark, root), _ds(spark, root).split("test"), n, False)


def error_analysis_by_source(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.error_analysis_by_source(_test_predictions(spark, root))


def _model_names(ds: MailDataset) -> list[str]:
    """Names of the given models (one per model, a handful at most)."""
    return sorted(ds.given_models())


def _catalog_weights(spark: SparkSession, root: str) -> DataFrame:
    """Fold-averaged weight of every catalogue feature per model (0 when absent)."""
    ds = _ds(spark, root)
    catalog = catalog_frame(spark, ds.feature_space()).select("feature_idx", "name")
    avg = _fold_average_weights(ds.model_weights(), ds.model_folds()).select(
        "model", F.col("feature").alias("name"), "avg_weight"
    )
    grid = catalog.withColumn("model", F.explode(F.array(*[F.lit(m) for m in _model_names(ds)])))
    return grid.join(avg, ["model", "name"], "left").select(
        "model", "feature_idx", "name", F.coalesce("avg_weight", F.lit(0.0)).alias("weight")
    )


def top_features(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return evaluation.top_features(_catalog_weights(spark, root), n)


def signal_weights(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    avg = _fold_average_weights(ds.model_weights(), ds.model_folds()).select(
        "model", F.col("feature").alias("name"), "avg_weight"
    )
    names = F.array(*[F.lit(n) for n in SIGNAL_NAMES])
    grid = ds.model_folds().select("model").distinct().withColumn("name", F.explode(names))
    weights = grid.join(avg, ["model", "name"], "left").select(
        "model", "name", F.coalesce("avg_weight", F.lit(0.0)).alias("weight")
    )
    return evaluation.signal_weight_ranking(weights)


# -- scoring arriving messages ----------------------------------------------------

def scored_inbox(spark: SparkSession, root: str, model: str = "svm", k: int = 5, extra: list[str] | None = None) -> DataFrame:
    """Every inbox row scored with a given model (lazy; see :func:`score_messages`)."""
    ds = _ds(spark, root)
    normal = normalise_messages(ds.inbox(), INBOX_KEYS)
    return score_normalised(normal, ds.feature_space(), ds.given_models()[model], INBOX_KEYS, k, extra=extra or ["sender_domain"])


def write_scored(spark: SparkSession, scored: DataFrame, name: str) -> DataFrame:
    """Write a scored table as a new published version and read it back."""
    version = new_version(f"{work_dir(spark)}/scored/{name}")
    scored.write.parquet(f"{version}/table")
    publish(spark, version)
    return spark.read.parquet(f"{version}/table")


def score_messages(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    scored = scored_inbox(spark, root, model).select(*INBOX_KEYS, *SCORE_COLUMNS)
    return write_scored(spark, scored, f"inbox-{model}")


def top_signal_contributions(spark: SparkSession, root: str, model: str = "svm", k: int = 5) -> DataFrame:
    return top_contributions_long(scored_inbox(spark, root, model, k), INBOX_KEYS)


def explain_verdicts(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    return scored_inbox(spark, root, model).select(*INBOX_KEYS, "verdict", "explanation")


def reliability_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Warnings about short or unfamiliar inbox messages; they depend on no model."""
    ds = _ds(spark, root)
    feats = featurize(normalise_messages(ds.inbox(), INBOX_KEYS), ds.feature_space(), keep_signals=False)
    hits = F.col("body_hits") + F.col("subject_hits")
    counted = feats.select(*INBOX_KEYS, word_count(F.col("text")).alias("word_count"), hits.alias("vocab_hits"))
    return counted.withColumn("warnings", warnings(F.col("word_count"), F.col("vocab_hits")))


def inbox_signal_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each signal's distribution in the inbox has moved from that of the training mail."""
    ds = _ds(spark, root)
    inbox = with_signals(normalise_messages(ds.inbox(), INBOX_KEYS))
    return distributions.signal_drift(with_signals(ds.split("train")), distributions.earliest(inbox, SIGNAL_NAMES))


def inbox_sender_campaigns(spark: SparkSession, root: str, model: str = "svm", least: int = 2, factor: float = 3.0) -> DataFrame:
    """Arriving mail and phishing verdicts by sender and hour, with bursts marked."""
    scored = scored_inbox(spark, root, model, extra=["sender_email"]).select(*INBOX_KEYS, "sender_email", "verdict")
    return campaigns.sender_hours(distributions.earliest(scored, ("sender_email", "verdict")), least, factor)


def _campaign_store(spark: SparkSession, root: str, model: str) -> str:
    return f"{work_dir(spark)}/campaigns/{model}-{hashlib.sha1(root.rstrip('/').encode('utf-8')).hexdigest()[:16]}"


def linked_phishing_campaigns(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    """Campaigns of inbox mail judged phishing, linked by sender addresses and hosts.

    Hosts that legitimate training mail links to don't count. The campaign of each
    message is stored too; :func:`campaign_messages` opens one.
    """
    scored = scored_inbox(spark, root, model, extra=["sender_email", "text"])
    linked = scored.select(*INBOX_KEYS, "sender_email", "verdict", campaigns.link_hosts(F.col("text")).alias("hosts"))
    phishing = distributions.earliest(linked, ("sender_email", "verdict", "hosts")).where(F.col("verdict") == PHISHING).drop("verdict")
    legitimate = _ds(spark, root).split("train").where("label = 0")
    harmless = legitimate.select(F.explode(campaigns.link_hosts(F.col("text"))).alias("host")).distinct()
    version = new_version(_campaign_store(spark, root, model))
    steps = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{version}/steps/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    found, members = campaigns.linked_campaigns(phishing, harmless, store)
    members.write.parquet(f"{version}/members")
    found.write.parquet(f"{version}/campaigns")
    publish(spark, version)
    return spark.read.parquet(f"{version}/campaigns")


def campaign_messages(spark: SparkSession, root: str, campaign_id: int, model: str = "svm") -> DataFrame:
    """Inbox rows of one campaign that :func:`linked_phishing_campaigns` found last."""
    version = latest_version(spark, _campaign_store(spark, root, model))
    if version is None:
        raise FileNotFoundError(f"no campaigns stored for {root}")
    members = spark.read.parquet(f"{version}/members").where(F.col("campaign_id") == campaign_id)
    return _ds(spark, root).inbox().join(members, "message_id", "left_semi")


def inbox_risk_by_sender_domain(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    scored = scored_inbox(spark, root, model).select("message_id", "sender_domain", "probability", "verdict")
    once = scored.dropDuplicates(["message_id"])
    return once.groupBy("sender_domain").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("verdict") == "PHISHING").alias("n_phishing"),
        F.avg("probability").alias("avg_probability"),
        F.max("probability").alias("max_probability"),
    )



# -- raw message files -------------------------------------------------------------


# -- streams ---------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    base = f"{work_dir(spark)}/streams/{name}/{key}"
    return f"{base}/sink", f"{base}/checkpoint"


def stream_score_inbox(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    """Score the inbox as a stream into an append-only table; returns the table."""
    ds = _ds(spark, root)
    source = ds.path("inbox_messages")
    sink, checkpoint = _stream_dirs(spark, f"score-{model}", source)
    stream = inbox_streams.read_stream(spark, source, ds.inbox().schema)
    query = inbox_streams.stream_score(stream, ds.feature_space(), ds.given_models()[model], sink, checkpoint)
    inbox_streams.run_to_end(query)
    return spark.read.parquet(sink)


def stream_dedup_inbox(spark: SparkSession, root: str) -> DataFrame:
    """One row per message with delivery count, from the inbox stream."""
    ds = _ds(spark, root)
    source = ds.path("inbox_messages")
    sink_path, checkpoint = _stream_dirs(spark, "dedup", source)
    sink = inbox_streams.dedup_sink(sink_path)
    stream = inbox_streams.read_stream(spark, source, ds.inbox().schema)
    inbox_streams.run_to_end(inbox_streams.stream_dedup(stream, sink, checkpoint))
    return inbox_streams.read_dedup(spark, sink)


def stream_hourly_verdicts(spark: SparkSession, root: str, model: str = "svm") -> DataFrame:
    """Hourly message and phishing counts by send time, from the inbox stream."""
    ds = _ds(spark, root)
    source = ds.path("inbox_messages")
    sink_path, checkpoint = _stream_dirs(spark, f"hourly-{model}", source)
    sink = inbox_streams.hourly_sink(sink_path)
    stream = inbox_streams.read_stream(spark, source, ds.inbox().schema)
    query = inbox_streams.stream_hourly(stream, ds.feature_space(), ds.given_models()[model], sink, checkpoint)
    inbox_streams.run_to_end(query)
    return inbox_streams.read_hourly(spark, sink)
