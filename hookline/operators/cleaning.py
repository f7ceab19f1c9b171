"""Corpus cleaning: strip, drop unusable rows, deduplicate, enrich addresses.

The cleaned table is what every later job reads. Cleaning is one narrow stage
(strip, filter) and one shuffle (deduplication). Deduplication is a
``groupBy`` with ``min_by`` so that repeated copies of a message collapse in
the map-side partial aggregate before the shuffle; a message copied a
million times costs one row per map task, not a million rows in one task.
Address parsing runs after deduplication, on fewer rows, which cannot change
the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.addresses import parse_address
from hookline.functions.text import is_placeholder_body, strip_ws, url_count

# Columns the raw corpus must carry, besides the row identity.
REQUIRED_COLUMNS = ("text", "subject", "label", "sender", "receiver", "date", "urls", "dataset_name", "split")
STRIPPED_COLUMNS = ("text", "subject", "sender", "receiver", "dataset_name")
DEDUP_KEYS = ("text", "subject", "sender")

# Column order of the cleaned table.
CLEAN_COLUMNS = (
    "row_id", "text", "subject", "label",
    "sender", "sender_name", "sender_email", "sender_domain",
    "receiver", "receiver_email", "receiver_domain",
    "date", "urls", "dataset_name", "split",
)


def check_columns(df: DataFrame, required: tuple[str, ...] = ("row_id",) + REQUIRED_COLUMNS) -> None:
    """Fail before any work when a required column is missing, naming it."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"corpus is missing required columns: {', '.join(missing)}")


def split_rank(split: Column) -> Column:
    """Preference among copies: 'train' first, then 'test', then any other split."""
    return F.when(split == "train", 0).when(split == "test", 1).otherwise(2)


def strip_columns(df: DataFrame) -> DataFrame:
    """Cast the text columns to string and strip Python whitespace (null stays null)."""
    return df.withColumns({c: strip_ws(F.col(c).cast("string")) for c in STRIPPED_COLUMNS})


def label_is_null(label: Column) -> Column:
    return label.isNull() | F.isnan(label.cast("double"))


def usable_rows(stripped: DataFrame) -> DataFrame:
    """Rows with a real body and a label, label cast to int."""
    kept = stripped.filter(~is_placeholder_body(F.col("text"))).filter(~label_is_null(F.col("label")))
    return kept.withColumn("label", F.col("label").cast("int"))


def message_digest() -> Column:
    """Digest of a stripped message: equal for copies of one message; null differs from ''."""
    digests = [F.coalesce(F.sha2(F.col(c), 256), F.lit("null")) for c in DEDUP_KEYS]
    return F.sha2(F.concat_ws(" ", *digests), 256)


def copy_order() -> Column:
    """Order of a message's copies; the first one is kept."""
    return F.struct(split_rank(F.col("split")).alias("rank"), F.col("row_id"))


def deduplicate(df: DataFrame, keys: tuple[str, ...] = DEDUP_KEYS) -> DataFrame:
    """Keep one row per equal key: the preferred split, then the lowest row_id.

    Keys compare case-sensitively; null equals null but not ''.
    """
    others = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*others), copy_order()).alias("__kept"))
    return kept.select(*keys, "__kept.*")


def enrich_addresses(df: DataFrame) -> DataFrame:
    """Add sender name/address/domain and receiver address/domain."""
    sender = parse_address(F.col("sender"))
    receiver = parse_address(F.col("receiver"))
    return df.withColumns({"__s": sender, "__r": receiver}).withColumns(
        {
            "sender_name": F.col("__s.name"),
            "sender_email": F.col("__s.email"),
            "sender_domain": F.col("__s.domain"),
            "receiver_email": F.col("__r.email"),
            "receiver_domain": F.col("__r.domain"),
        }
    ).drop("__s", "__r")


def clean_corpus(raw: DataFrame) -> DataFrame:
    """The cleaned corpus, lazily: strip, filter, deduplicate, parse, project."""
    check_columns(raw)
    stripped = strip_columns(raw.select("row_id", *REQUIRED_COLUMNS))
    deduped = deduplicate(usable_rows(stripped))
    enriched = enrich_addresses(deduped)
    return enriched.select(
        *[
            F.col(c).cast("double").alias(c) if c == "urls" else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def delivery_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """How cleaned rows of a delivery change a stored cleaned corpus.

    Both sides hold each message once. Returns ``row_id, change, counterpart``: an
    'added' row comes with the row that it displaces, null if the message is new; a
    'removed' row with the one that takes its place. Delivered copies of a message
    whose stored copy is preferred change nothing. Only digests are compared, so no
    message text crosses the shuffle.
    """
    old = stored.select(message_digest().alias("message"), copy_order().alias("old"))
    new = delivered.select(message_digest().alias("message"), copy_order().alias("new"))
    entering = new.join(old, "message", "left").where("old is null or new < old")
    added = F.struct(F.col("new.row_id").alias("row_id"), F.lit("added").alias("change"), F.col("old.row_id").alias("counterpart"))
    removed = F.struct(F.col("old.row_id").alias("row_id"), F.lit("removed").alias("change"), F.col("new.row_id").alias("counterpart"))
    return entering.select(F.explode(F.array(added, removed)).alias("c")).select("c.*").where("row_id is not null")


def cleaning_audit(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Rows read, dropped per reason and kept, per split.

    ``rows_in = dropped_placeholder + dropped_null_label + dropped_duplicate + rows_kept``.
    With the stored ``cleaned`` table at hand, kept rows are counted from it
    (a metadata-light scan of one column) instead of repeating the
    deduplication shuffle.
    """
    check_columns(raw)
    stripped = strip_columns(raw.select("row_id", *REQUIRED_COLUMNS))
    placeholder = is_placeholder_body(F.col("text"))
    null_label = ~placeholder & label_is_null(F.col("label"))
    counts = stripped.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(placeholder).alias("dropped_placeholder"),
        F.count_if(null_label).alias("dropped_null_label"),
    )
    kept_rows = cleaned if cleaned is not None else deduplicate(
        usable_rows(stripped).select("row_id", "split", *DEDUP_KEYS)
    )
    kept = kept_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows_kept"))
    out = counts.join(kept, on=counts["split"].eqNullSafe(kept["split"]), how="left").select(
        counts["split"],
        "rows_in",
        "dropped_placeholder",
        "dropped_null_label",
        F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
    )
    return out.select(
        "split",
        "rows_in",
        "dropped_placeholder",
        "dropped_null_label",
        (F.col("rows_in") - F.col("dropped_placeholder") - F.col("dropped_null_label") - F.col("rows_kept")).alias(
            "dropped_duplicate"
        ),
        "rows_kept",
    )


def _copy_groups(raw: DataFrame) -> DataFrame:
    check_columns(raw)
    stripped = strip_columns(raw.select("row_id", *REQUIRED_COLUMNS))
    # Groups are told apart by digest, so no message text crosses the shuffle.
    usable = usable_rows(stripped).select("row_id", "label", "split", message_digest().alias("message"))
    return usable.groupBy("message").agg(
        F.min_by(F.col("row_id"), copy_order()).alias("kept_row_id"),
        F.count(F.lit(1)).alias("copies"),
        # labels and split names per message are a handful of values: a set
        # keeps partial aggregation and avoids the row expansion of DISTINCT
        F.size(F.collect_set("label")).cast("long").alias("n_labels"),
        F.size(F.collect_set("split")).cast("long").alias("n_splits"),
        F.min("row_id").alias("min_row_id"),
        F.max("row_id").alias("max_row_id"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "train") & (F.col("label") == 1)).alias("train_label_1"),
        F.count_if((F.col("split") == "test") & (F.col("label") == 1)).alias("test_label_1"),
        (F.bool_or(F.col("label") == 0) & F.bool_or(F.col("label") == 1)).alias("conflicting"),
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Every message occurring more than once after stripping, with its surviving copy."""
    groups = _copy_groups(raw).filter(F.col("copies") > 1)
    return groups.select("kept_row_id", "copies", "n_labels", "n_splits", "min_row_id", "max_row_id")


def cross_split_conflicts(raw: DataFrame) -> DataFrame:
    """Messages present in both train and test, and whether their labels disagree."""
    groups = _copy_groups(raw).filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
    return groups.select("kept_row_id", "train_rows", "test_rows", "train_label_1", "test_label_1", "conflicting")


def url_audit(cleaned: DataFrame) -> DataFrame:
    """Upstream URL count against the count derived from the body, per message."""
    body = url_count(F.col("text"))
    return cleaned.select(
        "row_id",
        F.col("urls").alias("upstream_urls"),
        body.alias("body_urls"),
        F.when(F.col("urls").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("urls") == body.cast("double"))
        .alias("agrees"),
    )
