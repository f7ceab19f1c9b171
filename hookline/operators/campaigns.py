"""Campaigns in arriving mail: who suddenly sends how much phishing, and which messages belong together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.functions.text import URL_PATTERN
from hookline.functions.vocabulary import PHISHING
from hookline.operators.linking import link_groups

HOUR = 3600
BASE_HOURS = 24


def sender_hours(messages: DataFrame, least: int = 2, factor: float = 3.0) -> DataFrame:
    """One row per ``sender_email`` and UTC hour with mail, from scored messages.

    ``burst`` marks hours with at least ``least`` messages and more than ``factor``
    times the sender's hourly average over the 24 hours before. Messages are reduced
    to hourly counts first, so a sender of any size is a few rows in the window.
    """
    hour = F.floor(F.unix_seconds("received_at") / HOUR) * HOUR
    hours = messages.groupBy("sender_email", hour.alias("hour")).agg(F.count("*").alias("n_messages"), F.count_if(F.col("verdict") == PHISHING).alias("n_phishing"))
    before = Window.partitionBy("sender_email").orderBy("hour").rangeBetween(-BASE_HOURS * HOUR, -1)
    counted = hours.withColumn("prior_messages", F.coalesce(F.sum("n_messages").over(before), F.lit(0)))
    burst = (F.col("n_messages") >= least) & (F.col("n_messages") * BASE_HOURS > F.col("prior_messages") * factor)
    return counted.select(
        "sender_email",
        F.timestamp_seconds("hour").alias("hour_start"),
        "n_messages",
        "n_phishing",
        (F.col("n_phishing") / F.col("n_messages")).alias("phishing_share"),
        "prior_messages",
        burst.alias("burst"),
    )


def link_hosts(body: Column) -> Column:
    """Distinct hosts that the URLs of a message body lead to, without 'www.' and user names; empty for null."""

    def host(url: Column) -> Column:
        address = F.regexp_replace(F.lower(url), F.lit(r"\Ahttps?://"), F.lit(""))
        authority = F.regexp_extract(address, r"\A[^/?#\"<>]*", 0)
        name = F.regexp_extract(F.substring_index(authority, "@", -1), r"\A[\p{L}\p{Nd}.\-]*", 0)
        return F.regexp_replace(name, F.lit(r"\A(?:www\.)?\.*|\.+\z"), F.lit(""))

    urls = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(URL_PATTERN), F.lit(0))
    return F.array_remove(F.array_distinct(F.transform(urls, host)), "")


def linked_campaigns(messages: DataFrame, harmless: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Group messages that share a sender address or a host, directly or through others.

    ``messages`` has one row per ``message_id`` with ``received_at, sender_email,
    hosts``; hosts listed in ``harmless(host)`` link nothing. Returns one row per
    campaign, named by its smallest message id, and ``message_id, campaign_id`` of
    every message. Senders and hosts are grouped instead of messages, so a sender of
    millions of messages to one host is a single link. ``store`` writes a table and
    reads it back.
    """
    messages = store(messages)
    hosts = messages.select("message_id", F.explode("hosts").alias("host")).join(harmless, "host", "left_anti")
    keys = hosts.select("message_id", F.concat(F.lit("host "), "host").alias("key")).unionByName(
        messages.where("sender_email is not null").select("message_id", F.concat(F.lit("sender "), "sender_email").alias("key"))
    )
    # One message's keys are few; the smallest one stands for the message.
    keyed = store(keys.groupBy("message_id").agg(F.array_sort(F.collect_set("key")).alias("keys")))
    groups = link_groups(keyed.select(F.col("keys")[0].alias("a"), F.explode("keys").alias("b")).distinct(), store)
    first = keyed.select("message_id", F.col("keys")[0].alias("node")).join(groups, "node")
    # A message without any key is a campaign of its own.
    own = F.concat(F.lit("message "), F.col("message_id").cast("string"))
    rooted = store(messages.select("message_id", "received_at").join(first, "message_id", "left").select("message_id", "received_at", F.coalesce("root", own).alias("root")))
    sizes = rooted.groupBy("root").agg(
        F.min("message_id").alias("campaign_id"),
        F.count("*").alias("n_messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    # Each sender and host is in one campaign, so counting them needs no distinct.
    linked = groups.groupBy("root").agg(F.count_if(F.col("node").startswith("sender ")).alias("n_senders"), F.count_if(F.col("node").startswith("host ")).alias("n_hosts"))
    found = store(sizes.join(linked, "root", "left").fillna(0, ["n_senders", "n_hosts"]))
    members = rooted.join(found.select("root", "campaign_id"), "root").select("message_id", "campaign_id")
    return found.select("campaign_id", "n_messages", "n_senders", "n_hosts", "first_received", "last_received"), members
