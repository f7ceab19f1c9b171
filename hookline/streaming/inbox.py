"""Structured Streaming jobs over arriving mail.

Sources are file streams (Parquet tables of arriving messages, or listings
of raw message files) read in stored order; every job keeps its progress in
a checkpoint folder, so a stopped job resumes where it left off.

* :func:`stream_score` appends one scored row per arriving row to a Parquet
  sink (exactly-once through the sink's commit log). The feature space and
  model are resolved once when the query starts and enter the plan as
  constants; batches only run projections.
* :func:`stream_dedup` and :func:`stream_hourly` aggregate each micro-batch
  with built-in functions and store the partial result under its batch id; a
  batch already stored is skipped, so a replay after a failure writes nothing
  twice. Results of mail that arrived hours ago are merged into a settled
  table now and then; readers merge the rest, which gives the same answer
  whatever the order of arrival.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hookline.functions.vocabulary import PHISHING
from hookline.operators.features import FeatureSpace
from hookline.operators.models import LinearModel
from hookline.operators.scoring import SCORE_COLUMNS, normalise_messages, score_normalised
from hookline.session import HadoopFS

INBOX_KEYS = ["message_id", "received_at"]


def read_stream(spark: SparkSession, table: str, schema, files_per_batch: int = 64) -> DataFrame:
    """The files of one Parquet table as a stream, whether it is a folder or a single file.

    Results do not depend on how many files a micro-batch takes, nor on their
    order.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if HadoopFS(spark, table).is_dir(table):
        return reader.option("recursiveFileLookup", "true").parquet(table)
    folder, _, name = table.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query: StreamingQuery, timeout: int | None = None) -> None:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def stream_score(
    stream: DataFrame,
    space: FeatureSpace,
    model: LinearModel,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score every arriving inbox row and append it to a Parquet sink."""
    normal = normalise_messages(stream, INBOX_KEYS)
    scored = score_normalised(normal, space, model, INBOX_KEYS).select(*INBOX_KEYS, *SCORE_COLUMNS)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


class BatchSink:
    """Partial results of micro-batches, merged into a settled table as time passes.

    Each batch is stored in a folder ``<path>/batch=<id>-<attempt>``, once. After every
    ``merge_every`` batches those waiting are merged: rows whose last mail arrived more
    than ``SETTLES_AFTER`` before the newest go to the settled table, the rest stays
    open. A read thus merges open rows only. Should mail for a settled row turn up
    after all, the two are merged on reading, so no mail is ever too late.

    ``merge`` reduces partial rows to one for each value of ``keys``; rows have a column
    ``last_received_at``. A folder that was cut off lacks the marker of a complete one;
    it is never read or added to, and the next attempt writes a new one.
    """

    SETTLES_AFTER = 3 * 3600  # seconds; redeliveries come within that time

    def __init__(self, path: str, schema: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], merge_every: int = 100):
        self.path = path.rstrip("/")
        self.schema, self.keys, self.merge, self.merge_every = schema, keys, merge, merge_every

    def _complete(self, fs: HadoopFS, kind: str, after: int = -1) -> dict[int, str]:
        """Complete folders of a kind by batch id, for batches later than ``after``."""
        ids = {d: int(d.split("=")[1].split("-")[0]) for d in sorted(fs.list_dirs(self.path)) if d.startswith(f"{kind}=")}
        return {i: f"{self.path}/{d}" for d, i in ids.items() if i > after and fs.exists(f"{self.path}/{d}/_SUCCESS")}

    def _waiting(self, fs: HadoopFS) -> tuple[dict[int, str], list[str]]:
        """Merges so far, and the batches since the last one."""
        merges = self._complete(fs, "merge")
        return merges, list(self._complete(fs, "batch", max(merges, default=-1)).values())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fs = HadoopFS(spark, self.path)
        if batch_id not in self._complete(fs, "batch", batch_id - 1):
            batch.write.parquet(f"{self.path}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
        merges, waiting = self._waiting(fs)
        if len(waiting) >= self.merge_every:
            self._settle(spark, fs, merges, waiting, batch_id)

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _parts(self, spark: SparkSession, merges: dict[int, str], waiting: list[str]) -> tuple[DataFrame, DataFrame]:
        """The settled rows, and the merged open ones."""
        settled = self._rows(spark, [f"{path}/settled" for path in merges.values()])
        still_open = [f"{merges[max(merges)]}/open"] if merges else []
        return settled, self.merge(self._rows(spark, still_open + waiting))

    def _settle(self, spark: SparkSession, fs: HadoopFS, merges: dict[int, str], waiting: list[str], batch_id: int) -> None:
        settled, merged = self._parts(spark, merges, waiting)
        folder = f"{self.path}/merge={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        merged.write.parquet(f"{folder}/merged")
        merged = spark.read.schema(self.schema).parquet(f"{folder}/merged")
        arrival = F.unix_seconds("last_received_at")
        newest = merged.agg(F.max(arrival)).first()[0]
        # What meets a settled row stays open, so that no key is settled twice.
        again = settled.select(*self.keys, F.lit(True).alias("again"))
        done = F.coalesce(arrival < F.lit(newest) - self.SETTLES_AFTER, F.lit(False)) & F.col("again").isNull()
        marked = merged.join(again, self.keys, "left").withColumn("done", done).drop("again")
        marked.where("done").drop("done").write.parquet(f"{folder}/settled")
        marked.where("not done").drop("done").write.parquet(f"{folder}/open")
        fs.touch(f"{folder}/_SUCCESS")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row for each value of the keys, over all stored batches."""
        merges, waiting = self._waiting(HadoopFS(spark, self.path))
        settled, merged = self._parts(spark, merges, waiting)
        if not merges:
            return merged
        keys = merged.select(*self.keys)
        again = settled.join(keys, self.keys, "left_semi").select(*merged.columns)
        return settled.join(keys, self.keys, "left_anti").select(*merged.columns).unionByName(self.merge(merged.unionByName(again)))


def _to_batches(rows: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dedup_sink(path: str, merge_every: int = 100) -> BatchSink:
    """Where :func:`stream_dedup` keeps its messages."""
    schema = "message_id long, first struct<received_at:timestamp,sent_at:timestamp,text:string,subject:string,sender:string>, last_received_at timestamp, deliveries long"

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("message_id").agg(
            F.min_by("first", "first.received_at").alias("first"), F.max("last_received_at").alias("last_received_at"), F.sum("deliveries").alias("deliveries")
        )

    return BatchSink(path, schema, ["message_id"], merge, merge_every)


def stream_dedup(stream: DataFrame, sink: BatchSink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Collapse redeliveries within each micro-batch; :func:`read_dedup` merges the batches.

    Partial results merge in any order, so nothing depends on when a file is
    picked up and no row can be too late.
    """
    keep = ["received_at", "sent_at", "text", "subject", "sender"]

    def collapse(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct(*keep), "received_at")
        sink(batch.groupBy("message_id").agg(first.alias("first"), F.max("received_at").alias("last_received_at"), F.count("*").alias("deliveries")), batch_id)

    return _to_batches(stream.select("message_id", *keep), collapse, checkpoint, available_now)


def read_dedup(spark: SparkSession, sink: BatchSink) -> DataFrame:
    """One row per message over all stored batches."""
    return sink.read(spark).select("message_id", F.col("first.received_at").alias("first_received_at"), "last_received_at", "deliveries", "first.sent_at", "first.text", "first.subject", "first.sender")


def hourly_sink(path: str, merge_every: int = 100) -> BatchSink:
    """Where :func:`stream_hourly` keeps the verdict on each message of an hour."""
    schema = "window_start timestamp, window_end timestamp, message_id long, probability double, phishing boolean, last_received_at timestamp"
    keys = ["window_start", "window_end", "message_id"]

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("probability").alias("probability"), F.bool_or("phishing").alias("phishing"), F.max("last_received_at").alias("last_received_at"))

    return BatchSink(path, schema, keys, merge, merge_every)


def stream_hourly(
    stream: DataFrame,
    space: FeatureSpace,
    model: LinearModel,
    sink: BatchSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Probability and verdict per send-time hour and message, for each micro-batch.

    Send times come from senders and may lie far ahead, so they only name the
    hour; no watermark follows them and no mail is dropped as late.
    """
    keys = INBOX_KEYS + ["sent_at"]
    scored = score_normalised(normalise_messages(stream.filter(F.col("sent_at").isNotNull()), keys), space, model, keys)

    def collapse(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("sent_at", "1 hour")
        rows = batch.select(hour.alias("w"), "message_id", "probability", (F.col("verdict") == PHISHING).alias("phishing"), F.col("received_at").alias("last_received_at"))
        sink(sink.merge(rows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rows.columns[1:])), batch_id)

    return _to_batches(scored.select(*keys, "probability", "verdict"), collapse, checkpoint, available_now)


def read_hourly(spark: SparkSession, sink: BatchSink) -> DataFrame:
    """Counts per hour over all stored batches, each message once an hour."""
    return sink.read(spark).groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("phishing")).alias("n_phishing"), F.avg("probability").alias("avg_probability"))


def stream_score_files(
    files: DataFrame,
    score,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse and score each new message file once; append to a Parquet sink.

    ``files`` is a streaming listing with ``path`` and ``content`` (a
    ``binaryFile`` stream of a folder tree, or a stream of stored listings);
    ``score`` maps it to scored rows.
    """
    scored = score(files)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) run to finish, raising its error if any."""
    _run(query)


def read_folder_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """New files below ``folder`` as a stream of ``path, modificationTime, length, content``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )
