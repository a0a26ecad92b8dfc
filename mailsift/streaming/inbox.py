"""Streaming jobs over the inbox.

Re-deliveries repeat a message 1 to 600 seconds later, possibly in the same
micro-batch as the first copy.  Spark's ``dropDuplicates`` tells which ids a
stream has not met before, but keeps whichever copy a task meets first.  So it
runs over the ids alone, and its answer travels beside the messages: within
each micro-batch, new ids then get their earliest copy.  The state holds one id
per distinct message and is checkpointed with the query, so a restart neither
repeats nor loses messages.

``foreachBatch`` writers replace the folder of their batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.rules import qq_loose
from mailsift.functions.text import han_only
from mailsift.operators.logodds import LogOddsModel
from mailsift.operators.logodds import score_log_odds
from mailsift.operators.segment import Segmenter
from mailsift.operators.terms import stop_word_list, stopword_filter
from mailsift.sources import files
from mailsift.sources.inbox import first_arrivals
from mailsift.streaming.sources import INBOX_SCHEMA, stream_path


def with_new_ids(stream: DataFrame) -> DataFrame:
    """The messages as they arrive and, once for each id, a row that holds only the id and ``is_new``."""
    new = stream.select("mail_id").dropDuplicates(["mail_id"]).withColumn("is_new", F.lit(True))
    return stream.select("mail_id", "sent_at", "arrived_at", "text").unionByName(new, allowMissingColumns=True)


def read_inbox_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The inbox folder (or file) as a stream, oldest files first."""
    reader = spark.readStream.schema(INBOX_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def _run(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


@contextmanager
def new_messages(batch: DataFrame) -> Iterator[DataFrame]:
    """The micro-batch's messages that no earlier one held, each from its earliest copy; null text as ''.

    They are computed once, however often they are read: the stateful part must not run again.
    """
    rows = first_arrivals(batch, keep=F.bool_or("is_new")).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _append_batches(stream: DataFrame, build: Callable[[DataFrame], DataFrame], out_dir: str, name: str, schema: str) -> DataFrame:
    """Write ``build(new messages)`` of each micro-batch to a folder of ``out_dir/name``; returns the whole table."""
    path = f"{out_dir}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch) as rows:
            build(rows).write.mode("overwrite").parquet(f"{path}/batch={batch_id:010d}")

    _run(with_new_ids(stream).writeStream.foreachBatch(write), f"{out_dir}/checkpoint")
    spark = stream.sparkSession
    if not files.written(spark, f"{path}/batch={0:010d}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def dedupe_job(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each inbox message once to ``out_dir/messages``; returns the table."""
    return _append_batches(read_inbox_stream(spark, source, files_per_batch), lambda rows: rows, out_dir, "messages", INBOX_SCHEMA)


def qq_alerts_job(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Append one alert ``mail_id, arrived_at`` per arriving message carrying a QQ number."""
    return _append_batches(read_inbox_stream(spark, source),
                           lambda rows: rows.filter(qq_loose("text") == 1).select("mail_id", "arrived_at"),
                           out_dir, "alerts", "mail_id bigint, arrived_at timestamp")


def scorer(model: LogOddsModel, lexicon: DataFrame, stop_list: DataFrame):
    """Score a micro-batch of first arrivals with a fixed log-odds model: adds ``score, prediction``.

    The lexicon and the stop list are prepared once, not per micro-batch.
    """
    cutter = Segmenter(lexicon)
    stops = stop_word_list(stop_list)

    def score(batch: DataFrame) -> DataFrame:
        cut = cutter.apply(batch.withColumn("_han", han_only("text")), text="_han")
        words = stopword_filter(cut, stops, out="lo_words")
        scored = score_log_odds(words, model, words="lo_words", keep=("arrived_at",))
        return batch.join(scored.select("mail_id", "score", "prediction"), "mail_id")
    return score


def score_job(spark: SparkSession, source: str, out_dir: str, model: LogOddsModel,
              lexicon: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Append one verdict ``mail_id, arrived_at, score, prediction`` per distinct arriving message."""
    score = scorer(model, lexicon, stop_list)
    return _append_batches(read_inbox_stream(spark, source),
                           lambda rows: score(rows).select("mail_id", "arrived_at", "score", "prediction"),
                           out_dir, "verdicts", "mail_id bigint, arrived_at timestamp, score double, prediction int")


def hour_start(ts):
    """The whole UTC hour holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def hourly_job(spark: SparkSession, source: str, out_dir: str, model: LogOddsModel,
               lexicon: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Messages, predicted spam and QQ hits per hour of ``sent_at``, late arrivals included.

    Every batch adds its counts to the previous version of the hourly table
    and commits the sum as the version numbered by the batch, so a replayed
    batch recomputes the same version instead of counting twice.
    """
    score = scorer(model, lexicon, stop_list)
    table = f"{out_dir}/hourly"

    def update(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch) as rows:
            add(rows, batch_id)

    def add(batch: DataFrame, batch_id: int) -> None:
        delta = (score(batch).filter(F.col("sent_at").isNotNull())
                 .groupBy(hour_start("sent_at").alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("messages"),
                      F.count_if(F.col("prediction") == 1).alias("spam"),
                      F.count_if(qq_loose("text") == 1).alias("qq")))
        if batch_id > 0:
            prev_id = batch_id - 1
            if prev_id not in files.committed_versions(spark, table):
                raise ValueError(f"{table} lacks version {prev_id}; its counts so far would be lost")
            delta = delta.unionByName(files.read_version(spark, table, prev_id))
        merged = delta.groupBy("window_start").agg(*[F.sum(c).cast("long").alias(c)
                                                      for c in ("messages", "spam", "qq")])
        # coalesce(1) would run all partitions of the sums in one task, which holds the memory of each until its end.
        files.commit_version(merged.repartition(1), table, batch_id)

    stream = with_new_ids(read_inbox_stream(spark, source))
    _run(stream.writeStream.foreachBatch(update), f"{out_dir}/checkpoint")
    if not files.committed_versions(spark, table):
        return spark.createDataFrame([], "window_start timestamp, messages bigint, spam bigint, qq bigint")
    return files.read_version(spark, table)
