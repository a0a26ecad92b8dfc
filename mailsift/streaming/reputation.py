"""Keeping the relay reputation current while labeled training mail streams in.

The table starts as the stored verdicts (version 0).  Each micro-batch finds
the latest message of every relay it holds and upserts those relays; the
result is committed as the version after the batch's number, computed from
the version before it, so a replayed batch rewrites the same version.  A
relay's verdict comes from its newest message by ``received_at`` (ties by the
larger ``mail_id``), whatever order the messages arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.reputation import fit_reputation, with_relay
from mailsift.sources import files
from mailsift.streaming.sources import LABELED_SCHEMA, stream_path

TABLE_COLUMNS = ["ip", "label", "updated_at", "source", "last_mail_id"]


def upsert(current: DataFrame, batch_verdicts: DataFrame) -> DataFrame:
    """Newer verdicts replace older ones; a stored verdict always yields to a learned one."""
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in TABLE_COLUMNS])
    new = batch_verdicts.select("ip", F.col("label").alias("n_label"), F.col("updated_at").alias("n_at"),
                                F.col("last_mail_id").alias("n_id"))
    j = cur.join(new, cur["c_ip"] == new["ip"], "full_outer")
    newer = F.struct(F.col("n_at"), F.col("n_id")) > F.struct(F.col("c_updated_at"), F.col("c_last_mail_id"))
    take = F.col("n_label").isNotNull() & (F.col("c_ip").isNull() | (F.col("c_source") == "stored") | newer)
    return j.select(
        F.coalesce(F.col("c_ip"), F.col("ip")).alias("ip"),
        F.when(take, F.col("n_label")).otherwise(F.col("c_label")).cast("int").alias("label"),
        F.when(take, F.col("n_at")).otherwise(F.col("c_updated_at")).alias("updated_at"),
        F.when(take, F.lit("train")).otherwise(F.col("c_source")).alias("source"),
        F.when(take, F.col("n_id")).otherwise(F.col("c_last_mail_id")).alias("last_mail_id"))


def reputation_stream_job(spark: SparkSession, stored: DataFrame, source: str, out_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream labeled train messages from ``source`` into the reputation table; return its final version."""
    table = f"{out_dir}/relay_reputation"
    if not files.committed_versions(spark, table):
        start = stored.select("ip", F.col("label").cast("int").alias("label"), "updated_at",
                              F.lit("stored").alias("source"), F.lit(None).cast("bigint").alias("last_mail_id"))
        files.commit_version(start, table, 0)

    def update(batch: DataFrame, batch_id: int) -> None:
        verdicts = fit_reputation(with_relay(batch))
        before = files.read_version(spark, table, batch_id)
        files.commit_version(upsert(before, verdicts), table, batch_id + 1)

    reader = spark.readStream.schema(LABELED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_path(spark, source))
    q = (stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return files.read_version(spark, table).select("ip", "label", "updated_at", "source")
