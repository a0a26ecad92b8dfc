"""Keeping the word log-odds current while labeled mail streams in.

The stored table holds each word's occurrences in spam and in ham, and one
row without a word for the messages of each class.  A micro-batch adds its
counts to the version before it and commits the sum as the version of its
own number, so a replayed batch replaces its version instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import han_only
from mailsift.operators.logodds import DEFAULT_FLOOR
from mailsift.operators.segment import Segmenter
from mailsift.operators.terms import stop_word_list, stopword_filter
from mailsift.sources import files
from mailsift.sources.labeled import parsed_label
from mailsift.streaming.sources import stream_path

RAW_SCHEMA = "mail_id bigint, received_at timestamp, sender string, text string, label string"


def log_odds_stream_job(spark: SparkSession, source: str, out_dir: str, lexicon: DataFrame, stop_list: DataFrame,
                        files_per_batch: int | None = None) -> DataFrame:
    """Count labeled messages from ``source``, each id once, into ``out_dir``; returns the current word log-odds.

    Columns ``term, spam_n, ham_n, spam_docs, ham_docs, weight``; the weight is null while a class has no message.
    """
    table = f"{out_dir}/word_counts"
    cutter, stops = Segmenter(lexicon), stop_word_list(stop_list)

    def update(batch: DataFrame, batch_id: int) -> None:
        words = stopword_filter(cutter.apply(batch.withColumn("_han", han_only("text")), text="_han"), stops, out="words")
        # The null in front of each message's words counts the message itself.
        bag = F.concat(F.array(F.lit(None).cast("string")), "words")
        counts = (words.select("label", F.explode(bag).alias("term")).groupBy("term")
                  .agg(F.count_if(F.col("label") == 1).alias("spam_n"), F.count_if(F.col("label") == 0).alias("ham_n")))
        if batch_id > 0:
            counts = (counts.unionByName(files.read_version(spark, table, batch_id - 1))
                      .groupBy("term").agg(F.sum("spam_n").alias("spam_n"), F.sum("ham_n").alias("ham_n")))
        files.commit_version(counts, table, batch_id)

    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    mail = (reader.parquet(stream_path(spark, source)).withColumn("label", parsed_label("label"))
            .where("label is not null").withColumn("text", F.coalesce("text", F.lit("")))
            .dropDuplicates(["mail_id"]).select("mail_id", "text", "label"))
    (mail.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())

    if files.committed_versions(spark, table):
        counts = files.read_version(spark, table)
    else:
        counts = spark.createDataFrame([], "term string, spam_n bigint, ham_n bigint")
    docs = counts.where("term is null").select(F.col("spam_n").alias("spam_docs"), F.col("ham_n").alias("ham_docs"))

    def rate(n: str, of: str):
        return F.ln(F.when(F.col(n) > 0, F.col(n).cast("double")).otherwise(F.lit(DEFAULT_FLOOR)) / F.col(of))

    weight = F.when((F.col("spam_docs") > 0) & (F.col("ham_docs") > 0), rate("spam_n", "spam_docs") - rate("ham_n", "ham_docs"))
    return (counts.where("term is not null").join(F.broadcast(docs))
            .select("term", "spam_n", "ham_n", "spam_docs", "ham_docs", weight.alias("weight")))
