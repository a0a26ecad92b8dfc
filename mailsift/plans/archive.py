"""From the raw archive and the inbox to tokenized, split corpora.

The split, the segmented corpus and the segmented inbox are written as
tables once per run; every model then reads them back, so the costly
segmentation never runs twice and a lost executor never re-runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import han_only
from mailsift.operators.segment import segment
from mailsift.operators.split import assign_split
from mailsift.sources.files import write_csv
from mailsift.sources.inbox import inbox_scan
from mailsift.sources.labeled import labeled_mail_scan, quarantine

SPLIT_COLUMNS = ["mail_id", "received_at", "sender", "text", "label", "split"]


def split_archive(raw: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Valid messages with their ``split`` (seeded-MD5 order, exact 80/20 cut)."""
    return assign_split(labeled_mail_scan(raw), seed, train_share).select(*SPLIT_COLUMNS)


def labeled_scan_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the refused rows to ``quarantine/`` (once per id, raw label and reason); return the valid ones."""
    quarantine(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return labeled_mail_scan(raw)


def corpus_split_job(raw: DataFrame, out_dir: str, seed: int = 42, train_share: float = 0.8,
                     csv_copy: bool = False) -> DataFrame:
    """Quarantine refused rows, split the valid messages and write both sets.

    Writes ``quarantine/`` (one row per refused id, raw label and reason) and,
    in one pass, ``mail/split=train`` and ``mail/split=dev`` (Parquet keeps
    multi-line text intact).  Returns ``mail_id, split, label`` read back.
    A read error propagates; nothing is swallowed.  With ``csv_copy`` the two
    sets are also written as headerless quoted CSV (``text, label``) in
    ``train_csv/`` and ``dev_csv/``.
    """
    spark = raw.sparkSession
    quarantine(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    (split_archive(raw, seed, train_share)
     .write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/mail"))
    if csv_copy:
        for name in ("train", "dev"):
            part = read_split(spark, out_dir, ("split", "text", "label")).filter(F.col("split") == name)
            write_csv(part.select("text", "label"), f"{out_dir}/{name}_csv", header=False)
    return read_split(spark, out_dir)


def read_split(spark: SparkSession, out_dir: str, columns=("mail_id", "split", "label")) -> DataFrame:
    """The train and dev outputs of ``corpus_split_job`` as one table with ``split``."""
    schema = "mail_id bigint, received_at timestamp, sender string, text string, label int, split string"
    return spark.read.schema(schema).parquet(f"{out_dir}/mail").select(*columns)


def tokenize(df: DataFrame, lexicon: DataFrame, text: str = "text", out: str = "tokens", dealt: bool = False) -> DataFrame:
    """Add ``out``: the Han-only text (U+4E00..U+9FA5, neighbours joined) cut against the lexicon."""
    return segment(df.withColumn("_han", han_only(text)), lexicon, text="_han", out=out, dealt=dealt).drop("_han")


def segment_corpus_job(split: DataFrame, lexicon: DataFrame, out_dir: str, dealt: bool = True) -> DataFrame:
    """Write the tokenized corpus ``mail_id, label, tokens`` partitioned by ``split``; return it read back.

    The scan of the archive leaves messages ``dealt`` out by id; those straight from files are not.
    """
    spark = split.sparkSession
    path = f"{out_dir}/corpus"
    (tokenize(split.select("mail_id", "split", "label", "text"), lexicon, dealt=dealt)
     .select("mail_id", "label", "tokens", "split")
     .write.mode("errorifexists").partitionBy("split").parquet(path))
    return spark.read.parquet(path).select("mail_id", "split", "label", "tokens")


def segment_inbox_job(inbox: DataFrame, lexicon: DataFrame, out_dir: str) -> DataFrame:
    """Write the distinct inbox messages with ``position`` and tokens; return them read back."""
    spark = inbox.sparkSession
    path = f"{out_dir}/inbox"
    (tokenize(inbox_scan(inbox), lexicon, dealt=True).select("mail_id", "position", "sent_at", "arrived_at", "tokens")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def scoring_corpus(raw: DataFrame, inbox: DataFrame, lexicon: DataFrame, out_dir: str):
    """The train/dev corpus plus the inbox as split 'test' (label null), and the inbox table itself."""
    split = split_archive(raw)
    corpus = segment_corpus_job(split, lexicon, out_dir)
    box = segment_inbox_job(inbox, lexicon, out_dir)
    test = box.select("mail_id", F.lit("test").alias("split"), F.lit(None).cast("int").alias("label"), "tokens")
    return corpus.unionByName(test), box
