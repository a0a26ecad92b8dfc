"""From raw documents to packed training sequences.

Stages run in order, each on everything that the one before kept; its result
is written as Parquet and read again, and the tables it needed on the way are
removed.  All but the last return documents, with all their columns, whatever
these are called.

Null and empty texts don't pass the quality rules.  An empty table gives no
sequences.  Rows with one id stay or go together.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.decontamination import mark_benchmark
from mailsift.llm.jaccard import near_duplicates
from mailsift.llm.packing import pack_documents
from mailsift.llm.quality import quality_verdicts
from mailsift.llm.queries import tokenizer_file
from mailsift.llm.secrets import mask_secrets
from mailsift.llm.storage import stored_alone
from mailsift.sources.tables import read_table


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``; a null id matches a null id."""
    wanted = ids.select(F.col("doc_id").alias("_id"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_id"]), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return _with_ids(docs, quality_verdicts(docs).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and those without an id."""
    return _with_ids(docs, near_duplicates(docs).where("component_id <=> doc_id"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    # The other columns travel in one, where their names can't meet those of the results.
    packed = docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))
    clean = mark_benchmark(packed, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0")
    return clean.select("text", "document.*").select(docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind, and count their characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret masking", masked_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
