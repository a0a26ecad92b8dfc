"""Sinks and their readers: CSV corpora, answer files, error logs, versioned tables.

Every writer takes its destination folder as an argument; the jobs put them
in a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# RFC 4180 quoting: fields with commas, quotes or line breaks are quoted and
# quotes doubled; nothing is trimmed, and the empty string is written as "".
# Records end with a line feed: left to guess, the reader would take the end of
# the first line inside a quoted mail, which can be CRLF.
_CSV_OPTIONS = {
    "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}
LABELED_CSV_SCHEMA = "mail_id bigint, text string, label int"


def write_csv(df: DataFrame, path: str, header: bool = True, partitions: int | None = None) -> None:
    """Write ``df`` as quoted UTF-8 CSV files, one per partition."""
    out = df.repartition(partitions) if partitions else df
    (out.write.mode("errorifexists").options(**_CSV_OPTIONS)
     .option("header", str(header).lower()).option("quoteAll", "false")
     .option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True,
             text_columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """Read quoted CSV with a fixed schema; multi-line fields allowed; a malformed record fails the read.

    The CSV reader turns an empty field into null; ``text_columns`` get '' back.
    Multi-line files are not splittable, so convert them to Parquet once.
    """
    df = (spark.read.schema(schema).options(**_CSV_OPTIONS)
          .option("header", str(header).lower()).option("multiLine", "true")
          .option("mode", "FAILFAST").csv(path))
    for c in text_columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return df


def write_answers(verdicts: DataFrame, path: str, position: str = "position",
                  answer: str = "prediction", single_file: bool = False) -> None:
    """Write one verdict per line, '0' or '1', in ``position`` order.

    Range partitioning keeps the order across part files (part-00000 holds the
    first positions); ``single_file`` asks for one file, for small outputs only.
    """
    ordered = verdicts.select(position, F.col(answer).cast("int").cast("string").alias("value"))
    if single_file:
        ordered = ordered.coalesce(1).sortWithinPartitions(position)
    else:
        n = max(1, verdicts.sparkSession.sparkContext.defaultParallelism)
        ordered = ordered.repartitionByRange(n, position).sortWithinPartitions(position)
    ordered.select("value").write.mode("errorifexists").text(path)


def with_line(scan: DataFrame, name: str = "line") -> DataFrame:
    """Add ``name``, the 0-based number of each row over the files in name order, to rows just read from files.

    The rows of each file part are counted first; a row's number is then its
    place in the part plus the rows before the part, so nothing is sorted or
    shuffled but one row for each part.
    """
    placed = scan.select("*", F.input_file_name().alias("_file"), F.input_file_block_start().alias("_start"),
                         F.monotonically_increasing_id().alias("_row"))
    parts = placed.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_file", "_start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), ["_file", "_start"])
    return numbered.select((F.col("_row") + F.col("_offset")).alias(name), *scan.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as ``line, value``: 0-based line numbers over the files in name order."""
    return with_line(spark.read.text(path))


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """An answer file read back as ``line, answer``."""
    return read_lines(spark, path).select("line", F.col("value").cast("int").alias("answer"))


def write_error_logs(logs: DataFrame, path: str) -> None:
    """Write error and close-call rows as JSON lines, one folder per split and kind."""
    logs.write.mode("errorifexists").partitionBy("split", "kind").json(path)


def read_error_logs(spark: SparkSession, path: str) -> DataFrame:
    schema = "mail_id bigint, label int, prediction int, score double, split string, kind string"
    return (spark.read.schema(schema).json(path)
            .select("split", "kind", "mail_id", "label", "prediction", "score"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stored(df: DataFrame, path: str, *by: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, partitioned ``by`` columns, and read it back."""
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    fs, root, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS"))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of a versioned table whose write committed (a ``_SUCCESS`` marker exists)."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def _moved(spark: SparkSession, source: str, target: str) -> bool:
    """Move a new folder to ``target`` in one step, unless another writer has made that one."""
    fs, source_path, jvm = _fs(spark, source)
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(source_path), fs.makeQualified(target_path), no_options)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
            raise
        return False
    # A local file system may put the folder into one that appeared meanwhile.
    inside = jvm.org.apache.hadoop.fs.Path(target_path, source_path.getName())
    return not (fs.exists(inside) and fs.rename(inside, source_path))


def commit_version(df: DataFrame, table: str, version: int | None = None) -> int:
    """Write ``df`` as the next version of a versioned Parquet table and return its number.

    The version becomes visible all at once: the rows are written to a folder
    of their own, which is then renamed.  If another writer took the number
    first, the next one is tried, so writers at work together each get theirs.

    A given ``version`` (of a replayed streaming batch, which has one writer)
    replaces that version; its ``_SUCCESS`` marker, written last, shows it to readers.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    if version is not None:
        df.write.mode("overwrite").parquet(f"{table}/v={version:010d}")
        return version
    new = f"{table}/_new-{uuid.uuid4().hex}"
    df.write.parquet(new)
    version = max(committed_versions(spark, table), default=-1) + 1
    while not _moved(spark, new, f"{table}/v={version:010d}"):
        version += 1
    return version


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The newest committed version of a versioned table (or the given one)."""
    if version is None:
        done = committed_versions(spark, table)
        if not done:
            raise FileNotFoundError(f"no committed version in {table}")
        version = done[-1]
    return spark.read.parquet(f"{table.rstrip('/')}/v={version:010d}")


def read_unlabeled_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Messages to score from CSV: the first field as ``text`` with its 0-based ``position`` over the files in name order."""
    df = (spark.read.options(**_CSV_OPTIONS).option("header", str(header).lower())
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return with_line(df.select(F.coalesce(F.col(f"`{df.columns[0]}`"), F.lit("")).alias("text")), "position")


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labeled messages from CSV without a header: ``line, text, label``, numbered from 0 in file order.

    A record without exactly two fields, or with a label other than 0 and 1, fails the read.
    """
    rows = with_line(read_csv(spark, path, "text string, label string", header=False))
    problem = F.concat(F.lit("a label is neither 0 nor 1: "), F.coalesce("label", F.lit("empty")))
    label = F.when(F.col("label").isin("0", "1"), F.col("label").cast("int")).otherwise(F.raise_error(problem).cast("int"))
    return rows.withColumn("label", label)
