"""Schemas of the streamed tables (file streams need them up front)."""

INBOX_SCHEMA = "mail_id bigint, sent_at timestamp, arrived_at timestamp, text string"
LABELED_SCHEMA = "mail_id bigint, received_at timestamp, sender string, text string, label int"


def stream_path(spark, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
