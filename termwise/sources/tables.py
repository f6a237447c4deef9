"""Access to the raw input tables of a deployment.

Every job reads its inputs from one folder holding one Parquet dataset per
table (``corpus_files``, ``corpus_changes``, ``search_requests``,
``stop_words``).  Schemas are declared rather than inferred, so a job fails
fast on a table that drifted instead of silently reading wrong types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CORPUS_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "corpus_files": CORPUS_FILES_SCHEMA,
    "corpus_changes": CORPUS_CHANGES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files")


def corpus_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_changes")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def input_versions(df: DataFrame) -> list[str]:
    """Path, size and modification time of every file that ``df`` reads.

    Saved results are keyed by these, so a file replaced in place counts as
    new input.  Only file metadata is read.
    """
    files = df.inputFiles()
    if not files:
        return []
    listed = df.sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    return sorted(f"{path} {length} {modified.timestamp()}" for path, length, modified in listed.collect())
