"""Hourly counts from the request log and the change feed, as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.operators.changes import valid_events
from termwise.streaming.runner import CHANGE_LATENESS, REQUEST_LATENESS, read_stream, run_to_end, stream_home


def hourly_request_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour, counted once per request id.

    The stream appends each batch's requests, as id and hour, to a log.  Hours are counted from the
    log by distinct id, so a request counts however late it arrives and a
    copy never does.  A replayed batch rewrites only its own folder.
    """
    home = stream_home(spark, "hourly-requests", tables_dir)
    seen = (
        read_stream(spark, tables_dir, "search_requests")
        .withWatermark("submitted_at", REQUEST_LATENESS)
        .select("request_id", F.window("submitted_at", "1 hour").alias("hour"))
        .select("request_id", F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["request_id"]).write.mode("overwrite").parquet(f"{home}/log/batch_id={batch_id}")

    run_to_end(seen.writeStream.outputMode("append").foreachBatch(append), f"{home}/cp")
    logged = spark.read.parquet(f"{home}/log").dropDuplicates(["request_id"])
    return logged.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("requests"))


def hourly_change_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid puts and deletes per UTC hour of change time.

    Events may arrive days late, so windows stay open for the full lateness
    and are re-emitted whenever a late event updates them; every emission is
    kept in an update log (one folder per micro-batch, so a replayed batch
    rewrites only its own folder) and the latest emission per window is the
    result.
    """
    home = stream_home(spark, "hourly-changes", tables_dir)
    events = read_stream(spark, tables_dir, "corpus_changes")
    counts = (
        events.withWatermark("changed_at", CHANGE_LATENESS)
        .dropDuplicatesWithinWatermark(["change_id"])
        .transform(valid_events)
        .groupBy(F.window("changed_at", "1 hour"))
        .agg(
            F.count(F.when(F.col("op") == "put", 1)).alias("puts"),
            F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        )
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "puts", "deletes")
    )

    def log_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{home}/updates/batch_id={batch_id}")

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(log_updates), f"{home}/cp")
    updates = spark.read.parquet(f"{home}/updates")
    latest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (
        updates.withColumn("_r", F.row_number().over(latest))
        .filter(F.col("_r") == 1)
        .select("window_start", "window_end", F.col("puts").cast("bigint"), F.col("deletes").cast("bigint"))
    )
