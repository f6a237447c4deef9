"""Keep the current corpus table and its document frequencies up to date
from the change feed, as streams.

The corpus table is kept merge-on-read: the listing is never copied; a
table of changed files (hash buckets of ``path``) holds every path the feed
has touched, and the current corpus is the listing without those paths
plus the changed files that are not deleted.  Every changed-file row
carries the stamp ``(changed_at, change_id)`` of the event that produced
it, and deletes leave a tombstone, so a late event older than what a path
already shows never overrides it, and replaying a micro-batch after a
failure changes nothing.  A micro-batch rewrites only the buckets its
events touch (dynamic partition overwrite), after staging the merged rows,
so it never overwrites files it is reading.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.operators.analysis import stem_dictionary
from termwise.operators.changes import dedupe_changes, file_name_of, latest_per_path, quarantined_events, valid_events
from termwise.plans.index import SavedIndex, kept_token_counts, token_count_rows
from termwise.plans.indexing import corpus_index
from termwise.session import materialize
from termwise.sources import tables
from termwise.sources.corpus import normalize_folder
from termwise.streaming.runner import read_stream, run_to_end, stream_home

BUCKETS = 16
# Documents in one slice of a snapshot; a micro-batch reads whole slices.
SLICE_DOCUMENTS = 50_000
CORPUS_COLUMNS = ["path", "file_name", "size_bytes", "modified_at", "content"]


def _bucket(path: Column) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(BUCKETS)).cast("int")


def _newer(e_at: Column, e_id: Column, c_at: Column, c_id: Column) -> Column:
    """Event stamp later than the current stamp (a listing row has none)."""
    return c_at.isNull() | (e_at > c_at) | ((e_at == c_at) & (e_id > c_id))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Merging goes by event stamp, so copies and late events need no state here.
    return read_stream(spark, tables_dir, "corpus_changes")


def _dynamic_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_into_corpus(batch: DataFrame, table: str, staging: str) -> None:
    """Upsert one micro-batch of change events into the changed-files table."""
    spark = batch.sparkSession
    latest = latest_per_path(valid_events(dedupe_changes(batch))).withColumn("bucket", _bucket(F.col("path")))
    # Written once: it is read twice below, and each read would otherwise
    # re-run the stream's de-duplication.
    latest = materialize(latest, "events", staging)
    buckets = [r[0] for r in latest.select("bucket").distinct().collect()]
    if not buckets:
        return
    changed = _read_or_none(spark, table)
    e = latest.alias("e")
    put = F.col("e.op") == "put"
    if changed is None:
        first_put = F.col("op") == "put"
        merged = latest.select(
            "path",
            file_name_of("path").alias("file_name"),
            F.when(first_put, F.length("content").cast("bigint")).alias("size_bytes"),
            F.col("changed_at").alias("modified_at"),
            F.when(first_put, F.col("content")).alias("content"),
            F.col("changed_at").alias("stamp_at"),
            F.col("change_id").alias("stamp_id"),
            (~first_put).alias("deleted"),
            "bucket",
        )
    else:
        current = changed.filter(F.col("bucket").isin(buckets)).alias("c")
        j = current.join(e, F.col("c.path") == F.col("e.path"), "full_outer")
        take = F.col("e.path").isNotNull() & _newer(
            F.col("e.changed_at"), F.col("e.change_id"), F.col("c.stamp_at"), F.col("c.stamp_id")
        )
        merged = j.select(
            F.coalesce(F.col("e.path"), F.col("c.path")).alias("path"),
            F.when(take, file_name_of(F.col("e.path"))).otherwise(F.col("c.file_name")).alias("file_name"),
            F.when(take, F.when(put, F.length(F.col("e.content")).cast("bigint"))).otherwise(
                F.col("c.size_bytes")
            ).alias("size_bytes"),
            F.when(take, F.col("e.changed_at")).otherwise(F.col("c.modified_at")).alias("modified_at"),
            F.when(take, F.when(put, F.col("e.content"))).otherwise(F.col("c.content")).alias("content"),
            F.when(take, F.col("e.changed_at")).otherwise(F.col("c.stamp_at")).alias("stamp_at"),
            F.when(take, F.col("e.change_id")).otherwise(F.col("c.stamp_id")).alias("stamp_id"),
            F.when(take, ~put).otherwise(F.col("c.deleted")).alias("deleted"),
            F.coalesce(F.col("e.bucket"), F.col("c.bucket")).alias("bucket"),
        )
    _dynamic_overwrite(materialize(merged, "merged", staging), table)


def current_corpus(listing: DataFrame, changed: DataFrame | None) -> DataFrame:
    """The listing without the paths the feed touched, plus the live changed files."""
    if changed is None:
        return listing.select(*CORPUS_COLUMNS)
    kept = listing.join(changed.select("path"), "path", "left_anti").select(*CORPUS_COLUMNS)
    return kept.unionByName(changed.filter(~F.col("deleted")).select(*CORPUS_COLUMNS))


def stream_corpus_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus, kept by streaming the change feed into it."""
    home = stream_home(spark, "corpus", tables_dir)
    table = f"{home}/changed"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        quarantined_events(dedupe_changes(batch)).write.mode("overwrite").parquet(f"{home}/quarantine/batch_id={batch_id}")
        merge_into_corpus(batch, table, f"{home}/staging/batch_id={batch_id}")

    run_to_end(_feed(spark, tables_dir).writeStream.foreachBatch(upsert), f"{home}/cp")
    return current_corpus(tables.corpus_files(spark, tables_dir), _read_or_none(spark, table))


# --- document frequencies ------------------------------------------------------


def _is_document(path: Column, folder: str) -> Column:
    rest = F.substring(path, len(folder) + 1, 1 << 30)
    return path.startswith(folder) & ~rest.contains("/") & rest.endswith(".txt")


def _no_terms() -> Column:
    return F.array().cast("array<string>")


def _terms_of_puts(latest: DataFrame, idx, folder: str, scratch: str) -> DataFrame:
    """``(path, new_terms)``: distinct terms of the new content of puts to
    corpus documents, analysed with the saved index's settings."""
    fresh = latest.filter((F.col("op") == "put") & _is_document(F.col("path"), folder)).select(
        F.col("path").alias("doc_id"), "content", F.length("content").cast("bigint").alias("size_bytes")
    )
    kept = kept_token_counts(token_count_rows(fresh, idx.stop_words))
    unseen = kept.join(idx.dictionary, "token", "left_anti")
    dictionary = idx.dictionary.unionByName(materialize(stem_dictionary(unseen), "dictionary", scratch))
    return kept.join(dictionary, "token").groupBy(F.col("doc_id").alias("path")).agg(
        F.collect_set("term").alias("new_terms")
    )


def _listed_state(idx, folder: str, paths: DataFrame | None = None) -> DataFrame:
    """State of ``paths`` (by default all) as the listing left them: term sets
    from the index."""
    documents = idx.documents.select(F.concat(F.lit(folder), F.col("doc_id")).alias("path"))
    terms = idx.counts.select(F.concat(F.lit(folder), F.col("doc_id")).alias("path"), "term")
    if paths is not None:
        documents, terms = documents.join(paths, "path", "left_semi"), terms.join(paths, "path", "left_semi")
    listed = terms.groupBy("path").agg(F.collect_list("term").alias("terms"))
    return documents.join(listed, "path", "left").select(
        "path",
        F.lit(None).cast("timestamp").alias("stamp_at"),
        F.lit(None).cast("bigint").alias("stamp_id"),
        F.lit(True).alias("counted"),
        F.coalesce("terms", _no_terms()).alias("terms"),
    )


@dataclass(frozen=True)
class TermState:
    """Where the stream's term sets and document frequencies stand.

    ``logs`` is the folder of everything kept since the last snapshot; under
    it lie ``state`` and ``delta``.  What came before is in the snapshot
    (``documents`` in ``slices`` slices, and ``df``), or in the saved index
    where there is none yet.
    """

    idx: SavedIndex
    logs: str
    slices: int | None = None

    @classmethod
    def latest(cls, spark: SparkSession, idx: SavedIndex, home: str) -> TermState:
        """The state from the newest complete snapshot on."""
        done = _read_text_or_none(spark, f"{home}/snapshots/*/complete")
        if done is None:
            return cls(idx, home)
        newest = done.select("value", F.col("_metadata.file_path").alias("file")).orderBy(F.col("file").desc()).first()
        return cls(idx, newest.file.rsplit("/complete/", 1)[0], int(newest.value))

    def before(self, paths: DataFrame | None = None) -> DataFrame:
        """State of ``paths`` (by default all) before the newer log entries."""
        folder = normalize_folder(self.idx.settings.folder)
        if self.slices is None:
            return _listed_state(self.idx, folder, paths)
        documents = self.idx.spark.read.parquet(f"{self.logs}/documents")
        if paths is not None:
            touched = [r[0] for r in paths.select(_slice(self.slices)).distinct().collect()]
            documents = documents.filter(F.col("slice").isin(touched)).join(paths, "path", "left_semi")
        return documents.drop("slice")

    def frequencies(self) -> DataFrame:
        """``term, df`` before the newer log entries."""
        terms = self.idx.terms if self.slices is None else self.idx.spark.read.parquet(f"{self.logs}/df")
        return terms.select("term", "df")


def _slice(slices: int) -> Column:
    return F.pmod(F.xxhash64("path"), F.lit(slices)).cast("int").alias("slice")


def _read_text_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.text(path)
    except AnalysisException:
        return None


def stream_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequencies kept current from the change feed.

    State is a table of per-document term sets, in hash buckets of ``path``,
    holding only documents the feed has touched (others keep the state the
    saved index of the listing gives them).  A micro-batch reads only the
    buckets its events touch, logs the df changes it causes
    (``delta/batch_id=b``), then rewrites those buckets.  Each state row also
    keeps its previous version and the id of the batch that wrote it, so a
    batch replayed after a failure (even one that had rewritten some
    buckets) recovers the state it started from and logs the same changes.
    The result is the listing's df plus all logged changes; after
    :func:`index_compaction`, that of the snapshot plus newer changes.
    """
    idx = corpus_index(spark, tables_dir)
    folder = normalize_folder(idx.settings.folder)
    home = stream_home(spark, "document-frequency", tables_dir)
    kept = TermState.latest(spark, idx, home)
    table = f"{kept.logs}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        scratch = f"{home}/scratch/batch_id={batch_id}"
        latest = latest_per_path(valid_events(dedupe_changes(batch))).withColumn("bucket", _bucket(F.col("path")))
        latest = materialize(latest, "events", scratch)
        buckets = [r[0] for r in latest.select("bucket").distinct().collect()]
        if not buckets:
            return
        paths = latest.select("path")
        state = _read_or_none(spark, table)
        current = None if state is None else materialize(state.filter(F.col("bucket").isin(buckets)), "current", scratch)

        # State each path had before this batch.
        listed = kept.before(paths)
        if current is None:
            prior = listed
        else:
            replayed = F.col("written_by") == F.lit(batch_id)
            logged = current.join(paths, "path", "left_semi").select(
                "path",
                F.when(replayed, F.col("prev_stamp_at")).otherwise(F.col("stamp_at")).alias("stamp_at"),
                F.when(replayed, F.col("prev_stamp_id")).otherwise(F.col("stamp_id")).alias("stamp_id"),
                F.when(replayed, F.col("prev_counted")).otherwise(F.col("counted")).alias("counted"),
                F.when(replayed, F.col("prev_terms")).otherwise(F.col("terms")).alias("terms"),
            )
            prior = logged.unionByName(listed.join(logged, "path", "left_anti"))

        e = latest.join(prior.alias("p"), "path", "left").join(_terms_of_puts(latest, idx, folder, scratch), "path", "left")
        take = _newer(F.col("changed_at"), F.col("change_id"), F.col("p.stamp_at"), F.col("p.stamp_id"))
        counted_now = (F.col("op") == "put") & _is_document(F.col("path"), folder)
        changed = e.filter(take).select(
            "path",
            "bucket",
            F.col("changed_at").alias("stamp_at"),
            F.col("change_id").alias("stamp_id"),
            counted_now.alias("counted"),
            F.when(counted_now, F.coalesce("new_terms", _no_terms())).otherwise(_no_terms()).alias("terms"),
            F.col("p.stamp_at").alias("prev_stamp_at"),
            F.col("p.stamp_id").alias("prev_stamp_id"),
            F.coalesce(F.col("p.counted"), F.lit(False)).alias("prev_counted"),
            F.coalesce(F.col("p.terms"), _no_terms()).alias("prev_terms"),
            F.lit(batch_id).cast("bigint").alias("written_by"),
        )
        changed = materialize(changed, "changed", scratch)

        minus = changed.filter("prev_counted").select(F.explode("prev_terms").alias("term"), F.lit(-1).alias("delta"))
        plus = changed.filter("counted").select(F.explode("terms").alias("term"), F.lit(1).alias("delta"))
        minus.unionByName(plus).groupBy("term").agg(F.sum("delta").cast("bigint").alias("delta")).write.mode(
            "overwrite"
        ).parquet(f"{kept.logs}/delta/batch_id={batch_id}")

        rows = changed if current is None else changed.unionByName(
            current.join(changed.select("path"), "path", "left_anti").select(*changed.columns)
        )
        rows.write.mode("overwrite").parquet(f"{scratch}/merged")
        _dynamic_overwrite(spark.read.parquet(f"{scratch}/merged"), table)

    run_to_end(_feed(spark, tables_dir).writeStream.foreachBatch(apply), f"{home}/cp")
    base = kept.frequencies().withColumnRenamed("df", "delta")
    deltas = _read_or_none(spark, f"{kept.logs}/delta")
    if deltas is not None:
        base = base.unionByName(deltas.select("term", "delta"))
    return base.groupBy("term").agg(F.sum("delta").cast("bigint").alias("df")).filter(F.col("df") > 0)


def index_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the change feed to its end, then replace the logs of
    :func:`stream_document_frequency` by one snapshot: every current
    document's terms, with their document frequencies.

    The snapshot also keeps the stamp of each file's last event, deleted files
    included, so a late event never overrides a newer one.  It counts once its
    last file is written; until then the stream goes on from the older logs.
    These are never read again and may be removed.  Without newer changes the
    last snapshot stays.
    """
    stream_document_frequency(spark, tables_dir)
    idx = corpus_index(spark, tables_dir)
    home = stream_home(spark, "document-frequency", tables_dir)
    kept = TermState.latest(spark, idx, home)
    newer = _read_or_none(spark, f"{kept.logs}/state")
    if kept.slices is None or newer is not None:
        documents = kept.before()
        if newer is not None:
            documents = documents.join(newer.select("path"), "path", "left_anti").unionByName(newer.select(*documents.columns))
        stamp = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")).first()[0]
        target = f"{home}/snapshots/{stamp}-{uuid.uuid4().hex[:8]}"
        slices = 1 + documents.count() // SLICE_DOCUMENTS
        sliced = documents.withColumn("slice", _slice(slices))
        sliced.repartition("slice").write.partitionBy("slice").parquet(f"{target}/documents")
        terms = spark.read.parquet(f"{target}/documents").select(F.explode("terms").alias("term"))
        terms.groupBy("term").agg(F.count("*").alias("df")).write.parquet(f"{target}/df")
        spark.createDataFrame([(str(slices),)], "value string").coalesce(1).write.text(f"{target}/complete")
        kept = TermState(idx, target, slices)
    folder = normalize_folder(idx.settings.folder)
    doc_id = F.substring("path", len(folder) + 1, 1 << 30).alias("doc_id")
    return kept.before().select(doc_id, F.explode("terms").alias("term")).join(kept.frequencies(), "term").select("doc_id", "term", "df")
