"""Saved results follow their inputs, and jobs need only their own tables."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from plain_model import scan

from termwise.plans import indexing, searching
from termwise.streaming.windows import hourly_request_counts_stream


def _folder(*tables):
    """A new folder with copies of the given table files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in tables:
        shutil.copyfile(table, os.path.join(folder, os.path.basename(table)))
    return folder


def test_a_replaced_listing_is_indexed_anew(spark, data_root):
    small, large = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    folder = _folder(f"{small}/corpus_files.parquet", f"{small}/stop_words.parquet", f"{small}/search_requests.parquet")
    before = indexing.corpus_stats(spark, folder).first()
    asked = searching.query_length_distribution(spark, folder).agg({"requests": "sum"}).first()[0]
    for name in ("corpus_files", "search_requests"):
        shutil.copyfile(f"{large}/{name}.parquet", f"{folder}/{name}.parquet")
    # Spark remembers the footers and listings of files it has read.
    spark.catalog.refreshByPath(folder)
    assert indexing.corpus_stats(spark, folder).first() != before
    assert indexing.corpus_stats(spark, folder).first() == indexing.corpus_stats(spark, large).first()
    assert searching.query_length_distribution(spark, folder).agg({"requests": "sum"}).first()[0] > asked


def test_request_jobs_need_no_corpus(spark, sf001):
    folder = _folder(f"{sf001}/search_requests.parquet", f"{sf001}/stop_words.parquet")
    for job in (searching.query_term_counts, searching.query_length_distribution, searching.request_validation):
        assert sorted(map(tuple, job(spark, folder).collect()), key=str) == sorted(map(tuple, job(spark, sf001).collect()), key=str)


def test_late_requests_are_counted(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/search_requests.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = f"{folder}/search_requests.parquet"
    middle = requests.selectExpr("percentile_approx(submitted_at, 0.5)").first()[0]
    requests.filter(requests.submitted_at >= middle).write.parquet(log)
    hourly_request_counts_stream(spark, folder)
    requests.filter(requests.submitted_at < middle).write.mode("append").parquet(log)
    counted = hourly_request_counts_stream(spark, folder).agg({"requests": "sum"}).first()[0]
    assert counted == requests.select("request_id").distinct().count()


def test_another_folder_of_the_store(spark, data_root):
    tables_dir, folder = f"{data_root}/sf0.01", "corpus/archive/"
    files = pq.read_table(f"{tables_dir}/corpus_files.parquet").to_pylist()
    docs = scan(files, folder)
    assert docs
    assert {r.doc_id: bytes(r.content) for r in indexing.corpus_scan(spark, tables_dir, folder=folder).collect()} == docs
    left_out = {r.path for r in indexing.scan_quarantine(spark, tables_dir, folder=folder).collect()}
    assert left_out == {f["path"] for f in files if f["path"].startswith(folder)} - {folder + name for name in docs}
    indexed = {r.doc_id for r in indexing.build_index(spark, tables_dir, folder=folder).select("doc_id").distinct().collect()}
    assert indexed and indexed <= set(docs)
