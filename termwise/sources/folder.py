"""Reading a real folder of files into the corpus listing.

Spark's own file sources skip names that start with ``_`` or ``.`` and files
without bytes.  A document store has both, so tasks list the folder, level by
level, and read the files through Arrow's file systems (local and mounted
disks, HDFS, S3, Google and Azure storage).  Every executor must reach the
folder under the same path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.session import materialize
from termwise.sources.corpus import CorpusFolderNotFound

# Bytes that one task reads, about, and that it holds before passing them on.
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20

_LISTED = "path string, folder boolean, size_bytes long, modified_at timestamp"
_FILE = "path string, file_name string, size_bytes long, modified_at timestamp, content binary"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    if folder.startswith("file:"):
        # Hadoop writes one slash, or three, and escapes nothing.
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].strip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(), folder.rstrip("/") or "/"
    store, root = fs.FileSystem.from_uri(folder)
    return store, root.rstrip("/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, size_bytes, modified_at`` of every file below ``folder``, at any
    depth; ``path`` is relative to it.  A missing folder is an error."""
    store, root = _open(folder)
    if store.get_file_info(root).type != fs.FileType.Directory:
        raise CorpusFolderNotFound(f"corpus folder not found: {folder}")

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{root}/{parent}"))
                columns = [
                    pa.array([parent + i.base_name for i in found], pa.string()),
                    pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_()),
                    pa.array([i.size for i in found], pa.int64()),
                    pa.array([i.mtime for i in found], pa.timestamp("us", "UTC")),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "folder", "size_bytes", "modified_at"])

    files = None
    folders = spark.createDataFrame([("",)], "path string")
    while True:
        level = materialize(folders.mapInArrow(children, _LISTED), "folder-level")
        found = level.filter("NOT folder").drop("folder")
        files = found if files is None else files.unionByName(found)
        folders = level.filter("folder").select(F.concat("path", F.lit("/")).alias("path"))
        if folders.isEmpty():
            return files
        folders = folders.repartition(spark.sparkContext.defaultParallelism)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus listing of a folder: one row per file, whatever its name.

    ``path`` is relative to ``folder``, with ``/`` between its parts and
    nothing escaped; ``content`` has the raw bytes, and is null for a file that
    may not be read or is gone by then.  An empty folder gives no rows.
    Save the result as ``corpus_files.parquet`` to run the other jobs over it.
    """
    files = list_files(spark, folder)
    total = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)

        def content(path: str) -> bytes | None:
            try:
                with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    return stream.read()
            except (FileNotFoundError, PermissionError):
                return None

        for batch in batches:
            start, held, size = 0, [], 0
            for n, path in enumerate(batch["path"].to_pylist(), 1):
                held.append(content(path))
                size += len(held[-1] or b"")
                if size >= BATCH_BYTES or n == batch.num_rows:
                    part = batch.slice(start, len(held))
                    # A file may have changed since it was listed.
                    sizes = [listed if c is None else len(c) for c, listed in zip(held, part["size_bytes"].to_pylist(), strict=True)]
                    columns = [part["path"], part["file_name"], pa.array(sizes, pa.int64()), part["modified_at"], pa.array(held, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "file_name", "size_bytes", "modified_at", "content"])
                    start, held, size = n, [], 0

    named = files.select("path", F.substring_index("path", "/", -1).alias("file_name"), "size_bytes", "modified_at")
    return named.repartition(tasks, "path").mapInArrow(read, _FILE)
