"""The corpus folder: which listed files are documents, and which are not.

The corpus store is described by a listing table with one row per file
(``path``, ``file_name``, ``size_bytes``, ``modified_at``, ``content``).  A
document is a ``.txt`` file (case-sensitive suffix) sitting directly in the
corpus folder, whose bytes could be read.  Everything else under the folder
is set aside with a reason, so every listed file is accounted for exactly
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FOLDER = "corpus/"


class CorpusFolderNotFound(FileNotFoundError):
    """The corpus folder has no listed file at all."""


def normalize_folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def _under(folder: str) -> Column:
    return F.col("path").startswith(folder)


def _direct_child(folder: str) -> Column:
    # path is exactly folder + file_name, and the name holds no further "/"
    return (F.col("path") == F.concat(F.lit(folder), F.col("file_name"))) & ~F.col("file_name").contains("/")


def _is_text_file() -> Column:
    return F.col("file_name").endswith(".txt")


def require_folder(files: DataFrame, folder: str) -> None:
    """Fail when no listed path lies under ``folder``.

    This runs a one-row probe with the prefix filter pushed to the scan.
    """
    folder = normalize_folder(folder)
    if not files.filter(_under(folder)).select("path").limit(1).take(1):
        raise CorpusFolderNotFound(f"corpus folder not found: {folder}")


def scan_corpus(files: DataFrame, folder: str = DEFAULT_FOLDER, check_folder: bool = True) -> DataFrame:
    """Documents of the corpus folder: ``(doc_id, content, size_bytes)``.

    ``doc_id`` is the file name unchanged; ``content`` the raw bytes;
    zero-byte files are documents with empty content.
    """
    folder = normalize_folder(folder)
    if check_folder:
        require_folder(files, folder)
    return files.filter(_under(folder) & _direct_child(folder) & _is_text_file() & F.col("content").isNotNull()).select(
        F.col("file_name").alias("doc_id"),
        F.col("content"),
        F.length("content").cast("bigint").alias("size_bytes"),
    )


def scan_quarantine(files: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Files under ``folder`` that are not documents, with the first reason:
    ``subfolder``, ``suffix`` or ``unreadable``."""
    folder = normalize_folder(folder)
    reason = (
        F.when(~_direct_child(folder), F.lit("subfolder"))
        .when(~_is_text_file(), F.lit("suffix"))
        .when(F.col("content").isNull(), F.lit("unreadable"))
    )
    return (
        files.filter(_under(folder))
        .select("path", "file_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
