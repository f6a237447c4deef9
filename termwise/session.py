"""Session helpers: a local session for trying the library, and the shared
work folder where jobs write intermediate tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "termwise", driver_memory: str = "12g"
) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on adaptive execution being on and on a shared
    ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext.  Raises when
    neither is set: a machine-local default would break on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, under: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts the lineage and gives
    the planner the real size.

    By default the table goes to a new folder under the work folder.  With
    ``under`` (a folder the caller owns, such as one micro-batch's scratch
    folder) it goes to ``under/name``, replacing what an earlier attempt of
    the same step wrote there.
    """
    if under is None:
        path = fresh_dir(df.sparkSession, name)
        df.write.parquet(path)
    else:
        path = f"{under.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
