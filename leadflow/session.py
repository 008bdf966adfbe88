"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "leadflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on (runtime broadcast conversion, partition
    coalescing, skew-join splitting), UTC session clock, no UI server."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for written intermediate tables."""
    return "/".join([checkpoint_dir(spark)] + [p.strip("/") for p in parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; storage that fails to answer raises."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
    """Write a shared intermediate once as Parquet under the checkpoint folder and read it back.

    Later readers get a columnar scan (pruning, pushdown) instead of re-running the lineage, and
    the written files survive the loss of any executor.
    """
    run_id = run_id or uuid.uuid4().hex
    path = work_path(df.sparkSession, "leadflow-tables", run_id, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
