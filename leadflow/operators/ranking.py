"""Exact global rank without a single-partition window.

``row_number()`` over an un-partitioned window pulls every row into one task. Instead the rows are
range-partitioned on the full (unique) sort key, ranked inside each range, and shifted by the
running count of the ranges before it. Only the per-range counts (one row per partition, a bound
fixed by the partition count) are ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import materialize


def global_rank(df: DataFrame, order: Sequence[str], num_ranges: int | None = None,
                rank_col: str = "rank", total_col: str = "n") -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order`` (which must be unique) and the row count ``total_col``."""
    spark = df.sparkSession
    parts = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    # Ranges are drawn anew whenever the plan runs again, so ranks and offsets must read one written copy.
    local = materialize(local, "ranked")
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding,
                                                                Window.unboundedFollowing)).alias(total_col),
    )
    return local.join(F.broadcast(offsets), "_range").withColumn(
        rank_col, (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_range", "_local", "_offset")
