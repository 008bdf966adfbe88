"""Shared DataFrame building blocks.

``first_by`` keeps the first row per key with ``min(struct(order…, payload…))``: an ordinary aggregate, so
Spark combines map-side and a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, carrying ``payload`` columns.

    Struct comparison puts null fields first; callers wanting nulls last lead with an is-null flag.
    A payload column that is part of the order travels once.
    """
    fields = [F.col(o).alias(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload if p not in [o for o in order if isinstance(o, str)]]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{p}").alias(p) for p in payload])


def empty_last(c: Column) -> Column:
    """Order key for text where '' (or null) sorts after every other value."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(1)).otherwise(F.lit(0))
