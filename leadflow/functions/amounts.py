"""Money texts to whole VND."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount(raw: Column) -> Column:
    """Remove '.', ',' and surrounding white space; a signed digit run is the amount, anything
    else (null, empty, words, '#VALUE!') is 0. Kept as a long so totals pass 2^31."""
    s = F.regexp_replace(F.translate(raw.cast("string"), ".,", ""), r"(?U)^\s+|\s+$", "")
    parsed = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))
