"""Half-even rounding and guarded ratios.

Spark's ``round`` is half-up and ``bround`` works on the decimal text; the published marts
round the binary double half to even after scaling, which ``rint`` does exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 0) -> Column:
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column, digits: int, guard: Column | None = None) -> Column:
    """num / den rounded half-even; null (never NaN) when den <= 0, den is null or the guard fails."""
    ok = den.isNotNull() & (den > 0)
    if guard is not None:
        ok = ok & guard
    return F.when(ok, round_half_even(num.cast("double") / den.cast("double"), digits))
