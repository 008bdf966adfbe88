"""Expected revenue of the coming days, from the level of the last weeks and the pattern of the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import month_text
from leadflow.functions.dates import lit_date
from leadflow.settings import DEFAULT_SETTINGS, Settings

DAYS_AHEAD = 30
LEVEL_DAYS = 28
#: Days whose revenue shows the pattern of the week and how far forecasts were off.
LEARNED_DAYS = 91
#: Share of past errors left out at each end of the range. It is meant to hold four days in five; coming errors are larger
#: than the ones learned from, so less than a tenth is left out.
LEFT_OUT = 0.05


def revenue_forecast(lines: DataFrame, as_of: dt.date, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row for each of the DAYS_AHEAD days after ``as_of``: ``forecast``, and a range from ``low`` to ``high``.

    A day's forecast is the mean day of the last LEVEL_DAYS, times what its weekday usually has of a mean day. The range
    comes from the forecasts that the same rule would have made for past days, half of DAYS_AHEAD before each. Only lines
    up to ``as_of`` count. Days without data, such as known gaps and holidays, are left out; other days without lines
    had no revenue. After the sum per day there are as many rows as days. Without any revenue all figures are zero."""
    lag = DAYS_AHEAD // 2
    first = as_of - dt.timedelta(days=LEARNED_DAYS + LEVEL_DAYS + lag)
    spark = lines.sparkSession
    sums = lines.where(F.col("invoice_date").between(lit_date(first), lit_date(as_of))).groupBy(F.col("invoice_date").alias("day")).agg(
        F.sum("revenue").alias("revenue"))
    calendar = spark.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(as_of))).alias("day"))
    known = ~month_text(F.col("day")).isin(*s.known_gap_months) & ~F.col("day").isin(*s.holidays)
    days = calendar.join(sums, "day", "left").select(
        "day", F.when(known, F.coalesce("revenue", F.lit(0))).cast("double").alias("revenue"), F.dayofweek("day").alias("weekday"))

    def level(before: int):
        """Mean of the last LEVEL_DAYS with data, ``before`` days ago. The window holds one row per day."""
        return F.avg("revenue").over(Window.orderBy("day").rowsBetween(-before - LEVEL_DAYS + 1, -before))

    days = days.withColumn("now", level(0)).withColumn("then", level(lag))
    learned = days.where(F.col("day") > lit_date(as_of - dt.timedelta(days=LEARNED_DAYS))).withColumn(
        "usual", F.try_divide(F.avg("revenue").over(Window.partitionBy("weekday")), F.avg("revenue").over(Window.partitionBy())))
    ratio = F.try_divide(F.col("revenue"), F.col("then") * F.col("usual"))
    summary = learned.agg(F.max_by("now", "day").alias("level"), F.percentile(ratio, F.lit(LEFT_OUT)).alias("least"),
                          F.percentile(ratio, F.lit(1 - LEFT_OUT)).alias("most"))
    week = learned.groupBy("weekday").agg(F.max("usual").alias("usual"))
    ahead = summary.withColumn("day", F.explode(F.sequence(lit_date(as_of + dt.timedelta(days=1)), lit_date(as_of + dt.timedelta(days=DAYS_AHEAD)))))
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("level") * F.coalesce("usual", F.lit(1.0)), F.lit(0.0)))
    return ahead.withColumn("weekday", F.dayofweek("day")).join(week, "weekday", "left").select("day", forecast.alias("forecast"), "least", "most").select(
        "day", "forecast", (F.col("forecast") * F.greatest(F.lit(0.0), F.least(F.lit(1.0), "least"))).alias("low"),
        (F.col("forecast") * F.greatest(F.lit(1.0), "most")).alias("high"))
