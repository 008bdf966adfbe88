"""Chance that a lead buys in the next 30 days, learned from what earlier leads did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import lit_date
from leadflow.settings import DEFAULT_SETTINGS, Settings

HORIZON = 30
#: Earlier days, each HORIZON days apart, at which the leads of the time are looked at; what they did next is known.
LEARNED_TIMES = 3
#: A group of alike leads counts with so many leads more that buy as often as all do.
PRIOR_LEADS = 20


def lead_scoring(staged: DataFrame, lines: DataFrame, as_of: dt.date, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per phone with a lead since the start of the window: ``last_lead_date``, ``bought_before`` and ``score``.

    Phones are alike if they have as many purchases, in steps, and as many months since the last purchase and the last lead.
    The score is the share of alike phones that bought within HORIZON days at the LEARNED_TIMES. Nothing dated after
    ``as_of`` counts. Each phone is reduced to one row per time before anything is joined, whatever its number of lines.
    With nothing to learn from, scores are zero."""
    times = F.array(*[lit_date(as_of - dt.timedelta(days=HORIZON * k)) for k in range(LEARNED_TIMES + 1)])
    leads = staged.where(F.col("phone").isNotNull() & F.col("lead_date").between(lit_date(s.window_start), lit_date(as_of)))
    sales = lines.where(F.col("phone").isNotNull() & (F.col("revenue") > 0) & (F.col("invoice_date") <= lit_date(as_of)))
    events = leads.select("phone", "lead_date").unionByName(sales.select("phone", "invoice_date"), allowMissingColumns=True)
    past = F.col("invoice_date") <= F.col("at")
    seen = events.withColumn("at", F.explode(times)).groupBy("phone", "at").agg(
        F.max(F.when(F.col("lead_date") <= F.col("at"), F.col("lead_date"))).alias("last_lead_date"),
        F.max(F.when(past, F.col("invoice_date"))).alias("last_sale"), F.count_if(past).alias("sales"),
        F.max(F.when(~past & (F.col("invoice_date") <= F.date_add("at", HORIZON)), 1).otherwise(0)).alias("bought"))

    def months_since(day: str):
        return F.coalesce(F.least(F.floor(F.date_diff("at", day) / 30), F.lit(6)), F.lit(-1))

    alike = {"since_lead": months_since("last_lead_date"), "since_sale": months_since("last_sale"), "buys": F.least("sales", F.lit(4))}
    seen = seen.where("last_lead_date is not null").withColumns(alike)
    learned = seen.where(F.col("at") < lit_date(as_of)).groupBy(*alike).agg(F.count("*").alias("n"), F.sum("bought").alias("bought"))
    # One row, joined as such: the share of all that bought.
    usual = learned.agg(F.coalesce(F.try_divide(F.sum("bought"), F.sum("n")), F.lit(0.0)).alias("usual")).withColumn("one", F.lit(1))
    found = seen.where(F.col("at") == lit_date(as_of)).drop("bought").withColumn("one", F.lit(1)).join(
        F.broadcast(usual), "one").join(learned, list(alike), "left")
    none = F.lit(0)
    score = (F.coalesce("bought", none) + PRIOR_LEADS * F.col("usual")) / (F.coalesce("n", none) + PRIOR_LEADS)
    return found.select("phone", "last_lead_date", (F.col("sales") > 0).alias("bought_before"), score.alias("score"))
