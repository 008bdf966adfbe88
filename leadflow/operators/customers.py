"""Customers over time: what the last lead before a purchase is credited with, who comes back, who sold to them,
which ads brought them, and whose phone is missing on an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import month_text, safe_ratio, slug
from leadflow.functions.dates import lit_date
from leadflow.functions.rounding import round_half_even
from leadflow.functions.rules import channel
from leadflow.functions.text import utrim
from leadflow.settings import CHANNEL_WALK_IN, DEFAULT_SETTINGS, Settings


def last_touch_attribution(staged: DataFrame, lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Revenue since the start of the window by the channels of the first and the last lead before each purchase.

    Leads are looked up once per phone and purchase day, in one sorted list per phone of its leads and purchase days. A
    phone with very many lines therefore has no more rows there than days, and no line is ever multiplied."""
    start = lit_date(s.window_start)
    lines = lines.where(F.col("invoice_date") >= start)
    touches = staged.where(F.col("phone").isNotNull() & (F.col("lead_date") >= start)).select(
        "phone", F.col("lead_date").alias("day"), F.lit(0).alias("asks"), "row_id",
        channel(F.col("chat_page"), F.col("source")).alias("channel"))
    days = lines.where("phone is not null").select("phone", F.col("invoice_date").alias("day")).distinct().withColumn("asks", F.lit(1))
    so_far = Window.partitionBy("phone").orderBy("day", "asks", "row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = touches.unionByName(days, allowMissingColumns=True).select(
        "phone", F.col("day").alias("invoice_date"), "asks", F.first("channel", ignorenulls=True).over(so_far).alias("first_channel"),
        F.last("channel", ignorenulls=True).over(so_far).alias("last_channel")).where("asks = 1").drop("asks")
    unknown = F.lit(CHANNEL_WALK_IN)
    return lines.join(found, ["phone", "invoice_date"], "left").groupBy(
        F.coalesce("first_channel", unknown).alias("first_channel"), F.coalesce("last_channel", unknown).alias("last_channel")).agg(
        F.countDistinct("phone").alias("customers"), F.countDistinct("invoice_id").alias("invoices"), F.sum("revenue").alias("revenue"))


def retention_cohorts(lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per month of first purchase and calendar month after it: how many of those customers bought, and for how much. A
    month in which the cohort bought nothing gives zeros, unless sales data for it is missing."""
    bought = lines.where(F.col("phone").isNotNull() & (F.col("revenue") > 0) & (F.col("invoice_date") <= lit_date(s.as_of)))
    monthly = bought.groupBy("phone", F.trunc("invoice_date", "MM").alias("month")).agg(F.sum("revenue").alias("revenue"))
    firsts = monthly.groupBy("phone").agg(F.min("month").alias("cohort"))
    sales = monthly.join(firsts, "phone").groupBy("cohort", "month").agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    sizes = firsts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", F.trunc(lit_date(s.as_of), "MM"), F.expr("interval 1 month"))))
    rows = grid.join(sales, ["cohort", "month"], "left").where(
        F.col("buyers").isNotNull() | ~month_text(F.col("month")).isin(*s.known_gap_months))
    buyers = F.coalesce("buyers", F.lit(0))
    return rows.select(
        month_text(F.col("cohort")).alias("cohort_month"), F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size", buyers.alias("buyers"), F.coalesce("revenue", F.lit(0)).alias("revenue"),
        safe_ratio(buyers * 100, F.col("cohort_size"), 1).alias("retention_pct"))


def agent_performance(leads: DataFrame, master: DataFrame) -> DataFrame:
    """Per sales agent, what became of the leads that name them. A lead with several agents counts fully for each; one
    without any counts for ''. Spellings of a name that differ in case, spaces or accents are one agent."""
    names = F.transform(F.split(F.coalesce("agent", F.lit("")), ","), lambda n: slug(F.trim(n)))
    ids = F.array_distinct(F.filter(names, lambda x: x != ""))
    agents = leads.select(F.col("row_id").alias("lead_row_id"), F.explode(
        F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit("")))).alias("agent_id"))
    counts = {"leads": "f1_inbox", "with_phone": "f2_phone", "booked": "f3_booked", "buyers": "f4_ordered", "revenue": "revenue"}
    # One row per lead first, so that a lead's many invoice lines aren't repeated for each agent.
    per_lead = master.where("lead_row_id is not null").groupBy("lead_row_id").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    rows = per_lead.join(agents, "lead_row_id").groupBy("agent_id").agg(*[F.sum(name).alias(name) for name in counts])
    return rows.select("*", *[safe_ratio(F.col(c) * 100, F.col("leads"), 2).alias(f"{name}_pct")
                              for c, name in (("with_phone", "phone"), ("booked", "booked"), ("buyers", "close"))])


def monthly_kpi_change(master: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Per month: revenue, close rate, cost per buyer and return on ad spend, each with its change against the month before."""
    sales = master.where("invoice_date is not null").groupBy(month_text(F.col("invoice_date")).alias("month")).agg(F.sum("revenue").alias("revenue"))
    leads = master.where("lead_date is not null").groupBy(month_text(F.col("lead_date")).alias("month")).agg(
        F.sum("f1_inbox").alias("leads"), F.sum("f4_ordered").alias("buyers"), F.sum("revenue").alias("attributed_revenue"))
    spend = ad_spend.groupBy("month").agg(F.sum("spend").alias("spend"))
    rows = sales.join(leads, "month", "full").join(spend, "month", "left").na.fill(0)
    spent = F.col("spend") != 0
    rows = rows.select(
        "month", "revenue", "leads", "buyers", "attributed_revenue", "spend", safe_ratio(F.col("buyers") * 100, F.col("leads"), 2).alias("close_pct"),
        safe_ratio(F.col("spend"), F.col("buyers"), 0, spent).alias("cac"), safe_ratio(F.col("attributed_revenue"), F.col("spend"), 2).alias("roas"))
    digits = {"revenue": None, "close_pct": 2, "cac": 0, "roas": 2}
    after = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    before = rows.select(after.alias("month"), *[F.col(c).alias(f"_{c}") for c in digits])
    change = lambda c, n: F.col(c) - F.col(f"_{c}") if n is None else round_half_even(F.col(c) - F.col(f"_{c}"), n)
    return rows.join(before, "month", "left").select(*rows.columns, *[change(c, n).alias(f"{c}_change") for c, n in digits.items()])


def ad_performance(leads: DataFrame, master: DataFrame, ad_spend: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ad, its leads, buyers, revenue and spend since the start of the window. Leads and spend without an ad share the
    row of ''; ads with only leads or only spend stay."""
    per_lead = master.where("lead_date is not null").groupBy("lead_row_id").agg(
        F.sum("f1_inbox").alias("leads"), F.sum("f4_ordered").alias("buyers"), F.sum("revenue").alias("revenue"))
    ads = leads.select(F.col("row_id").alias("lead_row_id"), utrim(F.coalesce("ad_id", F.lit(""))).alias("ad_id"))
    won = per_lead.join(ads, "lead_row_id").groupBy("ad_id").agg(*[F.sum(c).alias(c) for c in ("leads", "buyers", "revenue")])
    spent = ad_spend.where(F.col("month") >= month_text(lit_date(s.window_start))).groupBy(utrim(F.col("ad_id")).alias("ad_id")).agg(
        F.sum("spend").alias("spend"))
    rows = won.join(spent, "ad_id", "full").na.fill(0)
    paid = F.col("spend") > 0
    return rows.select(
        "ad_id", "leads", "buyers", "revenue", "spend", safe_ratio(F.col("spend"), F.col("leads"), 0, paid).alias("cpl"),
        safe_ratio(F.col("spend"), F.col("buyers"), 0, paid).alias("cac"), safe_ratio(F.col("revenue"), F.col("spend"), 2).alias("roas"))


def backfill_invoice_phones(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """For each revenue line without a phone, the one phone that the same customer's other lines have.

    The phones are reduced to one row per customer, with whether the phone is a lead's, before lines are joined. Lines
    without a customer, which can be very many, take no part in the join."""
    customer = utrim(F.col("customer_id"))
    lines = lines.select("invoice_id", "item_code", "phone", "revenue", F.when(customer != "", customer).alias("customer"))
    leads = staged.where("phone is not null").select(F.col("phone").alias("phone_backfilled")).distinct().withColumn("has_lead", F.lit(True))
    known = lines.where("phone is not null and customer is not null").groupBy("customer").agg(
        F.min("phone").alias("least"), F.max("phone").alias("most"))
    known = known.select("customer", F.when(F.col("least") == F.col("most"), F.lit("filled")).otherwise(F.lit("ambiguous")).alias("outcome"),
                         F.when(F.col("least") == F.col("most"), F.col("least")).alias("phone_backfilled"))
    known = known.join(leads, "phone_backfilled", "left")
    missing = lines.where("phone is null")
    found = missing.where("customer is not null").join(known, "customer", "left")
    nobody = missing.where("customer is null").withColumn("outcome", F.lit("no_customer"))
    return found.unionByName(nobody, allowMissingColumns=True).select(
        "invoice_id", "item_code", F.coalesce("outcome", F.lit("not_found")).alias("outcome"), "phone_backfilled",
        F.coalesce("has_lead", F.lit(False)).alias("has_lead"), "revenue")
