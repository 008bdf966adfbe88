"""Published marts over the journey table and the revenue lines.

Ratios are ratios of sums, rounded half to even, and null (never NaN or 0) when not computable.
Every grouping is an aggregate with map-side combining; the only global ordering is the CLV rank,
done by ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import label_key, month_text, round_half_even, safe_ratio
from leadflow.functions import rules
from leadflow.functions.dates import lit_date
from leadflow.operators.ranking import global_rank
from leadflow.settings import DEFAULT_SETTINGS, FUNNEL_STAGES, KPI_TOTAL_SCOPE, Settings


def _zero():
    return F.lit(0).cast("bigint")


def _sum_long(c: str):
    return F.coalesce(F.sum(c), _zero()).cast("bigint")


def paying_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("phone").isNotNull() & (F.col("revenue") > 0))


def clv_tiers(customers: DataFrame) -> DataFrame:
    """low if 3r <= n, mid if 3r <= 2n, else high; r by revenue ascending, ties by phone."""
    ranked = global_rank(customers.select("phone", "revenue"), ["revenue", "phone"], rank_col="_r", total_col="_n")
    tier = (F.when(F.col("_r") * 3 <= F.col("_n"), F.lit("low"))
            .when(F.col("_r") * 3 <= F.col("_n") * 2, F.lit("mid")).otherwise(F.lit("high")))
    return ranked.select("phone", tier.alias("clv_tier"))


def customer_lifetime_value(lines: DataFrame, master: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every paying phone over all history, with its first master row's channel, segment, source.

    An invoice has its revenue on one line (see ``allocate_invoice_revenue``), so paying lines are counted as invoices:
    telling distinct ones apart would shuffle every line twice."""
    pay = paying_lines(lines)
    agg = pay.groupBy("phone").agg(
        _sum_long("revenue").alias("revenue"),
        F.count("invoice_id").alias("invoices"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.min(F.struct("invoice_date", "invoice_id", "item_code", "item_name")).alias("_fl"),
    )
    first_rows = master.filter(F.col("phone").isNotNull() & F.col("is_first")).select(
        "phone", "channel", "segment", F.when(F.col("has_lead"), F.col("source")).alias("source"))
    c = agg.join(first_rows, "phone", "left")
    c = c.select(
        "phone", "revenue", "invoices", "first_purchase", "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("tenure_days"),
        (F.col("invoices") > 1).alias("is_repeat"),
        (F.col("first_purchase") < lit_date(s.window_start)).alias("bought_before_window"),
        month_text(F.col("first_purchase")).alias("cohort_month"),
        round_half_even(F.col("revenue") / F.col("invoices"), 0).cast("bigint").alias("avg_order"),
        F.col("_fl.item_name").alias("first_item"),
        rules.entry_offer(F.col("_fl.item_name"), s.entry_offer_pattern).alias("entered_by_offer"),
        "channel", "segment", "source",
    )
    return c.join(clv_tiers(c), "phone", "left")


def entry_offer_funnel(lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per entry-offer buyer: the first offer, same-day cross-sell and later upsells (30/60/90 days;
    upsell revenue has no cap)."""
    pay = paying_lines(lines).withColumn("_offer", rules.entry_offer(F.col("item_name"), s.entry_offer_pattern))
    anchors = pay.filter("_offer").groupBy("phone").agg(
        F.min(F.struct("invoice_date", "invoice_id", "item_code", "item_name", "revenue")).alias("_a")
    ).select("phone", F.col("_a.invoice_date").alias("offer_date"), F.col("_a.item_name").alias("offer_item"),
             F.col("_a.revenue").alias("offer_revenue"))
    # One row per phone and day before the join, so that a phone with very many lines stays small in it.
    days = pay.filter(~F.col("_offer")).groupBy("phone", "invoice_date").agg(
        F.sum("revenue").alias("revenue"), F.min(F.struct("invoice_id", "item_code", "item_name")).alias("_i")).select(
        "phone", "invoice_date", "revenue", "_i.*")
    others = days.join(anchors.select("phone", "offer_date"), "phone").withColumn(
        "_gap", F.datediff("invoice_date", "offer_date")).filter(F.col("_gap") >= 0)
    up = F.col("_gap") >= 1
    agg = others.groupBy("phone").agg(
        F.bool_or(F.col("_gap") == 0).alias("cross_sell"),
        F.sum(F.when(F.col("_gap") == 0, F.col("revenue"))).alias("cross_sell_revenue"),
        F.bool_or(up & (F.col("_gap") <= 30)).alias("upsell_30d"),
        F.bool_or(up & (F.col("_gap") <= 60)).alias("upsell_60d"),
        F.bool_or(up & (F.col("_gap") <= 90)).alias("upsell_90d"),
        F.sum(F.when(up, F.col("revenue"))).alias("upsell_revenue"),
        F.min(F.when(up, F.struct("invoice_date", "invoice_id", "item_code", "item_name", "_gap"))).alias("_u"),
    )
    out = anchors.join(agg, "phone", "left")
    false = F.lit(False)
    return out.select(
        "phone", "offer_date", "offer_item", "offer_revenue",
        F.coalesce("cross_sell", false).alias("cross_sell"),
        F.coalesce(F.col("cross_sell_revenue"), _zero()).cast("bigint").alias("cross_sell_revenue"),
        F.coalesce("upsell_30d", false).alias("upsell_30d"),
        F.coalesce("upsell_60d", false).alias("upsell_60d"),
        F.coalesce("upsell_90d", false).alias("upsell_90d"),
        F.coalesce(F.col("upsell_revenue"), _zero()).cast("bigint").alias("upsell_revenue"),
        F.col("_u._gap").cast("int").alias("days_to_upsell"),
        F.col("_u.item_name").alias("first_upsell_item"),
    )


def daily_channel_facts(master: DataFrame) -> DataFrame:
    """Funnel counts by lead day and revenue by invoice day, per channel; a missing side is 0."""
    lead_side = master.filter(F.col("lead_date").isNotNull()).groupBy(
        F.col("lead_date").alias("day"), "channel").agg(
        *[_sum_long(col).alias(name) for name, col in
          (("leads", "f1_inbox"), ("with_phone", "f2_phone"), ("booked", "f3_booked"), ("buyers", "f4_ordered"))])
    inv_side = master.filter(F.col("invoice_date").isNotNull()).groupBy(
        F.col("invoice_date").alias("day"), "channel").agg(
        _sum_long("revenue").alias("revenue"), F.countDistinct("invoice_id").alias("invoices"))
    out = lead_side.join(inv_side, ["day", "channel"], "full")
    return out.select("day", "channel", *[F.coalesce(F.col(c), _zero()).alias(c) for c in
                                          ("leads", "with_phone", "booked", "buyers", "revenue", "invoices")])


def funnel_daily(daily: DataFrame) -> DataFrame:
    """Four rows per (day, channel): one per funnel stage, zero counts kept."""
    src = {"f1_inbox": "leads", "f2_phone": "with_phone", "f3_booked": "booked", "f4_ordered": "buyers"}
    missing = [c for c in src.values() if c not in daily.columns]
    if missing:
        raise ValueError(f"daily facts lack columns {missing}")
    stages = F.array(*[F.struct(F.lit(label).alias("stage"), F.lit(order).alias("stage_order"),
                                F.col(src[flag]).cast("bigint").alias("people"))
                       for order, label, flag in FUNNEL_STAGES])
    return daily.select("day", "channel", F.explode(stages).alias("_s")).select(
        "day", "channel", "_s.stage", "_s.stage_order", "_s.people")


def spend_by_month_channel(spend: DataFrame) -> DataFrame:
    return spend.groupBy("month", label_key(F.col("channel")).alias("_ckey")).agg(_sum_long("spend").alias("spend"))


def _channel_clv(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        round_half_even(F.avg("revenue"), 0).alias("channel_clv"))


def channel_performance(master: DataFrame, spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Per lead month and channel: funnel, attributed revenue (to the lead's month), spend, CPL, CAC,
    ROAS, close rate and channel CLV against CAC. Spend without leads is dropped."""
    lead_side = master.filter(F.col("lead_date").isNotNull()).groupBy(
        month_text(F.col("lead_date")).alias("month"), "channel").agg(
        _sum_long("f1_inbox").alias("leads"), _sum_long("f2_phone").alias("with_phone"),
        _sum_long("f3_booked").alias("booked"), _sum_long("f4_ordered").alias("buyers"),
        _sum_long("revenue").alias("revenue"))
    sp = spend_by_month_channel(spend)
    out = lead_side.withColumn("_ckey", label_key(F.col("channel"))).join(sp, ["month", "_ckey"], "left").join(
        _channel_clv(customers), "channel", "left")
    spend_col = F.coalesce(F.col("spend"), _zero())
    has_spend = spend_col > 0
    cac = safe_ratio(spend_col, F.col("buyers"), 0, has_spend)
    return out.select(
        "month", "channel", "leads", "with_phone", "booked", "buyers", "revenue", spend_col.alias("spend"),
        safe_ratio(spend_col, F.col("leads"), 0, has_spend).alias("cpl"),
        cac.alias("cac"),
        safe_ratio(F.col("revenue"), spend_col, 2, has_spend).alias("roas"),
        safe_ratio(F.col("buyers") * 100, F.col("leads"), 2).alias("close_pct"),
        F.col("channel_clv").cast("double").alias("channel_clv"),
        safe_ratio(F.col("channel_clv"), cac, 2, has_spend).alias("clv_to_cac"),
    )


def kpi_scorecard(master: DataFrame, spend: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Total row ('TỔNG') and one row per lead-side channel, as ratios of sums.

    The total row comes from global aggregates (one row each, even on empty input); channel rows
    from one grouped aggregate. Spend, CLV and offer metrics are joined per scope.
    """
    has_date = F.col("lead_date").isNotNull()

    def counts(cond):
        pick = (lambda c: F.when(cond, F.col(c))) if cond is not None else F.col
        return [F.coalesce(F.sum(pick(c)), _zero()).cast("bigint").alias(n) for n, c in
                (("leads", "f1_inbox"), ("with_phone", "f2_phone"), ("booked", "f3_booked"),
                 ("buyers", "f4_ordered"), ("attributed_revenue", "revenue"))]

    one = F.lit(1).alias("_g")
    total = (
        master.agg(*counts(has_date), _sum_long("revenue").alias("total_revenue"), one)
        .join(spend.agg(_sum_long("spend").alias("spend"), one), "_g")
        .join(customers.agg(F.avg("revenue").alias("_clv"), F.avg(F.col("is_repeat").cast("double")).alias("_rep"),
                            one), "_g")
        .join(offers.agg(F.count(F.lit(1)).alias("offer_buyers"),
                         F.avg(F.col("cross_sell").cast("double")).alias("_xs"),
                         F.avg(F.col("upsell_90d").cast("double")).alias("_u90"), one), "_g")
        .withColumn("scope", F.lit(KPI_TOTAL_SCOPE))
    )
    ch_spend = spend.groupBy(label_key(F.col("channel")).alias("_ckey")).agg(_sum_long("spend").alias("spend"))
    ch_cust = customers.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.avg("revenue").alias("_clv"), F.avg(F.col("is_repeat").cast("double")).alias("_rep"))
    channels = (
        master.filter(has_date).groupBy("channel").agg(*counts(None))
        .withColumn("_ckey", label_key(F.col("channel")))
        .join(ch_spend, "_ckey", "left")
        .join(ch_cust, "channel", "left")
        .select(F.col("channel").alias("scope"), "leads", "with_phone", "booked", "buyers", "attributed_revenue",
                F.coalesce(F.col("spend"), _zero()).alias("spend"), "_clv", "_rep", F.lit(0).alias("_g"))
    )
    out = total.unionByName(channels, allowMissingColumns=True)
    leads = F.col("leads")
    has_spend = F.col("spend") > 0
    is_total = F.col("_g") == 1
    return out.select(
        "scope", "leads", "with_phone", "booked", "buyers",
        safe_ratio(F.col("with_phone") * 100, leads, 2).alias("phone_pct"),
        safe_ratio(F.col("booked") * 100, leads, 2).alias("booked_pct"),
        safe_ratio(F.col("buyers") * 100, leads, 2).alias("close_pct"),
        "attributed_revenue", F.col("total_revenue").cast("bigint").alias("total_revenue"),
        F.col("spend").cast("bigint").alias("spend"),
        safe_ratio(F.col("spend"), leads, 0, has_spend).alias("cpl"),
        safe_ratio(F.col("spend"), F.col("buyers"), 0, has_spend).alias("cac"),
        safe_ratio(F.col("attributed_revenue"), F.col("spend"), 2, has_spend).alias("roas"),
        round_half_even(F.col("_clv"), 0).alias("avg_clv"),
        round_half_even(F.col("_rep") * 100, 2).alias("repeat_pct"),
        F.when(is_total, F.col("offer_buyers")).cast("bigint").alias("offer_buyers"),
        F.when(is_total & (F.col("offer_buyers") > 0), round_half_even(F.col("_xs") * 100, 2)).alias("cross_sell_pct"),
        F.when(is_total & (F.col("offer_buyers") > 0), round_half_even(F.col("_u90") * 100, 2)).alias("upsell_90d_pct"),
        F.col("_g").alias("_order"),
    ).orderBy(F.col("_order").desc(), F.col("attributed_revenue").desc(), F.col("scope")).drop("_order")


def funnel_conversion(master: DataFrame) -> DataFrame:
    """Four stage rows with people, step conversion, close rate and revenue/invoice totals."""
    tot = master.agg(
        *[_sum_long(flag).alias(f"s{order}") for order, _, flag in FUNNEL_STAGES],
        _sum_long("revenue").alias("revenue"), F.countDistinct("invoice_id").alias("invoices"))
    rows = F.array(*[F.struct(F.lit(order).alias("stage_order"), F.lit(label).alias("stage"),
                              F.col(f"s{order}").alias("people"),
                              (F.col(f"s{order - 1}") if order > 1 else F.lit(None).cast("bigint")).alias("prev"))
                     for order, label, _ in FUNNEL_STAGES])
    out = tot.select(F.explode(rows).alias("_r"), "revenue", "invoices", "s1", "s4")
    return out.select(
        F.col("_r.stage_order").cast("int").alias("stage_order"), F.col("_r.stage").alias("stage"),
        F.col("_r.people").alias("people"),
        safe_ratio(F.col("_r.people") * 100, F.col("_r.prev"), 1).alias("pct_of_previous"),
        safe_ratio(F.col("s4") * 100, F.col("s1"), 1).alias("close_rate"),
        "revenue", "invoices",
    )


def clv_by_channel(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"), _sum_long("revenue").alias("revenue"),
        F.avg("revenue").alias("mean_clv")).orderBy(F.col("mean_clv").desc(), "channel")


def entry_offer_by_service(offers: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    g = offers.groupBy("offer_item").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("cross_sell").alias("cross_sells"),
        F.count_if("upsell_90d").alias("upsells_90d"), F.avg("days_to_upsell").alias("mean_days_to_upsell"))
    return g.select(
        "offer_item", "buyers", "cross_sells", "upsells_90d",
        safe_ratio(F.col("upsells_90d") * 100, F.col("buyers"), 1).alias("upsell_90d_pct"),
        "mean_days_to_upsell", (F.col("buyers") >= s.offer_rank_min_buyers).alias("rankable"),
    ).orderBy(F.col("buyers").desc(), "offer_item")


def revenue_attribution(master: DataFrame) -> DataFrame:
    """Revenue and share per channel and per segment; one pass with grouping sets."""
    g = master.groupingSets([["channel"], ["segment"]], "channel", "segment").agg(
        _sum_long("revenue").alias("revenue"), F.grouping("channel").alias("_gc"))
    total = master.agg(_sum_long("revenue").alias("_total"), F.lit(1).alias("_one"))
    out = g.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return out.select(
        F.when(F.col("_gc") == 0, F.lit("channel")).otherwise(F.lit("segment")).alias("dimension"),
        F.when(F.col("_gc") == 0, F.col("channel")).otherwise(F.col("segment").cast("string")).alias("value"),
        "revenue", safe_ratio(F.col("revenue") * 100, F.col("_total"), 2).alias("share_pct"),
    )


def revenue_scopes(master: DataFrame, customers: DataFrame, lines: DataFrame,
                   s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    closed_end = F.trunc(lit_date(s.as_of), "MM")
    a = master.agg(F.lit("in_window").alias("scope"), _sum_long("revenue").alias("revenue"))
    b = master.filter(F.col("lead_date").isNotNull()).agg(F.lit("attributed").alias("scope"),
                                                          _sum_long("revenue").alias("revenue"))
    c = customers.agg(F.lit("customer_lifetime").alias("scope"), _sum_long("revenue").alias("revenue"))
    d = lines.filter((F.col("invoice_date") >= lit_date(s.window_start)) & (F.col("invoice_date") < closed_end)).agg(
        F.lit("closed_months").alias("scope"), _sum_long("revenue").alias("revenue"))
    return a.unionByName(b).unionByName(c).unionByName(d)


def product_demand(master: DataFrame) -> DataFrame:
    return master.groupBy("product").agg(_sum_long("f1_inbox").alias("leads"), _sum_long("f4_ordered").alias("buyers"),
                                         _sum_long("revenue").alias("revenue"))


def cohort_summary(customers: DataFrame, offers: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    c = customers.groupBy(F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).alias("customers"), _sum_long("revenue").alias("revenue"),
        F.count_if("is_repeat").alias("repeat_customers"))
    o = offers.groupBy(month_text(F.col("offer_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("offer_buyers"), F.count_if("upsell_90d").alias("upsells_90d"))
    out = c.join(o, "month", "full")
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    return out.select(
        "month", *[F.coalesce(F.col(x), _zero()).alias(x) for x in ("customers", "revenue", "repeat_customers",
                                                               "offer_buyers", "upsells_90d")],
        safe_ratio(F.col("upsells_90d") * 100, F.col("offer_buyers"), 1).alias("upsell_90d_pct"),
        (F.datediff(lit_date(s.as_of), first_day) < s.cohort_mature_days).alias("immature"),
    )
