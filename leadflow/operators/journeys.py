"""Customer journeys: first-touch leads, appointments and invoice lines joined on the phone.

Skew: one phone (the front desk's, used for walk-ins) can carry a large share of all invoice
lines. Nothing here partitions a window by phone over lines. Per-phone facts are aggregates
(map-side combined), and lines meet them through a left join whose small side is one row per
phone, which AQE can broadcast or split around a hot key. The three-way full outer join is
rewritten as "lines left-join phones" plus "phones without lines", since Spark cannot split a
skewed partition of a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import rules
from leadflow.functions.dates import lit_date
from leadflow.functions.phones import kind_of_key, with_phone
from leadflow.operators.common import empty_last, first_by
from leadflow.operators.standardize import appointment_dates
from leadflow.functions.dates import parse_date
from leadflow.settings import CHANNEL_OTHER, CHANNEL_WALK_IN, DEFAULT_SETTINGS, Settings

LEAD_ATTRS = ("row_id", "lead_date", "source", "chat_page", "interest", "product_group")

MASTER_COLUMNS = (
    "phone", "phone_kind", "lead_row_id", "lead_date", "appointment_date", "invoice_id", "item_code",
    "invoice_date", "revenue", "segment", "channel", "product", "product_group", "is_entry_offer",
    "days_to_order", "bought_before_window", "f1_inbox", "f2_phone", "f3_booked", "f4_ordered",
    "walkin_order", "lead_count",
)


def first_touch_leads(staged: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each phone's earliest in-window lead by (lead_date, row_id); phone-less leads never merge."""
    eligible = staged.filter(F.col("phone").isNotNull() & (F.col("lead_date") >= lit_date(s.window_start)))
    return first_by(eligible, ["phone"], ["lead_date", "row_id"], list(LEAD_ATTRS))


def first_appointments(staged: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per phone that ever booked: the earliest readable appointment date (null if none is readable).
    No date window applies."""
    from_leads = appointment_dates(staged.filter(F.col("phone").isNotNull())).select("phone", "appointment_date")
    from_bookings = with_phone(bookings).select(
        "phone", parse_date(F.col("appointment_date_raw")).alias("appointment_date")).filter(F.col("phone").isNotNull())
    return from_leads.unionByName(from_bookings).groupBy("phone").agg(
        F.min("appointment_date").alias("appointment_date"))


def in_window_lines(lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return lines.filter(F.col("invoice_date") >= lit_date(s.window_start))


def purchase_facts(lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per phone with invoice lines: ``first_line``, the key of its first in-window line in funnel order (null without
    one), and whether it ``bought_before_window``."""
    start = lit_date(s.window_start)
    key = F.struct("invoice_date", "invoice_id", "item_code")
    return lines.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min(F.when(F.col("invoice_date") >= start, key)).alias("first_line"),
        F.coalesce(F.max(F.col("invoice_date") < start), F.lit(False)).alias("bought_before_window"))


def join_journeys(first_touch: DataFrame, appointments: DataFrame, lines: DataFrame,
                  s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per in-window line with a phone, plus one row per phone with a lead or appointment
    but no such line. All that is known of a phone is gathered in one row first, so lines are joined once."""
    ft = first_touch.select("phone", *[F.col(c).alias("lead_row_id" if c == "row_id" else c) for c in LEAD_ATTRS],
                            F.lit(True).alias("has_lead"))
    ap = appointments.select("phone", "appointment_date", F.lit(True).alias("has_appointment"))
    phones = ft.join(ap, "phone", "full").join(purchase_facts(lines, s), "phone", "full")
    keyed_lines = in_window_lines(lines, s).filter(F.col("phone").isNotNull()).select(
        "phone", "invoice_id", "item_code", "invoice_date", "revenue", "item_name")
    with_lines = keyed_lines.join(phones, "phone", "left")
    without_lines = phones.filter("first_line IS NULL AND (has_lead OR has_appointment)")
    out = with_lines.unionByName(without_lines, allowMissingColumns=True)
    no = F.lit(False)
    return out.withColumns({
        "has_lead": F.coalesce("has_lead", no), "has_appointment": F.coalesce("has_appointment", no),
        "has_invoice": F.col("invoice_id").isNotNull(), "bought_before_window": F.coalesce("bought_before_window", no)})


def days_to_order(invoice_date, lead_date):
    d = F.datediff(invoice_date, lead_date).cast("double")
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def build_master(staged: DataFrame, lines: DataFrame, journeys: DataFrame,
                 s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The journey table: journeys, phone-less in-window leads and phone-less in-window lines, with
    segment, channel, product, flags and revenue. All in-window revenue is conserved.

    Internal columns (``source``, ``is_first``…) are kept for the marts; ``MASTER_COLUMNS`` is the
    published shape.
    """
    start = lit_date(s.window_start)
    line_key = F.struct("invoice_date", "invoice_id", "item_code")
    # A phone without in-window lines has a single row, which is therefore its first.
    j = journeys.withColumns({
        "phone_kind": kind_of_key(F.col("phone")), "_lead_row": F.lit(False), "_walk_in_first": F.lit(False),
        "is_first": F.col("invoice_id").isNull() | F.coalesce(line_key == F.col("first_line"), F.lit(False))}).drop("first_line")
    no_phone_leads = staged.filter(F.col("phone").isNull() & (F.col("lead_date") >= start)).select(
        "phone_kind", F.col("row_id").alias("lead_row_id"),
        "lead_date", "source", "chat_page", "interest", "product_group",
        F.lit(True).alias("has_lead"), F.lit(False).alias("has_invoice"),
        F.lit(True).alias("_lead_row"), F.lit(False).alias("_walk_in_first"),
    )
    no_phone_lines = in_window_lines(lines, s).filter(F.col("phone").isNull()).select(
        F.lit("empty").alias("phone_kind"), "invoice_id", "item_code", "invoice_date", "revenue", "item_name",
        F.lit(False).alias("has_lead"), F.col("invoice_id").isNotNull().alias("has_invoice"), F.lit(False).alias("_lead_row"),
    )
    # A walk-in order without a phone counts once per invoice, on its first line.
    invoice_firsts = no_phone_lines.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.min(F.struct(empty_last(F.col("item_code")).alias("e"), F.col("item_code").alias("c"))).alias("_f")
    ).select("invoice_id", F.col("_f.c").alias("item_code"), F.lit(True).alias("_walk_in_first"))
    no_phone_lines = no_phone_lines.join(invoice_firsts, ["invoice_id", "item_code"], "left").withColumn(
        "_walk_in_first", F.coalesce("_walk_in_first", F.lit(False)))

    # Rows without a phone come last: no join above meets them under a null key.
    no_phone = no_phone_leads.unionByName(no_phone_lines, allowMissingColumns=True).withColumns({
        "phone": F.lit(None).cast("string"), "has_appointment": F.lit(False), "bought_before_window": F.lit(False),
        "is_first": F.lit(False)})
    m = j.unionByName(no_phone, allowMissingColumns=True)
    m = m.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("bigint")))

    has_phone = F.col("phone").isNotNull()
    lead, appt, inv = F.col("has_lead"), F.col("has_appointment"), F.col("has_invoice")
    seg = rules.segment(has_phone, lead, appt, inv, F.col("_lead_row"))
    m = m.withColumn("segment", seg)

    def flag(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    first = F.col("is_first")
    lead_row = F.col("_lead_row")
    m = (
        m.withColumn("f1_inbox", flag((first & lead) | lead_row))
        .withColumn("f2_phone", flag(first & lead))
        .withColumn("f3_booked", flag(first & lead & appt))
        .withColumn("f4_ordered", flag(first & lead & inv))
        .withColumn("walkin_order", flag((first & inv & ~lead) | F.col("_walk_in_first")))
        .withColumn("lead_count", flag(first | lead_row))
    )
    channel = (
        F.when(lead, rules.channel(F.col("chat_page"), F.col("source")))
        .when(F.col("segment") == 1, F.lit(CHANNEL_WALK_IN))
        .otherwise(F.lit(CHANNEL_OTHER))
    )
    return m.select(
        "phone", "phone_kind", "lead_row_id", "lead_date", "appointment_date", "invoice_id", "item_code",
        "invoice_date", "revenue", "segment", channel.alias("channel"),
        rules.product(F.col("item_name"), F.col("interest")).alias("product"),
        rules.product_group(F.col("product_group"), F.col("item_name")).alias("product_group"),
        rules.entry_offer(F.col("item_name"), s.entry_offer_pattern).alias("is_entry_offer"),
        F.when(F.col("invoice_date").isNotNull() & F.col("lead_date").isNotNull(),
               days_to_order(F.col("invoice_date"), F.col("lead_date"))).alias("days_to_order"),
        "bought_before_window",
        "f1_inbox", "f2_phone", "f3_booked", "f4_ordered", "walkin_order", "lead_count",
        # internal columns for marts
        "is_first", "has_lead", "has_appointment", "has_invoice", "source", "item_name",
    )


def publishable_master(master: DataFrame) -> DataFrame:
    return master.select(*MASTER_COLUMNS)


def with_backfilled_phones(staged: DataFrame, backfill: DataFrame) -> DataFrame:
    """Replace a lead's null phone by its backfilled phone (and kind) when the backfill filled it."""
    filled = backfill.filter(F.col("outcome") == "filled").select("row_id", F.col("phone_backfilled").alias("_pb"))
    out = staged.join(filled, "row_id", "left")
    return out.withColumn("phone", F.coalesce(F.col("phone"), F.col("_pb"))).withColumn(
        "phone_kind", F.when(F.col("_pb").isNotNull(), kind_of_key(F.col("_pb"))).otherwise(F.col("phone_kind"))
    ).drop("_pb")
