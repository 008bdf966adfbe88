"""Journey reports: revenue lines, first touches, appointments, journeys and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import contacts as C
from leadflow.operators import journeys as J
from leadflow.operators import marts as M
from leadflow.plans.workspace import workspace_for


def allocate_invoice_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored invoice lines with phone, date and revenue placed once per invoice."""
    return workspace_for(spark, data_dir).revenue_lines.select(
        "invoice_id", "item_code", "phone", "customer_id", "invoice_date", "item_name", "revenue")


def first_touch_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's earliest in-window lead."""
    return workspace_for(spark, data_dir).first_touch.select(
        "phone", "row_id", "lead_date", "source", "chat_page", "interest", "product_group")


def first_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone that ever booked, its earliest readable appointment date."""
    return workspace_for(spark, data_dir).appointments


def join_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch leads, appointments and in-window lines joined on the phone."""
    return workspace_for(spark, data_dir).journeys.select(
        "phone", "lead_row_id", "lead_date", "appointment_date", "invoice_id", "item_code", "invoice_date",
        "revenue", "has_lead", "has_appointment", "has_invoice")


def days_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from lead to purchase per journey row (negative clamped to 0, null without both dates)."""
    j = workspace_for(spark, data_dir).journeys
    d = F.when(F.col("invoice_date").isNotNull() & F.col("lead_date").isNotNull(),
               J.days_to_order(F.col("invoice_date"), F.col("lead_date")))
    return j.select("phone", "invoice_id", "item_code", d.alias("days_to_order"))


def flag_prior_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey rows whose phone bought before the analysis window."""
    return workspace_for(spark, data_dir).journeys.select("phone", "invoice_id", "item_code", "bought_before_window")


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journey table every mart and check reads."""
    return J.publishable_master(workspace_for(spark, data_dir).master)


def funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive funnel flags per journey row."""
    return workspace_for(spark, data_dir).master.select(
        "phone", "lead_row_id", "invoice_id", "item_code", "f1_inbox", "f2_phone", "f3_booked", "f4_ordered",
        "walkin_order", "lead_count")


def clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, mid and high lifetime-value thirds by exact rank."""
    return M.clv_tiers(workspace_for(spark, data_dir).customers)


def backfill_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of filling each phone-less lead from chat contacts by unique exact name."""
    return workspace_for(spark, data_dir).backfill


def backfill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a phone backfill run."""
    w = workspace_for(spark, data_dir)
    return C.backfill_stats(w.staged_leads, w.raw("chat_contacts"), w.backfill)


def backfilled_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journey table rebuilt after the phone backfill (bookings follow the filled phone)."""
    return workspace_for(spark, data_dir).backfilled_master.select(
        "phone", "lead_row_id", "invoice_id", "item_code", "segment", "channel", "revenue", "f1_inbox", "f2_phone",
        "f3_booked", "f4_ordered")
