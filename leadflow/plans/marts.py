"""Mart reports over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import customers as C
from leadflow.operators import forecast
from leadflow.operators import marts as M
from leadflow.operators import scoring
from leadflow.plans.workspace import workspace_for


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paying phone over all history."""
    return workspace_for(spark, data_dir).customers


def entry_offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-offer buyers with cross-sell and upsell follow-up."""
    return workspace_for(spark, data_dir).offers


def daily_channel_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel counts by lead day and revenue by invoice day, per channel."""
    return workspace_for(spark, data_dir).daily


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts reshaped to one row per funnel stage."""
    return M.funnel_daily(workspace_for(spark, data_dir).daily)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead month and channel: funnel, revenue, spend and efficiency ratios."""
    w = workspace_for(spark, data_dir)
    return M.channel_performance(w.master, w.ad_spend, w.customers)


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and per-channel KPI rows."""
    w = workspace_for(spark, data_dir)
    return M.kpi_scorecard(w.master, w.ad_spend, w.customers, w.offers)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four funnel stages with conversion."""
    return M.funnel_conversion(workspace_for(spark, data_dir).master)


def clv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by the lifetime value of their customers."""
    return M.clv_by_channel(workspace_for(spark, data_dir).customers)


def entry_offer_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-offer outcomes per offered service."""
    return M.entry_offer_by_service(workspace_for(spark, data_dir).offers)


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share per channel and per segment."""
    return M.revenue_attribution(workspace_for(spark, data_dir).master)


def revenue_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window, attributed, lifetime and closed-month revenue side by side."""
    w = workspace_for(spark, data_dir)
    return M.revenue_scopes(w.master, w.customers, w.revenue_lines, w.s)


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, buyers and revenue per product class."""
    return M.product_demand(workspace_for(spark, data_dir).master)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV by first-purchase month and offer upsell by offer month."""
    w = workspace_for(spark, data_dir)
    return M.cohort_summary(w.customers, w.offers, w.s)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the channels of the first and the last lead before each purchase."""
    w = workspace_for(spark, data_dir)
    return C.last_touch_attribution(w.staged_leads, w.revenue_lines, w.s)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month."""
    w = workspace_for(spark, data_dir)
    return C.retention_cohorts(w.revenue_lines, w.s)


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones, bookings, buyers and revenue of each sales agent's leads."""
    w = workspace_for(spark, data_dir)
    return C.agent_performance(w.raw("lead_rows"), w.master)


def monthly_kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly budget figures and how they moved."""
    w = workspace_for(spark, data_dir)
    return C.monthly_kpi_change(w.master, w.ad_spend)


def ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ads bring buyers and which only cost money."""
    w = workspace_for(spark, data_dir)
    return C.ad_performance(w.raw("lead_rows"), w.master, w.ad_spend, w.s)


def backfill_invoice_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones missing on invoices, recovered from the same customer's other invoices."""
    w = workspace_for(spark, data_dir)
    return C.backfill_invoice_phones(w.revenue_lines, w.staged_leads)


def revenue_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Revenue to expect on each of the next 30 days, with a range to plan by."""
    w = workspace_for(spark, data_dir)
    return forecast.revenue_forecast(w.revenue_lines, as_of, w.s)


def lead_scoring(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Leads to follow up first, by their chance of buying in the next 30 days."""
    w = workspace_for(spark, data_dir)
    return scoring.lead_scoring(w.staged_leads, w.revenue_lines, as_of, w.s)
