"""Standardisation jobs: whole-table projections built from native column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import amount, appointment_date, label_key, parse_date, parse_month, with_phone
from leadflow.functions.dates import lit_date
from leadflow.functions.text import blank
from leadflow.settings import DEFAULT_SETTINGS, LEAD_FIELDS, Settings


def phone_values(raws: list[DataFrame]) -> DataFrame:
    """Distinct raw phone texts of several tables with their key and kind."""
    vals = None
    for df in raws:
        v = df.select(F.col("phone_raw").cast("string").alias("phone_raw"))
        vals = v if vals is None else vals.unionByName(v)
    return with_phone(vals.distinct())


def amount_values(raws: list[DataFrame]) -> DataFrame:
    vals = None
    for df in raws:
        v = df.select(df.columns[0]).toDF("raw")
        vals = v if vals is None else vals.unionByName(v)
    return vals.distinct().select("raw", amount(F.col("raw")).alias("amount"))


def with_lead_dates(df: DataFrame, s: Settings = DEFAULT_SETTINGS, raw_col: str = "lead_date_raw") -> DataFrame:
    """lead_date (blank -> default) and date_status ok / blank / unreadable / out_of_range."""
    raw = F.col(raw_col)
    df = df.withColumn("_parsed", parse_date(raw))
    parsed = F.col("_parsed")
    is_blank = blank(raw)
    lead_date = F.when(is_blank, lit_date(s.blank_lead_date)).otherwise(parsed)
    status = (
        F.when(is_blank, F.lit("blank"))
        .when(parsed.isNull(), F.lit("unreadable"))
        .when(~parsed.between(lit_date(s.valid_from), lit_date(s.valid_to)), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("lead_date", lead_date).withColumn("date_status", status).drop("_parsed")


def alias_table(aliases: DataFrame) -> DataFrame:
    """One right value per wrong key (any one when a key has several)."""
    return aliases.groupBy("wrong").agg(F.min("right").alias("right"))


def normalize_labels(df: DataFrame, aliases: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each ``columns`` input (value: source column) through the alias table into the
    output column (key). Unknown values are kept as typed; null stays null."""
    table = alias_table(aliases)
    for out_col, in_col in columns.items():
        t = table.select(F.col("wrong").alias(f"_w_{out_col}"), F.col("right").alias(f"_r_{out_col}"))
        df = (
            df.withColumn(f"_k_{out_col}", label_key(F.col(in_col)))
            .join(t, F.col(f"_k_{out_col}") == F.col(f"_w_{out_col}"), "left")
            .withColumn(out_col, F.coalesce(F.col(f"_r_{out_col}"), F.col(in_col)))
            .drop(f"_k_{out_col}", f"_w_{out_col}", f"_r_{out_col}")
        )
    return df


def stage_leads(lead_rows: DataFrame, aliases: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The lead sheet with phone key and kind, lead date and normalised source and group.

    Rows whose 17 business fields are all blank are dropped; phone-less leads stay. The typed
    ``source`` is kept as ``source_raw``."""
    any_filled = F.lit(False)
    for c in LEAD_FIELDS:
        any_filled = any_filled | ~blank(F.col(c))
    df = lead_rows.filter(any_filled)
    df = with_phone(df).withColumn("source_raw", F.col("source"))
    df = with_lead_dates(df, s)
    return normalize_labels(df, aliases, {"source": "source_raw", "product_group": "product_group_raw"})


def appointment_dates(staged: DataFrame) -> DataFrame:
    """Lead rows with a non-blank appointment cell, dated with year inference from the lead date."""
    return staged.filter(~blank(F.col("appointment_date_raw"))).withColumn(
        "appointment_date", appointment_date(F.col("appointment_date_raw"), F.col("lead_date"))
    )


def normalize_ad_spend(raw: DataFrame) -> DataFrame:
    """Hand-typed monthly spend as (month, channel, ad_id, spend) rows that can be joined."""
    df = raw.select(
        "row_id",
        parse_month(F.col("month_raw")).alias("month"),
        F.trim(F.col("channel")).alias("channel"),
        F.coalesce(F.trim(F.col("ad_id")), F.lit("")).alias("ad_id"),
        amount(F.col("spend_raw")).alias("spend"),
    )
    return df.filter(F.col("month").isNotNull() & F.col("channel").isNotNull()
                     & (F.col("channel") != F.lit("")) & (F.col("spend") > 0))


def split_analysis_window(leads: DataFrame, lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tag leads in or out of the window, and lines in-window keyed, in-window phone-less or prior."""
    start = lit_date(s.window_start)
    lead_part = F.when(F.col("lead_date") >= start, F.lit("in_window")).otherwise(F.lit("dropped"))
    line_part = (
        F.when((F.col("invoice_date") >= start) & F.col("phone").isNotNull(), F.lit("in_window"))
        .when(F.col("invoice_date") >= start, F.lit("in_window_no_phone"))
        .otherwise(F.lit("prior_history"))
    )
    a = leads.select(F.lit("lead").alias("kind"), F.col("row_id").cast("string").alias("ref"),
                     lead_part.alias("part"))
    b = lines.select(F.lit("line").alias("kind"),
                     F.concat_ws("|", F.col("invoice_id"), F.col("item_code")).alias("ref"),
                     line_part.alias("part"))
    return a.unionByName(b)
