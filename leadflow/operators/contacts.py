"""Chat-contact ingest and phone backfill.

Contacts arrive in weekly batches (by ``loaded_on``); the store keeps the first row per usable
phone over batches in date order, an unreadable batch date last. As with invoices, "append if
unseen" over an ordered sequence is the minimum per key, a plain aggregate.

Backfill fills a phone-less lead from a contact only on an exact, unambiguous name match: the
name key must be unique among phone-less leads and among contact rows. Fuzzy matching is refused
on purpose: a wrong phone is worse than none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import name_key, round_half_even, with_phone
from leadflow.functions.text import utrim
from leadflow.operators.common import first_by

STORE_SCHEMA = "phone string, row_id long, customer_name string, page string, contact_date string, loaded_on date"


def with_contact_batches(contacts: DataFrame) -> DataFrame:
    loaded = F.try_to_date(utrim(F.col("loaded_on")), "d/M/yyyy")
    return with_phone(contacts, kind="_kind").drop("_kind").withColumn("loaded_date", loaded)


def contact_store(contacts: DataFrame) -> DataFrame:
    """One row per usable phone: the first row by (batch date, unreadable last; row_id)."""
    c = with_contact_batches(contacts).filter(F.col("phone").isNotNull())
    first = first_by(c, ["phone"], [F.col("loaded_date").isNull(), "loaded_date", "row_id"],
                     ["row_id", "customer_name", "page", "contact_date", "loaded_date"])
    return first.select("phone", "row_id", "customer_name", "page", "contact_date",
                        F.col("loaded_date").alias("loaded_on"))


def append_contacts_report(contacts: DataFrame, store: DataFrame) -> DataFrame:
    """Per batch: phones added to the store and usable rows skipped as already seen."""
    c = with_contact_batches(contacts)
    batches = c.groupBy("loaded_date").agg(F.count("phone").alias("_usable"))
    added = store.groupBy(F.col("loaded_on").alias("loaded_date")).agg(F.count(F.lit(1)).alias("added"))
    out = batches.join(added, batches["loaded_date"].eqNullSafe(added["loaded_date"]), "left").select(
        batches["loaded_date"].alias("loaded_on"), F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        (F.col("_usable") - F.coalesce("added", F.lit(0))).cast("bigint").alias("skipped"))
    return out


def backfill_phones(staged: DataFrame, contacts: DataFrame) -> DataFrame:
    """Outcome per phone-less lead: no_name, ambiguous_lead, ambiguous_contact, not_found or filled."""
    leads = staged.filter(F.col("phone").isNull()).select("row_id", name_key(F.col("customer_name")).alias("_key"))
    lead_counts = leads.filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("_nl"))
    usable = with_phone(contacts, phone="_phone", kind="_kind").select(
        "_phone", name_key(F.col("customer_name")).alias("_key")).filter(
        F.col("_phone").isNotNull() & F.col("_key").isNotNull())
    contact_counts = usable.groupBy("_key").agg(F.count(F.lit(1)).alias("_nc"), F.min("_phone").alias("_phone"))
    j = leads.join(lead_counts, "_key", "left").join(contact_counts, "_key", "left")
    outcome = (
        F.when(F.col("_key").isNull(), F.lit("no_name"))
        .when(F.col("_nl") > 1, F.lit("ambiguous_lead"))
        .when(F.col("_nc") > 1, F.lit("ambiguous_contact"))
        .when(F.col("_nc").isNull(), F.lit("not_found"))
        .otherwise(F.lit("filled"))
    )
    return j.select("row_id", outcome.alias("outcome"),
                    F.when(outcome == "filled", F.col("_phone")).alias("phone_backfilled"))


def backfill_stats(staged: DataFrame, contacts: DataFrame, outcomes: DataFrame) -> DataFrame:
    n_contacts = with_phone(contacts, phone="p", kind="_kind").agg(F.count("p").alias("contacts"),
                                                                    F.lit(1).alias("_k"))
    o = outcomes.agg(
        F.count(F.lit(1)).alias("missing"),
        *[F.count_if(F.col("outcome") == k).alias(k) for k in
          ("no_name", "ambiguous_lead", "ambiguous_contact", "not_found", "filled")],
        F.lit(1).alias("_k"))
    out = n_contacts.join(o, "_k")
    fill = F.when(F.col("missing") > 0, round_half_even(F.col("filled") * 100.0 / F.col("missing"), 1)).otherwise(
        F.lit(0.0))
    return out.select("contacts", "missing", "no_name", "ambiguous_lead", "ambiguous_contact", "not_found", "filled",
                      fill.alias("fill_pct"))
