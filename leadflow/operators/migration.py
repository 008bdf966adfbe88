"""The old lead sheet of 23 columns in the layout of today's 17 lead fields, and the proof that nothing got lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import appointment_date, parse_date, with_phone
from leadflow.functions.dates import lit_date
from leadflow.functions.text import not_blank, utrim
from leadflow.settings import DEFAULT_SETTINGS, LEAD_FIELDS, Settings

#: Sparse columns of the old sheet that go into the notes, with their labels there.
NOTE_LABELS = {
    "detail_notes": "GHI CHÚ CHI TIẾT: ",
    "deal_outcome": "CHỐT/RỚT/HỦY LỊCH: ",
    "purchased": "DỊCH VỤ/KHÓA HỌC MUA: ",
    "consultant": "TÊN CHUYÊN GIA TƯ VẤN: ",
}
#: Columns that once were all headed "status"; the first of them was never used.
RENAMED = {"status": "status_1", "agent": "status_2"}
DROPPED = ("mark", "status", "no_sale_reason", "revenue_raw")
DAY_MONTH = r"(?U)^\s*(\d{1,2})\s*[/-]\s*(\d{1,2})\s*$"


def _filled(c: str) -> Column:
    return F.when(not_blank(F.col(c)), F.col(c))


def _note(c: str) -> Column:
    return F.when(not_blank(F.col(c)), F.concat(F.lit(NOTE_LABELS[c]), utrim(F.col(c))))


def _migrated(field: str) -> Column:
    lead_date = parse_date(F.col("lead_date_raw"))
    if field == "no_phone_reason":
        return F.lit(None).cast("string")
    if field == "lead_date_raw":
        return F.coalesce(lead_date.cast("string"), _filled(field))
    if field == "appointment_date_raw":
        return appointment_date(F.regexp_replace(field, DAY_MONTH, "$1/$2"), lead_date).cast("string")
    if field == "notes":
        return F.nullif(F.concat_ws(" | ", *map(_note, NOTE_LABELS)), F.lit(""))
    return _filled(RENAMED.get(field, field))


def migrate_legacy_leads(legacy: DataFrame) -> DataFrame:
    """One row per legacy row that holds anything of a lead."""
    rows = legacy.select("row_id", *[_migrated(f).alias(f) for f in LEAD_FIELDS])
    return rows.where(F.coalesce(*LEAD_FIELDS).isNotNull())


def reconcile_migration(legacy: DataFrame, migrated: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Counts both versions side by side: per ``metric`` the value ``before`` and ``after``, and whether that is ``ok``. A
    column that is dropped on purpose counts 0 afterwards and has no verdict."""
    kept = migrate_legacy_leads(legacy).select("row_id", F.lit(True).alias("kept"))
    old = with_phone(legacy).join(kept, "row_id", "left").withColumn("old_day", parse_date(F.col("lead_date_raw")))
    new = with_phone(migrated).select(
        F.col("row_id").alias("new_id"), F.col("phone").alias("new_phone"), parse_date(F.col("lead_date_raw")).alias("new_day"),
        *[F.col(f).alias(f"new_{f}") for f in LEAD_FIELDS])
    both = old.join(new, F.col("row_id") == F.col("new_id"), "left")
    was, is_there = F.col("kept").isNotNull(), F.col("new_id").isNotNull()
    start = lit_date(s.window_start)

    counts = {"rows": (was, is_there), "usable_phones": (F.col("phone").isNotNull(), F.col("new_phone").isNotNull()),
              "readable_appointments": (parse_date(F.col("appointment_date_raw")).isNotNull(), parse_date(F.col("new_appointment_date_raw")).isNotNull())}
    for field in ("interaction_status", "agent", "customer_info"):
        counts[field] = not_blank(F.col(RENAMED.get(field, field))), not_blank(F.col(f"new_{field}"))
    for part in NOTE_LABELS:
        counts[part] = not_blank(F.col(part)), F.contains(F.col("new_notes"), _note(part))
    for column in DROPPED:
        counts[column] = not_blank(F.col(column)), F.lit(False)
    counts["early_dates"] = F.col("old_day") < start, F.col("new_day") < start
    counts["named_without_date"] = (not_blank(F.col("customer_name")) & ~not_blank(F.col("lead_date_raw")),
                                    not_blank(F.col("new_customer_name")) & ~not_blank(F.col("new_lead_date_raw")))
    sums = [F.struct(F.lit(name).alias("metric"), F.count_if(was & a).alias("before"), F.count_if(is_there & b).alias("after"))
            for name, (a, b) in counts.items()]
    sums.append(F.struct(F.lit("blank_rows").alias("metric"), F.count_if(~was).alias("before"), F.lit(0).cast("long").alias("after")))
    totals = both.agg(F.array(*sums).alias("all")).select(F.inline("all"))

    early = both.select(F.explode(F.array(F.struct(F.when(was, F.col("old_day")).alias("day"), F.lit(1).alias("old")),
                                          F.struct(F.when(is_there, F.col("new_day")).alias("day"), F.lit(0).alias("old")))).alias("d")).select("d.*")
    early = early.where(F.col("day") < start).groupBy("day").agg(F.sum("old").alias("before"), F.count_if(F.col("old") == 0).alias("after"))
    early = early.where("before > 0").orderBy(F.col("before").desc(), "day").limit(3).select(
        F.concat(F.lit("early_date "), F.col("day").cast("string")).alias("metric"), "before", "after")
    same = F.when(F.col("metric") == "readable_appointments", F.col("after") >= F.col("before")).when(
        ~F.col("metric").isin(*DROPPED, "blank_rows"), F.col("after") == F.col("before"))
    return totals.unionByName(early).withColumn("ok", same)
