"""Data-quality checks. Each check returns rows of (check_name, status, metric, value, note).

Every check is a small aggregate over its inputs; ``dq_report`` unions them behind a run-time row
in a fixed order, and the gate reads back only the FAIL rows (a handful at most).
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import label_key, month_text, parse_date, round_half_even
from leadflow.functions.dates import lit_date
from leadflow.settings import DEFAULT_SETTINGS, FIX_REASON_APPOINTMENT, FIX_REASON_DATE, Settings

CHECK_COLUMNS = ("check_name", "status", "metric", "value", "note")


class QualityGateError(RuntimeError):
    """Raised in strict mode when a data-quality check fails."""


def _row(agg: DataFrame, name: str, status: Column, metric: Column, value: Column | None = None,
         note: str = "") -> DataFrame:
    return agg.select(
        F.lit(name).alias("check_name"), status.alias("status"), metric.cast("double").alias("metric"),
        (value if value is not None else metric.cast("string")).cast("string").alias("value"),
        F.lit(note).alias("note"),
    )


def _status(fail: Column | None = None, warn: Column | None = None) -> Column:
    out = None
    for cond, label in ((fail, "FAIL"), (warn, "WARN")):
        if cond is None:
            continue
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit("OK") if out is None else out.otherwise(F.lit("OK"))


def dq_source_presence(leads: DataFrame, lines: DataFrame) -> DataFrame:
    a = leads.agg(F.count(F.lit(1)).alias("n"))
    b = lines.agg(F.count(F.lit(1)).alias("n"))
    return _row(a, "leads_present", _status(fail=F.col("n") == 0), F.col("n"), note="lead rows").unionByName(
        _row(b, "invoices_present", _status(fail=F.col("n") == 0), F.col("n"), note="revenue lines"))


def dq_lead_dates(dated_leads: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``dated_leads`` are all lead rows with lead_date and date_status."""
    start = lit_date(s.window_start)
    early = dated_leads.filter(F.col("lead_date") < start)
    mode = early.groupBy("lead_date").agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum("c").alias("n"), F.min(F.struct((-F.col("c")).alias("nc"), F.col("lead_date").alias("d"))).alias("_m"))
    before = _row(mode.filter(F.col("n") > 0), "leads_before_window", F.lit("WARN"), F.col("n"),
                  F.date_format(F.col("_m.d"), "yyyy-MM-dd"), note="most common early date in value")
    counts = dated_leads.agg(
        F.count_if(F.col("date_status") == "out_of_range").alias("oor"),
        F.count_if(F.col("lead_date_raw").isNotNull() & F.col("lead_date").isNull()).alias("bad"))
    oor = _row(counts, "dates_out_of_range", _status(warn=F.col("oor") > 0), F.col("oor"))
    bad = _row(counts, "dates_unreadable", _status(warn=F.col("bad") > 0), F.col("bad"))
    return before.unionByName(oor).unionByName(bad)


def appointment_before_lead_rows(dated_leads: DataFrame) -> DataFrame:
    appt = parse_date(F.col("appointment_date_raw"))
    return dated_leads.withColumn("_appt", appt).filter(
        F.col("lead_date").isNotNull() & F.col("_appt").isNotNull())


def dq_appointment_before_lead(dated_leads: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    both = appointment_before_lead_rows(dated_leads)
    agg = both.agg(F.count(F.lit(1)).alias("both"), F.count_if(F.col("_appt") < F.col("lead_date")).alias("n"))
    metric = F.when(F.col("both") > 0, F.col("n") / F.col("both")).otherwise(F.lit(0.0))
    status = _status(fail=metric >= s.appointment_before_lead_fail_share, warn=F.col("n") > 0)
    return _row(agg, "appointment_before_lead", status, metric,
                F.concat_ws("/", F.col("n").cast("string"), F.col("both").cast("string")))


def dq_fix_list(dated_leads: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    cols = ["row_id", "lead_date_raw", "customer_name", "phone_raw"]
    suspect = dated_leads.filter(F.col("date_status").isin("out_of_range", "unreadable")
                                 | (F.col("lead_date") < lit_date(s.window_start)))
    early_appt = appointment_before_lead_rows(dated_leads).filter(F.col("_appt") < F.col("lead_date"))
    return suspect.select(*cols, F.lit(FIX_REASON_DATE).alias("reason")).unionByName(
        early_appt.select(*cols, F.lit(FIX_REASON_APPOINTMENT).alias("reason")))


def dq_day_month_swap(staged: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    current = month_text(lit_date(s.as_of))
    months = staged.filter(F.col("lead_date").isNotNull()).groupBy(month_text(F.col("lead_date")).alias("m")).agg(
        F.count(F.lit(1)).alias("c"), F.max(F.dayofmonth("lead_date")).alias("maxd"))
    suspect = months.filter((F.col("m") != current) & (F.col("c") >= s.swap_min_leads)
                            & (F.col("maxd") <= s.swap_max_day))
    agg = suspect.agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("m")).alias("ms"))
    value = F.when(F.col("n") > 0, F.array_join("ms", ", ")).otherwise(F.lit("none"))
    return _row(agg, "day_month_swap", _status(fail=F.col("n") >= s.swap_fail_months), F.col("n"), value)


def dq_phone_quality(staged: DataFrame) -> DataFrame:
    agg = staged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("phone_kind") == "invalid").alias("inv"),
                     F.count_if(F.col("phone_kind") == "empty").alias("emp"))
    pct = F.when(F.col("rows") > 0, round_half_even(
        (F.col("rows") - F.col("emp") - F.col("inv")) * 100.0 / F.col("rows"), 1)).otherwise(F.lit(0.0))
    return _row(agg, "phones_invalid", _status(warn=F.col("inv") > 0), F.col("inv")).unionByName(
        _row(agg, "phones_usable_pct", F.lit("OK"), pct))


def dq_missing_months(lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    dated = lines.filter(F.col("invoice_date").isNotNull())
    agg = dated.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"),
                    F.collect_set(month_text(F.col("invoice_date"))).alias("present"))
    span = F.transform(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("INTERVAL 1 MONTH")),
                       lambda x: F.date_format(x, "yyyy-MM"))
    gaps = F.array(*[F.lit(g) for g in s.known_gap_months]) if s.known_gap_months else F.array().cast("array<string>")
    missing = F.array_sort(F.array_except(F.array_except(span, F.col("present")), gaps))
    agg = agg.withColumn("_miss", F.when(F.col("lo").isNotNull(), missing))
    n = F.coalesce(F.size("_miss"), F.lit(0))
    status = F.when(F.col("lo").isNull(), F.lit("FAIL")).when(n > 0, F.lit("FAIL")).otherwise(F.lit("OK"))
    value = F.when(F.col("lo").isNull(), F.lit("no readable date")).when(n > 0, F.array_join("_miss", ", ")).otherwise(
        F.lit("none"))
    return _row(agg, "invoice_month_gaps", status, n, value)


def dq_freshness(lines: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    agg = lines.agg(F.max("invoice_date").alias("hi")).filter(F.col("hi").isNotNull())
    age = F.datediff(lit_date(s.as_of), F.col("hi"))
    return _row(agg, "invoice_freshness", _status(warn=age > s.freshness_days), age,
                F.date_format("hi", "yyyy-MM-dd"))


def dq_conservation(lines: DataFrame, master: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    src = lines.filter(F.col("invoice_date") >= lit_date(s.window_start)).agg(
        F.countDistinct("invoice_id").alias("src_inv"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("src_rev"),
        F.lit(1).alias("_k"))
    out = master.agg(F.countDistinct("invoice_id").alias("m_inv"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("m_rev"),
                     F.lit(1).alias("_k"))
    both = src.join(out, "_k")
    inv = _row(both, "invoices_conserved", _status(fail=F.col("m_inv") != F.col("src_inv")), F.col("m_inv"),
               F.concat_ws("/", F.col("m_inv").cast("string"), F.col("src_inv").cast("string")))
    rev = _row(both, "revenue_conserved", _status(fail=F.col("m_rev") != F.col("src_rev")), F.col("m_rev"),
               F.concat_ws("/", F.col("m_rev").cast("string"), F.col("src_rev").cast("string")))
    return inv.unionByName(rev)


def dq_funnel_integrity(master: DataFrame) -> DataFrame:
    flags = ["f1_inbox", "f2_phone", "f3_booked", "f4_ordered"]
    per_phone = master.filter(F.col("phone").isNotNull()).groupBy("phone").agg(*[F.sum(f).alias(f) for f in flags])
    worst = per_phone.agg(F.coalesce(F.max(F.greatest(*[F.col(f) for f in flags])), F.lit(0)).alias("w"))
    totals = master.agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in flags])
    narrows = sum((F.col(flags[i]) > F.col(flags[i - 1])).cast("int") for i in range(1, 4))
    return _row(worst, "funnel_no_double_count", _status(fail=F.col("w") > 1), F.col("w")).unionByName(
        _row(totals, "funnel_narrows", _status(fail=narrows > 0), narrows))


def dq_segment_exhaustive(master: DataFrame) -> DataFrame:
    agg = master.agg(F.count_if(F.col("segment") == -1).alias("n"))
    return _row(agg, "segments_exhaustive", _status(fail=F.col("n") > 0), F.col("n"))


def dq_source_catalog(lead_rows: DataFrame, aliases: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    src = lead_rows.filter(F.col("source").isNotNull()).select("source", label_key(F.col("source")).alias("_k"))
    keys = aliases.select(F.col("wrong").alias("_k")).distinct().withColumn("_known", F.lit(True))
    tagged = src.join(keys, "_k", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    agg = tagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_known").alias("known"), F.lit(1).alias("_k"))
    first5 = tagged.filter(~F.col("_known")).select("source").distinct().orderBy("source").limit(5).agg(
        F.array_join(F.array_sort(F.collect_list("source")), " | ").alias("unknown"), F.lit(1).alias("_k"))
    both = agg.filter(F.col("rows") > 0).join(first5, "_k", "left")
    pct = round_half_even(F.col("known") * 100.0 / F.col("rows"), 1)
    return _row(both, "sources_in_catalog", _status(warn=pct < s.source_catalog_min_pct), pct,
                F.coalesce(F.col("unknown"), F.lit("")))


def dq_spend_coverage(spend: DataFrame, catalog: DataFrame, master: DataFrame) -> DataFrame:
    n = spend.agg(F.count(F.lit(1)).alias("n"), F.lit(1).alias("_k"))
    absent = _row(n.filter(F.col("n") == 0), "spend_present", F.lit("WARN"), F.lit(0))
    known = catalog.filter(F.col("field") == "channel").select(label_key(F.col("value")).alias("_c")).distinct()
    unknown = spend.select(label_key(F.col("channel")).alias("_c")).distinct().join(known, "_c", "left_anti")
    u = unknown.agg(F.count(F.lit(1)).alias("u"), F.array_join(F.array_sort(F.collect_list("_c")), ", ").alias("uv"),
                    F.lit(1).alias("_k")).join(n, "_k").filter(F.col("n") > 0)
    months = master.filter(F.col("lead_date").isNotNull()).select(month_text(F.col("lead_date")).alias("month")).distinct()
    uncovered = months.join(spend.select("month").distinct(), "month", "left_anti")
    c = uncovered.agg(F.count(F.lit(1)).alias("c"), F.lit(1).alias("_k")).join(n, "_k").filter(F.col("n") > 0)
    return absent.unionByName(_row(u, "spend_channels_known", _status(warn=F.col("u") > 0), F.col("u"), F.col("uv"))
                              ).unionByName(_row(c, "spend_months_covered", _status(warn=F.col("c") > 0), F.col("c")))


def dq_drift(staged: DataFrame, lines: DataFrame, history: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    cur_leads = staged.agg(F.count(F.lit(1)).cast("double").alias("cur"), F.lit("drift_lead_count").alias("check_name"))
    closed = lines.filter((F.col("invoice_date") >= lit_date(s.window_start))
                          & (F.col("invoice_date") < F.trunc(lit_date(s.as_of), "MM")))
    cur_rev = closed.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("cur"),
                         F.lit("drift_closed_revenue").alias("check_name"))
    base = history.filter(F.col("check_name").isin("drift_lead_count", "drift_closed_revenue")
                          & F.col("metric").isNotNull() & ~F.isnan("metric")).groupBy("check_name").agg(
        F.max_by("metric", "run_at").alias("base"))
    lc = cur_leads.join(base, "check_name", "left")
    rv = cur_rev.join(base, "check_name", "left")
    lc_status = F.when(F.col("base").isNull(), F.lit("WARN")).when(F.col("cur") < F.col("base"), F.lit("FAIL")).otherwise(
        F.lit("OK"))
    moved = (F.col("base") != 0) & (F.abs(F.col("cur") - F.col("base")) / F.col("base") > s.drift_revenue_tolerance)
    rv_status = F.when(F.col("base").isNull(), F.lit("WARN")).when(moved, F.lit("FAIL")).otherwise(F.lit("OK"))
    val = F.concat_ws(" vs ", F.col("cur").cast("bigint").cast("string"), F.col("base").cast("bigint").cast("string"))
    return _row(lc, "drift_lead_count", lc_status, F.col("cur"), val).unionByName(
        _row(rv, "drift_closed_revenue", rv_status, F.col("cur"), val))


def dq_report(checks: Sequence[DataFrame], run_instant: str) -> DataFrame:
    """Run-time row, then each check's rows in the given order, numbered by ``seq``."""
    spark = checks[0].sparkSession
    head = spark.range(1).select(
        F.lit("run_time").alias("check_name"), F.lit("OK").alias("status"), F.lit(None).cast("double").alias("metric"),
        F.lit(run_instant).alias("value"), F.lit("").alias("note"), F.lit(0).alias("_c"), F.lit(0).alias("_i"))
    parts = [head]
    for ci, chk in enumerate(checks, start=1):
        # Rows inside a check keep the order its builder unions them in.
        parts.append(chk.withColumn("_c", F.lit(ci)).withColumn("_i", F.monotonically_increasing_id()))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    # A report is a few dozen rows: one small ordered window is the simplest exact numbering.
    seq = F.row_number().over(Window.orderBy("_c", "_i")).cast("int")
    return allrows.select(seq.alias("seq"), *CHECK_COLUMNS)


def failed_checks(report: DataFrame) -> list[str]:
    return [r["check_name"] for r in report.filter(F.col("status") == "FAIL").select("check_name").collect()]


def gate(report: DataFrame) -> None:
    """Raises an error that lists the failed rows, if there are any."""
    failed = report.where("status = 'FAIL'").orderBy("seq").collect()
    if failed:
        raise QualityGateError("data-quality checks failed: " + "; ".join(f"{r['check_name']} ({r['value']})" for r in failed))


def dq_run_health(history: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Watchdog: the last run (greatest run_at) has no readable run time, is stale, or failed."""
    last = history.agg(F.max("run_at").alias("run_at"))
    runs = history.join(last, "run_at")
    patterns = ["yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mmXXX",
                "yyyy-MM-dd HH:mm:ssXXX"]
    # Fractions of a second can have any number of digits.
    precise = F.when(F.col("value").rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\.\d+(Z|[+-]\d\d:\d\d)$"), F.col("value").try_cast("timestamp"))
    parsed = F.coalesce(precise, *[F.try_to_timestamp(F.col("value"), F.lit(p)) for p in patterns])
    agg = runs.agg(
        F.max(F.when(F.col("check_name") == "run_time", parsed)).alias("last_run"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("status") == "FAIL", F.col("check_name")))))
        .alias("failed_checks"),
    )
    now_epoch = calendar.timegm((s.now_local - dt.timedelta(hours=s.local_offset_hours)).timetuple())
    hours = (F.lit(now_epoch) - F.unix_micros(F.col("last_run")) / 1e6) / 3600.0
    status = (
        F.when(F.col("last_run").isNull(), F.lit("NO_RUN_TIME"))
        .when(hours > s.run_health_stale_hours, F.lit("STALE"))
        .when(F.size("failed_checks") > 0, F.lit("FAILED"))
        .otherwise(F.lit("OK"))
    )
    return agg.select(status.alias("status"), "last_run", F.when(F.col("last_run").isNotNull(), hours).alias("hours_since"),
                      "failed_checks")
