"""Invoice file-drop ingest and revenue allocation.

Drops are processed in (dropped_at, file_name) order, but every decision is set-based:

* A drop is a duplicate when an earlier drop with the same content was loaded. The earliest drop
  of a content that passes its own checks is always the loaded one, so one aggregate per content
  fingerprint decides every drop at once; nothing is replayed row by row.
* The store keeps, per (invoice, item) key, the first line in processing order. "Insert only if
  unseen" over an ordered sequence of drops equals "keep the minimum (drop, line) per key", which
  is a plain aggregate. Lines are dealt out by invoice before it: hardly any of them fall away earlier,
  and sorting whole input splits of text for that would spill them to disk.
* File content is compared by an order-independent fingerprint: the count plus two independent
  64/32-bit hash sums of the distinct content rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import amount, local_date, month_text, parse_date, with_phone
from leadflow.functions.dates import lit_date
from leadflow.functions.text import utrim
from leadflow.operators.common import empty_last, first_by
from leadflow.session import materialize
from leadflow.settings import DEFAULT_SETTINGS, POS_HEADERS, Settings

POS_COLS: tuple[str, ...] = tuple(c for _, c in POS_HEADERS)
DROP_KEY = ("file_name", "dropped_at")
#: What ``allocate_invoice_revenue`` takes from a stored line besides its key.
REVENUE_COLS = ("customer_id", "phone_raw", "invoice_total_raw", "item_name", "invoice_date")
STORE_COLS = (
    "invoice_id", "item_code", "file_name", "line_no", "invoice_time_raw", "customer_id",
    "customer_name", "phone_raw", "seller", "invoice_total_raw", "item_name", "quantity", "loaded_on",
)


def unique_drops(drops: DataFrame) -> DataFrame:
    """Drop-manifest rows equal in (dropped_at, file_name) are copies of one drop."""
    return drops.dropDuplicates(list(DROP_KEY))


def read_lines(lines: DataFrame) -> DataFrame:
    """The content rows of the files with their invoice date, repeated rows included."""
    return lines.select("file_name", "line_no", *POS_COLS, parse_date(F.col("invoice_time_raw")).alias("invoice_date"))


def file_contents(lines: DataFrame) -> DataFrame:
    """A file's content: its distinct (line_no, ten POS columns) rows; re-drops of a name share it.

    The invoice date is parsed here once for every later step."""
    return read_lines(lines.select("file_name", "line_no", *POS_COLS).distinct())


def _fingerprint_parts() -> list:
    canon = [F.col("line_no").cast("string")] + [F.coalesce(F.col(c), F.lit("\u0000")) for c in POS_COLS]
    return [F.xxhash64(*canon).alias("_h1"), F.hash(*canon).alias("_h2")]


def file_profiles(contents: DataFrame) -> DataFrame:
    """Per file name: line count, content fingerprint, and whether any id / readable date exists.

    Repeated rows count once. They are told by their number and hashes, so no text is shuffled."""
    rows = contents.select(
        "file_name", "line_no", *_fingerprint_parts(),
        (utrim(F.coalesce(F.col("invoice_id"), F.lit(""))) != F.lit("")).alias("_id"),
        F.col("invoice_date").isNotNull().alias("_dated")).repartition("file_name", "line_no").distinct()
    prof = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_h1").cast("decimal(20,0)")).alias("_h1"),
        F.sum(F.col("_h2").cast("decimal(20,0)")).alias("_h2"),
        F.bool_or("_id").alias("has_invoice_id"),
        F.bool_or("_dated").alias("has_readable_date"),
    )
    return prof.withColumn(
        "content_hash", F.concat_ws(":", F.col("lines").cast("string"), F.col("_h1").cast("string"),
                                    F.col("_h2").cast("string"))
    ).drop("_h1", "_h2")


def triage_drop_files(drops: DataFrame, contents: DataFrame, seen_hashes: DataFrame | None = None) -> DataFrame:
    """One row per drop: status loaded / duplicate / skipped / error, a reason, and content lines.

    ``contents`` is ``file_contents`` or ``read_lines`` of the invoice lines. ``seen_hashes`` (column
    ``content_hash``) lists contents loaded by earlier runs; a drop with such content is a
    duplicate, which makes incremental runs agree with one run over all drops."""
    # One row per file, needed twice below: written once, so that the lines are read and hashed once.
    profiles = materialize(file_profiles(contents), "file_profiles")
    d = unique_drops(drops).join(profiles, "file_name", "left")
    d = d.withColumn("lines", F.coalesce(F.col("lines"), F.lit(0).cast("bigint")))
    headers = F.transform(F.split(F.coalesce(F.col("header_line"), F.lit("")), ","), lambda x: F.trim(x))
    wanted = F.array(*[F.lit(h) for h, _ in POS_HEADERS])
    missing_header = F.col("header_line").isNull() | (F.size(F.array_except(wanted, headers)) > 0)
    temp = F.col("file_name").startswith("~")
    not_csv = ~F.lower(F.col("file_name")).endswith(".csv")
    own_ok = (
        (F.col("lines") > 0) & ~missing_header
        & F.coalesce(F.col("has_invoice_id"), F.lit(False))
        & F.coalesce(F.col("has_readable_date"), F.lit(False))
    )
    d = d.withColumn("_name_ok", ~temp & ~not_csv).withColumn("_own_ok", own_ok).withColumn(
        "_order", F.struct("dropped_at", "file_name"))
    # The earliest drop of each content that passes its own checks is the one that gets loaded.
    first_loaded = (
        d.filter(F.col("_name_ok") & F.col("_own_ok") & (F.col("lines") > 0))
        .groupBy("content_hash").agg(F.min("_order").alias("_first_loaded"))
    )
    d = d.join(first_loaded, "content_hash", "left")
    dup = F.col("_name_ok") & F.col("_first_loaded").isNotNull() & (F.col("_order") > F.col("_first_loaded"))
    if seen_hashes is not None:
        seen = seen_hashes.select("content_hash").distinct().withColumn("_seen", F.lit(True))
        d = d.join(seen, "content_hash", "left")
        dup = dup | (F.col("_name_ok") & F.coalesce(F.col("_seen"), F.lit(False)) & (F.col("lines") > 0))
    status = (
        F.when(temp, F.struct(F.lit("skipped").alias("s"), F.lit("temp_file").alias("r")))
        .when(not_csv, F.struct(F.lit("error").alias("s"), F.lit("not_csv").alias("r")))
        .when(dup, F.struct(F.lit("duplicate").alias("s"), F.lit("duplicate").alias("r")))
        .when(F.col("lines") == 0, F.struct(F.lit("error").alias("s"), F.lit("empty").alias("r")))
        .when(missing_header, F.struct(F.lit("error").alias("s"), F.lit("missing_header").alias("r")))
        .when(~F.coalesce(F.col("has_invoice_id"), F.lit(False)),
              F.struct(F.lit("error").alias("s"), F.lit("no_invoice_id").alias("r")))
        .when(~F.coalesce(F.col("has_readable_date"), F.lit(False)),
              F.struct(F.lit("error").alias("s"), F.lit("no_readable_date").alias("r")))
        .otherwise(F.struct(F.lit("loaded").alias("s"), F.lit(None).cast("string").alias("r")))
    )
    return d.withColumn("_st", status).select(
        "file_name", "dropped_at", F.col("_st.s").alias("status"), F.col("_st.r").alias("reason"),
        "lines", "content_hash", "mime_type", "size_bytes",
    )


def loaded_lines(triage: DataFrame, contents: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Content lines of loaded drops with their drop, trimmed key and local load date."""
    loaded = triage.filter(F.col("status") == "loaded").select(*DROP_KEY)
    df = contents.join(loaded, "file_name")
    return (
        df.withColumn("_inv", utrim(F.col("invoice_id")))
        .withColumn("_item", F.coalesce(utrim(F.col("item_code")), F.lit("")))
        .withColumn("loaded_on", local_date(F.col("dropped_at"), s.local_offset_hours))
    )


def _keyed(loaded: DataFrame) -> DataFrame:
    return loaded.filter(F.col("_inv").isNotNull() & (F.col("_inv") != F.lit("")))


def invoice_store(loaded: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The append-only store: per trimmed (invoice_id, item_code), the first line in drop order.

    Name the ``columns`` that are needed, if not all: Spark can't leave out the others by itself here."""
    payload = columns or (["file_name", "dropped_at", "line_no"] + [c for c in POS_COLS if c not in ("invoice_id", "item_code")]
                          + ["loaded_on", "invoice_date"])
    first = first_by(_keyed(loaded).repartition("_inv"), ["_inv", "_item"], ["dropped_at", "file_name", "line_no"], payload)
    return first.withColumnRenamed("_inv", "invoice_id").withColumnRenamed("_item", "item_code")


def append_report(triage: DataFrame, loaded: DataFrame, store: DataFrame) -> DataFrame:
    """Per loaded drop: lines added to the store and lines skipped as already seen."""
    drops = triage.filter(F.col("status") == "loaded").select(*DROP_KEY)
    keyed = _keyed(loaded).groupBy(*DROP_KEY).agg(F.count(F.lit(1)).alias("_n"))
    added = store.groupBy(*DROP_KEY).agg(F.count(F.lit(1)).alias("added"))
    out = drops.join(keyed, list(DROP_KEY), "left").join(added, list(DROP_KEY), "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *DROP_KEY,
        F.coalesce(F.col("added"), zero).alias("added"),
        (F.coalesce(F.col("_n"), zero) - F.coalesce(F.col("added"), zero)).alias("skipped"),
    )


def dated_lines(loaded: DataFrame) -> DataFrame:
    return loaded.filter(F.col("invoice_date").isNotNull()).withColumn(
        "month", month_text(F.col("invoice_date")))


def drop_month_totals(loaded: DataFrame) -> DataFrame:
    """Per loaded drop and month: distinct invoices and revenue counted once per invoice (its total
    on the lowest line number)."""
    dated = dated_lines(loaded).withColumn(
        "_inv", F.when(F.col("_inv") != F.lit(""), F.col("_inv")))
    per_inv = dated.groupBy(*DROP_KEY, "month", "_inv").agg(
        F.min_by(amount(F.col("invoice_total_raw")), F.col("line_no")).alias("_total"))
    return per_inv.groupBy(*DROP_KEY, "month").agg(
        F.count("_inv").alias("invoices"),
        F.coalesce(F.sum(F.when(F.col("_inv").isNotNull(), F.col("_total"))), F.lit(0).cast("bigint")).alias("revenue"),
    )


def monthly_ingest_log(month_totals: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per month from the last loaded drop that reported it (a partial export still wins)."""
    last = month_totals.groupBy("month").agg(
        F.max(F.struct("dropped_at", "file_name", "invoices", "revenue")).alias("_l"))
    return last.select(
        "month", F.col("_l.invoices").alias("invoices"), F.col("_l.revenue").alias("revenue"),
        local_date(F.col("_l.dropped_at"), s.local_offset_hours).alias("loaded_on"),
        F.col("_l.file_name").alias("file_name"),
    )


def _drop_spans(loaded: DataFrame) -> DataFrame:
    return dated_lines(loaded).groupBy(*DROP_KEY).agg(
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("newest_date"),
        F.collect_set("month").alias("_months"),
    )


def file_coverage_warnings(loaded: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per loaded drop: newest invoice date, staleness against the drop date, empty months in span."""
    spans = _drop_spans(loaded)
    span_months = F.transform(
        F.sequence(F.trunc("first_date", "MM"), F.trunc("newest_date", "MM"), F.expr("INTERVAL 1 MONTH")),
        lambda x: F.date_format(x, "yyyy-MM"),
    )
    return spans.select(
        *DROP_KEY, "newest_date",
        (F.datediff(local_date(F.col("dropped_at"), s.local_offset_hours), F.col("newest_date"))
         > s.stale_file_days).alias("stale"),
        F.array_sort(F.array_except(span_months, F.col("_months"))).alias("empty_months"),
    )


def quiet_day_runs(loaded: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of >= N consecutive days with no invoice inside each drop's span; holidays end a run.

    Gaps and islands over the distinct "breaker" days (active days plus in-span holidays): a run
    is the gap between two consecutive breakers. Windows see one row per distinct day, not lines.
    """
    days = dated_lines(loaded).select(*DROP_KEY, F.col("invoice_date").alias("day")).distinct()
    spans = days.groupBy(*DROP_KEY).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    hol = F.array(*[F.lit(h).cast("date") for h in s.holidays]) if s.holidays else F.array().cast("array<date>")
    holidays = spans.select(*DROP_KEY, "_lo", "_hi", F.explode(hol).alias("day")).filter(
        F.col("day").between(F.col("_lo"), F.col("_hi"))).select(*DROP_KEY, "day")
    breakers = days.unionByName(holidays).distinct()
    w = Window.partitionBy(*DROP_KEY).orderBy("day")
    gaps = breakers.withColumn("_prev", F.lag("day").over(w)).withColumn(
        "days", (F.datediff("day", "_prev") - 1).cast("int"))
    return gaps.filter(F.col("days") >= s.quiet_run_min_days).select(
        *DROP_KEY, F.date_add("_prev", 1).alias("run_start"), F.date_sub("day", 1).alias("run_end"), "days")


def volume_drop_alert(loaded: DataFrame, month_totals: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per loaded drop: invoices of its latest month against the mean of the three latest other
    months in the ingest log as it stood before the drop.

    The log "as it stood" is an as-of lookup: per month, the last report before the drop. Months
    are bounded by the calendar, so the month list travels as one small array; the as-of value
    comes from a window per month over the month's reports and probes.
    """
    k = s.volume_baseline_months
    order = F.struct("dropped_at", "file_name")
    latest = dated_lines(loaded).groupBy(*DROP_KEY).agg(F.max("month").alias("month"))
    latest = latest.join(month_totals.select(*DROP_KEY, "month", "invoices"), [*DROP_KEY, "month"], "left")
    first_report = month_totals.groupBy("month").agg(F.min(order).alias("_first"))
    month_list = first_report.agg(
        F.sort_array(F.collect_list(F.struct(F.col("month").alias("m"), F.col("_first").alias("f"))), asc=False)
        .alias("_months")).withColumn("_one", F.lit(1))
    probes = latest.withColumn("_one", F.lit(1)).join(F.broadcast(month_list), "_one").withColumn(
        "_cands", F.slice(F.filter(F.col("_months"), lambda x: (x["f"] < F.struct(F.col("dropped_at"), F.col("file_name")))
                                   & (x["m"] != F.col("month"))), 1, k))
    picked = probes.select(*DROP_KEY, F.explode("_cands").alias("_c")).select(
        *DROP_KEY, F.col("_c.m").alias("log_month"))
    # As-of value: reports and probes of one month in drop order; probes sort before a report of
    # the same drop, so a drop never sees its own report.
    reports = month_totals.select(F.col("month").alias("log_month"), F.col("dropped_at").alias("_at"),
                                  F.col("file_name").alias("_fn"), F.lit(1).alias("_kind"), "invoices",
                                  F.lit(None).cast("timestamp_ntz").alias("p_at"), F.lit(None).cast("string").alias("p_fn"))
    asks = picked.select("log_month", F.col("dropped_at").alias("_at"), F.col("file_name").alias("_fn"),
                         F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("invoices"),
                         F.col("dropped_at").alias("p_at"), F.col("file_name").alias("p_fn"))
    w = Window.partitionBy("log_month").orderBy("_at", "_fn", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    asof = reports.unionByName(asks).withColumn("_v", F.last("invoices", ignorenulls=True).over(w)).filter(
        F.col("_kind") == 0)
    base = asof.groupBy(F.col("p_at").alias("dropped_at"), F.col("p_fn").alias("file_name")).agg(
        F.count("_v").alias("_n"), F.avg("_v").alias("_avg"))
    out = latest.join(base, list(DROP_KEY), "left")
    baseline = F.when(F.col("_n") >= k, F.col("_avg"))
    return out.select(
        *DROP_KEY, "month", F.coalesce(F.col("invoices"), F.lit(0).cast("bigint")).alias("invoices"),
        baseline.alias("baseline"),
        F.coalesce((baseline > 0) & (F.coalesce(F.col("invoices"), F.lit(0)) < F.lit(s.volume_drop_ratio) * baseline),
                   F.lit(False)).alias("warn"),
    )


def allocate_invoice_revenue(store: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean stored lines (phone, date) from the history start on, and put each invoice's total on
    its first line by item code ('' last), 0 on the others, so sums are right."""
    if "invoice_date" not in store.columns:
        store = store.withColumn("invoice_date", parse_date(F.col("invoice_time_raw")))
    df = with_phone(store.filter(F.col("invoice_date") >= lit_date(s.history_start)), kind="_kind").drop("_kind")
    # The store has one line per item of an invoice, so an invoice is a small group.
    first = F.min(F.struct(empty_last(F.col("item_code")).alias("e"), F.col("item_code").alias("c"))).over(Window.partitionBy("invoice_id"))
    df = df.withColumn("_first_item", first["c"])
    revenue = F.when(F.col("invoice_id").isNotNull() & (F.col("item_code") == F.col("_first_item")),
                     amount(F.col("invoice_total_raw"))).otherwise(F.lit(0).cast("bigint"))
    return df.select(
        "invoice_id", "item_code", "phone", "customer_id", "invoice_date", "item_name", revenue.alias("revenue"))
