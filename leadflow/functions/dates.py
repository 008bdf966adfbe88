"""Date parsing of hand-typed and exported texts.

Accepted forms after trimming: year-first ``yyyy-m-d`` and day-first ``d/m/yyyy`` or ``d-m-yyyy``
(day and month one or two digits, four-digit year), optionally followed by white space and a
time. ISO is always year-month-day; there is no month-first reading and no year correction. The
result must be a real calendar date, which the cast checks for us.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import collapse_ws, utrim

# Year-first (groups 1-3) or day-first with one separator used twice (groups 4-7), then an
# optional white-space-separated time. The replacement writes 'y-m-d' for either form.
_FULL = (r"^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{1,2})([/-])([0-9]{1,2})\5([0-9]{4}))"
         r"(?:[\s\p{Z}]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?$")
_TO_YMD = "$1$7-$2$6-$3$4"
_DM = r"^([0-9]{1,2})/([0-9]{1,2})$"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def _parse_trimmed(t: Column) -> Column:
    return F.when(t.rlike(_FULL), F.regexp_replace(t, _FULL, _TO_YMD).try_cast("date"))


def parse_date(raw: Column) -> Column:
    """Parse one of the standard forms; null for blanks and anything unreadable."""
    return _parse_trimmed(utrim(raw.cast("string")))


def parse_iso_date(raw: Column) -> Column:
    """Strict ``yyyy-MM-dd`` (as typed by sales entry); null otherwise."""
    t = raw.cast("string")
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def appointment_date(raw: Column, anchor: Column) -> Column:
    """Full dates as ``parse_date``; a year-less 'd/m' takes the anchor's year, or the next one if
    that falls before the anchor. Null without an anchor or when the candidate is not a real date."""
    t = utrim(raw.cast("string"))
    d = F.regexp_extract(t, _DM, 1)
    m = F.regexp_extract(t, _DM, 2)
    same_year = _ymd(F.year(anchor).cast("string"), m, d)
    next_year = _ymd((F.year(anchor) + 1).cast("string"), m, d)
    day_month = F.when(anchor.isNull() | same_year.isNull(), F.lit(None).cast("date")).when(
        same_year < anchor, next_year
    ).otherwise(same_year)
    return F.when(t.rlike(_DM), day_month).otherwise(_parse_trimmed(t))


def parse_month(raw: Column) -> Column:
    """Month text of a hand-typed month: 'yyyy-m', 'yyyy/m', 'm/yyyy', 'm-yyyy' or a full date.
    Returns 'yyyy-MM', or null for an impossible month or other text."""
    t = collapse_ws(raw.cast("string"))
    ym = r"^([0-9]{4})[-/]([0-9]{1,2})$"
    my = r"^([0-9]{1,2})[-/]([0-9]{4})$"
    y = F.when(t.rlike(ym), F.regexp_extract(t, ym, 1)).when(t.rlike(my), F.regexp_extract(t, my, 2))
    m = F.when(t.rlike(ym), F.regexp_extract(t, ym, 2)).when(t.rlike(my), F.regexp_extract(t, my, 1))
    mi = m.try_cast("int")
    short = F.when(mi.between(1, 12), F.concat(y, F.lit("-"), F.lpad(mi.cast("string"), 2, "0")))
    return F.when(y.isNotNull(), short).otherwise(month_text(parse_date(t)))


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def local_date(ts: Column, offset_hours: int) -> Column:
    """Calendar date of a UTC wall-clock timestamp at a fixed offset."""
    return F.to_date(ts.cast("timestamp_ntz") + F.expr(f"INTERVAL {int(offset_hours)} HOURS"))


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")
