"""Phone standardisation: the only cross-source identity key.

Rule: keep the text before the first '.', take its ASCII digits, drop one leading '00'; try the
candidates ('0' + rest of an 11-digit '84…' number, the digits if they start with '0', '0' + a
9-digit number) against the Vietnamese mobile/landline shapes; otherwise 10-15 digits are an
international number; everything else is invalid, and no digits at all is empty.

The rule is applied as a short chain of projections (``with_phone``) so each step is computed
once per row instead of being copied into one deep expression tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VN = r"^0[35789][0-9]{8}$|^02[0-9]{8,9}$"


def with_phone(df: DataFrame, raw: str = "phone_raw", phone: str = "phone", kind: str = "phone_kind") -> DataFrame:
    """Add the phone key and its kind (vn, intl, invalid, empty) for a raw phone text column."""
    digits = F.regexp_replace(F.substring_index(F.col(raw).cast("string"), ".", 1), r"[^0-9]", "")
    df = df.select("*", digits.alias("_ph_digits"))
    dd = F.col("_ph_digits")
    df = df.select("*", F.when(dd.startswith("00"), F.substring(dd, 3, 1 << 20)).otherwise(dd).alias("_ph_d"))
    d = F.col("_ph_d")
    c1 = F.when((F.length(d) == 11) & d.startswith("84"), F.concat(F.lit("0"), F.substring(d, 3, 1 << 20)))
    c2 = F.when(d.startswith("0"), d)
    c3 = F.when(F.length(d) == 9, F.concat(F.lit("0"), d))
    vn = F.coalesce(*[F.when(c.rlike(_VN), c) for c in (c1, c2, c3)])
    df = df.select("*", vn.alias("_ph_vn"))
    is_empty = dd.isNull() | (dd == F.lit(""))
    intl = F.when(F.length(d).between(10, 15), F.concat(F.lit("+"), d))
    df = df.select(
        "*",
        F.when(is_empty, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("_ph_vn"), intl)).alias(phone),
        F.when(is_empty, F.lit("empty")).when(F.col("_ph_vn").isNotNull(), F.lit("vn"))
        .when(intl.isNotNull(), F.lit("intl")).otherwise(F.lit("invalid")).alias(kind),
    )
    return df.drop("_ph_digits", "_ph_d", "_ph_vn")


def kind_of_key(phone: Column) -> Column:
    """Kind of an already standardised phone key."""
    return F.when(phone.isNull(), F.lit("empty")).when(phone.startswith("+"), F.lit("intl")).otherwise(F.lit("vn"))
