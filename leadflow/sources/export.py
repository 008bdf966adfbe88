"""Spreadsheet-safe text export.

Every column becomes text a spreadsheet shows unchanged: ISO dates, ``HH:mm`` times,
``TRUE``/``FALSE``, empty for null and non-finite numbers, integers as plain digits and doubles as
the shortest decimal that reads back to the same value (whole values end in '.0'). Identifiers
stay text, so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cell(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        out = c
    elif isinstance(dtype, T.BooleanType):
        out = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    elif isinstance(dtype, T.DateType):
        out = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        out = F.date_format(c, "HH:mm")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
        # Casting a double to string yields the shortest round-trip text; switch scientific
        # notation back to a plain decimal for very large or small magnitudes.
        text = c.cast("string")
        plain = F.when(text.contains("E"), F.regexp_replace(
            c.cast("decimal(38,10)").cast("string"), r"(\.[0-9]*?)0+$", "$1")).otherwise(text)
        plain = F.regexp_replace(plain, r"\.$", ".0")
        out = F.when(finite, plain)
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)):
        out = c.cast("string")
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        out = F.to_json(c)
    else:
        out = c.cast("string")
    return F.coalesce(out, F.lit(""))


def export_safe_table(df: DataFrame) -> DataFrame:
    """One text column per input column, same names and order."""
    return df.select([_cell(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def write_text_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an exported table as CSV with a header row."""
    export_safe_table(df).write.mode(mode).option("header", True).option("escape", '"').csv(path)
