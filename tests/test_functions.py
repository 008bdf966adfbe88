"""Value rules on small hand-built rows (the odd values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow.functions import amount, appointment_date, label_key, parse_date, parse_month, with_phone
from leadflow.functions.rounding import round_half_even
from leadflow.functions.text import WHITE_SPACE, slug, utrim


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_phone_rule(spark):
    cases = {
        "390000001.0": ("0390000001", "vn"),
        "+84 390 000 001": ("0390000001", "vn"),
        "0084390000001": ("0390000001", "vn"),
        "0390.000.001": (None, "invalid"),
        "0": (None, "invalid"),
        "12345678": (None, "invalid"),
        "16505550100": ("+16505550100", "intl"),
        "inbox": (None, "empty"),
        "": (None, "empty"),
        None: (None, "empty"),
        "02899990000": ("02899990000", "vn"),
        "0900 000 002": ("0900000002", "vn"),
        "00": (None, "invalid"),
    }
    df = with_phone(_one_col(spark, list(cases), "phone_raw"))
    got = {r["phone_raw"]: (r["phone"], r["phone_kind"]) for r in df.collect()}
    assert got == cases


def test_amounts(spark):
    cases = {"9.420.000": 9420000, "9,420,000": 9420000, "9420000": 9420000, "N/A": 0, None: 0, "": 0,
             "#VALUE!": 0, " 1.000 ": 1000, "-5": -5, "25.000.000.000": 25_000_000_000}
    rows = _one_col(spark, list(cases)).select("v", amount(F.col("v")).alias("a")).collect()
    assert {r["v"]: r["a"] for r in rows} == cases


def test_dates(spark):
    cases = {
        "04/01/2026": dt.date(2026, 1, 4), "4/1/2026": dt.date(2026, 1, 4), "04-01-2026": dt.date(2026, 1, 4),
        "2026-1-4": dt.date(2026, 1, 4), "2026-01-04 10:00": dt.date(2026, 1, 4),
        "04/01/2026 18:17:34": dt.date(2026, 1, 4), " 04/01/2026 ": dt.date(2026, 1, 4),
        "31/02/2026": None, "hôm qua": None, "#VALUE!": None, "04/01-2026": None, "??/07": None, "": None,
        None: None, "01/06/2062": dt.date(2062, 6, 1),
    }
    rows = _one_col(spark, list(cases)).select("v", parse_date(F.col("v")).alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_appointment_year_inference(spark):
    df = spark.createDataFrame(
        [("22/1", dt.date(2026, 1, 2)), ("05/01", dt.date(2025, 12, 28)), ("31/02", dt.date(2026, 1, 1)),
         ("chiều t7", dt.date(2026, 1, 1)), ("22/1", None), ("2026-03-01", None), ("29/02", dt.date(2027, 3, 1))],
        "raw string, anchor date")
    got = [r["d"] for r in df.select(appointment_date(F.col("raw"), F.col("anchor")).alias("d")).collect()]
    assert got == [dt.date(2026, 1, 22), dt.date(2026, 1, 5), None, None, None, dt.date(2026, 3, 1), None]


def test_months(spark):
    cases = {"2026/1": "2026-01", "01/2026": "2026-01", "1/2026": "2026-01", "15/01/2026": "2026-01",
             "2026-1": "2026-01", "2026/13": None, "tháng trước": None, None: None}
    rows = _one_col(spark, list(cases)).select("v", parse_month(F.col("v")).alias("m")).collect()
    assert {r["v"]: r["m"] for r in rows} == cases


def test_label_key_and_slug(spark):
    rows = _one_col(spark, ["  facebook  cô\tlan ", None, "Ngọc  Trâm", "Đức Trí!"]).select(
        label_key(F.col("v")).alias("k"), slug(F.col("v")).alias("s")).collect()
    assert [r["k"] for r in rows] == ["FACEBOOK CÔ LAN", "", "NGỌC TRÂM", "ĐỨC TRÍ!"]
    assert [r["s"] for r in rows][2:] == ["ngoc_tram", "duc_tri"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1.25,), (None,)], "x double")
    got = [r["r"] for r in df.select(round_half_even(F.col("x"), 0).alias("r")).collect()]
    assert got == [0.0, 2.0, 2.0, 1.0, None]


def test_trimming_takes_every_white_space_and_nothing_else(spark):
    codes = [c for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    rows = spark.createDataFrame([(chr(c),) for c in codes], "c string")
    rows = rows.select("c", F.col("c").rlike(r"(?U)^\s$").alias("white"), utrim(F.concat("c", F.lit("a b"), "c")).alias("t"))
    assert rows.where("white").count() == len(WHITE_SPACE)
    assert rows.where("t != if(white, 'a b', concat(c, 'a b', c))").isEmpty()


def test_only_real_dates_are_read(spark):
    texts = {" 29/2/2024　": "2024-02-29", "29/02/2023": None, "2026-13-01": None, "2026-4-31 10:00": None, "2026-5": None,
             "2026": None, "0001-1-1": "0001-01-01", "7-8-2026 09:05:01.5": "2026-08-07"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date(F.col("t")).cast("string").alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == texts
