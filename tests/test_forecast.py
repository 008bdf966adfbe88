"""Revenue forecasts on sales made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from leadflow.operators.forecast import revenue_forecast

AS_OF = dt.date(2026, 6, 30)


def sales(day: dt.date, r: random.Random) -> int:
    return round((2000 if day.weekday() >= 5 else 1000) * r.uniform(0.9, 1.1))


def test_forecast_follows_the_week_and_ignores_later_sales(spark):
    r = random.Random(4)
    days = [AS_OF + dt.timedelta(days=k) for k in range(-150, 31)]
    actual = {d: sales(d, r) for d in days}
    rows = [(d, x) for d, x in actual.items()]
    lines = spark.createDataFrame(rows, "invoice_date date, revenue long")
    got = {x["day"]: x for x in revenue_forecast(lines, AS_OF).collect()}
    assert sorted(got) == days[-30:]
    assert sum(x["forecast"] for x in got.values()) == pytest.approx(sum(actual[d] for d in got), rel=0.05)
    assert all(0 <= x["low"] <= x["forecast"] <= x["high"] < 1.3 * x["forecast"] for x in got.values())
    past = revenue_forecast(lines.where(f"invoice_date <= '{AS_OF}'"), AS_OF).collect()
    assert {x["day"]: x for x in past} == got


def test_ranges_hold_four_days_in_five(spark):
    r = random.Random(5)
    actual = {d: sales(d, r) for d in (AS_OF + dt.timedelta(days=k) for k in range(-300, 31))}
    lines = spark.createDataFrame(list(actual.items()), "invoice_date date, revenue long")
    days = [x for back in (0, 40, 80, 120) for x in revenue_forecast(lines, AS_OF - dt.timedelta(days=back)).collect()]
    assert len(days) == 120 and sum(x["low"] <= actual[x["day"]] <= x["high"] for x in days) >= 96


def test_forecast_without_sales_is_zero(spark):
    empty = spark.createDataFrame([], "invoice_date date, revenue long")
    got = revenue_forecast(empty, AS_OF).collect()
    assert len(got) == 30 and all((x["low"], x["forecast"], x["high"]) == (0, 0, 0) for x in got)
