"""Lead scores on leads and sales made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from leadflow.operators.scoring import lead_scoring

AS_OF = dt.date(2026, 6, 30)
LEADS, LINES = "phone string, lead_date date", "phone string, invoice_date date, revenue long"


def test_recent_leads_score_higher_and_the_mean_is_right(spark):
    r = random.Random(2)
    leads = [(f"p{k}", dt.date(2026, 1, 1) + dt.timedelta(days=r.randrange(220))) for k in range(6000)]
    sales = [(p, d + dt.timedelta(days=r.randrange(1, 25)), 100) for p, d in leads if r.random() < 0.4]
    future = [x for x in sales if x[1] > AS_OF]
    staged = spark.createDataFrame([*leads, (None, AS_OF), ("late", AS_OF + dt.timedelta(days=1))], LEADS)
    got = {x["phone"]: x for x in lead_scoring(staged, spark.createDataFrame(sales, LINES), AS_OF).collect()}
    assert set(got) == {p for p, d in leads if d <= AS_OF}
    bought = {p for p, d, _ in future if d <= AS_OF + dt.timedelta(days=30)} & set(got)
    assert sum(x["score"] for x in got.values()) == pytest.approx(len(bought), rel=0.25)
    mean = lambda phones: sum(got[p]["score"] for p in phones) / len(phones)
    assert mean(bought) > 3 * mean(set(got) - bought)
    assert {p for p, x in got.items() if x["bought_before"]} == {p for p, d, _ in sales if d <= AS_OF} & set(got)
    known = spark.createDataFrame([x for x in sales if x not in future], LINES)
    assert {x["phone"]: x for x in lead_scoring(staged, known, AS_OF).collect()} == got


def test_nothing_to_learn_from(spark):
    staged = spark.createDataFrame([("a", AS_OF)], LEADS)
    assert [tuple(x) for x in lead_scoring(staged, spark.createDataFrame([], LINES), AS_OF).collect()] == [("a", AS_OF, False, 0.0)]
