"""The revenue forecast against made-up patterns, and on weeks held back from real-looking feeds."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans.forecast import daily_category_revenue, revenue_forecast
from strata.queries.common import clean_tables

SCHEMA = "product_category_name string, day date, revenue double"


def test_a_regular_pattern_is_continued(spark):
    def revenue(day):
        return 500 + 0.5 * (day - dt.date(2021, 1, 1)).days + 40 * (day.weekday() == 5) + 300 * (day.month == 11 and 24 <= day.day <= 28)

    days = [dt.date(2021, 1, 1) + dt.timedelta(n) for n in range(1050)]
    rows = [("toys", d, revenue(d)) for d in days] + [("odd", days[-1], 5.0), ("odd", dt.date(1700, 1, 1), 9e9), (None, days[-3], 2.0)]
    found = revenue_forecast(spark.createDataFrame(rows, SCHEMA), days_ahead=21).collect()
    assert {r.product_category_name for r in found} == {"toys", "odd", None} and len(found) == 63
    for r in found:
        if r.product_category_name == "toys":
            assert r.day > days[-1] and abs(float(r.expected_revenue) - revenue(r.day)) < 0.05 * revenue(r.day)
        assert 0 <= r.expected_revenue < 2000
    assert revenue_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forecast_beats_the_same_weekday_of_the_last_week(spark, sf001):
    t = clean_tables(spark, sf001)
    daily = daily_category_revenue(t.orders, t.order_items, t.products)
    sales = {(r.product_category_name, r.day): r.revenue or 0.0 for r in daily.collect()}
    end = max(day for _, day in sales) - dt.timedelta(28)
    # The last known day anchors the forecast, so it has to have a sale.
    end = max(day for _, day in sales if day <= end)
    # Most categories sell nothing on most of these days.  Absolute errors per day would then favour
    # forecasting nothing, so days are compared by squared error, and weeks by what they sell in all.
    squares, weeks = [0.0, 0.0], {}
    for r in revenue_forecast(daily.filter(F.col("day") <= F.lit(end))).collect():
        week = ((r.day - end).days + 6) // 7
        sold = sales.get((r.product_category_name, r.day), 0.0)
        guesses = (float(r.expected_revenue), sales.get((r.product_category_name, r.day - dt.timedelta(7 * week)), 0.0))
        misses = weeks.setdefault((r.product_category_name, week), [0.0, 0.0])
        for k, guess in enumerate(guesses):
            squares[k] += (guess - sold) ** 2
            misses[k] += guess - sold
    ours, theirs = (sum(abs(m[k]) for m in weeks.values()) for k in (0, 1))
    assert 0 < squares[0] < squares[1] and 0 < ours < theirs
