"""What shoppers buy together, instead of each other, next and when: small cases worked by hand."""

import datetime
import random

import pytest

from aislewise import jobs
from aislewise.plans import baskets, inventory, sales_forecast, timing

DAY = datetime.date(2024, 3, 3)  # a Sunday


def day(n):
    return DAY + datetime.timedelta(days=n)


@pytest.fixture(scope="module")
def frames(spark):
    def make(lines, orders=(), products=(), dates=()):
        return (spark.createDataFrame(lines or [], "order_id long, product_id long, add_to_cart_order int, reordered int"),
                spark.createDataFrame(orders or [], "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
                                                    "order_hour_of_day int, days_since_prior_order double"),
                spark.createDataFrame(products or [], "product_id long, product_name string, aisle_id long, department_id long"),
                spark.createDataFrame(dates or [], "order_id long, order_date date"))
    return make


def test_bought_together_counts(frames):
    lines, _, products, _ = frames([(1, 10, 1, 0), (1, 11, 2, 0), (1, 11, 3, 0), (2, 10, 1, 0), (2, 11, 1, 0), (3, 10, 1, 0), (4, 12, 1, 0)],
                                   products=[(10, "tea", 1, 1), (12, "salt", 1, 1)])
    got = {(r.product_id, r.other_product_id): tuple(r)[2:] for r in baskets.bought_together(lines, products, 0.5).collect()}
    assert got == {(10, 11): ("tea", None, 2, 2 / 3, 4 / 3), (11, 10): (None, "tea", 2, 1.0, 4 / 3)}


def test_weekly_trend_compares_neighbouring_weeks_only(frames, spark):
    lines, orders, _, dates = frames(
        [(1, 10, 2, 0), (1, 10, 3, 0), (2, 10, 1, 0), (3, 10, 7, 0), (4, 10, None, 0), (5, 10, 4, 0), (6, 11, 4, 0)],
        [(k, 1, "prior", k, 2, 9, None) for k in range(1, 7)],
        dates=[(1, day(2)), (1, day(2)), (2, day(9)), (3, day(23)), (4, day(30)), (5, None), (6, day(2))])
    dims = spark.createDataFrame([(10, 1, "tea", "drinks")], "product_id long, aisle_id long, aisle string, department string")
    rows = {r.week_start: (r.weekly_sales, r.sales_change) for r in inventory.weekly_trend(lines, orders, dates, dims).collect()}
    assert rows == {day(0): (5.0, None), day(7): (1.0, -4.0), day(21): (7.0, None), day(28): (None, None)}


def test_waits_for_the_second_order(frames):
    # After the first order: 5 and 10 days, 30 or more, and two open gaps of 7 and 40 days.
    orders = [(1, 1, "prior", 1, 0, 9, None), (2, 1, "prior", 2, 0, 9, 5.0), (3, 2, "prior", 1, 0, 9, None),
              (4, 2, "prior", 2, 0, 9, 10.0), (5, 3, "prior", 1, 0, 9, None), (6, 3, "prior", 2, 0, 9, 30.0),
              (7, 4, "prior", 1, 0, 9, None), (8, 5, "prior", 1, 0, 9, None), (9, 6, "prior", 1, 0, 9, None)]
    _, orders, _, dates = frames([], orders, dates=[(7, day(33)), (7, day(33)), (8, day(0)), (9, None), (99, day(40))])
    got = {r.day: (r.at_risk, r.ordered, r.still_waiting) for r in timing.next_order_timing(orders, dates).where("after_order = 1").collect()}
    assert len(got) == 30 and got[0] == (5, 0, 1.0) and got[5] == (5, 1, 0.8) and got[7] == (4, 0, 0.8)
    assert got[8] == (3, 0, 0.8) and got[10][:2] == (3, 1) and got[29][:2] == (2, 0)
    assert got[29][2] == pytest.approx(0.8 * 2 / 3)


def test_forecast_uses_earlier_weeks_only(frames, spark):
    # one product sells 10 a week for six weeks, another 30; the seventh week is not over
    orders = [(k, 1, "prior", k + 1, 0, 9, None) for k in range(7)]
    lines = [(k, p, n, 0) for k in range(7) for p, n in ((1, 10), (2, 30))] + [(6, 3, 5, 0), (2, 4, None, 0)]
    lines, orders, _, dates = frames(lines, orders, dates=[(k, day(7 * k + 1)) for k in range(7)])
    dims = spark.createDataFrame([(p, 1, "tea", "drinks") for p in (1, 2, 3, 4)], "product_id long, aisle_id long, aisle string, department string")
    got = {r.product_id: tuple(r)[1:] for r in sales_forecast.weekly_sales_forecast(lines, orders, dates, dims, tested_weeks=3).collect()}
    assert set(got) == {1, 2, 4} and got[4] == (day(42), 0.0, 0.0, 0.0, 0.0)
    assert got[1] == (day(42), 10.0, pytest.approx(10), pytest.approx(0, abs=1e-9), 0.0)
    assert got[2][2] == pytest.approx(30)
    nothing = sales_forecast.weekly_sales_forecast(lines, orders, dates.limit(0), dims)
    assert nothing.count() == 0


def test_forecast_beats_repeating_the_last_week(spark, sf001, store):
    total = jobs.weekly_sales_forecast(spark, sf001, store).selectExpr("sum(forecast_error) f", "sum(repeat_error) r", "min(forecast_sales) m").first()
    assert total.f < 0.9 * total.r and total.m >= 0


def test_suggestions_are_new_ranked_and_judged(spark, sf001, store):
    rows = jobs.new_product_suggestions(spark, sf001, store)
    assert rows.groupBy("user_id").count().where("count != 10").count() == 0
    assert {r.method for r in store.read("suggestion_hits").collect()} == {"suggested", "most bought"}
