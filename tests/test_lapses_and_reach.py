"""Lapsed shoppers as a stream, distinct shoppers from sketches, and sequences of purchases."""

import datetime
from collections import defaultdict

import pytest

from aislewise import jobs
from aislewise.plans import reach, sequences
from aislewise.sources.stage import checkpointed
from aislewise.sources.tables import read_raw
from aislewise.streaming import lapsed_shoppers
from tests.frames import spark_rows

DAY = datetime.date(2024, 1, 1)


def day(n):
    return DAY + datetime.timedelta(days=n)


def test_lapses_whatever_the_order_of_arrival_and_restarts(spark, store, tmp_path):
    # shopper 1 stops for 40 days, then 30 (no lapse); 2 never returns; 3 ordered 30 days ago
    dates = {1: day(0), 2: day(40), 3: day(70), 4: day(10), 5: day(72), 6: None, 7: day(102)}
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 3), (6, 2), (8, 2)], "order_id long, user_id long")
    parts = [[7, 5], [1, 1, 6], [3, 4], [2]]  # order 7 is not in shop_orders

    def arrive(k):
        spark.createDataFrame([(o, dates[o]) for o in parts[k]], "order_id long, order_date date").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/order_dates.parquet")

    def current():
        rows = lapsed_shoppers.run_until_caught_up(spark, f"{tmp_path}/order_dates*.parquet", orders, store, max_files_per_trigger=1)
        return sorted(map(tuple, rows.collect()))

    arrive(0)
    assert current() == []
    arrive(1)
    assert current() == [(1, day(0), day(31), None)]
    arrive(2)
    assert current() == [(1, day(0), day(31), day(70)), (2, day(10), day(41), None)]
    arrive(3)  # a late row moves the return forward
    want = [(1, day(0), day(31), day(40)), (2, day(10), day(41), None)]
    assert current() == want and current() == want


@pytest.fixture(scope="module")
def reached(spark, sf001):
    """Per aisle and week, the exact set of shoppers."""
    orders = {r.order_id: r.user_id for r in read_raw(spark, sf001, "shop_orders").collect()}
    weeks = {r.order_id: r.order_date - datetime.timedelta(days=r.order_date.isoweekday() % 7)
             for r in read_raw(spark, sf001, "order_dates").where("order_date IS NOT NULL").collect()}
    aisles = {r.product_id: r.aisle_id for r in read_raw(spark, sf001, "products").collect()}
    found = defaultdict(set)
    for r in jobs.union_lines(spark, sf001).select("order_id", "product_id").collect():
        if r.order_id in orders and r.order_id in weeks and aisles.get(r.product_id) is not None:
            found[aisles[r.product_id], weeks[r.order_id]].add(orders[r.order_id])
    return found


def test_reach_is_within_the_stated_error(spark, sf001, store, reached):
    rows = jobs.shopper_reach(spark, sf001, store, spans=(1, 4, 52)).collect()
    assert len(rows) == 3 * len(reached)
    far = 0
    for r in rows:
        weeks = (r.week_start - datetime.timedelta(days=7 * k) for k in range(r.span_weeks))
        exact = len(set().union(*(reached.get((r.aisle_id, w), ()) for w in weeks)))
        far += abs(r.shoppers - exact) > max(1, 0.05 * exact)
        assert abs(r.shoppers - exact) <= max(2, 0.15 * exact)
    assert far <= 0.05 * len(rows)
    other = reach.shoppers_reached(store.read("aisle_week_shoppers"), [2])  # no order lines needed
    assert other.count() == len(reached)


def test_sequences_need_later_orders(spark):
    # of four shoppers two buy 1, then 2, then 3; one has 1 and 2 in the same order; one buys 1 twice
    baskets = {(1, 1): [1], (1, 2): [2], (1, 3): [3], (2, 1): [1, 9], (2, 2): [2], (2, 4): [2, 3], (3, 1): [1, 2], (4, 1): [1], (4, 2): [1]}
    orders = [(10 * u + n, u, n) for u, n in baskets]
    lines = [(10 * u + n, p) for (u, n), items in baskets.items() for p in items] * 2
    got = sequences.purchase_sequences(spark.createDataFrame(lines, "order_id long, product_id long"),
                                       spark.createDataFrame(orders, "order_id long, user_id long, order_number int"), 0.5)
    assert {tuple(r.products): (r.shoppers, r.confidence) for r in got.collect()} == {
        (1, 2): (2, 0.5), (1, 3): (2, 0.5), (2, 3): (2, 2 / 3), (1, 2, 3): (2, 1.0)}


def test_sequences_count_every_shopper_with_lines(spark):
    # shoppers 1 and 2 buy 1, then 2; shopper 3 and orders without a shopper count as one more each,
    # though their products are rare or missing; shopper 4 has no lines, the last line no order
    orders = [(11, 1, 1), (12, 1, 2), (21, 2, 1), (22, 2, 2), (31, 3, 1), (40, None, 1), (51, 4, 1), (13, 1, None)]
    lines = [(11, 1), (12, 2), (21, 1), (22, 2), (31, 7), (40, None), (13, 2), (99, 1)]
    tables = (spark.createDataFrame(lines, "order_id long, product_id long"),
              spark.createDataFrame(orders, "order_id long, user_id long, order_number int"))
    assert [tuple(r) for r in sequences.purchase_sequences(*tables, 0.5).collect()] == [([1, 2], 2, 1.0)]
    assert sequences.purchase_sequences(*tables, 0.51).count() == 0
    assert sequences.purchase_sequences(tables[0].limit(0), tables[1]).count() == 0


def test_sequences_leave_out_rare_products_before_shoppers_are_joined(spark, monkeypatch):
    stored = []

    def kept(df):
        stored.append(checkpointed(df))
        return stored[-1]

    monkeypatch.setattr(sequences, "checkpointed", kept)
    lines = [(10 * u + n, p) for u in range(9) for n, p in ((1, 1), (2, 2), (2, 100 + u))]
    found = sequences.purchase_sequences(
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame([(10 * u + n, u, n) for u in range(9) for n in (1, 2)], "order_id long, user_id long, order_number int"))
    assert [tuple(r) for r in found.collect()] == [([1, 2], 9, 1.0)]
    assert {r.product_id for df in stored if "product_id" in df.columns for r in df.collect()} == {1, 2}


def test_longer_patterns_never_have_more_followers(spark, sf001):
    rows = {tuple(r.products): r.shoppers for r in jobs.purchase_sequences(spark, sf001, 0.1).collect()}
    assert any(len(p) == 3 for p in rows)
    for p, n in rows.items():
        assert all(n <= rows[p[:k] + p[k + 1:]] for k in range(len(p)) if len(p) == 3)


def test_lapse_job_equals_the_batch_form(spark, sf0001, store):
    orders, dates = read_raw(spark, sf0001, "shop_orders"), read_raw(spark, sf0001, "order_dates")
    batch = lapsed_shoppers.lapses(lapsed_shoppers.order_days(dates, orders))
    assert spark_rows(jobs.lapsed_shopper_stream(spark, sf0001, store)) == spark_rows(batch)
