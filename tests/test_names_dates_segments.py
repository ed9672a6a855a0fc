"""Products under several names, missing order dates and groups of shoppers."""

import datetime
import random

from pyspark.sql import functions as F

from aislewise import jobs
from aislewise.operators.graph import connected_components
from aislewise.plans import order_days, product_names, segments
from aislewise.sources.tables import read_raw

SUNDAY = datetime.date(2024, 3, 3)


def day(n):
    return SUNDAY + datetime.timedelta(days=n)


def groups_by_comparing_all(names, least=8):
    """Lowest id reachable over matching names, by comparing every pair of names."""
    forms = {k: "".join(c for c in name.lower() if c.isalpha() or c.isdecimal()) for k, name in names.items()}

    def match(a, b):
        if a == b:
            return bool(a)
        if min(len(a), len(b)) < least or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return [x.isalpha() and y.isalpha() for x, y in zip(a, b, strict=True) if x != y] == [True]
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short and long[i].isalpha() for i in range(len(long)))

    main = {k: k for k in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                if main[b] < main[a] and match(forms[a], forms[b]):
                    main[a], changed = main[b], True
    return main


def test_names_match_as_when_all_are_compared(spark):
    rng = random.Random(5)
    names = {1: "Tidewell Oat Drink 1 l", 2: "tidewell, OAT drink 1l", 3: "Tidewel Oat Drink 1 l", 4: "Tidewell Oat Drink 2 l",
             5: "Tidewall Oat Drink 1 l", 6: " - ", 7: "?", 8: "Tea", 9: "Tee", 10: "TEA ", 11: "Jalapeño Dip", 12: "Jalapeno Dip"}
    for k in range(20, 140):
        word = list("abcaabcab1"[:rng.choice([7, 8, 9, 10])])
        for _ in range(rng.randrange(3)):
            word[rng.randrange(len(word))] = rng.choice("abc12 -")
        names[k] = "".join(word)
    products = spark.createDataFrame(list(names.items()), "product_id long, product_name string")
    got = product_names.matched_product_names(products.repartition(5)).collect()
    want = groups_by_comparing_all(names)
    assert {r.product_id: r.main_product_id for r in got} == want
    assert all(r.group_size == list(want.values()).count(r.main_product_id) and r.product_name == names[r.product_id] for r in got)


def test_components_with_a_crowded_node(spark):
    star = spark.range(3000).selectExpr("id AS a", "CASE WHEN id % 2 = 0 THEN 5000L ELSE 1L END AS b")
    chain = spark.range(10_000, 10_040).selectExpr("id AS a", "id + 1 AS b")
    joined = spark.createDataFrame([(7000, 7000), (None, 3), (5000, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(star.union(chain).union(joined), "a", "b").collect()}
    want = {k: 0 for k in [*range(1, 3000), 5000]} | {k: 10_000 for k in range(10_001, 10_041)}
    assert {k: v for k, v in got.items() if k != v} == want


def test_estimated_dates(spark):
    # shopper 1: date 2 missing between two known; shopper 2: gap unknown, counted back; 3: no date at all
    orders = spark.createDataFrame(
        [(1, 1, 1, 0, None), (2, 1, 2, 3, 9.0), (3, 1, 3, 5, 9.0), (4, 1, 4, 1, 4.0),
         (5, 2, 1, 2, None), (6, 2, 2, 6, None), (7, 2, 3, 0, 8.0), (8, 3, 1, 0, None), (9, 4, 1, 0, None), (10, 4, 2, 6, 1.0), (11, 4, 3, 0, 1.0)],
        "order_id long, user_id long, order_number int, order_dow int, days_since_prior_order double")
    dates = spark.createDataFrame([(1, day(0)), (1, day(0)), (3, day(19)), (4, None), (7, day(21)), (9, day(14)), (11, day(14))],
                                  "order_id long, order_date date")
    got = {r.order_id: (r.order_date, r.estimated) for r in order_days.completed_dates(orders, dates).collect()}
    assert got == {
        1: (day(0), False), 2: (day(10), True),  # expected day 9, a Tuesday; the order fell on a Wednesday
        3: (day(19), False), 4: (None, None),  # expected day 23; the only Monday up to the latest date, 21, is 15
        5: (None, None), 6: (day(13), True),  # 8 days before day 21, a Saturday
        7: (day(21), False), 8: (None, None), 9: (day(14), False), 10: (None, None), 11: (day(14), False)}


def test_hidden_dates_come_back(spark, sf001):
    orders = read_raw(spark, sf001, "shop_orders")
    known = read_raw(spark, sf001, "order_dates").where("order_date IS NOT NULL").dropDuplicates(["order_id"]).join(orders, "order_id")
    hidden = known.groupBy("user_id").agg(F.min_by("order_id", F.xxhash64("order_id")).alias("order_id")).select("order_id").persist()
    left = known.join(hidden, "order_id", "left_anti").select("order_id", "order_date")
    found = order_days.completed_dates(orders, left).join(hidden, "order_id").join(
        known.select("order_id", F.col("order_date").alias("true")), "order_id")
    share = found.agg(F.avg(F.coalesce((F.abs(F.date_diff("order_date", "true")) <= 6).cast("int"), F.lit(0)))).first()[0]
    assert share >= 0.95


def test_weekly_trend_runs_from_completed_dates(spark, sf0001, store):
    completed = jobs.order_date_repair(spark, sf0001, store)
    assert completed.count() == read_raw(spark, sf0001, "shop_orders").count()
    sales = [jobs.inventory_weekly_trend(spark, sf0001, order_dates=d).agg(F.sum("weekly_sales")).first()[0] for d in (None, completed)]
    assert sales[0] < sales[1] <= jobs.weekday_sales(spark, sf0001).agg(F.sum("sales_per_dow_per_departmentproduct")).first()[0]


def test_clear_groups_become_segments_on_any_partitioning(spark):
    rng = random.Random(6)
    centres = [(5, 28.0, 3.0, 0.1), (60, 5.0, 4.0, 0.8), (20, 14.0, 25.0, 0.5)]
    rows = [(k, centres[k % 3][0] + rng.randrange(3), *(v * (1 + rng.random() / 20) for v in centres[k % 3][1:])) for k in range(400)]
    habits = spark.createDataFrame(rows, "user_id long, orders long, days_between double, basket_size double, reorder_share double")
    runs = []
    for n in (1, 7):
        found, tried = segments.shopper_segments(habits.repartition(n))
        assert [k for k, _ in tried] == list(range(2, 9)) and max(tried, key=lambda t: t[1])[0] == 3
        runs.append({r.user_id: r.segment for r in found.collect()})
    assert runs[0] == runs[1] and len({(k % 3, s) for k, s in runs[0].items()}) == 3
    alone, tried = segments.shopper_segments(habits.limit(1))
    assert [r.segment for r in alone.collect()] == [1] and tried == []


def test_habits_of_shoppers(spark):
    orders = spark.createDataFrame([(1, 1, None), (2, 1, 6.0), (3, 1, 8.0), (4, 2, None)], "order_id long, user_id long, days_since_prior_order double")
    lines = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (1, 2, None), (2, 1, 1), (9, 1, 1)], "order_id long, product_id long, reordered int")
    assert {r.user_id: tuple(r)[1:] for r in segments.shopper_habits(orders, lines).collect()} == {
        1: (3, 7.0, 1.5, 0.5), 2: (1, None, None, None)}


def test_long_names_are_joined_by_digests(spark):
    name = "Smoked Almond Butter " * 20
    products = spark.createDataFrame([(1, name), (2, name.replace("Butter", "Buter", 1)), (3, "Oat Drink")], "product_id long, product_name string")
    assert {(r[0], r[2], r[3]) for r in product_names.matched_product_names(products).collect()} == {(1, 1, 2), (2, 1, 2), (3, 3, 1)}
    forms = products.selectExpr("product_id AS form_id", "product_name AS form", "unhex(md5(product_name)) AS digest")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = product_names._one_letter_apart(forms, 8)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(digest#" in plan and "hashpartitioning(form#" not in plan
