"""Laws that hold on any input: checked on the regular tables and the odd-rows copy."""

import pytest
from pyspark.sql import functions as F

from aislewise import jobs
from aislewise.plans import inventory, reorder
from aislewise.sources.tables import read_raw


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_unrounded_gaps_sum_to_zero_per_product(spark, folder):
    inv = jobs.inventory_table(spark, folder)
    off = (inv.where(F.col("sales_per_dow_per_departmentproduct").isNotNull())
           .groupBy("product_id")
           .agg(F.sum(F.col("avg_sales") - F.col("sales_per_dow_per_departmentproduct")).alias("gap"),
                F.max(F.abs("avg_sales")).alias("scale"))
           .where(F.abs("gap") > 1e-9 * (F.col("scale") + 1)))
    assert off.count() == 0


def test_pair_ratio_bounds(spark, folder, store):
    feats = jobs.user_product_features(spark, folder)
    assert feats.where((F.col("Order_Range_D") < 1) | (F.col("uxp_reorder_ratio") <= 0)).count() == 0
    distinct_lines = read_raw(spark, folder, "order_products_prior").distinct()
    history = reorder.purchase_history(distinct_lines, read_raw(spark, folder, "shop_orders"))
    once = reorder.user_product_features(history, lambda df, name: store.write(df, name))
    assert once.where(F.col("uxp_reorder_ratio") > 1).count() == 0


def test_train_lines_never_change_a_feature(spark, sf001, store):
    cands = jobs.reorder_candidates(spark, sf001)
    real = read_raw(spark, sf001, "order_products_train")
    empty = real.limit(0)
    flipped = real.withColumn("reordered", 1 - F.coalesce("reordered", F.lit(0)))
    cols = reorder.KEY + reorder.FEATURES
    base = reorder.training_set(cands, real).select(*cols)
    for other in (empty, flipped):
        assert reorder.training_set(cands, other).select(*cols).exceptAll(base).count() == 0
