import os
import shutil
import tempfile

from aislewise.plans import inventory
from aislewise.sources.tables import read_raw
from aislewise.streaming import weekday_sales as stream
from tests.frames import spark_rows


def _split_into_files(spark, src, name, out_dir, parts):
    df = read_raw(spark, src, name)
    pieces = df.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, piece in enumerate(pieces):
        staging = tempfile.mkdtemp(prefix="aislewise-piece-")
        piece.coalesce(1).write.mode("overwrite").parquet(f"{staging}/p")
        part = next(p for p in os.listdir(f"{staging}/p") if p.endswith(".parquet"))
        paths.append((f"{staging}/p/{part}", f"{out_dir}/{name}-{i}.parquet"))
    return paths


def test_restart_neither_loses_nor_double_counts(spark, sf0001, store):
    watched = tempfile.mkdtemp(prefix="aislewise-watched-")
    files = (_split_into_files(spark, sf0001, "order_products_prior", watched, 3)
             + _split_into_files(spark, sf0001, "order_products_train", watched, 2))
    orders = read_raw(spark, sf0001, "shop_orders")
    dims = inventory.product_dims(read_raw(spark, sf0001, "products"),
                                  read_raw(spark, sf0001, "aisles"),
                                  read_raw(spark, sf0001, "departments"))
    checkpoint = f"{store.root}/ckpt"
    options = dict(file_glob="order_products_*.parquet", checkpoint=checkpoint)
    # First run sees two files, then stops.
    for src, dst in files[:2]:
        shutil.copy(src, dst)
    stream.run_until_caught_up(spark, watched, orders, dims, store, **options)
    # More files arrive; a restarted query picks up only those, one per batch.
    for src, dst in files[2:]:
        shutil.copy(src, dst)
    stream.run_until_caught_up(spark, watched, orders, dims, store, max_files_per_trigger=1, **options)
    # A rerun with nothing new changes nothing.
    result = stream.run_until_caught_up(spark, watched, orders, dims, store, **options)
    lines = read_raw(spark, sf0001, "order_products_prior").unionByName(
        read_raw(spark, sf0001, "order_products_train"))
    batch = inventory.weekday_sales(lines, orders, dims)
    assert spark_rows(result) == spark_rows(batch)


def test_running_query_picks_up_new_files(spark, sf0001, store):
    watched = tempfile.mkdtemp(prefix="aislewise-watched-")
    files = _split_into_files(spark, sf0001, "order_products_prior", watched, 2)
    orders = read_raw(spark, sf0001, "shop_orders")
    dims = inventory.product_dims(read_raw(spark, sf0001, "products"),
                                  read_raw(spark, sf0001, "aisles"),
                                  read_raw(spark, sf0001, "departments"))
    shutil.copy(*files[0])
    query = stream.start(spark, watched, orders, dims, store, available_now=False,
                         interval="1 second", checkpoint=f"{store.root}/running")
    try:
        query.processAllAvailable()
        first = store.read("weekday_sales_stream").count()
        shutil.copy(*files[1])
        query.processAllAvailable()
    finally:
        query.stop()
    batch = inventory.weekday_sales(read_raw(spark, sf0001, "order_products_prior"), orders, dims)
    assert 0 < first <= batch.count()
    assert spark_rows(store.read("weekday_sales_stream")) == spark_rows(batch)


def test_folders_old_files_and_an_early_start(spark, sf0001, store):
    """Line tables arrive as folders of part files, the second dated long before the first."""
    watched = tempfile.mkdtemp(prefix="aislewise-watched-")
    orders = read_raw(spark, sf0001, "shop_orders")
    dims = inventory.product_dims(*(read_raw(spark, sf0001, t) for t in ("products", "aisles", "departments")))
    assert stream.run_until_caught_up(spark, watched, orders, dims, store).count() == 0  # nothing has arrived
    for days, name in ((0, "order_products_train"), (400, "order_products_prior")):
        folder = f"{watched}/{name}.parquet"
        read_raw(spark, sf0001, name).repartition(3).write.parquet(folder)
        for file in os.listdir(folder):
            date = os.path.getmtime(f"{folder}/{file}") - days * 86400
            os.utime(f"{folder}/{file}", (date, date))
        result = stream.run_until_caught_up(spark, watched, orders, dims, store)
    lines = read_raw(spark, sf0001,
                     "order_products_prior").unionByName(read_raw(spark, sf0001, "order_products_train"))
    assert spark_rows(result) == spark_rows(inventory.weekday_sales(lines, orders, dims))
