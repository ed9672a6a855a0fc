"""Inventory planning: each product's weekday sales figure against its own weekday average.

The sales figure of a (weekday, department, product) group is the sum of a line measure
(``add_to_cart_order`` by default) over every order line of both line files. The gap
between the product's average figure and a weekday's figure is the inventory signal.

Plan shape, chosen for large line tables with a few very hot products:

1. lines join orders on ``order_id`` (the only line-sized join);
2. aggregate per (``order_dow``, ``product_id``) -- partial aggregation on the map side
   folds a hot product to a handful of rows per task before anything is shuffled;
3. only then join the product dimensions, on the aggregated rows (a department is a
   function of the product, so grouping by product is grouping by department and product);
4. the product average is a window over at most one row per weekday of the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions import rounded_gap
from aislewise.operators.joins import dealt_for, hottest, join_salting_hot_keys

SALES = "sales_per_dow_per_departmentproduct"

WEEKDAY_SALES_COLUMNS = [SALES, "department", "product_id", "aisle", "aisle_id", "order_dow"]
INVENTORY_COLUMNS = WEEKDAY_SALES_COLUMNS + ["avg_sales", "inventory"]


def join_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's attributes (inner join on ``order_id``)."""
    return lines.join(orders, "order_id", "inner").select(
        "order_id", "product_id", "add_to_cart_order", "reordered",
        "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
        "days_since_prior_order",
    )


def product_dims(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Each product with its aisle and department names; products whose aisle or
    department is null or unknown drop out. The lookups are small and Spark broadcasts
    them when their measured size is under the broadcast threshold."""
    return (
        products.join(aisles, "aisle_id", "inner")
        .join(departments, "department_id", "inner")
        .select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")
    )


def busiest_products(lines: DataFrame, hot_products: int = 64) -> DataFrame:
    """The products with the most lines, counted from a scan of ``product_id`` alone."""
    line_counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    return hottest(line_counts, ["product_id"], "_lines", hot_products)


def sales_star(lines: DataFrame, orders: DataFrame, dims: DataFrame, hot_products: int = 64) -> DataFrame:
    """Every line (repeats kept) with its order's weekday and its product's aisle and
    department; lines whose order, product, aisle or department is unknown drop out. The
    lines of the products with the most lines are salted over many tasks."""
    rows = lines.count()
    dated = lines.select("order_id", "product_id", "add_to_cart_order").join(
        dealt_for(orders.select("order_id", "order_dow"), ["order_id"], rows), "order_id", "inner")
    named = dims.select("product_id", "aisle_id", "aisle", "department")
    return join_salting_hot_keys(dated, named, ["product_id"], busiest_products(lines, hot_products), rows=rows).select(
        "order_id", "product_id", "add_to_cart_order", "order_dow", "aisle_id", "aisle", "department")


def _weekday_totals(lines: DataFrame, orders: DataFrame, measure: str) -> DataFrame:
    return (
        lines.select("order_id", "product_id", measure)
        .join(dealt_for(orders.select("order_id", "order_dow"), ["order_id"], lines.count()), "order_id", "inner")
        .groupBy("product_id", "order_dow")
        .agg(F.sum(measure).cast("double").alias(SALES))
    )


def weekday_sales(lines: DataFrame, orders: DataFrame, dims: DataFrame,
                  measure: str = "add_to_cart_order") -> DataFrame:
    """One row per (weekday, department, product) with at least one line, carrying the
    sum of ``measure`` over the group's lines as a double (NULL if every value is NULL)."""
    totals = _weekday_totals(lines, orders, measure)
    return totals.join(
        dims.select("product_id", "aisle_id", "aisle", "department"), "product_id", "inner"
    ).select(*WEEKDAY_SALES_COLUMNS)


def order_weeks(orders: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Each dated order with its weekday and ``week_start``, the Sunday on or before its date.
    Repeated rows of ``order_dates`` are copies."""
    dates = (order_dates.where(F.col("order_date").isNotNull())
             .groupBy("order_id").agg(F.max("order_date").alias("day")))
    return orders.select("order_id", "order_dow").join(dates, "order_id").select(
        "order_id", "order_dow", F.date_sub("day", F.dayofweek("day") - 1).alias("week_start"))


def weekly_trend(lines: DataFrame, orders: DataFrame, order_dates: DataFrame, dims: DataFrame,
                 measure: str = "add_to_cart_order") -> DataFrame:
    """Per product, weekday and calendar week (from Sunday): the sum of ``measure`` over its
    lines and the change from the week before, NULL without a figure for either week.

    Lines of orders without a date drop out. Sums come before the dimension join and the
    window, which holds one row per week of a product's weekday.
    """
    weekly = (lines.select("order_id", "product_id", measure).join(order_weeks(orders, order_dates), "order_id")
              .groupBy("product_id", "order_dow", "week_start")
              .agg(F.sum(measure).cast("double").alias("weekly_sales")))
    weeks = Window.partitionBy("product_id", "order_dow").orderBy("week_start")
    previous = F.when(F.lag("week_start").over(weeks) == F.date_sub("week_start", 7),
                      F.lag("weekly_sales").over(weeks))
    return weekly.withColumn("sales_change", F.col("weekly_sales") - previous).join(
        dims.select("product_id", "aisle", "department"), "product_id").select(
        "product_id", "order_dow", "week_start", "department", "aisle", "weekly_sales", "sales_change")


def inventory_gap(sales: DataFrame) -> DataFrame:
    """Add the product's mean weekday figure and the rounded gap from it.

    Weekdays without lines do not count towards the mean. The window's partitions hold at
    most one row per weekday of a product, so no partition can grow with the line count.
    """
    by_product = Window.partitionBy("product_id")
    avg = F.avg(SALES).over(by_product)
    return sales.select(
        *WEEKDAY_SALES_COLUMNS,
        avg.alias("avg_sales"),
        rounded_gap(avg, F.col(SALES)).alias("inventory"),
    )


def window_sum(lines: DataFrame, orders: DataFrame, dims: DataFrame,
               measure: str = "add_to_cart_order", hot_products: int = 64) -> DataFrame:
    """Every joined line (repeats kept) with ``group_sales``, the total of ``measure`` over
    all lines of its (weekday, department, product).

    The totals are aggregated per (weekday, product) -- a department is a function of the
    product -- joined to the product dimensions while still small, and joined back to the
    lines once. A window would hand a hot product's whole weekday group to one task; here
    the aggregate combines it map-side and the join back salts the groups of the products
    with the most lines (counted from a scan of product_id alone), so their lines spread
    over many tasks.
    """
    rows = lines.count()
    dated = lines.select("order_id", "product_id", measure).join(
        dealt_for(orders.select("order_id", "order_dow"), ["order_id"], rows), "order_id", "inner")
    totals = dated.groupBy("order_dow", "product_id").agg(
        F.sum(measure).cast("double").alias("group_sales"))
    named = totals.join(dims.select("product_id", "department"), "product_id", "inner")
    joined = join_salting_hot_keys(dated, named, ["order_dow", "product_id"],
                                   busiest_products(lines, hot_products), rows=rows)
    return joined.select(
        "order_id", "product_id", "order_dow", "department", measure, "group_sales")


def busiest_product(prior_lines: DataFrame) -> int | None:
    """The product with the most lines (ties: smallest id); one scalar reaches the driver."""
    row = (
        prior_lines.groupBy("product_id").count()
        .orderBy(F.col("count").desc(), F.col("product_id").asc())
        .limit(1).collect()
    )
    return row[0]["product_id"] if row else None


def product_check(inventory: DataFrame, product_id: int | None) -> DataFrame:
    """The inventory rows of one product. The filter is on the window's partition key, so
    Catalyst pushes it below the window, the aggregate and the joins into the scans."""
    if product_id is None:
        return inventory.limit(0)
    return inventory.where(F.col("product_id") == F.lit(product_id))


# The weekday sales figure written in Spark SQL over named DataFrames. Like ``weekday_sales`` it
# sums per weekday and product first and joins the dimensions to the sums, not to the lines.
WEEKDAY_SALES_SQL = """
SELECT t.total AS sales_per_dow_per_departmentproduct,
       d.department, t.product_id, d.aisle, d.aisle_id, t.order_dow
FROM (
    SELECT l.product_id, o.order_dow, CAST(SUM(l.{measure}) AS DOUBLE) AS total
    FROM {lines} l JOIN {orders} o ON l.order_id = o.order_id
    GROUP BY l.product_id, o.order_dow
) t
JOIN {dims} d ON t.product_id = d.product_id
"""


def weekday_sales_sql(lines: DataFrame, orders: DataFrame, dims: DataFrame,
                      measure: str = "add_to_cart_order") -> DataFrame:
    """``weekday_sales`` as Spark SQL text over the DataFrames bound as named relations."""
    if not measure.isidentifier():
        raise ValueError(f"not a column name: {measure!r}")
    return lines.sparkSession.sql(WEEKDAY_SALES_SQL.replace("{measure}", measure),
                                  lines=lines, orders=orders, dims=dims)
