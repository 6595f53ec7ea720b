"""Store totals at every level of time, place and product.

A dashboard that drills down from years to months, from regions to cities or
from categories to sub-categories reads its numbers here instead of the
orders.  Each row belongs to one level of each hierarchy; columns below its
levels are NULL.  As NULL is also a value in the data, the level columns tell
the two apart.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.plans.store import clean_store_lines
from retailscope.session import work_dir

#: Levels of each hierarchy, with the columns that each adds to the one before.
TIME = {"all": [], "year": ["year"], "month": ["month"]}
PLACE = {"all": [], "region": ["region"], "state": ["state"], "city": ["city"]}
PRODUCT = {"all": [], "category": ["category"], "sub_category": ["sub_category"]}
COLUMNS = [c for levels in (TIME, PLACE, PRODUCT) for added in levels.values() for c in added]


def _down_to(levels: dict[str, list[str]]) -> list[list[str]]:
    """The columns in use at each level."""
    added = list(levels.values())
    return [sum(added[: depth + 1], []) for depth in range(len(added))]


def _first_rows(orders: DataFrame) -> DataFrame:
    """Mark where a customer first appears in each group of every level.

    For each time and product level, ``new_<time>_<product>`` is the depth of the
    highest place level at which the row is its customer's first one; it is the
    first at all levels below too.  Once the rows of a customer are together,
    the sorts need no further shuffle."""
    marked = orders.repartition("customer_name")
    places = list(PLACE)[1:]
    for (time, times), (kind, kinds) in product(zip(TIME, _down_to(TIME)), zip(PRODUCT, _down_to(PRODUCT))):
        window = Window.partitionBy("customer_name", *times, *kinds).orderBy(*places)
        before = F.col("before")
        depth = F.when(before.isNull(), 0)
        for k, place in enumerate(places, 1):
            depth = depth.when(~before[place].eqNullSafe(F.col(place)), k)
        marked = marked.withColumn("before", F.lag(F.struct(*places)).over(window))
        marked = marked.withColumn(f"new_{time}_{kind}", depth.otherwise(len(PLACE))).drop("before")
    return marked


def sales_cube(clean: DataFrame) -> DataFrame:
    """One row for each combination of values at each of the 36 combinations
    of levels: number of ``orders``, distinct ``customers`` by name, and sums of
    sales, quantity and profit.

    A customer counts at the first of its rows in a group.  So customers add up
    like sales do, and all levels are computed from the totals of the lowest
    one instead of from the orders."""
    dated = clean.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    orders = _first_rows(dated.select(*COLUMNS, "customer_name", "sales", "quantity", "profit"))
    levels = list(product(TIME, PLACE, PRODUCT))
    named = F.col("customer_name").isNotNull()
    customers = {
        "_".join(level): F.count_if(named & (F.col(f"new_{level[0]}_{level[2]}") <= list(PLACE).index(level[1])))
        for level in levels
    }
    sums = {"orders": F.count(F.lit(1)), "sales": F.sum("sales"), "quantity": F.sum("quantity"), "profit": F.sum("profit")}
    lowest = orders.groupBy(*COLUMNS).agg(*(c.alias(name) for name, c in (sums | customers).items()))
    names = ["time_level", "place_level", "product_level"]
    at_levels = F.array(
        *(F.struct(*(F.lit(x).alias(n) for n, x in zip(names, level)), F.col("_".join(level)).alias("customers")) for level in levels)
    )
    rows = lowest.select(*COLUMNS, *sums, F.inline(at_levels))
    for name, hierarchy in zip(names, (TIME, PLACE, PRODUCT)):
        for depth, added in enumerate(hierarchy.values()):
            used = F.col(name).isin(list(hierarchy)[depth:])
            rows = rows.withColumns({c: F.when(used, F.col(c)) for c in added})
    return rows.groupBy(*names, *COLUMNS).agg(
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
        F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("profit").cast("decimal(20,2)").alias("total_profit"),
    )


def at_level(cube: DataFrame, time: str = "all", place: str = "all", product: str = "all") -> DataFrame:
    """The rows of a cube at one combination of levels."""
    levels = {"time_level": time, "place_level": place, "product_level": product}
    rows = cube
    for column, level in levels.items():
        rows = rows.where(F.col(column) == level)
    return rows.drop(*levels)


def write_sales_cube(clean: DataFrame, path: str) -> DataFrame:
    """Write the cube of cleaned orders to the new folder ``path``, a folder
    for each level of time and place, and return it read back."""
    cube = sales_cube(clean)
    cube.repartition("time_level", "place_level").write.partitionBy("time_level", "place_level").parquet(path)
    return clean.sparkSession.read.schema(cube.schema).parquet(path).select(cube.columns)


def store_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store totals at every level, written to a new work folder."""
    return write_sales_cube(clean_store_lines(spark, data_dir), work_dir(spark, "sales-cube"))
