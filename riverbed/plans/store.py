"""Jobs over the operational store snapshot: customers, orders and products.

Orders are the large, growing table with skewed purchasers and products; customers grow
with them; the product catalogue is a bounded lookup. Per-customer results are
aggregated before they are joined, so a hot purchaser is reduced map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.relational import approx_lower_median, latest_per_key, top_k
from riverbed.operators.sequences import number_rows, over_segments, ranked
from riverbed.sources.files import parquet_roundtrip, read_table
from riverbed.workspace import fresh_dir

#: Load time stamped on the snapshot report when the caller gives none.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _orders(spark, folder):
    return read_table(spark, folder, "shop_orders")


def _products(spark, folder):
    return read_table(spark, folder, "shop_products")


def shipped_weight_per_customer(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of weight * quantity per customer, null without orders or known weights.

    Orders meet the catalogue (broadcast where Spark finds it small), are summed per
    purchaser with partial aggregation, and only then meet the customers.
    """
    cat = products.select(F.col("id").alias("product_id"), "weight")
    per_customer = (orders.select("purchaser", "product_id", "quantity")
                    .join(cat, "product_id", "left")
                    .groupBy("purchaser").agg(F.sum(F.col("weight") * F.col("quantity")).alias("total_weight")))
    return customers.join(per_customer, customers.id == per_customer.purchaser, "left").drop("purchaser")


def customer_weight_snapshot(spark: SparkSession, folder: str, max_customer_id: int | None = None,
                             load_dttm: dt.datetime | None = None, out_path: str | None = None) -> DataFrame:
    """Total shipped weight per customer with the load time, overwritten as Parquet and read back."""
    customers = read_table(spark, folder, "shop_customers").select("id", "first_name", "last_name")
    if max_customer_id is not None:
        customers = customers.filter(F.col("id") <= max_customer_id)
    load = F.lit(load_dttm or DEFAULT_LOAD_TIME).cast("timestamp")
    report = (shipped_weight_per_customer(customers, _orders(spark, folder), _products(spark, folder))
              .select("id", "first_name", "last_name", F.col("total_weight").cast("double"), load.alias("load_dttm")))
    return parquet_roundtrip(report, out_path or fresh_dir(spark, "customer-weight"))


def orders_above_average(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    """Purchasers with at least ``min_orders`` orders whose mean quantity beats the overall mean.

    The overall mean is a one-row aggregate evaluated once and used as a literal.
    """
    orders = _orders(spark, folder).select("purchaser", "quantity")
    overall = orders.agg(F.avg("quantity")).first()[0]
    per = orders.groupBy("purchaser").agg(F.count(F.lit(1)).alias("orders"), F.avg("quantity").alias("mean_quantity"))
    if overall is None:
        return per.limit(0)
    return per.filter((F.col("orders") >= min_orders) & (F.col("mean_quantity") > F.lit(overall)))


def customer_largest_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchaser, the order with the largest quantity; ties to the larger id."""
    orders = _orders(spark, folder)
    best = latest_per_key(orders, ["purchaser"], [F.col("quantity"), F.col("id")], ["id", "quantity", "order_date"])
    return best.select("purchaser", "id", "quantity", "order_date")


def product_quantity_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: order count and a lower median of quantity (an input value, rank error <= 1e-4)."""
    return _orders(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        approx_lower_median("quantity").cast("int").alias("median_quantity"),
    )


def orders_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running quantity per purchaser by date (peers share), order count per purchaser and
    the running quantity over all orders.

    Both windows run on aggregates: per (purchaser, date) and per date. A hot purchaser
    therefore brings only its distinct dates into one window task, and the global running
    sum sees one row per date. The results are joined back to the orders.
    """
    orders = _orders(spark, folder).select("id", "purchaser", "order_date", "quantity")
    per_day = orders.groupBy("purchaser", "order_date").agg(F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("purchaser").orderBy("order_date")
    per_day = per_day.select(
        "purchaser", "order_date",
        F.sum("q").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_quantity"),
        F.sum("n").over(Window.partitionBy("purchaser")).alias("customer_orders"),
    )
    per_date = orders.groupBy("order_date").agg(F.sum("quantity").alias("q"))
    per_date = per_date.select("order_date", F.sum("q").over(Window.orderBy("order_date")).alias("overall_running"))
    out = orders.join(per_day, ["purchaser", "order_date"]).join(per_date, "order_date")
    return out.select("id", "purchaser", "order_date", F.col("running_quantity").cast("bigint"),
                      F.col("customer_orders").cast("bigint"), F.col("overall_running").cast("bigint"))


HISTORY_ORDER = ["order_date", "id"]


def orders_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity two orders ahead (null past the end) and behind (0 before the start), first,
    last-so-far (date peers included) and last quantity of each purchaser's history.

    A hot purchaser's history is split over tasks, which exchange only the two orders at
    each edge. The last quantity among date peers is an aggregate per (purchaser, date)
    joined back on that pair.
    """
    orders = _orders(spark, folder).select("id", "purchaser", "order_date", "quantity")
    numbered = number_rows(orders, "purchaser", HISTORY_ORDER, carry=["quantity"])
    near = over_segments(numbered, "purchaser", 2, {
        "lead2": lambda history: F.lead("quantity", 2).over(history),
        "lag2": lambda history: F.lag("quantity", 2, 0).over(history)})
    peers = orders.groupBy("purchaser", "order_date").agg(F.max_by("quantity", "id").alias("last_so_far"))
    return near.join(peers, ["purchaser", "order_date"]).select(
        "id", "purchaser", "lead2", "lag2", F.col("__first_quantity").alias("first_qty"), "last_so_far",
        F.col("__last_quantity").alias("last_qty"))


#: Row frames of ``orders_row_frames``: column name -> (start, end); None is unbounded.
ROW_FRAMES = {
    "m_2p_0": (-2, 0), "m_2p_u": (-2, None), "m_1p_2f": (-1, 2), "m_2p_1p": (-2, -1),
    "m_1f_2f": (1, 2), "m_u_0": (None, 0), "m_0_0": (0, 0), "m_0_1f": (0, 1),
    "m_0_u": (0, None), "m_u_1p": (None, -1), "m_u_1f": (None, 1), "m_u_u": (None, None),
}


def orders_row_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum quantity over twelve row frames of each purchaser's ordered history.

    A frame open at one end is the larger of its part in the task's own segment of the
    history and the maximum of the segments beyond that end.
    """
    orders = _orders(spark, folder).select("id", "purchaser", "order_date", "quantity")
    numbered = number_rows(orders, "purchaser", HISTORY_ORDER, peaks=["quantity"])

    def frame(start: int | None, end: int | None):
        rows = (Window.unboundedPreceding if start is None else start, Window.unboundedFollowing if end is None else end)
        beyond = [F.col("__before_quantity")] * (start is None) + [F.col("__after_quantity")] * (end is None)
        return lambda history: F.greatest(F.max("quantity").over(history.rowsBetween(*rows)), *beyond, F.lit(None))

    frames = over_segments(numbered, "purchaser", 2, {name: frame(*bounds) for name, bounds in ROW_FRAMES.items()})
    return frames.select("id", *[F.col(name).cast("int").alias(name) for name in ROW_FRAMES])


def product_weight_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank, dense rank, relative rank, cumulative share and quartile of products by weight."""
    ranks = ranked(_products(spark, folder).select("id", "weight"), "weight", "id", 4)
    return ranks.select("id", "weight", F.col("rank").cast("int"), F.col("dense_rank").cast("int"), "pct_rank", "cume",
                        F.col("tile").cast("int").alias("quartile"))


def top_products_by_weight(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most shipped weight (sum of quantity * weight), ties by id."""
    cat = _products(spark, folder).filter(F.col("weight").isNotNull()).select(F.col("id").alias("product_id"), "name", "weight")
    shipped = (_orders(spark, folder).select("product_id", "quantity").join(cat, "product_id")
               .groupBy("product_id").agg(F.first("name").alias("name"),
                                          F.sum(F.col("quantity") * F.col("weight")).alias("shipped")))
    best = top_k(shipped, [F.desc("shipped"), F.asc("product_id")], k)
    return best.select(F.col("rank").cast("int"), F.col("product_id").alias("id"), "name", "shipped")


def customer_order_joins(spark: SparkSession, folder: str, heavy_weight: float = 10.0) -> DataFrame:
    """Per id of a full outer join of customers and orders: order count, whether it has
    orders, whether any order is of a heavy product, and whether the customer row exists."""
    heavy = _products(spark, folder).filter(F.col("weight") > heavy_weight).select(F.col("id").alias("product_id"))
    orders = _orders(spark, folder).select("purchaser", "product_id")
    heavy_orders = orders.join(heavy, "product_id", "left_semi").select("purchaser").distinct() \
        .withColumn("heavy", F.lit(True))
    per = orders.groupBy("purchaser").agg(F.count(F.lit(1)).alias("orders"))
    per = per.join(heavy_orders, "purchaser", "left")
    cust = read_table(spark, folder, "shop_customers").select("id", F.lit(True).alias("in_customers"))
    out = cust.join(per, cust.id == per.purchaser, "full")
    orders_n = F.coalesce("orders", F.lit(0)).cast("bigint")
    return out.select(
        F.coalesce("id", "purchaser").alias("id"),
        F.coalesce("in_customers", F.lit(False)).alias("in_customers"),
        orders_n.alias("orders"), (orders_n > 0).alias("has_orders"),
        F.coalesce("heavy", F.lit(False)).alias("heavy"),
    )


def customer_order_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Nested profile per customer: sorted distinct products, name struct, orders per year
    and sorted distinct products per year (empty collections when there are no orders).

    Orders are reduced to (purchaser, year, product) first, so each collected list is
    bounded by a customer's distinct products and years, not by its order count.
    """
    orders = _orders(spark, folder).select("purchaser", F.year("order_date").alias("y"), "product_id")
    cells = orders.groupBy("purchaser", "y", "product_id").agg(F.count(F.lit(1)).alias("n"))
    years = cells.groupBy("purchaser", "y").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("product_id")).alias("products"))
    per = years.groupBy("purchaser").agg(
        F.map_from_entries(F.collect_list(F.struct("y", "n"))).alias("orders_by_year"),
        F.map_from_entries(F.collect_list(F.struct("y", "products"))).alias("products_by_year"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("products")))).alias("products"),
    )
    cust = read_table(spark, folder, "shop_customers").select("id", "first_name", "last_name")
    out = cust.join(per, cust.id == per.purchaser, "left")
    return out.select(
        "id",
        F.coalesce("products", F.array().cast("array<bigint>")).alias("products"),
        F.struct("first_name", "last_name").alias("name"),
        F.coalesce("orders_by_year", F.create_map().cast("map<int,bigint>")).cast("map<int,bigint>").alias("orders_by_year"),
        F.coalesce("products_by_year", F.create_map().cast("map<int,array<bigint>>")).alias("products_by_year"),
    )


def orders_sample(spark: SparkSession, folder: str, fraction: float = 0.01, with_replacement: bool = False,
                  seed: int = 17) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample of orders; the same seed and input
    give the same rows."""
    return _orders(spark, folder).sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


# DuckDB statements of the same results, used by the tests as independent oracles.

CUSTOMER_WEIGHT_SNAPSHOT_SQL = """
select c.id, c.first_name, c.last_name, sum(p.weight * o.quantity)::double as total_weight,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' as load_dttm
from shop_customers c left join shop_orders o on o.purchaser = c.id left join shop_products p on o.product_id = p.id
group by c.id, c.first_name, c.last_name
"""

ORDERS_ABOVE_AVERAGE_SQL = """
select purchaser, count(*) as orders, avg(quantity) as mean_quantity from shop_orders group by purchaser
having count(*) >= 3 and avg(quantity) > (select avg(quantity) from shop_orders)
"""

CUSTOMER_LARGEST_ORDER_SQL = """
select purchaser, id, quantity, order_date from (
  select *, row_number() over (partition by purchaser order by quantity desc, id desc) as rn from shop_orders)
where rn = 1
"""

PRODUCT_QUANTITY_MEDIAN_SQL = """
select product_id, count(*) as orders, quantile_disc(quantity, 0.5)::int as median_quantity
from shop_orders group by product_id
"""

ORDERS_RUNNING_TOTALS_SQL = """
select id, purchaser, order_date,
  (sum(quantity) over (partition by purchaser order by order_date range between unbounded preceding and current row))::bigint as running_quantity,
  (count(*) over (partition by purchaser))::bigint as customer_orders,
  (sum(quantity) over (order by order_date range between unbounded preceding and current row))::bigint as overall_running
from shop_orders
"""

ORDERS_LEAD_LAG_SQL = """
select id, purchaser,
  lead(quantity, 2) over w as lead2,
  lag(quantity, 2, 0) over w as lag2,
  first_value(quantity) over (partition by purchaser order by order_date, id rows between unbounded preceding and unbounded following) as first_qty,
  last_value(quantity) over (partition by purchaser, order_date order by id rows between unbounded preceding and unbounded following) as last_so_far,
  last_value(quantity) over (partition by purchaser order by order_date, id rows between unbounded preceding and unbounded following) as last_qty
from shop_orders window w as (partition by purchaser order by order_date, id)
"""

ORDERS_ROW_FRAMES_SQL = """
select id,
  max(quantity) over (w rows between 2 preceding and current row) as m_2p_0,
  max(quantity) over (w rows between 2 preceding and unbounded following) as m_2p_u,
  max(quantity) over (w rows between 1 preceding and 2 following) as m_1p_2f,
  max(quantity) over (w rows between 2 preceding and 1 preceding) as m_2p_1p,
  max(quantity) over (w rows between 1 following and 2 following) as m_1f_2f,
  max(quantity) over (w rows between unbounded preceding and current row) as m_u_0,
  max(quantity) over (w rows between current row and current row) as m_0_0,
  max(quantity) over (w rows between current row and 1 following) as m_0_1f,
  max(quantity) over (w rows between current row and unbounded following) as m_0_u,
  max(quantity) over (w rows between unbounded preceding and 1 preceding) as m_u_1p,
  max(quantity) over (w rows between unbounded preceding and 1 following) as m_u_1f,
  max(quantity) over (w rows between unbounded preceding and unbounded following) as m_u_u
from shop_orders window w as (partition by purchaser order by order_date, id)
"""

PRODUCT_WEIGHT_RANKS_SQL = """
select id, weight,
  (rank() over (order by weight asc nulls first))::int as rank,
  (dense_rank() over (order by weight asc nulls first))::int as dense_rank,
  percent_rank() over (order by weight asc nulls first) as pct_rank,
  cume_dist() over (order by weight asc nulls first) as cume,
  (ntile(4) over (order by weight asc nulls first, id))::int as quartile
from shop_products
"""

TOP_PRODUCTS_BY_WEIGHT_SQL = """
with s as (select p.id, p.name, sum(o.quantity * p.weight) as shipped
           from shop_orders o join shop_products p on o.product_id = p.id where p.weight is not null group by p.id, p.name)
select (row_number() over (order by shipped desc, id))::int as rank, id, name, shipped
from s order by shipped desc, id limit 10
"""

CUSTOMER_ORDER_JOINS_SQL = """
with o as (select o.purchaser, count(*) as n, bool_or(coalesce(p.weight > 10, false)) as heavy
           from shop_orders o left join shop_products p on o.product_id = p.id group by o.purchaser)
select coalesce(c.id, o.purchaser) as id, c.id is not null as in_customers, coalesce(o.n, 0)::bigint as orders,
       coalesce(o.n, 0) > 0 as has_orders, coalesce(o.heavy, false) as heavy
from shop_customers c full join o on c.id = o.purchaser
"""

CUSTOMER_ORDER_NESTED_SQL = """
with cells as (select purchaser, year(order_date)::int as y, product_id, count(*) as n from shop_orders group by all),
yrs as (select purchaser, y, sum(n)::bigint as n, list_sort(list(product_id)) as products from cells group by all),
per as (select purchaser, map_from_entries(list((y, n))) as orders_by_year,
               map_from_entries(list((y, products))) as products_by_year,
               list_sort(list_distinct(flatten(list(products)))) as products from yrs group by purchaser)
select c.id, coalesce(per.products, []::bigint[]) as products,
       {'first_name': c.first_name, 'last_name': c.last_name} as name,
       coalesce(per.orders_by_year, map()) as orders_by_year,
       coalesce(per.products_by_year, map()) as products_by_year
from shop_customers c left join per on c.id = per.purchaser
"""
