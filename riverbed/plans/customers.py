"""Customer activity and product sales reports, and the history of captured customer changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.baskets import bought_together
from riverbed.operators.changes import STATE_COLUMNS, change_state, parse_changes, snapshot_state
from riverbed.plans.changes import CDC_CHANGE_PARSE_SQL, dedupe_redeliveries
from riverbed.sources.files import read_table
from riverbed.workspace import fresh_dir


def customer_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order activity of every customer: ``id, orders, mean_quantity, has_best_seller, reordered``.

    Orders are first reduced to one row per customer and product. A product was reordered if
    its earliest and latest order dates differ. Customers without orders get zero, null and false.
    """
    best = (orders.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
            .orderBy(F.desc("sold"), "product_id").select("product_id").first())
    per_product = orders.groupBy("purchaser", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("sold"),
        (F.min("order_date") < F.max("order_date")).alias("again"))
    is_best = F.col("product_id") == F.lit(best[0] if best else None)
    activity = per_product.groupBy("purchaser").agg(
        F.sum("orders").alias("orders"), F.sum("sold").alias("sold"), F.bool_or(is_best).alias("best"), F.bool_or("again").alias("again"))
    # Whole-number arithmetic rounds half up without passing through a rounded quotient.
    hundredths = F.expr("sign(sold) * ((200 * abs(sold) + orders) div (2 * orders))").cast("decimal(14,0)")
    return activity.join(customers.select("id"), F.col("purchaser") == F.col("id"), "right").select(
        "id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), (hundredths / 100).cast("decimal(12,2)").alias("mean_quantity"),
        F.coalesce("best", F.lit(False)).alias("has_best_seller"), F.coalesce("again", F.lit(False)).alias("reordered"))


def refresh_customer_segments(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace all rows of an existing segment table with the current order activity."""
    rows = customer_segments(read_table(spark, folder, "shop_customers"), read_table(spark, folder, "shop_orders"))
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def address_trace(customers: DataFrame, captured: DataFrame) -> DataFrame:
    """For each customer whose e-mail address captured changes carry, how many do, and how many of them are of another id.

    A delete carries the address that was there before. Customers' addresses count without
    outer spaces and in lower case; blank ones match nothing.
    """
    carried = F.when(F.col("op") == "d", F.col("before_email")).otherwise(F.col("after_email"))
    changes = captured.select(F.col("id").alias("changed_id"), F.lower(F.trim(carried)).alias("address"))
    own = F.when(F.trim("email") != "", F.lower(F.trim("email")))
    # Changes of one address and id are counted before the join, so a busy address is one row of it.
    counts = changes.groupBy("address", "changed_id").agg(F.count(F.lit(1)).alias("changes"))
    return customers.join(counts, own == F.when(F.col("address") != "", F.col("address"))).groupBy("id").agg(
        F.sum("changes").alias("changes"),
        F.sum(F.when(F.col("changed_id") == F.col("id"), 0).otherwise(F.col("changes"))).cast("bigint").alias("of_others"))


def product_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products to recommend beside each catalogue product, by the customers who bought both."""
    return bought_together(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shop_products"))


def customer_address_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Captured changes that carry the address of a customer of the snapshot, to find addresses in use by several."""
    captured, _ = parse_changes(dedupe_redeliveries(read_table(spark, folder, "cdc_messages")))
    return address_trace(read_table(spark, folder, "shop_customers"), captured)


def product_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity of every catalogue product in every month of the order history, with its trend.

    Orders are summed per product and month before the windows, which then see one row per month.
    """
    orders = read_table(spark, folder, "shop_orders").withColumn("month", F.trunc("order_date", "month"))
    first, last = orders.agg(F.min("month"), F.max("month")).first()
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    calendar = read_table(spark, folder, "shop_products").select(F.col("id").alias("product_id"), F.explode(span).alias("month"))
    sold = orders.groupBy("product_id", "month").agg(F.sum("quantity").alias("sold"))
    monthly = calendar.join(sold, ["product_id", "month"], "left").select(
        "product_id", "month", F.coalesce("sold", F.lit(0)).cast("bigint").alias("quantity"))
    return spark.sql("""
        SELECT product_id, month, quantity, avg(quantity) OVER trailing AS trailing_mean, max(quantity) OVER nearby AS nearby_max,
               quantity > 0 AND quantity = max(quantity) OVER nearby AS is_peak, quantity - lag(quantity) OVER by_month AS change
        FROM {monthly}
        WINDOW by_month AS (PARTITION BY product_id ORDER BY month),
               trailing AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
               nearby AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING)""", monthly=monthly)


def customer_versions(log: DataFrame) -> DataFrame:
    """Every version of each id in a log of state rows, with the log positions between which it held.

    A delete ends a version and starts none. The window holds the changes of one id.
    """
    changes = Window.partitionBy("id").orderBy("lsn", "partition", "offset")
    return log.select(
        "id", F.count_if(~F.col("deleted")).over(changes.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        "first_name", "last_name", "email", F.col("lsn").alias("valid_from_lsn"), F.lead("lsn").over(changes).alias("valid_to_lsn"),
        "deleted").where("NOT deleted").drop("deleted")


def cdc_customer_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Versions of each customer from the snapshot and all captured changes, in log order.

    Writes ``versions`` and, for messages that cannot be decoded, ``quarantine``; a rerun replaces both.
    """
    out = out or fresh_dir(spark, "customer-history")
    changes, quarantine = parse_changes(dedupe_redeliveries(read_table(spark, folder, "cdc_messages")))
    log = snapshot_state(read_table(spark, folder, "shop_customers")).unionByName(change_state(changes).select(*STATE_COLUMNS))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    customer_versions(log).write.mode("overwrite").parquet(f"{out}/versions")
    return spark.read.parquet(f"{out}/versions")


# DuckDB statements of the same results, used by the tests as independent oracles.

CUSTOMER_SEGMENTS_SQL = """
with best as (select product_id from shop_orders group by product_id order by sum(quantity) desc, product_id limit 1)
select c.id, (select count(*) from shop_orders o where o.purchaser = c.id) as orders,
  (select floor(sum(quantity) * 100 / count(*) + 0.5) / 100 from shop_orders o where o.purchaser = c.id)::decimal(12,2) as mean_quantity,
  exists (select 1 from shop_orders o where o.purchaser = c.id and o.product_id = (select product_id from best)) as has_best_seller,
  c.id in (select a.purchaser from shop_orders a join shop_orders b
           on a.purchaser = b.purchaser and a.product_id = b.product_id and a.order_date < b.order_date) as reordered
from shop_customers c
"""

PRODUCT_SALES_TREND_SQL = """
with months as (select unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), interval 1 month))::date as month
                from shop_orders),
q as (select p.id as product_id, m.month, coalesce(sum(o.quantity), 0)::bigint as quantity
      from shop_products p cross join months m
      left join shop_orders o on o.product_id = p.id and date_trunc('month', o.order_date) = m.month group by all)
select a.product_id, a.month, a.quantity,
  (select avg(b.quantity) from q b where b.product_id = a.product_id and b.month between a.month - interval 2 month and a.month) as trailing_mean,
  n.top as nearby_max, a.quantity > 0 and a.quantity = n.top as is_peak, a.quantity - p.quantity as change
from q a left join q p on p.product_id = a.product_id and p.month = a.month - interval 1 month
join (select x.product_id, x.month, max(y.quantity) as top from q x join q y on x.product_id = y.product_id
      and y.month between x.month - interval 1 month and x.month + interval 2 month group by all) n
  on n.product_id = a.product_id and n.month = a.month
"""

CUSTOMER_ADDRESS_TRACE_SQL = f"""
with changes as ({CDC_CHANGE_PARSE_SQL})
select s.id, count(*) as changes, count(*) filter (where c.id is distinct from s.id) as of_others
from shop_customers s join changes c
  on nullif(lower(trim(s.email)), '') = lower(trim(case when c.op = 'd' then c.before_email else c.after_email end))
group by s.id
"""

PRODUCT_BOUGHT_TOGETHER_SQL = """
with b as (select distinct purchaser, product_id from shop_orders where product_id in (select id from shop_products)),
n as (select product_id, count(*) as buyers from b group by product_id),
p as (select x.product_id, y.product_id as other_id, count(*) as customers
      from b x join b y on x.purchaser is not distinct from y.purchaser and x.product_id <> y.product_id group by all),
s as (select p.*, customers / (n.buyers + o.buyers - customers) as similarity
      from p join n on n.product_id = p.product_id join n o on o.product_id = p.other_id),
r as (select *, row_number() over (partition by product_id order by similarity desc, other_id) as rank from s)
select product_id, rank::int as rank, other_id, customers, similarity from r where rank <= 5
"""
