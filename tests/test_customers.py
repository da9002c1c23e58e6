from riverbed.plans import changes, customers
from riverbed.sources.files import read_table
from riverbed.workspace import unique_name
from tests.oracle import assert_same_rows


def test_refresh_replaces_all_rows_and_can_be_repeated(spark, odd):
    table = unique_name("segments")
    spark.sql(f"CREATE TABLE {table} (id BIGINT, orders BIGINT, mean_quantity DECIMAL(12,2), has_best_seller BOOLEAN, reordered BOOLEAN) USING parquet")
    spark.sql(f"INSERT INTO {table} VALUES (-5, 1, 1.00, true, true)")
    for _ in range(2):
        assert_same_rows(customers.refresh_customer_segments(spark, odd, table), odd, customers.CUSTOMER_SEGMENTS_SQL)


def test_segments_of_hand_written_orders(spark):
    people = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    orders = spark.createDataFrame(
        [(1, 7, 1, "2025-01-01"), (1, 7, 2, "2025-01-02"), (2, 8, 1, "2025-01-01"), (2, 8, 1, "2025-01-01"), (9, 7, 5, "2025-01-01")],
        "purchaser long, product_id long, quantity int, order_date string")
    rows = {r.id: (r.orders, r.mean_quantity and str(r.mean_quantity), r.has_best_seller, r.reordered)
            for r in customers.customer_segments(people, orders).collect()}
    assert rows == {1: (2, "1.50", True, True), 2: (2, "1.00", False, False), 3: (0, None, False, False)}


def test_sales_trend_matches_sql(spark, small):
    assert_same_rows(customers.product_sales_trend(spark, small), small, customers.PRODUCT_SALES_TREND_SQL)


def test_versions_end_at_the_next_change(spark):
    log = spark.createDataFrame(
        [(1, 0, -1, -1, False, "a"), (1, 9, 0, 4, False, "c"), (1, 5, 0, 2, True, None), (2, 3, 1, 1, False, "z")],
        "id long, lsn long, partition int, offset long, deleted boolean, first_name string").selectExpr("*", "first_name last_name", "first_name email")
    rows = sorted((r.id, r.version, r.first_name, r.valid_from_lsn, r.valid_to_lsn) for r in customers.customer_versions(log).collect())
    assert rows == [(1, 1, "a", 0, 5), (1, 2, "c", 9, None), (2, 1, "z", 3, None)]


def test_open_versions_are_the_current_customers(spark, small):
    history = customers.cdc_customer_history(spark, small)
    columns = ["id", "first_name", "last_name", "email"]
    now = history.where("valid_to_lsn IS NULL").select(*columns)
    current = changes.snapshot_in_one_batch(spark, small).select(*columns)
    assert now.exceptAll(current).isEmpty() and current.exceptAll(now).isEmpty()
    assert history.count() > read_table(spark, small, "shop_customers").count()
