"""Snapshots of operational database tables over JDBC, read in parallel key ranges."""

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of the partitioning column (one small pushed-down query)."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str, num_partitions: int = 8,
              properties: dict | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """A table read by ``num_partitions`` parallel range queries on ``column``.

    Filters and column selections applied afterwards are pushed into the queries.
    """
    lo, hi = bounds or key_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=properties or {})


def store_snapshot(spark: SparkSession, url: str, tables: dict[str, str], num_partitions: int = 8,
                   properties: dict | None = None) -> dict[str, DataFrame]:
    """Customers, orders and products (or any tables) keyed by name -> partition column."""
    return {t: jdbc_scan(spark, url, t, col, num_partitions, properties) for t, col in tables.items()}
