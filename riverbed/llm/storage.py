"""Intermediate tables in the folder that all executors share, and joins that bear very common keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.workspace import fresh_dir

#: A key with more than one row in so many is joined by broadcast; no table has more such keys than this.
COMMON_KEYS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files instead of repeating the work, and a lost executor costs
    only its own tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each ``key`` and its ``size`` in rows.

    Rows of a very common key stay where they are and meet their group by broadcast, so no
    task gets them all. ``how`` is ``inner`` or ``left``. ``rows`` is read three times.
    """
    common = groups.where(F.col(size) > rows.count() / COMMON_KEYS)
    if common.isEmpty():
        return rows.join(groups, key, how)
    rest = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(rest.join(groups, key, how))
