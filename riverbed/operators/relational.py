"""Relational building blocks shared by the jobs.

Each is a DataFrame -> DataFrame function written with built-in operators, chosen so
that a hot key cannot pull a whole group into one task: per-key results come from
aggregations with map-side combining, and window functions run only on data that is
already aggregated or on groups whose size the data bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most rows, and bytes as JSON text, that ``bounded_broadcast`` lets a join side have.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that the side is small.

    The check reads at most ``max_rows + 1`` rows. Above a bound the side is returned
    unhinted, and Spark chooses the join by the size it measures itself.
    """
    sizes = df.limit(max_rows + 1).select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes"))
    rows, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and total <= max_bytes else df


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str] | None = None) -> DataFrame:
    """Newest row per key: the row with the greatest ``order`` tuple.

    Written as ``max(struct(order..., payload...))`` per key, an aggregate with partial
    (map-side) combining, so a key holding a third of the rows is reduced on every
    mapper before the shuffle. Ties on ``order`` go to the greatest payload.
    """
    order = list(order)
    order_names = [f"__o{i}" for i in range(len(order))]
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(_cols(order), order_names)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in payload])


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "position") -> DataFrame:
    """Best ``k`` rows of each group by ``order`` (which must break ties).

    Spark inserts a per-partition group limit before the shuffle, so each group sends
    at most ``k`` rows per mapper. Callers aggregate first where groups are large.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows overall, numbered 1..k (``order`` must break ties).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def lower_median(col: str) -> Column:
    """Exact lower median of a group (the smallest value with half the values at or below)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def approx_lower_median(col: str, accuracy: int = 10_000) -> Column:
    """Lower median within a rank error of 1/accuracy, always an input value, in bounded memory."""
    return F.percentile_approx(F.col(col), 0.5, accuracy)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join where a null key matches a null key; the key columns appear once."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.select(
        *[F.coalesce(left[k], right[k]).alias(k) if how in ("full", "outer", "right") else left[k] for k in keys],
        *[left[c] for c in left.columns if c not in keys],
        *[right[c] for c in right.columns if c not in keys],
    )


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values are computed exactly once per row.

    The optimizer may inline a column's definition into every expression that reads it,
    including filters pushed below it, so an expensive per-row value (regex splits,
    higher-order functions over arrays) read several times is also computed several
    times. Produced by a one-element ``inline`` generator, the values become generator
    output, which later expressions and filters read instead of recomputing.
    """
    packed = F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return df.select("*", packed)
