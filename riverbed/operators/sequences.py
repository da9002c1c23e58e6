"""Ordered sequences without gathering a key, or the whole table, into one task.

A window partitioned by a key sends all of that key's rows to one task; if one key
holds a third of the rows, that task holds a third of the data. Here rows are instead
range-partitioned by (key, order), which splits a large key over many partitions, and
each row's position inside its key is its position inside its partition segment plus
the sizes of the key's segments in earlier partitions. Window functions then run on one
segment at a time; a segment borrows the few rows next to it from its neighbours, and
frames open at an end take the rest from a small table of segments.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riverbed.workspace import fresh_dir

POS = "__pos"
PID = "__pid"
MID = "__mid"
SEG, SEGS, START, END = "__seg", "__segs", "__start", "__end"


def number_rows(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str] = (), peaks: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``__pos`` (0-based position within ``key`` under ``order``), ``__pid`` and
    ``__mid`` (range partition and the row's id inside it), and of the row's segment
    ``__seg`` (0-based number among the key's ``__segs``), ``__start`` and ``__end`` (its positions).

    For each column in ``carry`` also ``__first_<c>`` and ``__last_<c>``, its value at the
    key's first and last row; for each in ``peaks`` ``__before_<c>`` and ``__after_<c>``, its
    largest value in the key's earlier and later segments.

    ``order`` must make the order total (end it with a unique column). Only the
    per-segment table (one row per key and partition) is windowed by key.

    Range partition bounds come from sampling and may differ between two evaluations of
    the same plan, so the tagged rows are written once to a table in the shared folder
    and every later step reads the stored partition and row ids. The written table also
    cuts the lineage, so a lost executor does not force the range shuffle to rerun.
    """
    tagged = _laid_out(df, [key, *order], partitions)
    seg_aggs = [F.min(MID).alias("__least"), F.count(F.lit(1)).alias("__n")]
    for c in carry:
        seg_aggs += [F.min_by(c, MID).alias(f"__sf_{c}"), F.max_by(c, MID).alias(f"__sl_{c}")]
    seg_aggs += [F.max(c).alias(f"__sm_{c}") for c in peaks]
    segments = tagged.groupBy(PID, key).agg(*seg_aggs)
    by_pid = Window.partitionBy(key).orderBy(PID)
    whole = by_pid.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier, later = by_pid.rowsBetween(Window.unboundedPreceding, -1), by_pid.rowsBetween(1, Window.unboundedFollowing)
    start = F.coalesce(F.sum("__n").over(earlier), F.lit(0))
    offsets = segments.select(
        PID, key, "__least", start.alias(START), (start + F.col("__n") - 1).alias(END), (F.row_number().over(by_pid) - 1).alias(SEG),
        F.count(F.lit(1)).over(whole).alias(SEGS),
        *[F.first(f"__sf_{c}").over(whole).alias(f"__first_{c}") for c in carry],
        *[F.last(f"__sl_{c}").over(whole).alias(f"__last_{c}") for c in carry],
        *[F.max(f"__sm_{c}").over(earlier).alias(f"__before_{c}") for c in peaks],
        *[F.max(f"__sm_{c}").over(later).alias(f"__after_{c}") for c in peaks])
    numbered = tagged.join(offsets, [PID, key])
    return numbered.withColumn(POS, F.col(START) + F.col(MID) - F.col("__least")).drop("__least")


def _laid_out(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order`` (nulls first), stored with each row's ``__pid`` and ``__mid``."""
    # Without an explicit count AQE sizes the range partitions from the data.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    path = fresh_dir(df.sparkSession, "sequence")
    (ranged.sortWithinPartitions(*order).withColumn(PID, F.spark_partition_id()).withColumn(MID, F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    return df.sparkSession.read.parquet(path)


def over_segments(numbered: DataFrame, key: str, reach: int, columns: Mapping[str, Callable[[WindowSpec], Column]]) -> DataFrame:
    """``numbered`` with window columns over each key's sequence that look at most ``reach`` rows away.

    Each column is a function of the window, which covers one segment and the ``reach`` rows
    on either side of it. Only those rows are copied, and only where a key has several
    segments. A frame open at an end covers its segment; what lies beyond comes from the
    ``peaks`` of ``number_rows``.
    """
    low, high = F.col(POS) - F.col(START) < reach, F.col(END) - F.col(POS) < reach
    steps = F.array_compact(F.array(*[F.when(edge, F.lit(sign * s)) for edge, sign in ((low, -1), (high, 1)) for s in range(1, reach + 1)]))
    split = numbered.where(F.col(SEGS) > 1)
    spans = split.groupBy(key, SEG).agg(F.first(START).alias("__to_start"), F.first(END).alias("__to_end"))
    lent = (split.where(low | high).withColumn("__step", F.explode(steps))
            .withColumn(SEG, F.col(SEG) + F.col("__step")).join(spans, [key, SEG])
            .where(F.col(POS).between(F.col("__to_start") - reach, F.col("__to_end") + reach)))
    rows = numbered.withColumn("__own", F.lit(True)).unionByName(lent.select(*numbered.columns, F.lit(False).alias("__own")))
    window = Window.partitionBy(key, SEG).orderBy(POS)
    return rows.select("*", *[make(window).alias(name) for name, make in columns.items()]).where("__own").drop("__own")


def ranked(df: DataFrame, column: str, tie: str, tiles: int, partitions: int | None = None) -> DataFrame:
    """Add the ranks of all rows by ``column``, nulls first: ``rank``, ``dense_rank``, ``pct_rank``,
    ``cume`` (the share of rows up to and including equal ones) and ``tile``, one of ``tiles``
    groups of equal size by ``column`` and then ``tie``.

    Windows cover one range partition's distinct values, or one row for each partition.
    """
    tagged = _laid_out(df, [column, tie], partitions)
    groups = tagged.groupBy(PID, column).agg(F.min(MID).alias("__least"), F.count(F.lit(1)).alias("__n"))
    parts = groups.groupBy(PID).agg(F.sum("__n").alias("__rows"), F.min("__least").alias("__zero"))
    values = groups.groupBy(column).agg(F.min("__least").alias("__least"), F.sum("__n").alias("__same"), F.min(PID).alias(PID))
    kinds = values.groupBy(PID).agg(F.count(F.lit(1)).alias("__kinds"))
    earlier = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.join(kinds, PID, "left").select(
        PID, "__zero", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__above"),
        F.coalesce(F.sum("__kinds").over(earlier), F.lit(0)).alias("__kinds_above"),
        F.sum("__rows").over(Window.partitionBy()).alias("__total"))
    values = values.join(parts, PID).select(
        F.col(column).alias("__value"), "__same", (F.col("__above") + F.col("__least") - F.col("__zero")).alias("__smaller"),
        (F.col("__kinds_above") + F.row_number().over(Window.partitionBy(PID).orderBy("__least"))).alias("dense_rank"))
    groups = groups.join(values, F.col(column).eqNullSafe(F.col("__value"))).join(parts, PID).drop("__value", "__least", "__n")
    keys = groups.withColumnsRenamed({PID: "__to", column: "__value"})
    rows = tagged.join(keys, (F.col(PID) == F.col("__to")) & F.col(column).eqNullSafe(F.col("__value")))
    place, size = F.col("__above") + F.col(MID) - F.col("__zero"), F.floor(F.col("__total") / tiles)
    larger = F.col("__total") % tiles
    tile = F.when(place < larger * (size + 1), F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - larger * (size + 1)) / F.greatest(size, F.lit(1))))
    return rows.select(
        *df.columns, (F.col("__smaller") + 1).alias("rank"), "dense_rank",
        (F.col("__smaller") / F.greatest(F.col("__total") - 1, F.lit(1))).alias("pct_rank"),
        ((F.col("__smaller") + F.col("__same")) / F.col("__total")).alias("cume"), (tile + 1).alias("tile"))
