"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots. Points of the golden-ratio sequence, mapped through the
cumulative target shares, give each slot its source, so that every stretch of the mix
holds the sources in proportion. Each source's documents, in shuffled order and repeated
as often as needed, form a stream of words cut into equal blocks; its n-th slot takes its
n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table, stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
#: Rows of one source that are put in order together.
RUN_ROWS = 20_000
#: Steps of the golden-ratio sequence in whole numbers: exact, and the same on every machine.
CIRCLE = 1 << 31
GOLDEN_STEP = 1327217885
BINS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_no, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share all words.
    No target exceeds ``max_repeats`` times its source's size; what is cut off is shared
    by weight among the others. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sources.withColumn("source_no", F.row_number().over(in_order) - 1)
               .withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("limit", (F.col("source_size") * max_repeats).cast("double")))
    # Sources reach their limits in the order of limit per weight; the rest share one level.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / weight_left
    levels = sources.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("shared", F.max(free).over(everything)).select(
        "source", "source_no", "source_size", F.least("limit", F.col("shared") * F.col("weight")).alias("target"))


def running_start(df: DataFrame, group: str, run: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all earlier rows of the group.

    Rows of a group are ordered by run, then by ``order``. A group of any size is summed run
    by run, so that no task needs all its rows.
    """
    rows = df.withColumn("_run", run).withColumn("_amount", amount)
    runs = rows.groupBy(group, "_run").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_run", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return (rows.join(runs, [group, "_run"]).withColumn(name, F.col("_offset") + F.col("_before"))
            .drop("_run", "_amount", "_offset", "_before"))


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``source_no, turn, slot``: the source of every slot and how many slots it had before.

    A source too small to be met by any point gets one slot at the end.
    """
    spark = sources.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("target").over(Window.partitionBy())
    shares = (sources.where("target > 0").withColumn("high", F.sum("target").over(upto) / whole * CIRCLE)
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
              .select("source_no", "low", "high"))
    width = CIRCLE // BINS
    last = F.least(F.floor(F.col("high") / width), F.lit(BINS - 1))
    bins = shares.withColumn("bin", F.explode(F.sequence(F.least(F.floor(F.col("low") / width), last), last)))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") % CIRCLE) * GOLDEN_STEP % CIRCLE)
              .withColumn("bin", F.floor(F.col("point") / width)))
    met = points.join(bins, "bin").where("point >= low AND point < high").select("source_no", "slot")
    missed = shares.join(met, "source_no", "left_anti").select("source_no", (F.col("source_no") + slots).alias("slot"))
    return running_start(met.union(missed), "source_no", F.floor(F.col("slot") / 65_536), ["slot"], F.lit(1), "turn")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents: ``(placed, pieces)``.

    ``placed`` has a row for each row of ``docs``: ``doc_id, source, size, source_no,
    source_size, target, start``, where ``start`` is its place in its source's stream.
    ``pieces`` is the mix itself: ``slot, doc_id, source_no, start, pass, first_word, n_words``,
    a run of words of one document for each row; sorted by slot it is the training order.
    ``pass`` counts how often the source's stream began again before.

    A null text has size 0 and is never taken; null sources form one source; a repeated row
    counts each time. The same table always gives the same mix.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    words, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    sources = stored(source_targets(sizes, weights, max_repeats), "sources")
    runs = max(1, rows // RUN_ROWS)
    placed = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("shuffled", F.xxhash64(F.lit("mix"), "doc_id")))
    placed = stored(running_start(placed, "source_no", F.pmod("shuffled", F.lit(runs)),
                                  ["shuffled", "doc_id", "size"], F.col("size"), "start").drop("shuffled"), "placed")

    schedule = stored(slot_schedule(sources, -(-words // block_words)), "schedule")
    turns = schedule.groupBy("source_no").agg(F.count("*").alias("turns"))
    plan = sources.join(turns, "source_no").select(
        "source_no", F.round("target").cast("long").alias("_taken"),
        F.greatest(F.ceil(F.round("target") / F.col("turns")), F.lit(1)).alias("_block"))
    begins = F.col("start") + F.col("_pass") * F.col("source_size")
    copies = (placed.where("size > 0").join(plan, "source_no")
              .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_from", begins).withColumn("_to", F.least(F.col("_from") + F.col("size"), "_taken"))
              .where("_from < _to")
              .withColumn("turn", F.explode(F.sequence(F.expr("_from div _block"), F.expr("(_to - 1) div _block")))))
    first = F.greatest("_from", F.col("turn") * F.col("_block"))
    after = F.least("_to", (F.col("turn") + 1) * F.col("_block"))
    pieces = copies.join(schedule, ["source_no", "turn"]).select(
        "slot", "doc_id", "source_no", "start", F.col("_pass").alias("pass"), (first - F.col("_from")).alias("first_word"),
        (after - first).alias("n_words"))
    return placed, pieces


def words_taken(docs: DataFrame, max_repeats: int = MAX_REPEATS, **options) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, slots`` for every row of ``docs``.

    ``slots`` holds, for each pass over the source, the slot where the row's words begin, null
    where the pass doesn't reach it; a row that is never taken has no ``slots``.
    """
    placed, pieces = mix_sources(docs, max_repeats=max_repeats, **options)
    begins = [F.min(F.when(F.col("pass") == k, F.col("slot"))) for k in range(max_repeats)]
    taken = pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"), F.array(*begins).alias("slots"))
    # A row without words shares its start with the row after it.
    has_words = F.col("size") > 0
    return placed.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(has_words, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
        F.when(has_words, F.col("slots")).alias("slots"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every row of the ``documents`` table, and the slot where it first comes."""
    taken = words_taken(read_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", F.array_min("slots").alias("first_slot"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as whole documents in the mix's proportions and order, all columns kept.

    A document comes as many times as the mix takes it, to the nearest whole number, so an
    over-represented source loses documents and an under-represented one repeats them.
    A partition holds its copies in the order of the schedule's slots, so each written file is
    in proportion from beginning to end; no text is moved for it again. Documents without a word are not taken. Rows
    repeated under one id are taken together.
    """
    taken = words_taken(docs)
    begins = [F.min(F.col("slots")[k]) for k in range(MAX_REPEATS)]
    mixed_id, slots, slot = (unused_name(docs, name) for name in ("mixed_id", "slots", "slot"))
    copies = stored(taken.where("taken > 0").groupBy(F.col("doc_id").alias(mixed_id)).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"), F.array(*begins).alias(slots))
        .where("copies > 0").select(mixed_id, F.slice(slots, F.lit(1), F.col("copies")).alias(slots)), "copies")
    placed = docs.join(copies, docs["doc_id"].eqNullSafe(copies[mixed_id])).withColumn(slot, F.explode(slots))
    return placed.sortWithinPartitions(slot, mixed_id).select(*[F.col(f"`{c}`") for c in docs.columns])
