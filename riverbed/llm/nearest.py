"""Approximate nearest neighbours by cosine in a forest of hash prefixes.

Each tree gives every vector a string of 64 bits, the sides of random planes it lies on.
Vectors sorted by that string are a tree whose inner nodes are prefixes. A query goes down to the rows
that share its longest prefix; then all queries go up together, one bit at a time, until
each has enough candidates. The first bits deal a large table out over tasks, and a prefix
that many rows share over several. A query whose task holds too few rows also goes to the
tasks next to it in the tree, as far up as it has to climb.

How many candidates are enough depends on the table. Some queries are first compared with
all rows, and the number is set so that the trees find their true neighbours again.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table, stored

TREES = 10
BITS = 64
#: Rows that a query compares itself with in each tree, at least; all where there are fewer.
CANDIDATES = 5000
#: Queries compared with all rows, and the share of their neighbours that the trees must find.
#: The share is above the 0.9 wanted of all queries, as the trial ones are a sample.
TRIAL_QUERIES, TRIAL_RECALL = 200, 0.95
#: Rows and queries that one task takes at most.
TASK_ROWS, TASK_QUERIES = 100_000, 20_000


def planes(tree: int, width: int) -> np.ndarray:
    return np.random.default_rng([tree, width]).normal(size=(width, BITS))


def hash_strings(vectors: np.ndarray, tree: int) -> np.ndarray:
    """One whole number a row; its highest bit is the string's first."""
    sides = np.packbits(vectors @ planes(tree, vectors.shape[1]) > 0, axis=1)
    return sides.view(">u8").ravel().astype(np.uint64)


def deal_out(bits: int):
    """Adds ``tree, prefix`` to vectors: a row for each tree."""
    def run(batches):
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for width in np.unique(sizes):
                own = batch.filter(pa.array(sizes == width))
                vectors = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                for tree in range(TREES):
                    prefix = (hash_strings(vectors, tree) >> np.uint64(BITS - bits)).astype(np.int64) if bits else np.zeros(len(own), np.int64)
                    yield pa.record_batch([*own.columns, pa.array(np.full(len(own), tree, np.int32)), pa.array(prefix)],
                                          [*own.schema.names, "tree", "prefix"])

    return run


def candidate_ranges(sorted_strings: np.ndarray, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted string, the range of rows that share its longest prefix that ``least`` rows have."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(sorted_strings))
    climbing = np.arange(len(wanted))
    for dropped in range(BITS):
        if not len(climbing):
            break
        first = (wanted[climbing] >> np.uint64(dropped)) << np.uint64(dropped)
        final = first | np.uint64((1 << dropped) - 1)
        a = np.searchsorted(sorted_strings, first)
        b = np.searchsorted(sorted_strings, final, side="right")
        enough = b - a >= least
        low[climbing[enough]], high[climbing[enough]] = a[enough], b[enough]
        climbing = climbing[~enough]
    return low, high


def compare_all(asked: np.ndarray, own: np.ndarray, k: int):
    """What one task's rows tell of the trial queries.

    Gives ``query, vec_id, score, shared`` for the ``k`` best rows, with the bits shared in each
    tree, and ``query, place, held``: the rows that share ``place % (BITS + 1)`` bits in tree
    ``place // (BITS + 1)``.
    """
    wanted = np.stack([hash_strings(asked, tree) for tree in range(TREES)])
    dropped = np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    first = (wanted[..., None] >> dropped) << dropped
    final = first | ((np.uint64(1) << dropped) - np.uint64(1))
    units = (asked / np.linalg.norm(asked, axis=1)[:, None]).T

    def run(batches):
        held = np.zeros((TREES, len(own), BITS + 1), np.int64)
        best = [np.zeros((0, 1 + TREES)) for _ in own]
        ids = [np.zeros(0, np.int64) for _ in own]
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            strings, names = np.stack([hash_strings(vectors, tree) for tree in range(TREES)]), np.asarray(batch.column("vec_id"))
            held[..., 0] += len(batch)
            for tree in range(TREES):
                line = np.sort(strings[tree])
                held[tree, :, 1:] += np.searchsorted(line, final[tree], side="right") - np.searchsorted(line, first[tree])
            scores = (vectors @ units) / np.linalg.norm(vectors, axis=1)[:, None]
            scores[names[:, None] == own] = -np.inf
            many = min(k, len(batch))
            top = np.argpartition(scores, len(batch) - many, axis=0)[len(batch) - many:]
            for i in range(len(own)):
                differs = strings[:, top[:, i], None] >> dropped != wanted[:, i, None, None] >> dropped
                new = np.column_stack([scores[top[:, i], i], (~differs).sum(axis=2).T])
                all_ids, all_rows = np.concatenate([ids[i], names[top[:, i]]]), np.concatenate([best[i], new])
                keep = np.lexsort((all_ids, -all_rows[:, 0]))[:k]
                ids[i], best[i] = all_ids[keep], all_rows[keep]
        for i in range(len(own)):
            real = best[i][:, 0] > -np.inf
            yield pa.record_batch({"query": pa.array(np.full(real.sum(), i)), "vec_id": pa.array(ids[i][real]), "score": pa.array(best[i][real, 0]),
                                   "shared": pa.array(list(best[i][real, 1:].astype(np.int64)), pa.list_(pa.int64())),
                                   "place": pa.nulls(real.sum(), pa.int64()), "held": pa.nulls(real.sum(), pa.int64())})
            flat = held[:, i].ravel()
            place = np.flatnonzero(flat)
            many = len(place)
            yield pa.record_batch({"query": pa.array(np.full(many, i)), "vec_id": pa.nulls(many, pa.int64()), "score": pa.nulls(many, pa.float64()),
                                   "shared": pa.nulls(many, pa.list_(pa.int64())), "place": pa.array(place), "held": pa.array(flat[place])})

    return run


def enough_candidates(rows: DataFrame, k: int) -> int:
    """Candidates a tree with which trial queries find ``TRIAL_RECALL`` of their ``k`` true neighbours.

    ``rows`` have vectors of one length. A tree finds a neighbour unless enough rows share more
    bits with the query than the neighbour does.
    """
    trial = rows.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).select("vec_id", "vector").collect()
    if not trial:
        return 0
    asked, own = np.array([r["vector"] for r in trial]), np.array([r["vec_id"] for r in trial])
    told = stored(rows.select("vec_id", "vector").mapInArrow(
        compare_all(asked, own, k), "query long, vec_id long, score double, shared array<long>, place long, held long"), "trial")
    held = np.zeros((len(own), TREES * (BITS + 1) + 1), np.int64)
    for r in told.where("place IS NOT NULL").groupBy("query", "place").agg(F.sum("held").alias("held")).collect():
        held[r["query"], r["place"]] = r["held"]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (told.where("place IS NULL").groupBy("query", "vec_id").agg(F.max("score").alias("score"), F.first("shared").alias("shared"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect())
    needed = [min(0 if bits == BITS else int(held[r["query"], tree * (BITS + 1) + bits + 1]) for tree, bits in enumerate(r["shared"])) for r in true]
    return int(np.quantile(needed, TRIAL_RECALL, method="higher")) if needed else 0


def search_tree(k: int, least: dict[int, int]):
    """The ``k`` best rows for every query of one task, as ``query_id, vec_id, score``.

    ``least`` has the candidates for each length of vectors.
    """
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(rows) and len(queries):
            tree, width = rows["tree"][0].as_py(), rows["size"][0].as_py()
            vectors, asked = (t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for t in (rows, queries))
            strings = hash_strings(vectors, tree)
            order = np.argsort(strings, kind="stable")
            vectors, ids, strings = vectors[order], np.asarray(rows["vec_id"])[order], strings[order]
            lengths, own = np.linalg.norm(vectors, axis=1), np.asarray(queries["vec_id"])
            low, high = candidate_ranges(strings, hash_strings(asked, tree), least[width] + 1)
            for i, (a, b) in enumerate(zip(low, high)):
                near = (vectors[a:b] @ asked[i]) / lengths[a:b]
                near[ids[a:b] == own[i]] = -np.inf
                many = min(k, len(near))
                # Rows as good as the last one but for rounding stay in, so that ties go by id.
                edge = np.partition(near, len(near) - many)[len(near) - many]
                best = a + np.flatnonzero((near >= edge - 1e-9 * abs(edge)) & (near > -np.inf))
                exact = (vectors[best] * asked[i]).sum(axis=1) / (lengths[best] * np.linalg.norm(asked[i]))
                top = np.lexsort((ids[best], -exact))[:k]
                found[0].append(np.full(len(top), own[i]))
                found[1].append(ids[best][top])
                found[2].append(exact[top])
        flat = [np.concatenate(x) if x else np.zeros(0) for x in found]
        return pa.table({"query_id": flat[0].astype(np.int64), "vec_id": flat[1].astype(np.int64), "score": flat[2].astype(np.float64)})

    return run


def reached_nodes(nodes: DataFrame, bits: int, least: dict[int, int]) -> DataFrame:
    """``size, tree, own, prefix``: the nodes where the queries of each node ``own`` find candidates.

    Those are all nodes under the longest prefix that more rows share than ``least`` has for their length.
    """
    wanted = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("size")] if least else F.lit(0)
    above = (nodes.withColumn("dropped", F.explode(F.sequence(F.lit(0), F.lit(bits))))
             .withColumn("top", F.expr("shiftright(prefix, dropped)")))
    shared = ["size", "tree", "dropped", "top"]
    enough = above.groupBy(*shared).agg(F.sum("held").alias("_held")).where((F.col("_held") > wanted) | (F.col("dropped") == bits))
    climbed = (above.where("asking > 0").join(enough, shared).groupBy("size", "tree", F.col("prefix").alias("own"))
               .agg(F.min("dropped").alias("dropped")).withColumn("top", F.expr("shiftright(own, dropped)")))
    return climbed.join(above.select(*shared, "prefix"), shared).select("size", "tree", "own", "prefix")


def one_of(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count))


def each_of(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 5, candidates: int = CANDIDATES,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows found for each query row.

    Scores are cosines of the original vectors in double precision, ties go to the smaller id.
    Null, all-zero and non-finite vectors and null ids take no part; only vectors of equal
    length are compared. Rows repeated under one id count once. ``candidates`` is the least
    number a tree; large tables take more where their neighbours would be missed.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(sound & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector")))
    sizes = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    least = {size: max(candidates, enough_candidates(rows.where(F.col("size") == size), k)) if count > candidates else candidates
             for size, count in sizes.items()}
    bits = max(0, ceil(log2(max(1, sum(sizes.values())) / TASK_ROWS)))
    kinds = "vec_id long, vector array<double>, asks boolean, size int, tree int, prefix long"
    dealt = stored(rows.mapInArrow(deal_out(bits), kinds), "forest")
    node = ["size", "tree", "prefix"]
    nodes = stored(dealt.groupBy(*node).agg(F.count("*").alias("held"), F.count_if("asks").alias("asking")), "nodes")
    reached = stored(reached_nodes(nodes, bits, least), "reached")
    asking = nodes.select("size", "tree", F.col("prefix").alias("own"), "asking")
    coming = reached.join(asking, ["size", "tree", "own"]).groupBy(*node).agg(F.sum("asking").alias("_coming"))
    parts = stored(nodes.join(coming, node).select(*node, F.ceil(F.col("held") / TASK_ROWS).alias("_parts"),
                                                   F.ceil(F.col("_coming") / TASK_QUERIES).alias("_blocks")), "parts")
    columns = ["vec_id", "vector", *node, "part", "block"]
    held = dealt.join(parts, node).withColumn("part", one_of("_parts")).withColumn("block", each_of("_blocks")).select(columns)
    asked = (dealt.where("asks").withColumnRenamed("prefix", "own").join(reached.join(parts, node), ["size", "tree", "own"])
             .withColumn("block", one_of("_blocks")).withColumn("part", each_of("_parts")).select(columns).toDF(*columns))
    key = [*node, "part", "block"]
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search_tree(k, least), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth row of the ``embeddings`` table."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
