"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

Two sets that are similar enough must share tokens among their rarest. So each set is
indexed by a prefix in order of frequency class, long enough to share two tokens. A rare
token is an index key of its own. Frequent tokens are indexed in pairs, as one of them
alone would bring too many sets together; a set whose prefix holds many frequent tokens, a
copy among very many, is found by single ones instead. Every candidate is verified on the whole sets.

Sets under one key are first compared with one of them, which connects a group of copies of
any size in as many comparisons as it has members. Only what is then still apart is
compared pair by pair, so no link is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.graph import connected_components
from riverbed.llm.storage import read_table, stored
from riverbed.llm.words import slices, spaced_bytes, words_of

SHINGLE_WORDS = 5
#: Similarity in hundredths.
SIMILARITY = 80
#: Counters of token frequency. They only order tokens, so shared counters cost speed, never links.
SLOTS = 1 << 22
SEGMENTS = 64
#: A token is frequent if its counter has so many times the mean, in powers of two.
FREQUENT = 4
#: Frequent tokens of a prefix that are indexed in pairs; with more, singly.
PAIRED = 8
#: Text that a task turns into shingles at once; they take twenty times the memory.
SLICE_BYTES = 5 << 20
INDEX_ROW = {"key": "long", "leads": "boolean", "rare": "boolean", "size": "long", "frequent": "long"}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads whole numbers over 64 bits, each to another."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: pa.Array) -> np.ndarray:
    """64 bits for each word: the sum of a random number for every byte at its place, mixed."""
    text, opens = spaced_bytes(words)
    places = np.arange(len(text) - 1) - np.repeat(opens, np.diff(np.append(opens, len(text) - 1)))
    return mix(np.add.reduceat(mix((places.astype(np.uint64) << np.uint64(8)) + text[:-1] + np.uint64(1)), opens))


def shingle_sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes; a shorter text is one shingle, an empty one has none."""
    distinct, codes, starts = words_of(part.column("text"))
    hashes = word_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64)
    count = max(0, len(hashes) - SHINGLE_WORDS + 1)
    whole = np.full(count, SHINGLE_WORDS, np.uint64)
    for i in range(SHINGLE_WORDS):
        whole = mix(whole + hashes[i:i + count])
    for start, stop in zip(starts[:-1], starts[1:]):
        if stop - start >= SHINGLE_WORDS:
            yield np.unique(whole[start:stop - SHINGLE_WORDS + 1])
        else:
            short = np.full(min(1, stop - start), stop - start, np.uint64)
            for i in range(start, stop):
                short = mix(short + hashes[i])
            yield short


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_shingles`` for each text, and at the end the task's token counters in segments."""
    counters, kind = np.zeros(SLOTS, np.uint32), None
    for part in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
        sets = list(shingle_sets(part))
        counters += np.bincount((np.concatenate(sets) & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS).astype(np.uint32)
        kind, empty = part.column("doc_id").type, pa.nulls(len(part), pa.int32())
        yield pa.record_batch([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), empty,
                               pa.nulls(len(part), pa.binary())], ["doc_id", "n_shingles", "segment", "counters"])
    if kind is not None:
        packed = [zlib.compress(c.tobytes(), 1) for c in np.split(counters, SEGMENTS)]
        yield pa.record_batch([pa.nulls(SEGMENTS, kind), pa.nulls(SEGMENTS, pa.int64()), pa.array(range(SEGMENTS), pa.int32()),
                               pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "segment", "counters"])


def add_counters(rows: pa.Table) -> pa.Table:
    total = np.zeros(SLOTS // SEGMENTS, np.uint64)
    for packed in rows["counters"]:
        total += np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
    capped = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table({"segment": rows["segment"][:1], "counters": pa.array([zlib.compress(capped.tobytes(), 1)], pa.binary())})


def frequency_classes(counted: DataFrame) -> np.ndarray:
    """Logarithm of every counter's total: ``SLOTS`` bytes, whatever the corpus."""
    parts = counted.where("segment IS NOT NULL").select("segment", "counters", F.floor(F.rand(7) * 256).alias("batch"))
    kind = "segment int, counters binary"
    sums = parts.groupBy("segment", "batch").applyInArrow(add_counters, kind).groupBy("segment").applyInArrow(add_counters, kind)
    classes = np.zeros((SEGMENTS, SLOTS // SEGMENTS), np.uint8)
    for row in sums.collect():
        classes[row["segment"]] = np.ceil(np.log2(np.frombuffer(zlib.decompress(row["counters"]), np.uint32) + 1.0))
    return classes.ravel()


class Keys(NamedTuple):
    """Index keys of a set. ``leads``: may bring it together with any other set; ``rare``: not a frequent token."""

    keys: np.ndarray
    leads: np.ndarray
    rare: np.ndarray
    frequent: int


def prefix_keys(tokens: np.ndarray, classes: np.ndarray, frequent: int) -> Keys:
    """The keys of a set; ``frequent`` is the lowest class of frequent tokens."""
    size = len(tokens)
    if size < 4:  # only an equal set is similar enough
        one = np.ones(min(1, size), bool)
        return Keys(mix(np.array([tokens.sum() + np.uint64(size)], np.uint64))[:size], one, one, 0)
    own = classes[(tokens & np.uint64(SLOTS - 1)).astype(np.int64)]
    prefix = np.lexsort((tokens, own))[:size - -(-SIMILARITY * size // 100) + 2]
    often = own[prefix] >= frequent
    alone, common = tokens[prefix[~often]], tokens[prefix[often]]
    if len(common) <= PAIRED:
        a, b = np.triu_indices(len(common), 1)
        alone = np.concatenate([alone, mix(common[a]) + common[b]])
    rare = np.arange(len(alone) + len(common)) < len(alone)
    return Keys(np.concatenate([alone, common]), rare | (len(common) > PAIRED), rare, len(common))


def key_rows(model, shared=None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The index as rows of ``INDEX_ROW``, or only its keys that are in a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, frequent = model.value
        for part in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
            sets = list(shingle_sets(part))
            found = [prefix_keys(s, classes, frequent) for s in sets]
            owner = np.repeat(np.arange(len(part)), [len(f.keys) for f in found])
            keys = np.concatenate([f.keys for f in found]).astype(np.uint64).view(np.int64)
            rows = pa.record_batch(
                [part.column("doc_id").take(pa.array(owner)), pa.array(keys), pa.array(np.concatenate([f.leads for f in found])),
                 pa.array(np.concatenate([f.rare for f in found])), pa.array(np.array([len(s) for s in sets], np.int64)[owner]),
                 pa.array(np.array([f.frequent for f in found], np.int64)[owner])], ["doc_id", *INDEX_ROW])
            yield rows if shared is None else rows.filter(pa.array(marked_rows(keys, shared.value)))

    return run


def marked_rows(values: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Where the lowest bits of a value are marked."""
    place = (values.view(np.uint64) & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (np.frombuffer(bitmap, np.uint8)[place >> 3] >> (place & 7)) & 1 == 1


def sets_of(marks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``doc_id, tokens`` for the texts whose ``mark`` is in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(marked_rows(np.asarray(batch.column("mark")), marks.value)))
            for part in slices(chosen, "text", SLICE_BYTES):
                tokens = pa.array([t.view(np.int64) for t in shingle_sets(part)], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    return run


def bitmap_of(keys: DataFrame, bits: int = 1 << 25) -> bytes:
    """One bit for the lowest bits of each ``key``: ``bits / 8`` bytes, whatever the number of keys."""
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    rows = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bitmap")).collect()
    whole = bytearray(bits // 8)
    for row in rows:
        whole[row["part"] * 4096:(row["part"] + 1) * 4096] = row["bitmap"]
    return bytes(whole)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b`` for the pairs whose whole sets are similar enough."""
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.asarray(x.values), np.asarray(y.values)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough, by the sets of their whole texts.

    Texts outside all pairs are passed over where they are read, by a bitmap of fixed size;
    what it lets through by chance finds no pair.
    """
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    marks = texts.sparkSession.sparkContext.broadcast(bitmap_of(ids.select(F.xxhash64("doc_id").alias("key"))))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sets = stored(texts.withColumn("mark", F.xxhash64("doc_id")).mapInArrow(
        sets_of(marks), f"doc_id {kind}, tokens array<long>"), "sets")
    x, y = (sets.select(F.col("doc_id").alias(i), F.col("tokens").alias(t)) for i, t in (("a", "x"), ("b", "y")))
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(
        compare, f"a {kind}, b {kind}"), "verified")


def similar_size(a: Column, b: Column) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY


def common_needed(a: Column, b: Column) -> Column:
    """How many prefix tokens two sets of these sizes share at least if they are similar enough.

    Of the set whose prefix ends first, every common token in the prefix is in the other's
    too, and what follows the prefix is too little to make up for more.
    """
    def least(size: Column) -> Column:
        return F.ceil(size * SIMILARITY / 100)

    return F.ceil((a + b) * SIMILARITY / (100 + SIMILARITY)) - F.greatest(least(a), least(b)) + 2


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A component is all that links reach from a document, named by its smallest ``doc_id``.
    Words are runs of anything but ASCII white space, A-Z in lower case. Null and blank texts
    have no shingle and are alone. Rows without an id get no component; ids are unique.
    """
    context, kind = docs.sparkSession.sparkContext, docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    counted = stored(texts.mapInArrow(count_tokens, f"doc_id {kind}, n_shingles long, segment int, counters binary"), "shingles")
    total = counted.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    model = context.broadcast((frequency_classes(counted), int(log2(total / SLOTS + 1)) + FREQUENT))
    texts, row = texts.where("doc_id IS NOT NULL"), ", ".join([f"doc_id {kind}", *(" ".join(x) for x in INDEX_ROW.items())])
    shared = stored(texts.mapInArrow(key_rows(model), row).groupBy("key").agg(F.count("*").alias("sets"), F.max("leads").alias("leads"))
                    .where("sets > 1 AND leads").select("key"), "shared_keys")
    marks = context.broadcast(bitmap_of(shared))
    index = stored(texts.mapInArrow(key_rows(model, marks), row).join(shared, "key"), "index")

    stars = verified(star_pairs(index), texts)
    rest = verified(pairs_between(index, connected_components(stars)), texts)
    groups = connected_components(stars.union(rest)).withColumnRenamed("node", "_node")
    return counted.where("segment IS NULL").join(groups, F.col("doc_id") == F.col("_node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def star_pairs(index: DataFrame) -> DataFrame:
    """For each document one other that leads many of its keys: ``a, b``."""
    hubs = index.where("leads").groupBy("key").agg(F.min(F.struct("doc_id", "size")).alias("hub"))
    tries = (index.join(hubs, "key").where((F.col("doc_id") != F.col("hub.doc_id")) & similar_size(F.col("size"), F.col("hub.size")))
             .groupBy("doc_id", "size", "hub").count())
    likely = F.col("count") * 5 >= common_needed(F.col("size"), F.col("hub.size"))
    return tries.where(likely).groupBy(F.col("doc_id").alias("a")).agg(
        F.max_by("hub.doc_id", F.struct("count", "hub.doc_id")).alias("b"))


def pairs_between(index: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of documents in different groups that may be linked: ``a, b``.

    Frequent tokens bring two sets together only if both prefixes hold enough of them to make
    a link; otherwise a link needs a rare key too.
    """
    known = stored(index.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .withColumn("group", F.coalesce("component", "doc_id")).drop("component"), "grouped_index")
    mixed = known.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    columns = ("doc_id", "size", "frequent", "group", "leads", "rare")
    known = known.join(mixed, "key")
    # A key is rare in both sets or in neither. Both sides read the same columns, so Spark shuffles them once.
    x, y = (known.select("key", *[F.col(c).alias(f"{c}_{s}") for c in columns]) for s in "ab")
    needed, frequent = common_needed(F.col("size_a"), F.col("size_b")), F.least("frequent_a", "frequent_b")
    pairs = x.join(y, "key").where(
        (F.col("group_a") != F.col("group_b")) & (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("leads_a") | F.col("leads_b"))
        & similar_size(F.col("size_a"), F.col("size_b")) & (F.col("rare_a") | F.col("rare_b") | (frequent >= needed)))
    uncounted = F.when((frequent < needed) | (F.greatest("frequent_a", "frequent_b") <= PAIRED), frequent).otherwise(0)
    pairs = pairs.groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), needed.alias("needed"), uncounted.alias("uncounted")).count()
    return pairs.where("count >= needed - uncounted").select("a", "b")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; all columns kept."""
    kept = near_duplicate_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
