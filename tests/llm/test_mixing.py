import pytest
from pyspark.sql import functions as F

from riverbed.llm import mixing
from tests.llm.corpus import SCHEMA, prose, rows


def shares(sizes, weights):
    """Targets by sharing the excess again and again."""
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in free}
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= full
    return target


def documents(spark):
    docs = [(k, prose(k, 20 + 7 * (k % 11)), ["b", "a", "c", None, "d", "ä"][min(k % 9, 5)]) for k in range(400)]
    return spark.createDataFrame([*docs, (900, None, "empty"), (901, "x " * 4000, "a")], "doc_id long, text string, source string")


def test_targets_and_repeats(spark):
    out = mixing.words_taken(documents(spark), block_words=64).collect()
    sizes = {r["source"]: r["source_size"] for r in out}
    order = sorted((s for s in sizes if s is not None)) + [None]
    target = shares(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    taken = dict.fromkeys(sizes, 0)
    for r in out:
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert len(out) == 402 and sum(r["size"] for r in out) == pytest.approx(sum(target.values()))


def test_every_stretch_of_the_mix_is_in_proportion(spark):
    placed, pieces = mixing.mix_sources(documents(spark), block_words=64)
    whole = pieces.agg(F.sum("n_words")).first()[0]
    slots = pieces.agg(F.max("slot")).first()[0]
    for part in pieces.where(F.col("slot") < slots // 2).groupBy("source_no").agg(F.sum("n_words").alias("n")).collect():
        target = placed.where(F.col("source_no") == part["source_no"]).first()["target"]
        assert abs(part["n"] - target / 2) < 0.05 * whole
    assert pieces.groupBy("doc_id", "slot", "first_word").count().where("count > 1").isEmpty()


def test_reruns_agree_and_odd_tables(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    first, second = (sorted(map(str, mixing.words_taken(d).collect())) for d in (docs, docs.repartition(5)))
    assert first == second
    assert mixing.words_taken(docs.limit(0)).isEmpty()
    assert mixing.mixed_documents(docs).columns == docs.columns


def expected_slots(placed, sources, slots, block):
    """The slot of each document's first word, by the golden-ratio points one after the other."""
    whole, high, upto = sum(s["target"] for s in sources), {}, 0.0
    for s in sources:
        upto += s["target"]
        high[s["source_no"]] = upto / whole * mixing.CIRCLE
    turns = {s["source_no"]: [] for s in sources}
    for slot in range(slots):
        point = slot * mixing.GOLDEN_STEP % mixing.CIRCLE
        turns[next(s["source_no"] for s in sources if point < high[s["source_no"]])].append(slot)
    sizes = {s["source_no"]: -(-round(s["target"]) // len(turns[s["source_no"]])) for s in sources}
    return {r["doc_id"]: turns[r["source_no"]][r["start"] // sizes[r["source_no"]]] for r in placed
            if r["size"] and r["start"] < round(r["target"])}


def test_documents_stand_where_the_schedule_puts_them(spark):
    docs = documents(spark)
    placed, _ = mixing.mix_sources(docs, block_words=64)
    rows = placed.collect()
    sources = sorted({(r["source_no"], r["target"]) for r in rows if r["target"] > 0})
    sources = [dict(source_no=n, target=t) for n, t in sources]
    words = sum(r["size"] for r in rows)
    got = {r["doc_id"]: r["slots"][0] for r in mixing.words_taken(docs, block_words=64).where("taken > 0").collect()}
    assert got == expected_slots(rows, sources, -(-words // 64), 64)
    assert len(set(got.values())) > 50


def test_mixed_documents_keep_slot_order_and_columns(spark):
    docs = documents(spark).withColumn("slot", F.lit("own")).withColumn("copies", F.lit(1)).withColumn("slots", F.lit(2))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r["doc_id"]: r for r in mixing.words_taken(docs).where("taken > 0").collect()}
    want = sorted((slot, i) for i, r in taken.items() for slot in r["slots"][:int(r["taken"] / r["size"] + 0.5)])
    parts = {}
    for r in mixed.withColumn("part", F.spark_partition_id()).collect():
        parts.setdefault(r["part"], []).append(r["doc_id"])
    assert sorted(i for ids in parts.values() for i in ids) == sorted(i for _, i in want)
    for ids in parts.values():  # each copy finds its slot after that of the row before it
        left = iter(want)
        assert all(any(i == doc for _, i in left) for doc in ids)
