import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import fill_in_middle as fim
from tests.llm.corpus import SCHEMA, prose, rows


def expected(doc_id, text):
    """The rearranged text by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def documents():
    mixed = random.Random(3)
    wide = "".join(mixed.choice("aé漢🙂 <PSM>\n") for _ in range(20_000))
    docs = [(r[0], r[1]) for r in rows()]
    docs += [(100 + k, prose(k, 400).replace("e", mixed.choice("eé漢🙂"))) for k in range(80)]
    docs += [(300, wide.replace("<", "")), (301, "a<P>b"), (302, "<P"), (303, "<<<>>>"), (304, wide), (None, "no id"), (None, None)]
    docs += [(400 + k, "x" * k + "<M>" + prose(9, 300)) for k in range(40)] + [(100, docs[40][1])]
    return docs


def test_equals_plain_slicing(spark):
    docs = documents()
    made = fim.fill_in_middle(spark.createDataFrame(docs, "doc_id long, text string").withColumn("h1", F.lit("own")))
    order = lambda r: (str(r[0]), r[5])
    got = made.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted((expected(*d) for d in docs), key=order)
    assert sorted(r["restored"] for r in got) == sorted(t or "" for _, t in docs)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_chunks_follow_content_and_are_examined_once():
    text = prose(5, 30_000).encode()
    ends, moved = (set(fim.chunk_ends(np.frombuffer(t, np.uint8)).tolist()) for t in (text, b"inserted" + text))
    assert len(text) / 2 < len(ends) * fim.CHUNK < len(text) * 2
    assert {e + 8 for e in ends} <= moved
    cache = fim.ChunkCache()
    for shift in (b"", b"other start "):
        whole = shift + text
        edges = [0, *fim.chunk_ends(np.frombuffer(whole, np.uint8)).tolist(), len(whole)]
        fim.Measured([whole[a:b] for a, b in zip(edges, edges[1:])], cache)
    assert len(cache.known) <= len(ends) + 3


def test_marks_over_chunk_ends():
    for chunks in ([b"a<", b"P", b">b"], [b"<P", b">"], [b"<", b"S>"], [b"x", b"<", b"M", b">"]):
        assert fim.Measured(chunks, fim.ChunkCache()).marked
    assert not fim.Measured([b"<", b"P", b"P", b">"], fim.ChunkCache()).marked


def test_cache_stays_small():
    cache = fim.ChunkCache(limit=100)
    for k in range(1000):
        assert cache.get(b"%d" % k).chars == len(str(k))
    assert cache.size < 200


def test_whole_table_and_empty_table(spark, small):
    out = fim.fill_in_middle_job(spark, small)
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in out.collect():
        want = expected(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r)[:5] == want[:5]
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(want[5]), sha(docs[r["doc_id"]] or ""))
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).isEmpty()
