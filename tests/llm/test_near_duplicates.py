import numpy as np
import pytest

from riverbed.llm import near_duplicates
from tests.llm.corpus import SCHEMA, prose, rows


def brute_force(docs):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def found(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}


def test_equals_brute_force(spark):
    docs = rows()
    assert found(spark.createDataFrame(docs, SCHEMA)) == brute_force([d[:2] for d in docs])


def test_chains_and_frequent_passages(spark, monkeypatch):
    """With tokens frequent from the second set on, links come from pairs and counts of frequent tokens."""
    monkeypatch.setattr(near_duplicates, "FREQUENT", 2)
    passage, docs = prose(50, 60).split(), []
    for k in range(25):
        own = prose(100 + k, 8 + 6 * (k % 5)).split()
        docs.append((2 * k, " ".join(passage + own)))
        docs.append((2 * k + 1, " ".join(passage[k // 3:] + own)))
    got = found(spark.createDataFrame(docs, "doc_id long, text string"))
    assert got == brute_force(docs)
    assert 1 < len({c for _, c in got.values()}) < len(docs)


def test_prefixes_of_similar_sets_share_enough_tokens():
    rng = np.random.default_rng(3)
    classes = np.ceil(np.log2(rng.integers(1, 60, near_duplicates.SLOTS))).astype(np.uint8)
    for _ in range(300):
        size = int(rng.integers(4, 120))
        every = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        changed = int(rng.integers(0, size // 5 + 1))
        a, b = np.unique(every[:size]), np.unique(np.concatenate([every[changed:size], every[size:size + rng.integers(0, changed + 1)]]))
        if 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)):
            continue
        x, y = (near_duplicates.prefix_keys(s, classes, 4) for s in (a, b))
        assert set(x.keys[x.leads]) & set(y.keys) or set(y.keys[y.leads]) & set(x.keys)


def test_keeps_one_document_of_each_group(spark):
    docs = rows()
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(docs, SCHEMA))
    expected = brute_force([d[:2] for d in docs])
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, c) in expected.items() if i == c)


@pytest.mark.parametrize("docs", [[], [(None, "a b c d e f")], [(1, None)]])
def test_tables_without_links(spark, docs):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).count() == len(docs)
