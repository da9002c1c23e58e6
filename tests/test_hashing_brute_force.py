"""Hashed term counts recomputed by hand: MurmurHash3 (x86, 32-bit, seed 42) of each
token's UTF-8 bytes, taken modulo the number of buckets, counted per row."""

from collections import Counter

from riverbed.plans import text


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def test_hashed_counts_match_a_hand_computation(spark, small):
    vectors = {r.id: (list(r.indices), list(r["values"])) for r in text.hashed_term_counts(spark, small).collect()}
    tokens = text.text_tokenize(spark, small).collect()
    seen = set()
    for r in tokens:
        if r.id in seen:
            continue
        seen.add(r.id)
        counts = Counter(bucket(t, 1000) for t in r.tokens)
        want = (sorted(counts), [float(counts[i]) for i in sorted(counts)])
        assert vectors[r.id] == want, r.id
