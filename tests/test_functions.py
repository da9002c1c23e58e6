"""Column functions: Java-style splitting, tokenizers, prefixes and null-safe keys."""

import itertools
import re

from pyspark.sql import functions as F

from riverbed.functions.keys import hash_key
from riverbed.functions.text import java_split, letter_tokens, prefix_before, space_tokens, whitespace_tokens


def java_split_by_hand(s: str, sep: str) -> list[str]:
    """java.lang.String.split with a literal separator and limit 0, written out."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_matches_brute_force_over_all_short_strings(spark):
    strings = ["".join(p) for n in range(0, 8) for p in itertools.product("a#", repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = {r.s: list(r.parts) for r in df.select("s", java_split("s", re.escape("###")).alias("parts")).collect()}
    for s in strings:
        assert got[s] == java_split_by_hand(s, "###"), s


def test_java_split_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(java_split("s", ",").alias("p")).first().p is None


def test_whitespace_tokens_edge_cases(spark):
    rows = [("Hello  World ",), ("",), ("   ",), ("\tA\nb",), ("UPPER, case!",)]
    df = spark.createDataFrame(rows, "t string")
    got = [list(r.w) for r in df.select(whitespace_tokens("t").alias("w")).collect()]
    assert got == [["hello", "", "world"], [""], [], ["", "a", "b"], ["upper,", "case!"]]


def test_space_tokens_keep_inner_and_leading_empties(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("  ",)], "t string")
    got = [list(r.w) for r in df.select(space_tokens("t").alias("w")).collect()]
    assert got == [["", "a", "", "b"], [""], []]


def test_letter_tokens(spark):
    # Made-up text with accents, digits and punctuation.
    df = spark.createDataFrame([("Café au-lait 2024!! WONDERFUL days",), ("ab cd",), (None,)], "t string")
    got = [r.w for r in df.select(letter_tokens("t").alias("w")).collect()]
    assert list(got[0]) == ["lait", "wonderful", "days"]
    assert list(got[1]) == []
    assert got[2] is None


def test_prefix_before_first_hyphen(spark):
    names = ["LARCENY - SHOPLIFTING", "  fraud -x- y", "NO HYPHEN  ", "A-B", '"TRAFFIC, OTHER" - NOTE']
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.p for r in df.select(prefix_before("n").alias("p")).collect()]
    assert got == ["LARCENY", "fraud", "NO HYPHEN", "A", '"TRAFFIC, OTHER"']


def test_hash_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(1, None, 2), (1, 2, None), (1, None, None), (None, None, None)], "a int, b int, c int")
    keys = [r.k for r in df.select(hash_key("a", "b", "c").alias("k")).collect()]
    assert len(set(keys)) == 4
    assert all(isinstance(k, int) for k in keys)


def test_hash_key_is_deterministic_and_matches_md5_prefix(spark):
    df = spark.createDataFrame([("P-001",)], "k string")
    k = df.select(hash_key(F.col("k")).alias("h")).first().h
    import hashlib
    assert k == int(hashlib.md5("5:P-001".encode()).hexdigest()[:15], 16)
