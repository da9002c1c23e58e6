import hashlib
import random
import re

from pyspark.sql import functions as F

from riverbed.llm import exact_dedup
from tests.llm.corpus import SCHEMA, rows
from tests.oracle import assert_same_rows


def test_groups_equal_texts(spark):
    docs = rows()
    got = {r["doc_id"]: r for r in exact_dedup.exact_groups(spark.createDataFrame(docs, SCHEMA)).collect()}
    bodies = {d[0]: re.sub("[\x20\x09-\x0D]+", " ", d[1] or "") for d in docs}
    assert len(got) == len(docs)
    for doc_id, body in bodies.items():
        same = [i for i, b in bodies.items() if b == body]
        row = got[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), doc_id == min(same))
        assert row["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    got = sorted(map(str, exact_dedup.exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept").collect()))
    assert got == sorted(["Row(doc_id=None, keep_id=1, group_size=4, kept=False)", "Row(doc_id=None, keep_id=None, group_size=1, kept=True)",
                          *["Row(doc_id=1, keep_id=1, group_size=4, kept=True)"] * 2, "Row(doc_id=2, keep_id=1, group_size=4, kept=False)"])


def test_long_texts_are_cut_by_content():
    latin, greek = (["the", "sentence", "to", "motions", "of", "hence"], ["και", "θάλασσες", "να", "άνεμος", "το"])
    for words in (latin, greek):
        text = " ".join(random.Random(5).choices(words, k=20_000))
        cuts = [m.start() for m in re.finditer(exact_dedup.CUT, text)]
        moved = [m.start() - 7 for m in re.finditer(exact_dedup.CUT, "inserts" + text)]
        assert len(cuts) > 5 and set(cuts) <= set(moved)
    assert len(re.split(exact_dedup.CUT, "漢字漢字。漢字！漢字")) == 3


def test_cuts_stand_after_long_words_and_sentences(spark):
    # Made-up texts, with the chunks they must give.
    cases = [["a lettered ", "by b"], ["a letters! ", "by lettered ", "to b"], ["lettered by b"], ["a lettered by"], ["漢字。", "漢字！", ""],
             ["ж буквами1 ", "по b"], ["a let。", "ered ", "by b"], ["न।", "a"], [""], [" "]]
    got = spark.createDataFrame([("".join(c), c) for c in cases], "body string, chunks array<string>")
    assert got.where(F.split("body", exact_dedup.CUT) != F.col("chunks")).collect() == []


def test_identifiers_are_verified(spark):
    """An identifier that different chunks share is given up."""
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string")

    def weak_at_first(chunk, attempt):
        return F.array(F.length(chunk).cast("long")) if attempt < 2 else exact_dedup.chunk_identifier(chunk, attempt)

    recipes = {r["doc_id"]: r["recipe"] for r in exact_dedup.chunk_recipes(docs, identify=weak_at_first).collect()}
    assert recipes[1] == recipes[3] != recipes[2]


def test_one_text_in_very_many_documents(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.concat(F.lit("own "), "id")).otherwise("common").alias("text"))
    out = exact_dedup.exact_groups(docs)
    assert out.groupBy("group_size", "kept").count().orderBy("group_size", "kept").collect() == [(1, True, 2000), (4000, False, 3999), (4000, True, 1)]
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_keeps_columns_and_one_document_of_each_group(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.selectExpr("regexp_replace(coalesce(text, ''), '[\\\\x20\\\\x09-\\\\x0D]+', ' ')").distinct().count()


def test_matches_sql(spark, small):
    assert_same_rows(exact_dedup.exact_duplicates_job(spark, small), small, exact_dedup.EXACT_GROUPS_SQL)


def test_empty_table(spark):
    assert exact_dedup.exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0
