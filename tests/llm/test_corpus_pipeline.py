import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import SCHEMA, prose, rows


def write(df, folder):
    df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def labelled(spark):
    """Two languages with letters of their own, one document that is neither, and odd rows."""
    texts = [(1000 + k, prose(k, 60, "etaoin" if k % 2 else "zxkqjv"), "aa" if k % 2 else "bb", f"s{k % 3}") for k in range(240)]
    texts += [(2000, texts[0][1], "bb", "s0"), (2001, texts[1][1] + " more", "aa", "s1"), (2002, "12 34 !", None, "s1"), (2003, None, None, None)]
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")


def test_all_stages(spark, tmp_path):
    docs = labelled(spark).withColumn("n_chars", F.length("text").cast("long")).withColumn("slot", F.lit(1)).withColumn("tokens", F.lit("x"))
    out = corpus_pipeline.run(spark, write(docs, tmp_path))
    assert out.columns == ["doc_id", "pieces", "n_pieces", "restored"]
    got = {r["doc_id"] for r in out.collect()}
    assert out.where("NOT restored").isEmpty()
    assert not got & {2000, 2001, 2002, 2003}
    assert len(got) > 150


@pytest.mark.parametrize("part", ["odd rows", "no languages", "empty"])
def test_odd_tables(spark, tmp_path, part):
    docs = spark.createDataFrame(rows(), SCHEMA)
    if part == "no languages":
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    out = corpus_pipeline.run(spark, write(docs.limit(0) if part == "empty" else docs, tmp_path))
    assert out.isEmpty() == (part == "empty")
    if part == "no languages":  # without a model no document is rejected
        assert corpus_pipeline.known_language(spark, docs, "").count() == docs.count()


def test_columns_stay_until_the_last_stage(spark, tmp_path):
    docs = spark.createDataFrame(rows(), SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
