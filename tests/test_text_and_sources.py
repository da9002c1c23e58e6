"""Readers and text features: JSON lines with a quarantine, CSV with a declared schema,
nested delimited text, hashed counts and stemming."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.plans import text
from riverbed.plans.text import WINE_SCHEMA, corpus_stem
from riverbed.sources.files import csv_schema_scan, parse_json_lines
from riverbed.sources.nested_text import parse_nested_lines


def test_json_lines_typed_and_quarantined(spark):
    # Made-up review lines: good, missing fields, raw and escaped non-ASCII, bad ones.
    lines = [
        (1, '{"id": 1, "country": "Italy", "points": 90, "price": 12.5, "title": "A", "variety": "V", "winery": "W"}'),
        (2, '{"points": 88, "extra": [1, 2], "title": "Caf\\u00e9 été"}'),
        (3, '{"id": 3, "points": "90"}'),
        (4, '{"id": 4, "price": 7}'),
        (5, '{"id": 5, "points": 90.5}'),
        (6, '{"id": 6, "title": "trunc'),
        (7, ''),
        (8, '{"id": null, "country": null}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    good, bad = parse_json_lines(df, WINE_SCHEMA, keep=("line_id",))
    got = {r.line_id: r for r in good.collect()}
    assert sorted(got) == [1, 2, 4, 8]
    assert got[2].title == "Café été" and got[2].id is None and got[2].points == 88
    assert got[4].price == 7.0
    assert sorted(r.line_id for r in bad.collect()) == [3, 5, 6, 7]


def test_csv_schema_scan_quarantines_bad_lines(spark, tmp_path):
    path = tmp_path / "t.csv"
    # Made-up training lines: quoted text with commas and doubled quotes, then bad lines.
    path.write_text('4,1,"Mon Apr 01 10:00:00 PDT 2025",NO_QUERY,a,"hi, ""you"""\n'
                    'x,2,t,q,b,text\n'
                    '0,3,t,q,c\n', encoding="utf-8")
    rows, bad = csv_schema_scan(spark, str(path), text.TWEET_SCHEMA)
    got = rows.collect()
    assert len(got) == 1 and got[0].tweet == 'hi, "you"' and got[0].target == 4
    assert bad.count() == 2


def test_nested_text_parse(spark):
    schema = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("work_place", T.ArrayType(T.StringType())),
        T.StructField("gender_age", T.StructType([T.StructField("gender", T.StringType()),
                                                  T.StructField("age", T.IntegerType())])),
        T.StructField("skills_score", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("depart_title", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ])
    # Made-up employee lines.
    lines = [("Ada|Oslo,Lima|F,31|SQL:7,Go:x|Ops:Lead\x04Dev,QA:Eng",), ("Bo||M,\\N|\\N",), ("Cy|Rome",)]
    out = parse_nested_lines(spark.createDataFrame(lines, "value string"), schema).collect()
    ada, bo, cy = out
    assert list(ada.work_place) == ["Oslo", "Lima"] and ada.gender_age.age == 31
    assert ada.skills_score == {"SQL": 7, "Go": None}
    assert {k: list(v) for k, v in ada.depart_title.items()} == {"Ops": ["Lead", "Dev"], "QA": ["Eng"]}
    assert list(bo.work_place) == [] and bo.gender_age.age is None and bo.skills_score is None
    assert cy.gender_age is None and cy.depart_title is None


def test_hashed_counts_laws(spark, small):
    out = text.hashed_term_counts(spark, small)
    toks = text.text_tokenize(spark, small)
    j = out.join(toks.withColumn("n", F.size("tokens")).withColumn("d", F.size(F.array_distinct("tokens"))), "id")
    rows = j.collect()
    for r in rows[:500]:
        assert abs(sum(r["values"]) - r.n) < 1e-9
        assert len(r.indices) <= r.d and list(r.indices) == sorted(r.indices)
        assert all(0 <= i < 1000 for i in r.indices) and r.size == 1000


def test_corpus_stem_keeps_order_and_uses_table(spark):
    docs = spark.createDataFrame([(1, ["running", "dogs", "running"]), (2, []), (3, None)], "id int, tokens array<string>")
    stems = spark.createDataFrame([("running", "run"), ("dogs", "dog")], "token string, stem string")
    got = {r.id: r.tokens for r in corpus_stem(docs, "tokens", stems=stems).collect()}
    assert list(got[1]) == ["run", "dog", "run"] and list(got[2]) == [] and list(got[3]) == []
    by_fn = {r.id: list(r.tokens) for r in corpus_stem(docs, "tokens", stem_fn=lambda t: t[:3]).collect()}
    assert by_fn[1] == ["run", "dog", "run"]


def test_tfidf_terms_stay_with_their_documents(spark):
    docs = spark.createDataFrame([(1, ["word", "other"]), (2, ["word"])], "id int, tokens array<string>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weights = text.tfidf(docs, ["id"], "tokens")
        assert "BroadcastHashJoin" in weights._jdf.queryExecution().executedPlan().toString()
        assert {(r.id, r.term, r.df) for r in weights.collect()} == {(1, "word", 2), (1, "other", 1), (2, "word", 2)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
