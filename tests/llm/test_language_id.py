from riverbed.llm import language_id
from tests.llm.corpus import LETTERS, SCHEMA, prose


def corpus(spark):
    docs = [(k, prose(k, 5 + k % 40, LETTERS[lang]), lang, "s", 0, 0, "") for k in range(300) for lang in [("aa", "bb")[k % 3 == 0]]]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34 !", "aa"), (1003, prose(7, 20, LETTERS["bb"]), None), (1004, prose(8, 9000, LETTERS["aa"]), None)]
    return spark.createDataFrame(docs + [(*d, "s", 0, 0, "") for d in odd], SCHEMA)


def test_held_out_accuracy_and_texts_without_letters(spark):
    docs = corpus(spark)
    found = language_id.identify_languages(docs, language_id.train_language_model(docs.where(~language_id.held_out())))
    got = {r["doc_id"]: r for r in found.collect()}
    held = docs.where(language_id.held_out() & (docs["doc_id"] < 1000)).collect()
    assert len(got) == docs.count() and len(held) > 50
    assert sum(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in held) >= 0.98 * len(held)
    for doc_id in (1000, 1001, 1002):
        assert (got[doc_id]["lang_pred"], got[doc_id]["score"], got[doc_id]["accepted"]) == ("und", 0.0, False)
    assert (got[1003]["lang_pred"], got[1004]["lang_pred"]) == ("bb", "aa")
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_clean_documents_stay(spark):
    docs = corpus(spark)
    kept = language_id.in_known_language(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids.isdisjoint({1000, 1001, 1002}) and len(ids) >= 297


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "abc", None), (None, None, None)], "doc_id long, text string, lang string")
    assert language_id.train_language_model(docs) is None
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, None).collect()} == {"und"}
