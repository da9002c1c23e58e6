from riverbed.llm import licenses
from tests.llm.corpus import SCHEMA, rows
from tests.oracle import assert_same_rows

TEXTS = ["Released under the MIT License. UNDER THE MIT LICENSE", "Apache License, Version 2.0; CC BY-NC 4.0", "mit license under the", "under the\nmit\tlicense",
         "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "under the GNU General Public License", "under themit license",
         "Permission is hereby granted, free of charge, to one", "cc by nc cc by nc"]


def test_labels_and_places(spark):
    docs = rows() + [(100 + i, t, None, None, 0, 0, "") for i, t in enumerate(TEXTS)]
    got = {r["doc_id"]: r for r in licenses.license_report(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert len(got) == len(docs)
    found = {i - 100: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for i, r in got.items() if i >= 100}
    none = (0, None, None, "")
    assert found == {0: (2, 1, 5, "mit", "mit"), 1: (2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), 2: (*none, ""), 3: (1, 0, 0, "mit", "mit"),
                     4: (*none, "mit"), 5: (*none, "gpl"), 6: (*none, ""), 7: (*none, ""), 8: (2, 0, 3, "cc-by-nc", "cc-by-nc")}
    assert (got[0]["n_words"], got[0]["score"], got[100]["score"]) == (0, 0.0, 1.0)


def test_matches_sql(spark, medium):
    assert_same_rows(licenses.license_scan_job(spark, medium).drop("labels", "score"), medium, licenses.REFERENCE_PLACES_SQL)


def test_empty_table(spark):
    assert licenses.license_report(spark.createDataFrame([], SCHEMA)).isEmpty()
