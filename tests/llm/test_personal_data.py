import hashlib
import re

from riverbed.llm import personal_data
from tests.llm.corpus import SCHEMA, rows

# All addresses and numbers are made up for these tests.
FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["🙂 a.b@mail.example.com, c_d@e.example_f@g.example", "1.2.3.4.5.6.7.8 300.1.1.1 0.0.0.255", "4111 1111-1111 1111 and 4111111111111112",
         "+1 (555) 555-0100 +1 23 +44.20.7946.0000.", "4" * 5000, "a" * 20_000 + "@", "x@y @z.com a@b.c.", "1-1 " * 50, None, ""]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    for kind, pattern in FORMATS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits),
                    "phone": 8 <= len(digits) <= 15}[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_exact_formats(spark):
    docs = [(1000 + i, t, None, None, 0, 0, "") for i, t in enumerate(TEXTS)] + rows()
    texts = {d[0]: d[1] for d in docs}
    got = personal_data.personal_data_report(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(got) == len(docs)
    for row in got:
        spans = list(expected(texts[row["doc_id"]]))
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), (row["doc_id"], spans, row["spans"])
        assert set(spans) <= set(row["spans"].split(",") if row["spans"] else [])
        assert [row[f"n_{k}"] for k in FORMATS] == [sum(s.startswith(k) for s in spans) for k in FORMATS]


def test_trees_add_looser_formats_and_leave_other_numbers(spark):
    docs = [(k, f"word call +1 ({200 + k}) 555-{1000 + 7 * k} today, order {k * 7919} of 20{k % 90 + 10}-0{k % 9 + 1}-11 cost {k}.50") for k in range(300)]
    docs += [(900, "word call (212) 555-0199 today"), (901, "order 5551234 of 2024-01-02 cost 12.50"), (902, "mail jo.doe (at) mail.example.com now")]
    docs += [(1000 + k, f"mail {'abcdefgh'[k % 8] * (k % 5 + 1)}.{k if k % 2 else 'x'}@host.example.com") for k in range(50)]
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_data_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[900] == "phone:10:24"
    assert got[901] == ""
    assert got[902] == "email:5:33"
    assert all(got[k].count(",") == 0 for k in range(300))


def test_finds_looser_formats_however_many_there_are(spark):
    docs = [(k, f"word call +1 ({200 + k}) 555-{1000 + 7 * k} today, order {k * 7919} of 20{k % 90 + 10}-0{k % 9 + 1}-11 cost {k}.50") for k in range(300)]
    docs += [(1000 + k, f"word call ({200 + k}) 555-{1003 + 7 * k} today") for k in range(200)]
    docs += [(2000 + k, f"mail jo.x{k}@host.example.com") for k in range(100)] + [(3000 + k, f"mail jo.y{k} (at) host (dot) com") for k in range(100)]
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_data_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sum(got[1000 + k] == "phone:10:24" for k in range(200)) >= 190
    assert sum(got[3000 + k].startswith("email:5:") for k in range(100)) >= 95
    assert all(got[k].count(",") == 0 for k in range(300))


def test_empty_table(spark):
    assert personal_data.personal_data_report(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_trees_learn_from_every_example(spark, monkeypatch):
    seen, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    values = [f"CAST(id % {7 + i} AS double) AS {name}" for i, name in enumerate(personal_data.FEATURES)]
    examples = spark.range(30_000).selectExpr("id AS row", "0L AS start", "9L AS end", *values, "CAST(id % 7 > 3 AS double) AS label")
    assert personal_data.fit_judge(examples) is not None
    assert 23_000 < seen[0] < 25_000  # all but the fifth that sets the threshold
