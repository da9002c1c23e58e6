"""Licence notices in texts, found through a positional index of their rarest words.

A notice is a fixed run of words. Its rarest word over the whole corpus (the highest
inverse document frequency) is the entry of the index: wherever a file has that word, the
notice's other words are looked up at their places relative to it, and the phrases that no
version of the notice may lack are verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table


@dataclass(frozen=True)
class Notice:
    """``label`` is given where ``text`` stands; ``[words in brackets]`` are mandatory."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return self.text.replace("[", "").replace("]", "").split()

    @property
    def mandatory(self) -> list[int]:
        places, inside = [], False
        for i, word in enumerate(self.text.split()):
            inside = inside or word.startswith("[")
            if inside:
                places.append(i)
            inside = inside and not word.endswith("]")
        return places


#: Short references, each wholly mandatory.
REFERENCES = (
    Notice("mit", "[under the mit license]"),
    Notice("apache-2", "[apache license version 2]"),
    Notice("cc-by-nc", "[cc by nc]"),
)
#: Further references and the opening words of licence texts.
NOTICES = (
    Notice("gpl", "[gnu general public license]"),
    Notice("lgpl", "[gnu lesser general public license]"),
    Notice("agpl", "[gnu affero general public license]"),
    Notice("mpl", "[mozilla public license]"),
    Notice("cc-by", "[creative commons attribution]"),
    Notice("mit", "[permission is hereby granted free of charge] to any person obtaining a copy of this [software]"),
    Notice("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted"),
    Notice("isc", "[permission to use copy modify and or distribute this software] for any purpose with or without fee"),
    Notice("unlicense", "this is [free and unencumbered software] released into the [public domain]"),
)
#: Share of a notice's word weight that must stand in place.
MIN_SCORE = 0.8
#: All ASCII characters but letters and digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

REFERENCE_PLACES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
       'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
p AS (SELECT doc_id, len(w) AS n_words,
        list_filter(range(len(w)), lambda i: w[i+1:i+4] = ['under', 'the', 'mit', 'license']) AS mit,
        list_filter(range(len(w)), lambda i: w[i+1:i+4] = ['apache', 'license', 'version', '2']) AS apache,
        list_filter(range(len(w)), lambda i: w[i+1:i+3] = ['cc', 'by', 'nc']) AS cc FROM t)
SELECT doc_id, n_words, len(mit) + len(apache) + len(cc) AS n_base,
       list_min(mit || apache || cc) AS first_word, list_max(mit || apache || cc) AS last_word,
       concat_ws(',', CASE WHEN len(apache) > 0 THEN 'apache-2' END, CASE WHEN len(cc) > 0 THEN 'cc-by-nc' END,
                 CASE WHEN len(mit) > 0 THEN 'mit' END) AS base_labels
FROM p
"""


def words_of(text: Column) -> Column:
    """The words of a whole text in lower case; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_weights(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of every vocabulary word, over all rows of ``words``."""
    present = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    found = words.select(F.explode(present).alias("word")).groupBy("word").count()
    counts = dict(found.collect())  # a row for each vocabulary word at most
    most = max([0, *counts.values()])
    return {w: 1.0 + log((most + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def scan_notices(docs: DataFrame, notices: tuple[Notice, ...] = REFERENCES + NOTICES, min_score: float = MIN_SCORE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, found``: every place of every notice in every whole text.

    ``found`` is an array of structs of ``notice`` (its number in ``notices``), ``label``,
    ``start`` (in words, from 0) and ``score`` (weight of the notice's words that stand in
    place, at least ``min_score``). Texts without words have an empty array.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    weights = word_weights(words, sorted({w for n in notices for w in n.words}))
    entry = [max(n.mandatory, key=lambda i, n=n: weights[n.words[i]]) for n in notices]
    rare = sorted({n.words[i] for n, i in zip(notices, entry)})
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())

    def found_at(number: int, notice: Notice, at: int) -> Column:
        whole = sum(weights[w] for w in notice.words)

        def stands(start: Column, i: int) -> Column:
            return F.coalesce(F.get("words", start + i) == notice.words[i], F.lit(False))

        def place(start: Column) -> Column:
            must = reduce(Column.__and__, [stands(start, i) for i in notice.mandatory])
            may = [F.when(stands(start, i), weights[w]).otherwise(0.0)
                   for i, w in enumerate(notice.words) if i not in notice.mandatory]
            sure = sum(weights[notice.words[i]] for i in notice.mandatory)
            score = F.least(F.lit(1.0), (reduce(Column.__add__, may, F.lit(sure))) / whole)
            return F.when((start >= 0) & must & (score >= min_score), F.struct(
                F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), start.cast("long").alias("start"),
                score.alias("score")))

        candidates = F.filter("places", lambda p: F.get("words", p) == notice.words[at])
        return F.filter(F.transform(candidates, lambda p: place(p - at)), lambda x: x.isNotNull())

    return (words.withColumn("places", places)
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.flatten(F.array(*[found_at(k, n, at) for k, (n, at) in enumerate(zip(notices, entry))]))
                    .alias("found")))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its licence labels, and where the short references stand.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``; the
    ``base`` columns and the places come from ``REFERENCES`` alone, ``labels`` from all
    notices. ``score`` is the best notice's, 0 without one.
    """
    base = F.filter("found", lambda x: x["notice"] < len(REFERENCES))
    starts, joined = F.transform("base", lambda x: x["start"]), lambda c: F.array_join(
        F.array_sort(F.array_distinct(F.transform(c, lambda x: x["label"]))), ",")
    return scan_notices(docs).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined("base").alias("base_labels"), joined("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence report of the whole ``documents`` table."""
    return license_report(read_table(spark, folder, "documents"))
