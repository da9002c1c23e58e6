"""Language identification with averaged subword embeddings.

Byte n-grams of every word are hashed to rows of an embedding table; a text is the mean of
its n-grams' embeddings, and a linear softmax names the language. Both tables are trained
by stochastic gradient descent. In use they multiply out to one table of language scores,
so a distinct word is looked up once for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cmp_to_key
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table, unused_name
from riverbed.llm.words import group_sums, ragged, slices, spaced_bytes, words_of

NGRAMS = (2, 3, 4)
BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
WIDTH = 16
#: Training texts for each language: the model is fitted on the driver, on a sample of this size.
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 6
#: Share of rightly named held-back texts that the rejection threshold may lose.
LOST_SHARE = 0.002
#: Factors on the language scores, of which the one that fits held-back texts best makes them probabilities.
SHARPNESS = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    sharpness: float
    threshold: float


def ngram_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashed n-grams of every word with its surrounding spaces, and the word of each."""
    text, opens = spaced_bytes(words)
    owner = np.repeat(np.arange(len(words)), np.diff(np.append(opens, len(text) - 1)))
    ends = np.append(opens[1:], len(text) - 1)[owner]
    wide = text.astype(np.uint64)
    for n in NGRAMS:
        code = np.zeros(len(text) - n + 1, np.uint64)
        for j in range(n):
            code = (code << np.uint64(8)) | wide[j:len(text) - n + 1 + j]
        at = np.arange(min(len(code), len(owner)))
        at = at[at + n - 1 <= ends[at]]
        mixed = (code[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), owner[at]


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, buckets, shares``: how a text's n-grams spread over the buckets."""
    for part in (p for b in batches for p in slices(b, "text")):
        distinct, codes, starts = words_of(part.column("text"))
        if not len(codes):
            continue
        buckets, owners = (np.concatenate(x) for x in zip(*ngram_buckets(distinct)))
        order = np.argsort(owners, kind="stable")
        buckets, first = buckets[order], np.searchsorted(owners[order], np.arange(len(distinct) + 1))
        rows = []
        for i in range(len(part)):
            own = codes[starts[i]:starts[i + 1]]
            counts = np.bincount(buckets[ragged(first[own], first[own + 1] - first[own])], minlength=BUCKETS)
            used = np.flatnonzero(counts)
            rows.append((used.astype(np.int16), (counts[used] / max(1, counts.sum())).astype(np.float32)))
        yield pa.record_batch([part.column("lang"), pa.array([r[0] for r in rows], pa.list_(pa.int16())),
                               pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["lang", "buckets", "shares"])


def fit(languages: list[str], labels: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> Model:
    """Train on nine tenths of the rows; set sharpness and rejection threshold on the rest."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(rows))
    held, train = order[:len(rows) // 10], order[len(rows) // 10:]
    weight = len(labels) / np.maximum(1, np.bincount(labels, minlength=len(languages))) / len(languages)

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, k in enumerate(chosen):
            x[i, rows[k][0]] = rows[k][1]
        return x

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    for epoch in range(EPOCHS):
        rate = 20.0 * (1 - epoch / EPOCHS)
        for chosen in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = dense(chosen)
            mean = x @ table
            gap = softmax(mean @ out + bias)
            gap[np.arange(len(chosen)), labels[chosen]] -= 1
            gap *= weight[labels[chosen], None] / max(1, len(chosen))
            back = gap @ out.T
            out -= rate / 4 * (mean.T @ gap)
            bias -= 0.1 * gap.sum(0)
            table -= rate * 10 * (x.T @ back)
    scores = table @ out
    logits = np.concatenate([dense(c) @ scores + bias for c in np.array_split(held, len(held) // 256 + 1)]) \
        if len(held) else np.zeros((0, len(languages)))
    truth = labels[held]
    losses = {s: -np.log(softmax(logits * s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in SHARPNESS}
    best = min(losses, key=losses.get) if len(truth) else 1.0
    certainty = softmax(logits * best)
    right = certainty.max(1)[certainty.argmax(1) == truth] if len(truth) else np.zeros(0)
    lowest = 1.0 / len(languages)
    return Model(languages, scores, bias, best,
                 float(min(0.5, np.quantile(right, LOST_SHARE) * 0.9)) if len(right) else lowest)


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit on about ``per_language`` texts of each value of ``lang``, chosen by a hash of ``doc_id``.

    ``labelled`` has ``doc_id, text, lang``; rows without text or language teach nothing.
    None if nothing is left.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)]), F.col("lang"))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share).select("text", "lang")
    rows = sample.mapInArrow(features, "lang string, buckets array<smallint>, shares array<float>").toArrow()
    if not len(rows):
        return None
    languages = sorted(counts)
    place = {lang: i for i, lang in enumerate(languages)}
    rows = rows.combine_chunks()
    labels = np.array([place[x] for x in rows["lang"].to_pylist()])
    buckets, shares = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    pairs = [(np.asarray(b.values), np.asarray(s.values)) for b, s in zip(buckets, shares)]

    def compare(i: int, j: int) -> int:
        a, b = ((int(labels[k]), pairs[k][0].tobytes(), pairs[k][1].tobytes()) for k in (i, j))
        return (a > b) - (a < b)

    # The order that tasks end in must not change the model.
    order = sorted(range(len(pairs)), key=cmp_to_key(compare))
    return fit(languages, labels[order], [pairs[i] for i in order])


def named_languages(model: Model, texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and acceptance of every text; ``known`` says which have a letter."""
    languages, scores, bias, sharpness, threshold = model
    distinct, codes, starts = words_of(texts)
    logits = np.zeros((len(texts), len(languages)))
    if len(codes):
        each, ngrams = np.zeros((len(languages), len(distinct))), np.zeros(len(distinct))
        for buckets, owners in ngram_buckets(distinct):
            ngrams += np.bincount(owners, minlength=len(distinct))
            for k in range(len(languages)):
                each[k] += np.bincount(owners, scores[buckets, k], minlength=len(distinct))
        size = np.maximum(group_sums(ngrams[codes], starts), 1)
        for k in range(len(languages)):
            logits[:, k] = group_sums(each[k][codes], starts) / size
    logits = (logits + bias) * sharpness
    certainty = np.exp(logits - logits.max(1, keepdims=True))
    certainty /= certainty.sum(1, keepdims=True)
    best, names = certainty.max(1), np.array(languages, dtype=object)[certainty.argmax(1)]
    return np.where(known, names, UNKNOWN), np.where(known, best, 0.0), known & (best >= threshold)


def predictor(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            names, scores, accepted = named_languages(model.value, part.column("text"), np.asarray(part.column("has_letter")))
            yield pa.record_batch([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                                  ["doc_id", "lang_pred", "score", "accepted"])

    return predict


def accepted_rows(model, letter: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows whose language is accepted, without the column ``letter``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            accepted = named_languages(model.value, part.column("text"), np.asarray(part.column(letter)))[2]
            yield part.filter(pa.array(accepted)).select([n for n in part.schema.names if n != letter])

    return keep


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row, from its whole text alone.

    A null text or one without a letter is ``und`` with score 0 and not accepted; so is every
    text if there is no model. ``accepted`` is false where the score is below the calibrated threshold.
    """
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", known.alias("has_letter"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as BUCKETS and the number of languages
    return rows.mapInArrow(predictor(shared), f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the model learns from the two thirds not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language the model rejects, all columns kept.

    Rows are judged where they are read, each by its own text. Texts that are null or have no
    letter go. If no row has both a text and a language, there is no model to reject
    anything, and all rows stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    letter = unused_name(docs, "has_letter")
    judged = docs.withColumn(letter, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return judged.mapInArrow(accepted_rows(docs.sparkSession.sparkContext.broadcast(model), letter), docs.schema)
