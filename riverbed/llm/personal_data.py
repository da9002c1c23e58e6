"""Personal data in texts: exact formats, and looser ones judged by boosted trees.

Generators propose every span that might be personal data, overlapping ones too. Spans of
an exact format are taken as they are. The others are judged by gradient-boosted trees
from their format and the text around them. The trees learn from the corpus itself: a
loosely formatted span that overlaps an exact one of its kind is a true example. False ones
are known by other signs: dates, order numbers, parts of longer codes, impossible lengths. The
threshold is set on examples kept from training. All other spans are only judged, so any share
of them can turn out to be personal data.
"""

from __future__ import annotations

from functools import reduce
from math import nextafter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the look behind keep the search linear in long runs of letters or digits.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+])\(?[0-9](?:[\x20()./-]{0,2}[0-9])++",
}
PATTERNS = tuple((k, True, p) for k, p in EXACT.items()) + tuple((k, False, p) for k, p in LOOSE.items())
HINT = r"(?i)(?:phone|tel|call|fax|mobile|mail|contact|write)[^\p{L}]*$"
#: A country code before a number is part of the exact format; the trees must do without it.
COUNTRY_CODE = r"\+[0-9]{0,3}[\x20().-]*$"
#: Code points of context on either side.
AROUND = 24
#: Share of the false examples that may pass the threshold, and of the true ones that may fail it.
FALSE_SHARE, MISSED_SHARE = 0.001, 0.05
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:(?:19|20)[0-9]{2}|[0-9]{2}))$"
#: What stands before amounts and the numbers of orders, bills, articles and versions.
COUNTED = r"(?i)(?:(?<!\p{L})(?:order|invoice|item|article|version|isbn|id|cost|price)|[#№$€£])[\x20:#]*$"
FEATURES = ("is_phone", "length", "digits", "separators", "brackets", "longest_run", "hint", "in_word", "digit_near")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum ends in 0."""
    def value(digit: Column, place: Column) -> Column:
        worth = digit.cast("int") * (1 + place % 2)
        return worth - F.when(worth > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v.cast("int")) % 10 == 0


def is_sound(kind: Column, text: Column) -> Column:
    """Whether a span of an exact format also keeps the rules of its kind."""
    digits = digits_of(text)
    in_range = F.forall(F.split(text, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    return (F.when(kind == "ip", in_range)
            .when(kind == "card", F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True))


def is_known_false(kind: Column, text: Column, before: Column, after: Column) -> Column:
    """Whether a span of a loose format cannot be personal data."""
    in_code = text.rlike("^[0-9]+$") & (before.rlike("[A-Za-z_=]$") | after.rlike("^[A-Za-z_]"))
    number = ~F.length(digits_of(text)).between(7, 15) | text.rlike(DATE) | text.rlike(r"^[0-9]+\.[0-9]+$") | before.rlike(COUNTED) | in_code
    # A host's last part has letters only, and a dot with a space after it ends a sentence.
    address = ~text.rlike(r"(?:^|[^A-Za-z0-9-])[A-Za-z]{2,}$") | text.rlike(r"\.\x20")
    return F.when(kind == "phone", number).otherwise(address)


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, exact, start, end, span, before, after`` for all that the generators find.

    Places count code points from 0, ``end`` not included. ``row`` tells input rows apart.
    """
    found = docs.where("text IS NOT NULL").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", *[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found{i}") for i, (_, _, p) in enumerate(PATTERNS)])

    def matches(i: int, kind: str, exact: bool, pattern: str) -> Column:
        gaps = F.split("text", pattern, -1)  # what stands between the matches gives their places
        each = F.arrays_zip(F.col(f"found{i}").alias("span"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
        row = F.transform(each, lambda x, place: F.struct(
            F.lit(i).alias("pattern"), F.lit(kind).alias("kind"), F.lit(exact).alias("exact"), place.alias("place"),
            x["span"].alias("span"), F.length(x["gap"]).cast("long").alias("gap"),
            F.right(x["gap"], F.lit(AROUND)).alias("before"), F.left(x["next"], F.lit(AROUND)).alias("after")))
        return F.when(F.size(f"found{i}") > 0, row).otherwise(F.array())

    any_found = reduce(Column.__or__, [F.size(f"found{i}") > 0 for i in range(len(PATTERNS))])
    spans = stored(found.where(any_found).select("row", "doc_id", F.explode(F.flatten(F.array(
        *[matches(i, *p) for i, p in enumerate(PATTERNS)]))).alias("x")).select("row", "doc_id", "x.*").where("span IS NOT NULL"), "spans")
    so_far = Window.partitionBy("row", "pattern").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("span")).over(so_far)
    return spans.withColumn("end", end).withColumn("start", F.col("end") - F.length("span")).drop("pattern", "place", "gap")


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each span as the numbers named in ``FEATURES``."""
    plain = F.regexp_replace(F.regexp_replace("span", r"\x20?(?:@|\(at\)|\[at\])\x20?", "@"), r"\x20?(?:\(dot\)|\[dot\])\x20?", ".")
    text, before = F.when(F.col("kind") == "email", plain).otherwise(F.col("span")), F.regexp_replace("before", COUNTRY_CODE, "")

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, ""))

    near = before.rlike(r"[0-9][\x20.,/-]?$") | F.col("after").rlike(r"^[\x20.,/-]?[0-9]")
    values = (F.col("kind") == "phone", F.length(text), count("[^0-9]"), count(r"[^\x20./-]"), count(r"[^()\[\]]"),
              F.array_max(F.transform(F.split(text, "[^0-9]+"), F.length)), before.rlike(HINT),
              before.rlike(r"[\p{L}=_]$") | F.col("after").rlike(r"^[\p{L}_]"), near)
    return spans.withColumns({name: value.cast("double") for name, value in zip(FEATURES, values)})


def fit_judge(examples: DataFrame) -> tuple[PipelineModel, float] | None:
    """Boosted trees on ``FEATURES`` and ``label``, and the score from which a span is personal data.

    A fifth of the examples, chosen by a hash, sets the score; the trees learn from all others.
    None where those are all true or all false.
    """
    parts = F.pmod(F.xxhash64("row", "start", "end"), F.lit(5))
    if examples.where(parts > 0).select("label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(inputs.transform(examples.where(parts > 0)))
    judge = PipelineModel([inputs, trees])
    kept = judged(judge, examples.where(parts == 0))
    false, true = kept.agg(F.percentile(F.when(F.col("label") == 0, F.col("chance")), F.lit(1 - FALSE_SHARE)),
                           F.percentile(F.when(F.col("label") == 1, F.col("chance")), F.lit(MISSED_SHARE))).first()
    above_false = nextafter(false, 1.0) if false is not None else 0.5
    return judge, max(0.5, min(above_false, true if true is not None else 1.0))


def judged(judge: PipelineModel, spans: DataFrame) -> DataFrame:
    return judge.transform(spans).withColumn("chance", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for each document with personal data in its whole text.

    Both are arrays of ``number, start, end, kind`` sorted by kind and place; ``base`` has the spans
    of exact formats, ``spans`` also those that the trees chose. Null and empty texts have none.
    """
    proposed = proposed_spans(docs)
    exact = proposed.where("exact").where(is_sound(F.col("kind"), F.col("span")))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    place = F.struct(number.alias("number"), "start", "end", "kind")
    exact = stored(exact.select("row", "doc_id", place.alias("place")), "exact")

    # A document's spans are compared within the document only.
    known = exact.groupBy("row").agg(F.collect_list("place").alias("known"))
    loose = proposed.where("NOT exact").join(known, "row", "left").withColumn("known", F.coalesce("known", F.array()))

    def meets(x: Column) -> Column:
        return (x["start"] < F.col("end")) & (F.col("start") < x["end"])

    covered = F.exists("known", meets)
    true = F.exists("known", lambda x: meets(x) & (x["kind"] == F.col("kind")))
    false = covered | is_known_false(F.col("kind"), F.col("span"), F.col("before"), F.col("after"))
    loose = stored(with_features(loose).select(
        "row", "doc_id", "start", "end", "kind", *FEATURES, F.when(true, 1.0).when(false, 0.0).alias("label")), "loose")
    judge = fit_judge(loose.where("label IS NOT NULL"))
    places = exact.withColumn("exact", F.lit(True))
    if judge is not None:
        added = judged(judge[0], loose.where("label IS NULL")).where(F.col("chance") >= judge[1])
        places = places.unionByName(added.select("row", "doc_id", place.alias("place"), F.lit(False).alias("exact")))
    return places.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("place")))).alias("base"),
        F.array_sort(F.collect_list("place")).alias("spans"))


def listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row for each document: counts of exact spans by kind, their digest, and all spans.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. Rows that share an id
    share their spans.
    """
    found = personal_spans(docs).withColumnRenamed("doc_id", "_found_id")
    rows = docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.withColumn("base", F.coalesce("base", F.array())).withColumn("spans", F.coalesce("spans", F.array())).select(
        "doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data_report(read_table(spark, folder, "documents"))
