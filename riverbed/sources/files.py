"""Batch readers and writers for files: Parquet tables, text, JSON lines and CSV.

Readers declare their schema wherever the caller knows it: schema inference costs an
extra pass over the data, which at scale is a full scan before the real one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


#: What a JSON value must be to fill a field of a type.
JSON_KINDS = {T.StringType: "STRING", T.LongType: "BIGINT", T.IntegerType: "BIGINT", T.DoubleType: "BIGINT|DECIMAL|DOUBLE"}


def parse_json_lines(lines: DataFrame, schema: T.StructType, value_col: str = "value",
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed records and a quarantine from a column of JSON-lines text.

    A line yields a record when it is a JSON object whose declared fields, where present,
    have their declared types; absent or null fields are null and other keys are ignored.
    Everything else (blank, truncated, a field of the wrong type) goes to the quarantine
    with the raw line. ``from_json`` alone would take single quotes, text after the object
    and some values of other types, so the line is also parsed as a variant, whose types decide.
    """
    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    parsed = lines.select(
        *keep, F.col(value_col).alias("__raw"),
        F.from_json(F.col(value_col), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt}).alias("__rec"),
        # In brackets, anything after the object makes the line invalid.
        F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit("]"))).alias("__json"),
    )
    one_object = F.coalesce(F.schema_of_variant("__json").rlike("^ARRAY<OBJECT"), F.lit(False)) & F.try_variant_get(
        "__json", "$[1]", "variant").isNull()
    bad = F.col("__rec").isNull() | F.col(f"__rec.{corrupt}").isNotNull() | ~one_object
    for field in schema.fields:
        if type(field.dataType) in JSON_KINDS:
            kind = F.schema_of_variant(F.try_variant_get("__json", f"$[0]['{field.name}']", "variant"))
            bad = bad | ~F.coalesce(kind.rlike(f"^(VOID|{JSON_KINDS[type(field.dataType)]})"), F.lit(True))
    good = parsed.filter(~bad).select(*keep, *[F.col(f"__rec.{f.name}").alias(f.name) for f in schema.fields])
    quarantine = parsed.filter(bad).select(*keep, F.col("__raw").alias("raw_line"))
    return good, quarantine


def json_typed_scan(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files with a declared schema; returns (records, quarantine)."""
    lines = spark.read.text(path)
    return parse_json_lines(lines, schema)


def csv_inferred_scan(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header line and inferred column types.

    Inference reads the data once more; ``sampling_ratio`` below 1 bounds that pass on
    large inputs.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"')
            .option("samplingRatio", sampling_ratio).csv(path))


def csv_header_scan(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line, every column as text (no inference pass).

    Quotes inside a quoted field are doubled, as ``write_csv`` writes them.
    """
    return spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)


def csv_schema_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Headerless, line-oriented delimited file with a declared schema; returns (rows, quarantine).

    Fields are quoted with '"' and quotes inside them doubled. A line whose number of
    fields (separators outside quotes, plus one) differs from the schema, or with a value
    that does not fit its type, goes to the quarantine with the raw line; an empty field
    of a non-text column is null. Each line is parsed by ``from_csv`` next to its raw
    text, so both outputs come from one pass.
    """
    names = [f"f{i}" for i in range(len(schema.fields))]
    as_text = ", ".join(f"`{n}` string" for n in names)
    opts = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "\u0000"}  # else a quoted empty text would be null too
    outside_quotes = re.escape(sep) + '(?=(?:[^"]*"[^"]*")*[^"]*$)'
    lines = spark.read.text(path).select(
        F.col("value").alias("raw_line"), F.from_csv(F.col("value"), as_text, opts).alias("p"),
        F.size(F.split(F.col("value"), outside_quotes, -1)).alias("n_fields"))
    typed, fits = [], [F.col("n_fields") == len(names)]
    for n, f in zip(names, schema.fields):
        text = F.col(f"p.{n}")
        if isinstance(f.dataType, T.StringType):
            typed.append(text.alias(f.name))
            continue
        value = F.when(text.isNull() | (F.trim(text) == ""), F.lit(None)).otherwise(text.try_cast(f.dataType))
        typed.append(value.alias(f.name))
        fits.append(text.isNull() | (F.trim(text) == "") | value.isNotNull())
    ok = fits[0]
    for c in fits[1:]:
        ok = ok & c
    checked = lines.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    return (checked.filter(F.col("__ok")).select(*typed),
            checked.filter(~F.col("__ok")).select("raw_line"))


def csv_strict_load(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Quoted UTF-8 CSV where any bad row aborts the load (FAILFAST)."""
    return (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
            .option("encoding", "UTF-8").option("multiLine", True).option("quote", '"')
            .option("escape", '"').csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write CSV that reads back unchanged: quotes doubled, spaces kept."""
    (df.write.mode(mode).option("header", header).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def single_file_sink(df: DataFrame, path: str) -> None:
    """A small result as one Parquet file; fails if ``path`` exists.

    ``repartition(1)`` adds one shuffle of the (small) result and keeps every stage
    before it parallel, where ``coalesce(1)`` would pull the last stage into one task.
    """
    df.repartition(1).write.mode("errorifexists").parquet(path)


def parquet_roundtrip(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a report as Parquet and scan it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def json_append_sink(df: DataFrame, path: str) -> None:
    """Append a batch of JSON lines to a folder, leaving earlier files untouched."""
    df.write.mode("append").json(path)
