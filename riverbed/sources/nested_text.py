"""Delimited text with nested fields: arrays, structs, maps and maps of arrays.

Fields are split by ``field_sep``, collection items by ``item_sep``, map keys from values
by ``key_sep``, and arrays nested inside map values by ``nested_sep`` (by default
'\\x04'). ``\\N`` and missing trailing fields are null; values that do not fit their
type are null; an empty collection field is an empty collection; a map entry without a
key separator has a null value. Everything is built-in column expressions.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"


def _q(sep: str) -> str:
    return re.escape(sep)


def _scalar(text: Column, dtype: T.DataType) -> Column:
    value = F.when(text == NULL_TEXT, F.lit(None)).otherwise(text)
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def _array(text: Column, element: T.DataType, sep: str) -> Column:
    items = F.transform(F.split(text, _q(sep), -1), lambda x: _scalar(x, element))
    return F.when(text == "", F.array().cast(T.ArrayType(element))).otherwise(items)


def _map(text: Column, dtype: T.MapType, item_sep: str, key_sep: str, nested_sep: str) -> Column:
    entries = F.filter(F.split(text, _q(item_sep), -1), lambda e: e != "")
    vt = dtype.valueType

    def value_of(raw: Column) -> Column:
        if isinstance(vt, T.ArrayType):
            return F.when(raw.isNotNull(), _array(raw, vt.elementType, nested_sep))
        return _scalar(raw, vt)

    def entry(e: Column) -> Column:
        at = F.instr(e, key_sep)
        raw = F.when(at > 0, F.substring(e, at + len(key_sep), 1 << 30))
        return F.struct(_scalar(F.substring_index(e, key_sep, 1), dtype.keyType).alias("key"),
                        value_of(raw).alias("value"))

    pairs = F.filter(F.transform(entries, entry), lambda p: p["key"].isNotNull())
    return F.when(text.isNotNull(), F.map_from_entries(pairs))


def _field(text: Column, dtype: T.DataType, item_sep: str, key_sep: str, nested_sep: str) -> Column:
    text_or_null = F.when(text == NULL_TEXT, F.lit(None)).otherwise(text)
    if isinstance(dtype, T.ArrayType):
        return _array(text_or_null, dtype.elementType, item_sep)
    if isinstance(dtype, T.StructType):
        parts = F.split(text_or_null, _q(item_sep), -1)
        return F.when(text_or_null.isNotNull(), F.struct(*[
            _scalar(F.get(parts, i), f.dataType).alias(f.name) for i, f in enumerate(dtype.fields)]))
    if isinstance(dtype, T.MapType):
        return _map(text_or_null, dtype, item_sep, key_sep, nested_sep)
    return _scalar(text, dtype)


def parse_nested_lines(lines: DataFrame, schema: T.StructType, value_col: str = "value", field_sep: str = "|",
                       item_sep: str = ",", key_sep: str = ":", nested_sep: str = "\x04") -> DataFrame:
    """Typed, nested columns from delimited lines, following ``schema``."""
    fields = F.split(F.col(value_col), _q(field_sep), -1)
    return lines.select(*[
        _field(F.get(fields, i), f.dataType, item_sep, key_sep, nested_sep).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)])


def nested_text_scan(spark: SparkSession, path: str, schema: T.StructType, **delimiters) -> DataFrame:
    """Read delimited text files into the nested columns of ``schema``."""
    return parse_nested_lines(spark.read.text(path), schema, **delimiters)
