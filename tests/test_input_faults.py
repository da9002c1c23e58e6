"""Inputs that once lost or changed rows: tables in several files, late messages, near-JSON lines."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.plans import changes, edits, text
from riverbed.sources.files import csv_schema_scan, parse_json_lines, read_table


@pytest.fixture(scope="module")
def in_parts(spark, small, tmp_path_factory):
    """The stream tables as folders, with a file for each topic partition or a quarter of the rows."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("wiki_edits", "tweet_corpus", "shop_customers"):
        read_table(spark, small, name).repartition(4).write.parquet(f"{root}/{name}.parquet")
    for part in range(3):
        read_table(spark, small, "cdc_messages").where(F.col("partition") == part).coalesce(1).write.mode("append").parquet(f"{root}/cdc_messages.parquet")
    return root


@pytest.mark.parametrize("job", [edits.edit_nonbot_stream, text.stream_word_count, changes.cdc_change_parse, changes.cdc_customer_snapshot])
def test_folders_of_part_files_give_the_same_rows(spark, small, in_parts, job):
    one, parts = (sorted(map(str, job(spark, folder).collect())) for folder in (small, in_parts))
    assert one and one == parts


def test_streamed_snapshot_equals_one_batch(spark, in_parts):
    streamed, batch = (sorted(map(str, job(spark, in_parts).collect())) for job in (changes.cdc_stream_apply, changes.snapshot_in_one_batch))
    assert streamed == batch


def test_reading_changes_again_adds_nothing(spark, small, tmp_path):
    first = changes.cdc_change_parse(spark, small, str(tmp_path)).count()
    assert changes.cdc_change_parse(spark, small, str(tmp_path)).count() == first


def test_only_strict_json_of_the_declared_types(spark):
    schema = T.StructType().add("id", "long").add("country", "string").add("price", "double")
    good = ['{"id": 1, "price": 2}', '{"country": null, "other": [1]} ', '{"price": 1.5e3}']
    bad = ["{'id': 1}", '{"id": 1} trailing', '{"id": 1}, {"id": 2}', '{"country": 5}', '{"price": "NaN"}', '{"id": 1.5}', "", "[1]"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "value string")
    records, quarantine = parse_json_lines(lines, schema)
    assert records.count() == len(good)
    assert sorted(r["raw_line"] for r in quarantine.collect()) == sorted(bad)


def test_empty_text_is_not_null(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('1,"",\n2,a,"b"\n')
    rows, _ = csv_schema_scan(spark, str(tmp_path / "rows.csv"), T.StructType().add("id", "integer").add("x", "string").add("y", "string"))
    assert sorted(map(tuple, rows.collect())) == [(1, "", None), (2, "a", "b")]
