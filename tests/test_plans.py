"""Physical plans: filters reach the Parquet scan, scans read only the needed columns,
and fact-table plans keep hot keys off single tasks."""

import re

from riverbed.plans import edits, incidents, store, text


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_channel_filters_are_pushed_to_the_scan(spark, small):
    plan = executed_plan(edits.top_channels_in_range(spark, small))
    scan = [s for s in scans(plan) if "wiki_edits" in s][0]
    assert "PushedFilters: [" in scan
    assert "channel" in scan.split("PushedFilters:")[1] and "isbot" in scan.split("PushedFilters:")[1]


def test_scans_read_only_needed_columns(spark, small):
    plan = executed_plan(incidents.incident_grouping_sets(spark, small))
    scan = [s for s in scans(plan) if "incidents" in s][0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["district", "lat", "year"]


def test_history_plans_window_raw_orders_only_per_partition_segment(spark, small):
    """A window keyed by purchaser alone may only run over the per-segment table (ordered
    by partition id), never over the purchaser's raw order history."""
    for query in (store.orders_lead_lag, store.orders_row_frames):
        plan = executed_plan(query(spark, small))
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        assert windows
        for w in windows:
            if re.search(r"\], \[purchaser#\d+L?\], \[", w):
                assert re.search(r"\], \[__pid#\d+ ASC NULLS FIRST\]$", w.rstrip()), w


def test_text_features_run_without_python_udfs(spark, small):
    for query in (text.text_tokenize, text.text_clean_tokens, text.tfidf_weights, text.label_index):
        plan = executed_plan(query(spark, small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
