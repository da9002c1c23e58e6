"""Data Vault loads: incremental file-by-file loading agrees with the set-based form,
reruns add nothing, history comparison keeps A, B, A as two versions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from riverbed.operators.vault import BP_PPR, PLAN_FACT, VaultStore, current_view, hub_from, new_ledger_rows, ods_rows
from riverbed.plans.vault import by_staged_file

STAGE = "business_dt date, dt date, plant_product_id string, plan decimal(18,5), fact decimal(18,5), bp decimal(18,5), ppr decimal(18,5)"


def D(x):
    return None if x is None else Decimal(str(x))


def stage(spark):
    # Made-up staged plan/fact rows covering repeats, conflicts, A-B-A versions and key case.
    d1, d2, d3 = dt.date(2025, 9, 5), dt.date(2025, 9, 12), dt.date(2025, 9, 19)
    day = dt.date(2025, 9, 1)
    rows = [
        (d1, day, "P1", D(1), D(1), None, None),
        (d1, day, "P1", D(1), D(1), None, None),          # exact repeat
        (d1, day, "P2", D(5), None, None, None),
        (d1, day, "P3", D(1), D(1), None, None),          # conflicting pair inside one file
        (d1, day, "P3", D(2), D(1), None, None),
        (d2, day, "P1", D(2), D(1), D(7), None),          # B
        (d2, day, "p1", D(2), D(1), None, None),          # lower-case key is another key
        (d3, day, "P1", D(1), D(1), D(7), D(8)),          # back to A
        (d3, day, "P2", None, D(5), None, None),
    ]
    return spark.createDataFrame(rows, STAGE)


def test_set_based_tables(spark):
    st = stage(spark)
    ledger = new_ledger_rows(st, None)
    assert [r.file_id for r in ledger.orderBy("business_dt").collect()] == [1, 2, 3]
    ods, quarantine = ods_rows(st, ledger)
    assert quarantine.count() == 2 and ods.filter(F.col("plant_product_id") == "P3").count() == 0
    sat = PLAN_FACT.rows(ods)
    p1 = sat.filter(F.col("plant_product_id") == "P1").orderBy("file_id").collect()
    assert [(r.plan, r.file_id) for r in p1] == [(Decimal("1.00000"), 1), (Decimal("2.00000"), 2)]
    cur = {r.plant_product_id: (r.plan, r.fact) for r in current_view(hub_from(ods), sat).collect()}
    assert cur["P1"] == (Decimal("2.00000"), Decimal("1.00000"))     # after A, B, A the current value is B
    assert cur["P2"] == (None, Decimal("5.00000"))
    hub = {r.plant_product_id: r.file_id for r in hub_from(ods).collect()}
    assert hub == {"P1": 1, "P2": 1, "p1": 2}
    sat2 = BP_PPR.rows(ods)
    assert sat2.count() == 2


def table_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_incremental_loads_equal_set_based_and_rerun_adds_nothing(spark, tmp_path):
    st = stage(spark)
    store = VaultStore(spark, str(tmp_path / "vault"))
    dates = sorted({r.business_dt for r in st.select("business_dt").distinct().collect()})
    for d in dates:
        store.load_file(st.filter(F.col("business_dt") == d))
    first = store.counts()
    for d in dates:
        store.load_file(st.filter(F.col("business_dt") == d))
    assert store.counts() == first
    ledger = new_ledger_rows(st, None)
    ods, _ = ods_rows(st, ledger)
    cols = ["plant_product_id", "dt", "plan", "fact", "hashdiff", "file_id"]
    assert table_rows(store.read("sat"), cols) == table_rows(PLAN_FACT.rows(ods), cols)
    assert table_rows(store.read("hub"), ["plant_product_id", "file_id"]) == table_rows(hub_from(ods), ["plant_product_id", "file_id"])
    assert store.read("quarantine").count() == 2


def test_newest_only_option_appends_a_return_to_an_older_value(spark, tmp_path):
    st = stage(spark).filter(F.col("plant_product_id") == "P1")
    store = VaultStore(spark, str(tmp_path / "vault"))
    for d in sorted({r.business_dt for r in st.select("business_dt").distinct().collect()}):
        store.load_file(st.filter(F.col("business_dt") == d), newest_only=True)
    assert store.read("sat").count() == 3


def test_a_load_reads_only_its_own_part_of_the_history(spark, tmp_path):
    store = VaultStore(spark, str(tmp_path / "vault"))
    store.load_file(stage(spark))
    again = VaultStore(spark, store.root).read("ods", [2])
    assert {r.file_id for r in again.collect()} == {2}
    scans = again._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scans and "PartitionFilters: []" not in scans


def test_loading_nothing_leaves_empty_tables(spark, tmp_path):
    store = VaultStore(spark, str(tmp_path / "vault"))
    store.load_file(stage(spark).limit(0))
    assert set(store.counts().values()) == {0} and store.read("ods").isEmpty()


def test_loading_a_file_reads_only_its_rows(spark):
    stage = spark.range(0, 40, numPartitions=2).selectExpr("date_add(DATE'2024-01-01', CAST(id % 4 AS int)) AS business_dt", "id AS plan")
    files = by_staged_file(stage)
    assert files.dtypes == stage.dtypes and sorted(files.collect()) == sorted(stage.collect())
    one = files.where("business_dt = DATE'2024-01-02'")
    assert {r[0].split("business_dt=")[1][:10] for r in one.select(F.input_file_name()).collect()} == {"2024-01-02"}
    assert "PartitionFilters: [isnotnull(business_dt" in one._jdf.queryExecution().executedPlan().toString()
