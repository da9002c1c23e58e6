"""Data Vault jobs over the staged plan/fact files, and checks of the staged rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.keys import hash_key
from riverbed.operators.vault import (BP_PPR, BUSINESS_KEY, PLAN_FACT, VaultStore, audit, current_view, hub_from,
                                      monthly_mart, multi_satellite_view, new_ledger_rows, ods_rows,
                                      versions_vs_newest)
from riverbed.operators.tables import spread_by_partition
from riverbed.sources.files import read_table
from riverbed.workspace import fresh_dir

ODS_OUT = ["file_id", "load_ts", "business_dt", "dt", "plant_product_id", "plan", "fact"]


def _stage(spark, folder):
    return read_table(spark, folder, "vault_stage")


def _all_tables(spark: SparkSession, folder: str):
    """Ledger, ODS, hub and satellites after loading every staged file (set-based form)."""
    stage = _stage(spark, folder)
    ledger = new_ledger_rows(stage, None)
    ods, _ = ods_rows(stage, ledger)
    return ledger, ods, hub_from(ods), PLAN_FACT.rows(ods), BP_PPR.rows(ods)


def _stored_tables(spark: SparkSession, folder: str) -> VaultStore:
    """Every staged file loaded into the append-only vault tables in one load.

    The same loader, run file by file and then rerun, is ``vault_full_load``; a rerun
    appends nothing because every step anti-joins against its target.
    """
    store = VaultStore(spark, fresh_dir(spark, "vault"))
    store.load_file(_stage(spark, folder))
    return store


def vault_register_load(spark: SparkSession, folder: str) -> DataFrame:
    """The load ledger: one file id per business date, in date order (append-only)."""
    return _stored_tables(spark, folder).read("ledger")


def vault_ods_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw history: staged rows tagged with their newest ledger entry, conflicts quarantined."""
    return _stored_tables(spark, folder).read("ods").select(*ODS_OUT)


def vault_hub_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hub: each business key with its hash key and earliest file."""
    return _stored_tables(spark, folder).read("hub")


def vault_satellite_load(spark: SparkSession, folder: str) -> DataFrame:
    """Plan/fact satellite: versions new against all history, with their first file."""
    return _stored_tables(spark, folder).read("sat")


def vault_satellite_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Second satellite for the later bp/ppr columns, loaded the same way."""
    return _stored_tables(spark, folder).read("sat2")


def vault_satellite_newest_only(spark: SparkSession, folder: str) -> DataFrame:
    """The plan/fact satellite when a version is compared with the newest stored version
    only: after A, B, A all three are kept, each with the file that loaded it."""
    _, ods, _, _, _ = _all_tables(spark, folder)
    per_file = ods.select(
        hash_key(F.col(BUSINESS_KEY)).alias("hk_plant_product_id"), BUSINESS_KEY, "dt", "plan", "fact",
        hash_key(F.col("dt"), F.col("plan"), F.col("fact")).alias("hashdiff"), "file_id", "load_ts")
    return versions_vs_newest(per_file, PLAN_FACT.measures)


def vault_current_view(spark: SparkSession, folder: str) -> DataFrame:
    _, _, hub, sat, _ = _all_tables(spark, folder)
    return current_view(hub, sat)


def vault_multi_satellite_view(spark: SparkSession, folder: str) -> DataFrame:
    _, _, hub, sat, sat2 = _all_tables(spark, folder)
    return multi_satellite_view(hub, sat, sat2)


def vault_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    _, _, hub, sat, sat2 = _all_tables(spark, folder)
    return monthly_mart(hub, sat, sat2)


def vault_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit(*_all_tables(spark, folder))


def run_incremental(spark: SparkSession, stage: DataFrame, store: VaultStore) -> dict[str, int]:
    """Load every staged file in business-date order, one load per file; returns row counts.

    The list of business dates is small metadata (one value per staged file).
    """
    dates = [r[0] for r in stage.select("business_dt").distinct().orderBy("business_dt").collect()]
    for d in dates:
        store.load_file(stage.filter(F.col("business_dt") == F.lit(d)))
    return store.counts()


def by_staged_file(stage: DataFrame) -> DataFrame:
    """The staged rows with a folder for each business date, so that loading a file reads only its own rows."""
    path = fresh_dir(stage.sparkSession, "stage-files")
    spread_by_partition(stage, ["business_dt"]).write.partitionBy("business_dt").parquet(path)
    return stage.sparkSession.read.schema(stage.schema).parquet(path).select(*stage.columns)


def vault_full_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole incremental run over all staged files, then the same run again: table sizes
    after each (equal, since a rerun adds nothing)."""
    store = VaultStore(spark, root or fresh_dir(spark, "vault"))
    stage = by_staged_file(_stage(spark, folder))
    first = run_incremental(spark, stage, store)
    second = run_incremental(spark, stage, store)
    rows = [(t, first[t], second[t]) for t in ("ledger", "ods", "hub", "sat", "sat2")]
    return spark.createDataFrame(rows, "target string, rows_first_run bigint, rows_second_run bigint")


def stage_constraint_check(spark: SparkSession, folder: str, max_len: int = 64) -> DataFrame:
    """Primary-key, not-null and length violations of the staged rows (no rows when clean)."""
    stage = _stage(spark, folder)
    key = ["business_dt", "dt", BUSINESS_KEY]
    pk = (stage.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
          .select(F.lit("pk").alias("rule"), F.lit(None).cast("string").alias("column_name"), *key, "occurrences"))
    nulls = stage.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in key])
    not_null = nulls.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in key])).alias("v")) \
        .filter(F.col("v.n") > 0).select(
            F.lit("not_null").alias("rule"), F.col("v.c").alias("column_name"),
            F.lit(None).cast("date").alias("business_dt"), F.lit(None).cast("date").alias("dt"),
            F.lit(None).cast("string").alias(BUSINESS_KEY), F.col("v.n").cast("bigint").alias("occurrences"))
    too_long = (stage.filter(F.length(BUSINESS_KEY) > max_len).groupBy(BUSINESS_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
                .select(F.lit("max_len").alias("rule"), F.lit(BUSINESS_KEY).alias("column_name"),
                        F.lit(None).cast("date").alias("business_dt"), F.lit(None).cast("date").alias("dt"),
                        BUSINESS_KEY, "occurrences"))
    return pk.unionByName(not_null).unionByName(too_long)


def calendar_tiers(dates: DataFrame, as_of, months: int = 1, years: int = 2) -> DataFrame:
    """Tier and partition start of each date: by day when at most ``months`` calendar months
    old, by month when less than ``years`` calendar years old, else by year."""
    as_of = F.lit(as_of) if not hasattr(as_of, "alias") else as_of
    month_gap = (F.year(as_of) - F.year("dt")) * 12 + F.month(as_of) - F.month("dt")
    year_gap = F.year(as_of) - F.year("dt")
    tier = F.when(month_gap <= months, "day").when(year_gap < years, "month").otherwise("year")
    start = (F.when(tier == "day", F.col("dt")).when(tier == "month", F.trunc("dt", "month"))
             .otherwise(F.trunc("dt", "year")))
    return dates.withColumn("tier", tier).withColumn("partition_start", start)


def stage_calendar_tiers(spark: SparkSession, folder: str, as_of=None, months: int = 1, years: int = 2,
                         out_path: str | None = None) -> DataFrame:
    """Staged rows written partitioned by calendar tier start; one row per distinct dt."""
    stage = _stage(spark, folder)
    if as_of is None:
        as_of = stage.agg(F.max("business_dt")).first()[0]
    tiered = calendar_tiers(stage, as_of, months, years)
    out = out_path or fresh_dir(spark, "stage-tiers")
    spread_by_partition(tiered, ["partition_start"]).write.mode("errorifexists").partitionBy("partition_start").parquet(out)
    back = spark.read.parquet(out)
    return back.groupBy("dt", "tier", "partition_start").agg(F.count(F.lit(1)).alias("rows")).select(
        "dt", "tier", "partition_start", "rows")


# DuckDB statements of the same results, used by the tests as independent oracles.

_HASH = "('0x' || substr(md5({enc}), 1, 15))::bigint"
_PART = "coalesce(length({c}::varchar)::varchar || ':' || {c}::varchar, '\\N')"


def _hash(*cols):
    enc = " || chr(31) || ".join(_PART.format(c=c) for c in cols)
    return _HASH.format(enc=enc)


_VAULT_BASE = f"""
ledger as (select row_number() over (order by business_dt)::bigint as file_id, 'ERP' as source, 'STG_OPER' as file_name,
                  business_dt, business_dt + interval 6 hour as load_ts
           from (select distinct business_dt from vault_stage)),
tagged as (select distinct s.business_dt, s.dt, s.plant_product_id, s.plan, s.fact, s.bp, s.ppr, l.file_id, l.load_ts::timestamp as load_ts
           from vault_stage s join ledger l using (business_dt)),
ods as (select * from tagged t where (select count(*) from tagged u where u.file_id = t.file_id and u.dt = t.dt
                                     and u.plant_product_id = t.plant_product_id) = 1),
hub as (select {_hash('plant_product_id')} as hk_plant_product_id, plant_product_id,
               min(file_id) as file_id, min(load_ts) as load_ts from ods group by plant_product_id),
sat as (select {_hash('plant_product_id')} as hk_plant_product_id, plant_product_id, dt, plan, fact,
               {_hash('dt', 'plan', 'fact')} as hashdiff, min(file_id) as file_id, min(load_ts) as load_ts
        from ods group by plant_product_id, dt, plan, fact),
sat2 as (select {_hash('plant_product_id')} as hk_plant_product_id, plant_product_id, dt, bp, ppr,
                {_hash('dt', 'bp', 'ppr')} as hashdiff, min(file_id) as file_id, min(load_ts) as load_ts
         from ods where bp is not null or ppr is not null group by plant_product_id, dt, bp, ppr),
cur as (select plant_product_id, dt, plan, fact from (select *, row_number() over (partition by plant_product_id, dt
        order by load_ts desc, file_id desc, plan desc nulls first, fact desc nulls first) as rn from sat) where rn = 1),
cur2 as (select plant_product_id, dt, bp, ppr from (select *, row_number() over (partition by plant_product_id, dt
        order by load_ts desc, file_id desc, bp desc nulls first, ppr desc nulls first) as rn from sat2) where rn = 1)
"""

VAULT_REGISTER_LOAD_SQL = f"with {_VAULT_BASE} select file_id, source, file_name, business_dt, load_ts::timestamp as load_ts from ledger"
VAULT_ODS_LOAD_SQL = f"with {_VAULT_BASE} select file_id, load_ts, business_dt, dt, plant_product_id, plan, fact from ods"
VAULT_HUB_LOAD_SQL = f"with {_VAULT_BASE} select * from hub"
VAULT_SATELLITE_LOAD_SQL = f"with {_VAULT_BASE} select * from sat"
VAULT_SATELLITE_EXTEND_SQL = f"with {_VAULT_BASE} select * from sat2"
VAULT_CURRENT_VIEW_SQL = f"with {_VAULT_BASE} select * from cur"
VAULT_MULTI_SATELLITE_VIEW_SQL = f"with {_VAULT_BASE} select plant_product_id, dt, plan, fact, bp, ppr from cur join cur2 using (plant_product_id, dt)"
VAULT_MONTHLY_MART_SQL = f"""with {_VAULT_BASE}
select plant_product_id, date_trunc('month', dt)::date as month, count(*) as days,
       avg(plan)::decimal(22,9) as avg_plan, avg(fact)::decimal(22,9) as avg_fact,
       avg(bp)::decimal(22,9) as avg_bp, avg(ppr)::decimal(22,9) as avg_ppr
from cur left join cur2 using (plant_product_id, dt) group by plant_product_id, date_trunc('month', dt)
"""
VAULT_AUDIT_SQL = f"""with {_VAULT_BASE},
m as (select min(file_id) as file_id from sat group by plant_product_id, dt having count(*) > 1)
select l.file_id,
  (select count(*) from ods where ods.file_id = l.file_id) as ods_rows,
  (select count(*) from hub where hub.file_id = l.file_id) as hub_rows,
  (select count(*) from sat where sat.file_id = l.file_id) as sat_rows,
  (select count(*) from sat2 where sat2.file_id = l.file_id) as sat2_rows,
  (select count(*) from m where m.file_id = l.file_id) as multi_version_keys
from ledger l
"""
VAULT_FULL_LOAD_SQL = f"""with {_VAULT_BASE}
select * from (values ('ledger', (select count(*) from ledger), (select count(*) from ledger)),
                      ('ods', (select count(*) from ods), (select count(*) from ods)),
                      ('hub', (select count(*) from hub), (select count(*) from hub)),
                      ('sat', (select count(*) from sat), (select count(*) from sat)),
                      ('sat2', (select count(*) from sat2), (select count(*) from sat2)))
  as t(target, rows_first_run, rows_second_run)
"""

STAGE_CONSTRAINT_CHECK_SQL = """
select 'pk' as rule, null::varchar as column_name, business_dt, dt, plant_product_id, count(*) as occurrences
from vault_stage group by business_dt, dt, plant_product_id having count(*) > 1
union all
select 'not_null', c, null::date, null::date, null::varchar, n from (
  select 'business_dt' as c, count(*) filter (where business_dt is null) as n from vault_stage
  union all select 'dt', count(*) filter (where dt is null) from vault_stage
  union all select 'plant_product_id', count(*) filter (where plant_product_id is null) from vault_stage) where n > 0
union all
select 'max_len', 'plant_product_id', null::date, null::date, plant_product_id, count(*)
from vault_stage where length(plant_product_id) > 64 group by plant_product_id
"""

STAGE_CALENDAR_TIERS_SQL = """
with a as (select max(business_dt) as as_of from vault_stage),
t as (select dt, count(*) as rows from vault_stage group by dt),
g as (select t.*, (year(a.as_of) - year(dt)) * 12 + month(a.as_of) - month(dt) as mg, year(a.as_of) - year(dt) as yg from t, a)
select dt, case when mg <= 1 then 'day' when yg < 2 then 'month' else 'year' end as tier,
       case when mg <= 1 then dt when yg < 2 then date_trunc('month', dt)::date else date_trunc('year', dt)::date end as partition_start,
       rows
from g
"""

VAULT_SATELLITE_NEWEST_ONLY_SQL = f"""with {_VAULT_BASE},
v as (select {_hash('plant_product_id')} as hk_plant_product_id, plant_product_id, dt, plan, fact,
             {_hash('dt', 'plan', 'fact')} as hashdiff, file_id, load_ts from ods),
l as (select *, lag(hashdiff) over (partition by plant_product_id, dt order by file_id) as prev from v)
select hk_plant_product_id, plant_product_id, dt, plan, fact, hashdiff, file_id, load_ts from l
where prev is null or prev <> hashdiff
"""


def plan_revisions(history: DataFrame) -> DataFrame:
    """Monthly plan and fact of each product as known at every business date, with the change of plan.

    A row of the raw history changes the month's totals by its difference to the row before it for
    the same day; running sums of these differences give the totals at every date. Windows hold
    at most one row per file and day or month.
    """
    versions = Window.partitionBy("plant_product_id", "dt").orderBy("business_dt")
    steps = {"days": F.lit(1) - F.coalesce(F.lag(F.lit(1)).over(versions), F.lit(0))}
    for name in ("plan", "fact"):
        value, known = F.coalesce(name, F.lit(0)), F.col(name).isNotNull().cast("int")
        steps[name] = value - F.coalesce(F.lag(value).over(versions), F.lit(0))
        steps[f"{name}_days"] = known - F.coalesce(F.lag(known).over(versions), F.lit(0))
    moved = history.select("business_dt", "plant_product_id", F.trunc("dt", "month").alias("month"), *[c.alias(n) for n, c in steps.items()])
    moved = moved.groupBy("plant_product_id", "month", "business_dt").agg(*[F.sum(n).alias(n) for n in steps])
    # One date for each loaded file.
    dates = F.array(*[F.lit(r[0]) for r in history.select("business_dt").distinct().collect()]).cast("array<date>")
    months = moved.groupBy("plant_product_id", "month").agg(F.min("business_dt").alias("first"))
    grid = months.select("plant_product_id", "month", F.explode(F.filter(dates, lambda at: at >= F.col("first"))).alias("business_dt"))
    so_far = Window.partitionBy("plant_product_id", "month").orderBy("business_dt")
    totals = grid.join(moved, ["plant_product_id", "month", "business_dt"], "left").select(
        "business_dt", "plant_product_id", "month", *[F.sum(n).over(so_far).alias(n) for n in steps])
    plan, fact = (F.when(F.col(f"{n}_days") > 0, F.col(n)).cast("decimal(28,5)") for n in ("plan", "fact"))
    return totals.select("business_dt", "plant_product_id", "month", "days", plan.alias("plan"), fact.alias("fact")).withColumn(
        "plan_change", (F.col("plan") - F.lag("plan").over(so_far)).cast("decimal(28,5)"))


def vault_plan_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each product's monthly plan and fact were revised from file to file."""
    return plan_revisions(vault_ods_load(spark, folder))


VAULT_PLAN_REVISIONS_SQL = f"""with {_VAULT_BASE},
b as (select distinct business_dt as seen_on from ods),
known as (select b.seen_on, o.* from b join ods o on o.business_dt <= b.seen_on
          qualify row_number() over (partition by b.seen_on, plant_product_id, dt order by business_dt desc) = 1),
m as (select seen_on, plant_product_id, date_trunc('month', dt)::date as month, count(*) as days, sum(plan)::decimal(28,5) as plan,
             sum(fact)::decimal(28,5) as fact from known group by all),
p as (select seen_on, lag(seen_on) over (order by seen_on) as before from b)
select m.seen_on as business_dt, m.plant_product_id, m.month, m.days, m.plan, m.fact, (m.plan - q.plan)::decimal(28,5) as plan_change
from m join p using (seen_on) left join m q on q.seen_on = p.before and q.plant_product_id = m.plant_product_id and q.month = m.month
"""
