"""Incremental Data Vault loading: ledger, raw history (ODS), hub and satellites.

Every load appends only what its target lacks (an anti join on the target's key), so
rerunning a file adds nothing and a run stopped between files resumes by loading the
remaining files. Hub and satellites are keyed by a 64-bit hash of the business key;
satellites compare a new version's hash of date and attributes with all history.

The same results have a set-based form over all staged files at once (``*_all``
functions); the incremental loaders must agree with it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.keys import hash_key

SOURCE = "ERP"
FILE_NAME = "STG_OPER"
BUSINESS_KEY = "plant_product_id"

STAGE_VALUES = ["plan", "fact", "bp", "ppr"]
ODS_COLUMNS = ["file_id", "load_ts", "business_dt", "dt", "plant_product_id", "plan", "fact", "bp", "ppr"]


def default_load_ts(business_dt: Column) -> Column:
    """Load time of a file when none is given: its business date at 06:00 (wall time)."""
    return F.make_timestamp_ntz(F.year(business_dt), F.month(business_dt), F.dayofmonth(business_dt),
                                F.lit(6), F.lit(0), F.lit(0))


# ---- ledger -------------------------------------------------------------------------

def new_ledger_rows(stage: DataFrame, ledger: DataFrame | None, load_ts: Column | None = None) -> DataFrame:
    """Ledger rows for business dates the ledger lacks: ids continue from the largest one,
    in business-date order."""
    dates = stage.select("business_dt").distinct()
    start = 0
    if ledger is not None:
        known = ledger.filter((F.col("source") == SOURCE) & (F.col("file_name") == FILE_NAME)).select("business_dt")
        dates = dates.join(known, "business_dt", "left_anti")
        start = ledger.agg(F.max("file_id")).first()[0] or 0
    rank = F.row_number().over(Window.orderBy("business_dt"))
    return dates.select(
        (F.lit(start) + rank).cast("bigint").alias("file_id"), F.lit(SOURCE).alias("source"),
        F.lit(FILE_NAME).alias("file_name"), "business_dt",
        (load_ts if load_ts is not None else default_load_ts(F.col("business_dt"))).alias("load_ts"))


# ---- ODS ----------------------------------------------------------------------------

def tag_with_ledger(stage: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct stage rows tagged with the newest ledger entry of their business date."""
    newest = ledger.groupBy("business_dt").agg(F.max(F.struct("file_id", "load_ts")).alias("e"))
    newest = newest.select("business_dt", "e.file_id", "e.load_ts")
    return stage.select("business_dt", "dt", BUSINESS_KEY, *STAGE_VALUES).distinct().join(newest, "business_dt")


def split_conflicts(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows): a (file, dt, key) staged with two different value
    sets is quarantined entirely."""
    versions = F.count(F.lit(1)).over(Window.partitionBy("file_id", "dt", BUSINESS_KEY))
    marked = tagged.withColumn("__versions", versions)
    return (marked.filter(F.col("__versions") == 1).drop("__versions"),
            marked.filter(F.col("__versions") > 1).drop("__versions"))


def ods_rows(stage: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    clean, quarantine = split_conflicts(tag_with_ledger(stage, ledger))
    return clean.select(*ODS_COLUMNS), quarantine.select(*ODS_COLUMNS)


def new_ods_rows(stage: DataFrame, ledger: DataFrame, ods: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """ODS rows not yet stored (by file_id, dt, key), and the quarantine."""
    rows, quarantine = ods_rows(stage, ledger)
    if ods is not None:
        rows = rows.join(ods.select("file_id", "dt", BUSINESS_KEY), ["file_id", "dt", BUSINESS_KEY],
                         "left_anti").select(*rows.columns)
    return rows, quarantine


# ---- hub ----------------------------------------------------------------------------

def hub_from(ods: DataFrame) -> DataFrame:
    """One row per business key with its hash and earliest file."""
    first = ods.groupBy(BUSINESS_KEY).agg(F.min(F.struct("file_id", "load_ts")).alias("f"))
    return first.select(hash_key(F.col(BUSINESS_KEY)).alias("hk_plant_product_id"), BUSINESS_KEY,
                        "f.file_id", "f.load_ts")


def new_hub_rows(ods_batch: DataFrame, hub: DataFrame | None) -> DataFrame:
    rows = hub_from(ods_batch)
    if hub is not None:
        rows = rows.join(hub.select(BUSINESS_KEY), BUSINESS_KEY, "left_anti").select(*rows.columns)
    return rows


# ---- satellites ---------------------------------------------------------------------

@dataclass(frozen=True)
class Satellite:
    name: str
    measures: tuple[str, ...]
    require_any: bool = False

    def rows(self, ods: DataFrame) -> DataFrame:
        """One row per distinct (key, dt, measures) with its first file."""
        src = ods
        if self.require_any:
            cond = None
            for m in self.measures:
                cond = F.col(m).isNotNull() if cond is None else cond | F.col(m).isNotNull()
            src = src.filter(cond)
        first = src.groupBy(BUSINESS_KEY, "dt", *self.measures).agg(F.min(F.struct("file_id", "load_ts")).alias("f"))
        return first.select(
            hash_key(F.col(BUSINESS_KEY)).alias("hk_plant_product_id"), BUSINESS_KEY, "dt", *self.measures,
            hash_key(F.col("dt"), *[F.col(m) for m in self.measures]).alias("hashdiff"), "f.file_id", "f.load_ts")

    def new_rows(self, ods_batch: DataFrame, sat: DataFrame | None, newest_only: bool = False) -> DataFrame:
        """Versions whose (hub key, hashdiff) the satellite lacks: against all history, or
        only against each (key, dt)'s newest version stored by the same file or an earlier one
        when ``newest_only``, so that loading an old file again adds nothing."""
        rows = self.rows(ods_batch)
        if sat is None:
            return rows
        if newest_only:
            stored = sat.select("hk_plant_product_id", "dt", F.struct("file_id", "load_ts", F.col("hashdiff").alias("stored_diff")).alias("v"))
            per_file = rows.select("hk_plant_product_id", "dt", "file_id").distinct()
            newest = (per_file.join(stored, ["hk_plant_product_id", "dt"]).filter(F.col("v.file_id") <= F.col("file_id"))
                      .groupBy("hk_plant_product_id", "dt", "file_id").agg(F.max("v.file_id").alias("newest_file")))
            same = (newest.join(stored.select("hk_plant_product_id", "dt", F.col("v.file_id").alias("newest_file"),
                                              F.col("v.stored_diff").alias("hashdiff")), ["hk_plant_product_id", "dt", "newest_file"])
                    .select("hk_plant_product_id", "dt", "file_id", "hashdiff"))
            new = rows.join(same, ["hk_plant_product_id", "dt", "file_id", "hashdiff"], "left_anti")
        else:
            new = rows.join(sat.select("hk_plant_product_id", "hashdiff"), ["hk_plant_product_id", "hashdiff"], "left_anti")
        return new.select(*rows.columns)


def versions_vs_newest(sat_rows_per_file: DataFrame, measures) -> DataFrame:
    """Satellite rows when each version is compared with the newest stored one only.

    ``sat_rows_per_file`` holds one row per (key, dt, measures, file); a version is kept
    when its hashdiff differs from the one loaded by the previous file that staged the
    same (key, dt). The window runs per (key, dt), whose size is bounded by the number
    of files.
    """
    w = Window.partitionBy(BUSINESS_KEY, "dt").orderBy("file_id")
    return (sat_rows_per_file.withColumn("__prev", F.lag("hashdiff").over(w))
            .filter(F.col("__prev").isNull() | (F.col("__prev") != F.col("hashdiff"))).drop("__prev"))


PLAN_FACT = Satellite("sat", ("plan", "fact"))
BP_PPR = Satellite("sat2", ("bp", "ppr"), require_any=True)


def newest_versions(sat: DataFrame, measures) -> DataFrame:
    """Newest version per (key, dt): latest load_ts, ties by larger file_id (an aggregate)."""
    best = sat.groupBy(BUSINESS_KEY, "dt").agg(
        F.max(F.struct("load_ts", "file_id", *measures, "hashdiff", "hk_plant_product_id")).alias("v"))
    return best.select(BUSINESS_KEY, "dt", *[F.col(f"v.{c}").alias(c) for c in
                                            ("load_ts", "file_id", *measures, "hashdiff", "hk_plant_product_id")])


def current_view(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Newest plan and fact per key and date, for keys present in the hub."""
    cur = newest_versions(sat, PLAN_FACT.measures)
    return cur.join(hub.select("hk_plant_product_id"), "hk_plant_product_id", "left_semi").select(
        BUSINESS_KEY, "dt", "plan", "fact")


def multi_satellite_view(hub: DataFrame, sat: DataFrame, sat2: DataFrame) -> DataFrame:
    """Newest version of each satellite per (key, dt), inner-joined."""
    a = current_view(hub, sat)
    b = newest_versions(sat2, BP_PPR.measures).select(BUSINESS_KEY, "dt", "bp", "ppr")
    return a.join(b, [BUSINESS_KEY, "dt"]).select(BUSINESS_KEY, "dt", "plan", "fact", "bp", "ppr")


def monthly_mart(hub: DataFrame, sat: DataFrame, sat2: DataFrame) -> DataFrame:
    """Monthly averages per key of the current measures; bp and ppr null where the second
    satellite has no row for a date."""
    a = current_view(hub, sat)
    b = newest_versions(sat2, BP_PPR.measures).select(BUSINESS_KEY, "dt", "bp", "ppr")
    rows = a.join(b, [BUSINESS_KEY, "dt"], "left")
    return rows.groupBy(BUSINESS_KEY, F.trunc("dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(m).cast("decimal(22,9)").alias(f"avg_{m}") for m in ("plan", "fact", "bp", "ppr")])


def audit(ledger: DataFrame, ods: DataFrame, hub: DataFrame, sat: DataFrame, sat2: DataFrame) -> DataFrame:
    """Rows appended per file to each table, and keys first loaded in the file that ended
    with several plan/fact versions."""
    def per_file(df, name):
        return df.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))
    versions = sat.groupBy(BUSINESS_KEY, "dt").agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("file_id"))
    multi = versions.filter(F.col("n") > 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("multi_version_keys"))
    out = ledger.select("file_id")
    for df, name in ((ods, "ods_rows"), (hub, "hub_rows"), (sat, "sat_rows"), (sat2, "sat2_rows")):
        out = out.join(per_file(df, name), "file_id", "left")
    out = out.join(multi, "file_id", "left")
    return out.select("file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                   ("ods_rows", "hub_rows", "sat_rows", "sat2_rows", "multi_version_keys")])


# ---- whole loads ----------------------------------------------------------------------

class VaultStore:
    """Append-only vault tables kept as Parquet folders under one root.

    The raw history and its quarantine have a folder for each staged file, so a load reads
    only what its own files left there, however long the history is.
    """

    TABLES = ("ledger", "ods", "quarantine", "hub", "sat", "sat2")
    BY_FILE = ("ods", "quarantine")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schemas = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, files: list[int] | None = None) -> DataFrame | None:
        """A table, or only what it holds of some ``files``; None if nothing was ever written."""
        schema = self.schemas.get(table)
        try:
            rows = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(self.path(table))
        except Exception as e:
            # A table that was never written has no folder yet.
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise
        if table in self.BY_FILE:
            rows = rows.select(*[F.col(c).cast("bigint") if c == "file_id" else c for c in ODS_COLUMNS])
        return rows if files is None else rows.where(F.col("file_id").isin(files))

    def append(self, table: str, rows: DataFrame) -> None:
        self.schemas[table] = rows.schema
        by = ["file_id"] if table in self.BY_FILE else []
        rows.write.mode("append").partitionBy(*by).parquet(self.path(table))

    def load_file(self, stage_file: DataFrame, newest_only: bool = False) -> None:
        """Load one staged file into ledger, ODS, hub and both satellites, in that order.

        Each step re-reads its target and appends only missing rows, so a repeated or
        resumed load is a no-op for the steps that already ran.
        """
        self.append("ledger", new_ledger_rows(stage_file, self.read("ledger")))
        ledger = self.read("ledger")
        # One id for each business date of the load.
        files = [r[0] for r in ledger.join(stage_file.select("business_dt"), "business_dt", "left_semi").select("file_id").collect()]
        rows, quarantine = new_ods_rows(stage_file, ledger, self.read("ods", files))
        self.append("ods", rows)
        known = self.read("quarantine", files)
        if known is not None:
            quarantine = quarantine.join(known.select("file_id", "dt", BUSINESS_KEY).distinct(),
                                         ["file_id", "dt", BUSINESS_KEY], "left_anti").select(*ODS_COLUMNS)
        self.append("quarantine", quarantine)
        ods_batch = self.read("ods", files)
        self.append("hub", new_hub_rows(ods_batch, self.read("hub")))
        self.append("sat", PLAN_FACT.new_rows(ods_batch, self.read("sat"), newest_only))
        self.append("sat2", BP_PPR.new_rows(ods_batch, self.read("sat2"), newest_only))

    def counts(self) -> dict[str, int]:
        out = {}
        for t in ("ledger", "ods", "hub", "sat", "sat2"):
            df = self.read(t)
            out[t] = 0 if df is None else df.count()
        return out
