"""Police incident reports: crime types of offence codes and the per-district profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.text import prefix_before
from riverbed.operators.relational import bounded_broadcast, lower_median, null_safe_join


def crime_types(codes: DataFrame, code_col: str = "code", name_col: str = "name") -> DataFrame:
    """Distinct (code, crime_type): the name's text before its first '-', trimmed, case kept.

    A code listed under two different types keeps both rows.
    """
    return codes.select(
        F.col(code_col).alias("code"), prefix_before(F.col(name_col)).alias("crime_type")
    ).distinct()


def one_type_per_code(types: DataFrame) -> DataFrame:
    """One crime type per code: the smallest of its types (an aggregate over the code list)."""
    return types.groupBy("code").agg(F.min("crime_type").alias("crime_type"))


def district_profile(incidents: DataFrame, codes: DataFrame, top_types: int = 3, dedupe_key: str | None = None,
                     single_type: bool = False) -> DataFrame:
    """Per district: joined rows, lower median of monthly counts, most frequent crime types
    and mean coordinates.

    Facts are distinct (district, month, year, lat, long, offense_code) tuples, joined to the
    distinct (code, crime_type) pairs, so a code with two types counts twice and codes
    missing from the list drop out. A null district is its own group. With ``dedupe_key``
    facts are distinct per that key as well (separate incidents at one place and month
    then count apart); with ``single_type`` each code keeps one crime type.

    Plan: the distinct runs as a two-phase aggregate; the code list is broadcast behind a
    row-count check; one aggregate to (district, year, month, crime_type) with partial
    combining shrinks the data to at most districts x months x types rows. The three
    per-district results are computed from that one small aggregate (its exchange is
    reused) and joined on district, null-safe.
    """
    cols = [
        "district", F.col("month").cast("int").alias("month"), F.col("year").cast("int").alias("year"),
        F.col("lat").cast("double").alias("lat"), F.col("long").cast("double").alias("long"),
        F.col("offense_code").cast("int").alias("offense_code"),
    ]
    if dedupe_key is None:
        facts = incidents.select(*cols).distinct()
    else:
        facts = incidents.select(dedupe_key, *cols).distinct().drop(dedupe_key)
    types = crime_types(codes)
    if single_type:
        types = one_type_per_code(types)
    joined = facts.join(types, facts.offense_code == types.code, "inner")

    cells = joined.groupBy("district", "year", "month", "crime_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lat").alias("lat_sum"), F.count("lat").alias("lat_n"),
        F.sum("long").alias("long_sum"), F.count("long").alias("long_n"),
    )

    totals = cells.groupBy("district").agg(
        F.sum("n").alias("crimes_total"),
        (F.sum("lat_sum") / F.sum("lat_n")).alias("lat"),
        (F.sum("long_sum") / F.sum("long_n")).alias("lng"),
    )

    monthly = (cells.groupBy("district", "year", "month").agg(F.sum("n").alias("month_n"))
               .groupBy("district").agg(lower_median("month_n").cast("bigint").alias("crimes_monthly")))

    per_type = cells.groupBy("district", "crime_type").agg(F.sum("n").alias("type_n"))
    w = Window.partitionBy("district").orderBy(F.desc("type_n"), F.asc("crime_type"))
    ranked = per_type.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= top_types)
    frequent = ranked.groupBy("district").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rk", "crime_type"))), lambda s: s["crime_type"]),
            ", ",
        ).alias("frequent_crime_types")
    )

    out = null_safe_join(null_safe_join(totals, monthly, ["district"]), frequent, ["district"])
    return out.select(
        "district", F.col("crimes_total").cast("bigint").alias("crimes_total"), "crimes_monthly",
        "frequent_crime_types", "lat", "lng",
    )


def has_position(lat: Column, long: Column) -> Column:
    """Whether coordinates lie on the globe; -1.0 stands for an unknown one."""
    return lat.between(-90, 90) & long.between(-180, 180) & (lat != -1.0) & (long != -1.0)


def repaired_positions(placed: DataFrame, unplaced: DataFrame) -> DataFrame:
    """Both kinds of rows, the unplaced ones with the mean position of placed ones nearby.

    Placed rows are never joined: they are summed per district and area, street or the whole
    district, and only the unplaced rows look these means up.
    """
    def filled(name: str) -> Column:
        return F.trim(name) != ""

    basis = F.when(filled("reporting_area"), F.lit("area")).when(filled("street"), F.lit("street"))
    place = F.when(filled("reporting_area"), F.col("reporting_area")).when(filled("street"), F.col("street"))
    kinds = [("area", F.col("reporting_area")), ("street", F.col("street")), ("district", F.lit(""))]
    marks = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in kinds]))
    means = (placed.filter(filled("district")).select(F.col("district").alias("of"), "lat", "long", marks)
             .filter("name IS NOT NULL").groupBy("of", "kind", "name").agg(F.avg("lat").alias("mean_lat"), F.avg("long").alias("mean_long")))
    near = bounded_broadcast(means.filter("kind <> 'district'"))
    whole = bounded_broadcast(means.filter("kind = 'district'").select(
        F.col("of").alias("whole"), F.col("mean_lat").alias("whole_lat"), F.col("mean_long").alias("whole_long")))
    found = (unplaced.join(near, (F.col("district") == F.col("of")) & (basis == F.col("kind")) & (place == F.col("name")), "left")
             .join(whole, F.col("district") == F.col("whole"), "left"))
    repaired = found.select(
        "incident_number", "offense_code", "district", F.coalesce("mean_lat", "whole_lat").alias("lat"),
        F.coalesce("mean_long", "whole_long").alias("long"),
        F.coalesce("kind", F.when(F.col("whole").isNotNull(), F.lit("district")), F.lit("none")).alias("basis"))
    return placed.select("incident_number", "offense_code", "district", "lat", "long", F.lit("reported").alias("basis")).unionByName(repaired)
