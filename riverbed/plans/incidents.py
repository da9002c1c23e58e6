"""Jobs over police incident reports and the offence code list.

Each job takes the SparkSession and the folder holding the input tables (or explicit
file paths) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.incidents import crime_types, district_profile, has_position, repaired_positions
from riverbed.operators.relational import top_k_per_group
from riverbed.sources.files import csv_header_scan, read_table, single_file_sink


def district_profile_job(spark: SparkSession, incidents_csv: str, codes_csv: str, out_path: str) -> DataFrame:
    """Command-line style entry point: two CSV exports with a header in, one Parquet file out.

    Columns are read as text and cast by name (no inference pass over the data). The
    write fails if ``out_path`` exists. Returns the written report read back.
    """
    incidents = csv_header_scan(spark, incidents_csv).select(
        F.col("district"),
        F.col("month").try_cast("int").alias("month"),
        F.col("year").try_cast("int").alias("year"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("long").try_cast("double").alias("long"),
        F.col("offense_code").try_cast("int").alias("offense_code"),
    )
    codes = csv_header_scan(spark, codes_csv).select(
        F.col("code").try_cast("int").alias("code"), F.col("name")
    )
    single_file_sink(district_profile(incidents, codes), out_path)
    return spark.read.parquet(out_path)


def district_profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The district profile straight from the Parquet tables (no CSV round trip)."""
    return district_profile(read_table(spark, folder, "incidents"), read_table(spark, folder, "offense_codes"))


def district_profile_by_incident(spark: SparkSession, folder: str) -> DataFrame:
    """The district profile with facts kept apart per incident number and one crime type
    (the smallest) per code, so repeated offences of an incident count once and a code
    listed under two types is not counted twice."""
    return district_profile(read_table(spark, folder, "incidents"), read_table(spark, folder, "offense_codes"),
                            dedupe_key="incident_number", single_type=True)


def crime_type_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (code, crime_type) of the offence code list."""
    return crime_types(read_table(spark, folder, "offense_codes"))


def codes_sharing_type(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of codes (code_a < code_b) that carry the same crime type.

    The code list is a bounded lookup table, so the self-join is an equi-join on
    crime_type over a broadcast side.
    """
    types = crime_types(read_table(spark, folder, "offense_codes"))
    a = types.alias("a")
    b = types.alias("b")
    pairs = a.join(b, (F.col("a.crime_type") == F.col("b.crime_type")) & (F.col("a.code") < F.col("b.code")))
    return pairs.select(F.col("a.crime_type").alias("crime_type"), F.col("a.code").alias("code_a"),
                        F.col("b.code").alias("code_b"))


def incident_column_select(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose names fully match ``offense_.*``, plus a renamed and a literal column."""
    inc = read_table(spark, folder, "incidents")
    return inc.select(
        F.col("incident_number").alias("incident"),
        inc.colRegex("`offense_.*`"),
        F.lit("reports").alias("source"),
    )


def incident_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by (district, year), (district) and (year) in one pass; set_id tells the sets apart."""
    inc = read_table(spark, folder, "incidents").select("district", "year", "lat")
    out = inc.groupingSets([["district", "year"], ["district"], ["year"]], "district", "year").agg(
        F.grouping_id().cast("int").alias("set_id"),
        F.count(F.lit(1)).alias("incidents"),
        F.count("lat").alias("with_coords"),
    )
    return out.select("set_id", "district", F.col("year").cast("int").alias("year"), "incidents", "with_coords")


def district_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct incidents, streets and codes per district (null district a group)."""
    inc = read_table(spark, folder, "incidents").select("district", "incident_number", "street", "offense_code")
    return inc.groupBy("district").agg(
        F.count_distinct("incident_number").alias("incidents"),
        F.count_distinct("street").alias("streets"),
        F.count_distinct("offense_code").alias("codes"),
        (F.count_distinct("street") + F.max(F.col("street").isNull().cast("int"))).cast("bigint").alias("streets_with_null"),
    )


def district_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every non-null district and every month of the span, zero where none.

    The span's two bounds are one aggregate row; each district expands into the months of
    the span, and the counts are joined on (district, year, month).
    """
    inc = read_table(spark, folder, "incidents").select("district", "year", "month")
    bounds = inc.agg(F.min(F.col("year") * 12 + F.col("month") - 1).alias("lo"),
                     F.max(F.col("year") * 12 + F.col("month") - 1).alias("hi")).first()
    counts = (inc.filter(F.col("district").isNotNull())
              .groupBy("district", "year", "month").agg(F.count(F.lit(1)).alias("incidents")))
    if bounds is None or bounds["lo"] is None:
        return counts.limit(0)
    months = F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    grid = (inc.select("district").filter(F.col("district").isNotNull()).distinct()
            .select("district", months.alias("m"))
            .select("district", F.floor(F.col("m") / 12).cast("int").alias("year"),
                    (F.col("m") % 12 + 1).cast("int").alias("month")))
    return (grid.join(counts, ["district", "year", "month"], "left")
            .select("district", "year", "month", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")))


def district_pairs_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of distinct districts with both incident counts and their difference.

    Districts are aggregated first, so the inequality join runs over two tables of one
    row per district; AQE sees their measured size and broadcasts one side.
    """
    counts = (read_table(spark, folder, "incidents").filter(F.col("district").isNotNull())
              .groupBy("district").agg(F.count(F.lit(1)).alias("incidents")))
    a, b = counts.alias("a"), counts.alias("b")
    return a.join(b, F.col("a.district") != F.col("b.district")).select(
        F.col("a.district").alias("district_a"), F.col("b.district").alias("district_b"),
        F.col("a.incidents").alias("incidents_a"), F.col("b.incidents").alias("incidents_b"),
        (F.col("a.incidents") - F.col("b.incidents")).alias("diff"),
    )


def top_streets_per_district(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three streets with most incidents per district, ties by street; counted before ranking."""
    counts = (read_table(spark, folder, "incidents").filter(F.col("street").isNotNull())
              .groupBy("district", "street").agg(F.count(F.lit(1)).alias("incidents")))
    best = top_k_per_group(counts, ["district"], [F.desc("incidents"), F.asc("street")], k)
    return best.select("district", F.col("position").cast("int").alias("position"), "street", "incidents")


def incident_location_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident row with a position: its own, or the mean of the usable ones around it.

    A row without usable coordinates is matched by its reporting area or, without one, by its
    street, within its district; failing that, by its district alone. ``basis`` tells which.
    """
    rows = read_table(spark, folder, "incidents").select(
        "incident_number", "offense_code", "district", "lat", "long", "reporting_area", "street")
    usable = F.coalesce(has_position(F.col("lat"), F.col("long")), F.lit(False))
    return repaired_positions(rows.filter(usable), rows.filter(~usable))


# DuckDB statements of the same results, used by the tests as independent oracles.

CRIME_TYPE_EXTRACT_SQL = """
select distinct code, trim(split_part(name, '-', 1)) as crime_type from offense_codes
"""

CODES_SHARING_TYPE_SQL = """
with t as (select distinct code, trim(split_part(name, '-', 1)) as crime_type from offense_codes)
select a.crime_type, a.code as code_a, b.code as code_b
from t a join t b on a.crime_type = b.crime_type and a.code < b.code
"""

INCIDENT_COLUMN_SELECT_SQL = """
select incident_number as incident, offense_code, offense_code_group, offense_description, 'reports' as source
from incidents
"""

INCIDENT_GROUPING_SETS_SQL = """
select grouping(district, year)::int as set_id, district, year, count(*) as incidents, count(lat) as with_coords
from incidents group by grouping sets ((district, year), (district), (year))
"""

DISTRICT_DISTINCT_COUNTS_SQL = """
select district, count(distinct incident_number) as incidents, count(distinct street) as streets,
       count(distinct offense_code) as codes,
       (count(distinct street) + max(case when street is null then 1 else 0 end))::bigint as streets_with_null
from incidents group by district
"""

DISTRICT_MONTH_GRID_SQL = """
with b as (select min(year * 12 + month - 1) as lo, max(year * 12 + month - 1) as hi from incidents),
m as (select unnest(range(lo, hi + 1)) as m from b),
d as (select distinct district from incidents where district is not null),
c as (select district, year, month, count(*) as n from incidents where district is not null group by all)
select d.district, (m.m // 12)::int as year, (m.m % 12 + 1)::int as month, coalesce(c.n, 0)::bigint as incidents
from d cross join m left join c on c.district = d.district and c.year = m.m // 12 and c.month = m.m % 12 + 1
"""

DISTRICT_PAIRS_COMPARE_SQL = """
with c as (select district, count(*) as n from incidents where district is not null group by district)
select a.district as district_a, b.district as district_b, a.n as incidents_a, b.n as incidents_b, a.n - b.n as diff
from c a join c b on a.district <> b.district
"""

TOP_STREETS_PER_DISTRICT_SQL = """
with c as (select district, street, count(*) as incidents from incidents where street is not null group by all),
r as (select *, row_number() over (partition by district order by incidents desc, street) as position from c)
select district, position::int as position, street, incidents from r where position <= 3
"""

DISTRICT_PROFILE_BY_INCIDENT_SQL = """
with facts as (select distinct incident_number, district, month, year, lat, long, offense_code from incidents),
codes as (select code, min(trim(split_part(name, '-', 1))) as crime_type from offense_codes group by code),
j as (select f.*, c.crime_type from facts f join codes c on f.offense_code = c.code),
tot as (select district, count(*) as crimes_total, avg(lat) as lat, avg(long) as lng from j group by district),
mon as (select district, quantile_disc(n, 0.5) as crimes_monthly
        from (select district, year, month, count(*) as n from j group by district, year, month) group by district),
ty as (select district, crime_type, row_number() over (partition by district order by count(*) desc, crime_type) as rk
       from j group by district, crime_type),
fr as (select district, string_agg(crime_type, ', ' order by rk) as frequent_crime_types from ty where rk <= 3 group by district)
select tot.district, tot.crimes_total::bigint as crimes_total, mon.crimes_monthly::bigint as crimes_monthly,
       fr.frequent_crime_types, tot.lat, tot.lng
from tot join mon on tot.district is not distinct from mon.district
         join fr on tot.district is not distinct from fr.district
"""


def incident_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and month of occurrence, with those reported long after others of their time.

    An incident is late if one that occurred at least 30 days after it had arrived before it. The
    latest occurrence so far runs within each day of arrival and over one row per day.
    """
    listed = read_table(spark, folder, "incidents").select("incident_number", "district", "occurred_on_date")
    occurred = listed.groupBy("incident_number").agg(F.min("occurred_on_date").alias("occurred"), F.collect_set("district").alias("named"),
                                                     F.bool_or(F.col("district").isNull()).alias("unnamed"))
    first = read_table(spark, folder, "incident_reports").groupBy("incident_number").agg(
        F.min(F.struct("received_at", "report_id")).alias("report"))
    known = occurred.join(first, "incident_number", "left").withColumns({
        "arrived": F.col("report.received_at"), "day": F.to_date("report.received_at")})
    dated = F.when(F.col("occurred") <= F.col("arrived"), F.col("occurred"))
    days = known.where("day IS NOT NULL").groupBy("day").agg(F.max(dated).alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("latest_before"))
    earlier = Window.partitionBy("day").orderBy("report").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max(dated).over(earlier), "latest_before")
    late = F.coalesce(F.col("arrived").isNotNull() & (latest >= F.col("occurred") + F.expr("interval 30 days")), F.lit(False))
    judged = known.join(days, "day", "left").withColumn("late", late)
    districts = F.when(F.col("unnamed"), F.concat("named", F.array(F.lit(None).cast("string")))).otherwise(F.col("named"))
    return judged.select(F.explode(districts).alias("district"), "occurred", "arrived", "late").groupBy(
        "district", F.year("occurred").alias("year"), F.month("occurred").alias("month")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("late").alias("late"),
        F.max(F.when(F.col("late"), F.expr("extract(DAY FROM arrived - occurred)"))).cast("bigint").alias("longest_delay_days"))


INCIDENT_LATE_REPORTS_SQL = """
with i as (select incident_number, min(occurred_on_date) as occurred from incidents group by incident_number),
r as (select incident_number, received_at, report_id from incident_reports
      qualify row_number() over (partition by incident_number order by received_at, report_id) = 1),
k as (select i.*, r.received_at, r.report_id from i left join r using (incident_number)),
m as (select *, max(case when occurred <= received_at then occurred end)
        over (order by received_at, report_id rows between unbounded preceding and 1 preceding) as latest from k where received_at is not null),
j as (select k.*, coalesce(m.latest >= k.occurred + interval 30 day, false) as late from k left join m using (incident_number))
select d.district, year(j.occurred)::int as year, month(j.occurred)::int as month, count(*) as incidents, count(*) filter (j.late) as late,
       max(floor((epoch(j.received_at) - epoch(j.occurred)) / 86400)) filter (j.late)::bigint as longest_delay_days
from (select distinct incident_number, district from incidents) d join j using (incident_number) group by all
"""

INCIDENT_LOCATION_REPAIR_SQL = """
with i as (select *, coalesce(lat between -90 and 90 and long between -180 and 180 and lat <> -1 and long <> -1, false) as placed,
                  nullif(trim(district), '') is not null as in_district,
                  case when trim(reporting_area) <> '' then 'area' when trim(street) <> '' then 'street' end as kind from incidents),
p as (select * from i where placed and in_district),
a as (select district, reporting_area, avg(lat) as lat, avg(long) as long from p group by all),
s as (select district, street, avg(lat) as lat, avg(long) as long from p group by all),
d as (select district, avg(lat) as lat, avg(long) as long from p group by all)
select i.incident_number, i.offense_code, i.district,
       case when placed then i.lat else coalesce(a.lat, s.lat, d.lat) end as lat,
       case when placed then i.long else coalesce(a.long, s.long, d.long) end as long,
       case when placed then 'reported' when a.lat is not null then 'area' when s.lat is not null then 'street'
            when d.lat is not null then 'district' else 'none' end as basis
from i left join a on i.kind = 'area' and i.district = a.district and i.reporting_area = a.reporting_area
       left join s on i.kind = 'street' and i.district = s.district and i.street = s.street
       left join d on i.district = d.district
"""
