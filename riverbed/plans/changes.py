"""Change-capture jobs: typed change rows, a current snapshot kept by micro-batch merges,
and e-mail set comparisons between the snapshot and the captured changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.changes import (CHANGE_COLUMNS, STATE_COLUMNS, apply_changes, change_state, live_rows,
                                        newest_state, parse_changes, snapshot_state)
from riverbed.sources.files import read_table
from riverbed.streaming.runner import MAX_BATCHES, foreach_batch, table_stream
from riverbed.workspace import fresh_dir


def _change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "cdc_messages", max_batches=MAX_BATCHES)


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), however far apart the copies arrived."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def cdc_change_parse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Change messages read as a stream, parsed with the declared envelope; undecodable
    values land in a quarantine folder beside the output.

    The checkpoint lies with the output, so a later call adds what is new. Redelivered
    messages are removed when the output is read.
    """
    out = out or fresh_dir(spark, "cdc-changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes, quarantine = parse_changes(batch)
        changes.select("topic", *CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    foreach_batch(_change_stream(spark, folder), write, checkpoint=f"{out}/checkpoint")
    return dedupe_redeliveries(spark.read.parquet(f"{out}/changes")).select(*CHANGE_COLUMNS)


def _missing(e: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e)


class SnapshotLog:
    """A keyed snapshot kept as a base of state rows plus per-batch change rows.

    The initial snapshot is the first base (log position 0). Each micro-batch writes its
    parsed change rows, delete markers included, to ``changes/batch=<id>`` (overwritten
    on a retry, so a batch lands once), so a trigger costs work in proportion to its own
    changes. The current table is the newest row per id by (lsn, partition, offset) over
    the newest base and the batches after it, delete markers dropped. ``compact`` folds
    all batches so far into a new base and records it; readers switch when the record is
    written and skip the folded batches by partition pruning.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.changes = f"{self.root}/changes"
        if self._bases() == []:
            snapshot_state(initial).write.mode("overwrite").parquet(f"{self.root}/base/upto=-1")
            self._record_base(-1)

    def _bases(self) -> list[int]:
        try:
            return sorted(r[0] for r in self.spark.read.parquet(f"{self.root}/bases").collect())
        except Exception as e:
            if _missing(e):
                return []
            raise

    def _record_base(self, upto: int) -> None:
        self.spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{self.root}/bases")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes, _ = parse_changes(batch)
        change_state(changes).select(*STATE_COLUMNS).write.mode("overwrite").parquet(
            f"{self.changes}/batch={batch_id}")

    def append_stream(self, messages: DataFrame, checkpoint: str) -> None:
        """Write the state rows of a change-message stream per micro-batch (restartable).

        A redelivered message repeats a state row, which the newest row per id absorbs.
        """
        foreach_batch(messages, self.write_batch, checkpoint=checkpoint)

    def _log(self) -> tuple[DataFrame, int]:
        upto = self._bases()[-1]
        log = self.spark.read.parquet(f"{self.root}/base/upto={upto}").select(*STATE_COLUMNS)
        try:
            later = self.spark.read.parquet(self.changes).filter(F.col("batch") > upto)
            log = log.unionByName(later.select(*STATE_COLUMNS))
        except Exception as e:
            if not _missing(e):
                raise
        return log, upto

    def state(self) -> DataFrame:
        return newest_state(self._log()[0])

    def compact(self) -> int:
        """Fold every batch written so far into a new base; returns the last folded batch id."""
        try:
            last = self.spark.read.parquet(self.changes).agg(F.max("batch")).first()[0]
        except Exception as e:
            if not _missing(e):
                raise
            last = None
        upto = self._bases()[-1]
        if last is None or last <= upto:
            return upto
        log, _ = self._log()
        folded = newest_state(log.unionByName(self.spark.read.parquet(self.changes)
                                              .filter((F.col("batch") > upto) & (F.col("batch") <= last))
                                              .select(*STATE_COLUMNS)))
        folded.write.mode("overwrite").parquet(f"{self.root}/base/upto={last}")
        self._record_base(last)
        return last

    def live(self) -> DataFrame:
        return live_rows(self.state())


def cdc_stream_apply(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The customer snapshot kept current from the change topic read as a stream."""
    root = root or fresh_dir(spark, "cdc-snapshot")
    log = SnapshotLog(spark, root, read_table(spark, folder, "shop_customers"))
    log.append_stream(_change_stream(spark, folder), f"{root}/checkpoint")
    return log.live()


def cdc_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table with every captured change applied in log order."""
    return cdc_stream_apply(spark, folder)


def snapshot_in_one_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same snapshot computed in one batch over all messages (for comparison)."""
    messages = dedupe_redeliveries(read_table(spark, folder, "cdc_messages"))
    changes, _ = parse_changes(messages)
    state = apply_changes(snapshot_state(read_table(spark, folder, "shop_customers")), change_state(changes))
    return live_rows(state)


def customer_email_set_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Join-emulated intersection and difference of snapshot and captured e-mails.

    Both sides are counted per e-mail first; an inner join of the counts gives the
    multiplied pair count without materializing the pairs.
    """
    a = read_table(spark, folder, "shop_customers").groupBy("email").agg(F.count(F.lit(1)).alias("ca"))
    changes, _ = parse_changes(dedupe_redeliveries(read_table(spark, folder, "cdc_messages")))
    b = (changes.filter(F.col("op").isin("c", "r", "u")).filter(F.col("after_email").isNotNull())
         .groupBy(F.col("after_email").alias("email")).agg(F.count(F.lit(1)).alias("cb")))
    j = a.join(b, "email", "left")
    in_both = F.coalesce(F.col("ca") * F.col("cb"), F.lit(0)).cast("bigint")
    only = F.when(F.col("cb").isNull(), F.col("ca")).otherwise(F.lit(0)).cast("bigint")
    return j.select("email", in_both.alias("in_both"), only.alias("only_snapshot"))


# DuckDB statements of the same results, used by the tests as independent oracles.

_CHANGES = """
m as (select distinct on (topic, "partition", "offset") * from cdc_messages where value is not null),
c as (select "partition", "offset",
        json_extract_string(value, '$.payload.op') as op,
        coalesce(json_extract(value, '$.payload.after.id')::bigint, json_extract(value, '$.payload.before.id')::bigint) as id,
        json_extract_string(value, '$.payload.before.first_name') as before_first_name,
        json_extract_string(value, '$.payload.before.last_name') as before_last_name,
        json_extract_string(value, '$.payload.before.email') as before_email,
        json_extract_string(value, '$.payload.after.first_name') as after_first_name,
        json_extract_string(value, '$.payload.after.last_name') as after_last_name,
        json_extract_string(value, '$.payload.after.email') as after_email,
        json_extract(value, '$.payload.source.lsn')::bigint as lsn,
        make_timestamptz(json_extract(value, '$.payload.source.ts_usec')::bigint) as source_ts,
        json_extract(value, '$.payload.ts_ms')::bigint as ts_ms,
        json_extract(value, '$.payload.source.snapshot')::boolean as snapshot
      from m)
"""

CDC_CHANGE_PARSE_SQL = f"with {_CHANGES} select * from c"

CDC_CUSTOMER_SNAPSHOT_SQL = f"""with {_CHANGES},
s as (select id, 0::bigint as lsn, -1 as p, -1::bigint as o, false as deleted, first_name, last_name, email from shop_customers
      union all
      select id, lsn, "partition", "offset", op = 'd', case when op <> 'd' then after_first_name end,
             case when op <> 'd' then after_last_name end, case when op <> 'd' then after_email end
      from c where op in ('c', 'r', 'u', 'd') and id is not null),
b as (select *, row_number() over (partition by id order by lsn desc, p desc, o desc, deleted desc,
                                   first_name desc nulls last, last_name desc nulls last, email desc nulls last) as rn from s)
select id, first_name, last_name, email, lsn as last_lsn from b where rn = 1 and not deleted
"""

CUSTOMER_EMAIL_SET_OPS_SQL = f"""with {_CHANGES},
a as (select email, count(*) as ca from shop_customers group by email),
b as (select after_email as email, count(*) as cb from c where op in ('c', 'r', 'u') and after_email is not null group by after_email)
select a.email, coalesce(a.ca * b.cb, 0)::bigint as in_both, (case when b.cb is null then a.ca else 0 end)::bigint as only_snapshot
from a left join b using (email)
"""
