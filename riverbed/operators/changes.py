"""Change data: parsing capture envelopes and applying them to a keyed snapshot.

Changes apply per key in log order (``source.lsn``, then partition and offset), not in
arrival order. The stored state keeps delete markers, so an older change arriving
after a delete cannot revive the row, while a later create can. Applying a batch is
``union`` + newest-per-key, an aggregate, so it never needs MERGE and is replay-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.json import json_object

CUSTOMER_ROW = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
])

SOURCE = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("ts_usec", T.LongType()), T.StructField("txId", T.LongType()),
    T.StructField("lsn", T.LongType()), T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()), T.StructField("snapshot", T.BooleanType()),
    T.StructField("last_snapshot_record", T.BooleanType()), T.StructField("xmin", T.LongType()),
])


def envelope_schema(row: T.StructType = CUSTOMER_ROW) -> T.StructType:
    payload = T.StructType([
        T.StructField("before", row), T.StructField("after", row), T.StructField("source", SOURCE),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
    ])
    return T.StructType([T.StructField("payload", payload), T.StructField("_corrupt_record", T.StringType())])


CHANGE_COLUMNS = ["partition", "offset", "op", "id", "before_first_name", "before_last_name", "before_email",
                  "after_first_name", "after_last_name", "after_email", "lsn", "source_ts", "ts_ms", "snapshot"]


def parse_changes(messages: DataFrame, row: T.StructType = CUSTOMER_ROW) -> tuple[DataFrame, DataFrame]:
    """(changes, quarantine) from topic messages; tombstones (null value) give neither.

    A value that is not a valid envelope (no JSON object, or without op and source position)
    goes to the quarantine with its partition, offset and raw text.
    """
    parsed = messages.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value",
        F.from_json(json_object(F.col("value")), envelope_schema(row), {"mode": "PERMISSIVE"}).alias("e"))
    valid = (F.col("e").isNotNull() & F.col("e._corrupt_record").isNull() & F.col("e.payload.op").isNotNull()
             & F.col("e.payload.source.lsn").isNotNull())
    p = "e.payload"
    changes = parsed.filter(valid).select(
        "topic", "partition", "offset", "timestamp",
        F.col(f"{p}.op").alias("op"),
        F.coalesce(F.col(f"{p}.after.id"), F.col(f"{p}.before.id")).alias("id"),
        *[F.col(f"{p}.before.{c}").alias(f"before_{c}") for c in ("first_name", "last_name", "email")],
        *[F.col(f"{p}.after.{c}").alias(f"after_{c}") for c in ("first_name", "last_name", "email")],
        F.col(f"{p}.source.lsn").alias("lsn"),
        F.timestamp_micros(F.col(f"{p}.source.ts_usec")).alias("source_ts"),
        F.col(f"{p}.ts_ms").alias("ts_ms"),
        F.col(f"{p}.source.snapshot").alias("snapshot"),
    )
    quarantine = parsed.filter(~valid).select("topic", "partition", "offset", "value")
    return changes, quarantine


STATE_COLUMNS = ["id", "lsn", "partition", "offset", "deleted", "first_name", "last_name", "email"]


def snapshot_state(snapshot: DataFrame) -> DataFrame:
    """Initial state from a table snapshot: log position 0, before any change."""
    return snapshot.select("id", F.lit(0).cast("bigint").alias("lsn"), F.lit(-1).alias("partition"),
                           F.lit(-1).cast("bigint").alias("offset"), F.lit(False).alias("deleted"),
                           "first_name", "last_name", "email")


def change_state(changes: DataFrame) -> DataFrame:
    """State rows of changes: c, r and u carry the after image; d is a delete marker."""
    deleted = F.col("op") == "d"
    return changes.filter(F.col("op").isin("c", "r", "u", "d") & F.col("id").isNotNull()).select(
        "id", "lsn", "partition", "offset", deleted.alias("deleted"),
        *[F.when(~deleted, F.col(f"after_{c}")).alias(c) for c in ("first_name", "last_name", "email")])


def apply_changes(state: DataFrame, changes_state: DataFrame) -> DataFrame:
    """Newest state row per id by (lsn, partition, offset); delete markers are kept."""
    return newest_state(state.select(*STATE_COLUMNS).unionByName(changes_state.select(*STATE_COLUMNS)))


def newest_state(log: DataFrame) -> DataFrame:
    """Newest row per id of a log of state rows (an aggregate with map-side combining)."""
    best = log.groupBy("id").agg(F.max(F.struct("lsn", "partition", "offset", "deleted", "first_name",
                                                 "last_name", "email")).alias("s"))
    return best.select("id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])


def live_rows(state: DataFrame) -> DataFrame:
    """Rows present at the end: delete markers dropped; last_lsn is the lsn that set the row."""
    return state.filter(~F.col("deleted")).select("id", "first_name", "last_name", "email",
                                                  F.col("lsn").alias("last_lsn"))


def upsert(store: DataFrame, puts: DataFrame, key: str, seq: str, keep_from_store: tuple[str, ...] = ()) -> DataFrame:
    """Bulk put: one row per key holding the fields of its highest ``seq``.

    Columns in ``keep_from_store`` are not part of the puts and keep the stored value.
    One aggregation with map-side combining; a hot key is reduced on every mapper.
    """
    value_cols = [c for c in store.columns if c not in (key, seq, *keep_from_store)]
    both = store.select(key, seq, *value_cols, *keep_from_store).unionByName(
        puts.select(key, seq, *value_cols, *[F.lit(None).cast(store.schema[c].dataType).alias(c) for c in keep_from_store]))
    agg = both.groupBy(key).agg(F.max(F.struct(seq, *value_cols)).alias("__w"),
                                *[F.max(c).alias(c) for c in keep_from_store])
    return agg.select(key, *keep_from_store, *[F.col(f"__w.{c}").alias(c) for c in value_cols], F.col(f"__w.{seq}").alias(seq))


def lookup(store: DataFrame, requests: DataFrame, request_key: str, store_key: str, value: str) -> DataFrame:
    """Batched key lookups as a left join: the value, or null when the key is missing."""
    s = store.select(F.col(store_key).alias("__k"), F.col(value).alias(value))
    return requests.join(s, requests[request_key] == s["__k"], "left").drop("__k")


def secondary_lookup(store: DataFrame, probes: DataFrame, probe_col: str, index_col: str, value: str,
                     order_col: str, policy: str = "unique") -> DataFrame:
    """Lookups by a non-unique column, aggregated per indexed value before the join.

    ``policy='unique'``: the value when exactly one row matches, else -1.0.
    ``policy='first'``: the value of the lowest ``order_col`` among matches, else null.
    """
    per = store.filter(F.col(index_col).isNotNull()).groupBy(index_col).agg(
        F.count(F.lit(1)).alias("matches"), F.min_by(value, order_col).alias("__first"))
    out = probes.join(per, probes[probe_col] == per[index_col], "left")
    matches = F.coalesce("matches", F.lit(0)).cast("bigint")
    if policy == "first":
        val = F.col("__first")
    else:
        val = F.when(matches == 1, F.col("__first")).otherwise(F.lit(-1.0))
    return out.select(F.col(probe_col).alias("phone"), matches.alias("matches"), val.cast("double").alias(value))
