"""Change capture: envelopes, log-order application, delete markers, streamed merges and
keyed store operations, on made-up change messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from riverbed.operators.changes import (apply_changes, change_state, live_rows, lookup, parse_changes,
                                        secondary_lookup, snapshot_state, upsert)
from riverbed.plans.changes import SnapshotLog, dedupe_redeliveries

MSG_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def envelope(op, lsn, before=None, after=None):
    # Made-up change envelopes in the capture format.
    src = {"version": "1", "connector": "postgresql", "name": "s", "db": "d", "ts_usec": 1772000000000000 + lsn,
           "txId": lsn, "lsn": lsn, "schema": "public", "table": "customers", "snapshot": op == "r",
           "last_snapshot_record": None, "xmin": None}
    return json.dumps({"schema": {}, "payload": {"before": before, "after": after, "source": src, "op": op,
                                                 "ts_ms": 1772000000000 + lsn}})


def person(i, name):
    return {"id": i, "first_name": name, "last_name": "L", "email": f"{name}@example.invalid"}


def messages(spark, rows):
    return spark.createDataFrame(
        [("t", p, o, T0 + dt.timedelta(seconds=o), None, v) for p, o, v in rows], MSG_SCHEMA)


def scenario(spark):
    return messages(spark, [
        (0, 1, envelope("c", 10, after=person(7, "ann"))),
        (0, 2, envelope("u", 20, before=person(7, "ann"), after=person(7, "bea"))),
        (0, 2, envelope("u", 20, before=person(7, "ann"), after=person(7, "bea"))),   # redelivery
        (0, 3, envelope("d", 30, before=person(7, "bea"))),
        (0, 4, None),                                                                # tombstone
        (1, 1, envelope("u", 25, before=person(7, "bea"), after=person(7, "old"))),  # late, older than delete
        (1, 2, envelope("c", 40, after=person(8, "cid"))),
        (1, 3, envelope("d", 45, before=person(8, "cid"))),
        (1, 4, envelope("c", 50, after=person(8, "cid2"))),                          # created again
        (1, 5, envelope("u", 60, before=person(1, "x"), after=person(1, "snapshot-changed"))),
        (1, 6, "not json"),
        (1, 7, envelope("c", 70, after=person(9, "eve")) + " and more"),
        (1, 8, envelope("c", 80, after=person(9, "eve")).replace('"', "'")),
    ])


def snapshot(spark):
    return spark.createDataFrame([(1, "x", "L", "x@example.invalid"), (2, "y", "L", "y@example.invalid")],
                                 "id bigint, first_name string, last_name string, email string")


def test_parse_changes_and_quarantine(spark):
    changes, quarantine = parse_changes(dedupe_redeliveries(scenario(spark)))
    assert changes.count() == 8
    assert sorted((r.partition, r.offset) for r in quarantine.collect()) == [(1, 6), (1, 7), (1, 8)]
    d = changes.filter(F.col("op") == "d").orderBy("lsn").first()
    assert d.id == 7 and d.after_email is None and d.before_first_name == "bea"


def expected_live():
    return {(1, "snapshot-changed", 60), (2, "y", 0), (8, "cid2", 50)}


def test_apply_in_log_order_keeps_delete_markers(spark):
    changes, _ = parse_changes(dedupe_redeliveries(scenario(spark)))
    state = apply_changes(snapshot_state(snapshot(spark)), change_state(changes))
    got = {(r.id, r.first_name, r.last_lsn) for r in live_rows(state).collect()}
    assert got == expected_live()
    assert state.filter("id = 7").first().deleted


def test_streamed_log_in_chunks_equals_one_batch_and_survives_restart(spark, tmp_path):
    msgs = scenario(spark).orderBy("partition", "offset").collect()
    schema = scenario(spark).schema
    src, root = str(tmp_path / "src"), str(tmp_path / "snap")
    log = SnapshotLog(spark, root, snapshot(spark))
    for chunk in (msgs[:4], msgs[4:8], msgs[8:]):
        spark.createDataFrame(chunk, schema).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        log.append_stream(stream, f"{root}/checkpoint")       # stops, then restarts on the next chunk
    got = {(r.id, r.first_name, r.last_lsn) for r in log.live().collect()}
    assert got == expected_live()
    # A second log on the same folder keeps the stored snapshot and changes.
    again = SnapshotLog(spark, root, snapshot(spark))
    assert {(r.id, r.first_name, r.last_lsn) for r in again.live().collect()} == expected_live()
    # Folding the batches into a new base keeps the table; later batches still apply.
    again.compact()
    assert {(r.id, r.first_name, r.last_lsn) for r in again.live().collect()} == expected_live()
    late = [("t", 2, 1, msgs[0].timestamp, None, envelope("u", 70, before=person(2, "y"), after=person(2, "z")))]
    spark.createDataFrame(late, schema).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    again.append_stream(stream, f"{root}/checkpoint")
    want = (expected_live() - {(2, "y", 0)}) | {(2, "z", 70)}
    assert {(r.id, r.first_name, r.last_lsn) for r in again.live().collect()} == want
    # Changes delivered again (as by a retried batch) leave the table unchanged.
    again.write_batch(spark.createDataFrame(msgs, schema), 0)
    assert {(r.id, r.first_name, r.last_lsn) for r in again.live().collect()} == want


def test_upsert_last_write_wins_and_keeps_store_columns(spark):
    store = spark.createDataFrame([(1, 100, 5.0, 0), (2, 200, 6.0, 0)],
                                  "customer_id bigint, phone_number bigint, lifetime_value double, seq bigint")
    puts = spark.createDataFrame([(1, 9.0, 3), (1, 8.0, 2), (3, 1.0, 1)],
                                 "customer_id bigint, lifetime_value double, seq bigint")
    got = {r.customer_id: (r.phone_number, r.lifetime_value, r.seq)
           for r in upsert(store, puts, "customer_id", "seq", keep_from_store=("phone_number",)).collect()}
    assert got == {1: (100, 9.0, 3), 2: (200, 6.0, 0), 3: (None, 1.0, 1)}


def test_lookups(spark):
    store = spark.createDataFrame([(1, 10, 1.5), (2, 10, 2.5), (3, 30, 3.5)],
                                  "customer_id bigint, phone_number bigint, lifetime_value double")
    req = spark.createDataFrame([(1,), (4,)], "request_id bigint")
    assert {r.request_id: r.lifetime_value for r in lookup(store, req, "request_id", "customer_id",
                                                           "lifetime_value").collect()} == {1: 1.5, 4: None}
    probes = spark.createDataFrame([(10,), (30,), (99,)], "probe bigint")
    unique = {r.phone: (r.matches, r.lifetime_value) for r in secondary_lookup(
        store, probes, "probe", "phone_number", "lifetime_value", "customer_id").collect()}
    assert unique == {10: (2, -1.0), 30: (1, 3.5), 99: (0, -1.0)}
    first = {r.phone: r.lifetime_value for r in secondary_lookup(
        store, probes, "probe", "phone_number", "lifetime_value", "customer_id", policy="first").collect()}
    assert first == {10: 1.5, 30: 3.5, 99: None}
