"""Live ingestion: stored rows, rejects, counts, multi-batch order, restart and replay."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F
from shoplens.plans import queries
from shoplens.schemas import LIVE, TOPIC_MESSAGES
from shoplens.sources.topics import cut_messages, read_topic_files
from shoplens.streaming import history
from shoplens.streaming import ingest as live
from tests.compare import same_rows

FEEDS = ["transactions", "weblogs", "reviews", "social"]


@pytest.fixture(scope="module")
def store(spark, sf001):
    return queries.run_live_ingest(spark, sf001, FEEDS)


def test_counts_add_up(spark, sf001, store):
    counts = {r["feed"]: r for r in live.ingest_counts(spark, store, [LIVE[f] for f in FEEDS]).collect()}
    per_topic = {r["topic"]: r["count"] for r in
                 spark.read.parquet(f"{sf001}/topic_messages.parquet").groupBy("topic").count().collect()}
    for feed in FEEDS:
        c = counts[feed]
        assert c["accepted"] + c["rejected"] == per_topic[LIVE[feed].topic]
        assert c["inserted"] <= c["accepted"]


def _split_by_time(spark, source: str, target: str, pieces: int) -> int:
    """Write the messages as several files in broker-time order, one write per piece."""
    msgs = spark.read.parquet(source)
    cuts = msgs.select(F.percentile_approx("timestamp", [i / pieces for i in range(1, pieces)])).first()[0]
    edges = [None, *cuts, None]
    for lo, hi in itertools.pairwise(edges):
        part = msgs
        if lo is not None:
            part = part.filter(F.col("timestamp") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("timestamp") <= F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(target)
    return pieces


def test_many_batches_equal_one(spark, sf001, store, tmp_path):
    folder = str(tmp_path / "topic_files")
    _split_by_time(spark, f"{sf001}/topic_messages.parquet", folder, 4)
    many = live.LiveStore(str(tmp_path / "tables"))
    ticks = itertools.count()

    def clock():
        return dt.datetime(2027, 1, 1) + dt.timedelta(minutes=next(ticks))

    for feed in FEEDS:
        stream = read_topic_files(spark, folder, max_files_per_trigger=1)
        q = live.start_ingest(stream, LIVE[feed], many, str(tmp_path / "ck" / feed), clock=clock)
        q.awaitTermination()
    for feed in FEEDS:
        spec = LIVE[feed]
        a = live.read_live_table(spark, many, spec).drop("ingested_at").collect()
        b = live.read_live_table(spark, store, spec).drop("ingested_at").collect()
        ok, why = same_rows([tuple(r) for r in a], [tuple(r) for r in b])
        assert ok, why
        batches = live.read_counts(spark, many, spec).filter("inserted > 0").count()
        stamps = live.read_live_table(spark, many, spec).select("ingested_at").distinct().count()
        assert stamps == batches > 1


def test_restart_and_new_checkpoint_add_nothing(spark, sf001, tmp_path):
    spec = LIVE["transactions"]
    store = live.LiveStore(str(tmp_path / "tables"))

    def source():
        return read_topic_files(spark, sf001, file_glob="topic_messages.parquet")

    q1 = live.start_ingest(source(), spec, store, str(tmp_path / "ck"))
    q1.awaitTermination()
    first = sorted(tuple(r) for r in live.read_live_table(spark, store, spec).collect())
    q2 = live.start_ingest(source(), spec, store, str(tmp_path / "ck"))
    q2.awaitTermination()
    q3 = live.start_ingest(source(), spec, store, str(tmp_path / "ck2"))
    q3.awaitTermination()
    assert q1.id == q2.id != q3.id
    again = sorted(tuple(r) for r in live.read_live_table(spark, store, spec).collect())
    assert again == first
    inserted = [r["inserted"] for r in live.read_counts(spark, store, spec).collect()]
    assert len(inserted) == 2 and sorted(inserted)[0] == 0
    assert sum(inserted) == len(first)


# Messages below are made up for the test.
def _messages(spark, payloads, topic="live-transactions"):
    base = dt.datetime(2026, 11, 1, 12, 0, 0)
    rows = [(topic, 0, i, base + dt.timedelta(seconds=i), p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def _txn(**over):
    rec = {"transaction_id": "TXN_1", "customer_id": "CUST_000001", "product_id": "PROD_000001",
           "category": "Books", "quantity": 2, "unit_price": 10.5, "discount_pct": 0.1,
           "total_amount": 18.9, "payment_method": "upi", "status": "completed",
           "timestamp": "2026-11-01T10:00:00.123456"}
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not ...})


def test_bad_records_rejected_good_kept(spark, tmp_path):
    spec = LIVE["transactions"]
    store = live.LiveStore(str(tmp_path / "tables"))
    payloads = [
        _txn(transaction_id="A"),                       # good
        '{"transaction_id": "B", "customer_id"',        # truncated
        _txn(transaction_id="C", status=None),          # explicit null is stored
        _txn(transaction_id="D", quantity="3"),         # number as text
        _txn(transaction_id="E", category=...),         # missing field
        _txn(transaction_id=None),                      # null key
        _txn(transaction_id="F", customer_id="C" * 21),  # over the length limit
        _txn(transaction_id="G", timestamp="2026-11-01 10:00:00"),  # wrong time layout
        _txn(transaction_id="A", status="pending"),     # re-send, later: first one wins
        _txn(transaction_id="H", extra_field=1),        # extra fields are ignored
        _txn(transaction_id="I", quantity=2**31),       # out of 32-bit range
        "[1, 2]",                                       # not an object
        _txn(transaction_id="J")[:-1] + ', "x": 1, "x": 2}',  # a repeated field, even an extra one
    ]
    counts = live.insert_batch(_messages(spark, payloads), spec, store, "t-1", dt.datetime(2027, 1, 1))
    rows = {r["transaction_id"]: r for r in live.read_live_table(spark, store, spec).collect()}
    assert sorted(rows) == ["A", "C", "H"]
    assert rows["A"]["status"] == "completed"
    assert rows["C"]["status"] is None
    assert rows["A"]["timestamp"] == dt.datetime(2026, 11, 1, 10, 0, 0, 123456)
    assert counts == {"accepted": 4, "inserted": 3, "rejected": 9}
    rejected = {r["offset"] for r in live.read_rejects(spark, store, spec).collect()}
    assert rejected == {1, 3, 4, 5, 6, 7, 10, 11, 12}


def test_replayed_batch_adds_nothing(spark, tmp_path):
    spec = LIVE["transactions"]
    store = live.LiveStore(str(tmp_path / "tables"))
    batch = _messages(spark, [_txn(transaction_id="A"), _txn(transaction_id="B")])
    live.insert_batch(batch, spec, store, "w-1", dt.datetime(2027, 1, 1))
    first = sorted(live.read_live_table(spark, store, spec).collect())
    again = live.insert_batch(batch, spec, store, "w-1", dt.datetime(2027, 1, 2))
    assert again["inserted"] == 2
    assert sorted(live.read_live_table(spark, store, spec).collect()) == first
    assert {r["ingested_at"] for r in first} == {dt.datetime(2027, 1, 1)}
    later = live.insert_batch(batch, spec, store, "w-2", dt.datetime(2027, 1, 3))
    assert later["inserted"] == 0
    assert live.read_live_table(spark, store, spec).count() == 2


def test_landing_keeps_every_message_once(spark, sf001):
    landed = queries.stream_landing(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    assert landed.count() == raw.count()
    assert landed.select("topic", "partition", "offset").distinct().count() == raw.count()


def test_published_messages_decode_back_and_pass_checks(spark, sf001):
    published = queries.publish_messages(spark, sf001)
    clean = queries.clean_transactions(spark, sf001)
    assert published.count() == clean.count()
    assert published.filter(F.col("topic") != "live-transactions").count() == 0
    msgs = (published.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
            .withColumn("timestamp", F.lit(dt.datetime(2027, 1, 1)).cast("timestamp_ntz"))
            .withColumn("value", F.col("value").cast("binary")))
    from shoplens.streaming.codec import validate

    checked = validate(msgs.select(*[f.name for f in TOPIC_MESSAGES.fields]), LIVE["transactions"])
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
    limits = {"transaction_id": 50, "customer_id": 20, "product_id": 20, "category": 50,
              "payment_method": 50, "status": 20}
    fits = [F.coalesce(F.length(c) <= n, F.lit(True)) for c, n in limits.items()]
    well_formed = clean.filter(F.col("order_date").rlike(iso)
                               & F.col("order_date").try_cast("timestamp_ntz").isNotNull())
    for ok in fits:
        well_formed = well_formed.filter(ok)
    assert checked.filter(F.col("reason").isNull()).count() == well_formed.count()
    decoded = checked.filter(F.col("reason").isNull()).select(
        "transaction_id", "customer_id", "quantity", "unit_price", "total_amount", "status")
    original = well_formed.select("transaction_id", "customer_id", "quantity", "unit_price",
                                  "total_amount", "status")
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_landing_restart_adds_nothing(spark, sf001, tmp_path):
    from shoplens.streaming.landing import read_landed, start_landing

    def run():
        stream = read_topic_files(spark, sf001, file_glob="topic_messages.parquet")
        start_landing(stream, str(tmp_path / "landed"), str(tmp_path / "ck")).awaitTermination()

    run()
    first = read_landed(spark, str(tmp_path / "landed")).count()
    run()
    assert read_landed(spark, str(tmp_path / "landed")).count() == first
    days = read_landed(spark, str(tmp_path / "landed")).filter(
        F.col("landing_date") != F.to_date("timestamp")).count()
    assert days == 0


def test_broker_times_become_utc_wall_clock(spark):
    from shoplens.sources.topics import utc_wall_clock

    instant = spark.sql("SELECT timestamp'2026-11-01 12:00:00 UTC' AS timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            got = instant.select(utc_wall_clock("timestamp").alias("t")).first()["t"]
            assert got == dt.datetime(2026, 11, 1, 12, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_old_events_are_stored_and_empty_batches_add_nothing(spark, tmp_path):
    spec = LIVE["transactions"]
    store = live.LiveStore(str(tmp_path / "tables"))
    old = _messages(spark, [_txn(transaction_id="OLD", timestamp="2019-01-01T00:00:00")])
    assert live.insert_batch(old, spec, store, "w-1", dt.datetime(2027, 1, 1)) == {
        "accepted": 1, "inserted": 1, "rejected": 0}
    empty = spark.createDataFrame([], TOPIC_MESSAGES)
    assert live.insert_batch(empty, spec, store, "w-2", dt.datetime(2027, 1, 2)) == {
        "accepted": 0, "inserted": 0, "rejected": 0}
    rows = live.read_live_table(spark, store, spec).collect()
    assert [(r["transaction_id"], r["timestamp"]) for r in rows] == [("OLD", dt.datetime(2019, 1, 1))]


def test_arrival_stamp_ignores_time_zones(spark, tmp_path):
    spec = LIVE["transactions"]
    store = live.LiveStore(str(tmp_path / "tables"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    stamp = dt.datetime(2027, 1, 1, 8, 30, 0, 123456)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        live.insert_batch(_messages(spark, [_txn(transaction_id="Z")]), spec, store, "w-1", stamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert live.read_live_table(spark, store, spec).first()["ingested_at"] == stamp


def _python_valid(spec, text):
    """Reference check of one message with the json module: None when valid, else a failure."""
    import re

    def not_json(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        doc = json.loads(text, parse_constant=not_json)
    except ValueError:
        return "json"
    if not isinstance(doc, dict):
        return "object"
    for f in spec.fields:
        if f.name not in doc:
            return "missing"
    if doc[spec.key] is None:
        return "key"
    for f in spec.fields:
        v = doc[f.name]
        if f.kind == "timestamp":
            if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", v):
                return "time"
            try:
                dt.datetime.fromisoformat(v[:19])
            except ValueError:
                return "time"
            continue
        if v is None:
            continue
        if f.kind == "string" and (not isinstance(v, str) or (f.max_len and len(v) > f.max_len)):
            return "string"
        if f.kind == "int" and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return "int"
        if f.kind == "number" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "number"
        if f.kind == "boolean" and not isinstance(v, bool):
            return "boolean"
    return None


def _base_record(spec, i):
    """A valid payload of the topic, made up for the test."""
    sample = {"string": "abc", "int": 7, "number": 12.5, "boolean": True, "timestamp": "2026-11-01T10:00:00.5"}
    rec = {f.name: sample[f.kind] for f in spec.fields}
    rec[spec.key] = f"K{i % 700}"
    return rec


# Messages below are generated for the test.
@pytest.mark.parametrize("feed", FEEDS)
def test_validation_matches_a_python_checker(spark, feed):
    import random

    from shoplens.streaming.codec import validate

    rng = random.Random(9)
    spec = LIVE[feed]
    odd_values = [None, "3", 3, 3.0, 2**31, -2**31, True, "x" * 21, "x" * 51, [], {}, "2026-11-01T10:00:00",
                  "2026-11-01 10:00:00", "2026-02-30T10:00:00", "2026-11-01T10:00:00.1234567", 1e400, -0.0]
    payloads = []
    for i in range(3000):
        rec = _base_record(spec, i)
        for _ in range(rng.choice([0, 0, 1, 2])):
            name = rng.choice([f.name for f in spec.fields] + ["extra"])
            if rng.random() < 0.15:
                rec.pop(name, None)
            else:
                rec[name] = rng.choice(odd_values)
        text = json.dumps(rec)
        if rng.random() < 0.03:
            text = text[: rng.randint(1, len(text) - 1)]
        payloads.append(text)
    names = [f.name for f in spec.fields]
    checked = validate(_messages(spark, payloads, spec.topic), spec).select("offset", "reason", *names).collect()
    for r in checked:
        want = _python_valid(spec, payloads[r["offset"]])
        assert (r["reason"] is None) == (want is None), (payloads[r["offset"]], r["reason"], want)
        if want is None:
            doc = json.loads(payloads[r["offset"]])
            for f in spec.fields:
                got, given = r[f.name], doc[f.name]
                if f.kind == "timestamp":
                    assert got == dt.datetime.fromisoformat(given)
                elif f.kind == "number" and given is not None:
                    assert got == float(given)
                else:
                    assert got == given


def test_a_message_is_parsed_once_however_its_columns_are_filtered(spark):
    from shoplens.streaming.codec import validate

    checked = validate(_messages(spark, [_txn()]), LIVE["transactions"]).filter("reason IS NULL AND quantity > 1")
    assert checked.count() == 1
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_a_micro_batch_is_checked_once_for_keys_and_rejects(spark, sf0001, tmp_path, capsys):
    stream = read_topic_files(spark, sf0001, file_glob="topic_messages.parquet")
    query = live.start_ingest(stream, LIVE["transactions"], live.LiveStore(str(tmp_path / "tables")), str(tmp_path / "ck"))
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1 and plan.count("ReusedExchange") == 1


def test_live_feed_is_the_latest_arrivals(spark, sf001, tmp_path):
    from shoplens.operators import reports

    folder = str(tmp_path / "topic_files")
    _split_by_time(spark, f"{sf001}/topic_messages.parquet", folder, 3)
    store = live.LiveStore(str(tmp_path / "tables"))
    ticks = itertools.count()

    def clock():
        return dt.datetime(2027, 1, 1) + dt.timedelta(minutes=next(ticks))

    stream = read_topic_files(spark, folder, max_files_per_trigger=1)
    live.start_ingest(stream, LIVE["transactions"], store, str(tmp_path / "ck"), clock=clock).awaitTermination()
    table = live.read_live_table(spark, store, LIVE["transactions"])
    got = [r["transaction_id"] for r in reports.live_feed(table).collect()]
    everything = sorted(table.collect(), key=lambda r: (-r["ingested_at"].timestamp(), r["transaction_id"]))
    assert got == [r["transaction_id"] for r in everything[:10]]


def test_backlog_is_replayed_in_order_and_in_bounded_batches(spark, sf001, store, tmp_path):
    cut = queries.run_live_ingest(spark, sf001, ["transactions"], batch_messages=150, least_batches=2)
    spec = LIVE["transactions"]
    counts = live.read_counts(spark, cut, spec).select((F.col("accepted") + F.col("rejected")).alias("n")).collect()
    assert len(counts) > 5 and all(0 < r["n"] <= 150 for r in counts)
    got, want = (live.read_live_table(spark, s, spec).drop("ingested_at").collect() for s in (cut, store))
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_a_large_micro_batch_is_read_from_several_files_in_broker_order(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    files = cut_messages(messages, f"{tmp_path}/cut", 600, file_messages=200)
    assert files == 3
    order, path = ("timestamp", "partition", "offset"), f"{tmp_path}/cut"
    cut = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_modification_time"))
    spans = cut.groupBy("file").agg(F.count("*").alias("n"), F.min(F.struct(*order)).alias("a"), F.max(F.struct(*order)).alias("b")).orderBy("file").collect()
    assert sum(s["n"] for s in spans) == messages.count() and all(s["n"] <= 200 for s in spans)
    assert all(one["b"] < two["a"] for one, two in zip(spans, spans[1:]))


def test_status_periods_follow_broker_order_however_messages_arrive(spark, tmp_path):
    """Made-up messages: a status comes back, is sent twice, is null, and one message arrives late."""
    base = dt.datetime(2026, 11, 1, 12)
    sent = [("A", "pending", 0), ("A", "pending", 5), ("A", "completed", 70), ("A", "pending", 200), ("B", None, 1), ("B", None, 9),
            ("B", "pending", 10), ("A", "cancelled", 30), ("C", "x", 3)]
    rows = [("live-transactions", i % 2, i, base + dt.timedelta(minutes=m), _txn(transaction_id=k, status=s).encode())
            for i, (k, s, m) in enumerate(sent)]
    want = {("A", 1, "pending", 0, 30), ("A", 2, "cancelled", 30, 70), ("A", 3, "completed", 70, 200), ("A", 4, "pending", 200, None),
            ("B", 1, None, 1, 10), ("B", 2, "pending", 10, None), ("C", 1, "x", 3, None)}

    def periods(name):
        found = history.status_periods(history.read_status_log(spark, f"{tmp_path}/{name}/log")).collect()
        minute = lambda t: t and (t - base).total_seconds() / 60
        return {(r["key"], r["version"], r["status"], minute(r["valid_from"]), minute(r["valid_to"])) for r in found}

    def run(name, files):
        stream = read_topic_files(spark, f"{tmp_path}/{files}", max_files_per_trigger=1)
        history.start_status_log(stream, LIVE["transactions"], f"{tmp_path}/{name}/log", f"{tmp_path}/{name}/ck").awaitTermination()

    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.parquet(f"{tmp_path}/whole")
    run("one", "whole")
    assert periods("one") == want
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/cut")
        run("many", "cut")
        if i == 3:
            assert ("A", 2, "completed", 70, 200) in periods("many")
    assert periods("many") == want
    run("many", "cut")
    assert periods("many") == want
