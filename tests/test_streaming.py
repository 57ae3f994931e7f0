"""Streaming jobs: stream equals batch, restart neither loses nor repeats, thresholds refresh on the clock."""

import dataclasses
import datetime as dt
import json
import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import brute_detect as brute
from helpers import rows_of
from txwatch import schemas as S
from txwatch import warehouse as W
from txwatch.__main__ import main
from txwatch.operators.dedup import keep_new
from txwatch.operators.rules import ETHEREUM_VALUE
from txwatch.plans.jobs import Outputs
from txwatch.sources import sinks
from txwatch.sources.messages import read_messages

UTC = dt.timezone.utc


def _alerts(spark, root):
    return sinks.read_table(spark, Outputs(root).alert_rows).select(*S.ALERT_COLUMNS)


def test_replayed_batch_overwrites(spark, scratch):
    rows = spark.createDataFrame([("x",), ("y",)], "message string")
    dest = os.path.join(scratch, "alerts")
    sinks.write_alerts(rows, dest, 3)
    sinks.write_alerts(rows, dest, 3)
    assert sorted(r.message for r in sinks.read_alert_texts(spark, dest).collect()) == ["x", "y"]


def test_kafka_records_map_onto_the_message_schema(spark):
    from txwatch.sources.messages import kafka_messages

    # Made-up broker records: a payload, an id header, and a record without headers.
    t = dt.datetime(2024, 7, 4, 1, 2, 3)
    records = spark.createDataFrame(
        [
            (bytearray(b'{"hash": "0x1"}'), [("item_id", bytearray(b"abc")), ("other", bytearray(b"x"))], t),
            (bytearray(b"{}"), None, t),
        ],
        "value binary, headers array<struct<key: string, value: binary>>, timestamp timestamp",
    )
    got = sorted((tuple(r) for r in kafka_messages(records, "ethereum").collect()), key=repr)
    assert kafka_messages(records, "ethereum").schema.simpleString() == S.MESSAGE_SCHEMA.simpleString()
    assert got == sorted([("ethereum", None, t, "{}"), ("ethereum", "abc", t, '{"hash": "0x1"}')], key=repr)


def _payload(n: int, seconds: int) -> str:
    return json.dumps({"hash": f"0x{n}", "value": 10**30, "block_timestamp": seconds})


def _write_one(spark, folder, rows):
    spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def test_latency_is_recorded_once_and_kept_on_resuming(spark, sf0001, scratch):
    root = os.path.join(scratch, "latency")
    as_of = W.default_as_of(spark, sf0001)
    first = W.alert_latency(spark, sf0001, as_of, root).collect()
    assert first and rows_of(_alerts(spark, root)) == rows_of(W.detect_alerts(spark, sf0001, as_of))
    for r in first:
        assert r.detected_at is not None
        if r.publish_time is None:
            assert r.publish_delay is None and r.detection_delay is None
        else:
            assert r.publish_delay == pytest.approx((r.publish_time - r.event_time).total_seconds())
            assert r.detection_delay == pytest.approx((r.detected_at - r.publish_time).total_seconds())
    again = W.alert_latency(spark, sf0001, as_of + dt.timedelta(hours=1), root)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))


def test_command_starts_and_resumes_the_detector(spark, sf0001, scratch):
    root = os.path.join(scratch, "command")
    sources, histories = W._sources(sf0001), W._histories(sf0001)
    options = [f"--{c}-{what}={names[c]}" for c in (S.ETHEREUM, S.BITCOIN) for what, names in (("source", sources), ("history", histories))]
    options += [f"--out={root}", f"--destination={scratch}/alerts"]
    for missing in options:
        with pytest.raises(SystemExit):
            main([o for o in options if o != missing])
    assert not os.path.exists(root)
    # An earlier run learned its thresholds at the start of the messages; the command goes on with them.
    as_of = W.default_as_of(spark, sf0001)
    expected = sorted(r.message for r in W.detect_alerts(spark, sf0001, as_of).collect())
    first = sorted(r.message for r in W.run_detector(spark, sf0001, as_of, root, f"{scratch}/alerts").collect())
    main([*options, "--once"])
    assert first == expected == sorted(r.message for r in sinks.read_alert_texts(spark, f"{scratch}/alerts").collect())
    assert sinks.read_table(spark, Outputs(root).audit).count() == len(expected)


def test_topics_by_name():
    from txwatch.sources.endpoints import topic_of, topic_writer

    assert topic_of("kafka://a:9092,b:9092/alerts") == ("a:9092,b:9092", "alerts")
    assert topic_of("/data/alerts") is None and topic_writer("s3://x/alerts") is None
    with pytest.raises(ValueError):
        topic_of("kafka://a:9092")


def test_seen_ids_are_read_within_the_horizon_only(spark, scratch):
    """A batch is not slowed down, or stopped, by what lies more than the horizon before its messages."""
    at, out = dt.datetime(2024, 7, 3, 12, tzinfo=UTC), Outputs(scratch)
    frame = lambda days: spark.createDataFrame([(S.ETHEREUM, "a", at + dt.timedelta(days=days), "{}")], S.MESSAGE_SCHEMA)
    for batch, days in enumerate([0, 1, 2]):
        assert keep_new(frame(days), out.seen, out.replaced, batch)[0].count() == 1
    for path in Path(out.seen, f"half_day={int(at.timestamp()) // 43200}").rglob("*.parquet"):
        path.write_text("not a table")
    assert keep_new(frame(2), out.seen, out.replaced, 3)[0].count() == 0
    with pytest.raises(Exception):
        keep_new(frame(0), out.seen, out.replaced, 4)[0].count()


@pytest.mark.parametrize("files", [True, False])
def test_empty_sources_give_empty_tables_and_thresholds(spark, sf0001, scratch, files):
    folder = f"{scratch}/in"
    empty = spark.createDataFrame([], S.MESSAGE_SCHEMA)
    for table in ("eth_messages", "btc_messages"):
        if files:
            empty.write.parquet(f"{folder}/{table}.parquet")
        else:
            os.makedirs(f"{folder}/{table}.parquet")
    for table in ("eth_history", "btc_history", "rule_thresholds"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    as_of = dt.datetime(2024, 7, 3)
    for job in (W.detect_stream, W.alert_latency, W.run_detector, W.learned_custom_rules):
        assert job(spark, folder, as_of).count() == 0
    for job in (W.supplied_thresholds_stream, W.ingest_stream, W.dedup_messages_stream):
        assert job(spark, folder).count() == 0
    assert W.refresh_thresholds(spark, folder, as_of).count() == 3


def test_learned_rules_of_the_caller_beside_the_built_in_ones(spark, sf001):
    """The caller's rules against the row-at-a-time rules; the built-in alerts stay as they are."""
    as_of = dt.datetime(2024, 7, 3)
    own = {"ethereum_anomalous_gas_limit": (S.ETHEREUM, lambda tx: tx["gas"], 4_000_000), "bitcoin_anomalous_fee": (S.BITCOIN, lambda tx: tx["fee"], 10**8)}
    expected = brute.alerts(spark, sf001, as_of, rules=brute.RULES | own)
    assert len({r[2] for r in expected}) == 5
    assert Counter(tuple(r) for r in W.learned_custom_rules(spark, sf001, as_of).collect()) == Counter(expected)
