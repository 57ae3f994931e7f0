"""Growing and cleaning history, recovered alerts and the alert table against row-at-a-time statements."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

import brute_detect as brute
from txwatch import schemas as S
from txwatch import warehouse as W
from txwatch.functions.decode import alert_table
from txwatch.plans.jobs import Outputs
from txwatch.sources import sinks

AS_OF = dt.datetime(2024, 7, 3)
EPOCH = dt.datetime(1970, 1, 1)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def expected_additions(spark, folder):
    out = Counter()
    for chain, (_, table) in brute.TABLES.items():
        known, first = {r["hash"] for r in brute.read(spark, folder, table)}, {}
        for row, status, _, tx in brute.dispositions(spark, folder, chain):
            usable = status in (S.ACCEPTED, S.STALE) and tx["hash"] is not None and tx["hash"] not in known
            if usable and tx["block_timestamp"] is not None and 0 <= tx["block_timestamp"] <= S.MAX_EPOCH_SECONDS:
                order = (row["publish_time"] or dt.datetime.max, row["payload"])
                if tx["hash"] not in first or order < first[tx["hash"]][0]:
                    first[tx["hash"]] = order, tx
        for _, tx in first.values():
            eth = [tx["value"], tx["gas_price"], tx["receipt_gas_used"], None] if chain == S.ETHEREUM else [None, None, None, tx["input_value"]]
            out[chain, tx["hash"], EPOCH + dt.timedelta(seconds=tx["block_timestamp"]), *eth] += 1
    return out


def test_history_grows_by_each_new_transaction_once(spark, sf001, scratch):
    added = W.update_history(spark, sf001, scratch)
    expected = expected_additions(spark, sf001)
    assert rows(added) == expected and len({r[0] for r in expected}) == 2
    for chain, (_, table) in brute.TABLES.items():
        before, after = spark.read.parquet(f"{sf001}/{table}.parquet"), spark.read.parquet(f"{scratch}/{table}.parquet")
        assert after.schema == before.schema
        assert after.count() == before.count() + sum(n for r, n in expected.items() if r[0] == chain)
        assert before.exceptAll(after).count() == 0
    months = spark.read.parquet(f"{scratch}/btc_history.parquet").selectExpr("block_timestamp_month = trunc(block_timestamp, 'month') ok").distinct()
    assert [r.ok for r in months.collect()] == [True]
    assert W.update_history(spark, sf001, scratch).count() == 0
    # Thresholds go on learning from the new rows.
    later = dt.datetime(2024, 7, 8)
    for table, metric in (("eth_history", "value"), ("btc_history", "input_value")):
        chain = S.ETHEREUM if metric == "value" else S.BITCOIN
        default = 10**21 if metric == "value" else 10**12
        job = W.ethereum_value_threshold if metric == "value" else W.bitcoin_value_threshold
        assert job(spark, scratch, later).first().threshold == brute.threshold(brute.read(spark, scratch, table), chain, lambda r: r[metric], default, later)


def test_cleaned_histories(spark, sf001, scratch):
    got = W.clean_history(spark, sf001, scratch).collect()
    assert [list(r.asDict()) for r in got[:1]] == [["chain", *brute_columns(), "copies"]]
    total = 0
    for chain, (_, table) in brute.TABLES.items():
        before = brute.read(spark, sf001, table)
        copies = Counter(r["hash"] for r in before)
        own = {r.hash: r for r in got if r.chain == chain}
        assert {h: r.copies for h, r in own.items()} == copies and max(copies.values()) > 1
        for r in before:
            assert all(own[r["hash"]][c] == r.get(c) for c in brute_columns())
        total += len(own)
        assert spark.read.parquet(f"{scratch}/{table}.parquet").schema == spark.read.parquet(f"{sf001}/{table}.parquet").schema
    assert len(got) == total
    again = W.clean_history(spark, scratch, f"{scratch}/again").collect()
    assert Counter(tuple(r)[:-1] for r in again) == Counter(tuple(r)[:-1] for r in got) and {r.copies for r in again} == {1}


def brute_columns():
    return ["hash", "block_timestamp", "value", "gas_price", "receipt_gas_used", "input_value"]


def test_recovered_alerts_are_those_of_stale_messages_and_published_once(spark, sf001, scratch):
    expected = Counter(brute.alerts(spark, sf001, AS_OF, status=S.STALE))
    found = W.recover_stale_alerts(spark, sf001, AS_OF, scratch)
    assert expected and rows(found.drop("publish_time")) == expected
    texts = Counter(r.message for r in sinks.read_alert_texts(spark, Outputs(scratch).alerts).collect())
    assert texts == sum((Counter({r[-1]: n}) for r, n in expected.items()), Counter())
    # The window of one hour later holds the same days, so it has no alert of its own.
    for as_of in (AS_OF, AS_OF + dt.timedelta(hours=1)):
        W.recover_stale_alerts(spark, sf001, as_of, scratch)
        published = Counter(r.message for r in sinks.read_alert_texts(spark, Outputs(scratch).alerts).collect())
        new = Counter(r[-1] for r in brute.alerts(spark, sf001, as_of, status=S.STALE)) - texts
        assert published == texts + new


def test_alert_table_holds_each_text_once(spark, sf001):
    texts = Counter(r[-1] for r in brute.alerts(spark, sf001, AS_OF))
    got = {r.message: r for r in W.alert_table(spark, sf001, AS_OF).collect()}
    assert {m: r.copies for m, r in got.items()} == texts
    for message, r in got.items():
        alert = json.loads(message)
        tx = alert["transaction"]
        metric = {"ethereum_anomalous_value": tx.get("value"), "ethereum_anomalous_gas_cost": alert.get("gas_cost"), "bitcoin_anomalous_value": tx.get("input_value")}
        assert (r.type, r.hash, r.block_timestamp, r.metric) == (alert["type"], tx["hash"], tx["block_timestamp"], metric[alert["type"]])
        assert (r.period_in_days, r.number_of_transactions_above_threshold) == (7, 2)


@pytest.mark.parametrize("amount", [10**38 - 1, 9007199254740993, None])
def test_alert_table_keeps_every_digit(spark, amount):
    text = json.dumps({"type": "bitcoin_anomalous_value", "transaction": {"hash": None, "input_value": amount}, "period_in_days": 7})
    r = alert_table(spark.createDataFrame([(text,)] * 3, "message string")).first()
    assert (r.metric, r.copies, r.hash) == (None if amount is None else Decimal(amount), 3, None)
