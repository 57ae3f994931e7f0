"""Detection by event day against a direct computation of each day's threshold."""

import datetime as dt

import pytest

from brute_ingest import classify, dedup
from conftest import data_dir
from txwatch import schemas as S
from txwatch import warehouse as W

UTC = dt.timezone.utc
K, P = 2, 7
DEFAULTS = {"ethereum_anomalous_value": 10**21, "ethereum_anomalous_gas_cost": 10**19, "bitcoin_anomalous_value": 10**12}


def _threshold(rows, day, rule):
    """k-th largest metric over whole days day-P+1 .. day-1 (Bitcoin also bounded by the month of day - k)."""
    lo = day - dt.timedelta(days=P - 1)
    month_floor = (day - dt.timedelta(days=K)).replace(day=1)
    window = [
        m for d, month, m in rows if lo <= d < day and (month is None or month >= month_floor)
    ]
    non_null = sorted((m for m in window if m is not None), reverse=True)
    assert len(non_null) >= K or len(non_null) == len(window), "null among the top k"
    if not non_null:
        return DEFAULTS[rule]
    return non_null[K - 1] if len(non_null) >= K else non_null[-1]


def _history(spark, folder, table, metric, month):
    out = []
    for r in spark.read.parquet(str(data_dir() / folder / f"{table}.parquet")).collect():
        out.append((r.block_timestamp.date(), getattr(r, month) if month else None, metric(r)))
    return out


def _gas(r):
    if r.gas_price is None or r.receipt_gas_used is None:
        return None
    return r.gas_price * r.receipt_gas_used


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_each_message_meets_its_event_day_threshold(spark, folder):
    eth_value = _history(spark, folder, "eth_history", lambda r: r.value, None)
    eth_gas = _history(spark, folder, "eth_history", _gas, None)
    btc = _history(spark, folder, "btc_history", lambda r: r.input_value, "block_timestamp_month")
    expected = []
    for chain, table in ((S.ETHEREUM, "eth_messages"), (S.BITCOIN, "btc_messages")):
        rows = [r.asDict() for r in spark.read.parquet(str(data_dir() / folder / f"{table}.parquet")).collect()]
        for r in dedup(rows):
            status, event, tx = classify(chain, r["payload"], r["publish_time"])
            if status != S.ACCEPTED:
                continue
            day = event.date()
            if chain == S.ETHEREUM:
                if tx["value"] is not None and tx["value"] >= _threshold(eth_value, day, "ethereum_anomalous_value"):
                    expected.append((r["item_id"], "ethereum_anomalous_value"))
                cost = None if tx["gas_price"] is None or tx["receipt_gas_used"] is None else tx["gas_price"] * tx["receipt_gas_used"]
                if cost is not None and abs(cost) < 10**38 and cost >= _threshold(eth_gas, day, "ethereum_anomalous_gas_cost"):
                    expected.append((r["item_id"], "ethereum_anomalous_gas_cost"))
            elif tx["input_value"] is not None and tx["input_value"] >= _threshold(btc, day, "bitcoin_anomalous_value"):
                expected.append((r["item_id"], "bitcoin_anomalous_value"))
    got = [(r.item_id, r.type) for r in W.detect_by_event_day(spark, str(data_dir() / folder)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert expected
