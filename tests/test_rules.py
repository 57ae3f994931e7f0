"""Rule queries against a row-at-a-time Python statement: thresholds from the rule table, envelopes, union."""

from decimal import Decimal

import pytest

from brute_ingest import classify, dedup
from conftest import data_dir
from txwatch import schemas as S
from txwatch import warehouse as W

TABLES = {S.ETHEREUM: "eth_messages", S.BITCOIN: "btc_messages"}


def _accepted(spark, folder, chain):
    rows = [r.asDict() for r in spark.read.parquet(str(data_dir() / folder / f"{TABLES[chain]}.parquet")).collect()]
    out = []
    for r in dedup(rows):
        status, _, typed = classify(chain, r["payload"], r["publish_time"])
        if status == S.ACCEPTED:
            out.append((r["item_id"], typed))
    return out


def _rule_table(spark, folder):
    return {r.type: r for r in spark.read.parquet(str(data_dir() / folder / "rule_thresholds.parquet")).collect()}


def _gas_cost(tx):
    if tx["gas_price"] is None or tx["receipt_gas_used"] is None:
        return None
    product = tx["gas_price"] * tx["receipt_gas_used"]
    return product if abs(product) < 10**38 else None


def _expected_envelopes(spark, folder):
    rules = _rule_table(spark, folder)
    out = []
    for item_id, tx in _accepted(spark, folder, S.ETHEREUM):
        v = rules["ethereum_anomalous_value"]
        if tx["value"] is not None and tx["value"] >= v.threshold:
            out.append(("ethereum", "ethereum_anomalous_value", item_id, tx["hash"], None, v))
        g = rules["ethereum_anomalous_gas_cost"]
        cost = _gas_cost(tx)
        if cost is not None and cost >= g.threshold:
            out.append(("ethereum", "ethereum_anomalous_gas_cost", item_id, tx["hash"], cost, g))
    for item_id, tx in _accepted(spark, folder, S.BITCOIN):
        b = rules["bitcoin_anomalous_value"]
        if tx["input_value"] is not None and tx["input_value"] >= b.threshold:
            out.append(("bitcoin", "bitcoin_anomalous_value", item_id, tx["hash"], None, b))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplied_thresholds_union_and_envelopes(spark, folder):
    warehouse = str(data_dir() / folder)
    expected = _expected_envelopes(spark, folder)
    assert expected

    got = sorted(((r.chain, r.type, r.item_id, r.hash) for r in W.union_alerts(spark, warehouse).collect()), key=repr)
    assert got == sorted(((c, t, i, h) for c, t, i, h, _, _ in expected), key=repr)

    got = sorted(((r.chain, r.type, r.item_id, r.hash) for r in W.supplied_thresholds(spark, warehouse).collect()), key=repr)
    assert got == sorted(((c, t, i, h) for c, t, i, h, _, _ in expected), key=repr)

    env = sorted(
        (tuple(r) for r in W.alert_envelope(spark, warehouse).collect()), key=repr
    )
    want = sorted(
        ((t, h, None if g is None else Decimal(g), row.period_in_days, row.number_of_transactions_above_threshold)
         for _, t, _, h, g, row in expected),
        key=repr,
    )
    assert env == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_custom_gas_limit_rule(spark, folder):
    warehouse = str(data_dir() / folder)
    rule = _rule_table(spark, folder)["ethereum_anomalous_gas_limit"]
    want = [
        (item_id, tx["hash"])
        for item_id, tx in _accepted(spark, folder, S.ETHEREUM)
        if tx["gas"] is not None and tx["gas"] >= rule.threshold
    ]
    rows = W.custom_rule(spark, warehouse).collect()
    assert sorted(((r.item_id, r.hash) for r in rows), key=repr) == sorted(want, key=repr)
    assert all(r.type == "ethereum_anomalous_gas_limit" and r.message.startswith('{"type":"ethereum_anomalous_gas_limit","transaction":{') for r in rows)
    assert all(r.message.endswith(',"period_in_days":%d,"number_of_transactions_above_threshold":%d}' % (
        rule.period_in_days, rule.number_of_transactions_above_threshold)) for r in rows)


def test_fixed_threshold_filters(spark, sf001):
    eth = _accepted(spark, "sf0.01", S.ETHEREUM)
    btc = _accepted(spark, "sf0.01", S.BITCOIN)
    def same(got, want):
        assert sorted(got, key=repr) == sorted(want, key=repr)

    same(
        [(r.item_id, r.value) for r in W.ethereum_value_alerts(spark, sf001).collect()],
        [(i, t["value"]) for i, t in eth if t["value"] is not None and t["value"] >= 10**18],
    )
    same(
        [(r.item_id, r.gas_cost) for r in W.ethereum_gas_cost_alerts(spark, sf001).collect()],
        [(i, Decimal(_gas_cost(t))) for i, t in eth if _gas_cost(t) is not None and _gas_cost(t) >= 26 * 10**14],
    )
    same(
        [(r.item_id, r.input_value) for r in W.bitcoin_value_alerts(spark, sf001).collect()],
        [(i, t["input_value"]) for i, t in btc if t["input_value"] is not None and t["input_value"] >= 1_400_000],
    )
