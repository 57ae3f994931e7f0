"""Exact wire format of alerts, on made-up transactions shaped like real chain exports."""

import json
from decimal import Decimal

from txwatch import schemas as S
from txwatch.operators import rules as R
from txwatch.plans import detect as D

# Made-up thresholds: 10^18 wei of value, 2.6 x 10^15 wei of gas cost, 1,400,000 satoshi.
THRESHOLDS = [
    ("ethereum_anomalous_value", Decimal(10**18), 7, 2),
    ("ethereum_anomalous_gas_cost", Decimal(26 * 10**14), 7, 2),
    ("bitcoin_anomalous_value", Decimal(1_400_000), 7, 2),
]


def eth_payload(hash_, value, gas_price, gas_used, **extra):
    # Made-up Ethereum transaction; key order and spacing differ from the wire format on purpose.
    tx = {
        "type": "transaction", "hash": hash_, "nonce": 7, "transaction_index": 3,
        "from_address": "0xf1", "to_address": "0xt1", "value": value, "gas": 90000,
        "gas_price": gas_price, "input": "0x", "block_number": 12,
        "receipt_cumulative_gas_used": 42000, "receipt_gas_used": gas_used,
        "receipt_contract_address": None, "receipt_root": "0xr1", "receipt_status": None,
        "block_timestamp": 1700000000, "block_hash": "0xb1",
    }
    tx.update(extra)
    return json.dumps(tx, ensure_ascii=False)


def _thresholds(spark):
    return spark.createDataFrame(THRESHOLDS, "type string, threshold decimal(38,0), period_in_days int, number_of_transactions_above_threshold int")


def _messages(spark, chain, payloads):
    rows = [(chain, f"id{i}", None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def _eth_tx(hash_, value, gas_price, gas_used, label="null"):
    return (
        '{"type":"transaction","hash":"%s","nonce":"7","value":%s,"gas":90000,"input":"0x",'
        '"transaction_index":3,"from_address":"0xf1","from_address_label":%s,"to_address":"0xt1",'
        '"to_address_label":null,"gas_price":%s,"receipt_cumulative_gas_used":42000,"receipt_gas_used":%s,'
        '"receipt_contract_address":null,"receipt_root":"0xr1","receipt_status":null,"block_number":12,'
        '"block_hash":"0xb1","block_timestamp":1700000000}' % (hash_, value, label, gas_price, gas_used)
    )


def test_ethereum_alerts_exact_text(spark):
    payloads = [
        eth_payload("0xa1", 2 * 10**20, 50_000_000_000, 21000),          # value only
        eth_payload("0xa2", 5 * 10**17, 100_000_000_000, 30000),         # gas cost only: 3 x 10^15
        eth_payload("0xa3", 10**18, 100_000_000_000, 26000),             # both, each exactly at its threshold
        eth_payload("0xa4", 10**18 - 1, 100_000_000_000, 25999),         # neither, just below both
        eth_payload("0xa5", 10**21, None, 21000, from_address_label=" Zürich  wallet "),  # value, null gas price
    ]
    got = D.detect_chain(_messages(spark, S.ETHEREUM, payloads), S.ETHEREUM, _thresholds(spark))
    texts = sorted(r.message for r in got.alerts.collect())
    tail = ',"period_in_days":7,"number_of_transactions_above_threshold":2}'
    expected = sorted([
        '{"type":"ethereum_anomalous_value","transaction":' + _eth_tx("0xa1", 2 * 10**20, 50_000_000_000, 21000) + tail,
        '{"type":"ethereum_anomalous_gas_cost","transaction":' + _eth_tx("0xa2", 5 * 10**17, 100_000_000_000, 30000)
        + ',"gas_cost":3000000000000000' + tail,
        '{"type":"ethereum_anomalous_value","transaction":' + _eth_tx("0xa3", 10**18, 100_000_000_000, 26000) + tail,
        '{"type":"ethereum_anomalous_gas_cost","transaction":' + _eth_tx("0xa3", 10**18, 100_000_000_000, 26000)
        + ',"gas_cost":2600000000000000' + tail,
        '{"type":"ethereum_anomalous_value","transaction":' + _eth_tx("0xa5", 10**21, "null", 21000, '" Zürich  wallet "') + tail,
    ])
    assert texts == expected
    assert got.rejects.count() == 0


def test_gas_cost_overflow_is_rejected_but_value_rule_applies(spark):
    huge = 10**30
    payloads = [eth_payload("0xb1", 10**21, huge, 10**9)]  # product has 40 digits
    got = D.detect_chain(_messages(spark, S.ETHEREUM, payloads), S.ETHEREUM, _thresholds(spark))
    assert [r.type for r in got.alerts.collect()] == ["ethereum_anomalous_value"]
    assert [r.reason for r in got.rejects.collect()] == [S.GAS_COST_OVERFLOW]


def btc_payload(hash_, input_value, inputs):
    # Made-up Bitcoin transaction with an undeclared top-level index and a numeric lock_time.
    return json.dumps({
        "type": "transaction", "hash": hash_, "size": 223, "virtual_size": 141, "version": 2,
        "lock_time": 800001, "block_number": 800002, "block_hash": "00b2", "block_timestamp": 1700000000,
        "is_coinbase": False, "index": 17, "inputs": inputs,
        "outputs": [{"index": 0, "script_asm": "OP_RETURN", "script_hex": "6a", "required_signatures": None,
                     "type": "nulldata", "addresses": [], "value": 0}],
        "input_count": 1, "output_count": 1, "input_value": input_value, "output_value": 10, "fee": 5,
    })


def test_bitcoin_alert_exact_text(spark):
    inp = [{"index": 0, "spent_transaction_hash": "ff01", "spent_output_index": 1, "script_asm": "a b",
            "script_hex": "47", "sequence": 4294967295, "required_signatures": 1, "type": "pubkeyhash",
            "addresses": ["1Abc"], "value": 1500000}]
    payloads = [btc_payload("c1", 1500000, inp), btc_payload("c2", 1400000, None), btc_payload("c3", 1399999, [])]
    got = D.detect_chain(_messages(spark, S.BITCOIN, payloads), S.BITCOIN, _thresholds(spark))
    texts = sorted(r.message for r in got.alerts.collect())
    out = ('"outputs":[{"index":0,"type":"nulldata","addresses":[],"value":0,"script_asm":"OP_RETURN",'
           '"script_hex":"6a","required_signatures":null}],"coinbase":false,"virtual_size":141,"lock_time":"800001",'
           '"block_number":800002,"block_hash":"00b2","block_timestamp":1700000000,"is_coinbase":false,'
           '"input_count":1,"output_count":1,"input_value":%s,"output_value":10')
    expected = sorted([
        '{"type":"bitcoin_anomalous_value","transaction":{"type":"transaction","hash":"c1","size":223,"version":2,'
        '"fee":5,"inputs":[{"index":0,"sequence":4294967295,"type":"pubkeyhash","addresses":["1Abc"],"value":1500000,'
        '"spent_transaction_hash":"ff01","spent_output_index":1,"script_asm":"a b","script_hex":"47",'
        '"required_signatures":1}],' + out % 1500000 + '},"period_in_days":7,"number_of_transactions_above_threshold":2}',
        '{"type":"bitcoin_anomalous_value","transaction":{"type":"transaction","hash":"c2","size":223,"version":2,'
        '"fee":5,"inputs":null,' + out % 1400000 + '},"period_in_days":7,"number_of_transactions_above_threshold":2}',
    ])
    assert texts == expected


def test_rules_ignore_status_and_coinbase(spark):
    payloads = [eth_payload("0xd1", 10**19, 1, 1, receipt_status=0)]
    got = D.detect_chain(_messages(spark, S.ETHEREUM, payloads), S.ETHEREUM, _thresholds(spark))
    assert got.alerts.count() == 1
    assert R.ETHEREUM_VALUE.type == "ethereum_anomalous_value"


def test_value_boundary_is_inclusive(spark):
    # Made-up thresholds of 10^21 wei for value; gas cost out of reach.
    th = spark.createDataFrame(
        [("ethereum_anomalous_value", Decimal(10**21), 7, 2), ("ethereum_anomalous_gas_cost", Decimal(10**30), 7, 2)],
        "type string, threshold decimal(38,0), period_in_days int, number_of_transactions_above_threshold int",
    )
    payloads = [eth_payload(f"0xe{i}", 10**21 + d, 1, 1) for i, d in enumerate((-1, 0, 1))]
    got = D.detect_chain(_messages(spark, S.ETHEREUM, payloads), S.ETHEREUM, th)
    assert sorted(r.hash for r in got.alerts.collect()) == ["0xe1", "0xe2"]
