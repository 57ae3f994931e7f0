"""Detection against the row-at-a-time rules: thresholds, alert texts and reject counts."""

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import pytest

import brute_detect as brute
from txwatch import schemas as S
from txwatch import warehouse as W
from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH
from txwatch.plans import detect as D

AS_OF = dt.datetime(2024, 7, 3)


@pytest.fixture(scope="module")
def expected(spark, sf001):
    return brute.alerts(spark, sf001, AS_OF)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_batch_detection(spark, sf001, expected):
    assert len({r[2] for r in expected}) == 3
    assert rows(W.detect_batch(spark, sf001, AS_OF)) == Counter(expected)
    assert rows(W.ethereum_detect(spark, sf001, AS_OF)) == Counter(r for r in expected if r[0] == S.ETHEREUM)
    assert rows(W.bitcoin_detect(spark, sf001, AS_OF)) == Counter(r for r in expected if r[0] == S.BITCOIN)


def test_attached_threshold(spark, sf001):
    history = brute.read(spark, sf001, "eth_history")
    least = brute.threshold(history, *brute.RULES["ethereum_anomalous_value"], AS_OF)
    accepted = [(r["item_id"], tx["hash"], tx["value"], least) for r, status, _, tx in brute.dispositions(spark, sf001, S.ETHEREUM) if status == S.ACCEPTED]
    assert rows(W.attach_threshold(spark, sf001, AS_OF)) == Counter(accepted)


def test_reject_counts(spark, sf001):
    counts = Counter()
    for chain in brute.TABLES:
        for row, status, _, _ in brute.dispositions(spark, sf001, chain):
            if status != S.ACCEPTED:
                counts[chain, status, row["publish_time"] and row["publish_time"].date()] += 1
    assert {tuple(r)[:3]: r.rejects for r in W.reject_counts(spark, sf001).collect()} == counts


def test_rules_do_not_change_each_others_thresholds(spark, sf001):
    """Also where they share a scan, whatever their order and month bounds."""
    fee = R.Rule("fee", S.BITCOIN, lambda: R.F.col("fee"), Decimal(10**8))
    monthly_fee = R.Rule("monthly_fee", S.BITCOIN, lambda: R.F.col("fee"), Decimal(10**8), month_column="block_timestamp_month")
    eth, btc = W._eth_history(spark, sf001), W._btc_history(spark, sf001)
    for as_of in (dt.datetime(2024, 7, 3), dt.datetime(2024, 7, 2, 12)):
        for rules in itertools.permutations([fee, R.BITCOIN_VALUE, monthly_fee]):
            got = {r.type: r.threshold for r in D.learned_thresholds(eth, btc, as_of, rules=[*rules, R.ETHEREUM_VALUE]).collect()}
            alone = {r.type: TH.rule_threshold(btc, r, as_of).first().threshold for r in rules}
            assert got == alone | {R.ETHEREUM_VALUE.type: TH.rule_threshold(eth, R.ETHEREUM_VALUE, as_of).first().threshold}
        swept = {r.type: r.threshold for r in TH.sweep(spark, btc, [fee, R.BITCOIN_VALUE], as_of, [2], [7]).collect()}
        assert swept == {t: alone[t] for t in swept}


def test_shared_scan_fails_on_a_null_among_the_top_and_gives_defaults(spark):
    schema = "block_timestamp timestamp, value decimal(38,0), gas_price decimal(38,0), receipt_gas_used long"
    at = dt.datetime(2024, 7, 2)
    rules = [R.ETHEREUM_VALUE, R.ETHEREUM_GAS_COST]
    empty = TH.rule_thresholds(spark.createDataFrame([], schema), rules, AS_OF)
    assert {r.type: int(r.threshold) for r in empty.collect()} == {r.type: int(r.default) for r in rules}
    history = spark.createDataFrame([(at, Decimal(5), None, 1), (at, Decimal(4), Decimal(1), 1)], schema)
    with pytest.raises(Exception, match="null"):
        TH.rule_thresholds(history, rules, AS_OF).collect()
    swept = {(r[0], r[1]): r.threshold for r in TH.sweep(spark, history, rules, AS_OF, [1, 2], [7]).collect()}
    assert swept == {(rules[0].type, 1): 5, (rules[0].type, 2): 4, (rules[1].type, 1): 1, (rules[1].type, 2): None}
