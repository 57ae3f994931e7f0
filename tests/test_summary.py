"""The daily summary, large senders and party names against row-at-a-time statements."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute_detect as brute
from txwatch import schemas as S
from txwatch import warehouse as W
from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH
from txwatch.plans import detect as D
from txwatch.plans import labels as LB

UTC = dt.timezone.utc


def plain_summary(spark, folder, most=100):
    days = defaultdict(list)
    for type_name, (chain, metric, _) in brute.RULES.items():
        for r in brute.read(spark, folder, brute.TABLES[chain][1]):
            day = r["block_timestamp"].date()
            days[type_name, day, r.get("block_timestamp_month") or day.replace(day=1)].append(metric(r))
    return sorted(((*key, tuple(sorted((int(m) for m in ms if m is not None), reverse=True)[:most]), ms.count(None)) for key, ms in days.items()))


def summary_rows(df):
    return sorted((r.type, r.day, r.month, tuple(int(m) for m in r.largest), r.nulls) for r in df.collect())


def test_summary_of_both_histories(spark, sf001, scratch):
    assert summary_rows(W.daily_top_amounts(spark, sf001, scratch)) == plain_summary(spark, sf001)


def test_large_senders(spark, sf001):
    history = brute.read(spark, sf001, "eth_history")
    sent = defaultdict(dict)
    for r in history:
        sent[r["from_address"].lower()][r["hash"]] = r["block_timestamp"].date(), int(r["value"] or 0)
    least = {r.day: int(r.threshold) for r in TH.replay_daily(spark, W._eth_history(spark, sf001), [R.ETHEREUM_VALUE]).collect()}
    expected = set()
    for address, rows in sent.items():
        for day in {d for d, _ in rows.values()}:
            own = [v for d, v in rows.values() if day - dt.timedelta(days=7) < d <= day]
            if sum(own) >= least[day]:
                expected.add((day, address, sum(v > 0 for v in own), sum(own), max(own), least[day], max(own) < least[day]))
    got = W.large_senders(spark, sf001).collect()
    assert {tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in got} == expected and len(got) == len(expected)
    assert expected


def test_transfers_that_add_up_are_split_ones(spark):
    """Made-up transfers: one sender reaches the threshold at once, one in parts within a week; day 1 no longer counts on day 8."""
    from txwatch.plans.backfill import large_senders

    day = lambda n: dt.datetime(2024, 7, n)
    rows = [("old1", "0xz", day(1), Decimal(100)), ("old2", "0xz", day(1), Decimal(100)), ("once", "0xa", day(7), Decimal(120))]
    rows += [(f"part{n}", "0xb", day(n), Decimal(30)) for n in (4, 5, 6, 7)] + [(f"slow{n}", "0xc", day(n), Decimal(60)) for n in (1, 8)]
    schema = "hash string, from_address string, block_timestamp timestamp, value decimal(38,0)"
    got = {(r.from_address, r.day.day): (r.total, r.split) for r in large_senders(spark, spark.createDataFrame(rows, schema)).collect()}
    assert got == {("0xa", 7): (120, False), ("0xb", 7): (120, True), ("0xc", 8): (60, False)}


def test_totals_beyond_38_digits_are_null(spark):
    from txwatch.plans.backfill import large_senders

    schema = "hash string, from_address string, block_timestamp timestamp, value decimal(38,0)"
    most, at = Decimal(10**38 - 1), dt.datetime(2024, 7, 1)
    rows = [("1", "0xA", at, most), ("2", "0xa", at, most), ("3", "0xa", at + dt.timedelta(days=2), None), ("4", "0xb", at, most), ("4", "0xb", at, most)]
    got = {(r.day.day, r.from_address): r.total for r in large_senders(spark, spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, "0xa"): None, (3, "0xa"): None, (1, "0xb"): most}


def test_parties_are_named(spark, sf001):
    uses = defaultdict(set)
    for r in brute.read(spark, sf001, "eth_history"):
        for role in ("from_address", "to_address"):
            label = (r[f"{role}_label"] or "").strip(" ")
            if r[role] is not None and label:
                uses[r[role].lower()].add((label, r["hash"]))
    names = {}
    for address, own in uses.items():
        counts = Counter(label for label, _ in own)
        names[address] = min(counts, key=lambda n: (-counts[n], n))
    expected = Counter()
    for row, status, _, tx in brute.dispositions(spark, sf001, S.ETHEREUM):
        if status == S.ACCEPTED:
            parties = [(tx[a], tx[f"{a}_label"] if tx[f"{a}_label"] is not None else names.get((tx[a] or "").lower())) for a in ("from_address", "to_address")]
            expected[(row["item_id"], tx["hash"], *parties[0], *parties[1])] += 1
    assert Counter(tuple(r) for r in W.label_transactions(spark, sf001).collect()) == expected
    # Alerts carry the names.
    accepted, history = W._accepted(spark, sf001, S.ETHEREUM), W._eth_history(spark, sf001)
    th = D.learned_thresholds(history, None, dt.datetime(2024, 7, 3))
    plain, named = (D.detect_accepted(rows, S.ETHEREUM, th) for rows in (accepted, LB.label_transactions(accepted, history)))
    assert plain.count() == named.count() and plain.where("message like '%label\":\"%'").count() < named.where("message like '%label\":\"%'").count()
