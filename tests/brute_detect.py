"""A row-at-a-time Python statement of the detector, used only to check the Spark jobs."""

import datetime as dt
import json
from decimal import Decimal

from brute_ingest import classify, dedup
from txwatch import schemas as S

K, P = 2, 7
TABLES = {S.ETHEREUM: ("eth_messages", "eth_history"), S.BITCOIN: ("btc_messages", "btc_history")}


def gas_cost(tx):
    price, used = tx["gas_price"], tx["receipt_gas_used"]
    cost = None if price is None or used is None else int(price) * int(used)
    return None if cost is None or abs(cost) >= 10**38 else cost


# Per alert type: the chain, the metric of a transaction, and the threshold without history.
RULES = {
    "ethereum_anomalous_value": (S.ETHEREUM, lambda tx: tx["value"], 10**21),
    "ethereum_anomalous_gas_cost": (S.ETHEREUM, gas_cost, 10**19),
    "bitcoin_anomalous_value": (S.BITCOIN, lambda tx: tx["input_value"], 10**12),
}


def read(spark, folder, table):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def threshold(history, chain, metric, default, as_of, k=K, p=P):
    """The k-th largest metric of the P calendar days before ``as_of`` (Bitcoin: not before the month of k days ago)."""
    first, month = as_of.date() - dt.timedelta(days=p), (as_of.date() - dt.timedelta(days=k)).replace(day=1)
    window = [
        metric(r) for r in history
        if r["block_timestamp"].date() > first and r["block_timestamp"] < as_of and (chain == S.ETHEREUM or r["block_timestamp_month"] >= month)
    ]
    found = sorted((m for m in window if m is not None), reverse=True)
    assert len(found) >= k or len(found) == len(window), "null among the top k"
    return found[:k][-1] if found else default


def dispositions(spark, folder, chain):
    """Every message left after dedup, with its status, event time and typed transaction."""
    return [(r, *classify(chain, r["payload"], r["publish_time"])) for r in dedup(read(spark, folder, TABLES[chain][0]))]


def wire(value):
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, list):
        return [wire(v) for v in value]
    return {k: wire(v) for k, v in value.items()} if isinstance(value, dict) else value


def alert_text(type_name, chain, tx, k=K, p=P):
    fields = {}
    for name, _ in S.CHAIN_FIELDS[chain]:
        fields[name] = wire(tx[name])
        if name == "outputs":
            fields["coinbase"] = tx["is_coinbase"]
    extra = {"gas_cost": gas_cost(tx)} if type_name == "ethereum_anomalous_gas_cost" else {}
    alert = {"type": type_name, "transaction": fields, **extra, "period_in_days": p, "number_of_transactions_above_threshold": k}
    return json.dumps(alert, separators=(",", ":"), ensure_ascii=False)


def alerts(spark, folder, as_of, status=S.ACCEPTED, rules=RULES):
    """Every alert row for messages of one status: chain, item_id, type, hash, event_time, message."""
    out = []
    for chain, (_, table) in TABLES.items():
        history = read(spark, folder, table)
        own = {t: (m, threshold(history, c, m, d, as_of)) for t, (c, m, d) in rules.items() if c == chain}
        for row, state, event, tx in dispositions(spark, folder, chain):
            for type_name, (metric, least) in own.items():
                if state == status and metric(tx) is not None and metric(tx) >= least:
                    out.append((chain, row["item_id"], type_name, tx["hash"], event, alert_text(type_name, chain, tx)))
    return out
