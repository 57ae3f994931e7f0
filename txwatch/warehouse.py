"""Every job of the detector as a function of a warehouse folder.

A warehouse folder holds the detector's tables as Parquet: ``eth_history``,
``btc_history`` (past transactions), ``eth_messages``, ``btc_messages`` (raw
broker messages) and ``rule_thresholds`` (caller-supplied thresholds). Each
function here reads what it needs from such a folder and returns a DataFrame;
jobs that write tables (ingest, detection, streams) write them into a new run
folder under the session's shared checkpoint folder and return what they wrote.

``as_of`` defaults to the UTC midnight that starts the day of the earliest
message, i.e. thresholds are learned from the history before the message
stream begins.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.functions.decode import alert_table as _alert_table
from txwatch.functions.encode import alert_struct, to_wire
from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH
from txwatch.operators.dedup import dedup_messages as _dedup
from txwatch.operators.validate import decode
from txwatch.plans import backfill as B
from txwatch.plans import detect as D
from txwatch.plans import ingest as I
from txwatch.plans import jobs as J
from txwatch.plans import labels as LB
from txwatch.plans import snapshot as SN
from txwatch.plans import summary as SM
from txwatch.plans import upkeep as U
from txwatch.sources import history as H
from txwatch.sources import sinks
from txwatch.sources.messages import read_messages as _read_messages
from txwatch.streaming import jobs as SJ

K = TH.DEFAULT_K
P = TH.DEFAULT_P


def table(warehouse: str, name: str) -> str:
    """Path of a warehouse table."""
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def _messages(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {
        S.ETHEREUM: _read_messages(spark, table(warehouse, "eth_messages")),
        S.BITCOIN: _read_messages(spark, table(warehouse, "btc_messages")),
    }


def _eth_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(table(warehouse, "eth_history"))


def _btc_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(table(warehouse, "btc_history"))


def default_as_of(spark: SparkSession, warehouse: str) -> dt.datetime:
    """Midnight UTC of the day of the earliest message publish time (a one-value aggregate)."""
    m = _messages(spark, warehouse)
    first = m[S.ETHEREUM].unionByName(m[S.BITCOIN]).agg(F.min(TH.utc_day(F.col("publish_time"))).alias("d")).first()["d"]
    return TH.midnight(first) if first is not None else dt.datetime.now(dt.timezone.utc)


def _as_of(spark, warehouse, as_of):
    return TH.to_utc(as_of) if as_of is not None else default_as_of(spark, warehouse)


# ---- sources and scans ------------------------------------------------------------------


def read_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Both message tables, unchanged, in the fixed message schema."""
    m = _messages(spark, warehouse)
    return m[S.ETHEREUM].unionByName(m[S.BITCOIN])


def scan_ethereum_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Threshold columns of Ethereum history (time, value, gas price, gas used), exact and unfiltered."""
    return H.scan_ethereum_history(spark, table(warehouse, "eth_history"))


def scan_bitcoin_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Threshold columns of Bitcoin history (time, month partition, input value), exact and unfiltered."""
    return H.scan_bitcoin_history(spark, table(warehouse, "btc_history"))


# ---- history windows and thresholds -----------------------------------------------------


def trailing_days(spark: SparkSession, warehouse: str, as_of=None, period_in_days: int = P) -> DataFrame:
    """Ethereum history rows inside the P-calendar-day window ending at ``as_of``."""
    h = _eth_history(spark, warehouse).select("hash", "block_timestamp", "value")
    return TH.trailing_days(h, _as_of(spark, warehouse, as_of), period_in_days)


def prune_months(spark: SparkSession, warehouse: str, as_of=None, lookback_days: int = K) -> DataFrame:
    """Bitcoin history rows on or after the month of ``date(as_of) - lookback_days`` (by the stored month)."""
    h = _btc_history(spark, warehouse).select("hash", "block_timestamp_month", "input_value")
    return TH.prune_months(h, _as_of(spark, warehouse, as_of), lookback_days)


def top_k(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """The k largest transfer values of the window, ranked; equal values take separate ranks."""
    w = TH.trailing_days(_eth_history(spark, warehouse), _as_of(spark, warehouse, as_of), period_in_days)
    return TH.top_k(w, "value", k)


def kth_largest(spark: SparkSession, warehouse: str, k: int = K) -> DataFrame:
    """The k-th largest value of all Ethereum history (10^21 wei when there is none)."""
    return TH.kth_largest(_eth_history(spark, warehouse), "value", k, Decimal(10**21))


def _threshold(spark, warehouse, rule, as_of, k, period_in_days, month_lookback_days=None) -> DataFrame:
    hist = _eth_history(spark, warehouse) if rule.chain == S.ETHEREUM else _btc_history(spark, warehouse)
    return TH.rule_threshold(hist, rule, _as_of(spark, warehouse, as_of), k, period_in_days, month_lookback_days).drop("type")


def ethereum_value_threshold(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """The learned value threshold at ``as_of``: the k-th largest value of the trailing window."""
    return _threshold(spark, warehouse, R.ETHEREUM_VALUE, as_of, k, period_in_days)


def ethereum_gas_cost_threshold(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """The learned gas-cost threshold at ``as_of``: the k-th largest gas price x gas used."""
    return _threshold(spark, warehouse, R.ETHEREUM_GAS_COST, as_of, k, period_in_days)


def bitcoin_value_threshold(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """The learned Bitcoin threshold at ``as_of`` (k-th largest input value), scan bounded by the month of ``date(as_of) - k``."""
    return _threshold(spark, warehouse, R.BITCOIN_VALUE, as_of, k, period_in_days)


def bitcoin_value_threshold_p_bound(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """The learned Bitcoin threshold with the month bound taken from ``date(as_of) - P``, as the window implies."""
    return _threshold(spark, warehouse, R.BITCOIN_VALUE, as_of, k, period_in_days, month_lookback_days=period_in_days)


def threshold_sweep(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """Each rule's threshold at ``as_of`` for a grid of ranks k and window lengths P, to tune the detector."""
    return B.threshold_sweep(spark, _eth_history(spark, warehouse), _btc_history(spark, warehouse), _as_of(spark, warehouse, as_of))


def threshold_snapshot(spark: SparkSession, warehouse: str, as_of=None, table_path: str | None = None) -> DataFrame:
    """Append the three thresholds at ``as_of`` to a threshold table; return the stored snapshot."""
    path = table_path or f"{sinks.run_dir(spark, 'thresholds')}/thresholds"
    return J.run_threshold_snapshot(
        spark, _eth_history(spark, warehouse), _btc_history(spark, warehouse), path, _as_of(spark, warehouse, as_of)
    )


def with_gas_cost(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every Ethereum history row with its exact gas cost (null when a factor is null or it overflows)."""
    return R.with_gas_cost(_eth_history(spark, warehouse).select("hash", "gas_price", "receipt_gas_used"))


def flag_recent_history(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """Ethereum history rows since ``as_of`` that reach the threshold learned before it."""
    return B.flag_recent_history(_eth_history(spark, warehouse), _as_of(spark, warehouse, as_of))


def replay_daily_thresholds(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per rule and history day, the threshold a refresh at that day's midnight would have set."""
    return B.replay_daily_thresholds(spark, _eth_history(spark, warehouse), _btc_history(spark, warehouse))


def ethereum_alert_senders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per Ethereum rule and sending address, the replay-flagged transfers, their total, first and last day."""
    return B.ethereum_alert_senders(spark, _eth_history(spark, warehouse))


def threshold_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per rule and day, the replayed threshold next to the previous day's and the change."""
    return B.threshold_changes(spark, _eth_history(spark, warehouse), _btc_history(spark, warehouse))


def replay_daily_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill: history rows that reach the threshold in force at the start of their own day."""
    return B.replay_daily_alerts(spark, _eth_history(spark, warehouse), _btc_history(spark, warehouse))


def daily_alert_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per rule and day, the day's threshold next to how many history rows it flags."""
    return B.daily_alert_counts(spark, _eth_history(spark, warehouse), _btc_history(spark, warehouse))


def large_senders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ethereum senders that move an alert-sized amount within the window, also in transfers too small to raise an alert."""
    return B.large_senders(spark, _eth_history(spark, warehouse))


def daily_top_amounts(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """The stored summary of each history day, from which thresholds follow; a rerun with the same ``out`` reads only changed days."""
    out = out or sinks.run_dir(spark, "summary")
    parts = []
    for chain, name in _HISTORY.items():
        SM.renew(spark, table(warehouse, name), R.chain_rules(chain), f"{out}/{chain}")
        parts.append(SM.read_summary(spark, f"{out}/{chain}"))
    return parts[0].unionByName(parts[1])


# ---- upkeep of history ------------------------------------------------------------------


_HISTORY = {S.ETHEREUM: "eth_history", S.BITCOIN: "btc_history"}


def update_history(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Add the messages' new transactions to both histories, each once; returns what was added.

    The histories of the folder ``out`` grow, which may be the warehouse itself; where it
    has none, or by default a new folder, they start as copies of the warehouse's.
    """
    out = out or sinks.run_dir(spark, "history")
    added = []
    for chain, messages in _messages(spark, warehouse).items():
        U.copy_table(spark, table(warehouse, _HISTORY[chain]), table(out, _HISTORY[chain]))
        added.append(U.add_transactions(spark, messages, chain, table(out, _HISTORY[chain])))
    return added[0].unionByName(added[1])


def clean_history(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Rewrite both histories into the folder ``out`` with each transaction once; returns them with their copies."""
    out = out or sinks.run_dir(spark, "clean-history")
    parts = [U.clean_history(spark, spark.read.parquet(table(warehouse, name)), chain, table(out, name)) for chain, name in _HISTORY.items()]
    return parts[0].unionByName(parts[1])


# ---- ingest -----------------------------------------------------------------------------


def dedup_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Both message tables without repeated deliveries (earliest published copy per id and chain)."""
    return _dedup(read_messages(spark, warehouse))


def assign_event_time(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every message with the event time its payload gives, by key presence."""
    return I.assign_event_time(read_messages(spark, warehouse))


def drop_stale(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages whose event time is known and no more than 12 hours before their publish time."""
    return I.drop_stale(I.assign_event_time(read_messages(spark, warehouse)))


def decode_ethereum(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every Ethereum message parsed into the typed record, with a ``malformed`` flag."""
    return decode(_messages(spark, warehouse)[S.ETHEREUM], S.ETHEREUM).drop("chain")


def decode_bitcoin(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every Bitcoin message parsed into the typed record (nested inputs and outputs), with a ``malformed`` flag."""
    return decode(_messages(spark, warehouse)[S.BITCOIN], S.BITCOIN).drop("chain")


def _ingest_run(spark, warehouse, chains=(S.ETHEREUM, S.BITCOIN)) -> dict[str, DataFrame]:
    m = _messages(spark, warehouse)
    return J.run_ingest(spark, {c: m[c] for c in chains}, sinks.run_dir(spark, "ingest"))


def ingest_ethereum(spark: SparkSession, warehouse: str) -> DataFrame:
    """Writes the typed Ethereum table and its rejects; returns the typed table."""
    return _ingest_run(spark, warehouse, (S.ETHEREUM,))[S.ETHEREUM].select(
        "item_id", "publish_time", "event_time", *S.ETHEREUM_TABLE_ORDER
    )


def ingest_bitcoin(spark: SparkSession, warehouse: str) -> DataFrame:
    """Writes the typed Bitcoin table and its rejects; returns the typed table."""
    return _ingest_run(spark, warehouse, (S.BITCOIN,))[S.BITCOIN].select(
        "item_id", "publish_time", "event_time", *S.BITCOIN_TABLE_ORDER
    )


def quarantine_bad_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Writes the typed tables and the rejects table; returns the rejects."""
    return _ingest_run(spark, warehouse)["rejects"].select("chain", "item_id", "publish_time", "payload", "reason")


def malformed_fields(spark: SparkSession, warehouse: str) -> DataFrame:
    """Monitoring: per chain and payload field, how many messages are malformed because of it."""
    m = _messages(spark, warehouse)
    return I.malformed_fields(m[S.ETHEREUM], S.ETHEREUM).unionByName(I.malformed_fields(m[S.BITCOIN], S.BITCOIN))


def reject_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Monitoring: rejected messages per chain, reason and UTC publish day."""
    m = _messages(spark, warehouse)
    rejects = I.ingest(m[S.ETHEREUM], S.ETHEREUM).rejects.unionByName(I.ingest(m[S.BITCOIN], S.BITCOIN).rejects)
    return I.reject_counts(rejects)


# ---- rules, envelopes and encoding over accepted messages --------------------------------


def _accepted(spark, warehouse, chain) -> DataFrame:
    return I.ingest(_messages(spark, warehouse)[chain], chain).accepted


def ethereum_value_alerts(spark: SparkSession, warehouse: str, threshold=Decimal(10**18)) -> DataFrame:
    """Accepted Ethereum transactions whose value reaches a fixed threshold."""
    return R.value_alerts(_accepted(spark, warehouse, S.ETHEREUM), R.ETHEREUM_VALUE, threshold).select("item_id", "hash", "value")


def ethereum_gas_cost_alerts(spark: SparkSession, warehouse: str, threshold=Decimal(26 * 10**14)) -> DataFrame:
    """Accepted Ethereum transactions whose exact gas cost reaches a fixed threshold, with that cost."""
    rows = R.with_gas_cost(_accepted(spark, warehouse, S.ETHEREUM))
    return R.value_alerts(rows, R.ETHEREUM_GAS_COST, threshold).select("item_id", "hash", "gas_cost")


def bitcoin_value_alerts(spark: SparkSession, warehouse: str, threshold=Decimal(1_400_000)) -> DataFrame:
    """Accepted Bitcoin transactions whose top-level input value reaches a fixed threshold."""
    return R.value_alerts(_accepted(spark, warehouse, S.BITCOIN), R.BITCOIN_VALUE, threshold).select("item_id", "hash", "input_value")


def attach_threshold(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """Every accepted Ethereum transaction with the value threshold learned at ``as_of``."""
    t = _threshold(spark, warehouse, R.ETHEREUM_VALUE, as_of, k, period_in_days).select("threshold")
    return R.attach_threshold(_accepted(spark, warehouse, S.ETHEREUM), t).select("item_id", "hash", "value", "threshold")


def label_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Accepted Ethereum transactions with the names of their parties, filled from history where a message has none."""
    named = LB.label_transactions(_accepted(spark, warehouse, S.ETHEREUM), _eth_history(spark, warehouse))
    return named.select("item_id", "hash", "from_address", "from_address_label", "to_address", "to_address_label")


def encode_alerts(spark: SparkSession, warehouse: str, period_in_days: int = P, k: int = K) -> DataFrame:
    """Every accepted message of both chains encoded as a value alert of its chain."""
    parts = []
    for chain, rule in ((S.ETHEREUM, R.ETHEREUM_VALUE), (S.BITCOIN, R.BITCOIN_VALUE)):
        acc = _accepted(spark, warehouse, chain)
        parts.append(acc.select("chain", "item_id", to_wire(alert_struct(rule, chain, period_in_days, k)).alias("message")))
    return parts[0].unionByName(parts[1])


def _supplied_thresholds(spark, warehouse) -> DataFrame:
    return D.supplied(spark, spark.read.parquet(table(warehouse, "rule_thresholds")), [r.type for r in R.BUILT_IN_RULES])


def alert_envelope(spark: SparkSession, warehouse: str) -> DataFrame:
    """Alert records of the supplied-threshold detector, before encoding (the threshold is not part of them)."""
    th = _supplied_thresholds(spark, warehouse)
    m = _messages(spark, warehouse)
    parts = []
    for chain in (S.ETHEREUM, S.BITCOIN):
        rules = R.chain_rules(chain)
        acc = R.attach_threshold(I.ingest(m[chain], chain).accepted, D.one_row(th, rules))
        hits = [
            F.when(
                R.at_or_above(r, F.col(f"t{i}")),
                F.struct(
                    F.lit(r.type).alias("type"),
                    (R.gas_cost() if r is R.ETHEREUM_GAS_COST else F.lit(None).cast(S.AMOUNT)).alias("gas_cost"),
                    F.col(f"p{i}").alias("period_in_days"),
                    F.col(f"k{i}").alias("number_of_transactions_above_threshold"),
                ),
            )
            for i, r in enumerate(rules)
        ]
        parts.append(
            acc.select("hash", F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("e")).select(
                "e.type", "hash", "e.gas_cost", "e.period_in_days", "e.number_of_transactions_above_threshold"
            )
        )
    return parts[0].unionByName(parts[1])


# ---- detection ----------------------------------------------------------------------------


def ethereum_detect(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """Ethereum alerts (value and gas-cost rules) against thresholds learned from history at ``as_of``.

    Writes the alerts, audit lines, rejects (with gas-cost overflows) and the threshold snapshot.
    """
    as_of = _as_of(spark, warehouse, as_of)
    return J.run_detect_batch(
        spark, {S.ETHEREUM: _messages(spark, warehouse)[S.ETHEREUM]}, _eth_history(spark, warehouse), None,
        sinks.run_dir(spark, "ethereum-detect"), as_of, k, period_in_days,
    )


def bitcoin_detect(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """Bitcoin alerts (top-level input value) against the threshold learned from history at ``as_of``.

    Writes the alerts, audit lines, rejects and the threshold snapshot.
    """
    as_of = _as_of(spark, warehouse, as_of)
    return J.run_detect_batch(
        spark, {S.BITCOIN: _messages(spark, warehouse)[S.BITCOIN]}, None, _btc_history(spark, warehouse),
        sinks.run_dir(spark, "bitcoin-detect"), as_of, k, period_in_days,
    )


def detect_alerts(spark: SparkSession, warehouse: str, as_of=None, k: int = K, period_in_days: int = P) -> DataFrame:
    """Alert rows of both chains against thresholds learned at ``as_of``, without writing anything."""
    as_of = _as_of(spark, warehouse, as_of)
    th = D.learned_thresholds(_eth_history(spark, warehouse), _btc_history(spark, warehouse), as_of, k, period_in_days)
    return D.detect(_messages(spark, warehouse), th).alerts


def detect_batch(spark: SparkSession, warehouse: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """The whole detector over bounded messages: writes alerts, audit, rejects and thresholds; returns alert rows."""
    return J.run_detect_batch(
        spark,
        _messages(spark, warehouse),
        _eth_history(spark, warehouse),
        _btc_history(spark, warehouse),
        out_root or sinks.run_dir(spark, "detect"),
        _as_of(spark, warehouse, as_of),
    )


def write_alerts(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """Runs the detector, publishes its batch a second time under the same batch id, and reads the destination back."""
    as_of = _as_of(spark, warehouse, as_of)
    root = sinks.run_dir(spark, "detect")
    rows = detect_batch(spark, warehouse, as_of, root)
    sinks.write_alerts(rows, J.Outputs(root).alerts, SN.snapshot_key(as_of))
    return sinks.read_alert_texts(spark, J.Outputs(root).alerts)


def alert_audit(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """Runs the detector and returns its audit table: ``'Message: '`` followed by each alert text."""
    root = sinks.run_dir(spark, "detect")
    detect_batch(spark, warehouse, as_of, root)
    return sinks.read_table(spark, J.Outputs(root).audit)


def recover_stale_alerts(spark: SparkSession, warehouse: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Alerts lost to an outage: those of messages that came more than 12 hours after the event, published once."""
    as_of = _as_of(spark, warehouse, as_of)
    th = D.learned_thresholds(_eth_history(spark, warehouse), _btc_history(spark, warehouse), as_of)
    out = J.Outputs(out_root or sinks.run_dir(spark, "recovery"))
    return J.recover_stale_alerts(spark, _messages(spark, warehouse), th, out, SN.snapshot_key(as_of)).select(*S.ALERT_COLUMNS, "publish_time")


def alert_table(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """Runs the detector and reads its published texts back as a table that holds each alert once."""
    root = sinks.run_dir(spark, "detect")
    detect_batch(spark, warehouse, as_of, root)
    return _alert_table(sinks.read_alert_texts(spark, J.Outputs(root).alerts))


def supplied_thresholds(spark: SparkSession, warehouse: str) -> DataFrame:
    """Alerts of both chains against the caller's rule table instead of learned thresholds."""
    return D.detect(_messages(spark, warehouse), _supplied_thresholds(spark, warehouse)).alerts


def union_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each built-in rule's alerts separately, then their union with every row kept."""
    th = _supplied_thresholds(spark, warehouse)
    m = _messages(spark, warehouse)
    per_rule = [D.detect_chain(m[r.chain], r.chain, th, [r]).alerts for r in R.BUILT_IN_RULES]
    return D.union_alerts(*per_rule).select("chain", "type", "item_id", "hash")


def custom_rule(spark: SparkSession, warehouse: str, type_name: str = "ethereum_anomalous_gas_limit") -> DataFrame:
    """A caller's rule (gas limit) with its threshold, P and k from the rule table."""
    rule = R.gas_limit_rule(type_name)
    th = D.supplied(spark, spark.read.parquet(table(warehouse, "rule_thresholds")), [rule.type])
    return D.detect_chain(_messages(spark, warehouse)[S.ETHEREUM], S.ETHEREUM, th, [rule]).alerts


def detect_by_event_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Alerts checked against the threshold of each message's own event day: repeatable whatever the run time.

    Writes the alerts, audit lines and rejects.
    """
    histories = {S.ETHEREUM: _eth_history(spark, warehouse), S.BITCOIN: _btc_history(spark, warehouse)}
    return J.run_detect_by_event_day(spark, _messages(spark, warehouse), histories, sinks.run_dir(spark, "event-day"))


# ---- streams ------------------------------------------------------------------------------


def _sources(warehouse: str, chains=(S.ETHEREUM, S.BITCOIN)) -> dict[str, str]:
    names = {S.ETHEREUM: "eth_messages", S.BITCOIN: "btc_messages"}
    # A glob, so the file source can watch a single file as well as a folder; it matches this one name only.
    return {c: f"{warehouse.rstrip('/')}/{names[c]}.parque[t]" for c in chains}


def _histories(warehouse: str) -> dict[str, str]:
    return {S.ETHEREUM: table(warehouse, "eth_history"), S.BITCOIN: table(warehouse, "btc_history")}


def _detect_stream(spark, warehouse, chains, as_of, name, out, rules=R.BUILT_IN_RULES) -> str:
    """Run the detector until its sources are drained; returns its folder. An earlier run's folder is resumed."""
    as_of = _as_of(spark, warehouse, as_of)
    root = out or sinks.run_dir(spark, name)
    q = SJ.start_detect_stream(spark, _sources(warehouse, chains), _histories(warehouse), root, clock=lambda: as_of, rules=rules)
    SJ.run_to_end(q)
    return root


def _stream_alerts(spark, root) -> DataFrame:
    return SJ.alert_rows(spark, root).select(*S.ALERT_COLUMNS)


def detect_stream(spark: SparkSession, warehouse: str, as_of=None, out: str | None = None) -> DataFrame:
    """The continuous detector run until its sources are drained, with its clock starting at ``as_of``."""
    return _stream_alerts(spark, _detect_stream(spark, warehouse, (S.ETHEREUM, S.BITCOIN), as_of, "detect-stream", out))


def ethereum_detect_stream(spark: SparkSession, warehouse: str, as_of=None, out: str | None = None) -> DataFrame:
    """The Ethereum half of the continuous detector, run until its source is drained."""
    return _stream_alerts(spark, _detect_stream(spark, warehouse, (S.ETHEREUM,), as_of, "ethereum-stream", out))


def bitcoin_detect_stream(spark: SparkSession, warehouse: str, as_of=None, out: str | None = None) -> DataFrame:
    """The Bitcoin half of the continuous detector, run until its source is drained."""
    return _stream_alerts(spark, _detect_stream(spark, warehouse, (S.BITCOIN,), as_of, "bitcoin-stream", out))


def learned_custom_rules(spark: SparkSession, warehouse: str, as_of=None, out: str | None = None, rules=(R.gas_limit_rule(), R.bitcoin_fee_rule())) -> DataFrame:
    """The continuous detector with a caller's rules beside the built-in ones, all thresholds learned from history."""
    rules = (*R.BUILT_IN_RULES, *rules)
    return _stream_alerts(spark, _detect_stream(spark, warehouse, (S.ETHEREUM, S.BITCOIN), as_of, "own-rules-stream", out, rules))


def run_detector(spark: SparkSession, warehouse: str, as_of=None, out: str | None = None, destination: str | None = None) -> DataFrame:
    """The detector as one command, until its sources are drained; returns the records found in the destination."""
    as_of = _as_of(spark, warehouse, as_of)
    root = out or sinks.run_dir(spark, "detector")
    destination = destination or f"{root}/destination"
    sources = _sources(warehouse)
    q = SJ.run_detector(spark, sources[S.ETHEREUM], sources[S.BITCOIN], destination, _histories(warehouse), root, clock=lambda: as_of)
    SJ.run_to_end(q)
    return sinks.read_alert_texts(spark, destination)


def alert_latency(spark: SparkSession, warehouse: str, as_of=None, out: str | None = None) -> DataFrame:
    """Monitoring: for each alert of the continuous detector, the delay of its publication and of its detection."""
    return SJ.alert_latency(spark, _detect_stream(spark, warehouse, (S.ETHEREUM, S.BITCOIN), as_of, "alert-latency", out))


def refresh_thresholds(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """The threshold table kept by a detector stream: each snapshot with the first batch it applies to."""
    as_of = _as_of(spark, warehouse, as_of)
    root = _detect_stream(spark, warehouse, (S.ETHEREUM, S.BITCOIN), as_of, "refresh", None)
    return SN.read_snapshots(spark, J.Outputs(root).thresholds)


def supplied_thresholds_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """The supplied-threshold detector as a stream, run until its sources are drained."""
    root = sinks.run_dir(spark, "supplied-stream")
    rule_table = spark.read.parquet(table(warehouse, "rule_thresholds"))
    SJ.run_to_end(SJ.start_supplied_stream(spark, _sources(warehouse), rule_table, root))
    return _stream_alerts(spark, root)


def ingest_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lands both streams; returns one disposition per remaining message."""
    root = sinks.run_dir(spark, "ingest-stream")
    SJ.run_to_end(SJ.start_ingest_stream(spark, _sources(warehouse), root))
    return sinks.read_current(spark, J.Outputs(root).dispositions, J.Outputs(root).replaced)


def dedup_messages_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Both message streams without repeated deliveries, as a table of messages."""
    root = sinks.run_dir(spark, "dedup-stream")
    SJ.run_to_end(SJ.start_dedup_stream(spark, _sources(warehouse), root))
    return sinks.read_current(spark, J.Outputs(root).messages, J.Outputs(root).replaced).select(*S.MESSAGE_COLUMNS)
