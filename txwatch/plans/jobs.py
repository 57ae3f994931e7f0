"""Batch jobs: the detector over bounded message tables, with all of its outputs.

A run writes, under one output folder:

* ``thresholds/`` -- the threshold snapshot it checked against, keyed by ``as_of``;
* ``alert_rows/`` -- alert rows (chain, item_id, type, hash, event_time, message);
* ``alerts/`` -- the alert texts alone, one text record each (the published stream);
* ``audit/`` -- one ``'Message: ' + text`` line per alert;
* ``rejects/`` -- rejected messages of both chains, with their reasons;
* ``transactions_<chain>/`` -- accepted messages as typed tables (ingest runs).

Every table is written per batch id and overwritten on a rerun of that batch,
so a retried or repeated run leaves the same records. The classified messages
of a chain are persisted once and feed both the alert and the reject writes, so
each payload is parsed once per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH
from txwatch.plans import detect as D
from txwatch.plans import snapshot as SN
from txwatch.plans.ingest import ingest
from txwatch.operators.validate import Dispositions
from txwatch.sources import sinks


@dataclass(frozen=True)
class Outputs:
    """Paths of the tables a run writes under one root folder; alert texts may have a folder of their own."""

    root: str
    destination: str | None = None

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def thresholds(self) -> str:
        return self.table("thresholds")

    @property
    def alert_rows(self) -> str:
        return self.table("alert_rows")

    @property
    def alerts(self) -> str:
        return self.destination or self.table("alerts")

    @property
    def audit(self) -> str:
        return self.table("audit")

    @property
    def rejects(self) -> str:
        return self.table("rejects")

    @property
    def dispositions(self) -> str:
        return self.table("dispositions")

    @property
    def messages(self) -> str:
        return self.table("messages")

    @property
    def seen(self) -> str:
        return self.table("seen_ids")

    @property
    def replaced(self) -> str:
        return self.table("replaced")

    @property
    def delivered(self) -> str:
        return self.table("delivered")

    @property
    def checkpoint(self) -> str:
        return self.table("checkpoint")

    def transactions(self, chain: str) -> str:
        return self.table(f"transactions_{chain}")


def write_outputs(
    spark: SparkSession, out: Outputs, batch_id, alerts: Sequence[DataFrame], rejects: Sequence[DataFrame], sent: DataFrame | None = None
) -> DataFrame:
    """Write one batch's rejects and alert rows, then its published texts and audit lines.

    The texts and audit lines are written from the alert rows as stored, so the
    three always agree. Alerts of ``sent`` (``chain, item_id, message``) have been
    published before and are not published again. Returns the published alert rows.
    """
    sinks.write_batch(D.union_alerts(*rejects), out.rejects, batch_id)
    rows = D.union_alerts(*alerts) if alerts else spark.createDataFrame([], S.ALERT_SCHEMA)
    sinks.write_batch(rows, out.alert_rows, batch_id)
    written = spark.read.parquet(sinks.batch_path(out.alert_rows, batch_id)).select(*S.ALERT_COLUMNS)
    if sent is not None:
        written = written.join(sent, ["chain", "item_id", "message"], "left_anti").select(*S.ALERT_COLUMNS)
    sinks.write_alerts(written, out.alerts, batch_id)
    sinks.alert_audit(written, out.audit, batch_id)
    return written


def stored(d: Dispositions, out: Outputs, batch_id) -> Dispositions:
    """Write a chain's classified messages once; its alerts, rejects and typed table are read from there."""
    path = sinks.batch_path(out.table(f"classified_{d.chain}"), batch_id)
    d.classified.write.mode("overwrite").parquet(path)
    return Dispositions(d.chain, d.classified.sparkSession.read.parquet(path))


def chain_rejects(d, chain_rules: Sequence[R.Rule]) -> DataFrame:
    """A chain's rejects, with gas-cost overflows when the gas rule is among its rules."""
    if any(r is R.ETHEREUM_GAS_COST for r in chain_rules):
        return d.rejects.unionByName(D.overflow_rejects(d))
    return d.rejects


def detect_and_write(
    spark: SparkSession,
    messages: dict[str, DataFrame],
    thresholds: DataFrame,
    out: Outputs,
    batch_id,
    rules: Sequence[R.Rule] | None = None,
    write_tables: bool = False,
) -> DataFrame:
    """Validate the messages of each chain and check them against one threshold per rule; write every output.

    Each chain's classified messages are written once and feed its alerts,
    rejects and (optionally) typed table. Returns the alert rows as written.
    """
    alert_parts, reject_parts = [], []
    for chain, m in messages.items():
        d = stored(ingest(m, chain), out, batch_id)
        chain_rules = [r for r in (rules or R.BUILT_IN_RULES) if r.chain == chain]
        if chain_rules:
            alert_parts.append(D.detect_accepted(d.accepted, chain, thresholds, chain_rules))
        reject_parts.append(chain_rejects(d, chain_rules))
        if write_tables:
            sinks.write_batch(d.accepted.drop("chain"), out.transactions(chain), batch_id)
    return write_outputs(spark, out, batch_id, alert_parts, reject_parts)


def run_detect_batch(
    spark: SparkSession,
    messages: dict[str, DataFrame],
    eth_history: DataFrame,
    btc_history: DataFrame,
    out_root: str,
    as_of,
    k: int = TH.DEFAULT_K,
    period_in_days: int = TH.DEFAULT_P,
    batch_id=None,
    month_lookback_days: int | None = None,
) -> DataFrame:
    """The detector over bounded messages: learn thresholds at ``as_of``, flag, publish, audit."""
    out = Outputs(out_root)
    batch_id = batch_id if batch_id is not None else SN.snapshot_key(as_of)
    SN.append_snapshot(
        SN.threshold_snapshot(eth_history, btc_history, as_of, k, period_in_days, month_lookback_days), out.thresholds, as_of
    )
    thresholds = SN.read_snapshots(spark, out.thresholds).where(F.col("as_of") == F.lit(TH.to_utc(as_of)))
    chains = {c: m for c, m in messages.items()}
    return detect_and_write(spark, chains, thresholds, out, batch_id)


def recover_stale_alerts(
    spark: SparkSession,
    messages: dict[str, DataFrame],
    thresholds: DataFrame,
    out: Outputs,
    batch_id,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
) -> DataFrame:
    """Raise the alerts of messages that were rejected as stale, and publish those that no earlier recovery has.

    Returns all of them, with ``publish_time``, as stored under ``batch_id`` in the table
    ``recovered``. An alert is known by its chain, message id and text, so runs for other
    instants, or over more messages, add only what is new to the destination.
    """
    parts = []
    for chain, m in messages.items():
        late = Dispositions(chain, ingest(m, chain).classified.where(F.col("status") == S.STALE).withColumn("status", F.lit(S.ACCEPTED)))
        parts.append(D.detect_accepted(late.accepted, chain, thresholds, [r for r in rules if r.chain == chain], also=["publish_time"]))
    path, key = out.table("recovered"), f"recovered-{batch_id}"
    sinks.write_batch(D.union_alerts(*parts), path, key)
    found = spark.read.parquet(sinks.batch_path(path, key))
    # Batches are named by instant; a rerun of one publishes the same texts into the same folder.
    others = spark.read.parquet(path).where(F.col("batch_id") != key).select(*[F.col(c).alias(f"_{c}") for c in ("chain", "item_id", "message")])
    known = F.col("chain").eqNullSafe(F.col("_chain")) & F.col("item_id").eqNullSafe(F.col("_item_id")) & (F.col("message") == F.col("_message"))
    sent = found.join(others, known, "left_anti")
    sinks.write_alerts(sent, out.alerts, key)
    sinks.alert_audit(sent, out.audit, key)
    return found


def run_detect_by_event_day(
    spark: SparkSession,
    messages: dict[str, DataFrame],
    histories: dict[str, DataFrame],
    out_root: str,
    k: int = TH.DEFAULT_K,
    period_in_days: int = TH.DEFAULT_P,
    batch_id=0,
) -> DataFrame:
    """Event-day detection with its outputs: alert rows and texts, audit lines and rejects."""
    out = Outputs(out_root)
    alert_parts, reject_parts = [], []
    for chain, m in messages.items():
        d = stored(ingest(m, chain), out, batch_id)
        alerts, _ = D.event_day_alerts(spark, d.accepted, chain, histories[chain], k, period_in_days)
        alert_parts.append(alerts)
        reject_parts.append(chain_rejects(d, R.chain_rules(chain)))
    return write_outputs(spark, out, batch_id, alert_parts, reject_parts)


def run_ingest(spark: SparkSession, messages: dict[str, DataFrame], out_root: str, batch_id=0) -> dict[str, DataFrame]:
    """Land messages as typed tables per chain plus one rejects table; returns the written tables."""
    out = Outputs(out_root)
    rejects = []
    for chain, m in messages.items():
        d = stored(ingest(m, chain), out, batch_id)
        sinks.write_batch(d.accepted.drop("chain"), out.transactions(chain), batch_id)
        rejects.append(d.rejects)
    sinks.write_batch(D.union_alerts(*rejects), out.rejects, batch_id)
    tables = {chain: sinks.read_table(spark, out.transactions(chain)) for chain in messages}
    tables["rejects"] = sinks.read_table(spark, out.rejects)
    return tables


def run_threshold_snapshot(
    spark: SparkSession,
    eth_history: DataFrame,
    btc_history: DataFrame,
    table_path: str,
    as_of,
    k: int = TH.DEFAULT_K,
    period_in_days: int = TH.DEFAULT_P,
) -> DataFrame:
    """Append the thresholds at ``as_of`` to the threshold table; returns that snapshot as stored."""
    SN.append_snapshot(SN.threshold_snapshot(eth_history, btc_history, as_of, k, period_in_days), table_path, as_of)
    return SN.read_snapshots(spark, table_path).where(F.col("as_of") == F.lit(TH.to_utc(as_of))).select(*SN.SNAPSHOT_COLUMNS)
