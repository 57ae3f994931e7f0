"""Detection: flag accepted transactions whose metric reaches their rule's threshold.

Thresholds arrive as a small frame with one row per rule type (``type,
threshold, period_in_days, number_of_transactions_above_threshold``): learned
from history at one instant (``learned_thresholds``), supplied by the caller, or
one per rule and day (``detect_by_event_day``).

For one threshold per rule, the frame is folded into a single row by a global
aggregate and read as a scalar subquery, computed once and inlined as a
constant; the transaction side is never joined or shuffled for it. Each
accepted row then yields zero or more alerts through one ``explode`` over the
rules of its chain, and only rows that alert are encoded to JSON.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.functions.encode import alert_message
from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH
from txwatch.operators.joins import join_small
from txwatch.operators.validate import Dispositions
from txwatch.plans.ingest import ingest


@dataclass
class Detection:
    """Alert rows, the rejects of the same run, and the thresholds used."""

    alerts: DataFrame
    rejects: DataFrame
    thresholds: DataFrame


def learned_thresholds(
    eth_history: DataFrame | None,
    btc_history: DataFrame | None,
    as_of,
    k: int = TH.DEFAULT_K,
    period_in_days: int = TH.DEFAULT_P,
    month_lookback_days: int | None = None,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
) -> DataFrame:
    """One row per rule: its threshold learned from its chain's history at ``as_of``."""
    frames = []
    for chain, hist in ((S.ETHEREUM, eth_history), (S.BITCOIN, btc_history)):
        own = [r for r in rules if r.chain == chain]
        if hist is None or not own:
            continue
        if len(own) == 1:
            frames.append(TH.rule_threshold(hist, own[0], as_of, k, period_in_days, month_lookback_days))
            continue
        # One scan of the history serves all of its rules.
        frames.append(TH.rule_thresholds(hist, own, as_of, k, period_in_days, month_lookback_days))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def one_row(thresholds: DataFrame, rules: Sequence[R.Rule]) -> DataFrame:
    """Fold per-rule rows into one row of columns ``t{i}, p{i}, k{i}`` (a global aggregate: one row).

    A rule without a threshold fails the job, as it would otherwise never alert.
    """
    aggs = []
    for i, rule in enumerate(rules):
        hit = F.col("type") == F.lit(rule.type)
        aggs += [
            F.coalesce(F.max(F.when(hit, F.col("threshold"))), F.raise_error(F.lit(f"no threshold for {rule.type}")).cast(S.AMOUNT)).alias(f"t{i}"),
            F.max(F.when(hit, F.col("period_in_days"))).alias(f"p{i}"),
            F.max(F.when(hit, F.col("number_of_transactions_above_threshold"))).alias(f"k{i}"),
        ]
    return thresholds.agg(*aggs)


def _alert_rows(
    df: DataFrame, chain: str, rules: Sequence[R.Rule], cols: list[tuple[Column, Column, Column]], also: Sequence[str] = ()
) -> DataFrame:
    """Zero or more alert rows per transaction: one per rule whose condition holds.

    ``cols`` gives, per rule, the threshold, P and k columns available on ``df``;
    ``also`` names further columns of ``df`` to keep.
    """
    hits = [
        F.when(
            R.at_or_above(rule, t),
            F.struct(F.lit(rule.type).alias("type"), alert_message(rule, chain, p, k).alias("message")),
        )
        for rule, (t, p, k) in zip(rules, cols)
    ]
    return df.select(
        F.lit(chain).alias("chain"),
        "item_id",
        "hash",
        "event_time",
        *also,
        F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("_a"),
    ).select("chain", "item_id", F.col("_a.type").alias("type"), "hash", "event_time", F.col("_a.message").alias("message"), *also)


def detect_accepted(
    accepted: DataFrame, chain: str, thresholds: DataFrame, rules: Sequence[R.Rule] | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Alerts of accepted transactions of a chain against one threshold per rule, with the columns ``also`` kept."""
    rules = [r for r in (rules or R.BUILT_IN_RULES) if r.chain == chain]
    row = one_row(thresholds, rules)
    joined = R.attach_threshold(accepted, row)
    cols = [(F.col(f"t{i}"), F.col(f"p{i}"), F.col(f"k{i}")) for i in range(len(rules))]
    return _alert_rows(joined, chain, rules, cols, also)


def overflow_rejects(d: Dispositions) -> DataFrame:
    """Accepted Ethereum messages whose gas cost needs more than 38 digits, as rejects.

    The value rule still applies to them; only the gas rule cannot.
    """
    return d.classified.where(
        (F.col("status") == S.ACCEPTED)
        & R.gas_cost_overflows(F.col("tx.gas_price"), F.col("tx.receipt_gas_used"))
    ).select("chain", "item_id", "publish_time", "payload", F.lit(S.GAS_COST_OVERFLOW).alias("reason"))


def detect_chain(messages: DataFrame, chain: str, thresholds: DataFrame, rules: Sequence[R.Rule] | None = None) -> Detection:
    """Deduplicate, validate and check the messages of one chain."""
    d = ingest(messages, chain)
    alerts = detect_accepted(d.accepted, chain, thresholds, rules)
    rejects = d.rejects
    if chain == S.ETHEREUM and any(r is R.ETHEREUM_GAS_COST for r in (rules or R.BUILT_IN_RULES)):
        rejects = rejects.unionByName(overflow_rejects(d))
    return Detection(alerts, rejects, thresholds)


def detect(
    messages: dict[str, DataFrame],
    thresholds: DataFrame,
    rules: Sequence[R.Rule] | None = None,
) -> Detection:
    """Both chains: alerts of each chain, unioned with no deduplication (a multiset)."""
    parts = [detect_chain(m, chain, thresholds, rules) for chain, m in messages.items()]
    alerts, rejects = parts[0].alerts, parts[0].rejects
    for p in parts[1:]:
        alerts = alerts.unionByName(p.alerts)
        rejects = rejects.unionByName(p.rejects)
    return Detection(alerts, rejects, thresholds)


def supplied(spark: SparkSession, rule_table: DataFrame, types: Sequence[str]) -> DataFrame:
    """Rows of a caller's rule table for the given alert types (other types ignored)."""
    return rule_table.where(F.col("type").isin(list(types))).select(
        "type",
        F.col("threshold").cast(S.AMOUNT).alias("threshold"),
        F.col("period_in_days").cast("int").alias("period_in_days"),
        F.col("number_of_transactions_above_threshold").cast("int").alias("number_of_transactions_above_threshold"),
    )


def union_alerts(*alerts: DataFrame) -> DataFrame:
    """UNION ALL of alert frames: every row kept, no order."""
    out = alerts[0]
    for a in alerts[1:]:
        out = out.unionByName(a)
    return out


def event_day_alerts(
    spark: SparkSession,
    accepted: DataFrame,
    chain: str,
    history: DataFrame,
    k: int = TH.DEFAULT_K,
    period_in_days: int = TH.DEFAULT_P,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Alerts of accepted transactions of one chain against the threshold of each one's event day.

    Returns the alerts and the per-day thresholds used.
    """
    chain_rules = [r for r in rules if r.chain == chain]
    rows = accepted.withColumn("day", TH.utc_day(F.col("event_time")))
    # Past the last history day plus P - 1, and before the first, every window is empty.
    daily = TH.replay_daily(spark, history, chain_rules, k, period_in_days, days_after=period_in_days - 1, keep_unknown=True)
    folded = daily.groupBy("day").agg(
        *[F.max(F.when(F.col("type") == r.type, F.col("threshold"))).alias(f"t{i}") for i, r in enumerate(chain_rules)], F.lit(True).alias("replayed")
    )
    joined = join_small(rows, folded, "day", "left")

    def threshold(i: int, rule: R.Rule) -> Column:
        # Only a message that needs an unknown threshold fails the job.
        unknown = F.raise_error(F.lit(TH.NULL_IN_TOP_K)).cast(S.AMOUNT)
        return F.when(F.col("replayed").isNull(), F.lit(rule.default).cast(S.AMOUNT)).otherwise(F.coalesce(F.col(f"t{i}"), unknown))

    cols = [(threshold(i, r), F.lit(period_in_days), F.lit(k)) for i, r in enumerate(chain_rules)]
    return _alert_rows(joined, chain, chain_rules, cols), daily


def detect_by_event_day(
    spark: SparkSession,
    messages: dict[str, DataFrame],
    histories: dict[str, DataFrame],
    k: int = TH.DEFAULT_K,
    period_in_days: int = TH.DEFAULT_P,
    rules: Sequence[R.Rule] = R.BUILT_IN_RULES,
) -> Detection:
    """Check each accepted message against the threshold of its own event-time UTC day.

    Thresholds come from the daily replay over the history days (and the P - 1
    days after them), so the result does not depend on when the job runs. The
    per-day threshold table has one row per day of that span; it is
    materialized and broadcast behind a row-count check (``joins.join_small``),
    so messages are not shuffled by day.
    """
    alert_parts, reject_parts, threshold_parts = [], [], []
    for chain, m in messages.items():
        d = ingest(m, chain)
        alerts, daily = event_day_alerts(spark, d.accepted, chain, histories[chain], k, period_in_days, rules)
        alert_parts.append(alerts)
        threshold_parts.append(daily)
        rejects = d.rejects
        if chain == S.ETHEREUM and R.ETHEREUM_GAS_COST in rules:
            rejects = rejects.unionByName(overflow_rejects(d))
        reject_parts.append(rejects)
    return Detection(union_alerts(*alert_parts), union_alerts(*reject_parts), union_alerts(*threshold_parts))
