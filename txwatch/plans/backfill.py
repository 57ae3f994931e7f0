"""Backfill and monitoring over history: what the detector would have flagged, day by day.

``replay_daily_alerts`` checks every history row against the threshold that a
refresh at the midnight starting its own UTC day would have set. The per-day
thresholds are a small table (one row per rule and day); it is folded to one
row per day, materialized, and broadcast behind a row-count check
(``joins.join_small``), so history rows are never shuffled by day. Each history row is
then exploded only into the rules it trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH
from txwatch.operators.joins import join_small


def _fold_days(daily: DataFrame, rules: Sequence[R.Rule]) -> DataFrame:
    return daily.groupBy("day").agg(
        *[F.max(F.when(F.col("type") == r.type, F.col("threshold"))).alias(f"t{i}") for i, r in enumerate(rules)]
    )


def replay_alerts(history: DataFrame, daily: DataFrame, rules: Sequence[R.Rule], keep: Sequence[str] = ()) -> DataFrame:
    """History rows whose metric reaches their day's threshold: ``type, day, hash, metric, threshold``.

    Columns named in ``keep`` are carried along after ``hash``.
    """
    rules = list(rules)
    h = history.withColumn("day", TH.utc_day(F.col("block_timestamp")))
    joined = join_small(h, _fold_days(daily, rules), "day")
    hits = [
        F.when(
            R.at_or_above(r, F.col(f"t{i}")),
            F.struct(F.lit(r.type).alias("type"), r.metric_col().alias("metric"), F.col(f"t{i}").alias("threshold")),
        )
        for i, r in enumerate(rules)
    ]
    return joined.select("day", "hash", *keep, F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("_h")).select(
        F.col("_h.type").alias("type"), "day", "hash", *keep,
        F.col("_h.metric").alias("metric"), F.col("_h.threshold").alias("threshold"),
    )


def _history_frames(eth_history: DataFrame, btc_history: DataFrame) -> list[tuple[DataFrame, list[R.Rule]]]:
    eth = eth_history.select("hash", "block_timestamp", "value", "gas_price", "receipt_gas_used")
    btc = btc_history.select("hash", "block_timestamp", "block_timestamp_month", "input_value")
    return [
        (eth, [R.ETHEREUM_VALUE, R.ETHEREUM_GAS_COST]),
        (btc, [R.BITCOIN_VALUE]),
    ]


def replay_daily_thresholds(
    spark: SparkSession, eth_history: DataFrame, btc_history: DataFrame, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P
) -> DataFrame:
    """Per rule and history day, the threshold at that day's midnight: ``type, day, threshold``."""
    parts = [TH.replay_daily(spark, h, rules, k, period_in_days) for h, rules in _history_frames(eth_history, btc_history)]
    return parts[0].unionByName(parts[1])


def threshold_changes(
    spark: SparkSession, eth_history: DataFrame, btc_history: DataFrame, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P
) -> DataFrame:
    """Per rule and day: the day's threshold, the previous day's, and the change between them.

    A sudden jump shows when one large transfer starts or stops dominating the
    window; the window ordering runs over one row per rule and day only.
    """
    daily = replay_daily_thresholds(spark, eth_history, btc_history, k, period_in_days)
    w = Window.partitionBy("type").orderBy("day")
    previous = F.lag("threshold").over(w)
    return daily.select(
        "type",
        "day",
        "threshold",
        previous.alias("previous_threshold"),
        (F.col("threshold") - previous).cast(S.AMOUNT).alias("change"),
    )


def replay_daily_alerts(
    spark: SparkSession, eth_history: DataFrame, btc_history: DataFrame, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P
) -> DataFrame:
    """Every history row flagged against its own day's threshold, for all three rules."""
    parts = [
        replay_alerts(h, TH.replay_daily(spark, h, rules, k, period_in_days), rules)
        for h, rules in _history_frames(eth_history, btc_history)
    ]
    return parts[0].unionByName(parts[1])


def daily_alert_counts(
    spark: SparkSession, eth_history: DataFrame, btc_history: DataFrame, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P
) -> DataFrame:
    """Per rule and day: the day's threshold and how many history rows it flags (zero included)."""
    parts = []
    for h, rules in _history_frames(eth_history, btc_history):
        daily = TH.replay_daily(spark, h, rules, k, period_in_days)
        counts = replay_alerts(h, daily, rules).groupBy("type", "day").agg(F.count(F.lit(1)).alias("alerts"))
        parts.append(
            daily.join(counts, ["type", "day"], "left").select(
                "type", "day", "threshold", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")
            )
        )
    return parts[0].unionByName(parts[1])


def ethereum_alert_senders(
    spark: SparkSession, eth_history: DataFrame, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P
) -> DataFrame:
    """Per Ethereum rule and sending address: flagged history transactions, their total, first and last day.

    The flags are those of the daily replay. The aggregation combines map-side
    first, so an address that sends a large share of all rows costs one row per
    map task in the shuffle.
    """
    rules = [R.ETHEREUM_VALUE, R.ETHEREUM_GAS_COST]
    h = eth_history.select("hash", "from_address", "block_timestamp", "value", "gas_price", "receipt_gas_used")
    flagged = replay_alerts(h, TH.replay_daily(spark, h, rules, k, period_in_days), rules, keep=["from_address"])
    return flagged.groupBy("type", "from_address").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.try_sum("metric").cast(S.AMOUNT).alias("total"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def flag_recent_history(eth_history: DataFrame, as_of, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P) -> DataFrame:
    """Ethereum history rows at or after ``as_of`` whose value reaches the threshold learned before it."""
    t = TH.rule_threshold(eth_history, R.ETHEREUM_VALUE, as_of, k, period_in_days).select("threshold")
    recent = eth_history.where(F.col("block_timestamp") >= F.lit(TH.to_utc(as_of))).select("hash", "block_timestamp", "value")
    return R.attach_threshold(recent, t).where(R.at_or_above(R.ETHEREUM_VALUE, F.col("threshold")))


def threshold_sweep(
    spark: SparkSession,
    eth_history: DataFrame,
    btc_history: DataFrame,
    as_of,
    ks: Sequence[int] = (1, 2, 5, 10, 50, 100),
    periods: Sequence[int] = (1, 3, 7, 14, 30),
) -> DataFrame:
    """Each rule's threshold at ``as_of`` for every rank k and window length P of a grid.

    It is null where the single threshold would fail for a null among the top k.
    """
    parts = [TH.sweep(spark, h, rules, as_of, ks, periods) for h, rules in _history_frames(eth_history, btc_history)]
    return parts[0].unionByName(parts[1])


def large_senders(
    spark: SparkSession, eth_history: DataFrame, k: int = TH.DEFAULT_K, period_in_days: int = TH.DEFAULT_P
) -> DataFrame:
    """Per sending address and day: what it sent in the P days that end with it, where that reaches the day's threshold.

    ``split`` marks totals that no single transfer reaches. Rows of equal hash count
    once here, though not in thresholds. Sums are taken per address and day first, so the
    moving window sees one row for each day of an address, however much it sends. A
    total of more than 38 digits is null and counts as reached.
    """
    lower = F.translate("from_address", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sent = eth_history.select("hash", lower.alias("from_address"), TH.utc_day(F.col("block_timestamp")).alias("day"), F.coalesce("value", F.lit(0).cast(S.AMOUNT)).alias("value"))
    once = sent.groupBy("hash", "from_address", "day").agg(F.max("value").alias("value"))
    daily = once.groupBy("from_address", "day").agg(
        F.try_sum("value").cast(S.AMOUNT).alias("total"), F.max("value").alias("largest"), F.count_if(F.col("value") > 0).alias("transfers")
    )
    w = Window.partitionBy("from_address").orderBy(F.unix_date("day")).rangeBetween(1 - period_in_days, 0)
    # A sum skips nulls, which here stand for days that are too large to add up.
    total = F.when(~F.bool_or(F.col("total").isNull()).over(w), F.try_sum("total").over(w).cast(S.AMOUNT))
    moving = daily.select(
        "day", "from_address", F.sum("transfers").over(w).alias("transfers"), total.alias("total"), F.max("largest").over(w).alias("largest")
    )
    thresholds = TH.replay_daily(spark, eth_history, [R.ETHEREUM_VALUE], k, period_in_days).select("day", "threshold")
    reached = join_small(moving, thresholds, "day").where(F.col("total").isNull() | (F.col("total") >= F.col("threshold")))
    return reached.select("day", "from_address", "transfers", "total", "largest", "threshold", (F.col("largest") < F.col("threshold")).alias("split"))
