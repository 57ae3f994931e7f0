"""Thresholds learned from history: the k-th largest metric of a trailing window.

The window of ``P`` calendar days at ``as_of`` holds the rows whose UTC date is
later than ``date(as_of) - P`` and whose time is before ``as_of``: the six whole
days before as_of's date plus that day up to as_of, for P = 7. Both bounds are
written as constant timestamps, so they reach the Parquet scan as pushed
filters.

The threshold is the last row of the top ``k`` (repeats count separately), the
smallest value when fewer than ``k`` exist, and the rule's default when the
window is empty. A null among the top ``k`` (fewer than ``k`` non-null values and
at least one null) fails the job, as the detector cannot tell what the
threshold should be.

Each rule is bounded by its own month column, or not at all, whatever rules share
the scan. Four plans, one per question:

* one threshold: ``TakeOrderedAndProject`` keeps ``k`` rows per partition and
  merges ``k`` x partitions rows on one task; nothing else is shuffled;
* several rules of one history at one instant (``rule_thresholds``): one scan, the top
  ``k`` of each rule with a map-side ``WindowGroupLimit``;
* a grid of (k, P) at one instant (``sweep``): one scan of the widest window,
  top ``k_max`` per (rule, day) with a map-side ``WindowGroupLimit``, then the
  grid over those few rows;
* one threshold per day (``replay_daily``): top ``k`` per day, each day's rows
  fanned out to the ``P - 1`` days whose window contains it, top ``k`` again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S
from txwatch.operators.joins import materialize
from txwatch.operators.rules import Rule

UTC = dt.timezone.utc
DEFAULT_K = 2
DEFAULT_P = 7
NULL_IN_TOP_K = "a null metric ranks among the top k: fewer than k non-null values in the window"


def to_utc(as_of) -> dt.datetime:
    """An instant as an aware UTC datetime; accepts datetimes (naive means UTC) and ISO text."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time(0))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0), tzinfo=UTC)


def window_start(as_of, period_in_days: int) -> dt.datetime:
    """First instant of the window: midnight of ``date(as_of) - P + 1``."""
    return midnight(to_utc(as_of).date() - dt.timedelta(days=period_in_days - 1))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC of a DATE as a TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def trailing_days(history: DataFrame, as_of, period_in_days: int = DEFAULT_P, ts: str = "block_timestamp") -> DataFrame:
    """Rows inside the P-calendar-day window ending at ``as_of``."""
    start = window_start(as_of, period_in_days)
    end = to_utc(as_of)
    return history.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def month_floor(as_of, lookback_days: int) -> dt.date:
    """First day of the UTC month that contains ``date(as_of) - lookback_days``."""
    d = to_utc(as_of).date() - dt.timedelta(days=lookback_days)
    return d.replace(day=1)


def prune_months(history: DataFrame, as_of, lookback_days: int, month: str = "block_timestamp_month") -> DataFrame:
    """Rows whose stored month partition is on or after the month of ``date(as_of) - lookback_days``."""
    return history.where(F.col(month) >= F.lit(month_floor(as_of, lookback_days)))


def _truncate(col: Column, dtype: T.DataType) -> Column:
    """Truncate a numeric result toward zero to DECIMAL(38,0)."""
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return col.cast(S.AMOUNT)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast(S.AMOUNT)
    if isinstance(dtype, T.DecimalType):
        return (col - col % F.lit(1)).cast(S.AMOUNT)
    d = col.cast("double")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast(S.AMOUNT)


def _reduce_top(top: DataFrame, group: list[str]) -> DataFrame:
    """Per group of (up to k) top rows ``m``: the smallest as ``kth``, null if a null is among them (``unknown``)."""
    unknown = F.bool_or(F.col("m").isNull())
    kth = _truncate(F.min("m"), top.schema["m"].dataType)
    return top.groupBy(*group).agg(F.when(~unknown, kth).alias("kth"), unknown.alias("unknown"))


def _known(value: Column, unknown: Column) -> Column:
    """``value``, where a null that ranks among the top k fails the job."""
    return F.when(unknown, F.raise_error(F.lit(NULL_IN_TOP_K)).cast(S.AMOUNT)).otherwise(value)


def _threshold_of(top: DataFrame, default, strict: bool) -> DataFrame:
    """One row ``threshold`` from the top rows of one rule, also if there are none."""
    kth = _truncate(F.min("m"), top.schema["m"].dataType)
    value = F.coalesce(kth, F.lit(Decimal(default)).cast(S.AMOUNT))
    return top.agg((_known(value, F.count_if(F.col("m").isNull()) > 0) if strict else value).alias("threshold"))


def kth_largest(df: DataFrame, metric: Column | str, k: int = DEFAULT_K, default=Decimal(10**21), strict: bool = True) -> DataFrame:
    """One row ``kth_value``: the k-th largest non-null metric, the smallest if fewer, else ``default``.

    With ``strict`` (the default) a null among the top ``k`` fails the job;
    otherwise nulls are ignored.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    rows = df.select(m.alias("m"))
    if not strict:
        rows = rows.where(F.col("m").isNotNull())
    top = rows.orderBy(F.col("m").desc_nulls_last()).limit(k)
    return _threshold_of(top, default, strict).select(F.col("threshold").alias("kth_value"))


def top_k(df: DataFrame, metric: Column | str, k: int = DEFAULT_K) -> DataFrame:
    """The k largest non-null metric values as rows ``rank`` 1..n (ties take separate ranks)."""
    m = F.col(metric) if isinstance(metric, str) else metric
    top = df.select(m.alias("value")).where(F.col("value").isNotNull()).orderBy(F.col("value").desc()).limit(k)
    w = Window.orderBy(F.col("value").desc())
    # At most k rows reach this single-partition window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "value")


def rule_window(history: DataFrame, rule: Rule, as_of, k: int, period_in_days: int, month_lookback_days: int | None = None) -> DataFrame:
    """History rows a rule's threshold at ``as_of`` looks at.

    For a rule with a month partition column the scan is also bounded by month:
    by ``month_lookback_days`` days before as_of, which defaults to ``k`` as in
    the original detector; pass ``period_in_days`` for the window-consistent bound.
    """
    w = trailing_days(history, as_of, period_in_days)
    if rule.month_column:
        lookback = k if month_lookback_days is None else month_lookback_days
        w = prune_months(w, as_of, lookback, rule.month_column)
    return w


def rule_threshold(
    history: DataFrame,
    rule: Rule,
    as_of,
    k: int = DEFAULT_K,
    period_in_days: int = DEFAULT_P,
    month_lookback_days: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """One row: ``type, threshold, as_of, period_in_days, number_of_transactions_above_threshold``."""
    rows = rule_window(history, rule, as_of, k, period_in_days, month_lookback_days).select(
        rule.metric_col().alias("m")
    )
    if not strict:
        rows = rows.where(F.col("m").isNotNull())
    top = rows.orderBy(F.col("m").desc_nulls_last()).limit(k)
    return _threshold_of(top, rule.default, strict).select(
        F.lit(rule.type).alias("type"),
        "threshold",
        F.lit(to_utc(as_of)).alias("as_of"),
        F.lit(period_in_days).cast("int").alias("period_in_days"),
        F.lit(k).cast("int").alias("number_of_transactions_above_threshold"),
    )


def stacked_metrics(history: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """One row per (history row, rule): ``type, block_timestamp, month, m``; one scan for all rules.

    ``month`` is the value of the rule's own month column, null for a rule without one.
    """
    entries = [
        F.struct(
            F.lit(r.type).alias("type"),
            (F.col(r.month_column) if r.month_column else F.lit(None)).cast("date").alias("month"),
            r.metric_col().alias("m"),
        )
        for r in rules
    ]
    return history.select("block_timestamp", F.explode(F.array(*entries)).alias("e")).select("block_timestamp", "e.*")


def _prune_scan(history: DataFrame, rules: Iterable[Rule], as_of, lookback_days: int) -> DataFrame:
    """Skip months that no rule looks at, where all rules are bounded by the same column."""
    columns = {r.month_column for r in rules}
    month = columns.pop() if len(columns) == 1 else None
    return prune_months(history, as_of, lookback_days, month) if month else history


def rule_thresholds(
    history: DataFrame, rules: Iterable[Rule], as_of, k: int = DEFAULT_K, period_in_days: int = DEFAULT_P, month_lookback_days: int | None = None
) -> DataFrame:
    """The thresholds of several rules of one history, in one scan, with the columns of ``rule_threshold``."""
    rules, lookback = list(rules), k if month_lookback_days is None else month_lookback_days
    rows = stacked_metrics(_prune_scan(trailing_days(history, as_of, period_in_days), rules, as_of, lookback), rules)
    rows = rows.where(F.col("month").isNull() | (F.col("month") >= F.lit(month_floor(as_of, lookback))))
    return reduce_rules(rows.select("type", "m"), rules, as_of, k, period_in_days)


def reduce_rules(metrics: DataFrame, rules: Iterable[Rule], as_of, k: int, period_in_days: int) -> DataFrame:
    """Each rule's threshold from the metrics ``type, m`` of its window, nulls among them."""
    rules = list(rules)
    top = _top_per_group(metrics, k, ["type"])
    own = [F.col("type") == r.type for r in rules]
    # One row, also over no rows: each rule's smallest top metric, and whether a null is among them.
    folded = top.agg(*[F.struct(F.min(F.when(o, F.col("m"))).alias("kth"), F.count_if(o & F.col("m").isNull()).alias("nulls")).alias(f"r{i}") for i, o in enumerate(own)])
    found = [
        F.struct(F.lit(r.type).alias("type"), _known(F.coalesce(f"r{i}.kth", F.lit(Decimal(r.default)).cast(S.AMOUNT)), F.col(f"r{i}.nulls") > 0).alias("threshold"))
        for i, r in enumerate(rules)
    ]
    return folded.select(F.explode(F.array(*found)).alias("e")).select(
        "e.*",
        F.lit(to_utc(as_of)).alias("as_of"),
        F.lit(period_in_days).cast("int").alias("period_in_days"),
        F.lit(k).cast("int").alias("number_of_transactions_above_threshold"),
    )


# Parts in which the first round ranks each group, so that no task gets all of a hot group's candidates.
SALT_BUCKETS = 64


def _top_per_group(rows: DataFrame, k: int, keys: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("m").desc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def per_day_top(rows: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """Top ``k`` rows of ``m`` (nulls last) per key group.

    Spark plans ``row_number() <= k`` with a map-side ``WindowGroupLimit``, so each
    map task ships at most ``k`` rows per group. The first round ranks each group in
    ``SALT_BUCKETS`` parts by a hash of the row, the second ranks what they leave.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("block_timestamp", "m"), F.lit(SALT_BUCKETS)))
    return _top_per_group(_top_per_group(salted, k, keys + ["_salt"]).drop("_salt"), k, keys)


def sweep(
    spark: SparkSession,
    history: DataFrame,
    rules: Iterable[Rule],
    as_of,
    ks: Iterable[int],
    periods: Iterable[int],
    month_lookback_days: int | None = None,
) -> DataFrame:
    """Thresholds of rules sharing one history table, for every (k, P) in a grid, in one scan.

    Columns: ``type, number_of_transactions_above_threshold, period_in_days, threshold``.
    A threshold is null where a null ranks among the window's top k.
    """
    rules = list(rules)
    ks, periods = sorted(set(ks)), sorted(set(periods))
    k_max, p_max = ks[-1], periods[-1]
    as_of = to_utc(as_of)
    rows = _prune_scan(trailing_days(history, as_of, p_max), rules, as_of, k_max if month_lookback_days is None else month_lookback_days)
    daily = per_day_top(stacked_metrics(rows, rules).withColumn("day", utc_day(F.col("block_timestamp"))), k_max, ["type", "day", "month"])

    # The grid is a fixed list of parameters; each kept row is repeated once per (k, P) cell.
    cells = [
        F.struct(
            F.lit(k).alias("k"),
            F.lit(p).alias("p"),
            F.lit(month_floor(as_of, k if month_lookback_days is None else month_lookback_days)).alias("month_floor"),
        )
        for k in ks
        for p in periods
    ]
    cand = daily.select("*", F.explode(F.array(*cells)).alias("_g")).select("*", "_g.*").drop("_g").where(
        (F.col("day") > F.date_sub(F.lit(as_of.date()), F.col("p"))) & (F.col("month").isNull() | (F.col("month") >= F.col("month_floor")))
    )
    w = Window.partitionBy("type", "k", "p").orderBy(F.col("m").desc_nulls_last())
    top = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("k"))
    reduced = _reduce_top(top.select("type", "k", "p", "m"), ["type", "k", "p"])
    defaults = spark.createDataFrame(
        [(r.type, k, p, Decimal(r.default)) for r in rules for k in ks for p in periods],
        T.StructType([
            T.StructField("type", T.StringType()), T.StructField("k", T.IntegerType()),
            T.StructField("p", T.IntegerType()), T.StructField("default", S.AMOUNT),
        ]),
    )
    # Every (rule, k, P) cell appears; an empty window takes the rule's default.
    return defaults.join(reduced, ["type", "k", "p"], "left").select(
        "type",
        F.col("k").alias("number_of_transactions_above_threshold"),
        F.col("p").alias("period_in_days"),
        F.when(F.col("unknown").isNull(), F.col("default")).otherwise(F.col("kth")).alias("threshold"),
    )


def replay_daily(
    spark: SparkSession,
    history: DataFrame,
    rules: Iterable[Rule],
    k: int = DEFAULT_K,
    period_in_days: int = DEFAULT_P,
    days_after: int = 0,
    strict: bool = True,
    keep_unknown: bool = False,
) -> DataFrame:
    """Per rule and day D, the threshold a refresh at D 00:00 UTC would have set: ``type, day, threshold``.

    Days run from the earliest to the latest history date without gaps, and
    ``days_after`` days beyond it (with ``days_after = P - 1`` every later day's
    window is empty, so its threshold is the default). The window of D holds the whole days
    D-P+1 .. D-1, so each history day's top ``k`` is fanned out to the next
    ``P - 1`` days and ranked again there; P = 1 leaves every window empty.
    History rules with a month partition column are bounded by month as at each
    midnight, with a lookback of ``k`` days.

    A day whose window has a null among its top k fails the job. With ``keep_unknown``
    its threshold is null instead; without ``strict`` nulls are ignored.
    """
    rules = list(rules)
    stacked = stacked_metrics(history, rules).withColumn("day", utc_day(F.col("block_timestamp")))
    # A few rows for each day, written once: the span of days and all windows are read from them.
    daily = materialize(per_day_top(stacked, k, ["type", "day", "month"]))

    # Every history day keeps at least one row in ``daily``, so its few rows give the span.
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    if not strict:
        # Nulls rank last, so the top k of the non-null values are still all kept.
        daily = daily.where(F.col("m").isNotNull())
    days = span.select(F.explode(F.sequence("lo", F.date_add("hi", days_after))).alias("day"))
    per_rule = [F.struct(F.lit(r.type).alias("type"), F.lit(Decimal(r.default)).cast(S.AMOUNT).alias("default")) for r in rules]
    targets = days.select("day", F.explode(F.array(*per_rule)).alias("_r")).select("day", "_r.*")
    if period_in_days <= 1:
        return targets.select("type", "day", F.col("default").alias("threshold"))

    target = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", period_in_days - 1))).alias("target")
    # The month bound is that of a refresh at the target's midnight.
    fanned = daily.select("type", "month", "m", target).where(F.col("month").isNull() | (F.col("month") >= F.trunc(F.date_sub("target", k), "month")))
    top = _top_per_group(fanned.select("type", F.col("target").alias("day"), "m"), k, ["type", "day"])
    found = targets.join(_reduce_top(top, ["type", "day"]), ["type", "day"], "left")
    threshold = F.when(F.col("unknown").isNull(), F.col("default")).otherwise(F.col("kth"))
    if not keep_unknown:
        threshold = _known(threshold, F.coalesce("unknown", F.lit(False)))
    return found.select("type", "day", threshold.alias("threshold"))
