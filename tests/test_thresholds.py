"""Threshold semantics: window bounds, ties, defaults, the null case, the month bound, replay and sweep."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txwatch.operators import rules as R
from txwatch.operators import thresholds as TH

UTC = dt.timezone.utc
ETH_SCHEMA = "block_timestamp timestamp, value decimal(38,0), gas_price decimal(38,0), receipt_gas_used bigint"
BTC_SCHEMA = "block_timestamp timestamp, block_timestamp_month date, input_value decimal(38,0)"


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def eth(spark, rows):
    return spark.createDataFrame([(ts(t), None if v is None else Decimal(v), None, None) for t, v in rows], ETH_SCHEMA)


def value_threshold(spark, rows, as_of="2024-01-15T00:00:00", k=2, p=7, strict=True):
    df = TH.rule_threshold(eth(spark, rows), R.ETHEREUM_VALUE, ts(as_of), k, p, strict=strict)
    return df.first()["threshold"]


def test_window_is_calendar_days_before_as_of(spark):
    rows = [("2024-01-08T23:59:59", 100), ("2024-01-09T00:00:00", 5), ("2024-01-15T00:00:00", 200)]
    assert value_threshold(spark, rows) == 5  # only the 01-09 row is inside


def test_partial_day_of_as_of_is_inside(spark):
    rows = [("2024-01-15T09:00:00", 50), ("2024-01-15T11:59:59", 40), ("2024-01-15T12:00:00", 999)]
    assert value_threshold(spark, rows, as_of="2024-01-15T12:00:00") == 40


@pytest.mark.parametrize(
    "values, expected",
    [([9, 9, 5], 9), ([9, 5, 1], 5), ([4], 4), ([], 10**21)],
)
def test_kth_value_ties_and_default(spark, values, expected):
    rows = [("2024-01-10T00:00:00", v) for v in values]
    assert value_threshold(spark, rows) == expected


def test_null_among_top_k_fails_unless_lenient(spark):
    rows = [("2024-01-10T00:00:00", 9), ("2024-01-10T00:00:01", None)]
    with pytest.raises(Exception, match="null metric ranks among the top k"):
        value_threshold(spark, rows)
    assert value_threshold(spark, rows, strict=False) == 9
    # With k non-null values the null does not reach the top k.
    assert value_threshold(spark, rows + [("2024-01-11T00:00:00", 7)]) == 7


def test_kth_largest_truncates_fractions(spark):
    df = spark.createDataFrame([(Decimal("1.9"),), (Decimal("5.5"),)], "v decimal(10,1)")
    assert TH.kth_largest(df, "v", 2).first()["kth_value"] == 1
    df = spark.createDataFrame([(-1.9,), (5.0,)], "v double")
    assert TH.kth_largest(df, "v", 2).first()["kth_value"] == -1


def test_gas_cost_threshold_uses_gas_used(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-10T00:00:00"), Decimal(0), Decimal(3), 7), (ts("2024-01-10T00:00:00"), Decimal(0), Decimal(2), 100)],
        ETH_SCHEMA,
    )
    t = TH.rule_threshold(df, R.ETHEREUM_GAS_COST, ts("2024-01-15T00:00:00"), 2, 7)
    assert t.first()["threshold"] == 21


@pytest.mark.parametrize("day", [2, 3, 4, 5, 6, 7])
def test_month_bound_modes(spark, day):
    as_of = dt.datetime(2024, 2, day, tzinfo=UTC)
    rows = []
    for d in range(1, 14):
        t = dt.datetime(2024, 1, 25, tzinfo=UTC) + dt.timedelta(days=d - 1)
        rows.append((t, t.date().replace(day=1), Decimal(2000 - d)))  # older days hold larger values
    df = spark.createDataFrame(rows, BTC_SCHEMA)
    by_k = TH.rule_threshold(df, R.BITCOIN_VALUE, as_of, 2, 7).first()["threshold"]
    by_p = TH.rule_threshold(df, R.BITCOIN_VALUE, as_of, 2, 7, month_lookback_days=7).first()["threshold"]
    # The k-day bound cuts January days out of the window only from the 3rd to the 6th.
    assert (by_k != by_p) == (3 <= day <= 6)


amounts = st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=0, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=amounts, k=st.integers(1, 5))
def test_kth_largest_equals_a_sort(spark, values, k):
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(38,0)")
    non_null = sorted((v for v in values if v is not None), reverse=True)
    nulls = len(values) - len(non_null)
    if len(non_null) < k and nulls > 0:
        with pytest.raises(Exception, match="null metric"):
            TH.kth_largest(df, "v", k, Decimal(-1)).collect()
        return
    expected = non_null[k - 1] if len(non_null) >= k else (non_null[-1] if non_null else -1)
    assert TH.kth_largest(df, "v", k, Decimal(-1)).first()["kth_value"] == expected


day_rows = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 86399), st.one_of(st.integers(0, 30))), min_size=1, max_size=40
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=day_rows, k=st.integers(1, 3), p=st.integers(1, 5))
def test_replay_equals_a_threshold_at_each_midnight(spark, rows, k, p):
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    data = [(base + dt.timedelta(days=d, seconds=s), v) for d, s, v in rows]
    df = spark.createDataFrame([(t, Decimal(v), None, None) for t, v in data], ETH_SCHEMA)
    replay = {r["day"]: r["threshold"] for r in TH.replay_daily(spark, df, [R.ETHEREUM_VALUE], k, p).collect()}
    days = sorted({t.date() for t, _ in data})
    assert sorted(replay) == [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    for day, got in replay.items():
        window = sorted(
            (v for t, v in data if t.date() > day - dt.timedelta(days=p) and t < TH.midnight(day)), reverse=True
        )
        expected = window[k - 1] if len(window) >= k else (window[-1] if window else 10**21)
        assert got == expected, day


def test_sweep_equals_single_thresholds(spark):
    rows = [(f"2024-01-{d:02d}T{h:02d}:00:00", (d * 37 + h * 11) % 97) for d in range(1, 16) for h in (1, 13)]
    df = eth(spark, rows)
    as_of = ts("2024-01-15T06:00:00")
    got = {
        (r["number_of_transactions_above_threshold"], r["period_in_days"]): r["threshold"]
        for r in TH.sweep(spark, df, [R.ETHEREUM_VALUE], as_of, [1, 2, 5], [1, 3, 7]).collect()
    }
    for k in (1, 2, 5):
        for p in (1, 3, 7):
            assert got[(k, p)] == TH.rule_threshold(df, R.ETHEREUM_VALUE, as_of, k, p).first()["threshold"]


def test_replay_ignores_windows_after_the_last_day(spark):
    """The last day holds one value and a null so far; only later days' windows would rank that null."""
    rows = [("2024-02-01T01:00:00", 5), ("2024-02-01T02:00:00", 6), ("2024-02-08T01:00:00", 9), ("2024-02-08T02:00:00", None)]
    df = eth(spark, rows)
    got = {r["day"].day: r["threshold"] for r in TH.replay_daily(spark, df, [R.ETHEREUM_VALUE], 2, 7).collect()}
    assert got == {d: TH.rule_threshold(df, R.ETHEREUM_VALUE, ts(f"2024-02-{d:02d}T00:00:00"), 2, 7).first()["threshold"] for d in range(1, 9)}
    with pytest.raises(Exception, match="null"):
        TH.replay_daily(spark, eth(spark, [*rows, ("2024-02-10T00:00:00", 1)]), [R.ETHEREUM_VALUE], 2, 7).collect()


def test_lenient_replay_keeps_days_holding_only_nulls(spark):
    rows = [("2024-02-01T01:00:00", None), ("2024-02-02T01:00:00", 5), ("2024-02-03T01:00:00", 7), ("2024-02-04T01:00:00", None)]
    got = {r["day"]: r["threshold"] for r in TH.replay_daily(spark, eth(spark, rows), [R.ETHEREUM_VALUE], 2, 7, strict=False).collect()}
    assert sorted(got) == [dt.date(2024, 2, d) for d in range(1, 5)]
    assert [got[dt.date(2024, 2, d)] for d in range(1, 5)] == [10**21, 10**21, 5, 5]


def test_replay_with_one_day_windows_gives_defaults(spark):
    rows = [("2024-02-01T01:00:00", 9), ("2024-02-02T01:00:00", 8), ("2024-02-03T01:00:00", 7)]
    got = TH.replay_daily(spark, eth(spark, rows), [R.ETHEREUM_VALUE], 2, 1).collect()
    assert sorted((r["day"], r["threshold"]) for r in got) == [(dt.date(2024, 2, d), 10**21) for d in (1, 2, 3)]
