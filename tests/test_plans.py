"""Physical plans: pushdown and pruning, one parse per chain, broadcasts, map-side limits, no Python."""

import contextlib
import io
import re

from txwatch import warehouse as W


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_threshold_scan_is_pushed_down_and_pruned(spark, sf001):
    p = plan(W.ethereum_value_threshold(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(block_timestamp,.*LessThan\(block_timestamp,", p)
    assert "ReadSchema: struct<value:decimal(38,0),block_timestamp:timestamp>" in p
    assert "Exchange hashpartitioning" not in p


def test_bitcoin_month_bound_reaches_the_scan(spark, sf001):
    p = plan(W.bitcoin_value_threshold(spark, sf001))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(block_timestamp_month,", p)


def test_detection_parses_once_per_chain_and_reads_thresholds_as_a_subquery(spark, sf001):
    p = plan(W.detect_alerts(spark, sf001))
    assert len(re.findall(r"explode\(array\(from_json", p)) == 2
    assert "Subquery" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p
    # Dedup drops repeats before the shuffle.
    assert re.search(r"WindowGroupLimit[^\n]*\n(?:.*\n)*?.*Partial", p)


def test_replay_limits_each_day_before_shuffling(spark, sf001):
    p = plan(W.replay_daily_thresholds(spark, sf001))
    assert "WindowGroupLimit" in p and ", Partial" in p
    assert "CartesianProduct" not in p


def test_backfill_broadcasts_the_daily_thresholds(spark, sf001):
    p = plan(W.replay_daily_alerts(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
