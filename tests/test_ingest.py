"""Ingest against a one-message-at-a-time Python statement of the same rules."""

import pytest

from brute_ingest import classify, dedup
from conftest import data_dir
from helpers import norm
from txwatch import schemas as S
from txwatch.plans import ingest as I
from txwatch.sources.messages import read_messages

TABLES = {S.ETHEREUM: "eth_messages", S.BITCOIN: "btc_messages"}


def _expected(rows, chain):
    out = []
    for r in dedup(rows):
        status, event, typed = classify(chain, r["payload"], r["publish_time"])
        out.append((r["chain"], r["item_id"], norm(r["publish_time"]), status, norm(event), typed))
    return out


def _canon_typed(typed):
    if typed is None:
        return None
    return tuple(sorted((k, repr(norm_nested(v))) for k, v in typed.items()))


def norm_nested(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm_nested(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm_nested(x)) for k, x in v.asDict().items()))
    if isinstance(v, list):
        return tuple(norm_nested(x) for x in v)
    return norm(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("chain", [S.ETHEREUM, S.BITCOIN])
def test_dispositions_and_fields_match_brute_force(spark, folder, chain):
    path = str(data_dir() / folder / f"{TABLES[chain]}.parquet")
    msgs = read_messages(spark, path)
    expected = _expected([r.asDict() for r in msgs.collect()], chain)

    got = I.ingest(msgs, chain).classified.collect()
    got_rows = sorted(
        (
            (r["chain"], r["item_id"], norm(r["publish_time"]), r["status"], norm(r["event_time"]),
             _canon_typed(r["tx"].asDict() if r["tx"] is not None and r["status"] != S.MALFORMED else None))
            for r in got
        ),
        key=repr,
    )
    exp_rows = sorted(
        ((c, i, p, st, ev, _canon_typed(t if st != S.MALFORMED else None)) for c, i, p, st, ev, t in expected),
        key=repr,
    )
    assert [r[:5] for r in got_rows] == [r[:5] for r in exp_rows]
    assert got_rows == exp_rows
    statuses = {r[3] for r in got_rows}
    assert S.ACCEPTED in statuses and S.MALFORMED in statuses


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_fields_match_brute_force(spark, folder):
    import json
    from collections import Counter
    from decimal import Decimal

    from brute_ingest import BAD, read, seconds
    from txwatch import warehouse as W
    from txwatch.operators.validate import NOT_AN_OBJECT, TIME_OUT_OF_RANGE

    expected = Counter()
    for chain, table in TABLES.items():
        rows = [r.asDict() for r in read_messages(spark, str(data_dir() / folder / f"{table}.parquet")).collect()]
        for r in dedup(rows):
            try:
                obj = json.loads(r["payload"], parse_float=Decimal)
            except (ValueError, TypeError):
                obj = None
            if not isinstance(obj, dict):
                expected[(chain, NOT_AN_OBJECT)] += 1
                continue
            key = obj.get("timestamp", obj.get("block_timestamp")) if ("timestamp" in obj or "block_timestamp" in obj) else None
            if ("timestamp" in obj or "block_timestamp" in obj) and seconds(key) is None:
                expected[(chain, TIME_OUT_OF_RANGE)] += 1
            for name, kind in S.CHAIN_FIELDS[chain]:
                if read(kind, obj.get(name)) is BAD:
                    expected[(chain, name)] += 1
    got = {(r.chain, r.field): r.messages for r in W.malformed_fields(spark, str(data_dir() / folder)).collect()}
    assert got == dict(expected)
