"""A row-at-a-time Python statement of the ingest rules, used only to check the Spark jobs.

It dedups, parses with the standard ``json`` module and classifies every message
exactly as the library documents, one message at a time.
"""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

from txwatch import schemas as S

INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
MAX_SECONDS = S.MAX_EPOCH_SECONDS
BAD = object()


def _trunc_text(text):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return BAD
    if not d.is_finite():
        return BAD
    return int(d)  # toward zero


def _integral(v, lo, hi):
    if v is None:
        return None
    if isinstance(v, bool):
        return BAD
    if isinstance(v, int):
        out = v
    elif isinstance(v, Decimal):
        if not v.is_finite():
            return BAD
        out = int(v)  # toward zero
    elif isinstance(v, str):
        out = int(v) if INT_TEXT.match(v) else _trunc_text(v)
        if out is BAD:
            return BAD
    else:
        return BAD
    return out if lo <= out <= hi else BAD


def read(kind, v):
    """Typed value, or BAD when the value cannot be read as ``kind``."""
    if kind == "text":
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, int):
            return str(v)
        if isinstance(v, Decimal):
            return repr(float(v))
        return json.dumps(v, separators=(",", ":"))
    if kind == "long":
        return _integral(v, -(2**63), 2**63 - 1)
    if kind == "amount":
        out = _integral(v, -(10**38) + 1, 10**38 - 1)
        return out if out is None or out is BAD else Decimal(out)
    if kind == "bool":
        if v is None or isinstance(v, bool):
            return v
        if isinstance(v, str) and v.strip().lower() in ("true", "false", "t", "f", "yes", "no", "y", "n", "1", "0"):
            return v.strip().lower() in ("true", "t", "yes", "y", "1")
        if isinstance(v, int) and v in (0, 1):
            return v == 1
        return BAD
    if kind == "texts":
        if v is None:
            return None
        if not isinstance(v, list):
            return BAD
        return [read("text", x) for x in v]
    if isinstance(kind, tuple):
        if v is None:
            return None
        if not isinstance(v, list):
            return BAD
        out = []
        for e in v:
            if e is None:
                out.append(None)
                continue
            if not isinstance(e, dict):
                return BAD
            rec = {}
            for n, k in kind[1]:
                x = read(k, e.get(n))
                if x is BAD:
                    return BAD
                rec[n] = x
            out.append(rec)
        return out
    raise ValueError(kind)


def seconds(v):
    """Event seconds of the deciding time key's value (None: out of range)."""
    if v is None or isinstance(v, (dict, list)):
        x = 0.0
    elif isinstance(v, bool):
        x = 0.0
    elif isinstance(v, (int, Decimal)):
        x = float(v)
    else:
        try:
            x = float(v.strip())
        except ValueError:
            x = 0.0
    if not (-1.0 < x < MAX_SECONDS + 1):
        return None
    return int(x)


def classify(chain, payload, publish_time, skew=dt.timedelta(hours=12)):
    """(status, event_time, typed record or None)."""
    try:
        obj = json.loads(payload, parse_float=Decimal)
    except (ValueError, TypeError):
        return S.MALFORMED, None, None
    if not isinstance(obj, dict):
        return S.MALFORMED, None, None
    typed, bad = {}, False
    for name, kind in S.CHAIN_FIELDS[chain]:
        x = read(kind, obj.get(name))
        if x is BAD:
            bad = True
        typed[name] = x
    if "timestamp" in obj:
        key = obj["timestamp"]
    elif "block_timestamp" in obj:
        key = obj["block_timestamp"]
    else:
        return (S.MALFORMED if bad else S.MISSING_TIMESTAMP), None, (None if bad else typed)
    secs = seconds(key)
    if secs is None:
        return S.MALFORMED, None, None
    event = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
    if bad:
        return S.MALFORMED, event, None
    if publish_time is not None and event < publish_time - skew:
        return S.STALE, event, typed
    return S.ACCEPTED, event, typed


def dedup(rows):
    """Earliest published row per non-null (chain, item_id); null ids all kept."""
    best, out = {}, []
    for r in rows:
        if r["item_id"] is None:
            out.append(r)
            continue
        key = (r["chain"], r["item_id"])
        cur = best.get(key)
        far = dt.datetime.max
        if cur is None or (r["publish_time"] or far) < (cur["publish_time"] or far):
            best[key] = r
    return out + list(best.values())
