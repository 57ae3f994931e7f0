"""Alert records and their JSON wire format.

An alert is ``{type, transaction, [gas_cost,] period_in_days,
number_of_transactions_above_threshold}``: the rule's type tag, the whole
transaction, the rule's extra fields, and the window P and rank k the threshold
was learned with. The threshold itself is not part of the record.

The wire format is compact JSON (no whitespace), nulls written out, amounts as
bare integers, ``nonce`` and ``lock_time`` as strings, and a fixed key order,
nested Bitcoin inputs and outputs included. Bitcoin transactions also carry
``coinbase``, a copy of ``is_coinbase``, right after ``outputs``. Encoding
happens only for rows that alert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.operators.rules import Rule

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _records(col: Column, fields: list[tuple[str, object]]) -> Column:
    return F.transform(col, lambda e: F.struct(*[e.getField(n).alias(n) for n, _ in fields]))


def transaction_struct(chain: str) -> Column:
    """The transaction as a struct in wire key order, from typed transaction columns."""
    if chain == S.ETHEREUM:
        return F.struct(*[F.col(n) for n, _ in S.ETHEREUM_FIELDS])
    parts = []
    for name, kind in S.BITCOIN_FIELDS:
        if isinstance(kind, tuple):
            parts.append(_records(F.col(name), kind[1]).alias(name))
        else:
            parts.append(F.col(name))
        if name == "outputs":
            parts.append(F.col("is_coinbase").alias("coinbase"))
    return F.struct(*parts)


def alert_struct(rule: Rule, chain: str, period_in_days, k) -> Column:
    """The alert record of a rule hit; ``period_in_days`` and ``k`` are numbers or Columns."""
    p = period_in_days if isinstance(period_in_days, Column) else F.lit(period_in_days)
    kk = k if isinstance(k, Column) else F.lit(k)
    return F.struct(
        F.lit(rule.type).alias("type"),
        transaction_struct(chain).alias("transaction"),
        *[build().alias(name) for name, build in rule.extras],
        p.cast("int").alias("period_in_days"),
        kk.cast("int").alias("number_of_transactions_above_threshold"),
    )


def to_wire(record: Column) -> Column:
    """Compact JSON text of a record, nulls included."""
    return F.to_json(record, JSON_OPTIONS)


def alert_message(rule: Rule, chain: str, period_in_days, k) -> Column:
    return to_wire(alert_struct(rule, chain, period_in_days, k))
