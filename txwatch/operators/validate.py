"""Parse, time-stamp and classify messages: one disposition per message.

``classify`` parses each payload once and decides its status: ``accepted`` or
the first reject reason that applies, in this order:

* ``malformed`` -- not one JSON object, a field that cannot be read as its type,
  or event seconds out of range;
* ``missing_timestamp`` -- neither ``timestamp`` nor ``block_timestamp``;
* ``stale`` -- event time more than the allowed skew before publish time.

Bad records never fail the job; they are routed to a rejects table by
``Dispositions``. The parse sits under a ``Generate`` node so that filters on the
status cannot be pushed below it and re-run the JSON parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch import schemas as S
from txwatch.functions import event_time as ET
from txwatch.functions import json_fields as J

DEFAULT_SKEW = "12 hours"


def _parsed(messages: DataFrame, chain: str) -> DataFrame:
    """Messages with their raw payload fields ``_p`` and a flag ``_bad`` for payloads that are not one JSON object."""
    parsed = J.parse_payload(F.col("payload"), J.raw_fields(S.CHAIN_FIELDS[chain]))
    p = messages.select(*messages.columns, F.explode(F.array(parsed)).alias("_j"))
    return p.select(*messages.columns, J.parsed_record(F.col("_j")).alias("_p"), J.not_one_object(F.col("_j")).alias("_bad"))


def decode(messages: DataFrame, chain: str) -> DataFrame:
    """Typed transaction fields of every message plus a ``malformed`` flag (time keys not checked).

    When ``malformed`` is true every field is null. Nothing is dropped.
    """
    fields = S.CHAIN_FIELDS[chain]
    p = _parsed(messages, chain)
    typed, bad_field = J.typed_fields("_p", fields)
    malformed = F.col("_bad") | bad_field
    order = S.CHAIN_TABLE_ORDER[chain]
    keep = [c for c in messages.columns if c != "payload"]
    tx = F.when(~malformed, F.struct(*[typed[n].alias(n) for n in order]))
    decided = p.select(*keep, malformed.alias("malformed"), tx.alias("_tx"))
    return _barrier(decided, keep, ["malformed", "_tx"]).select(*keep, "malformed", *[F.col("_tx").getField(n).alias(n) for n in order])


def classify(messages: DataFrame, chain: str, skew: str = DEFAULT_SKEW) -> DataFrame:
    """Every message with ``event_time``, ``status`` and ``tx`` (typed struct, null unless readable)."""
    fields = S.CHAIN_FIELDS[chain]
    p = _parsed(messages, chain)
    typed, bad_field = J.typed_fields("_p", fields)
    structural = F.col("_bad")
    secs = ET.raw_seconds(F.col("_p"))
    has_time = ~structural & secs.isNotNull()
    in_range = ET.seconds_in_range(secs)
    event = F.when(has_time & in_range, F.timestamp_seconds(secs.cast("long")))
    malformed = structural | bad_field | (has_time & ~in_range)
    status = (
        F.when(malformed, F.lit(S.MALFORMED))
        .when(~has_time, F.lit(S.MISSING_TIMESTAMP))
        .when(ET.is_stale(event, F.col("publish_time"), skew), F.lit(S.STALE))
        .otherwise(F.lit(S.ACCEPTED))
    )
    tx = F.when(~malformed, F.struct(*[typed[n].alias(n) for n in S.CHAIN_TABLE_ORDER[chain]]))
    decided = p.select(*messages.columns, event.alias("event_time"), status.alias("status"), tx.alias("tx"))
    return _barrier(decided, messages.columns, ["event_time", "status", "tx"])


NOT_AN_OBJECT = "(not one JSON object)"
TIME_OUT_OF_RANGE = "(event time out of range)"


def unreadable_fields(messages: DataFrame, chain: str) -> DataFrame:
    """One row per malformed message and cause: ``chain, item_id, field``.

    The cause is each payload field that is present but unreadable, or one of
    ``(not one JSON object)`` and ``(event time out of range)``.
    """
    fields = S.CHAIN_FIELDS[chain]
    p = _parsed(messages, chain)
    structural = F.col("_bad")
    secs = ET.raw_seconds(F.col("_p"))
    out_of_range = ~structural & secs.isNotNull() & ~ET.seconds_in_range(secs)
    causes = [F.when(structural, F.lit(NOT_AN_OBJECT)), F.when(out_of_range, F.lit(TIME_OUT_OF_RANGE))]
    causes += [F.when(~structural & flag, F.lit(name)) for name, flag in J.field_flags("_p", fields).items()]
    found = p.select("chain", "item_id", F.filter(F.array(*causes), lambda c: c.isNotNull()).alias("_c"))
    return _barrier(found, ["chain", "item_id"], ["_c"]).select("chain", "item_id", F.explode("_c").alias("field"))


def _barrier(df: DataFrame, keep: list[str], wrapped: list[str]) -> DataFrame:
    """Pass columns through a one-row ``explode``.

    Filters on the wrapped columns then stay above it: the optimizer cannot
    inline the (large) expressions that compute them into a pushed-down filter,
    so they are evaluated once per row, in a projection that shares common
    subexpressions.
    """
    packed = F.explode(F.array(F.struct(*[F.col(c) for c in wrapped]))).alias("_d")
    return df.select(*keep, packed).select(*keep, *[F.col("_d").getField(c).alias(c) for c in wrapped])


@dataclass
class Dispositions:
    """The outcome of validating one batch of messages of a chain."""

    chain: str
    classified: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Accepted messages: ids, times and the typed transaction fields as columns."""
        return self.classified.where(F.col("status") == S.ACCEPTED).select(
            "chain", "item_id", "publish_time", "event_time", "tx.*"
        )

    @property
    def rejects(self) -> DataFrame:
        """Rejected messages with their unchanged payload and the first reason that applies."""
        return self.classified.where(F.col("status") != S.ACCEPTED).select(
            "chain", "item_id", "publish_time", "payload", F.col("status").alias("reason")
        )


def validate(messages: DataFrame, chain: str, skew: str = DEFAULT_SKEW) -> Dispositions:
    """Classify messages of one chain (already deduplicated) into accepted rows and rejects."""
    return Dispositions(chain, classify(messages, chain, skew))
