"""Ingest: raw broker messages to typed transaction tables plus a rejects table.

Per chain: drop repeated deliveries (one shuffle, keyed on the message id),
then parse each payload once and give every remaining message one disposition:
accepted into the typed table, or rejected with the first reason that applies.
Repeats are dropped silently; they are not rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch.functions import event_time as ET
from txwatch.functions import json_fields as J
from txwatch.operators.dedup import dedup_messages
from txwatch.operators.thresholds import utc_day
from txwatch.operators.validate import DEFAULT_SKEW, Dispositions, unreadable_fields, validate


def ingest(messages: DataFrame, chain: str, skew: str = DEFAULT_SKEW) -> Dispositions:
    """Deduplicate and validate the messages of one chain."""
    return validate(dedup_messages(messages.where(F.col("chain") == chain)), chain, skew)


def dispositions(d: Dispositions) -> DataFrame:
    """One row per remaining message: ``chain, item_id, publish_time, event_time, hash, status``."""
    return d.classified.select(
        "chain", "item_id", "publish_time", "event_time", F.col("tx.hash").alias("hash"), "status"
    )


def assign_event_time(messages: DataFrame) -> DataFrame:
    """Every message with its payload event time (null when there is none): ``chain, item_id, publish_time, event_time``.

    Only the two time keys are read. Both are VARIANT, so no value of theirs can fail to read.
    """
    keys = [T.StructField(name, T.VariantType()) for name in ("timestamp", "block_timestamp")]
    parsed = F.explode(F.array(J.parse_payload(F.col("payload"), keys))).alias("_j")
    p = messages.select("chain", "item_id", "publish_time", parsed)
    event = F.when(~J.not_one_object(F.col("_j")), ET.event_time(J.parsed_record(F.col("_j"))))
    return p.select("chain", "item_id", "publish_time", event.alias("event_time"))


def drop_stale(timed: DataFrame, skew: str = DEFAULT_SKEW) -> DataFrame:
    """Keep rows with an event time no more than ``skew`` before publish time (no publish time passes)."""
    return timed.where(F.col("event_time").isNotNull() & ~ET.is_stale(F.col("event_time"), F.col("publish_time"), skew))


def malformed_fields(messages: DataFrame, chain: str) -> DataFrame:
    """Per chain and cause, how many deduplicated messages are malformed for it.

    A message with two unreadable fields counts once for each. The count is a
    map-side combined aggregation, so a cause shared by most messages costs one
    row per map task in the shuffle.
    """
    deduped = dedup_messages(messages.where(F.col("chain") == chain))
    return unreadable_fields(deduped, chain).groupBy("chain", "field").agg(F.count(F.lit(1)).alias("messages"))


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected messages per chain, reason and UTC publish day (null day for a null publish time)."""
    return rejects.groupBy("chain", "reason", utc_day(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rejects")
    )

