"""Message sources: bounded tables and live streams of broker messages.

Every detection job starts here. The schema is fixed (``chain, item_id,
publish_time, payload``) and never inferred; payloads stay raw text until the
ingest step parses them.

Streams read Parquet files landing in a folder (or matching a glob) with the
file source; a Kafka topic maps onto the same columns with ``kafka_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def read_messages(spark: SparkSession, *paths: str) -> DataFrame:
    """Bounded messages from one or more Parquet paths, unchanged, in the message schema."""
    frames = [spark.read.schema(MESSAGE_SCHEMA).parquet(p).select(*MESSAGE_COLUMNS) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message stream over Parquet files arriving at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def kafka_messages(records: DataFrame, chain: str) -> DataFrame:
    """Map Kafka-shaped records (``value``, ``headers``, ``timestamp``) onto the message schema.

    ``item_id`` comes from the header of that name, as brokers carry message ids
    outside the payload.
    """
    item_id = F.expr("try_element_at(filter(headers, h -> h.key = 'item_id'), 1).value")
    return records.select(
        F.lit(chain).alias("chain"),
        item_id.cast("string").alias("item_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
    )
