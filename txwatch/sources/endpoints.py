"""Sources and destinations by name: a folder, or a topic of a Kafka broker (``kafka://host:port,host:port/topic``).

Topics need Spark's Kafka connector on the session's class path. Whatever else can be
read as a stream or written to is given to the streaming jobs as a DataFrame or a function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.sources.messages import kafka_messages, stream_messages

KAFKA = "kafka://"


def topic_of(name: str) -> tuple[str, str] | None:
    """Brokers and topic that a name stands for, or None for a folder."""
    if not name.startswith(KAFKA):
        return None
    servers, _, topic = name.removeprefix(KAFKA).partition("/")
    if not servers or not topic:
        raise ValueError(f"name a topic as {KAFKA}host:port/topic, not {name}")
    return servers, topic


def open_source(spark: SparkSession, name: str, chain: str, most_files: int | None = None) -> DataFrame:
    """The stream of a chain's messages that arrives at a folder, glob or topic."""
    topic = topic_of(name)
    if topic is None:
        return stream_messages(spark, name, most_files)
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic[0]).option("subscribe", topic[1])
    return kafka_messages(reader.option("includeHeaders", "true").option("startingOffsets", "earliest").load(), chain)


def topic_writer(name: str) -> Callable[[DataFrame, int], None] | None:
    """A function that sends alert texts to the topic, without key or headers; None for a folder."""
    topic = topic_of(name)
    if topic is None:
        return None

    def send(alerts: DataFrame, _: int) -> None:
        records = alerts.select(F.col("message").alias("value"))
        records.write.format("kafka").option("kafka.bootstrap.servers", topic[0]).option("topic", topic[1]).save()

    return send
