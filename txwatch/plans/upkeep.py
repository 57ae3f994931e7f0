"""Keep the history tables current and clean: add new transactions once, and hold each transaction once.

History is the largest table here, so its wide rows are never shuffled. What is looked
up in it (the hashes of new messages, or the hashes that occur twice) is small next to
it and is joined by broadcast behind a measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S
from txwatch.operators.joins import join_small, materialize
from txwatch.plans.ingest import ingest
from txwatch.sources import sinks

#: What reports on history show of each transaction; the other chain's columns are null.
REPORTED = {"hash": T.StringType(), "block_timestamp": T.TimestampType(), "value": S.AMOUNT, "gas_price": S.AMOUNT, "receipt_gas_used": T.LongType(), "input_value": S.AMOUNT}


def reported(history: DataFrame, chain: str, *also: str) -> DataFrame:
    """``chain`` and the reported columns of a history table, with the columns ``also`` kept."""
    cols = [(F.col(n) if n in history.columns else F.lit(None)).cast(t).alias(n) for n, t in REPORTED.items()]
    return history.select(F.lit(chain).alias("chain"), *cols, *also)


def _as_type(col: Column, dtype: T.DataType) -> Column:
    """A typed message field as a history column: record fields by name, text as numbers where it is one."""
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.transform(col, lambda e: F.struct(*[_as_type(e.getField(f.name), f.dataType).alias(f.name) for f in dtype.elementType.fields]))
    return col.try_cast(dtype)


def new_transactions(messages: DataFrame, chain: str, history: DataFrame) -> DataFrame:
    """Transactions that history lacks, each once, in the columns of ``history``.

    They come from messages that can be read and have an event time, stale ones
    included, with a hash and a block time of years 1970 to 9999. Of several messages
    with one hash the earliest published counts.
    """
    tx = ingest(messages, chain).classified.where(F.col("status").isin(S.ACCEPTED, S.STALE)).select("publish_time", "payload", "tx.*")
    usable = tx.where(F.col("hash").isNotNull() & F.col("block_timestamp").between(0, S.MAX_EPOCH_SECONDS))
    w = Window.partitionBy("hash").orderBy(F.col("publish_time").asc_nulls_last(), "payload")
    once = materialize(usable.withColumn("_rn", F.row_number().over(w)).where("_rn = 1"))
    known = join_small(history.select("hash"), once.select("hash"), "hash", "left_semi").distinct()
    fresh = once.join(known, "hash", "left_anti").withColumn("block_timestamp", F.timestamp_seconds("block_timestamp"))
    month = F.trunc("block_timestamp", "month")
    cols = []
    for field in history.schema.fields:
        value = month if field.name == "block_timestamp_month" else F.col(field.name) if field.name in fresh.columns else F.lit(None)
        cols.append(_as_type(value, field.dataType).alias(field.name))
    return fresh.select(*cols)


def add_transactions(spark: SparkSession, messages: DataFrame, chain: str, table_path: str) -> DataFrame:
    """Append the messages' new transactions to the history table in the folder ``table_path``; returns what was added.

    The append is one commit, so a job that fails leaves the table as it was, and one
    that runs again adds nothing. One job at a time may add to a table.
    """
    fresh = materialize(new_transactions(messages, chain, spark.read.parquet(table_path)))
    fresh.write.mode("append").parquet(table_path)
    return reported(fresh, chain)


def clean_history(spark: SparkSession, history: DataFrame, chain: str, table_path: str) -> DataFrame:
    """Write ``history`` with each transaction once to ``table_path``; returns its transactions with their ``copies``.

    Rows of equal hash are copies. Only rows whose hash occurs again are shuffled; rows
    without a hash are kept as they are.
    """
    repeated = history.where("hash is not null").groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = materialize(repeated)
    marked = join_small(history, repeated, "hash", "left")
    once = marked.where("copies is null").unionByName(marked.where("copies is not null").dropDuplicates(["hash"]))
    once.select(*history.columns).write.mode("overwrite").parquet(table_path)
    written = reported(spark.read.parquet(table_path), chain)
    return join_small(written, repeated, "hash", "left").select("chain", *REPORTED, F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Copy a table to a folder that jobs can add to, unless there is one already."""
    if sinks.read_if_any(spark, target) is None:
        spark.read.parquet(source).write.parquet(target)
