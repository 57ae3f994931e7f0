"""Drop repeated deliveries of a broker message.

A message is identified by its ``item_id`` attribute within its source (chain),
never by the transaction hash inside the payload: the same payload published
under two ids is two messages. Rows without an id are never merged.

Batch: among rows sharing ``(chain, item_id)`` keep the earliest
``publish_time`` (nulls last). This is a ``row_number() = 1`` filter, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per id however hot that id is. Rows with a null
id get a per-row key, so they spread over all reducers instead of piling into
one task.

Streaming: each micro-batch is deduplicated in the same way and compared with the
record of seen ids: chain, id, publish time and batch, in one folder for each half day of
publish time. A batch reads only the folders within the horizon (12 hours by default)
of its own messages, so its cost stays level however long the stream has run. A
message published later than a seen copy is left out; one published earlier takes its
place, and the record of replaced rows tells readers which stored row no longer
counts. No message is ever dropped for being late, and a retried batch decides the
same again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.sources import sinks

DEFAULT_HORIZON = dt.timedelta(hours=12)
#: Publish time is filed by half days, counted from 1970; messages of a batch without any publish time go to NO_TIME.
HALF_DAY = dt.timedelta(hours=12)
NO_TIME = -1


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per non-null ``(chain, item_id)``, the earliest published; keep every null-id row."""
    cols = messages.columns
    keyed = messages.withColumn(
        "_row_key", F.when(F.col("item_id").isNull(), F.monotonically_increasing_id())
    )
    # Of copies published at once the first payload counts, so that a retried batch keeps the same one.
    w = Window.partitionBy("chain", "item_id", "_row_key").orderBy(F.col("publish_time").asc_nulls_last(), "payload")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def _half_day(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / int(HALF_DAY.total_seconds()))


def keep_new(batch: DataFrame, seen_path: str, replaced_path: str, batch_id: int, horizon: dt.timedelta = DEFAULT_HORIZON) -> tuple[DataFrame, DataFrame | None]:
    """The messages of a micro-batch that no earlier copy precedes, and the seen copies that they replace.

    Records both under the batch id: ids under ``seen_path``, replaced rows (``of_batch,
    chain, item_id``) under ``replaced_path``; the latter are None if there are none.
    The messages are persisted; the caller releases them. A message without a publish
    time comes after all copies with one, and is filed with its batch's latest half day.
    """
    spark = batch.sparkSession
    new = dedup_messages(batch).persist()
    # One value for each half day that the batch spans.
    spanned = sorted(r[0] for r in new.select(_half_day(F.col("publish_time")).alias("h")).distinct().collect() if r[0] is not None)
    reach = -(-horizon // HALF_DAY)
    near = sorted({h + d for h in spanned for d in range(-reach, reach + 1)} | {NO_TIME})
    stored = sinks.read_if_any(spark, f"{seen_path}/half_day={{{','.join(map(str, near))}}}", seen_path)
    kept, replaced = new, None
    if stored is not None:
        seen = stored.where(F.col("batch_id") < batch_id).select(
            F.col("chain").alias("_chain"), F.col("item_id").alias("_id"), F.col("publish_time").alias("_time"), F.col("batch_id").alias("of_batch")
        )
        mine, theirs, limit = F.col("publish_time"), F.col("_time"), F.lit(horizon)
        apart = F.coalesce((mine > theirs + limit) | (theirs > mine + limit), F.lit(False))
        same = (F.col("chain") == F.col("_chain")) & (F.col("item_id") == F.col("_id")) & ~apart
        kept = new.join(seen, same & (mine.isNull() | F.coalesce(theirs <= mine, F.lit(False))), "left_anti").persist()
        replaced = seen.join(kept, same, "left_semi").select("of_batch", F.col("_chain").alias("chain"), F.col("_id").alias("item_id"))
        sinks.write_batch(replaced, replaced_path, batch_id)
        replaced = spark.read.parquet(sinks.batch_path(replaced_path, batch_id))
        if replaced.isEmpty():
            replaced = None
    filed = F.coalesce(_half_day(F.col("publish_time")), F.lit(spanned[-1] if spanned else NO_TIME))
    ids = kept.where("item_id is not null").select("chain", "item_id", "publish_time", filed.alias("half_day"), F.lit(batch_id).alias("batch_id"))
    ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("half_day", "batch_id").parquet(seen_path)
    return kept, replaced
