"""Name the parties of transactions from the labels that history gives their addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.operators.joins import join_small, materialize

ROLES = ("from_address", "to_address")


def _key(address: Column) -> Column:
    """An address without the case of the letters A to Z."""
    return F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_names(history: DataFrame) -> DataFrame:
    """One name per address, ``address, name``: the label that most distinct transactions give it.

    Labels count without spaces at their ends, in either role; of equally frequent ones
    the first in code-point order is taken. Copies of a transaction change nothing.
    """
    given = [F.struct(_key(F.col(r)).alias("address"), F.trim(f"{r}_label").alias("name")) for r in ROLES]
    labelled = history.where("from_address_label is not null or to_address_label is not null")
    each = labelled.select("hash", F.explode(F.array(*given)).alias("g")).select("hash", "g.*").where("address is not null and name <> ''").distinct()
    uses = each.groupBy("address", "name").agg(F.count("*").alias("uses"))
    # The least of (fewest uses negated, name) is the most used name, ties by the name itself.
    return uses.groupBy("address").agg(F.min(F.struct(-F.col("uses"), "name")).getField("name").alias("name"))


def label_transactions(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Transactions with missing party labels filled from history; labels of their own stay, and no row is added or lost.

    Detection runs on the result as on its input, so alerts say who sent and who received.
    """
    names = materialize(address_names(history))
    out = transactions
    for role in ROLES:
        own = names.select(F.col("address").alias("_address"), F.col("name").alias("_name"))
        keyed = out.withColumn("_address", _key(F.col(role)))
        filled = F.coalesce(F.col(f"{role}_label"), F.col("_name"))
        out = join_small(keyed, own, "_address", "left").withColumn(f"{role}_label", filled).select(*transactions.columns)
    return out
