"""Read published alert texts back into columns, with exact amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.operators import rules as R

_ALERT = (
    "type string, transaction struct<hash: string, block_timestamp: bigint, value: decimal(38,0), input_value: decimal(38,0)>, "
    "gas_cost decimal(38,0), period_in_days int, number_of_transactions_above_threshold int"
)
#: Where each built-in rule's metric stands in an alert.
METRIC_FIELDS = {R.ETHEREUM_VALUE.type: "transaction.value", R.ETHEREUM_GAS_COST.type: "gas_cost", R.BITCOIN_VALUE.type: "transaction.input_value"}


def alert_table(texts: DataFrame) -> DataFrame:
    """One row per distinct alert text (column ``message``), with its main fields and how often it was published.

    ``metric`` is the exact amount that the rule judged, null for a rule of the
    caller's own. Copies are counted before the shuffle, so an alert published very often costs one
    row per task.
    """
    once = texts.groupBy("message").agg(F.count("*").alias("copies"))
    read = once.select("message", "copies", F.from_json("message", _ALERT).alias("a"))
    metric = F.coalesce(*[F.when(F.col("a.type") == t, F.col(f"a.{field}")) for t, field in METRIC_FIELDS.items()])
    return read.select(
        "message", "a.type", "a.transaction.hash", "a.transaction.block_timestamp", metric.alias("metric"),
        "a.period_in_days", "a.number_of_transactions_above_threshold", "copies",
    )
