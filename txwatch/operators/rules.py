"""Alert rules: a metric of a transaction, compared with a threshold.

A rule is a value, so the built-in rules and a caller's own rule share one code
path: the metric is a Column expression over transaction columns (the same
expression works on history rows and on decoded messages), the comparison is
inclusive, and a null metric never alerts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas as S


def gas_cost(price: Column | None = None, used: Column | None = None) -> Column:
    """Exact ``gas_price * receipt_gas_used`` as DECIMAL(38,0); null if a factor is null or it overflows 38 digits."""
    price = F.col("gas_price") if price is None else price
    used = F.col("receipt_gas_used") if used is None else used
    return F.try_multiply(price.cast(S.AMOUNT), used.cast(T.DecimalType(20, 0))).cast(S.AMOUNT)


def gas_cost_overflows(price: Column | None = None, used: Column | None = None) -> Column:
    """Both factors present but the product needs more than 38 digits."""
    price = F.col("gas_price") if price is None else price
    used = F.col("receipt_gas_used") if used is None else used
    return price.isNotNull() & used.isNotNull() & gas_cost(price, used).isNull()


@dataclass(frozen=True)
class Rule:
    """One alert rule.

    ``metric`` builds the compared value from transaction columns. ``default``
    is the threshold when the history window holds no rows. ``extras`` are
    extra alert fields, each built from transaction columns. ``month_column``
    names a month partition column of the history table, whose values bound the
    scan (see ``thresholds.prune_months``).
    """

    type: str
    chain: str
    metric: Callable[[], Column]
    default: Decimal
    extras: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())
    month_column: str | None = None

    def metric_col(self) -> Column:
        return self.metric().cast(S.AMOUNT)


# Built-in rules and their default thresholds: 1,000 ETH and 10 ETH in wei, 10,000 BTC in satoshi.
ETHEREUM_VALUE = Rule("ethereum_anomalous_value", S.ETHEREUM, lambda: F.col("value"), Decimal(10**21))
ETHEREUM_GAS_COST = Rule(
    "ethereum_anomalous_gas_cost",
    S.ETHEREUM,
    gas_cost,
    Decimal(10**19),
    extras=(("gas_cost", gas_cost),),
)
BITCOIN_VALUE = Rule(
    "bitcoin_anomalous_value",
    S.BITCOIN,
    lambda: F.col("input_value"),
    Decimal(10**12),
    month_column="block_timestamp_month",
)
BUILT_IN_RULES = (ETHEREUM_VALUE, ETHEREUM_GAS_COST, BITCOIN_VALUE)


def chain_rules(chain: str, rules=BUILT_IN_RULES) -> list[Rule]:
    return [r for r in rules if r.chain == chain]


def gas_limit_rule(type_name: str = "ethereum_anomalous_gas_limit", default=4_000_000) -> Rule:
    """A rule on the gas limit (``gas``, not gas used)."""
    return Rule(type_name, S.ETHEREUM, lambda: F.col("gas"), Decimal(default))


def bitcoin_fee_rule(type_name: str = "bitcoin_anomalous_fee", default=10**8) -> Rule:
    """A rule on the fee of a Bitcoin transaction, in satoshi."""
    return Rule(type_name, S.BITCOIN, lambda: F.col("fee"), Decimal(default), month_column="block_timestamp_month")


def with_gas_cost(df: DataFrame) -> DataFrame:
    """Adds ``gas_cost``, the exact product of ``gas_price`` and ``receipt_gas_used``."""
    return df.withColumn("gas_cost", gas_cost())


def at_or_above(rule: Rule, threshold: Column) -> Column:
    """The rule's condition: metric non-null and at least the threshold."""
    m = rule.metric_col()
    return m.isNotNull() & (m >= threshold)


def attach_threshold(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Give every row the columns of a one-row threshold frame.

    The frame is read once as a scalar subquery (a struct of its columns), whose
    value Spark computes before the main query and inlines as a constant: the
    transaction side is neither shuffled nor joined. A frame with more than one
    row fails the query instead of multiplying rows.
    """
    cols = thresholds.columns
    packed = thresholds.select(F.struct(*cols).alias("_t")).scalar()
    return df.withColumn("_t", packed).select("*", *[F.col("_t").getField(c).alias(c) for c in cols]).drop("_t")


def value_alerts(df: DataFrame, rule: Rule, threshold) -> DataFrame:
    """Rows whose metric reaches a fixed threshold (a number or a Column)."""
    t = threshold if isinstance(threshold, Column) else F.lit(Decimal(threshold)).cast(S.AMOUNT)
    return df.where(at_or_above(rule, t))
