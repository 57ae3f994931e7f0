"""Schemas of messages, transactions, history tables and alerts.

A transaction record is described once, as an ordered list of ``(name, kind)``
pairs in the JSON key order that consumers of the alert stream expect. The same
description drives parsing (``functions.json_fields``), the typed tables and the
wire encoding (``functions.encode``), so the three can never disagree.

Kinds:

* ``text``   -- STRING; a JSON number or boolean is kept as its text.
* ``long``   -- BIGINT; quoted integers are read, fractions truncated toward zero.
* ``amount`` -- DECIMAL(38,0), exact wei or satoshi; same reading rules as ``long``.
* ``bool``   -- BOOLEAN.
* ``texts``  -- ARRAY<STRING>.
* ``("records", fields)`` -- ARRAY of nested records with their own field list.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)

# Largest epoch second that still names a valid calendar instant (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799

# Input messages: one broker message per row, with its id attribute kept outside the payload.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

ETHEREUM = "ethereum"
BITCOIN = "bitcoin"

# Ethereum transaction fields, in the key order of the alert wire format.
ETHEREUM_FIELDS: list[tuple[str, object]] = [
    ("type", "text"),
    ("hash", "text"),
    ("nonce", "text"),
    ("value", "amount"),
    ("gas", "long"),
    ("input", "text"),
    ("transaction_index", "long"),
    ("from_address", "text"),
    ("from_address_label", "text"),
    ("to_address", "text"),
    ("to_address_label", "text"),
    ("gas_price", "amount"),
    ("receipt_cumulative_gas_used", "long"),
    ("receipt_gas_used", "long"),
    ("receipt_contract_address", "text"),
    ("receipt_root", "text"),
    ("receipt_status", "long"),
    ("block_number", "long"),
    ("block_hash", "text"),
    ("block_timestamp", "long"),
]

# Column order of the typed Ethereum table (the record's declaration order).
ETHEREUM_TABLE_ORDER = [
    "type", "hash", "nonce", "transaction_index", "from_address", "from_address_label",
    "to_address", "to_address_label", "value", "gas", "gas_price", "input",
    "receipt_cumulative_gas_used", "receipt_gas_used", "receipt_contract_address",
    "receipt_root", "receipt_status", "block_number", "block_hash", "block_timestamp",
]

# Bitcoin input and output records, in wire key order.
BITCOIN_INPUT_FIELDS: list[tuple[str, object]] = [
    ("index", "long"),
    ("sequence", "long"),
    ("type", "text"),
    ("addresses", "texts"),
    ("value", "amount"),
    ("spent_transaction_hash", "text"),
    ("spent_output_index", "long"),
    ("script_asm", "text"),
    ("script_hex", "text"),
    ("required_signatures", "long"),
]

BITCOIN_OUTPUT_FIELDS: list[tuple[str, object]] = [
    ("index", "long"),
    ("type", "text"),
    ("addresses", "texts"),
    ("value", "amount"),
    ("script_asm", "text"),
    ("script_hex", "text"),
    ("required_signatures", "long"),
]

# Bitcoin transaction fields, in wire key order. The wire form also repeats
# is_coinbase under the key "coinbase", right after outputs.
BITCOIN_FIELDS: list[tuple[str, object]] = [
    ("type", "text"),
    ("hash", "text"),
    ("size", "long"),
    ("version", "long"),
    ("fee", "amount"),
    ("inputs", ("records", BITCOIN_INPUT_FIELDS)),
    ("outputs", ("records", BITCOIN_OUTPUT_FIELDS)),
    ("virtual_size", "long"),
    ("lock_time", "text"),
    ("block_number", "long"),
    ("block_hash", "text"),
    ("block_timestamp", "long"),
    ("is_coinbase", "bool"),
    ("input_count", "long"),
    ("output_count", "long"),
    ("input_value", "amount"),
    ("output_value", "amount"),
]

BITCOIN_TABLE_ORDER = [
    "type", "hash", "size", "virtual_size", "version", "lock_time", "block_number",
    "block_hash", "block_timestamp", "is_coinbase", "input_count", "output_count",
    "input_value", "output_value", "fee", "inputs", "outputs",
]

CHAIN_FIELDS = {ETHEREUM: ETHEREUM_FIELDS, BITCOIN: BITCOIN_FIELDS}
CHAIN_TABLE_ORDER = {ETHEREUM: ETHEREUM_TABLE_ORDER, BITCOIN: BITCOIN_TABLE_ORDER}


def spark_type(kind: object) -> T.DataType:
    """Spark type of a field kind."""
    if kind == "text":
        return T.StringType()
    if kind == "long":
        return T.LongType()
    if kind == "amount":
        return AMOUNT
    if kind == "bool":
        return T.BooleanType()
    if kind == "texts":
        return T.ArrayType(T.StringType())
    if isinstance(kind, tuple) and kind[0] == "records":
        return T.ArrayType(record_type(kind[1]))
    raise ValueError(f"unknown field kind {kind!r}")


def record_type(fields: list[tuple[str, object]], order: list[str] | None = None) -> T.StructType:
    kinds = dict(fields)
    names = order or [n for n, _ in fields]
    return T.StructType([T.StructField(n, spark_type(kinds[n])) for n in names])


def accepted_schema(chain: str) -> T.StructType:
    """Schema of a chain's typed table: the message's id and times, and the transaction in declaration order."""
    return T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        *record_type(CHAIN_FIELDS[chain], CHAIN_TABLE_ORDER[chain]).fields,
    ])


# Reject reasons, in the order they are tested: the first that applies is reported.
MALFORMED = "malformed"
MISSING_TIMESTAMP = "missing_timestamp"
STALE = "stale"
GAS_COST_OVERFLOW = "gas_cost_overflow"
ACCEPTED = "accepted"

ALERT_COLUMNS = ["chain", "item_id", "type", "hash", "event_time", "message"]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

DISPOSITION_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("hash", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
