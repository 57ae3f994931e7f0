"""Dedup, event time, staleness and bad records on made-up messages."""

import datetime as dt

import pytest

from txwatch import schemas as S
from txwatch.operators.dedup import dedup_messages
from txwatch.plans import ingest as I

T0 = dt.datetime(2024, 7, 4, 12, 0, 0)


def msgs(spark, rows):
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def test_dedup_by_message_id_per_chain(spark):
    p = '{"hash": "0x1"}'
    rows = [
        ("ethereum", "a", T0 + dt.timedelta(minutes=5), p),  # redelivery, later
        ("ethereum", "a", T0, p),                            # original
        ("ethereum", "b", T0, p),                            # same payload, new id
        ("ethereum", None, T0, p),                           # null ids are never merged
        ("ethereum", None, T0, p),
        ("bitcoin", "a", T0, p),                             # same id on the other chain
        ("ethereum", "A", T0, p),                            # case is significant
        ("ethereum", "c", None, p),                          # null publish time sorts last
        ("ethereum", "c", T0, p),
    ]
    got = sorted((r.chain, r.item_id or "", r.publish_time) for r in dedup_messages(msgs(spark, rows)).collect())
    assert got == sorted([
        ("ethereum", "a", T0), ("ethereum", "b", T0), ("ethereum", "", T0), ("ethereum", "", T0),
        ("bitcoin", "a", T0), ("ethereum", "A", T0), ("ethereum", "c", T0),
    ])


def _status(spark, payload, publish=T0):
    d = I.ingest(msgs(spark, [("ethereum", "x", publish, payload)]), "ethereum")
    r = d.classified.first()
    return r.status, r.event_time


EPOCH = dt.datetime(1970, 1, 1)
SEC = int((T0 - EPOCH).total_seconds())


@pytest.mark.parametrize(
    "payload, status, event",
    [
        ('{"timestamp": %d, "block_timestamp": 5}' % SEC, S.ACCEPTED, T0),             # timestamp wins
        ('{"hash": "0x1"}', S.MISSING_TIMESTAMP, None),                                 # neither key
        ('{"timestamp": null, "block_timestamp": %d}' % SEC, S.STALE, EPOCH),            # null reads as 0
        ('{"timestamp": "soon"}', S.STALE, EPOCH),                                      # text reads as 0
        ('{"timestamp": true, "block_timestamp": %d}' % SEC, S.STALE, EPOCH),            # so does a boolean
        ('{"timestamp": "%d"}' % SEC, S.ACCEPTED, T0),                                  # quoted integer
        ('{"block_timestamp": %d.9}' % SEC, S.ACCEPTED, T0),                            # fraction truncated
        ('{"block_timestamp": %d}' % (SEC - 12 * 3600), S.ACCEPTED, T0 - dt.timedelta(hours=12)),   # exactly 12 h
        ('{"block_timestamp": %d}' % (SEC - 12 * 3600 - 1), S.STALE, T0 - dt.timedelta(hours=12, seconds=1)),
        ('{"block_timestamp": %d}' % (SEC + 60), S.ACCEPTED, T0 + dt.timedelta(minutes=1)),  # after publish
        ('{"block_timestamp": 253402300800}', S.MALFORMED, None),                       # out of range
        ('{"block_timestamp": -5}', S.MALFORMED, None),
        ('{"block_timestamp": 10000000000000000000}', S.MALFORMED, None),              # not a BIGINT
        ('{"block_timestamp": %d, "value": 1000000000000000000000000000000000000001}' % SEC, S.MALFORMED, T0),
        ('{"block_timestamp": %d, "value": 99999999999999999999999999999999999999}' % SEC, S.ACCEPTED, T0),
        ('{"block_timestamp": %d, "gas": "21000", "extra": {"a": [1]}}' % SEC, S.ACCEPTED, T0),
        ('{"block_timestamp": %d, "gas": "lots"}' % SEC, S.MALFORMED, T0),
        ('{"block_timestamp": %d, "gas": true}' % SEC, S.MALFORMED, T0),
        ('{"block_timestamp": %d, "gas": "12d"}' % SEC, S.MALFORMED, T0),               # no number in JSON
        ('{"timestamp": "NaN", "block_timestamp": %d}' % SEC, S.STALE, EPOCH),
        ('{"block_timestamp": %d} junk' % SEC, S.MALFORMED, None),                      # text after the object
        ('{"block_timestamp": %d}{"block_timestamp": 1}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d}, {"block_timestamp": 1}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d, "from_address_label": "a}{b"}' % SEC, S.ACCEPTED, T0),
        ('{"block_timestamp": %d} foo}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d}}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d}, "y":{}}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d}, "y":{}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d}], "y":[{}' % SEC, S.MALFORMED, None),
        ('{"block_timestamp": %d, "hash": NaN}' % SEC, S.MALFORMED, None),               # no value in JSON
        ('{"block_timestamp": %d, "value": 1e38}' % SEC, S.MALFORMED, T0),               # 39 digits
        ('{"block_timestamp": %d, "value": 1e999999999999}' % SEC, S.MALFORMED, T0),
        ('{"type": "transaction", "hash": "0x1", "n', S.MALFORMED, None),               # truncated
        ("", S.MALFORMED, None),
        ("null", S.MALFORMED, None),
        ('[{"block_timestamp": %d}]' % SEC, S.MALFORMED, None),
        ("{'block_timestamp': %d}" % SEC, S.MALFORMED, None),                           # single quotes
    ],
)
def test_event_time_and_status(spark, payload, status, event):
    assert _status(spark, payload) == (status, event)


def test_no_publish_time_is_never_stale(spark):
    assert _status(spark, '{"block_timestamp": 0}', publish=None) == (S.ACCEPTED, EPOCH)


def test_typed_fields_as_read(spark):
    payload = (
        '{"block_timestamp": %d, "nonce": 12, "gas": "21000", "receipt_gas_used": 130436.5, '
        '"value": "1000", "to_address": null, "unknown": [1, 2]}' % SEC
    )
    d = I.ingest(msgs(spark, [("ethereum", "x", T0, payload)]), "ethereum")
    r = d.accepted.first()
    assert (r.nonce, r.gas, r.receipt_gas_used, r.value, r.to_address) == ("12", 21000, 130436, 1000, None)


def test_rejects_keep_payload_and_first_reason(spark):
    rows = [("ethereum", "x", T0, "null"), ("ethereum", "y", T0, '{"hash": "h"}')]
    d = I.ingest(msgs(spark, rows), "ethereum")
    got = sorted((r.item_id, r.payload, r.reason) for r in d.rejects.collect())
    assert got == [("x", "null", S.MALFORMED), ("y", '{"hash": "h"}', S.MISSING_TIMESTAMP)]


def test_assign_event_time_keeps_every_row(spark):
    rows = [("bitcoin", None, None, ""), ("bitcoin", "z", T0, '{"timestamp": 1.5}')]
    got = sorted((r.item_id or "", r.event_time) for r in I.assign_event_time(msgs(spark, rows)).collect())
    assert got == [("", None), ("z", EPOCH + dt.timedelta(seconds=1))]


def test_fractions_and_exponents_are_truncated(spark):
    payload = (
        '{"block_timestamp": %d, "value": 12345678901234567890123.9, "gas_price": 1.5e20, '
        '"gas": 1e3, "nonce": 3, "receipt_cumulative_gas_used": 9007199254740993.5, "receipt_gas_used": -1.5, "transaction_index": "7"}' % SEC
    )
    r = I.ingest(msgs(spark, [("ethereum", "x", T0, payload)]), "ethereum").accepted.first()
    assert r.receipt_cumulative_gas_used == 9007199254740993
    assert (r.value, r.gas_price, r.gas, r.receipt_gas_used, r.transaction_index) == (
        12345678901234567890123, 150000000000000000000, 1000, -1, 7
    )


@pytest.mark.parametrize(
    "numeral, value",
    [
        ("12345678901234567890.12345678901234567890", 12345678901234567890),
        ("123456789012345678901e0", 123456789012345678901),
        ("1.99999999999999999999999999999999999999999e1", 19),
        ("-12345678901234567890129e-1", -1234567890123456789012),
        ("1.5E+37", 15 * 10**36),
        ("9e-1", 0),
        ("0e99", 0),
        ('"12e2"', 1200),
        ("99999999999999999999999999999999999999", 10**38 - 1),
    ],
)
def test_amounts_keep_every_digit(spark, numeral, value):
    """Also beside texts that look like numerals or hold quotes, which stay as they are."""
    label = 'a\\":1e5,\\\\'
    payload = f'{{"from_address_label":"{label}","value":{numeral},"block_timestamp":{SEC},"hash":"0x1e5", "nonce": 7 }}'
    r = I.ingest(msgs(spark, [("ethereum", "x", T0, payload)]), "ethereum").accepted.first()
    assert (r.value, r.from_address_label, r.hash, r.nonce) == (value, 'a":1e5,\\', "0x1e5", "7")
