"""Binary payloads decoded by schema: exact round trips, and item child rows."""

import datetime as dt
import gc
import os

import pyarrow as pa
import pytest

from waybill.functions.avro_record import make_decoder, writer_schemas
from waybill.operators.payloads import avro_payload_decode, item_child_rows
from waybill.schemas import ENVELOPE


def _zz(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _str(s):
    b = s.encode("utf-8")
    return _zz(len(b)) + b


def encode(version, tracking, event, carrier, items, dest, status, blocks=1, negative=False):
    """A framed record as a producer would write it (test-side writer)."""
    body = _str(tracking) + _str(event) + _str(carrier)
    if items:
        size = -(-len(items) // blocks)
        for i in range(0, len(items), size):
            chunk = items[i : i + size]
            data = b"".join(_str(x) for x in chunk)
            body += (_zz(-len(chunk)) + _zz(len(data)) if negative else _zz(len(chunk))) + data
    body += _zz(0)
    if version == 2:
        body += _zz(0) if dest is None else _zz(1) + _str(dest)
    else:
        body += _str(dest)
    body += _str(status)
    return b"\x00" + version.to_bytes(4, "big") + body


# Made-up shipment records for the round trip, odd ones included.
RECORDS = [
    (1, "TRUS1", "Label created", "DHL", ["Mug"], "US", "Shipped", 1, False),
    (1, "TRDEU22", "", "COR", [], "DEU", "Delivered", 1, False),
    (2, "TRNL3", "Zustellversuch – Empfänger nicht da 📦", "USPS", ["Desk\x08Lamp", "Café tamper", "x" * 300], None, "En Route", 2, False),
    (2, "TRFR4", "a|b*$", "EXPRESS_POST", [f"item {i}" for i in range(70)], "FRA", "Returned_to_sender", 3, True),
    (1, "", "", "", [""], "", "", 1, False),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    when = dt.datetime(2026, 3, 1)
    for i, r in enumerate(RECORDS):
        rows.append((b"k", encode(*r), "shipments", 0, i, when, 0))
    good = encode(*RECORDS[0])
    odd = [
        good[:-3],  # cut short
        good + b"\x00",  # trailing byte
        b"\x00\x00\x00\x00\x07" + good[5:],  # unknown schema version
        b"TRUS1|Packed|DHL|Desk|Lamp|US|Shipped",  # text payload
        b"",
        None,
    ]
    for j, v in enumerate(odd):
        rows.append((b"k", v, "shipments", 1, j, when, 0))
    rows.append(rows[0])  # a replayed copy
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.fixture(scope="module")
def schemas(spark, data_root):
    return writer_schemas(spark.read.parquet(os.path.join(data_root, "sf0.001", "payload_schemas.parquet")))


def test_decode_round_trip(log, schemas):
    got = {(r.partition, r.offset): r for r in avro_payload_decode(log, schemas).collect()}
    assert len(avro_payload_decode(log, schemas).collect()) == len(RECORDS) + 7
    for i, (version, t, e, c, items, d, s, *_rest) in enumerate(RECORDS):
        r = got[(0, i)]
        assert (r.schema_version, r.tracking_id, r.event_message, r.carrier, list(r.items), r.destination_code, r.shipment_status, r.decode_error) == (
            version, t, e, c, items, d, s, None
        )
    errors = [got[(1, j)].decode_error for j in range(6)]
    assert errors == ["truncated", "trailing_bytes", "unknown_schema_version", "not_binary", "not_binary", "null_payload"]
    assert all(got[(1, j)].tracking_id is None for j in range(6))


def test_item_child_rows(log, schemas):
    rows = item_child_rows(log, schemas).collect()
    by_rec = {}
    for r in rows:
        by_rec.setdefault((r.partition, r.offset), []).append((r.item_index, r.item, r.source, r.tracking_id))
    for i, (_, t, _e, _c, items, *_rest) in enumerate(RECORDS):
        want = [(k + 1, x, "record", t) for k, x in enumerate(items)]
        assert sorted(by_rec.get((0, i), [])) == want
    # The text payload: the span from the carrier to the destination code, split at separators.
    assert sorted(by_rec[(1, 3)]) == [(1, "Desk", "text", "TRUS1"), (2, "Lamp", "text", "TRUS1")]
    assert (1, 5) not in by_rec and (1, 4) not in by_rec


def test_decode_agrees_with_text_rules_on_clean_binary_records(spark, data_root, schemas):
    """On real binary payloads the schema decode and the text rules find the same ids and carriers."""
    from waybill.operators.envelope import parse_shipments

    env = spark.read.parquet(os.path.join(data_root, "sf0.001", "envelopes.parquet"))
    key = ["topic", "partition", "offset"]
    dec = avro_payload_decode(env, schemas).filter("decode_error is null").selectExpr(*key, "tracking_id as d_tracking", "carrier as d_carrier")
    txt = parse_shipments(env).selectExpr(*key, "carrier as t_carrier")
    joined = dec.join(txt, key).dropDuplicates(key).collect()
    assert joined
    known = [r for r in joined if r.d_carrier in ("USPS", "DHL", "COR", "EXPRESS_POST")]
    agree = sum(r.d_carrier == r.t_carrier for r in known)
    assert known and agree / len(known) > 0.95


def test_records_of_any_supported_schema_and_damaged_ones(spark):
    """A made-up schema with numbers, optional and nested lists; and every cut and bit flip of a record ends in an answer."""
    fields = [
        {"name": "weight", "type": "long"},
        {"name": "items", "type": ["null", {"type": "array", "items": ["null", "string"]}]},
        {"name": "sizes", "type": {"type": "array", "items": {"type": "array", "items": "int"}}},
        {"name": "carrier", "type": {"type": "string", "logicalType": "code"}},
    ]
    body = _zz(-(2**62)) + _zz(1) + _zz(2) + _zz(0) + _zz(1) + _str("é") + _zz(0) + _zz(1) + _zz(2) + _zz(5) + _zz(6) + _zz(0) + _zz(0) + _str("DHL")
    good = b"\x00\x00\x00\x00\x09" + body
    damaged = [good[:k] for k in range(5, len(good))] + [good[:k] + bytes([good[k] ^ 255]) + good[k + 1 :] for k in range(5, len(good))]
    log = spark.createDataFrame([("t", 0, k, v) for k, v in enumerate([good, *damaged])], "topic string, partition int, offset long, value binary")
    rows = {r.offset: r for r in avro_payload_decode(log, {9: fields}).collect()}
    assert (rows[0].schema_version, rows[0]["items"], rows[0].carrier, rows[0].decode_error) == (9, [None, "é"], "DHL", None)
    assert len(rows) == len(damaged) + 1 and all(rows[k].decode_error for k in range(1, len(good) - 4))
    assert avro_payload_decode(log, {}).where("decode_error = 'unknown_schema_version'").count() == len(rows)


def test_decoder_keeps_nothing_of_a_batch():
    decode = make_decoder({1: [{"name": "tracking_id", "type": "string"}, {"name": "items", "type": {"type": "array", "items": "string"}}]})
    # Made up for this test.
    payload = b"\0\0\0\0\1" + _str("TRXX0001") + _zz(1) + _str("Mug") + _zz(0)
    gc.collect()
    gc.disable()
    try:
        before = pa.total_allocated_bytes()
        assert decode(pa.array([payload] * 1000, pa.binary()))[999].as_py()["items"] == ["Mug"]
        assert pa.total_allocated_bytes() == before
    finally:
        gc.enable()
