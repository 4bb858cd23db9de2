"""Shipments read by record schema, held against a plain reader: the streamed table and the accuracy of the text rules."""

import collections
import os

import brute_force as bf
import pytest
import tables as tb
from waybill.plans import jobs

FIELDS = ["tracking_id", "event_message", "carrier", "items", "destination_code", "shipment_status"]


def _number(buf):
    shift = value = 0
    while True:
        byte = buf.pop(0)
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value >> 1 ^ -(value & 1)


def _text(buf):
    n = _number(buf)
    if not 0 <= n <= len(buf):
        raise ValueError
    out = bytes(buf[:n]).decode("utf-8", "replace")
    del buf[:n]
    return out


def plain_decode(value):
    """Fields of a binary payload of version 1 or 2; a text for the reason why not."""
    if value is None:
        return "none"
    if len(value) < 5 or value[0]:
        return "text"
    version, buf = int.from_bytes(value[1:5], "big"), bytearray(value[5:])
    if version not in (1, 2):
        return "unknown"
    try:
        out = [version, _text(buf), _text(buf), _text(buf), []]
        while n := _number(buf):
            if n < 0:
                _number(buf)
            out[4] += [_text(buf) for _ in range(abs(n))]
        out += [None if version == 2 and not _number(buf) else _text(buf), _text(buf)]
    except (IndexError, ValueError):
        return "malformed"
    return "malformed" if buf else out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tdir(request, data_root):
    return os.path.join(data_root, request.param)


def test_extraction_accuracy(spark, tdir):
    counts = collections.defaultdict(collections.Counter)
    for r in tb.distinct_records(tb.rows(tdir, "envelopes")):
        record = plain_decode(r["value"])
        if not isinstance(record, list):
            continue
        found = bf.fields(bf.decode(r["value"]))
        truths = dict(zip(["tracking_id", "event_message", "carrier", "item_list", "destination_code", "shipment_status"], record[1:], strict=True))
        truths["item_list"] = " ".join(truths["item_list"])
        for field, truth in truths.items():
            truth, own = bf.clean(truth), found[field]
            kind = "none" if truth is None and own is None else "invented" if truth is None else "missed" if own is None else "correct" if truth == own else "wrong"
            counts[record[0], field].update([kind, "records"])
    kinds = ["records", "correct", "wrong", "missed", "invented"]
    got = {(r.schema_version, r.field): [r[k] for k in kinds] for r in jobs.extraction_accuracy(spark, tdir).collect()}
    assert got and got == {k: [c[x] for x in kinds] for k, c in counts.items()}


def test_unlisted_field_values(spark, tdir):
    seen = collections.defaultdict(list)
    for r in tb.distinct_records(tb.rows(tdir, "envelopes")):
        record = plain_decode(r["value"])
        if isinstance(record, list):
            for field, value, listed in (("carrier", record[3], bf.CARRIER_WORDS), ("shipment_status", record[6], bf.STATUS_WORDS)):
                if value and value not in listed:
                    seen[field, value].append((r["timestamp"], record[1]))
    want = {k: (len(v), len({t for _, t in v if t}), min(v)[0], max(v)[0]) for k, v in seen.items()}
    got = {(r.field, r.value): (r.records, r.shipments, r.first_seen, r.last_seen) for r in jobs.unlisted_field_values(spark, tdir).collect()}
    assert want and got == want
