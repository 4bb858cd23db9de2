"""Messages rewritten to the newest record schema, held against the records they come from."""

import os

import pytest
import tables as tb
from test_decoded_loads import plain_decode
from waybill.functions.avro_write import encoded_record
from waybill.plans import jobs, republish

FIELDS = ["tracking_id", "event_message", "carrier", "items", "destination_code", "shipment_status"]


def test_unreadable_records_are_set_aside(spark, data_root, tmp_path):
    tdir = os.path.join(data_root, "sf0.001")
    bad = republish.unreadable_records(jobs.envelopes(spark, tdir), jobs.payload_schemas(spark, tdir)).collect()
    records = tb.distinct_records(tb.rows(tdir, "envelopes"))
    assert len(bad) == sum(plain_decode(r["value"]) in ("none", "unknown", "malformed") for r in records) and all(r.reason for r in bad)


def test_long_texts_and_missing_fields(spark):
    schema = [{"name": n, "type": "string"} for n in FIELDS[:3]]
    schema += [{"name": "items", "type": {"type": "array", "items": "string"}}, {"name": "destination_code", "type": ["null", "string"]}, {"name": "shipment_status", "type": "string"}]
    rows = [("é" * n, None, "x" * n, ["a", "b" * n] * (n % 90), None if n % 2 else "", "") for n in (0, 1, 31, 63, 64, 8191, 8192, 1_100_000)]
    types = "tracking_id string, event_message string, carrier string, items array<string>, destination_code string, shipment_status string"
    rows[-1] = (*rows[-1][:3], None, *rows[-1][4:])
    found = spark.createDataFrame(rows, types).select("*", encoded_record(schema, 2).alias("value")).collect()
    for r in found:
        want = [r.tracking_id, "", r.carrier, r["items"] or [], r.destination_code, r.shipment_status]
        assert plain_decode(bytes(r.value)) == [2, *want]
