"""Loads and streams: idempotence, empty loads, strict mode, table creation, upsert rules."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from waybill.operators.records import dedup_by_offset, require_fields_strict, shipment_records
from waybill.sources.landing import accepted_rows, validate_lines

T0 = dt.datetime(2026, 3, 1, 8, 0)


def _line(partition, offset, ingested, value="TRUS1|a|DHL|x|US|Shipped", **extra):
    obj = {"topic": "shipments", "partition": partition, "offset": offset,
           "kafka_timestamp": "2026-03-01T08:00:00.000Z", "ingested_at": ingested, "message_value": value}
    obj.update(extra)
    return json.dumps(obj)


def test_strict_mode_fails_on_a_rejected_line(spark):
    lines = spark.createDataFrame(
        [("part-1.json", 1, _line(0, 0, "2026-03-01T10:00:00.000Z")), ("part-1.json", 2, '{"topic": "shipments"')],
        "part_file string, line_no int, line string",
    )
    with pytest.raises(Exception, match="rejected landing line part-1.json:2"):
        require_fields_strict(validate_lines(lines)).collect()


def _env(offsets, value=b"TRUS1|a|DHL|x|US|Shipped"):
    return [(b"TRUS1", value, "shipments", 0, o, dt.datetime(2026, 3, 1), 0) for o in offsets]
