"""Jobs whose result plain SQL can state agree with DuckDB running that SQL."""

import datetime as dt
import os

import duckdb
import pytest

from waybill.operators import log_stats, reads
from waybill.plans import jobs

CASES = [
    ("offset_gaps", log_stats.OFFSET_GAPS_SQL),
    ("partition_offset_ranges", log_stats.PARTITION_OFFSET_RANGES_SQL),
    ("out_of_order_messages", log_stats.OUT_OF_ORDER_MESSAGES_SQL),
    ("latest_events", reads.LATEST_EVENTS_SQL),
    ("latest_events_per_partition", reads.LATEST_EVENTS_PER_PARTITION_SQL),
    ("latest_events_by_time", reads.LATEST_EVENTS_BY_TIME_SQL),
    ("stamp_ingested_at", jobs.STAMP_INGESTED_AT_SQL),
    ("ensure_target_table", jobs.ENSURE_TARGET_TABLE_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("envelopes", "shipment_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    df = getattr(jobs, name)(spark, d)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == want
