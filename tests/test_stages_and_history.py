"""Status history, stage reconciliation and backfill against plain versions over small tables."""

import collections
import datetime as dt
import itertools
import json
import os

import brute_force as bf
import pytest
import tables as tb
from waybill.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tdir(request, data_root):
    return os.path.join(data_root, request.param)


def test_shipment_status_history(spark, tdir):
    rows = [r for r in tb.rows(tdir, "shipment_events") if None not in (r["tracking_id"], r["shipment_status"], r["kafka_timestamp"])]
    rows.sort(key=lambda r: (r["tracking_id"], r["kafka_timestamp"], r["topic"], r["partition_id"], r["kafka_offset"]))
    want = []
    for shipment, own in itertools.groupby(rows, lambda r: r["tracking_id"]):
        runs = [list(g) for _, g in itertools.groupby(own, lambda r: r["shipment_status"])]
        starts = [g[0]["kafka_timestamp"] for g in runs] + [None]
        want += [(shipment, k + 1, g[0]["shipment_status"], starts[k], starts[k + 1], len(g)) for k, g in enumerate(runs)]
    assert sorted(map(tuple, jobs.shipment_status_history(spark, tdir).collect()), key=repr) == sorted(want, key=repr)


def test_reconcile_stages(spark, tdir):
    log = {(r["topic"], r["partition"], r["offset"]): r["value"] and bf.decode(r["value"]).replace("\x00", "") for r in tb.rows(tdir, "envelopes")}
    log |= {(r["topic"], r["partition"], r["offset"]): "" for r in tb.rows(tdir, "envelopes") if r["value"] == b""}
    landed = {}
    for line in tb.committed_lines(tdir):
        verdict = bf.line_verdict(line["line"])
        if verdict is not None and verdict[0] is None:
            r = verdict[1]
            copy = (r["ingested_at"], r["kafka_timestamp"], r["message_value"].replace("\x00", ""))
            key = (r["topic"], r["partition"], r["offset"])
            landed[key] = max(landed.get(key, copy), copy)
    stages = [log, {k: v[2] for k, v in landed.items()}, {(r["topic"], r["partition_id"], r["kafka_offset"]): r["raw_message"] for r in tb.rows(tdir, "shipment_events")}]
    want = collections.defaultdict(lambda: [0, 0])
    for key in set().union(*stages):
        cell = want[(key[0], *(key in s for s in stages))]
        cell[0] += 1
        cell[1] += len({s[key] for s in stages if key in s}) > 1
    got = {(r.topic, r.in_log, r.in_landing, r.in_table): [r.messages, r.conflicting] for r in jobs.reconcile_stages(spark, tdir).collect()}
    assert got == want


def test_daily_shipment_backlog(spark, tdir):
    rows = [r for r in tb.rows(tdir, "shipment_events") if None not in (r["tracking_id"], r["shipment_status"], r["kafka_timestamp"])]
    rows.sort(key=lambda r: (r["kafka_timestamp"], r["topic"], r["partition_id"], r["kafka_offset"]))
    by_day = {day: list(g) for day, g in itertools.groupby(rows, lambda r: r["kafka_timestamp"].date())}
    want, standing, day = [], {}, min(by_day)
    while day <= max(by_day):
        before = dict(standing)
        standing |= {r["tracking_id"]: r["shipment_status"] for r in by_day.get(day, [])}
        for status, n in collections.Counter(standing.values()).items():
            want.append((day, status, n, sum(s == status != before.get(k) for k, s in standing.items())))
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, jobs.daily_shipment_backlog(spark, tdir).collect())) == sorted(want)
