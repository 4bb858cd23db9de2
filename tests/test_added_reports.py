"""Reports added for the feed's operators, checked against brute force."""

import collections
import datetime as dt
import math

import pytest

import brute_force as bf
import tables as tb
from waybill.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    d = tb.table_dir(data_root, request.param)
    env = tb.rows(d, "envelopes")
    for r in env:
        r.update(bf.fields(bf.decode(r["value"])))
    return d, env


def _order(r):
    return (r["timestamp"], r["topic"], r["partition"], r["offset"])


def test_carrier_delivery_times(spark, case):
    d, env = case
    per = collections.defaultdict(list)
    for r in tb.distinct_records(env):
        if r["tracking_id"] is not None:
            per[r["tracking_id"]].append(r)
    by_carrier = collections.defaultdict(list)
    for rs in per.values():
        shipped = [r["timestamp"] for r in rs if r["shipment_status"] == "Shipped"]
        if not shipped:
            continue
        s = min(shipped)
        dl = sorted((r for r in rs if r["shipment_status"] == "Delivered" and r["timestamp"] >= s), key=_order)
        if dl:
            by_carrier[dl[0]["carrier"]].append((dl[0]["timestamp"] - s) / dt.timedelta(microseconds=1) / 1e6)
    got = {r.carrier: r for r in jobs.carrier_delivery_times(spark, d).collect()}
    assert got.keys() == by_carrier.keys()
    for c, secs in by_carrier.items():
        g = got[c]
        assert g.shipments == len(secs) and math.isclose(g.mean_seconds, sum(secs) / len(secs), rel_tol=1e-9)
        v = sorted(secs)
        for q, est in ((0.5, g.p50_seconds), (0.9, g.p90_seconds)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if math.isclose(x, est, abs_tol=1e-6)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


def test_stale_shipments(spark, case):
    d, env = case
    as_of = max(r["timestamp"] for r in env)
    last = {}
    for r in sorted(tb.distinct_records(env), key=_order):
        if r["tracking_id"] is not None:
            last[r["tracking_id"]] = r
    want = {
        t: (as_of - r["timestamp"]) / dt.timedelta(hours=1)
        for t, r in last.items()
        if r["shipment_status"] not in ("Delivered", "Returned_to_sender") and as_of - r["timestamp"] >= dt.timedelta(hours=48)
    }
    got = {r.tracking_id: r.hours_quiet for r in jobs.stale_shipments(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[t], want[t], abs_tol=1e-6) for t in want)


def test_partition_skew(spark, case):
    d, env = case
    counts = collections.Counter((r["topic"], r["partition"]) for r in tb.distinct_records(env))
    totals = collections.Counter()
    parts = collections.Counter()
    for (t, _), n in counts.items():
        totals[t] += n
        parts[t] += 1
    got = {(r.topic, r.partition): r for r in jobs.partition_skew(spark, d).collect()}
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        share = n / totals[k[0]]
        assert got[k].records == n and math.isclose(got[k].share, share)
        assert got[k].hot == (share > 2.0 / parts[k[0]])


def test_landing_latency(spark, case):
    d, _ = case
    first = {}
    for line in tb.committed_lines(d):
        v = bf.line_verdict(line["line"])
        if v is not None and v[0] is None:
            o = v[1]
            k = (o["topic"], o["partition"], o["offset"])
            kt, it = first.get(k, (o["kafka_timestamp"], o["ingested_at"]))
            first[k] = (min(kt, o["kafka_timestamp"]), min(it, o["ingested_at"]))
    per = collections.defaultdict(list)
    for (t, _, _), (kt, it) in first.items():
        per[t].append((it - kt) / dt.timedelta(microseconds=1) / 1e6)
    got = {r.topic: r for r in jobs.landing_latency(spark, d).collect()}
    assert got.keys() == per.keys()
    for t, secs in per.items():
        g = got[t]
        v = sorted(secs)
        assert g.records == len(v) and math.isclose(g.mean_seconds, sum(v) / len(v)) and math.isclose(g.max_seconds, v[-1])
        for q, est in ((0.5, g.p50_seconds), (0.9, g.p90_seconds), (0.99, g.p99_seconds)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if math.isclose(x, est, abs_tol=1e-6)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))
