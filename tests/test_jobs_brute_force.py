"""Every table job agrees with a row-by-row Python computation of its definition.

Runs over the smallest scale and over the odd tables (NULLs, repeated rows
and repeated keys).
"""

import collections
import datetime as dt
import math

import pytest

import brute_force as bf
import tables as tb
from waybill.plans import jobs

FIELDS = ["tracking_id", "event_message", "carrier", "item_list", "destination_code", "shipment_status"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    d = tb.table_dir(data_root, request.param)
    env = tb.rows(d, "envelopes")
    for r in env:
        r["text"] = bf.decode(r["value"])
        r.update(bf.fields(r["text"]))
    return {"dir": d, "env": env}


def _multiset(rows):
    return collections.Counter(tuple(r) for r in rows)


def _collect(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_parse_shipments(spark, case):
    cols = ["topic", "partition", "offset", *FIELDS]
    got = _collect(jobs.parse_shipments(spark, case["dir"]), cols)
    want = [tuple(r[c] for c in cols) for r in case["env"]]
    assert _multiset(got) == _multiset(want)


@pytest.mark.parametrize(
    "job,column,rule",
    [
        ("normalize_payloads", "normalized", lambda r: bf.printable(r["text"])),
        ("strip_nul", "raw_message", lambda r: None if r["text"] is None else r["text"].replace("\x00", "")),
        ("clean_text", "cleaned", lambda r: bf.clean(bf.printable(r["text"]))),
        ("clean_items", "cleaned", lambda r: bf.clean_items(bf.printable(r["text"]))),
        ("message_size", "message_size_bytes", lambda r: bf.char_count(r["value"])),
        ("extract_tracking_id", "tracking_id", lambda r: r["tracking_id"]),
        ("extract_carrier", "carrier", lambda r: r["carrier"]),
        ("extract_status", "shipment_status", lambda r: r["shipment_status"]),
        ("extract_destination", "destination_code", lambda r: r["destination_code"]),
        ("extract_event_message", "event_message", lambda r: r["event_message"]),
        ("extract_item_list", "item_list", lambda r: r["item_list"]),
    ],
)
def test_per_record_columns(spark, case, job, column, rule):
    got = _collect(getattr(jobs, job)(spark, case["dir"]), ["topic", "partition", "offset", column])
    want = [(r["topic"], r["partition"], r["offset"], rule(r)) for r in case["env"]]
    assert _multiset(got) == _multiset(want)


def test_decode_envelope(spark, case):
    cols = ["message_key", "message_value", "topic", "partition", "offset", "kafka_timestamp"]
    got = _collect(jobs.decode_envelope(spark, case["dir"]), cols)
    want = [(bf.decode(r["key"]), r["text"], r["topic"], r["partition"], r["offset"], r["timestamp"]) for r in case["env"]]
    assert _multiset(got) == _multiset(want)


def test_landing_projection_order_and_clock(spark, case):
    df = jobs.landing_projection(spark, case["dir"])
    assert df.columns == [
        "topic", "partition", "offset", "kafka_timestamp", "ingested_at", "message_key", "message_value", "message_size_bytes"
    ]
    clocks = {r[0] for r in df.select("ingested_at").distinct().collect()}
    assert clocks == {dt.datetime(2026, 4, 1)}


# -- landing lines ------------------------------------------------------------------


@pytest.fixture(scope="module")
def verdicts(case):
    out = []
    for line in tb.committed_lines(case["dir"]):
        verdict = bf.line_verdict(line["line"])
        if verdict is not None:
            out.append((line, verdict[0], verdict[1]))
    return out


def test_require_fields(spark, case, verdicts):
    got = _collect(jobs.require_fields(spark, case["dir"]), ["part_file", "line_no", "accepted", "reason"])
    want = [(l["part_file"], l["line_no"], reason is None, reason) for l, reason, _ in verdicts]
    assert sorted(got) == sorted(want, key=lambda r: (r[0], r[1]))


def test_quarantine_rejects(spark, case, verdicts):
    got = _collect(jobs.quarantine_rejects(spark, case["dir"]), ["part_file", "line_no", "reason", "line"])
    want = [(l["part_file"], l["line_no"], reason, l["line"]) for l, reason, _ in verdicts if reason]
    assert sorted(got) == sorted(want)


def _records(verdicts):
    out = []
    for _, reason, o in verdicts:
        if reason is None:
            f = bf.fields(o["message_value"])
            out.append(
                {
                    "topic": o["topic"], "partition_id": o["partition"], "kafka_offset": o["offset"],
                    "kafka_timestamp": o["kafka_timestamp"], "ingested_at": o["ingested_at"], **f,
                    "raw_message": o["message_value"].replace("\x00", ""),
                    "message_size_bytes": o["message_size_bytes"],
                }
            )
    return out


RECORD_COLS = ["topic", "partition_id", "kafka_offset", "kafka_timestamp", "ingested_at", *FIELDS, "raw_message", "message_size_bytes"]


def test_shipment_records(spark, case, verdicts):
    got = _collect(jobs.shipment_records(spark, case["dir"]), RECORD_COLS)
    want = [tuple(r[c] for c in RECORD_COLS) for r in _records(verdicts)]
    assert _multiset(got) == _multiset(want)


def _winners(verdicts):
    best = {}
    for r in _records(verdicts):
        k = (r["topic"], r["partition_id"], r["kafka_offset"])
        rank = (r["ingested_at"], r["kafka_timestamp"], r["raw_message"], r["message_size_bytes"] is not None, r["message_size_bytes"] or 0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_dedup_by_offset(spark, case, verdicts):
    got = _collect(jobs.dedup_by_offset(spark, case["dir"]), RECORD_COLS)
    want = [tuple(r[c] for c in RECORD_COLS) for r in _winners(verdicts).values()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_load_summary(spark, case, verdicts):
    row = jobs.load_summary(spark, case["dir"]).collect()[0]
    accepted = [o for _, reason, o in verdicts if reason is None]
    assert row["rows_read"] == len(accepted)
    assert row["rows_rejected"] == len(verdicts) - len(accepted)
    assert row["keys_loaded"] == len({(o["topic"], o["partition"], o["offset"]) for o in accepted})
    assert row["table_written"] == (len(accepted) > 0)


def test_landing_file_audit(spark, case):
    got = {r["part_file"]: r for r in jobs.landing_file_audit(spark, case["dir"]).collect()}
    files = tb.rows(case["dir"], "landing_files")
    lines = collections.defaultdict(list)
    for l in tb.rows(case["dir"], "landing_lines"):
        lines[l["part_file"]].append(l["line"])
    assert len(got) == len(files)
    for f in files:
        g = got[f["part_file"]]
        verdicts = [bf.line_verdict(x) for x in lines[f["part_file"]]]
        assert g["committed"] == (f["batch_id"] is not None)
        assert g["lines"] == len(verdicts)
        assert g["blank_lines"] == sum(v is None for v in verdicts)
        assert g["accepted_lines"] == sum(v is not None and v[0] is None for v in verdicts)
        assert g["rejected_lines"] == sum(v is not None and v[0] is not None for v in verdicts)


def test_duplicate_offsets(spark, case, verdicts):
    groups = collections.defaultdict(list)
    for _, reason, o in verdicts:
        if reason is None:
            groups[(o["topic"], o["partition"], o["offset"])].append(o)
    want = sorted(
        (k[0], k[1], k[2], len(v), len({o["message_value"] for o in v}), min(o["ingested_at"] for o in v), max(o["ingested_at"] for o in v))
        for k, v in groups.items()
        if len(v) > 1
    )
    cols = ["topic", "partition", "offset", "copies", "distinct_payloads", "first_ingested_at", "last_ingested_at"]
    assert sorted(_collect(jobs.duplicate_offsets(spark, case["dir"]), cols)) == want


# -- merge ------------------------------------------------------------------------------

DATA = ["kafka_timestamp", "ingested_at", *FIELDS, "raw_message", "message_size_bytes"]


def test_upsert_and_change_counts(spark, case, verdicts):
    stored = {(r["topic"], r["partition_id"], r["kafka_offset"]): r for r in tb.rows(case["dir"], "shipment_events")}
    incoming = _winners(verdicts)
    merged = _collect(jobs.upsert_by_key(spark, case["dir"]), ["topic", "partition_id", "kafka_offset", *DATA, "loaded_at"])
    want = {}
    for k, r in stored.items():
        want[k] = tuple([*k, *[r[c] for c in DATA], r["loaded_at"]])
    for k, r in incoming.items():
        want[k] = tuple([*k, *[r[c] for c in DATA], dt.datetime(2026, 4, 2)])
    assert sorted(merged, key=repr) == sorted(want.values(), key=repr)

    counts = jobs.merge_change_counts(spark, case["dir"]).collect()[0].asDict()
    both = [k for k in incoming if k in stored]
    same = sum(all(incoming[k][c] == stored[k][c] for c in DATA) for k in both)
    assert counts == {
        "inserted": len([k for k in incoming if k not in stored]),
        "updated": len(both) - same,
        "unchanged": same,
        "untouched": len([k for k in stored if k not in incoming]),
    }

    stamps = dict(((r[0], r[1], r[2]), r[3]) for r in _collect(jobs.stamp_loaded_at(spark, case["dir"]), ["topic", "partition_id", "kafka_offset", "loaded_at"]))
    assert set(stamps) == set(stored) | set(incoming)
    assert all(stamps[k] == dt.datetime(2026, 4, 2) for k in incoming)
    assert all(stamps[k] == stored[k]["loaded_at"] for k in stored if k not in incoming)


def test_reparse_backfill(spark, case):
    stored = tb.rows(case["dir"], "shipment_events")
    got = {(r["topic"], r["partition_id"], r["kafka_offset"]): r for r in jobs.reparse_backfill(spark, case["dir"]).collect()}
    for s in stored:
        g = got[(s["topic"], s["partition_id"], s["kafka_offset"])]
        f = bf.fields(s["raw_message"])
        assert [g[c] for c in FIELDS] == [f[c] for c in FIELDS]
        assert g["changed"] == any(f[c] != s[c] for c in FIELDS)


# -- reads of the stored table ----------------------------------------------------------------


def test_latest_events(spark, case):
    stored = tb.rows(case["dir"], "shipment_events")
    want = sorted(stored, key=lambda r: (-r["kafka_offset"], r["topic"], r["partition_id"]))[:20]
    got = jobs.latest_events(spark, case["dir"]).collect()
    assert [(r.topic, r.partition_id, r.kafka_offset) for r in got] == [(r["topic"], r["partition_id"], r["kafka_offset"]) for r in want]


def test_latest_events_per_partition(spark, case):
    groups = collections.defaultdict(list)
    for r in tb.rows(case["dir"], "shipment_events"):
        groups[(r["topic"], r["partition_id"])].append(r["kafka_offset"])
    want = sorted((k[0], k[1], o, i + 1) for k, v in groups.items() for i, o in enumerate(sorted(v, reverse=True)[:5]))
    got = sorted(_collect(jobs.latest_events_per_partition(spark, case["dir"]), ["topic", "partition_id", "kafka_offset", "rank"]))
    assert got == want


def test_latest_events_by_time(spark, case):
    stored = tb.rows(case["dir"], "shipment_events")
    key = lambda r: (r["kafka_timestamp"] is None, -(r["kafka_timestamp"].timestamp() if r["kafka_timestamp"] else 0), -r["kafka_offset"], r["topic"], r["partition_id"])
    want = [(i + 1, r["topic"], r["partition_id"], r["kafka_offset"]) for i, r in enumerate(sorted(stored, key=key)[:20])]
    got = sorted(_collect(jobs.latest_events_by_time(spark, case["dir"]), ["rank", "topic", "partition_id", "kafka_offset"]))
    assert got == want


# -- log health -------------------------------------------------------------------------------


def _by_partition(env):
    groups = collections.defaultdict(dict)
    for r in tb.distinct_records(env):
        groups[(r["topic"], r["partition"])][r["offset"]] = r
    return groups


def test_offset_gaps_and_ranges(spark, case):
    groups = _by_partition(case["env"])
    want = []
    for (t, p), recs in groups.items():
        offs = sorted(recs)
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.append((t, p, a + 1, b - 1, b - a - 1))
    got = _collect(jobs.offset_gaps(spark, case["dir"]), ["topic", "partition", "gap_start", "gap_end", "missing"])
    assert sorted(got) == sorted(want)

    ranges = {(r.topic, r.partition): r for r in jobs.partition_offset_ranges(spark, case["dir"]).collect()}
    assert set(ranges) == set(groups)
    for k, recs in groups.items():
        r = ranges[k]
        ts = [x["timestamp"] for x in recs.values()]
        assert (r.min_offset, r.max_offset, r.records, r.first_timestamp, r.last_timestamp, r.next_offset) == (
            min(recs), max(recs), len(recs), min(ts), max(ts), max(recs) + 1
        )


def test_out_of_order_messages(spark, case):
    got = {(r.topic, r.partition): r for r in jobs.out_of_order_messages(spark, case["dir"]).collect()}
    for k, recs in _by_partition(case["env"]).items():
        late, worst, best = 0, None, None
        for o in sorted(recs):
            t = recs[o]["timestamp"]
            if best is not None and t < best:
                late += 1
                lag = (best - t) / dt.timedelta(microseconds=1) / 1e6
                worst = lag if worst is None else max(worst, lag)
            best = t if best is None else max(best, t)
        g = got[k]
        assert (g.records, g.out_of_order) == (len(recs), late)
        assert (g.max_lateness_seconds is None and worst is None) or math.isclose(g.max_lateness_seconds, worst, abs_tol=1e-6)


def test_top_message_keys(spark, case):
    counts = collections.Counter(bytes(r["key"]) for r in tb.distinct_records(case["env"]) if r["key"] is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = jobs.top_message_keys(spark, case["dir"]).orderBy("rank").collect()
    assert [(bytes(r.key), r.records, r.rank) for r in got] == [(k, n, i + 1) for i, (k, n) in enumerate(want)]
    assert [r.message_key for r in got] == [bf.decode(k) for k, _ in want]


def test_payload_size_quantiles_within_bound(spark, case):
    sizes = collections.defaultdict(list)
    for r in tb.distinct_records(case["env"]):
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    got = {r.topic: r for r in jobs.payload_size_quantiles(spark, case["dir"]).collect()}
    assert set(got) == set(sizes)
    for t, v in sizes.items():
        v = sorted(v)
        n = len(v)
        g = got[t]
        assert (g.records, g.max_length) == (n, v[-1])
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(v) if s == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_tombstones_and_byte_audit(spark, case):
    recs = tb.distinct_records(case["env"])
    tomb = sorted((r["topic"], r["partition"], r["offset"], bf.decode(r["key"]), r["timestamp"]) for r in recs if r["value"] is None)
    got = sorted(_collect(jobs.tombstone_messages(spark, case["dir"]), ["topic", "partition", "offset", "message_key", "kafka_timestamp"]))
    assert got == tomb

    def valid(b):
        try:
            bytes(b).decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    want = sorted(
        (r["topic"], r["partition"], r["offset"], len(r["value"]), bf.char_count(r["value"]), valid(r["value"]), bytes(r["value"]).count(0))
        for r in recs
        if r["value"] is not None
    )
    cols = ["topic", "partition", "offset", "octet_length", "message_size_bytes", "valid_utf8", "nul_count"]
    assert sorted(_collect(jobs.payload_byte_audit(spark, case["dir"]), cols)) == want


# -- shipments --------------------------------------------------------------------------------


def _ordered(env):
    recs = tb.distinct_records(env)
    return sorted(recs, key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))


def test_current_status_and_journey(spark, case):
    per = collections.defaultdict(list)
    for r in _ordered(case["env"]):
        if r["tracking_id"] is not None:
            per[r["tracking_id"]].append(r)
    cur = {r.tracking_id: r for r in jobs.shipment_current_status(spark, case["dir"]).collect()}
    jour = {r.tracking_id: r for r in jobs.shipment_journey(spark, case["dir"]).collect()}
    assert set(cur) == set(per) == set(jour)
    for t, rs in per.items():
        last = rs[-1]
        c = cur[t]
        assert (c.events, c.shipment_status, c.carrier, c.destination_code, c.event_message, c.last_event_at) == (
            len(rs), last["shipment_status"], last["carrier"], last["destination_code"], last["event_message"], last["timestamp"]
        )
        j = jour[t]
        assert (j.events, j.first_event_at, j.last_event_at, j.first_status, j.last_status) == (
            len(rs), rs[0]["timestamp"], last["timestamp"], rs[0]["shipment_status"], last["shipment_status"]
        )
        assert j.delivered == any(r["shipment_status"] == "Delivered" for r in rs)
        assert j.returned == any(r["shipment_status"] == "Returned_to_sender" for r in rs)
        assert j.carriers == len({r["carrier"] for r in rs if r["carrier"] is not None})


def test_status_counts(spark, case):
    recs = tb.distinct_records(case["env"])
    pairs = collections.defaultdict(list)
    days = collections.Counter()
    for r in recs:
        pairs[(r["carrier"], r["shipment_status"])].append(r["tracking_id"])
        days[(r["timestamp"].date(), r["shipment_status"])] += 1
    want = sorted(((c, s, len(v), len({x for x in v if x is not None})) for (c, s), v in pairs.items()), key=repr)
    got = sorted(_collect(jobs.status_counts_by_carrier(spark, case["dir"]), ["carrier", "shipment_status", "messages", "trackings"]), key=repr)
    assert got == want
    got_days = sorted(_collect(jobs.daily_status_counts(spark, case["dir"]), ["day", "shipment_status", "messages"]), key=repr)
    assert got_days == sorted(((d, s, n) for (d, s), n in days.items()), key=repr)


def test_status_transitions(spark, case):
    per = collections.defaultdict(list)
    for r in _ordered(case["env"]):
        if r["tracking_id"] is not None and r["shipment_status"] is not None:
            per[r["tracking_id"]].append(r["shipment_status"])
    want = collections.Counter()
    for seq in per.values():
        for a, b in zip(seq, seq[1:]):
            want[(a, b)] += 1
    got = {(r.from_status, r.to_status): r.transitions for r in jobs.status_transition_counts(spark, case["dir"]).collect()}
    assert got == dict(want)


def test_delivery_durations(spark, case):
    per = collections.defaultdict(list)
    for r in tb.distinct_records(case["env"]):
        if r["tracking_id"] is not None:
            per[r["tracking_id"]].append(r)
    want = {}
    for t, rs in per.items():
        shipped = [r["timestamp"] for r in rs if r["shipment_status"] == "Shipped"]
        if not shipped:
            continue
        s = min(shipped)
        dl = [r["timestamp"] for r in rs if r["shipment_status"] == "Delivered" and r["timestamp"] >= s]
        if dl:
            want[t] = (s, min(dl), (min(dl) - s) / dt.timedelta(microseconds=1) / 1e6)
    got = {r.tracking_id: (r.shipped_at, r.delivered_at, r.duration_seconds) for r in jobs.delivery_durations(spark, case["dir"]).collect()}
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][:2] == want[t][:2] and math.isclose(got[t][2], want[t][2], abs_tol=1e-6)


def test_approx_distinct_trackings_within_bound(spark, case):
    per = collections.defaultdict(set)
    for r in case["env"]:
        if r["tracking_id"] is not None:
            per[r["timestamp"].date()].add(r["tracking_id"])
    got = {r.day: r.trackings for r in jobs.approx_distinct_trackings_per_day(spark, case["dir"]).collect()}
    assert got.keys() == per.keys()
    for d, ids in per.items():
        assert got[d] >= 1 and abs(got[d] - len(ids)) <= 0.05 * len(ids)


def test_quality_mismatch_and_fill(spark, case):
    recs = tb.distinct_records(case["env"])
    want = []
    for r in recs:
        if r["tracking_id"] is None:
            want.append((r["topic"], r["partition"], r["offset"], "null_tracking_id"))
        if r["shipment_status"] is None:
            want.append((r["topic"], r["partition"], r["offset"], "invalid_status"))
    got = _collect(jobs.data_quality_violations(spark, case["dir"]), ["topic", "partition", "offset", "rule"])
    assert sorted(got) == sorted(want)

    mism = sorted(
        (r["topic"], r["partition"], r["offset"], bf.decode(r["key"]), r["tracking_id"])
        for r in recs
        if r["key"] is not None and r["tracking_id"] is not None and bf.decode(r["key"]) != r["tracking_id"]
    )
    got = sorted(_collect(jobs.key_tracking_mismatch(spark, case["dir"]), ["topic", "partition", "offset", "message_key", "tracking_id"]))
    assert got == mism

    fill = {r.field: (r.filled, r.records) for r in jobs.field_fill_counts(spark, case["dir"]).collect()}
    assert fill == {f: (sum(r[f] is not None for r in recs), len(recs)) for f in FIELDS}


def test_encode_keyed_json(spark, case):
    import json

    smoke = tb.rows(case["dir"], "smoke_events")
    got = [(bytes(r.key).decode(), json.loads(bytes(r.value).decode())) for r in jobs.encode_keyed_json(spark, case["dir"]).collect()]
    want = [(f"event-{s['event_id']}", {k: s[k] for k in ("event_id", "source", "message", "sent_at")}) for s in smoke]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_landing_lag(spark, case, verdicts):
    landed = collections.defaultdict(list)
    for _, reason, o in verdicts:
        if reason is None:
            landed[(o["topic"], o["partition"])].append(o["offset"])
    want = {}
    for k, recs in _by_partition(case["env"]).items():
        top = max(landed[k]) if landed.get(k) else None
        pending = sum(1 for o in recs if top is None or o > top)
        want[k] = (top, max(recs), pending)
    got = {(r.topic, r.partition): (r.landed_max_offset, r.log_max_offset, r.pending) for r in jobs.landing_lag(spark, case["dir"]).collect()}
    assert got == want
