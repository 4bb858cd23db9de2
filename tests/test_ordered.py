"""The skew-proof ordered scans agree with a brute-force scan in plain Python."""

import datetime as dt
import random

from waybill.operators.ordered import with_previous, with_run_number, with_running_max_before


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; a NULL group is a group too.
        g = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", None])
        rows.append((g, rng.randrange(0, 500), i, base + dt.timedelta(seconds=rng.randrange(0, 10**6))))
    rows.append(rows[5])  # an exact copy
    return rows


def _brute_previous(rows, distinct):
    data = sorted(set(rows) if distinct else rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[2]))
    out, prev = [], None
    for r in data:
        p = prev if prev is not None and prev[0] == r[0] else None
        out.append((r[0], r[1], r[2], p[2] if p else None))
        prev = r
    return sorted(out, key=repr)


def test_with_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o int, v long, t timestamp")
    got = with_previous(df, ["g"], ["o", "v"], ["v"], num_partitions=7, distinct=True)
    got = sorted([(r.g, r.o, r.v, r.prev_v) for r in got.collect()], key=repr)
    assert got == _brute_previous([r[:3] for r in rows], distinct=True)


def test_running_max_before_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o int, v long, t timestamp")
    got = with_running_max_before(df, ["g"], ["o", "v"], "t", "late_max", num_partitions=5, distinct=True)
    got = sorted([(r.g, r.o, r.v, r.late_max) for r in got.collect()], key=repr)
    data = sorted(set(rows), key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[2]))
    want, best, cur = [], None, object()
    for r in data:
        if r[0] != cur:
            cur, best = r[0], None
        want.append((r[0], r[1], r[2], best.replace(tzinfo=None) if best else None))
        best = r[3] if best is None else max(best, r[3])
    assert got == sorted(want, key=repr)


def test_scans_stay_exact_on_shuffled_input_and_share_one_exchange(spark):
    """Input read back from a shuffle arrives in varying order; the edges must still match the rows."""
    rows = _rows(4000, seed=11)
    df = spark.createDataFrame(rows, "g string, o int, v long, t timestamp").repartition(8, "v")
    want_prev = _brute_previous([r[:3] for r in rows], distinct=True)
    for _ in range(3):
        out = with_previous(df, ["g"], ["o", "v"], ["v"], num_partitions=7, distinct=True)
        got = sorted([(r.g, r.o, r.v, r.prev_v) for r in out.collect()], key=repr)
        assert got == want_prev
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "ReusedExchange" in plan


def test_run_numbers_match_brute_force(spark):
    """Few values, so that runs cross partition edges; one partition's edge falls inside a run, others between two."""
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", None]), i, rng.choice("xy" if i % 900 < 500 else "x")) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, o int, v string")
    want, last = {}, {}
    for g, o, v in rows:
        before, number = last.get(g, (None, 0))
        last[g] = (v, number + (v != before))
        want[o] = last[g][1]
    for parts in (1, 13, 400):
        got = {r.o: r.n for r in with_run_number(df, ["g"], ["o"], ["v"], "n", num_partitions=parts).collect()}
        assert got == want
    assert with_run_number(df.limit(0), ["g"], ["o"], ["v"], "n").count() == 0
