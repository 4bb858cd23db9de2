"""Small helpers to read test tables as plain Python rows."""

import datetime as dt
import os

import pyarrow.parquet as pq


def table_dir(data_root, name):
    return os.path.join(data_root, name)


def rows(tables_dir, table):
    """The table as a list of dicts; timestamps as naive UTC datetimes."""
    t = pq.read_table(os.path.join(tables_dir, f"{table}.parquet"))
    out = t.to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return out


def distinct_records(envelopes):
    seen = {}
    for r in envelopes:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def committed_lines(tables_dir):
    import re

    files = rows(tables_dir, "landing_files")
    ok = {f["part_file"] for f in files if f["batch_id"] is not None and re.match(r"^part-.*\.json$", f["part_file"])}
    return [l for l in rows(tables_dir, "landing_lines") if l["part_file"] in ok]
