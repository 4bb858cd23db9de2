"""Decoding binary shipment payloads by their Avro record schema.

Binary payloads are framed as: one zero byte, a 4-byte big-endian schema
version, then an Avro binary record written with that version's schema.
Reading the record field by field gives exact values (an item name may
contain any byte, a length that happens to be printable is not mistaken for
text), unlike the text rules.

The Avro SQL functions are not part of core Spark, so decoding runs as an
Arrow function: the same field of all payloads in a batch is read at once.
Supported types are those shipment schemas use: string, long, int, arrays of
these, and unions with null.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECODED = T.StructType(
    [
        T.StructField("schema_version", T.LongType()),
        T.StructField("tracking_id", T.StringType()),
        T.StructField("event_message", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("destination_code", T.StringType()),
        T.StructField("shipment_status", T.StringType()),
        T.StructField("decode_error", T.StringType()),
    ]
)


def writer_schemas(table: DataFrame) -> dict:
    """Record fields by schema version, from a table of ``schema_version`` and ``schema`` (one row per version)."""
    return {int(r["schema_version"]): json.loads(r["schema"])["fields"] for r in table.collect()}


def make_decoder(schemas: dict):
    """A function decoding an Arrow array of payloads into one of DECODED structs.

    Everything it needs is defined inside it, so Spark ships it to the
    executors by value and they need no import of this package.
    """

    def decode(values):
        import numpy as np
        import pyarrow as pa

        column = values.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        place, end = offsets[:-1].copy(), offsets[1:]
        error = np.zeros(len(values), np.int8)  # a place in ``reasons``, 0 for none

        def fail(rows, reason):
            if len(rows):
                error[rows[error[rows] == 0]] = reasons.index(reason)

        def read_long(rows):
            """Zigzag numbers of variable length, one per row; 0 for a row that fails."""
            out, live = np.zeros(len(rows), np.uint64), np.arange(len(rows))
            for shift in range(0, 70, 7):
                cut = place[rows[live]] >= end[rows[live]]
                fail(rows[live[cut]], "truncated")
                out[live[cut]] = 0
                live = live[~cut]
                byte = data[place[rows[live]]]
                out[live] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
                place[rows[live]] += 1
                live = live[byte > 127]
                if not len(live):
                    break
            fail(rows[live], "malformed")
            out[live] = 0
            return (out >> np.uint64(1)).view(np.int64) ^ -(out & np.uint64(1)).view(np.int64)

        def read_span(rows):
            """First byte and size of one string per row."""
            size = read_long(rows)
            bad = (size < 0) | (size > end[rows] - place[rows])
            fail(rows[bad], "truncated")
            size[bad] = 0
            start = place[rows]
            place[rows] += size
            return start, size

        def strings(start, size):
            stop = np.cumsum(size)
            cells = data[np.repeat(start - stop + size, size) + np.arange(size.sum())]
            found = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, stop).astype(np.int32)), pa.py_buffer(cells)])
            try:
                return found.cast(pa.string())
            except pa.ArrowInvalid:
                return pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())

        def read_array(items, rows):
            # Of texts, only their places are noted in the loop; long lists have many turns of it.
            take = read_span if items == "string" else lambda rows: read(items, rows)
            owner, parts, live = [rows[:0]], [take(rows[:0])], np.arange(len(rows))
            while len(live):
                left = read_long(rows[live])
                sized = live[left < 0]
                read_long(rows[sized])  # the block's size in bytes
                left = np.abs(left)
                # An item takes a byte at least.
                over = left > end[rows[live]] - place[rows[live]]
                fail(rows[live[over]], "truncated")
                left[over] = 0
                live, left = live[left > 0], left[left > 0]
                unread = live
                while len(unread):
                    owner.append(unread)
                    parts.append(take(rows[unread]))
                    left = left - 1
                    unread, left = unread[left > 0], left[left > 0]
                    sound = error[rows[unread]] == 0
                    unread, left = unread[sound], left[sound]
                live = live[error[rows[live]] == 0]
            owner = np.concatenate(owner)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(rows) + 1)).astype(np.int32)
            if items == "string":
                return pa.ListArray.from_arrays(pa.array(bounds), strings(*(np.concatenate(x)[order] for x in zip(*parts))))
            return pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(parts).take(pa.array(order)))

        def placed(count, parts):
            """One array of ``count`` values from (rows, values) pairs; null elsewhere."""
            at = np.full(count, -1)
            at[np.concatenate([rows for rows, _ in parts])] = np.arange(sum(len(rows) for rows, _ in parts))
            return pa.concat_arrays([x for _, x in parts]).take(pa.array(at, mask=at < 0))

        def read_union(branches, rows):
            branch = read_long(rows)
            fail(rows[(branch < 0) | (branch >= len(branches))], "malformed")
            chosen = [(np.flatnonzero(branch == k), b) for k, b in enumerate(branches) if b != "null"]
            return placed(len(rows), [(at, read(b, rows[at])) for at, b in chosen])

        def read(kind, rows):
            if kind == "string":
                return strings(*read_span(rows))
            if kind in ("long", "int"):
                return pa.array(read_long(rows))
            if isinstance(kind, list):
                return read_union(kind, rows)
            if isinstance(kind, dict) and kind.get("type") == "array":
                return read_array(kind["items"], rows)
            if isinstance(kind, dict) and isinstance(kind.get("type"), str) and kind["type"] in ("string", "long", "int"):
                return read(kind["type"], rows)
            raise ValueError(f"unsupported schema {kind!r}")

        every = np.arange(len(values))
        fail(every[values.is_null().to_numpy(zero_copy_only=False)], "null_payload")
        framed = every[end - place >= 5]
        framed = framed[data[place[framed]] == 0]
        fail(np.setdiff1d(every, framed), "not_binary")
        version = np.zeros(len(values), np.int64)
        for k in range(1, 5):
            version[framed] = version[framed] << 8 | data[place[framed] + k]
        place[framed] += 5
        fail(framed[~np.isin(version[framed], list(schemas))], "unknown_schema_version")
        known = {}
        for number, fields in schemas.items():
            rows = framed[version[framed] == number]
            for field in fields:
                known.setdefault(field["name"], []).append((rows, read(field["type"], rows)))
            fail(rows[place[rows] != end[rows]], "trailing_bytes")

        failed = pa.array(error > 0)
        known_version = np.isin(version, list(schemas)) & np.isin(every, framed)
        columns = [pa.array(version, mask=~known_version)]
        for name, kind in zip(names, kinds, strict=True):
            kind = pa.list_(pa.string()) if kind == "array" else pa.string()
            found = placed(len(values), known[name]).cast(kind) if name in known and len(values) else pa.nulls(len(values), kind)
            columns.append(pa.compute.if_else(failed, pa.scalar(None, kind), found))
        # The readers call each other. That circle would keep the batch's payloads until Python next looks for circles.
        read = None
        return pa.StructArray.from_arrays([*columns, pa.array(reasons, pa.string()).take(pa.array(error))], all_names)

    reasons = [None, "null_payload", "not_binary", "unknown_schema_version", "truncated", "malformed", "trailing_bytes"]
    all_names = DECODED.fieldNames()
    names, kinds = all_names[1:-1], [f.dataType.typeName() for f in DECODED.fields[1:-1]]
    return decode


def decoded_record(value_col, schemas: dict) -> Column:
    """Struct column of the decoded record (see DECODED) for a binary payload column.

    ``schemas`` holds the record fields of every schema version (see
    ``writer_schemas``). The optimiser copies a deterministic function into
    filters on its result, and each copy decodes again in a Python worker of
    its own; so this one is declared nondeterministic.
    """
    udf = F.arrow_udf(make_decoder(schemas), DECODED).asNondeterministic()
    return udf(F.col(value_col) if isinstance(value_col, str) else value_col)
