"""Landing-line verdicts on hand-made odd lines agree with the plain-Python rules."""

import json

import brute_force as bf
from pyspark.sql import functions as F
from waybill.sources.landing import validate_lines

BASE = {
    "topic": "shipments", "partition": 1, "offset": 7, "kafka_timestamp": "2026-03-01T08:00:00.123Z",
    "ingested_at": "2026-03-01T09:00:00+01:00", "message_key": "TRUS1", "message_value": "TRUS1|a|DHL|x|US|Shipped",
    "message_size_bytes": 24,
}


def _with(**changes):
    obj = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


_DROP = object()

# Made-up landing lines, each breaking one rule (or none).
LINES = [
    json.dumps(BASE),
    _with(partition="1"),
    _with(offset=7.0),
    _with(offset=7.5),
    _with(topic=5),
    _with(message_value=["x"]),
    _with(message_key=None),
    _with(message_size_bytes=None),
    _with(message_size_bytes=2**31),
    _with(partition=-(2**31)),
    _with(offset=2**63),
    _with(kafka_timestamp="2026-03-01T08:00:00"),
    _with(kafka_timestamp="2026-03-01 08:00:00Z"),
    _with(ingested_at="2026-03-01T08:00:00.123456789Z"),
    _with(ingested_at=1772352000),
    _with(topic=None),
    _with(message_value=_DROP),
    _with(ingested_at=_DROP, kafka_timestamp=None),
    _with(extra={"nested": [1, 2]}),
    _with(message_value="Café 📦 \u0000 end"),
    json.dumps(BASE) + json.dumps(BASE),
    json.dumps(BASE) + " ]",
    json.dumps(BASE) + "  \t",
    "  " + json.dumps(BASE),
    '{"topic": "a", "topic": "b"}',
    '{"partition": NaN}',
    "[1, 2]",
    '"just a string"',
    json.dumps(BASE)[:-5],
    "",
    "   ",
]


def test_verdicts_match_rules(spark):
    df = spark.createDataFrame([("part-1.json", i + 1, l) for i, l in enumerate(LINES)], "part_file string, line_no int, line string")
    got = {r.line_no: (r.accepted, r.reason, r.partition, r.offset, r.kafka_timestamp, r.ingested_at, r.message_value)
           for r in validate_lines(df).collect()}
    for i, line in enumerate(LINES, start=1):
        verdict = bf.line_verdict(line)
        if verdict is None:
            assert i not in got, line
            continue
        reason, obj = verdict
        g = got[i]
        assert (g[0], g[1]) == (reason is None, reason), line
        if obj is not None and reason in (None, "missing_topic", "missing_message_value", "missing_ingested_at", "missing_kafka_timestamp"):
            assert (g[2], g[3], g[4], g[5], g[6]) == (
                obj["partition"], obj["offset"], obj["kafka_timestamp"], obj["ingested_at"], obj["message_value"]
            ), line


def test_repeated_extra_fields_and_short_timestamps_are_accepted(spark):
    """Made-up lines that are valid, if unusual."""
    lines = [_with(kafka_timestamp=t) for t in ("2026-03-01T00:00Z", "2026-03-01T02:00:00+0200", "2026-03-01T02:00:00.000+02")]
    lines.append(json.dumps(BASE)[:-1] + ', "extra": 1, "extra": 2}')
    lines.append(_with(message_value="x" * 1_000_000))
    found = validate_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select("accepted", "kafka_timestamp").collect()
    assert all(r.accepted for r in found)
    assert len({r.kafka_timestamp for r in found[:3]}) == 1


def test_very_long_and_deeply_nested_lines_are_accepted(spark):
    head, tail = json.dumps({**BASE, "message_value": "@"}).split("@")
    # Lengths come from a column: lines of constants would be parsed while the query is planned.
    long, deep = (F.col("id").cast("int") + n for n in (21_000_000, 1100))
    made = {
        "long text": F.concat(F.lit(head), F.repeat(F.lit("a"), long), F.lit(tail)),
        "nested": F.concat(F.lit(_with()[:-1] + ', "more": '), F.repeat(F.lit("["), deep), F.repeat(F.lit("]"), deep), F.lit("}")),
        "cut off": F.concat(F.lit(head), F.repeat(F.lit("a"), long)),
    }
    for name, line in made.items():
        lines = spark.range(1).select(F.lit("f").alias("part_file"), F.lit(1).alias("line_no"), line.alias("line"))
        found = validate_lines(lines).select("reason", F.length("message_value").alias("n")).first()
        assert tuple(found) == {"long text": (None, 21_000_000), "nested": (None, len(BASE["message_value"])), "cut off": ("malformed", None)}[name]
