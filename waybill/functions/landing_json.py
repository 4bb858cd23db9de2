"""Validation and typed decoding of landing lines, as built-in expressions.

A landing line is accepted when it is exactly one JSON object (only white
space after it), each present landing field has its JSON type, and the six
required fields are present and not null. The checks use Spark's VARIANT
parser, so the JSON type of every field is known exactly: a string ``"3"`` in
``partition`` is a wrong type, not a silently cast number.

Spark's JSON parsers stop after the first complete value, so a line of two
glued objects would parse as one. The line is therefore also parsed inside
two wrappers, ``[line]`` and ``{"v": line}``: trailing text of any kind breaks
at least one of them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps are ISO-8601 text with a zone: Z, +hh:mm, +hhmm or +hh; seconds and fraction are optional.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"
ZONED = r"(Z|[+-]\d{2}(:?\d{2})?)$"

REQUIRED = ["topic", "partition", "offset", "kafka_timestamp", "ingested_at", "message_value"]
STRING_FIELDS = ["topic", "message_key", "message_value"]
INT_FIELDS = ["partition", "message_size_bytes"]
LONG_FIELDS = ["offset"]
TIMESTAMP_FIELDS = ["kafka_timestamp", "ingested_at"]

# Exact JSON, with strings and numbers of any length. Nesting is bounded by what a task's stack can hold.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "1200",
}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return line.rlike(r"^\s*$")


def landing_line_columns(line: Column, prefix: str = "_wb_") -> list:
    """Stages of helper columns for the parse of a line, each a name -> expression dict.

    A stage reads only the columns of earlier stages; each stage is computed
    once per line (see ``waybill.functions.once``). The first holds the two
    parses; the second reads each field's JSON type and value once from the
    parsed object (``$[0].<field>``) and parses the timestamps.
    """
    w1, w2 = prefix + "w1", prefix + "w2"

    def at(name):
        return f"variant_get({w1}, '$[0].{name}')"

    fields = {}
    for name in STRING_FIELDS + INT_FIELDS + LONG_FIELDS + TIMESTAMP_FIELDS:
        fields[prefix + "t_" + name] = F.expr(f"schema_of_variant({at(name)})")
    for name in STRING_FIELDS:
        fields[prefix + "s_" + name] = F.expr(f"try_variant_get({w1}, '$[0].{name}', 'string')")
    for name in INT_FIELDS + LONG_FIELDS:
        fields[prefix + "n_" + name] = F.expr(f"try_variant_get({w1}, '$[0].{name}', 'bigint')")
    for name in TIMESTAMP_FIELDS:
        text = F.expr(f"try_variant_get({w1}, '$[0].{name}', 'string')")
        fields[prefix + "ts_" + name] = F.try_to_timestamp(F.when(F.substring_index(text, "T", -1).rlike(ZONED), text), F.lit(TIMESTAMP_FORMAT))
    fields[prefix + "one"] = (
        F.col(w1).isNotNull()
        & F.col(w2).isNotNull()
        & F.expr(f"variant_get({w1}, '$[1]')").isNull()
        & F.coalesce(F.startswith(F.expr(f"schema_of_variant(variant_get({w1}, '$[0]'))"), F.lit("OBJECT")), F.lit(False))
    )
    return [
        {
            w1: F.from_json(F.concat(F.lit("["), line, F.lit("]")), "variant", JSON_OPTIONS),
            w2: F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "variant", JSON_OPTIONS),
        },
        fields,
    ]


def helper_columns(prefix: str = "_wb_") -> list:
    """Names of every helper column the stages add (to drop them afterwards)."""
    names = []
    for stage in landing_line_columns(F.lit(None), prefix):
        names.extend(stage)
    return names


def parsed_ok(prefix: str = "_wb_") -> Column:
    """Exactly one JSON object, every present non-null landing field of its JSON type."""
    def t(name):
        return F.col(prefix + "t_" + name)

    ok = F.col(prefix + "one")
    for name in STRING_FIELDS:
        ok = ok & (t(name).isNull() | t(name).isin("VOID", "STRING"))
    for name in INT_FIELDS:
        n = F.col(prefix + "n_" + name)
        ok = ok & (t(name).isNull() | (t(name) == "VOID") | ((t(name) == "BIGINT") & n.between(INT_MIN, INT_MAX)))
    for name in LONG_FIELDS:
        ok = ok & (t(name).isNull() | t(name).isin("VOID", "BIGINT"))
    for name in TIMESTAMP_FIELDS:
        ts = F.col(prefix + "ts_" + name)
        ok = ok & (t(name).isNull() | (t(name) == "VOID") | ((t(name) == "STRING") & ts.isNotNull()))
    return F.coalesce(ok, F.lit(False))


def landing_fields(prefix: str = "_wb_") -> dict:
    """The eight typed landing columns from the helper columns (NULL when absent)."""
    return {
        "topic": F.col(prefix + "s_topic"),
        "partition": F.col(prefix + "n_partition").cast("int"),
        "offset": F.col(prefix + "n_offset"),
        "kafka_timestamp": F.col(prefix + "ts_kafka_timestamp"),
        "ingested_at": F.col(prefix + "ts_ingested_at"),
        "message_key": F.col(prefix + "s_message_key"),
        "message_value": F.col(prefix + "s_message_value"),
        "message_size_bytes": F.col(prefix + "n_message_size_bytes").cast("int"),
    }


def rejection_reason(parsed_ok: Column) -> Column:
    """NULL for an accepted line, else malformed or missing_<first absent required field>.

    Reads the typed landing columns by name, so call it after ``landing_fields``.
    """
    reason = F.when(~parsed_ok, F.lit("malformed"))
    for name in REQUIRED:
        reason = reason.when(F.col(name).isNull(), F.lit("missing_" + name))
    return reason
