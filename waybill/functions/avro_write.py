"""Writing binary shipment payloads by an Avro record schema, with built-in expressions only.

The counterpart of ``avro_record``: a zero byte, the schema version in four
big-endian bytes, then the fields in Avro binary encoding. Bytes are put
together as hexadecimal text, which Spark can join across an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A size is stored doubled, seven bits a byte; five bytes hold more than a value of the log can be long.
SIZE_BYTES = 5


def _size(n: Column) -> Column:
    """Hex text of a number that is not negative."""
    doubled = F.shiftleft(n.cast("long"), 1)
    parts = []
    for k in range(SIZE_BYTES):
        more = F.when(doubled >= 1 << 7 * (k + 1), 128).otherwise(0)
        byte = F.lpad(F.hex(F.shiftright(doubled, 7 * k).bitwiseAND(127) + more), 2, "0")
        parts.append(byte if k == 0 else F.when(doubled >= 1 << 7 * k, byte).otherwise(""))
    return F.concat(*parts)


def _text(value: Column) -> Column:
    value = F.coalesce(value, F.lit(""))
    return F.concat(_size(F.octet_length(value)), F.hex(value.cast("binary")))


def _texts(values: Column) -> Column:
    """A list as one block without its size in bytes; an empty or missing list has no block."""
    block = F.concat(_size(F.size(values)), F.array_join(F.transform(values, _text), ""))
    return F.concat(F.when(F.size(values) > 0, block).otherwise(""), F.lit("00"))


def _field(value: Column, kind) -> Column:
    if kind == "string":
        return _text(value)
    if isinstance(kind, dict) and kind.get("type") == "array" and kind["items"] == "string":
        return _texts(value)
    if isinstance(kind, list) and set(kind) == {"null", "string"}:
        here, absent = _size(F.lit(kind.index("string"))), _size(F.lit(kind.index("null")))
        return F.when(value.isNull(), absent).otherwise(F.concat(here, _text(value)))
    raise ValueError(f"unsupported schema {kind!r}")


def encoded_record(fields: list, version: int) -> Column:
    """The payload of a row under the given record fields; each is read from the column of its name.

    A NULL is written as null where the schema allows it, else as empty text
    or an empty list.
    """
    return F.unhex(F.concat(F.lit(f"00{version:08x}"), *(_field(F.col(f["name"]), f["type"]) for f in fields)))
