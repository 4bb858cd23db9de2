"""Rewriting a mixed message log into a topic whose payloads all follow the newest record schema.

A published message carries the place and time of its source record in its
headers, since a topic gives every message a new offset.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.avro_write import encoded_record
from waybill.operators.envelope import distinct_records
from waybill.operators.payloads import TEXT_FIELDS, decoded_shipments
from waybill.schemas import LOG_KEY

SOURCE_HEADERS = {"topic": "string", "partition": "int", "offset": "long", "timestamp": "timestamp"}


def latest_schema_messages(envelopes: DataFrame, schemas: dict) -> DataFrame:
    """``key``, ``value`` and ``headers`` of one message per shipment record of the log.

    Binary records are read by their own schema, text payloads by the text
    rules. Records without any shipment text (test events, noise) and those
    that can't be read have no message. Copies count once.
    """
    newest = max(schemas)
    read = decoded_shipments(envelopes, schemas, also=["key"]).where(F.col("reject").isNull() & F.coalesce(*TEXT_FIELDS).isNotNull())
    written = read.select(*SOURCE_HEADERS, "key", encoded_record(schemas[newest], newest).alias("value"))
    as_text = {c: F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in SOURCE_HEADERS.items()}
    headers = [F.struct(F.lit(f"source_{c}").alias("key"), x.cast("string").cast("binary").alias("value")) for c, x in as_text.items()]
    return distinct_records(written).select("key", "value", F.array(*headers).alias("headers"))


def unreadable_records(envelopes: DataFrame, schemas: dict) -> DataFrame:
    """The log records that can't be converted, as they are, with the ``reason``."""
    read = decoded_shipments(envelopes, schemas, also=["key"]).where("reject is not null")
    return distinct_records(read.select(*LOG_KEY, "timestamp", F.col("reject").alias("reason"), "key", "value"))


def republish_latest_schema(envelopes: DataFrame, schemas: dict, publish: Callable[[DataFrame], None], quarantine: str) -> None:
    """Hand the messages to ``publish`` and write the unreadable records to the new folder ``quarantine``."""
    unreadable_records(envelopes, schemas).write.mode("errorifexists").parquet(quarantine)
    if schemas:
        publish(latest_schema_messages(envelopes, schemas))


def source_records(messages: DataFrame) -> DataFrame:
    """Published messages under the place and time of their source records: topic, partition, offset, key, timestamp, value."""
    header = F.map_from_entries("headers")
    found = {c: header[f"source_{c}"].cast("string") for c in SOURCE_HEADERS}
    place = [F.timestamp_micros(x.cast("long")).alias(c) if c == "timestamp" else x.cast(SOURCE_HEADERS[c]).alias(c) for c, x in found.items()]
    return messages.select(*place, "key", "value").select(*LOG_KEY, "key", "timestamp", "value")
