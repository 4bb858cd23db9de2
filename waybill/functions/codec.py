"""Encoding of outbound events as message records (key and value bytes)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_keyed_json(events: DataFrame, key_prefix: str = "event-") -> DataFrame:
    """Each event as a message record: UTF-8 key ``event-<id>``, JSON object value.

    The value has exactly the members event_id (a JSON integer), source,
    message and sent_at (strings copied unchanged).
    """
    value = F.to_json(F.struct("event_id", "source", "message", "sent_at"))
    return events.select(
        F.concat(F.lit(key_prefix), F.col("event_id").cast("string")).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
