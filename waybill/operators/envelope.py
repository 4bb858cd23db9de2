"""Operators over message-log records (the Kafka source schema).

All are narrow projections: they run inside the scan's stage, on batch and
streaming DataFrames alike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import text as tx
from waybill.functions.extract import DEFAULT_RULES, ExtractionRules, with_shipment_fields
from waybill.schemas import LANDING_COLUMNS, LOG_KEY, SHIPMENT_FIELDS


def clock_column(clock=None) -> Column:
    """A fixed timestamp literal when a clock is given, else the processing time.

    ``current_timestamp()`` is evaluated once per query execution, so every row
    of a batch (or of one micro-batch) shares the value.
    """
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def decode_envelope(envelopes: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; topic, partition, offset kept; timestamp renamed."""
    return envelopes.select(
        tx.utf8_text("key").alias("message_key"),
        tx.utf8_text("value").alias("message_value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
    )


def stamp_ingested_at(df: DataFrame, clock=None) -> DataFrame:
    """Add ``ingested_at``: the given clock, or one processing time per (micro-)batch."""
    return df.withColumn("ingested_at", clock_column(clock))


def message_size(envelopes: DataFrame) -> DataFrame:
    """Payload length in characters as the landing stream records it (not bytes)."""
    return envelopes.select(*LOG_KEY, tx.char_count("value").alias("message_size_bytes"))


def landing_projection(envelopes: DataFrame, clock=None) -> DataFrame:
    """The eight landing columns, in their fixed order, ready for the JSON sink."""
    return envelopes.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        clock_column(clock).alias("ingested_at"),
        tx.utf8_text("key").alias("message_key"),
        tx.utf8_text("value").alias("message_value"),
        tx.char_count("value").alias("message_size_bytes"),
    ).select(*LANDING_COLUMNS)


def normalize_payloads(envelopes: DataFrame) -> DataFrame:
    """Printable form of each payload: non-printable code points become one pipe each."""
    return envelopes.select(*LOG_KEY, tx.printable(tx.utf8_text("value")).alias("normalized"))


def strip_nul(envelopes: DataFrame) -> DataFrame:
    """The stored raw message: decoded payload with NUL characters removed."""
    return envelopes.select(*LOG_KEY, tx.strip_nul(tx.utf8_text("value")).alias("raw_message"))


def clean_text(envelopes: DataFrame) -> DataFrame:
    """clean_text applied to the printable form of each whole payload."""
    p = tx.printable(tx.utf8_text("value"))
    return envelopes.select(*LOG_KEY, tx.clean_text(p).alias("cleaned"))


def clean_items(envelopes: DataFrame) -> DataFrame:
    """clean_items applied to the printable form of each whole payload."""
    p = tx.printable(tx.utf8_text("value"))
    return envelopes.select(*LOG_KEY, tx.clean_items(p).alias("cleaned"))


def parse_shipments(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """All six shipment fields of every payload in one pass; no row is dropped."""
    decoded = envelopes.select(*LOG_KEY, tx.utf8_text("value").alias("_wb_text"))
    return with_shipment_fields(decoded, "_wb_text", rules).select(*LOG_KEY, *SHIPMENT_FIELDS)


def extract_field(envelopes: DataFrame, name: str, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """One extracted field per record (topic, partition, offset, <name>)."""
    if name not in SHIPMENT_FIELDS:
        raise ValueError(f"unknown shipment field {name!r}")
    return parse_shipments(envelopes, rules).select(*LOG_KEY, name)


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): replayed copies are identical, keep one.

    Copies agree on every column, so ``distinct()`` over the selected columns
    is the same as keeping one row per log key; it runs as a hash aggregate
    (no sort), and a partitioning on the log key already satisfies it.
    Otherwise it shuffles on the row's hash, so even a hot topic partition
    spreads evenly.
    """
    return envelopes.distinct()


def parsed_records(envelopes: DataFrame, columns: list, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """``columns`` of the distinct records: the log key, timestamp, message_key and the six fields are there to choose from.

    Fields are extracted before copies are dropped, so the shuffle carries
    the chosen columns and never a payload.
    """
    decoded = envelopes.select(
        *LOG_KEY,
        "timestamp",
        tx.utf8_text("key").alias("message_key"),
        tx.utf8_text("value").alias("_wb_text"),
    )
    parsed = with_shipment_fields(decoded, "_wb_text", rules)
    return distinct_records(parsed.select(*LOG_KEY, *[c for c in columns if c not in LOG_KEY]))
