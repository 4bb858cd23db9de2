"""Payloads read by their record schema: decoded records, shipments and item child rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import text as tx
from waybill.functions.avro_record import decoded_record
from waybill.functions.extract import DEFAULT_RULES, ExtractionRules, with_shipment_fields
from waybill.operators.envelope import distinct_records
from waybill.schemas import LOG_KEY, SHIPMENT_FIELDS

# The shipment fields that are one text each, in binary records and in text payloads.
TEXT_FIELDS = [f for f in SHIPMENT_FIELDS if f != "item_list"]

# Payloads that are no binary record are text; any other decode error means a record that can't be read.
TEXT_PAYLOAD = "not_binary"


def avro_payload_decode(envelopes: DataFrame, schemas: dict) -> DataFrame:
    """Every record's payload decoded field by field by its schema version.

    One row per log row: the log key, schema_version, the six fields (items
    as an array) and decode_error (NULL when the record decoded exactly;
    else not_binary, unknown_schema_version, truncated, malformed,
    trailing_bytes or null_payload). ``schemas`` comes from
    ``avro_record.writer_schemas``.
    """
    decoded = envelopes.select(*LOG_KEY, decoded_record("value", schemas).alias("_wb_rec"))
    return decoded.select(*LOG_KEY, "_wb_rec.*")


def _read_both_ways(records: DataFrame, schemas: dict, rules: ExtractionRules) -> DataFrame:
    """``records`` with the decoded record ``_wb_rec``, the six fields the text rules find, and ``items`` from whichever holds."""
    parsed = with_shipment_fields(records.withColumn("_wb_text", tx.utf8_text("value")), "_wb_text", rules, item_span_col="_wb_span")
    parsed = parsed.withColumn("_wb_rec", decoded_record("value", schemas))
    from_text = F.filter(
        F.transform(F.split(F.col("_wb_span"), r"\|+"), lambda part: tx.clean_items(part)),
        lambda item: item.isNotNull(),
    )
    exact = F.col("_wb_rec.decode_error").isNull()
    return parsed.withColumn("decoded", exact).withColumn("items", F.when(exact, F.col("_wb_rec.items")).otherwise(from_text))


def item_child_rows(envelopes: DataFrame, schemas: dict, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """One child row per item of each distinct record: its tracking id, position and name.

    Binary payloads give their exact item array. Text payloads give the
    item span the text rules find (from the carrier to the destination
    code), split at separators, each part cleaned like an item list; empty
    parts are dropped. ``source`` says which way the items were read.
    """
    records = _read_both_ways(envelopes.select(*LOG_KEY, "value"), schemas, rules).select(
        *LOG_KEY,
        F.when(F.col("decoded"), F.col("_wb_rec.tracking_id")).otherwise(F.col("tracking_id")).alias("tracking_id"),
        F.when(F.col("decoded"), F.lit("record")).otherwise(F.lit("text")).alias("source"),
        "items",
    )
    rows = distinct_records(records).select("*", F.posexplode("items").alias("_wb_pos", "item"))
    return rows.select(
        *LOG_KEY, "tracking_id", (F.col("_wb_pos") + 1).cast("int").alias("item_index"), "item", "source"
    )


def decoded_shipments(records: DataFrame, schemas: dict, rules: ExtractionRules = DEFAULT_RULES, also: list = ()) -> DataFrame:
    """Shipment fields of each record (log key, timestamp, value): from its schema, or by the text rules for text payloads.

    ``decoded`` tells which. Decoded text is kept as it is, but an empty one
    is NULL. ``items`` is an array, empty if there are none. ``reject`` is
    the reason why a record can't be loaded (no payload, unknown schema,
    malformed record), else NULL. Columns named in ``also`` are kept.
    """
    error = F.col("_wb_rec.decode_error")
    fields = [F.when(F.col("decoded"), F.nullif(F.col(f"_wb_rec.{f}"), F.lit(""))).otherwise(F.col(f)).alias(f) for f in TEXT_FIELDS]
    return _read_both_ways(records, schemas, rules).select(
        *LOG_KEY,
        "timestamp",
        "value",
        *also,
        "decoded",
        *fields,
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.when(error != TEXT_PAYLOAD, error).alias("reject"),
    )


def extraction_accuracy(envelopes: DataFrame, schemas: dict, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """How often the text rules find the true value of each shipment field, per schema version.

    The truth is the field of the binary record, cleaned like extracted text
    (items joined by spaces first). Per distinct record that decodes, a field
    is ``correct``, ``wrong`` (another value), ``missed`` (nothing found) or
    ``invented`` (the record has none). One aggregate over all six fields.
    """
    both = _read_both_ways(envelopes.select(*LOG_KEY, "value"), schemas, rules).where("decoded")
    truths = {f: F.array_join("_wb_rec.items", " ") if f == "item_list" else F.col(f"_wb_rec.{f}") for f in SHIPMENT_FIELDS}
    compared = F.array(*[
        F.struct(F.lit(f).alias("field"), tx.clean_text(truth).alias("truth"), F.col(f).alias("found")) for f, truth in truths.items()
    ])
    records = distinct_records(both.select(*LOG_KEY, F.col("_wb_rec.schema_version").alias("schema_version"), compared.alias("compared")))
    rows = records.select("schema_version", F.inline("compared"))
    truth, found = F.col("truth"), F.col("found")
    return rows.groupBy("schema_version", "field").agg(
        F.count("*").alias("records"),
        F.count_if(truth == found).alias("correct"),
        F.count_if(truth != found).alias("wrong"),
        F.count_if(truth.isNotNull() & found.isNull()).alias("missed"),
        F.count_if(truth.isNull() & found.isNotNull()).alias("invented"),
    )


def unlisted_field_values(envelopes: DataFrame, schemas: dict, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Carriers and statuses that binary records carry but the extraction rules don't list.

    One row per field and exact value: distinct records and shipments with
    it, and when it was first and last seen.
    """
    record = envelopes.select(*LOG_KEY, "timestamp", decoded_record("value", schemas).alias("_wb_rec")).where("_wb_rec.decode_error is null")
    listed = {"carrier": rules.carriers, "shipment_status": rules.statuses}
    found = F.array(*[
        F.struct(F.lit(f).alias("field"), F.when(~F.col(f"_wb_rec.{f}").isin("", *known), F.col(f"_wb_rec.{f}")).alias("value"))
        for f, known in listed.items()
    ])
    unlisted = record.select(*LOG_KEY, "timestamp", F.nullif("_wb_rec.tracking_id", F.lit("")).alias("tracking_id"), F.inline(found))
    return distinct_records(unlisted.where("value is not null")).groupBy("field", "value").agg(
        F.count("*").alias("records"),
        F.countDistinct("tracking_id").alias("shipments"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
