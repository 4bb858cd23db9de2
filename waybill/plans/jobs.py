"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) -> DataFrame.

``tables_dir`` holds the flow's tables as Parquet: ``envelopes`` (the
message log), ``landing_files`` and ``landing_lines`` (listing and lines of
the JSON landing folder), ``shipment_events`` (the stored shipment table)
and ``smoke_events`` (outbound test events). Jobs read only the columns they
need, so the scans are pruned; none writes into ``tables_dir``.

Jobs that stamp times use a fixed clock so that reruns are reproducible.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.avro_record import writer_schemas
from waybill.functions.codec import encode_keyed_json as _encode_keyed_json
from waybill.operators import envelope as env
from waybill.operators import log_stats, payloads, reads, reconcile, records, shipments
from waybill.operators import merge as mg
from waybill.operators.balance import spread
from waybill.plans import load as ld
from waybill.schemas import KEY, LOG_KEY
from waybill.session import work_folder
from waybill.sources import landing as lnd
from waybill.sources.table import ShipmentTable, ensure_parquet_table

# Fixed clocks of a repeatable replay: when records were landed, and loaded.
REPLAY_INGEST_CLOCK = "2026-04-01T00:00:00Z"
REPLAY_LOAD_CLOCK = "2026-04-02T00:00:00Z"

# DuckDB statements of fixed-clock results, over the tables registered under their names.
STAMP_INGESTED_AT_SQL = """
SELECT topic, "partition", "offset", TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at FROM envelopes
"""
ENSURE_TARGET_TABLE_SQL = "SELECT * FROM shipment_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def envelopes(spark, tables_dir) -> DataFrame:
    return spread(read_table(spark, tables_dir, "envelopes"), LOG_KEY)


def landing_lines(spark, tables_dir) -> DataFrame:
    return spread(read_table(spark, tables_dir, "landing_lines"), ["part_file", "line_no"])


def committed_lines(spark, tables_dir) -> DataFrame:
    """Lines of committed data files, from the folder's listing and lines tables."""
    files = read_table(spark, tables_dir, "landing_files")
    return lnd.committed_data_lines(files, landing_lines(spark, tables_dir))


def validated_lines(spark, tables_dir) -> DataFrame:
    return lnd.validate_lines(committed_lines(spark, tables_dir))


def incoming_records(spark, tables_dir) -> DataFrame:
    """One shipment record per key from the accepted lines, latest landed copy winning."""
    accepted = lnd.accepted_rows(validated_lines(spark, tables_dir))
    return records.dedup_by_offset(records.shipment_records(accepted))


def stored_table(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "shipment_events")


def working_table(spark, tables_dir, folder) -> ShipmentTable:
    """A table in ``folder`` that starts out as the stored one, which is only read."""
    return ShipmentTable(spark, f"{folder}/table", initial=table_path(tables_dir, "shipment_events"))


def stored_for_reparse(spark, tables_dir) -> DataFrame:
    return spread(stored_table(spark, tables_dir), KEY)


# -- payload text and extraction ------------------------------------------------

def normalize_payloads(spark, tables_dir):
    return env.normalize_payloads(envelopes(spark, tables_dir))


def strip_nul(spark, tables_dir):
    return env.strip_nul(envelopes(spark, tables_dir))


def clean_text(spark, tables_dir):
    return env.clean_text(envelopes(spark, tables_dir))


def clean_items(spark, tables_dir):
    return env.clean_items(envelopes(spark, tables_dir))


def extract_tracking_id(spark, tables_dir):
    return env.extract_field(envelopes(spark, tables_dir), "tracking_id")


def extract_carrier(spark, tables_dir):
    return env.extract_field(envelopes(spark, tables_dir), "carrier")


def extract_status(spark, tables_dir):
    return env.extract_field(envelopes(spark, tables_dir), "shipment_status")


def extract_destination(spark, tables_dir):
    return env.extract_field(envelopes(spark, tables_dir), "destination_code")


def extract_event_message(spark, tables_dir):
    return env.extract_field(envelopes(spark, tables_dir), "event_message")


def extract_item_list(spark, tables_dir):
    return env.extract_field(envelopes(spark, tables_dir), "item_list")


def parse_shipments(spark, tables_dir):
    return env.parse_shipments(envelopes(spark, tables_dir))


# -- envelope projections -------------------------------------------------------

def decode_envelope(spark, tables_dir):
    return env.decode_envelope(envelopes(spark, tables_dir))


def stamp_ingested_at(spark, tables_dir, clock=REPLAY_INGEST_CLOCK):
    e = envelopes(spark, tables_dir).select("topic", "partition", "offset")
    return env.stamp_ingested_at(e, clock)


def message_size(spark, tables_dir):
    return env.message_size(envelopes(spark, tables_dir))


def landing_projection(spark, tables_dir, clock=REPLAY_INGEST_CLOCK):
    return env.landing_projection(envelopes(spark, tables_dir), clock)


# -- landing lines ----------------------------------------------------------------

def require_fields(spark, tables_dir):
    return records.require_fields(validated_lines(spark, tables_dir))


def quarantine_rejects(spark, tables_dir, clock=REPLAY_LOAD_CLOCK):
    """Load the accepted lines into a copy of the stored table and set the rejected ones aside; the quarantine table."""
    run = work_folder(spark, "quarantine")
    validated = validated_lines(spark, tables_dir).checkpoint()
    quarantine = ld.QuarantineTable(spark, f"{run}/quarantine")
    quarantine.publish(records.quarantine_rejects(validated))
    if not validated.where("accepted").isEmpty():
        ld.merge_lines(validated, working_table(spark, tables_dir, run), clock)
    return quarantine.read()


def shipment_records(spark, tables_dir):
    return records.shipment_records(lnd.accepted_rows(validated_lines(spark, tables_dir)))


def dedup_by_offset(spark, tables_dir):
    return incoming_records(spark, tables_dir)


def load_summary(spark, tables_dir):
    return mg.load_summary(validated_lines(spark, tables_dir))


def landing_file_audit(spark, tables_dir):
    files = read_table(spark, tables_dir, "landing_files")
    return records.landing_file_audit(files, landing_lines(spark, tables_dir))


def duplicate_offsets(spark, tables_dir):
    return records.duplicate_offsets(lnd.accepted_rows(validated_lines(spark, tables_dir)))


def landing_lag(spark, tables_dir):
    accepted = lnd.accepted_rows(validated_lines(spark, tables_dir))
    return log_stats.landing_lag(envelopes(spark, tables_dir), accepted)


# -- merge into the stored table -----------------------------------------------------

def upsert_by_key(spark, tables_dir, clock=REPLAY_LOAD_CLOCK):
    return mg.upsert_by_key(stored_table(spark, tables_dir), incoming_records(spark, tables_dir), clock)


def stamp_loaded_at(spark, tables_dir, clock=REPLAY_LOAD_CLOCK):
    accepted = lnd.accepted_rows(validated_lines(spark, tables_dir)).select(
        "topic", F.col("partition").alias("partition_id"), F.col("offset").alias("kafka_offset")
    )
    return mg.loaded_at_after_load(stored_table(spark, tables_dir), accepted, clock)


def merge_change_counts(spark, tables_dir):
    return mg.merge_change_counts(stored_table(spark, tables_dir), incoming_records(spark, tables_dir))


def ensure_target_table(spark, tables_dir):
    """The shipment table at its location, created empty only if absent."""
    return ensure_parquet_table(spark, table_path(tables_dir, "shipment_events"))


def reconcile_stages(spark, tables_dir):
    accepted = lnd.accepted_rows(validated_lines(spark, tables_dir))
    return reconcile.reconcile_stages(envelopes(spark, tables_dir), accepted, stored_table(spark, tables_dir))


def reparse_backfill(spark, tables_dir, clock=REPLAY_LOAD_CLOCK):
    """Write a copy of the stored table with its fields extracted anew; what changed, row by row."""
    ld.write_reparsed_table(working_table(spark, tables_dir, work_folder(spark, "reparse")), clock)
    return ld.reparse_backfill(stored_for_reparse(spark, tables_dir))


# -- reads of the stored table ------------------------------------------------------

def latest_events(spark, tables_dir, n=20):
    return reads.latest_events(stored_table(spark, tables_dir), n)


def latest_events_per_partition(spark, tables_dir, n=5):
    return reads.latest_events_per_partition(stored_table(spark, tables_dir), n)


def latest_events_by_time(spark, tables_dir, n=20):
    return reads.latest_events_by_time(stored_table(spark, tables_dir), n)


# -- message-log health -------------------------------------------------------------

def offset_gaps(spark, tables_dir):
    return log_stats.offset_gaps(envelopes(spark, tables_dir))


def partition_offset_ranges(spark, tables_dir):
    return log_stats.partition_offset_ranges(envelopes(spark, tables_dir))


def out_of_order_messages(spark, tables_dir):
    return log_stats.out_of_order_messages(envelopes(spark, tables_dir))


def top_message_keys(spark, tables_dir, k=10):
    return log_stats.top_message_keys(envelopes(spark, tables_dir), k)


def payload_size_quantiles(spark, tables_dir):
    return log_stats.payload_size_quantiles(envelopes(spark, tables_dir))


def tombstone_messages(spark, tables_dir):
    return log_stats.tombstone_messages(envelopes(spark, tables_dir))


def payload_byte_audit(spark, tables_dir):
    return log_stats.payload_byte_audit(envelopes(spark, tables_dir))


# -- shipments ------------------------------------------------------------------------

def shipment_current_status(spark, tables_dir):
    return shipments.shipment_current_status(envelopes(spark, tables_dir))


def shipment_journey(spark, tables_dir):
    return shipments.shipment_journey(envelopes(spark, tables_dir))


def status_counts_by_carrier(spark, tables_dir):
    return shipments.status_counts_by_carrier(envelopes(spark, tables_dir))


def daily_status_counts(spark, tables_dir):
    return shipments.daily_status_counts(envelopes(spark, tables_dir))


def status_transition_counts(spark, tables_dir):
    return shipments.status_transition_counts(envelopes(spark, tables_dir))


def delivery_durations(spark, tables_dir):
    return shipments.delivery_durations(envelopes(spark, tables_dir))


def approx_distinct_trackings_per_day(spark, tables_dir):
    return shipments.approx_distinct_trackings_per_day(envelopes(spark, tables_dir))


def data_quality_violations(spark, tables_dir):
    return shipments.data_quality_violations(envelopes(spark, tables_dir))


def key_tracking_mismatch(spark, tables_dir):
    return shipments.key_tracking_mismatch(envelopes(spark, tables_dir))


def field_fill_counts(spark, tables_dir):
    return shipments.field_fill_counts(envelopes(spark, tables_dir))


def shipment_status_history(spark, tables_dir):
    return shipments.shipment_status_history(stored_table(spark, tables_dir))


def daily_shipment_backlog(spark, tables_dir):
    return shipments.daily_shipment_backlog(stored_table(spark, tables_dir))


def landing_latency(spark, tables_dir):
    return log_stats.landing_latency(lnd.accepted_rows(validated_lines(spark, tables_dir)))


def carrier_delivery_times(spark, tables_dir):
    return shipments.carrier_delivery_times(envelopes(spark, tables_dir))


def stale_shipments(spark, tables_dir, max_age_hours=48.0):
    return shipments.stale_shipments(envelopes(spark, tables_dir), max_age_hours)


def partition_skew(spark, tables_dir):
    return log_stats.partition_skew(envelopes(spark, tables_dir))


# -- payloads by record schema -------------------------------------------------------

def payload_schemas(spark, tables_dir) -> dict:
    return writer_schemas(read_table(spark, tables_dir, "payload_schemas"))


def avro_payload_decode(spark, tables_dir):
    return payloads.avro_payload_decode(envelopes(spark, tables_dir), payload_schemas(spark, tables_dir))


def item_child_rows(spark, tables_dir):
    return payloads.item_child_rows(envelopes(spark, tables_dir), payload_schemas(spark, tables_dir))


def extraction_accuracy(spark, tables_dir):
    return payloads.extraction_accuracy(envelopes(spark, tables_dir), payload_schemas(spark, tables_dir))


def unlisted_field_values(spark, tables_dir):
    return payloads.unlisted_field_values(envelopes(spark, tables_dir), payload_schemas(spark, tables_dir))


# -- outbound events ---------------------------------------------------------------------

def encode_keyed_json(spark, tables_dir):
    return _encode_keyed_json(read_table(spark, tables_dir, "smoke_events"))


def merged_latest_events(spark, tables_dir, n=20, clock=REPLAY_LOAD_CLOCK):
    """The basic read query (20 highest offsets) over the table as a load would leave it."""
    merged = mg.upsert_by_key(stored_table(spark, tables_dir), incoming_records(spark, tables_dir), clock)
    return reads.latest_events(merged, n)

