"""Fixed schemas of the message flow: log records, landing rows, the shipment table."""

from pyspark.sql import types as T

# Kafka source schema: what the broker hands out for each record.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One JSON Lines row of the landing folder, in its fixed column order.
LANDING = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("message_value", T.StringType()),
        T.StructField("message_size_bytes", T.IntegerType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING.fields]

# The six fields extracted from each payload, in table order.
SHIPMENT_FIELDS = [
    "tracking_id",
    "event_message",
    "carrier",
    "item_list",
    "destination_code",
    "shipment_status",
]

# Key of the shipment table: one row per message-log position.
KEY = ["topic", "partition_id", "kafka_offset"]
LOG_KEY = ["topic", "partition", "offset"]

# The stored shipment table: 14 columns, key (topic, partition_id, kafka_offset).
SHIPMENT = T.StructType(
    [
        T.StructField("topic", T.StringType(), nullable=False),
        T.StructField("partition_id", T.IntegerType(), nullable=False),
        T.StructField("kafka_offset", T.LongType(), nullable=False),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("tracking_id", T.StringType()),
        T.StructField("event_message", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("item_list", T.StringType()),
        T.StructField("destination_code", T.StringType()),
        T.StructField("shipment_status", T.StringType()),
        T.StructField("raw_message", T.StringType(), nullable=False),
        T.StructField("message_size_bytes", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType(), nullable=False),
    ]
)
SHIPMENT_COLUMNS = [f.name for f in SHIPMENT.fields]

# Shipments read by record schema: items are an array, and ``decoded`` is false where the text rules had to do.
DECODED_SHIPMENT = T.StructType(
    [
        *SHIPMENT.fields[:4],
        T.StructField("decoded", T.BooleanType()),
        *[T.StructField(f, T.StringType()) for f in SHIPMENT_FIELDS[:3]],
        T.StructField("items", T.ArrayType(T.StringType())),
        *[T.StructField(f, T.StringType()) for f in SHIPMENT_FIELDS[4:]],
    ]
)

# A shipment record before a load stamps it: the table without loaded_at.
RECORD_COLUMNS = SHIPMENT_COLUMNS[:-1]

# The ten non-key data columns a matched key takes from the incoming row.
DATA_COLUMNS = [c for c in RECORD_COLUMNS if c not in KEY]

# Outbound test event sent by the smoke producer.
SMOKE_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("sent_at", T.StringType()),
    ]
)
