"""waybill: shipment-message pipelines on Apache Spark.

Turns a partitioned message log (Kafka records, or any table with the Kafka
source schema) into a keyed shipment table: decode and land the log as JSON
Lines, validate and extract six shipment fields from semi-binary payloads
with built-in Spark expressions, deduplicate replays, and merge the result
idempotently into a versioned Parquet table or a JDBC table.

Every transform is a plain ``DataFrame -> DataFrame`` function that works the
same on batch and streaming DataFrames.
"""

__all__ = ["schemas"]
