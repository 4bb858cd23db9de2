"""Publishing keyed records to a message topic.

``publish_to_kafka`` writes (key, value) records with Spark's Kafka sink; the
batch sink flushes and closes its producers when each task ends, so every
record is written when the job returns. ``publish_to_folder`` is the
offline stand-in: the same records appended to a Parquet folder with the
message-log columns the sink would give them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_LOG_COLUMNS = ["topic", "key", "value"]
HEADERS = "headers array<struct<key string, value binary>>"


def _message_columns(records: DataFrame) -> list:
    """Key, value and, where records have them, headers."""
    return [c for c in ("key", "value", "headers") if c in records.columns]


def publish_to_kafka(records: DataFrame, options: dict) -> None:
    """Write (key, value) records to the topic named in ``options`` (see sources.log)."""
    if records.isEmpty():
        return
    records.select(*_message_columns(records)).write.format("kafka").options(**options).save()


def publish_to_folder(records: DataFrame, topic: str, folder: str) -> None:
    """Append (key, value) records for ``topic`` to a Parquet stand-in of the topic."""
    if records.isEmpty():
        return
    out = records.select(F.lit(topic).alias("topic"), *_message_columns(records), F.current_timestamp().alias("timestamp"))
    out.write.mode("append").parquet(folder)


def read_folder_topic(spark, folder: str, headers: bool = False) -> DataFrame:
    """The records published to a stand-in topic folder, on request with their headers; none if nothing was ever published."""
    columns = [*MESSAGE_LOG_COLUMNS, *(["headers"] if headers else [])]
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], f"topic string, key binary, value binary, {HEADERS}").select(*columns)
    return spark.read.parquet(folder).select(*columns)
