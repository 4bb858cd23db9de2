"""Read queries over the stored shipment table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.schemas import SHIPMENT_COLUMNS


def latest_events(table: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the highest offsets (offsets are per partition, so not a time order).

    Ties at the cut go to topic, then partition_id, ascending. Spark runs this
    as a top-n per task plus a final merge (TakeOrderedAndProject): no sort
    of the table.
    """
    order = [F.col("kafka_offset").desc(), F.col("topic").asc(), F.col("partition_id").asc()]
    return table.select(*SHIPMENT_COLUMNS).orderBy(*order).limit(n)


def latest_events_per_partition(table: DataFrame, n: int = 5) -> DataFrame:
    """The n newest rows of every topic partition, ranked 1 for the highest offset.

    ``row_number() <= n`` lets Spark keep only n rows per partition and map
    task before the shuffle (WindowGroupLimit), so a hot partition ships n rows.
    """
    w = Window.partitionBy("topic", "partition_id").orderBy(F.col("kafka_offset").desc())
    ranked = table.select(
        "topic", "partition_id", "kafka_offset", "kafka_timestamp", "tracking_id", "shipment_status"
    ).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "topic", "partition_id", "kafka_offset", "rank", "kafka_timestamp", "tracking_id", "shipment_status"
    )


def latest_events_by_time(table: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the latest message time (NULL times last), ranked 1 to n."""
    order = [
        F.col("kafka_timestamp").desc_nulls_last(),
        F.col("kafka_offset").desc(),
        F.col("topic").asc(),
        F.col("partition_id").asc(),
    ]
    top = table.select(
        "topic", "partition_id", "kafka_offset", "kafka_timestamp", "tracking_id", "shipment_status"
    ).orderBy(*order).limit(n)
    # The window only ever sees the n rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "topic",
        "partition_id",
        "kafka_offset",
        "kafka_timestamp",
        "tracking_id",
        "shipment_status",
    )


# DuckDB statements of the same results, over the table registered as ``shipment_events``.
LATEST_EVENTS_SQL = """
SELECT * FROM shipment_events ORDER BY kafka_offset DESC, topic, partition_id LIMIT 20
"""

LATEST_EVENTS_PER_PARTITION_SQL = """
SELECT topic, partition_id, kafka_offset, rank, kafka_timestamp, tracking_id, shipment_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY kafka_offset DESC) AS rank
  FROM shipment_events)
WHERE rank <= 5
"""

LATEST_EVENTS_BY_TIME_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY kafka_timestamp DESC NULLS LAST, kafka_offset DESC, topic, partition_id) AS rank,
         topic, partition_id, kafka_offset, kafka_timestamp, tracking_id, shipment_status
  FROM shipment_events)
WHERE rank <= 20
"""
