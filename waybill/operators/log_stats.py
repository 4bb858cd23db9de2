"""Health reports over the message log: offsets, lag, lateness, hot keys, sizes.

A record is one distinct (topic, partition, offset); a replayed copy is
identical and counts once. Reports whose result copies cannot change (max,
min, distinct counts) skip the deduplication shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import text as tx
from waybill.operators.envelope import distinct_records
from waybill.operators.ordered import with_previous, with_running_max_before
from waybill.schemas import LOG_KEY

PARTITION = ["topic", "partition"]


def offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between a partition's first and last offset."""
    offsets = envelopes.select(*LOG_KEY)
    pairs = with_previous(offsets, PARTITION, ["offset"], ["offset"], distinct=True)
    gaps = pairs.filter(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        *PARTITION,
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def partition_offset_ranges(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, time range, next offset."""
    return (
        envelopes.groupBy(*PARTITION)
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.countDistinct("offset").cast("bigint").alias("records"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .withColumn("next_offset", F.col("max_offset") + 1)
    )


def landing_lag(envelopes: DataFrame, landed: DataFrame) -> DataFrame:
    """Per topic partition of the log: last landed offset and distinct records still pending.

    ``landed`` holds accepted landing rows (topic, partition, offset, ...).
    The landed maxima are one row per topic partition.
    """
    landed_max = landed.groupBy(*PARTITION).agg(F.max("offset").alias("landed_max_offset"))
    joined = envelopes.select(*LOG_KEY).join(landed_max, PARTITION, "left")
    pending = F.when(
        F.col("landed_max_offset").isNull() | (F.col("offset") > F.col("landed_max_offset")),
        F.col("offset"),
    )
    return joined.groupBy(*PARTITION).agg(
        F.max("landed_max_offset").alias("landed_max_offset"),
        F.max("offset").alias("log_max_offset"),
        F.countDistinct(pending).cast("bigint").alias("pending"),
    )


def out_of_order_messages(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: records with a time earlier than a lower offset's, and by how much."""
    recs = envelopes.select(*LOG_KEY, "timestamp")
    scanned = with_running_max_before(
        recs, PARTITION, ["offset"], "timestamp", "_wb_prev_max", distinct=True
    )
    late = F.col("timestamp") < F.col("_wb_prev_max")
    lateness = (F.unix_micros("_wb_prev_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return scanned.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(late).cast("bigint").alias("out_of_order"),
        F.max(F.when(late, lateness)).cast("double").alias("max_lateness_seconds"),
    )


def top_message_keys(envelopes: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with the most records, compared as exact bytes (a top-k report)."""
    recs = distinct_records(envelopes.select(*LOG_KEY, "key")).filter(F.col("key").isNotNull())
    counts = recs.groupBy("key").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("key").asc()))
    return top.select(
        rank.alias("rank"), "key", tx.utf8_text("key").alias("message_key"), "records"
    )


def payload_size_quantiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: exact record count and max size, approximate p50/p90/p99 of payload bytes.

    ``percentile_approx`` keeps a bounded sketch per topic and merges the
    partial sketches, so no topic's sizes are gathered in one place. With
    the default accuracy the rank error is at most 1/10000 of the records.
    """
    sized = distinct_records(envelopes.where("value is not null").select(*LOG_KEY, F.octet_length("value").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        sized.groupBy("topic")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"), q.alias("_wb_q"), F.max("size").alias("max_length"))
        .select(
            "topic",
            "records",
            F.col("_wb_q")[0].cast("int").alias("p50"),
            F.col("_wb_q")[1].cast("int").alias("p90"),
            F.col("_wb_q")[2].cast("int").alias("p99"),
            F.col("max_length").cast("int").alias("max_length"),
        )
    )


def tombstone_messages(envelopes: DataFrame) -> DataFrame:
    """Records with a NULL payload, which cannot be stored."""
    recs = distinct_records(envelopes.filter(F.col("value").isNull()).select(*LOG_KEY, "key", "timestamp"))
    return recs.select(
        *LOG_KEY, tx.utf8_text("key").alias("message_key"), F.col("timestamp").alias("kafka_timestamp")
    )


def payload_byte_audit(envelopes: DataFrame) -> DataFrame:
    """Bytes and characters of each payload; invalid UTF-8 and NUL bytes flagged."""
    raw = F.col("value").cast("string")
    measured = envelopes.filter(F.col("value").isNotNull()).select(
        *LOG_KEY,
        F.octet_length("value").cast("int").alias("octet_length"),
        tx.char_count("value").cast("int").alias("message_size_bytes"),
        F.is_valid_utf8(raw).alias("valid_utf8"),
        (F.octet_length("value") - F.octet_length(F.replace(raw, F.lit("\x00"), F.lit(""))))
        .cast("int")
        .alias("nul_count"),
    )
    return distinct_records(measured)


# DuckDB statements of the same results, over the log registered as ``envelopes``.
OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM envelopes),
n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM d)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, max("offset") + 1 AS next_offset
FROM envelopes GROUP BY topic, "partition"
"""

OUT_OF_ORDER_MESSAGES_SQL = """
WITH d AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM envelopes GROUP BY ALL),
s AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM d)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE ts < prev_max) AS out_of_order,
       max(CASE WHEN ts < prev_max THEN (epoch_us(prev_max) - epoch_us(ts)) / 1e6 END) AS max_lateness_seconds
FROM s GROUP BY topic, "partition"
"""


def partition_skew(envelopes: DataFrame, hot_factor: float = 2.0) -> DataFrame:
    """Records per topic partition against a fair share of its topic; hot partitions flagged.

    share = the partition's distinct records / the topic's; hot when the
    share exceeds ``hot_factor`` times 1 / (number of partitions of the topic).
    The window runs over one row per topic partition.
    """
    counts = envelopes.groupBy(*PARTITION).agg(F.countDistinct("offset").cast("bigint").alias("records"))
    topic = Window.partitionBy("topic")
    share = F.col("records") / F.sum("records").over(topic)
    fair = F.lit(1.0) / F.count(F.lit(1)).over(topic)
    return counts.select(
        *PARTITION, "records", share.alias("share"), (share > F.lit(hot_factor) * fair).alias("hot")
    )


def landing_latency(landed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: how long records took from their log time to the landing folder.

    ``landed`` holds accepted landing rows; each distinct (topic, partition,
    offset) counts once, at its first landing (a replay landed later is not
    a slower delivery). Seconds with millisecond precision, as landed:
    records, mean, max exactly, p50/p90/p99 from merged percentile sketches.
    """
    first = landed.groupBy(*LOG_KEY).agg(
        F.min("kafka_timestamp").alias("kafka_timestamp"), F.min("ingested_at").alias("ingested_at")
    )
    seconds = (F.unix_micros("ingested_at") - F.unix_micros("kafka_timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        first.select("topic", seconds.alias("seconds"))
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.avg("seconds").alias("mean_seconds"),
            q.alias("_wb_q"),
            F.max("seconds").alias("max_seconds"),
        )
        .select(
            "topic",
            "records",
            "mean_seconds",
            F.col("_wb_q")[0].alias("p50_seconds"),
            F.col("_wb_q")[1].alias("p90_seconds"),
            F.col("_wb_q")[2].alias("p99_seconds"),
            "max_seconds",
        )
    )
