"""Following messages through the stages of the flow: log, landing folder, stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import text as tx
from waybill.schemas import LOG_KEY


def _digest(text: Column) -> Column:
    """16 bytes that stand for a text; one byte for NULL, which so differs from every text."""
    return F.coalesce(F.unhex(F.md5(text.cast("binary"))), F.lit(b"-"))


def reconcile_stages(envelopes: DataFrame, accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Per topic and combination of stages: how many messages they hold, and how many with differing payloads.

    ``accepted`` holds the accepted landing rows, copies included; of copies,
    the one a load would keep counts. The three stages are one tagged union,
    aggregated once by message key with partial aggregation before the
    shuffle, so each stage is read once and no outer join is needed. Log and
    table send digests in place of their payloads.
    """
    landed = F.struct("ingested_at", "kafka_timestamp", tx.strip_nul("message_value").alias("raw_message"))
    none = {name: F.lit(None).cast(kind) for name, kind in (
        ("log", "binary"), ("landed", accepted.select(landed.alias("c")).schema["c"].dataType), ("table", "binary"),
    )}

    def stage(df, key, name, value):
        return df.select(*[F.col(c).alias(k) for c, k in zip(key, LOG_KEY)], *[(value if n == name else e).alias(n) for n, e in none.items()])

    stages = stage(envelopes, LOG_KEY, "log", _digest(tx.strip_nul(tx.utf8_text("value"))))
    stages = stages.unionByName(stage(accepted, LOG_KEY, "landed", landed))
    stages = stages.unionByName(stage(stored, ["topic", "partition_id", "kafka_offset"], "table", _digest(F.col("raw_message"))))
    messages = stages.groupBy(*LOG_KEY).agg(F.max("log").alias("log"), F.max("landed").alias("landed"), F.max("table").alias("table"))
    digests = F.array("log", F.when(F.col("landed").isNotNull(), _digest(F.col("landed.raw_message"))), "table")
    return messages.groupBy(
        "topic",
        F.col("log").isNotNull().alias("in_log"),
        F.col("landed").isNotNull().alias("in_landing"),
        F.col("table").isNotNull().alias("in_table"),
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(F.size(F.array_distinct(F.array_compact(digests))) > 1).alias("conflicting"),
    )
