"""From validated landing lines to shipment records: extract, dedup, quarantine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import text as tx
from waybill.functions.extract import DEFAULT_RULES, ExtractionRules, with_shipment_fields
from waybill.schemas import KEY, LANDING_COLUMNS, RECORD_COLUMNS


def require_fields(validated: DataFrame) -> DataFrame:
    """One row per non-blank line: part_file, line_no, accepted, reason."""
    return validated.select("part_file", "line_no", "accepted", "reason")


def require_fields_strict(validated: DataFrame) -> DataFrame:
    """Like require_fields, but the job fails on the first rejected line."""
    return validated.select(
        "part_file",
        "line_no",
        F.when(
            F.col("accepted"),
            F.col("accepted"),
        )
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit("rejected landing line "),
                    F.col("part_file"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(" ("),
                    F.col("reason"),
                    F.lit(")"),
                )
            ).cast("boolean")
        )
        .alias("accepted"),
        "reason",
    )


def quarantine_rejects(validated: DataFrame) -> DataFrame:
    """Every rejected line with its reason and full original text."""
    return validated.filter(~F.col("accepted")).select("part_file", "line_no", "reason", "line")


def shipment_records(landing: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Accepted landing rows as shipment records (the table's columns but loaded_at).

    Renames partition and offset, drops the message key, extracts the six
    fields from the payload text (before NULs are removed, so a NUL acts as a
    separator) and stores the payload without NULs as raw_message.
    """
    base = landing.select(*LANDING_COLUMNS).select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("kafka_offset"),
        "kafka_timestamp",
        "ingested_at",
        "message_value",
        tx.strip_nul("message_value").alias("raw_message"),
        "message_size_bytes",
    )
    return with_shipment_fields(base, "message_value", rules).select(*RECORD_COLUMNS)


def latest_copy_order():
    """Which copy of a key wins: the one landed last, ties broken deterministically."""
    return [
        F.col("ingested_at").desc(),
        F.col("kafka_timestamp").desc(),
        F.col("raw_message").desc(),
        F.col("message_size_bytes").desc_nulls_last(),
    ]


def dedup_by_offset(records: DataFrame) -> DataFrame:
    """One record per key: the copy with the latest ingested_at wins.

    ``row_number() == 1`` lets Spark put a partial top-1 (WindowGroupLimit)
    before the shuffle, so each map task ships at most one copy per key.
    Groups are copies of one message, so no key is hot.
    """
    w = Window.partitionBy(*KEY).orderBy(*latest_copy_order())
    return (
        records.withColumn("_wb_rn", F.row_number().over(w))
        .filter(F.col("_wb_rn") == 1)
        .drop("_wb_rn")
        .select(*RECORD_COLUMNS)
    )


def landing_file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: committed?, data file?, size, and how its lines fare.

    Lines are validated whether or not the file is committed. One aggregate over
    the lines, joined to the listing (one row per file).
    """
    from waybill.sources.landing import DATA_FILE_PATTERN, validate_lines

    verdicts = validate_lines(lines, keep_blank=True).groupBy("part_file").agg(
        F.count_if("blank").alias("blank_lines"),
        F.count_if(F.col("accepted")).alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("rejected_lines"),
    )
    out = files.select("part_file", "batch_id", "size_bytes").join(verdicts, "part_file", "left")
    zero = F.lit(0).cast("bigint")
    b = F.coalesce(F.col("blank_lines").cast("bigint"), zero)
    a = F.coalesce(F.col("accepted_lines").cast("bigint"), zero)
    r = F.coalesce(F.col("rejected_lines").cast("bigint"), zero)
    return out.select(
        "part_file",
        F.col("batch_id").isNotNull().alias("committed"),
        F.col("part_file").rlike(DATA_FILE_PATTERN).alias("data_file"),
        "size_bytes",
        (b + a + r).alias("lines"),
        b.alias("blank_lines"),
        a.alias("accepted_lines"),
        r.alias("rejected_lines"),
    )


def duplicate_offsets(landing: DataFrame) -> DataFrame:
    """Message keys landed on more than one accepted line: copies, payloads, landing times."""
    return (
        landing.groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.countDistinct("message_value").cast("bigint").alias("distinct_payloads"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") > 1)
    )
