"""Shipment-level reports over the parsed log.

All reports read records parsed by the extraction rules. One tracking id may
carry a large share of the log, so every per-shipment result is an
aggregate with map-side partial aggregation (min_by/max_by, counts,
bounded sets) or the range-partitioned ordered scan: no report gathers a
shipment's records in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import text as tx
from waybill.functions.extract import DEFAULT_RULES, ExtractionRules, with_shipment_fields
from waybill.operators.envelope import parsed_records
from waybill.operators.ordered import with_previous, with_run_number, with_running_max_before
from waybill.schemas import KEY, LOG_KEY, SHIPMENT_FIELDS

# Records of one shipment are ordered by time, ties broken by log position.
RECORD_ORDER = ["timestamp", "topic", "partition", "offset"]


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _parsed_copies(envelopes: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Every row parsed, copies kept: for reports that copies cannot change."""
    decoded = envelopes.select(*LOG_KEY, "timestamp", tx.utf8_text("value").alias("_wb_text"))
    return with_shipment_fields(decoded, "_wb_text", rules).drop("_wb_text")


def _order_struct():
    return F.struct(*RECORD_ORDER)


def shipment_current_status(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Per tracking id: record count and the fields of its latest record."""
    recs = parsed_records(envelopes, ["tracking_id", "timestamp", "shipment_status", "carrier", "destination_code", "event_message"], rules).filter(F.col("tracking_id").isNotNull())
    latest = F.max_by(
        F.struct("shipment_status", "carrier", "destination_code", "event_message", "timestamp"),
        _order_struct(),
    )
    return recs.groupBy("tracking_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), latest.alias("_wb_l")
    ).select(
        "tracking_id",
        "events",
        "_wb_l.shipment_status",
        "_wb_l.carrier",
        "_wb_l.destination_code",
        "_wb_l.event_message",
        F.col("_wb_l.timestamp").alias("last_event_at"),
    )


def shipment_journey(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """One summary row per shipment: counts, first/last times and statuses, outcomes."""
    recs = parsed_records(envelopes, ["tracking_id", "timestamp", "shipment_status", "carrier"], rules).filter(F.col("tracking_id").isNotNull())
    ends = F.struct("timestamp", "shipment_status")
    return recs.groupBy("tracking_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min_by(ends, _order_struct()).alias("_wb_f"),
        F.max_by(ends, _order_struct()).alias("_wb_l"),
        F.bool_or(F.col("shipment_status") == "Delivered").alias("delivered"),
        F.bool_or(F.col("shipment_status") == "Returned_to_sender").alias("returned"),
        # Carriers come from a fixed list of names, so the set stays tiny.
        F.size(F.collect_set("carrier")).cast("bigint").alias("carriers"),
    ).select(
        "tracking_id",
        "events",
        F.col("_wb_f.timestamp").alias("first_event_at"),
        F.col("_wb_l.timestamp").alias("last_event_at"),
        F.col("_wb_f.shipment_status").alias("first_status"),
        F.col("_wb_l.shipment_status").alias("last_status"),
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
        F.coalesce("returned", F.lit(False)).alias("returned"),
        "carriers",
    )


def status_counts_by_carrier(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Messages and distinct shipments per (carrier, status); NULL is a value of its own."""
    recs = parsed_records(envelopes, ["carrier", "shipment_status", "tracking_id"], rules)
    return recs.groupBy("carrier", "shipment_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.countDistinct("tracking_id").cast("bigint").alias("trackings"),
    )


def daily_status_counts(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Messages per UTC day of the record time and status."""
    recs = parsed_records(envelopes, ["timestamp", "shipment_status"], rules)
    return recs.groupBy(utc_date("timestamp").alias("day"), "shipment_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages")
    )


def status_transition_counts(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """How often each status follows another along a shipment's records in time order."""
    recs = _parsed_copies(envelopes, rules).filter(
        F.col("tracking_id").isNotNull() & F.col("shipment_status").isNotNull()
    )
    pairs = with_previous(recs, ["tracking_id"], RECORD_ORDER, ["shipment_status"], distinct=True)
    return (
        pairs.filter(F.col("prev_shipment_status").isNotNull())
        .groupBy(F.col("prev_shipment_status").alias("from_status"), F.col("shipment_status").alias("to_status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    )


def _deliveries(envelopes: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Per shipment: its first Shipped time and the first Delivered record not before it.

    One pass over the log. Each shipment's Shipped and Delivered records are
    ordered by time, a Shipped record first on equal times; a Delivered
    record qualifies exactly when some Shipped record precedes it in that
    order. The skew-proof running maximum of an is-Shipped flag tells, so a
    hot tracking id is spread over many tasks, and no join is needed.
    Copies cannot change a minimum, so no deduplication is needed either.
    """
    recs = _parsed_copies(envelopes, rules).filter(
        F.col("tracking_id").isNotNull() & F.col("shipment_status").isin("Shipped", "Delivered")
    )
    flagged = recs.select(
        "tracking_id",
        "timestamp",
        (F.col("shipment_status") == "Delivered").cast("int").alias("_wb_rank"),
        (F.col("shipment_status") == "Shipped").cast("long").alias("_wb_shipped"),
        "topic",
        "partition",
        "offset",
        "carrier",
    )
    order = ["timestamp", "_wb_rank", "topic", "partition", "offset"]
    scanned = with_running_max_before(
        flagged, ["tracking_id"], order, "_wb_shipped", "_wb_seen", keep_cols=["carrier"]
    )
    qualifies = (F.col("_wb_rank") == 1) & (F.col("_wb_seen") == 1)
    first_delivered = F.min_by(
        F.struct("timestamp", "carrier"), F.when(qualifies, F.struct(*RECORD_ORDER))
    )
    return scanned.groupBy("tracking_id").agg(
        F.min(F.when(F.col("_wb_shipped") == 1, F.col("timestamp"))).alias("shipped_at"),
        first_delivered.alias("_wb_d"),
        F.count_if(qualifies).alias("_wb_n"),
    ).filter(F.col("_wb_n") > 0).drop("_wb_n")


def delivery_durations(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Time from the first Shipped record to the first Delivered record not before it."""
    return _deliveries(envelopes, rules).select(
        "tracking_id",
        "shipped_at",
        F.col("_wb_d.timestamp").alias("delivered_at"),
        ((F.unix_micros("_wb_d.timestamp") - F.unix_micros("shipped_at")) / F.lit(1_000_000.0))
        .cast("double")
        .alias("duration_seconds"),
    )


def approx_distinct_trackings_per_day(
    envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct tracking ids per UTC day (HyperLogLog++, relative std. error ``rsd``)."""
    recs = _parsed_copies(envelopes, rules).filter(F.col("tracking_id").isNotNull())
    return recs.groupBy(utc_date("timestamp").alias("day")).agg(
        F.greatest(F.approx_count_distinct("tracking_id", rsd), F.lit(1)).cast("bigint").alias("trackings")
    )


def data_quality_violations(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """One row per record and broken rule: no tracking id, or no valid final status."""
    recs = parsed_records(envelopes, ["tracking_id", "shipment_status"], rules)
    rules_broken = F.array_compact(
        F.array(
            F.when(F.col("tracking_id").isNull(), F.lit("null_tracking_id")),
            F.when(F.col("shipment_status").isNull(), F.lit("invalid_status")),
        )
    )
    return recs.select(*LOG_KEY, F.explode(rules_broken).alias("rule"))


def key_tracking_mismatch(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Records whose message key and payload tracking id are both present and differ."""
    recs = parsed_records(envelopes, ["message_key", "tracking_id"], rules)
    return recs.filter(
        F.col("message_key").isNotNull()
        & F.col("tracking_id").isNotNull()
        & (F.col("message_key") != F.col("tracking_id"))
    ).select(*LOG_KEY, "message_key", "tracking_id")


def field_fill_counts(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """For each of the six fields: records yielding a value, out of all distinct records."""
    recs = parsed_records(envelopes, SHIPMENT_FIELDS, rules)
    counts = recs.agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        *[F.count(f).cast("bigint").alias(f) for f in SHIPMENT_FIELDS],
    )
    pairs = ", ".join(f"'{f}', {f}" for f in SHIPMENT_FIELDS)
    return counts.selectExpr(f"stack({len(SHIPMENT_FIELDS)}, {pairs}) as (field, filled)", "records")


def carrier_delivery_times(envelopes: DataFrame, rules: ExtractionRules = DEFAULT_RULES, accuracy: int = 10000) -> DataFrame:
    """Per carrier: delivered shipments and their shipped-to-delivered time.

    A shipment's carrier is the one on the Delivered record that ends its
    delivery (the first Delivered record not before the first Shipped one).
    mean_seconds is exact; p50_seconds and p90_seconds come from
    ``percentile_approx`` sketches merged across tasks.
    """
    d = _deliveries(envelopes, rules)
    seconds = (F.unix_micros("_wb_d.timestamp") - F.unix_micros("shipped_at")) / F.lit(1_000_000.0)
    per = d.select(F.col("_wb_d.carrier").alias("carrier"), seconds.alias("seconds"))
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return per.groupBy("carrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.avg("seconds").alias("mean_seconds"),
        q[0].alias("p50_seconds"),
        q[1].alias("p90_seconds"),
    )


def stale_shipments(envelopes: DataFrame, max_age_hours: float = 48.0, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Open shipments gone quiet: latest status neither Delivered nor Returned_to_sender,
    and no record for ``max_age_hours`` before the newest record time in the log.

    The as-of time is the log's own latest timestamp, so reruns over the
    same log agree. It is one scalar, read once.
    """
    current = shipment_current_status(envelopes, rules)
    as_of = envelopes.agg(F.max("timestamp")).collect()[0][0]
    if as_of is None:
        return current.limit(0).select("tracking_id", "events", "shipment_status", "last_event_at", F.lit(0.0).alias("hours_quiet"))
    quiet = (F.unix_micros(F.lit(as_of)) - F.unix_micros("last_event_at")) / F.lit(3_600_000_000.0)
    closed = F.coalesce(F.col("shipment_status").isin("Delivered", "Returned_to_sender"), F.lit(False))
    return current.filter(~closed).select(
        "tracking_id", "events", "shipment_status", "last_event_at", quiet.alias("hours_quiet")
    ).filter(F.col("hours_quiet") >= F.lit(max_age_hours))


def shipment_status_history(stored: DataFrame) -> DataFrame:
    """One row per shipment and period in which its stored status stayed the same.

    Periods count from 1 in the order of time and message key; ``valid_to``
    is the start of the next one, NULL for the last. Rows without a tracking
    id, status or time take no part. Periods are numbered by a scan that
    splits a hot shipment over many tasks; all later steps are keyed by
    shipment and period, so it stays split.
    """
    rows = stored.select("tracking_id", "shipment_status", "kafka_timestamp", *KEY)
    rows = rows.dropna(subset=["tracking_id", "shipment_status", "kafka_timestamp"])
    numbered = with_run_number(rows, ["tracking_id"], ["kafka_timestamp", *KEY], ["shipment_status"], "period")
    periods = numbered.groupBy("tracking_id", F.col("period").cast("int").alias("period"), "shipment_status").agg(
        F.min("kafka_timestamp").alias("valid_from"), F.count("*").alias("events")
    )
    following = periods.select("tracking_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["tracking_id", "period"], "left").select(
        "tracking_id", "period", "shipment_status", "valid_from", "valid_to", "events"
    )


def daily_shipment_backlog(stored: DataFrame) -> DataFrame:
    """Per UTC day and status: shipments that stood in it at the day's end, and those that had newly entered it.

    Days run from the first to the last stored row's, quiet ones included,
    and a shipment keeps its last status to the end. Only changes of status
    are counted, each once where it happens; sums over the days turn them
    into the number of shipments, so no row is made per shipment and day.
    """
    rows = stored.select("tracking_id", "shipment_status", "kafka_timestamp", *KEY)
    rows = rows.dropna(subset=["tracking_id", "shipment_status", "kafka_timestamp"])
    at_end = F.max_by("shipment_status", F.struct("kafka_timestamp", *KEY)).alias("status")
    # At most one row per shipment and day is left, so a window over a shipment stays small.
    ends = rows.groupBy("tracking_id", utc_date("kafka_timestamp").alias("day")).agg(at_end)
    ends = ends.withColumn("before", F.lag("status").over(Window.partitionBy("tracking_id").orderBy("day")))
    enters = F.when(F.col("status").eqNullSafe(F.col("before")), 0).otherwise(1)
    steps = F.array(
        F.struct("status", enters.alias("change"), enters.alias("entered")),
        F.struct(F.col("before").alias("status"), (-enters).alias("change"), F.lit(0).alias("entered")),
    )
    daily = ends.select("day", F.inline(steps)).where("status is not null").groupBy("day", "status").agg(
        F.sum("change").alias("change"), F.sum("entered").alias("entered")
    )
    # From here on there is one row per day and status.
    spans = daily.withColumn("last", F.max("day").over(Window.partitionBy())).groupBy("status", "last").agg(F.min("day").alias("first"))
    calendar = spans.select("status", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day")
    filled = calendar.join(daily, ["status", "day"], "left").withColumn("shipments", F.sum(F.coalesce("change", F.lit(0))).over(so_far))
    return filled.where("shipments > 0").select(
        "day", F.col("status").alias("shipment_status"), "shipments", F.coalesce("entered", F.lit(0)).cast("bigint").alias("entered")
    )
