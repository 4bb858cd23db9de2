"""The physical plans have the shapes the design relies on."""

import os
import re

import pytest

from waybill.operators import log_stats, payloads, shipments
from waybill.plans import jobs


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_to_one_copy_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.dedup_by_offset(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_latest_events_is_a_top_n(spark, data_root):
    plan = _plan(jobs.latest_events(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.partition_offset_ranges(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value" not in scan and "key" not in scan and "offset" in scan


def test_extraction_runs_without_python(spark, data_root):
    plan = _plan(jobs.parse_shipments(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan


REPORTS = {
    **{f.__name__: f for f in (
        shipments.daily_status_counts, shipments.status_counts_by_carrier, shipments.shipment_current_status,
        shipments.shipment_journey, shipments.data_quality_violations, shipments.key_tracking_mismatch,
        shipments.field_fill_counts, log_stats.payload_size_quantiles, log_stats.payload_byte_audit,
    )},
    "item_child_rows": lambda log: payloads.item_child_rows(log, {}),
}


@pytest.mark.parametrize("name", REPORTS)
def test_no_payload_is_shuffled_to_drop_copies(spark, data_root, name):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "envelopes.parquet"))
    plan = REPORTS[name](log)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = [part.splitlines()[1] for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert exchanges and not [x for x in exchanges if re.search(r"\b(key|value|_wb_text)#", x)]


@pytest.mark.parametrize("name", ["item_child_rows", "unlisted_field_values"])
def test_each_payload_is_decoded_once(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))).split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == 1
