"""Hand-traced payloads pin down every extraction rule, quirks included."""

import pytest
from pyspark.sql import functions as F

from waybill.functions.extract import with_shipment_fields
from waybill.schemas import SHIPMENT_FIELDS

# [id, payload, tracking_id, event_message, carrier, item_list, destination_code, shipment_status]
GOLDEN = [
    ["G1", "\u0000\u0000\u0000\u0000\u0001\u0014TRBEL38776*Arrived at the depot.\u0006DHL\u0002\fLaptop\u0000\u0006BEL\u0012Delivered", "TRBEL38776", "Arrived at the depot.", "DHL", "Laptop", "BEL", "Delivered"],
    ["G2", "TRUS42\u0010Refused\bUSPS\u0002BGarden hose\u0000\u0004US$Returned_to_sender", "TRUS42", "Refused", "USPS", "Garden hose", "US", "Returned_to_sender"],
    ["G3", "TRDEU7|Left  hub|EXPRESS_POST|Desk|Lamp|DEU|En Route  ", "TRDEU7", "Left hub", "EXPRESS_POST", "Desk Lamp", "DEU", "En Route"],
    ["G4", "TRFR1|Out|COR|Book|FR|Shipped\n", "TRFR1", "Out", "COR", None, None, None],
    ["G5", "DHL|TRBEL1|Moved|USPS|Pen|BEL|Shipped", "TRBEL1", None, "DHL", "TRBEL1 Moved USPS Pen", "BEL", "Shipped"],
    ["G6", "TRUS9|Sent|USPS|Delivered", "TRUS9", "Sent", "USPS", None, "SPS", "Delivered"],
    ["G7", "TRUS5|USA Delivered late|DHL|Mug|USA|Delivered", "TRUS5", "USA Delivered late", "DHL", None, "USA", "Delivered"],
    ["G8", "TRUS6|Packed|DHL|Mug|Shipped", "TRUS6", "Packed", "DHL", "Mug", None, "Shipped"],
    ["G9", "TRUS7|Packed|FEDEX|Mug|CAN|Shipped", "TRUS7", None, None, None, "CAN", "Shipped"],
    ["G10", "{\"event_id\": 0, \"source\": \"demo\", \"message\": \"sample event 0\"}", None, None, None, None, None, None],
    ["G11", "TRES3|Café 📦 listo|COR|TVs|ESP|Shipped", "TRES3", "Caf listo", "COR", "Vs", "ESP", "Shipped"],
    ["G12", "", None, None, None, None, None, None],
    ["G13", "XTRABCD1|STRAB12x|DHL9|COR|*$|NL|NotDelivered", "TRAB12", "x DHL9", "COR", "NL Not", None, "Delivered"],
    ["G14", "TRUS8|Ok|DHL|Cap|UK Shipped|Hat|USA|Shipped", "TRUS8", "Ok", "DHL", "Cap", "USA", "Shipped"],
    ["G15", "DHL|a*b$c|GERMANY|Shipped", None, None, "DHL", "a*b$c GERM", "ANY", "Shipped"],
]


@pytest.fixture(scope="module")
def extracted(spark):
    df = spark.createDataFrame([(g[0], g[1]) for g in GOLDEN], "id string, payload string")
    rows = with_shipment_fields(df, "payload").select("id", *SHIPMENT_FIELDS).collect()
    return {r["id"]: r for r in rows}


@pytest.mark.parametrize("golden", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_payload(extracted, golden):
    row = extracted[golden[0]]
    assert [row[f] for f in SHIPMENT_FIELDS] == golden[2:]


def test_null_payload_gives_six_nulls(spark):
    df = spark.createDataFrame([(None,)], "payload string")
    row = with_shipment_fields(df, "payload").collect()[0]
    assert all(row[f] is None for f in SHIPMENT_FIELDS)


def test_extraction_plan_has_no_exchange_or_python(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("payload"))
    plan = with_shipment_fields(df, "payload")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
