"""Extraction of the six shipment fields from a payload, as built-in expressions.

The rules work on the printable form ``p`` of the payload (every code point
outside printable ASCII replaced by one pipe), so a NUL or a length byte acts
as a separator:

* tracking_id      first ``TR`` + two or three capitals + digits, no word boundary
* carrier          first whole-word carrier name, case-sensitive
* shipment_status  status word at the very end, trailing spaces allowed
* destination_code the last two or three capitals before that status,
                   skipping ``$``, pipes and spaces
* event_message    cleaned text between the tracking id and the carrier
* item_list        cleaned text from the carrier to the destination code
                   (or to the status when there is no code)

Positions are computed once as helper columns and reused, so the regular
expressions run once per row and the whole extraction stays one projection
with no shuffle and no Python.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.once import with_columns_once
from waybill.functions.text import clean_items, clean_text, printable

# Carrier names recognised in payloads, in the order they are tried.
CARRIERS = ("USPS", "DHL", "COR", "EXPRESS_POST")
# Status words recognised at the end of a payload.
STATUSES = ("Delivered", "En Route", "Shipped", "Returned_to_sender")
# Tracking id: TR, two or three capitals, then digits.
TRACKING_PATTERN = r"TR[A-Z]{2,3}[0-9]+"


@dataclass(frozen=True)
class ExtractionRules:
    """The vocabulary the extractor recognises; defaults are the feed's own values."""

    carriers: tuple = CARRIERS
    statuses: tuple = STATUSES
    tracking_pattern: str = TRACKING_PATTERN

    @property
    def carrier_pattern(self) -> str:
        return r"\b(?:" + "|".join(_escape(c) for c in self.carriers) + r")\b"

    def item_end_pattern(self, status: str) -> str:
        return r"[A-Z]{2,3}[$| ]*" + _escape(status)


DEFAULT_RULES = ExtractionRules()

_SPECIAL = set(r"\.^$|?*+()[]{}")


def _escape(word: str) -> str:
    return "".join("\\" + ch if ch in _SPECIAL else ch for ch in word)


def _span(text: Column, start: Column, end: Column) -> Column:
    """Characters of text from 1-based start up to, not including, end; NULL if empty."""
    return F.when(end > start, F.substring(text, start, end - start))


def with_shipment_fields(
    df: DataFrame,
    text_col: str,
    rules: ExtractionRules = DEFAULT_RULES,
    keep_printable: bool = False,
    item_span_col: str = None,
) -> DataFrame:
    """Add the six shipment fields extracted from the decoded payload ``text_col``.

    Every row is kept; a payload that matches nothing gets six NULLs. With
    ``item_span_col``, the uncleaned item span (printable form, separators
    kept) is added under that name too.
    """
    p = "_wb_p"
    r = "_wb_r"
    staged = with_columns_once(df, {p: printable(F.col(text_col))})
    staged = staged.withColumns(
        {
            r: F.rtrim(F.col(p)),
            "tracking_id": F.regexp_substr(F.col(p), F.lit(rules.tracking_pattern)),
            "carrier": F.regexp_substr(F.col(p), F.lit(rules.carrier_pattern)),
            "_wb_c_pos": F.regexp_instr(F.col(p), F.lit(rules.carrier_pattern)),
        }
    )
    # The status is a suffix of the right-trimmed text: no status word ends
    # another, so four suffix tests replace a scan of the whole payload.
    status_expr = F.lit(None).cast("string")
    for word in reversed(rules.statuses):
        status_expr = F.when(F.endswith(F.col(r), F.lit(word)), F.lit(word)).otherwise(status_expr)
    staged = staged.withColumns(
        {
            # The first occurrence of the matched id is the leftmost match.
            "_wb_t_pos": F.instr(F.col(p), F.col("tracking_id")),
            "shipment_status": status_expr,
        }
    )
    # The destination: the last three (else two) capitals of what precedes
    # the status, once trailing $, | and spaces are trimmed.
    before_status = F.rtrim(
        F.substring(F.col(r), F.lit(1), F.length(F.col(r)) - F.length(F.col("shipment_status"))),
        F.lit("$| "),
    )
    staged = staged.withColumn("_wb_q", before_status)
    last3, last2 = F.right(F.col("_wb_q"), F.lit(3)), F.right(F.col("_wb_q"), F.lit(2))
    staged = staged.withColumn(
        "destination_code",
        F.when(
            F.col("shipment_status").isNotNull(),
            F.when(last3.rlike("^[A-Z]{3}$"), last3).when(last2.rlike("^[A-Z]{2}$"), last2),
        ),
    )
    status = F.col("shipment_status")
    # First position of a code followed by the final status word: one literal
    # pattern per status, so each regex is compiled once, not once per row.
    first_code = F.lit(0)
    for s in reversed(rules.statuses):
        first_code = F.when(
            status == F.lit(s), F.regexp_instr(F.col(p), F.lit(rules.item_end_pattern(s)))
        ).otherwise(first_code)
    status_start = F.length(F.col(r)) - F.length(status) + 1
    staged = staged.withColumns(
        {
            "_wb_t_end": F.col("_wb_t_pos") + F.length("tracking_id"),
            "_wb_c_end": F.col("_wb_c_pos") + F.length("carrier"),
            "_wb_i_end": F.when(F.col("destination_code").isNull(), status_start).otherwise(
                first_code
            ),
        }
    )
    staged = staged.withColumns(
        {
            "event_message": F.when(
                F.col("tracking_id").isNotNull() & F.col("carrier").isNotNull(),
                clean_text(_span(F.col(p), F.col("_wb_t_end"), F.col("_wb_c_pos"))),
            ),
            "item_list": F.when(
                F.col("carrier").isNotNull() & status.isNotNull(),
                clean_items(_span(F.col(p), F.col("_wb_c_end"), F.col("_wb_i_end"))),
            ),
        }
    )
    if item_span_col:
        staged = staged.withColumn(
            item_span_col,
            F.when(
                F.col("carrier").isNotNull() & status.isNotNull(),
                _span(F.col(p), F.col("_wb_c_end"), F.col("_wb_i_end")),
            ),
        )
    helpers = [r, "_wb_q", "_wb_t_pos", "_wb_c_pos", "_wb_t_end", "_wb_c_end", "_wb_i_end"]
    if not keep_printable:
        helpers.append(p)
    return staged.drop(*helpers)

