"""Bounded labelled samples for the classifiers, and the held-out folds they must not see."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """True for documents of one fold: crc32 of the id as text, modulo ``folds``. A null id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> pa.Table:
    """Up to ``max_rows`` labelled texts in a fixed pseudo-random order; of a longer text, a window of ``max_chars`` characters.

    Where the window lies follows from the document's id, so long texts teach
    what stands in any part of them. ``labels`` needs ``doc_id`` and the label
    column; rows with a null in either, or without text, are left out.
    """
    marked = labels.select("doc_id", F.col(label).alias("label")).dropna().dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").where("text != ''")
    # Only ids are shuffled to draw the sample; its bounded number of rows then picks the texts.
    drawn = texts.select("doc_id").join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - max_chars + 1, F.lit(1))) + 1
    picked = texts.join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id").withColumn("text", F.substring("text", start, F.lit(max_chars)))
    return picked.orderBy(F.xxhash64("doc_id"), "text").limit(max_rows).select("text", "label").toArrow()
