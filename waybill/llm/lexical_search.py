"""Ranked lexical search, turned round: documents stream through an index of the queries.

The queries (items) are stated in advance and few, so an inverted index of
their terms is broadcast. Each task streams its documents' term counts through
it and keeps one bounded heap of the best documents per item; the heaps of all
tasks are then merged. Many items are taken in blocks of bounded size.

Terms are the words of ``split_words``. A document's score for an item sums,
over the item's terms, an inverse document frequency times a term frequency
that saturates, the later the longer the document; all in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.words import slices, split_words

BLOCK_BYTES = 8 << 20
BLOCK_ITEMS = 4096
# Scores held at once: documents of a slice times items of a block.
CELLS = 1 << 21
# How much of a document's length counts in the saturation, in per cent.
LENGTH_SHARE = 75


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The items in blocks that are small enough to broadcast."""
    items = items.select("item_id", "text")
    schema = items.limit(0).toArrow().schema
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append(row.asDict())
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES or len(held) >= BLOCK_ITEMS:
            yield pa.Table.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.Table.from_pylist(held, schema)


def _known_terms(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of words of each text; and the text, term and count of every known term in it."""
    words = split_words(column)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.hashes)
    row = np.searchsorted(words.first, hit, "right") - 1
    cell, count = np.unique(row * len(terms) + at[hit], return_counts=True)
    return np.diff(words.first), cell // len(terms), cell % len(terms), count


def _frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and the documents that hold each term."""
    index = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        terms = index.value
        found = np.zeros(len(terms) + 2, np.int64)
        for batch in slices(batches, "text"):
            sizes, _, term, _ = _known_terms(batch.column("text"), terms)
            found[:-2] += np.bincount(term, minlength=len(terms))
            found[-2:] += np.count_nonzero(sizes), sizes.sum()
        seen = np.flatnonzero(found)
        yield pa.record_batch({"term": pa.array(seen), "n": pa.array(found[seen])})

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms) + 2, np.int64)
    total[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _highest(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` highest scores of each item; of equal ones, those of smaller document ids."""
    found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _heaps(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Up to ``k`` documents per task and item (its number in ``items``), with their scores."""
    words = split_words(items["text"].combine_chunks())
    terms, term = np.unique(words.hashes, return_inverse=True)
    owner = np.searchsorted(words.first, np.arange(len(term)), "right") - 1
    # Postings: the items that hold a term, and how often.
    cell, times = np.unique(term * len(items) + owner, return_counts=True)
    first, posted = np.searchsorted(cell, np.arange(len(terms) + 1) * len(items)), cell % len(items)
    n, length, having = _frequencies(docs, terms) if len(terms) else (0, 0, ())
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in having], np.int64)
    index = docs.sparkSession.sparkContext.broadcast((terms, first, posted, times, weight))
    size = len(items)

    def run(batches):
        terms, first, posted, times, weight = index.value
        best = None
        for batch in slices(batches, "text") if length else ():
            for start in range(0, batch.num_rows, max(1, CELLS // size)):
                part = batch.slice(start, max(1, CELLS // size))
                sizes, row, term, count = _known_terms(part.column("text"), terms)
                saturation = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * n) // length
                gain = weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * saturation[row]))
                held = np.diff(first)[term]
                at = np.repeat(first[term] - np.cumsum(held) + held, held) + np.arange(held.sum())
                score = np.zeros((part.num_rows, size), np.int64)
                np.add.at(score.reshape(-1), np.repeat(row, held) * size + posted[at], np.repeat(gain, held) * times[at])
                least = np.ones(size, np.int64)
                if best is not None:
                    # Only items whose heap is full have a lower bound.
                    item = best["item"].to_numpy()
                    full = np.flatnonzero(np.arange(len(item)) - np.searchsorted(item, item) == k - 1)
                    least[item[full]] = best["score"].to_numpy()[full]
                row, item = np.nonzero(score >= least)
                found = pa.table({"item": pa.array(item), "doc_id": part.column("doc_id").take(pa.array(row)), "score": pa.array(score[row, item])})
                best = _highest(found if best is None else pa.concat_tables([best, found]), k)
        if best is not None:
            yield from best.to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"item long, doc_id {kind}, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by smaller ``doc_id``, and documents that share no term with
    the item have no rank. Each row of ``items`` is an item, each row of
    ``docs`` a document: a repeated row ranks again. Null texts have no terms.
    Documents without an id are left out of results and statistics.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text").where("doc_id is not null")
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (docs, "doc_id"))]
    out = [spark.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")]
    for block in _blocks(items):
        heaps = _heaps(docs, block, k)
        # First the heaps of some tasks, then of all, so that no task reads the heaps of every task.
        for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
            best = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            heaps = heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(block))), "item_id": block["item_id"]}))
        out.append(heaps.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, out)


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
