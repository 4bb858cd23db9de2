"""Benchmark items that leaked into documents, also paraphrased or edited.

Word n-grams of the items seed the search: places in documents that share one
are found with a bitmap of fixed size and kept with the words around them.
Each item is then joined to every one of them that shares an n-gram with it,
and Smith-Waterman alignment scores every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.words import shingles, slices, split_words
from waybill.session import shared_folder

BITMAP_BITS = 24


def _items(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``words`` (packed 32-bit word hashes) and ``seeds`` (n-gram hashes) of every item with a word."""
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            seeds, first = shingles(words, size)
            short = words.hashes.astype(np.uint32)
            packed = [short[a:b].tobytes() for a, b in zip(words.first, words.first[1:], strict=False)]
            yield pa.record_batch({"item_id": batch.column("item_id"), "words": pa.array(packed, pa.binary()), "seeds": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(seeds.view(np.int64)))})

    items = benchmark.select("item_id", "text").where("item_id is not null")
    return items.mapInArrow(run, f"item_id {kind}, words binary, seeds array<long>").where("length(words) > 0")


def _regions(docs: DataFrame, bitmap: np.ndarray, size: int, reach: int) -> DataFrame:
    """Stretches of documents around n-grams in the bitmap, with ``reach`` words on either side."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            seeds, first = shingles(words, size)
            slot = seeds >> np.uint64(64 - BITMAP_BITS)
            hit = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            doc = np.searchsorted(first, hit, "right") - 1
            place = hit - first[doc] + words.first[doc]
            opens = np.flatnonzero((np.diff(place, prepend=-(1 << 40)) > reach) | (np.diff(doc, prepend=-1) != 0))
            closes = np.append(opens[1:], len(hit))[: len(opens)]
            own = doc[opens]
            left = np.maximum(place[opens] - reach, words.first[own])
            right = np.minimum(place[closes - 1] + size + reach, words.first[own + 1])
            short = words.hashes.astype(np.uint32)
            edges = [np.concatenate([words.starts[a:b], words.ends[b - 1 : b]]) - words.offsets[d] for a, b, d in zip(left, right, own, strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(own)),
                "first_word": pa.array(left - words.first[own]),
                "region": pa.array([short[a:b].tobytes() for a, b in zip(left, right, strict=True)], pa.binary()),
                "edges": pa.array([e.astype(np.int64).tobytes() for e in edges], pa.binary()),
                "seeds": pa.ListArray.from_arrays(pa.array(np.append(opens, len(hit)), pa.int32()), pa.array(seeds[hit].view(np.int64))),
            })

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    return docs.mapInArrow(run, f"doc_id {kind}, first_word long, region binary, edges binary, seeds array<long>")


def align(items: list[np.ndarray], regions: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each item in its region, and where its alignment ends.

    Equal words score 1; other words, and words left out or put in, cost 1.
    All pairs advance together, one item word at a time.
    """
    width = max(map(len, regions))
    grid = np.zeros((len(regions), width), np.int64)
    grid[:] = -1
    rows = np.full((len(items), max(map(len, items))), -2, np.int64)
    for k, (item, region) in enumerate(zip(items, regions, strict=True)):
        grid[k, : len(region)] = region
        rows[k, : len(item)] = item
    step = np.arange(width, dtype=np.int32)
    above = np.zeros((len(items), width + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for word in rows.T:
        now = np.maximum(above[:, :-1] + np.where(grid == word[:, None], 1, -1), above[:, 1:] - 1)
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + step, axis=1) - step, 0)
        top = now.argmax(axis=1)
        score = now[np.arange(len(items)), top]
        end = np.where(score > best, top + 1, end)
        best = np.maximum(best, score)
        above[:, 1:] = now
    return best, end


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, size: int = 4, threshold: float = 0.5) -> DataFrame:
    """Passages of ``docs`` that copy a benchmark item (``item_id``, ``text``), also with edits.

    Returns ``doc_id``, ``item_id``, ``score`` (alignment score per item
    word, 1 for an exact copy), ``start`` and ``end`` (byte offsets in the
    UTF-8 text). Items and documents without an id or a word have none; an
    item shorter than ``size`` words is found only in texts of just its words.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    items = _items(benchmark, size).checkpoint()
    seeds = items.select("item_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[slots] = True
    reach = (items.agg(F.max(F.length("words"))).first()[0] or 4) // 4
    regions = _regions(docs, np.packbits(bits, bitorder="little"), size, reach).checkpoint()
    hits = regions.select("doc_id", "first_word", F.explode("seeds").alias("seed"))
    pairs = hits.join(seeds, "seed").select("doc_id", "first_word", "item_id").distinct()
    pairs = pairs.join(regions.drop("seeds").dropDuplicates(["doc_id", "first_word", "region"]), ["doc_id", "first_word"]).join(items.select("item_id", "words"), "item_id")
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id"))]

    def run(batches):
        for batch in slices(batches, "region", "words", limit=1 << 17):
            item, region, edges = ([np.frombuffer(x, t) for x in batch.column(c).to_pylist()] for c, t in (("words", np.uint32), ("region", np.uint32), ("edges", np.int64)))
            score, end = align(item, region)
            _, back = align([x[::-1] for x in item], [x[: max(1, e)][::-1] for x, e in zip(region, end, strict=True)])
            start = np.maximum(end - back, 0)
            share = score / np.array([len(x) for x in item])
            spans = np.array([(e[a], e[b] if b == len(e) - 1 else e[b] - 1) for e, a, b in zip(edges, start, np.maximum(end, 1), strict=True)]).reshape(-1, 2)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "score": pa.array(share), "start": pa.array(spans[:, 0]), "end": pa.array(spans[:, 1])}).filter(pa.array(share >= threshold))

    return pairs.select("doc_id", "item_id", "region", "edges", "words").mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, start long, end long")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
