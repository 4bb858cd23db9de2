"""Exact removal of byte strings that an earlier document already holds.

Equal strings of ``length`` bytes have the same anchor: their KEY bytes with
the smallest hash, at the same place. So only text around anchors that occur
in two documents is compared, by anchor. There, a suffix array of the anchored
suffixes with its common-prefix lengths gives an interval tree: the intervals
of depth d group equal texts of d bytes to the right. Splitting each by what
stands to the left of the anchor gives the groups of repeats with all their
occurrences, and a group's occurrences outside its first document are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.words import mix, slices, text_bytes, whole_groups
from waybill.session import freed_shuffles

KEY = 20
HASH_BITS = 44
HASH_BUCKETS = HASH_BITS - 32
LEAST_BITMAP = 27
MOST_BITMAP = 30
BLOCK_ANCHORS = 1 << 21
BLOCK_CONTEXTS = 1 << 20
BUCKETS = 1 << 10
CHUNK_ROWS = 1 << 17


def _anchors(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Bytes and offsets of the texts, and per anchor: its place, its hash, and the first and last string start it stands for."""
    data, offsets = text_bytes(column)
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n < 1:
        return data, offsets, none, none.astype(np.uint64), none, none
    grams = data.astype(np.uint64) + np.uint64(1)
    base, span, parts = np.uint64(0x9E3779B97F4A7C15), 1, []
    for bit in (1, 2, 4, 8, 16):
        if KEY & bit:
            parts.append((grams, bit))
        power = np.uint64(pow(int(base), bit, 1 << 64))
        grams = grams[:-bit] * power + grams[bit:]
        span += bit
    hashes, done = None, 0
    for part, size in parts:
        shifted = part[done : done + len(data) - KEY + 1]
        hashes = shifted.copy() if hashes is None else hashes * np.uint64(pow(int(base), size, 1 << 64)) + shifted
        done += size
    hashes = mix(hashes)
    low = np.uint64((1 << 28) - 1)
    least = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    width, span = length - KEY + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    start = np.arange(n)
    at = start + ((least - start.astype(np.uint64)) & low).astype(np.int64)
    inside = np.ones(n, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    start = start[inside]
    at = at[inside]
    cut = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    last = np.append(cut[1:], len(at))[: len(cut)] - 1
    return data, offsets, at[cut], hashes[at[cut]], start[cut], start[last]


def _bitmap_bits(size: int) -> int:
    """Slots of the bitmap for so many bytes of text, as a power of two: one for 4 to 8 bytes, up to 128 MB of slots."""
    return min(max(size.bit_length() - 3, LEAST_BITMAP), MOST_BITMAP)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes of anchors, spread evenly.

    An anchor has the smallest hash around it. Used as they are, its first
    bits would fill a small part of the bitmap and leave the rest empty.
    """
    return mix(hashes) >> np.uint64(64 - HASH_BITS)


def _shared_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Bitmap with the hashes of all anchors that occur in two documents; its size follows that of the texts.

    Only HASH_BITS of each hash are shuffled, packed by the first of them. A
    chance match, or an anchor twice in repeated rows, only costs work later.
    """
    bits = _bitmap_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def packed(parts):
        hashes = np.sort(np.concatenate(parts))
        bucket = hashes >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
        rest = hashes.astype(np.uint32)
        bounds = pa.py_buffer((np.append(cuts, len(hashes)) * 4).astype(np.int32))
        return pa.record_batch({"bucket": pa.array(bucket[cuts].astype(np.int32)), "hashes": pa.Array.from_buffers(pa.binary(), len(cuts), [None, bounds, pa.py_buffer(rest)])})

    def run(batches):
        parts, held = [], 0
        for batch in slices(batches, "text"):
            _, offsets, at, hashes, _, _ = _anchors(batch.column("text"), length)
            # The low bits number the documents; one with an anchor is so long that a slice holds under 2**16 of them.
            row = np.searchsorted(offsets, at, "right")
            own = np.sort(_spread(hashes) << np.uint64(16) | np.cumsum(np.diff(row, prepend=row[:1]) != 0).astype(np.uint64))
            hashes = own >> np.uint64(16)
            start = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
            ends = np.append(start[1:], len(hashes))[: len(start)] - 1
            # Each anchor once, or twice if two of these documents hold it.
            parts += [hashes[start], hashes[start][own[start] != own[ends]]]
            held += len(start)
            if held >= BLOCK_ANCHORS:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)

    def shared(batches):
        for table in whole_groups(batches, "bucket", 1 << 12):
            data, offsets = text_bytes(table["hashes"].combine_chunks())
            hashes = np.repeat(table["bucket"].to_numpy().astype(np.uint64) << np.uint64(32), np.diff(offsets) // 4) | np.frombuffer(data.tobytes(), np.uint32)
            hashes.sort()
            slot = np.unique(hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint64(HASH_BITS - bits))
            if not len(slot):
                continue
            part = slot >> np.uint64(bits - HASH_BUCKETS)
            cuts = np.flatnonzero(np.diff(part, prepend=~part[:1]) != 0)
            for bucket, own in zip(part[cuts].tolist(), np.split(slot, cuts[1:]), strict=True):
                filled = np.zeros(1 << (bits - HASH_BUCKETS), bool)
                filled[own & np.uint64(len(filled) - 1)] = True
                yield pa.record_batch({"bucket": pa.array([bucket], pa.int32()), "filled": pa.array([np.packbits(filled, bitorder="little").tobytes()])})

    found = docs.select("text").mapInArrow(run, "bucket int, hashes binary").repartition("bucket").sortWithinPartitions("bucket")
    with freed_shuffles(docs.sparkSession):
        parts = found.mapInArrow(shared, "bucket int, filled binary").toArrow()
    bitmap = np.zeros((1 << HASH_BUCKETS, 1 << (bits - HASH_BUCKETS - 3)), np.uint8)
    for bucket, filled in zip(parts["bucket"].to_pylist(), parts["filled"], strict=True):
        bitmap[bucket] = np.frombuffer(filled.as_buffer(), np.uint8)
    return bitmap.reshape(-1)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of those anchors whose hash the bitmap holds."""
    slot = _spread(hashes) >> np.uint64(HASH_BITS + 1 - (8 * len(bitmap)).bit_length())
    return np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)


def repeated_starts(key: np.ndarray, doc: np.ndarray, left: np.ndarray, right: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each anchor and distance before it: whether the string that starts there also starts in a smaller document.

    ``left`` holds the bytes before the anchor, nearest first, and ``right``
    those behind its key; a string that starts ``o`` bytes before the anchor
    ends ``right.shape[1] - o`` bytes behind the key. ``first`` and ``last``
    are the smallest and largest distance an anchor stands for.
    """
    reach = right.shape[1]

    def intervals(context):
        """Suffix array by key and context, and the common-prefix length of neighbours (-1 between keys)."""
        padded = np.zeros((len(key), -(-reach // 8) * 8), np.uint8)
        padded[:, :reach] = context
        order = np.lexsort((*padded.view(">u8").T[::-1], key))
        other = context[order[1:]] != context[order[:-1]]
        common = np.where(other.any(axis=1), other.argmax(axis=1), reach)
        return order, np.append(-1, np.where(key[order[1:]] == key[order[:-1]], common, -1))

    behind, before = intervals(right), intervals(left)
    out = np.zeros((len(key), reach + 1), bool)
    for o in range(reach + 1):
        nodes = []
        for (order, common), depth in ((before, o), (behind, reach - o)):
            node = np.empty(len(key), np.int64)
            node[order] = np.cumsum(common < depth)
            nodes.append(node)
        rows = np.flatnonzero((first <= o) & (o <= last))
        group = (nodes[0] * (len(key) + 1) + nodes[1])[rows]
        order = np.lexsort((doc[rows], group))
        group, own = group[order], doc[rows][order]
        opens = np.diff(group, prepend=-1) != 0
        out[rows[order], o] = own > own[np.flatnonzero(opens)][np.cumsum(opens) - 1]
    return out


def _gathered(data: np.ndarray, opens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the given pieces of ``data``, one after the other."""
    stops = np.cumsum(sizes)
    return data[np.repeat(opens - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]


def _text_sizes(place: np.ndarray, reach: int) -> np.ndarray:
    """Bytes of text kept around each anchor."""
    return (place & 255) - (place >> 8 & 255) + reach


def _packed(parts: list, reach: int) -> pa.RecordBatch:
    """Anchors with their documents, places and texts, compressed by bucket of the anchor.

    Numbers are stored byte by byte, all first bytes first: most are then runs of one value.
    """
    *columns, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    columns = np.stack(columns)
    sizes = _text_sizes(columns[2], reach)
    opens = np.cumsum(sizes) - sizes
    bucket = columns[0] & (BUCKETS - 1)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = np.split(order, cuts[1:])
    raw = [columns[:, r].reshape(-1, 1).view(np.uint8).T.tobytes() + _gathered(text, opens[r], sizes[r]).tobytes() for r in rows]
    return pa.record_batch({
        "bucket": pa.array(bucket[order[cuts]].astype(np.int32)),
        "anchors": pa.array([len(r) for r in rows], pa.int32()),
        "size": pa.array([len(x) for x in raw], pa.int64()),
        "cells": pa.array([pa.compress(x, "zstd", asbytes=True) for x in raw], pa.binary()),
    })


def _unpacked(table: pa.Table, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, document and place of every packed row, all their text, and where the text of each begins."""
    columns, texts = [], []
    for n, size, cells in zip(*(table[c].to_pylist() for c in ("anchors", "size", "cells")), strict=True):
        raw = np.frombuffer(pa.decompress(cells, size, "zstd"), np.uint8)
        columns.append(np.ascontiguousarray(raw[: 24 * n].reshape(8, -1).T).view(np.int64).reshape(3, n))
        texts.append(raw[24 * n :])
    columns = np.concatenate(columns, axis=1)
    sizes = _text_sizes(columns[2], reach)
    return columns, np.concatenate(texts), np.cumsum(sizes) - sizes


def _repeats(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte spans covered by strings that a smaller document holds."""
    bitmap, reach = _shared_anchors(docs, length), length - KEY

    def contexts(batches):
        parts, held = [], 0
        for batch in slices(batches, "text"):
            data, offsets, at, hashes, first, last = _anchors(batch.column("text"), length)
            kept = _marked(bitmap, hashes)
            at, first, last, hashes = at[kept], first[kept], last[kept], hashes[kept]
            row = np.searchsorted(offsets, at, "right") - 1
            # The key itself is left out: equal anchors stand for equal keys.
            pieces = np.stack([at - first, last + length - at - KEY], axis=1).reshape(-1)
            opens = np.stack([first, at + KEY], axis=1).reshape(-1)
            # Place of the anchor, and the smallest and largest distance before it, in one number.
            place = (at - offsets[row]) << 16 | (at - last) << 8 | (at - first)
            parts.append((hashes.view(np.int64), batch.column("doc_id").to_numpy()[row], place, _gathered(data, opens, pieces)))
            held += len(at)
            if held >= BLOCK_CONTEXTS:
                yield _packed(parts, reach)
                parts, held = [], 0
        if held:
            yield _packed(parts, reach)

    def spans(key, doc, place, data, opens):
        place, first, last = place >> 16, place >> 8 & 255, place & 255
        # Bytes outside the row's strings are never compared; any value does.
        middle = opens + last
        step = np.arange(reach)
        left = data[np.clip(middle[:, None] - 1 - step, 0, len(data) - 1)]
        right = data[np.clip(middle[:, None] + step, 0, len(data) - 1)]
        left[step >= last[:, None]] = 0
        right[step >= (reach - first)[:, None]] = 0
        found = repeated_starts(key, doc, left, right, first, last)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edge == 1)
        _, far = np.nonzero(edge == -1)
        return pa.record_batch({"doc_id": pa.array(doc[row]), "start": pa.array(place[row] - far + 1), "end": pa.array(place[row] - near + length)})

    def run(batches):
        for table in whole_groups(batches, "bucket", 128):
            columns, data, opens = _unpacked(table, reach)
            order = np.argsort(columns[0])
            key, start = columns[0][order], 0
            while start < len(key):
                # Rows of one anchor stay together.
                stop = int(np.searchsorted(key, key[min(start + CHUNK_ROWS, len(key)) - 1], "right"))
                rows = order[start:stop]
                yield spans(*columns[:, rows], data, opens[rows])
                start = stop

    near = docs.mapInArrow(contexts, "bucket int, anchors int, size long, cells binary")
    return near.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "doc_id long, start long, end long")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each document once strings of ``length`` bytes that smaller ids hold are removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``. Null texts are empty. Rows without an id keep
    their text and remove nothing elsewhere. ``length`` is 21 to 100.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = _repeats(docs.where("doc_id is not null"), length).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            removed = np.zeros(len(data) + 1, np.int64)
            for name, sign in (("starts", 1), ("ends", -1)):
                lists = batch.column(name)
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
                np.add.at(removed, lists.flatten().to_numpy() + offsets[row], sign)
            gone = np.cumsum(removed)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = offsets[:-1][np.diff(offsets) > 0]
            opens[heads] = gone[heads]
            total, runs = (np.append(0, np.cumsum(x))[offsets] for x in (gone, opens))
            kept = data[~gone].tobytes()
            left = offsets - total
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(np.diff(offsets)),
                "n_removed": pa.array(np.diff(total)),
                "n_spans": pa.array(np.diff(runs)),
                "kept": pa.array([kept[a:b] for a, b in zip(left, left[1:], strict=False)], pa.binary()),
            })

    joined = docs.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of what is left."""
    left = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
