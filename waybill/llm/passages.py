"""Near-duplicate passages across documents, found with compact windows.

A text is a sequence of five-word shingles. Under one hash function, all
passages whose smallest hash lies at the same place form one compact window:
a node of the Cartesian tree over the hashes. Only windows wide enough to hold
a whole passage are kept, about two per passage length. A window is known by its
smallest hash together with the shingle half a passage further on, or back:
one of the two lies in any passage around it, and a shorter line that
also stands elsewhere rarely holds both. Windows known by the same are joined to
the earliest one, and the documents they pair are aligned and verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.words import mix, shingles, slices, split_words, text_bytes
from waybill.session import shared_folder

PLACE_BITS = 24
BITMAP_BITS = 24


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over values[i : i + width], shorter at the end."""
    out, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        if step < len(out):
            out[:-step] = pick(out[:-step], out[step:])
        span += step
    return out


def compact_windows(hashes: np.ndarray, first: np.ndarray, width: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles that are smallest in some window of ``width`` shingles of their text.

    These are the roots of the Cartesian tree's nodes that span at least
    ``width`` shingles. Of equal shingles the first one is the smallest.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    place = np.arange(n, dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    values = (mix(hashes + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) | low) - low + (place & low) + np.uint64(1)
    least = _sliding(values, width, np.minimum)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    least[left < width] = 0
    covering = _sliding(least[::-1], width, np.maximum)[::-1]
    at = np.flatnonzero(covering == values)
    return at, values[at] >> np.uint64(PLACE_BITS)


def _windows(docs: DataFrame, size: int, width: int, functions: int) -> DataFrame:
    """``value``, ``doc_id`` and place of every compact window, once for each of its two second shingles that the text has."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    reach = width // 2

    def run(batches):
        for batch in slices(batches, "text"):
            hashes, first = shingles(split_words(batch.column("text")), size)
            for k in range(functions):
                at, least = compact_windows(hashes, first, width, k + 1)
                row = np.searchsorted(first, at, "right") - 1
                for side, second in enumerate((at - reach, at + reach)):
                    inside = (second >= first[row]) & (second < first[row + 1])
                    here, text = at[inside], row[inside]
                    value = mix(mix(hashes[second[inside]] + np.uint64(2 * k + side)) + least[inside])
                    yield pa.record_batch({"value": pa.array(value.view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(text)), "place": pa.array((here - first[text]).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(run, f"value long, doc_id {kind}, place int")


def _links_to_earlier(windows: DataFrame) -> DataFrame:
    """``doc_id``, ``source_id`` and ``shift`` for every window whose value an earlier document has too.

    Windows are sorted by value and document over all tasks, so a value that
    very many documents share is split. Within a task, windows are linked to
    the first one of their value there. Each task also reports where its first
    and its last value begin; these few rows link the parts of a split value.
    """
    kind = windows.schema["doc_id"].dataType.simpleString()

    def rows(own, source, value):
        shift = pc.subtract(source["place"], own["place"])
        return pa.table({"value": value, "place": own["place"], "doc_id": own["doc_id"], "source_id": source["doc_id"], "shift": shift}).combine_chunks().to_batches()

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is None:
                yield from rows(table.slice(0, 1), table.slice(0, 1), table["value"].slice(0, 1))
            else:
                table = pa.concat_tables([held, table])
            value = table["value"].to_numpy()
            begins = np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1])
            source = table.take(pa.array(np.repeat(begins, np.diff(np.append(begins, len(value))))))
            later = pc.not_equal(table["doc_id"], source["doc_id"])
            own = table.filter(later)
            yield from rows(own, source.filter(later), pa.nulls(len(own), pa.int64()))
            held = table.take(pa.array(begins[-1:]))
        if held is not None:
            yield from rows(held, held, held["value"])

    ordered = windows.repartitionByRange("value", "doc_id", "place").sortWithinPartitions("value", "doc_id", "place")
    found = ordered.mapInArrow(run, f"value long, place int, doc_id {kind}, source_id {kind}, shift int").checkpoint()
    edges = found.where("value is not null").select("value", "doc_id", "place")
    begins = edges.groupBy("value").agg(F.min(F.struct("doc_id", "place")).alias("source"))
    split = edges.join(begins, "value").where("source.doc_id < doc_id").select("doc_id", F.col("source.doc_id").alias("source_id"), (F.col("source.place") - F.col("place")).alias("shift"))
    return found.where("value is null").select("doc_id", "source_id", "shift").union(split)


def aligned_passages(own: np.ndarray, other: np.ndarray, shifts: list[int], width: int, threshold: float) -> list[tuple[int, int, int]]:
    """Spans (first, end, place in ``other``) of shingles of ``own`` that near-duplicate a passage of ``other``.

    ``shifts`` are places in ``other`` minus places in ``own`` where the two
    may be aligned; of shifts closer than edits may move them, one is tried. Two
    passages of ``width`` shingles reach the Jaccard
    ``threshold`` if they share 2t/(1+t) of them; shared shingles may lie
    aside of the alignment by as many places as edits may add.
    """
    need = int(np.ceil(2 * threshold / (1 + threshold) * width))
    slack = width - need + 5
    order = np.argsort(other, kind="stable")
    at = np.minimum(np.searchsorted(other, own, sorter=order), len(other) - 1)
    place = order[at]
    shift = np.where(other[place] == own, place - np.arange(len(own)), 1 << 40)
    inside = np.zeros(len(own) + 1, np.int64)
    source = np.full(len(own), -1)
    shifts = np.sort(np.array(shifts, np.int64))
    for s in shifts[np.unique(shifts // (slack // 2), return_index=True)[1]]:
        a, b = max(0, -s), min(len(own), len(other) - s)
        low, high = max(0, a - slack), min(len(own), b + slack)
        if high - low < width or b <= a:
            continue
        near = np.abs(shift[low:high] - s) <= slack
        there = np.where(near, place[low:high], np.arange(low, high) + s)
        near[a - low : b - low] |= own[a:b] == other[a + s : b + s]
        total = np.concatenate([[0], np.cumsum(near)])
        starts = np.flatnonzero(total[width:] - total[:-width] >= need)
        if not len(starts):
            continue
        covered = np.zeros(high - low + 1, np.int64)
        covered[starts] += 1
        covered[starts + width] -= 1
        inside[low : high + 1] += covered
        here = source[low:high]
        source[low:high] = np.where((np.cumsum(covered)[:-1] > 0) & near & (here < 0), there, here)
    matched = (np.cumsum(inside)[:-1] > 0) & (source >= 0)
    hits = np.flatnonzero(matched)
    if not len(hits):
        return []
    cuts = np.flatnonzero(np.diff(hits) > slack) + 1
    return [(int(g[0]), int(g[-1]) + 1, int(max(0, source[g[0]]))) for g in np.split(hits, cuts)]


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` that may be among ``ids(doc_id)``, by a bitmap of fixed size, so that few others are shuffled."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << BITMAP_BITS)).cast("int")
    wanted = np.zeros(1 << BITMAP_BITS, bool)
    wanted[ids.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    bitmap = np.packbits(wanted, bitorder="little")

    def run(batches):
        for batch in batches:
            at = batch.column("slot").to_numpy()
            yield batch.filter(pa.array((bitmap[at >> 3] >> (at & 7) & 1).astype(bool))).drop_columns(["slot"])

    return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, docs.select("doc_id", "text").schema)


def _verify(pairs: DataFrame, texts: DataFrame, size: int, width: int, threshold: float) -> DataFrame:
    kind = texts.schema["doc_id"].dataType.simpleString()

    def spans(batch):
        sides = []
        for column in ("text", "source_text"):
            words = split_words(batch.column(column))
            sides.append((words, *shingles(words, size)))
        (words, own, first), (words_b, other, first_b) = sides
        ids, sources, shifts = (batch.column(c) for c in ("doc_id", "source_id", "shifts"))
        rows, found = [], []
        for k in range(batch.num_rows):
            a, b = own[first[k] : first[k + 1]], other[first_b[k] : first_b[k + 1]]
            for start, end, there in aligned_passages(a, b, shifts[k].as_py(), width, threshold) if len(a) >= width and len(b) else ():
                w, v = words.first[k], words_b.first[k]
                rows.append(k)
                found.append((words.starts[w + start] - words.offsets[k], words.ends[w + end + size - 2] - words.offsets[k], words_b.starts[v + there] - words_b.offsets[k]))
        cells = np.array(found, np.int64).reshape(-1, 3)
        rows = pa.array(rows, pa.int64())
        return pa.record_batch({"doc_id": ids.take(rows), "start": pa.array(cells[:, 0]), "end": pa.array(cells[:, 1]), "source_id": sources.take(rows), "source_start": pa.array(cells[:, 2])})

    def run(batches):
        for batch in slices(batches, "text", "source_text"):
            yield spans(batch)

    source = texts.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text"))
    return pairs.join(texts, "doc_id").join(source, "source_id").select("doc_id", "source_id", "shifts", "text", "source_text").mapInArrow(
        run, f"doc_id {kind}, start long, end long, source_id {kind}, source_start long"
    )


def repeated_passages(docs: DataFrame, words: int = 50, size: int = 5, threshold: float = 0.8, functions: int = 4) -> DataFrame:
    """Passages of at least ``words`` words that nearly repeat a passage of a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``end`` (byte offsets in the UTF-8
    text), ``source_id`` and ``source_start`` of the earlier passage. Rows
    without an id, and texts shorter than a passage, have none; repeated rows
    repeat their passages. Equal passages agree under all hash functions,
    passages at the threshold under at least one of four in over 99 % of cases.
    """
    shared_folder(docs.sparkSession)
    width = words - size + 1
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    links = _links_to_earlier(_windows(docs, size, width, functions))
    pairs = links.groupBy("doc_id", "source_id").agg(F.collect_set("shift").alias("shifts")).checkpoint()
    texts = _texts_of(docs, pairs.select("doc_id").union(pairs.select("source_id")))
    return _verify(pairs, texts, size, width, threshold)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given byte spans (``doc_id``, ``start``, ``end``) cut from ``text``; all columns are kept.

    Cuts begin and end at words, so the text stays valid UTF-8.
    """
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    joined = docs.join(spans, "doc_id", "left").select(*docs.columns, "_cuts")

    def run(batches):
        for batch in slices(batches, "text"):
            cuts, column = batch.column("_cuts"), batch.schema.get_field_index("text")
            texts = batch.column("text")
            rows = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
            batch = batch.drop_columns(["_cuts"])
            if len(rows):
                data, offsets = text_bytes(texts)
                keep = np.ones(len(data), bool)
                for k in rows:
                    for cut in cuts[int(k)].as_py():
                        keep[offsets[k] + cut["start"] : offsets[k] + cut["end"]] = False
                left = np.concatenate([[0], np.cumsum(keep)])[offsets]
                kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(left), pa.py_buffer(data[keep].tobytes()))
                kept = pc.if_else(texts.is_valid(), kept.cast(texts.type), pa.scalar(None, texts.type))
                batch = batch.set_column(column, batch.schema.field(column), kept)
            yield batch

    return joined.mapInArrow(run, docs.schema)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of every document that nearly repeat an earlier document's."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
