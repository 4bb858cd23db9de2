"""Phrase collocations: word sequences that stand together more often than their parts' frequencies suggest.

Phrases are counted size by size. A phrase can only be frequent if both
phrases it gets by leaving out its first or last word are, so a bitmap of
these keeps all others out of the count.

What is left is counted twice: first by short fingerprints, which may only count
too much, then exactly for the few phrases whose fingerprint is frequent.

Occurrences are counted in quotient filters. A phrase is packed as the ids of
its words, and an invertible permutation spreads its first id evenly: the top
bits (the quotient) name the filter's bucket and are not stored, the rest (the
remainder) is kept whole, so counts are exact. Each task writes sorted
filters of its texts; filters of a bucket are merged by sorting again.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.words import Words, mix, slices, split_words, text_bytes, whole_groups
from waybill.session import shared_folder

# Lower-case ASCII letters; blanks part words, and these marks and line ends also part phrases.
BREAKS = b".,;:!?\n\v\f\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLD = _LOWER.copy()
_FOLD[list(b" \t" + BREAKS)] = 0
_FOLD[0] = 32  # a zero byte is part of a word, and no word holds a blank
_BREAKS = np.isin(np.arange(256), list(BREAKS))

# Stored bytes of a fingerprint; with the bucket's bits they tell 50 bits and more apart.
FINGERPRINT_BYTES = 5
FILTER_PHRASES = 1 << 21
MERGED_ROWS = 1 << 8
MOST_BITMAP_BITS = 27


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the batch's texts, their ids (of their languages), and the unbroken piece of text each is in."""
    words = split_words(batch.column("text"), _FOLD)
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    ids = mix(words.hashes + batch.column("scope").to_numpy().view(np.uint64)[row])
    breaks = np.append(0, np.cumsum(_BREAKS[text_bytes(batch.column("text"))[0]]))
    return words, ids, breaks[words.starts] + row


def _rest(ids: list[np.ndarray]) -> np.ndarray:
    """What the permutation adds to a phrase's first id; it depends on the other ids alone."""
    out = np.zeros(len(ids[0]), np.uint64)
    for column in reversed(ids[1:]):
        out = mix(out + column)
    return out


def _joined(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each different phrase once, sorted, with the sum of its counts."""

    def differs(columns):
        return np.any([c[1:] != c[:-1] for c in columns], axis=0)

    order = np.argsort(columns[0])
    if len(columns) > 1:
        own = [c[order] for c in columns]
        if np.any(differs(own[1:]) & ~differs(own[:1])):
            # Different phrases with the same permuted id.
            order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    opens = np.flatnonzero(np.append(True, differs(columns)))
    return [c[opens] for c in columns], np.add.reduceat(counts[order], opens)


def _counted(docs: DataFrame, size: int, least: int, shorter: np.ndarray | None, own: np.ndarray | None, exact: bool) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times: ``key`` (the permuted first id), ``words`` (ids) and ``n``.

    ``shorter`` holds the keys of frequent phrases that are a word shorter,
    ``own`` those of phrases to count. Unless ``exact``, only the first bytes
    of keys are counted, and phrases that share them count as one.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Some buckets for each partition, so that all have about the same load.
    bits = min(24, max(10, math.ceil(math.log2(partitions)) + 2))
    width, held_columns = ((64 - bits + 7) // 8, size) if exact else (FINGERPRINT_BYTES, 1)

    def packed(parts):
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        columns, counts = _joined(columns, np.ones(len(columns[0]), np.int64))
        bucket = columns[0] >> np.uint64(64 - bits)
        cuts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
        ends = np.append(cuts[1:], len(bucket))
        rest = np.ascontiguousarray((columns[0] << np.uint64(bits)).view(np.uint8).reshape(-1, 8)[:, 8 - width :])
        planes = [rest, *columns[1:], counts.astype(np.uint32)]
        cells = [zstandard.compress(b"".join(x[a:b].tobytes() for x in planes), 1) for a, b in zip(cuts, ends, strict=True)]
        return pa.record_batch({"bucket": pa.array(bucket[cuts].astype(np.int32)), "size": pa.array((ends - cuts).astype(np.int32)), "phrases": pa.array(cells, pa.binary())})

    def unpacked(bucket, n, cell):
        data = np.frombuffer(zstandard.decompress(cell), np.uint8)
        first = np.zeros((n, 8), np.uint8)
        first[:, 8 - width :] = data[: n * width].reshape(n, width)
        first = first.view(np.uint64)[:, 0] >> np.uint64(bits) | np.uint64(bucket << (64 - bits))
        others, counts = (np.frombuffer(x.tobytes(), t) for x, t in ((data[n * width : len(data) - 4 * n], np.uint64), (data[len(data) - 4 * n :], np.uint32)))
        return [first, *others.reshape(held_columns - 1, n)], counts

    def run(batches):
        parts, held = [], 0
        for batch in slices(batches, "text"):
            _, ids, piece = _words(batch)
            n = len(ids) - size + 1
            if n < 1:
                continue
            whole = piece[:n] == piece[size - 1 :]
            if shorter is not None:
                parts_of = [ids[k : n + 1 + k] for k in range(size - 1)]
                known = _in_bitmap(shorter, parts_of[0] + _rest(parts_of))
                whole &= known[:-1] & known[1:]
            columns = [ids[k : n + k][whole] for k in range(size)]
            columns[0] = columns[0] + _rest(columns)
            if own is not None:
                kept = _in_bitmap(own, columns[0])
                columns = [c[kept] for c in columns]
            if not exact:
                dropped = np.uint64(64 - bits - 8 * FINGERPRINT_BYTES)
                columns = [columns[0] >> dropped << dropped]
            parts.append(columns)
            held += len(columns[0])
            if held >= FILTER_PHRASES:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)

    def merged(batches):
        for table in whole_groups(batches, "bucket", MERGED_ROWS):
            cells = [unpacked(*cell) for cell in zip(*(table[c].to_pylist() for c in table.column_names), strict=True)]
            columns = [np.concatenate(c) for c in zip(*(x for x, _ in cells), strict=True)]
            columns, counts = _joined(columns, np.concatenate([n for _, n in cells]).astype(np.int64))
            kept = counts >= least
            columns = [c[kept] for c in columns]
            ids = np.stack([columns[0] - _rest(columns), *columns[1:]], axis=1).view(np.int64)
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * held_columns), pa.array(ids.reshape(-1)))
            yield pa.record_batch({"key": pa.array(columns[0].view(np.int64)), "words": words, "n": pa.array(counts[kept])})

    filters = docs.mapInArrow(run, "bucket int, size int, phrases binary")
    return filters.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merged, "key long, words array<long>, n long")


def _bitmap(found: DataFrame) -> np.ndarray:
    """Bitmap of the keys of ``found``, sized by their number; past its greatest size it only lets more phrases through."""
    bits = min(MOST_BITMAP_BITS, max(16, found.count().bit_length() + 4))
    slot = found.select(F.shiftrightunsigned("key", 64 - bits).alias("slot"))
    cells = slot.groupBy(F.shiftright("slot", 5).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 31 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 5), np.uint32)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return bitmap


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - len(bitmap).bit_length() - 4)
    return (bitmap[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32) & 1).astype(bool)


def _lexicon(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``lang``, ``id`` and ``word`` of the words in the bitmap; and per task and language, without an id, the number ``n`` of all words."""

    def run(batches):
        totals, seen = {}, np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            words, ids, _ = _words(batch)
            lang = batch.column("lang").dictionary_encode()
            for name, n in zip(lang.dictionary.to_pylist(), np.bincount(lang.indices.to_numpy(), np.diff(words.first)), strict=True):
                totals[name] = totals.get(name, 0) + int(n)
            own, at = np.unique(ids, return_index=True)
            new = _in_bitmap(bitmap, own) & ~np.isin(own, seen)
            seen = np.union1d(seen if len(seen) < FILTER_PHRASES else seen[:0], own[new])
            at = at[new]
            row = np.searchsorted(words.first, at, "right") - 1
            data = _LOWER[text_bytes(batch.column("text"))[0]]
            texts = [data[a:b].tobytes().decode() for a, b in zip(words.starts[at], words.ends[at], strict=True)]
            yield pa.record_batch({"lang": batch.column("lang").take(pa.array(row)), "id": pa.array(own[new].view(np.int64)), "word": pa.array(texts, pa.string()), "n": pa.nulls(len(at), pa.int64())})
        yield pa.record_batch({"lang": pa.array(list(totals), pa.string()), "id": pa.nulls(len(totals), pa.int64()), "word": pa.nulls(len(totals), pa.string()), "n": pa.array(list(totals.values()), pa.int64())})

    return docs.mapInArrow(run, "lang string, id long, word string, n long")


def association(a: str, n: str, left: str, right: str) -> Column:
    """1000 * a * n / (left * right) of four count columns, rounded down; products may pass 64 bits."""
    a, n, left, right = (f"cast({c} as decimal(19,0))" for c in (a, n, left, right))
    return F.expr(f"({a} * {n} * 1000) div ({left} * {right})")


def phrase_collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language (``lang``; null: ``und``) in ``text``.

    A phrase has 2 to ``longest`` words and occurs ``a`` times, at least
    ``least``. Cut in two, its parts occur ``l`` and ``r`` times; its
    ``score`` is 1000 * a * n / (l * r), rounded down, for the cut that makes
    it lowest (the first of equal ones), where ``n`` counts all words of the
    language. A phrase that only occurs inside one longer phrase is left out.
    Phrases rank by score, then by ``a``, then by their text.

    Every row counts, a repeated one again. Null and empty texts have no words.
    """
    shared_folder(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("scope"))
    found, bitmap, scoped = [], None, docs.select("text", "scope")
    for size in range(1, longest + 1):
        own = _bitmap(_counted(scoped, size, least, bitmap, None, exact=False).checkpoint()) if size > 1 else None
        found.append(_counted(scoped, size, least, bitmap, own, exact=True).checkpoint())
        bitmap = _bitmap(found[-1])
        if size == 1:
            lexicon = _lexicon(docs, bitmap).checkpoint()
    counts = reduce(DataFrame.unionAll, found).select("words", "n")
    names = lexicon.where("id is not null").select("id", "lang", "word").distinct()
    totals = lexicon.where("id is null").groupBy("lang").agg(F.sum("n").alias("n"))

    # A phrase inside any longer one that is as frequent is also inside one that is a word longer.
    length = F.size("words")
    inside = F.explode(F.array(F.slice("words", 1, length - 1), F.slice("words", 2, length - 1)))
    longer = counts.where(length > 2).select(inside.alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    phrases = counts.where(length > 1).withColumnRenamed("n", "a").join(longer, "words", "left").where("longer is null or longer < a")
    phrases = phrases.join(names.select(F.col("id").alias("first"), "lang"), F.element_at("words", 1) == F.col("first")).join(totals, "lang")

    part = lambda column, name: counts.select(F.col("words").alias(column), F.col("n").alias(name))
    cuts = phrases.select("lang", "words", "a", "n", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), F.col("cut")), "tail": F.slice("words", F.col("cut") + 1, length - F.col("cut"))})
    cuts = cuts.join(part("head", "l"), "head").join(part("tail", "r"), "tail")
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(association("a", "n", "l", "r").alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "words", "a", "n", "best.*")

    # Texts are looked up only for phrases that may be among the first.
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = scored.withColumn("place", F.rank().over(strongest)).where(F.col("place") <= most)
    spelt = top.select("words", F.posexplode("words").alias("at", "id")).join(names.select("id", "word"), "id")
    spelt = spelt.groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = top.join(spelt, "words").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language in all documents."""
    return phrase_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
