"""Byte-level BPE token ids for whole corpora, and the way back to text.

Texts are split into pre-tokens. Documents are taken in blocks; a block sends
each of its distinct pre-tokens, once, to the bucket of that word, where every
distinct word of the corpus is encoded once. The ids are joined back to the
block by the word's number and reassembled by position. Words that occur
everywhere cost one entry per block, however often they occur.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from waybill.llm.words import release_memory, slices, span_hashes, text_bytes

# The pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 32 << 20
BUCKET_BITS = 12
SLICE_WORDS = 1 << 18
# Stands between packed words; no UTF-8 text holds this byte.
BETWEEN = b"\xff"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a text file of base64 tokens and ranks."""
    lines = spark.read.text(path).toArrow()["value"].to_pylist()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = np.full(0x110000, 3, np.uint8)
    for kind, pattern in enumerate((r"\p{White_Space}+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            a, b = (x + 0x800 * (x >= 0xD800) for x in run.span())
            out[a:b] = kind
    return out


def pre_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, where each match of PATTERN starts in them (and the end), and each text's first match."""
    data, offsets = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    kind = np.concatenate([_kinds()[points], np.full(3, 9, np.uint8)])
    opens = np.zeros(n + 3, bool)
    opens[np.searchsorted(lead, offsets)] = True
    text_end = opens.copy()
    opens[1:n] |= kind[1:n] != kind[: max(n - 1, 0)]
    # The last white space before a word stands alone, or belongs to the word if it is a space.
    last = np.flatnonzero((kind[:n] == 0) & (kind[1 : n + 1] != 0) & ~text_end[1 : n + 1])
    opens[last] = True
    opens[last[points[last] == 32] + 1] = False
    # An apostrophe takes the ending of a contraction from the word behind it.
    mark = np.flatnonzero((points == 39) & opens[:n] & (kind[1 : n + 1] == 1) & ~text_end[1 : n + 1])
    after = np.concatenate([points, np.zeros(3, np.uint32)])
    one, two = after[mark + 1], np.where(text_end[mark + 2], 0, after[mark + 2])
    long = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    short = np.isin(one, [ord(c) for c in "stmd"])
    opens[mark[short | long] + 1] = False
    for at in (mark[short] + 2, mark[long] + 3):
        opens[at[kind[at] == 1]] = True
    starts = np.append(lead, len(data))[np.flatnonzero(opens[:n])]
    return data, np.append(starts, len(data)), np.searchsorted(starts, offsets)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, their lowest bytes first."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).data, 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).reshape(-1)


def _blocks(docs: DataFrame) -> DataFrame:
    """Rows of blocks: one per word bucket with its distinct pre-tokens, and one with the documents and their pre-tokens' numbers."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(block, ids, sizes, hashes, words, runs):
        own, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        words = pa.concat_arrays(words).take(pa.array(first)).to_pylist()
        bucket = own >> np.uint64(64 - BUCKET_BITS)
        cuts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
        ends = np.append(cuts[1:], len(own))[: len(cuts)]
        base = np.cumsum([0, *map(len, hashes)])
        number = number.astype(np.uint32)
        order = np.concatenate([number[a:b][r] for a, b, r in zip(base, base[1:], runs, strict=False)])
        # Frequent words get small numbers, which compress well.
        usual = np.argsort(-np.bincount(order, minlength=len(own)), kind="stable")
        rank = np.empty(len(own), np.uint32)
        rank[usual] = np.arange(len(own))
        plan = np.concatenate([*sizes, rank[order], usual]).astype(np.uint32)
        ids = pa.concat_arrays(ids)
        yield pa.record_batch({
            "block": pa.array(np.full(len(cuts) + 1, block)),
            "bucket": pa.array([*bucket[cuts].tolist(), (block + (block >> 32)) % (1 << BUCKET_BITS)], pa.int32()),
            "number": pa.array([*cuts.tolist(), -1], pa.int32()),
            "size": pa.array([*(ends - cuts).tolist(), len(own)], pa.int32()),
            "data": pa.array([*(zstandard.compress(BETWEEN.join(words[a:b]), 1) for a, b in zip(cuts, ends, strict=True)), _pack(plan)], pa.binary()),
            "docs": pa.ListArray.from_arrays(pa.array([0] * (len(cuts) + 1) + [len(ids)], pa.int32()), ids),
        })

    def run(batches):
        block, held, parts = TaskContext.get().partitionId() << 32, 0, []
        for batch in slices(batches, "text"):
            data, bounds, first = pre_tokens(batch.column("text"))
            hashes, at, numbers = np.unique(span_hashes(data, bounds), return_index=True, return_inverse=True)
            sizes = bounds[at + 1] - bounds[at]
            ends = np.cumsum(sizes)
            cells = data[np.repeat(bounds[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
            words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(cells)])
            parts.append((batch.column("doc_id"), np.diff(first), hashes, words, numbers.astype(np.uint32)))
            held += len(data)
            if held >= BLOCK_BYTES:
                yield from rows(block, *map(list, zip(*parts, strict=True)))
                block, held, parts = block + 1, 0, []
        if parts:
            yield from rows(block, *map(list, zip(*parts, strict=True)))
        del parts
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, f"block long, bucket int, number int, size int, data binary, docs array<{kind}>")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and packed ``ids`` of every row's whole text; a null text has no tokens.

    Ids are those that tiktoken gives for ordinary text: strings of special
    tokens are text like any other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        own = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known, current = {}, None
        for batch in batches:
            out = []
            for bucket, number, data in zip(*(batch.column(c).to_pylist() for c in ("bucket", "number", "data")), strict=True):
                if number >= 0:
                    if bucket != current:
                        known, current = {}, bucket
                    words = zstandard.decompress(data).split(BETWEEN)
                    for word in words:
                        if word not in known:
                            known[word] = own.encode_ordinary(word.decode())
                    cells = [known[word] for word in words]
                    data = _pack(np.array([*map(len, cells), *chain.from_iterable(cells)], np.uint32))
                out.append(data)
            yield batch.drop_columns(["bucket", "data"]).append_column("data", pa.array(out, pa.binary()))
        del known, own
        release_memory()

    def assemble(table: pa.Table) -> pa.Table:
        order = np.argsort(table["number"].to_numpy())
        head, *buckets = (_unpack(table["data"][int(k)].as_py()) for k in order)
        owners, known = table["docs"][int(order[0])].values, table["size"].to_numpy()[order]
        sizes, words, usual = np.split(head, [len(owners), len(head) - known[0]])
        none = np.zeros(0, np.uint32)
        counts = np.concatenate([none, *(b[:n] for b, n in zip(buckets, known[1:], strict=True))])
        tokens = np.concatenate([none, *(b[n:] for b, n in zip(buckets, known[1:], strict=True))])
        starts = np.cumsum(counts, dtype=np.uint32) - counts
        del buckets
        # Documents are put together a slice at a time: the arrays of positions are many times as large as the ids.
        first = np.append(0, np.cumsum(sizes, dtype=np.int64))
        cuts = np.unique([0, *np.searchsorted(first, np.arange(SLICE_WORDS, first[-1], SLICE_WORDS)), len(sizes)])
        n_tokens, out = [np.zeros(0, np.int64)], []
        for a, b in zip(cuts, cuts[1:], strict=False):
            own = usual[words[first[a] : first[b]]]
            ends = np.append(0, np.cumsum(counts[own], dtype=np.int64))
            ids = tokens[np.repeat(starts[own] - ends[:-1], counts[own]) + np.arange(ends[-1])]
            before = ends[first[a : b + 1] - first[a]]
            n_tokens.append(np.diff(before))
            out += [ids[p:q].tobytes() for p, q in zip(before, before[1:], strict=False)]
        found = pa.table({"doc_id": owners, "n_tokens": pa.array(np.concatenate(n_tokens)), "ids": pa.array(out, pa.binary())})
        del head, counts, tokens, starts, words, out
        release_memory()
        return found

    encoded = _blocks(docs).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, f"block long, number int, size int, docs array<{kind}>, data binary")
    return encoded.groupBy("block").applyInArrow(assemble, f"doc_id {kind}, n_tokens long, ids binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its packed token ids as binary column ``text``.

    Each id is joined to the table of token bytes, which holds the
    vocabulary only. A null stays null; an unknown id is an error.
    """
    table = pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.large_binary())
    places = np.full(max(ranks.values(), default=0) + 1, -1, np.int64)
    places[sorted(ranks.values())] = np.arange(len(ranks))

    def run(batches):
        for batch in slices(batches, ids):
            out = []
            for packed in batch.column(ids):
                at = places[np.frombuffer(packed.as_py() or b"", np.uint32)]
                found = table.take(pa.array(at))
                out.append(b"".join(found.to_pylist()) if len(at) < 64 else found.buffers()[2].to_pybytes()[: np.frombuffer(found.buffers()[1], np.int64)[len(at)]])
            kept = pa.array(out, pa.binary(), mask=batch.column(ids).is_null().to_numpy(zero_copy_only=False))
            yield pa.record_batch([*batch.columns, kept], names=[*batch.schema.names, text])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(text, BinaryType())]))


def encode_and_decode(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokens of every document, their decoded text, and digests of both."""
    ranks = read_ranks(spark, ranks_path)
    decoded = decode_tokens(encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids", "decoded")
