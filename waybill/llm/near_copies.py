"""Near copies of documents: an n-gram Jaccard self-join through a MinHash LSH forest.

Texts are sets of five-word shingles. A text's MinHash signature is cut into
prefixes, one per tree; the texts under a node of a tree's prefix
trie share a signature prefix. Prefixes are shortened until a pair at the
threshold is found with the target recall. All texts under a node are compared
by signature, and those that may reach the threshold by exact Jaccard
similarity. A pair counts in the first tree where it shares a node. Links are
counted and joined to classes where they are found, so a large group gives one
row per text and not one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.words import mix, shingles, slices, split_words
from waybill.session import shared_folder

HASHES = 64
# A node with more texts or bytes is compared in tiles of this size.
TILE_TEXTS = 2048
TILE_BYTES = 1 << 24


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 8) -> int:
    """The longest prefix whose nodes hold a pair at the threshold together with ``recall``."""
    return next((n for n in range(longest, 1, -1) if 1 - (1 - threshold**n) ** trees >= recall), 1)


def _node_keys(hashes: np.ndarray, first: np.ndarray, length: int, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of each tree's node above each text, and a byte of each of its smallest hashes; every text has a shingle."""
    least = np.stack([np.minimum.reduceat(mix(hashes + np.uint64((k + 1) * 0x632BE59BD9B4E019 % (1 << 64))), first) for k in range(HASHES)])
    keys = []
    for tree in range(trees):
        key = np.full(least.shape[1], tree * 100 + length, np.uint64)
        # Trees share no hash as long as there are enough, so that one misses a pair independently of the others.
        for k in range(tree * length, (tree + 1) * length):
            key = mix(key * np.uint64(31) + least[k % HASHES])
        keys.append(key)
    return np.stack(keys, axis=1), least.T.astype(np.uint8)


def _sketches(docs: DataFrame, size: int, length: int, trees: int) -> DataFrame:
    """Per row of ``docs``: a 128-bit hash of its word sequence, its trie nodes and its signature; nulls if it has no word."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            filled = np.flatnonzero(np.diff(words.first))
            first = words.first[filled]
            place = np.arange(len(words.hashes)) - np.repeat(first, np.diff(words.first)[filled])
            same = np.zeros((2, batch.num_rows), np.uint64)
            cells, short = np.zeros((0, trees), np.uint64), np.zeros((0, HASHES), np.uint8)
            if len(filled):
                for k in (0, 1):
                    same[k, filled] = np.add.reduceat(mix(mix(words.hashes + np.uint64(k)) + place.astype(np.uint64)), first)
                hashes, at = shingles(words, size)
                cells, short = _node_keys(hashes, at[filled], length, trees)
            empty = np.ones(batch.num_rows, bool)
            empty[filled] = False
            filled_before = np.concatenate([[0], np.cumsum(~empty)])
            bounds = filled_before * cells.shape[1]
            signature = [None if e else short[k].tobytes() for k, e in zip(filled_before, empty, strict=False)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "same_a": pa.array(same[0].view(np.int64), mask=empty),
                "same_b": pa.array(same[1].view(np.int64), mask=empty),
                "nodes": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cells.reshape(-1).view(np.int64))),
                "signature": pa.array(signature, pa.binary()),
                "bytes": pa.array(np.diff(words.offsets)),
            })

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, same_a long, same_b long, nodes array<long>, signature binary, bytes long")


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the distinct shingles of each text, text by text, and how many each has; every text has a word."""
    hashes, first = shingles(split_words(texts), size)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    _, number = np.unique(hashes, return_inverse=True)
    own = np.unique(row * (len(hashes) + 1) + number)
    return own % (len(hashes) + 1), np.bincount(own // (len(hashes) + 1), minlength=len(texts))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``class_id`` (smallest node reached) for every node of ``links(a, b)``.

    Labels spread over links and then jump to their own label's label, so
    long chains need few rounds. Each round is checkpointed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("class_id")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("class_id").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("class_id").alias("before"), F.least("class_id", "near").alias("class_id"))
        jump = labels.select(F.col("node").alias("class_id"), F.col("class_id").alias("further"))
        moved = spread.join(jump, "class_id", "left").select("node", "before", F.least("class_id", "further").alias("class_id")).checkpoint()
        labels = moved.select("node", "class_id")
        if moved.where("class_id < before").isEmpty():
            return labels


def _tiles(texts: DataFrame) -> DataFrame:
    """The texts under each node that holds several, in tiles ``(key, low, high)``: pairs of blocks of the node's texts.

    Where nodes of several trees hold the same texts, only the first tree's is kept.
    """
    under = texts.select("node", "same_a", "bytes", F.posexplode("nodes").alias("tree", "key"))
    nodes = under.groupBy("key").agg(
        F.min("tree").alias("tree"), F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.min("node").alias("least"),
        F.max("node").alias("most"), F.bit_xor(F.xxhash64("node", "same_a")).alias("members"),
    ).where("least < most")
    blocks = F.ceil(F.greatest(F.col("n") / TILE_TEXTS, F.col("bytes") / TILE_BYTES)).cast("int")
    nodes = nodes.groupBy("n", "bytes", "least", "most", "members").agg(F.min_by("key", "tree").alias("key")).select("key", blocks.alias("blocks"))
    placed = under.join(nodes, "key").select("key", "node", "same_a", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = placed.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "same_a")
    return tiles.join(texts.select("node", "same_a", "copies", "nodes", "signature"), ["node", "same_a"]).drop("same_a")


def _new_pairs(table: pa.Table):
    """A function that keeps those pairs of the tile's rows that no other tile holds and no earlier tree."""
    keys = table["nodes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    tree = int(np.flatnonzero(keys[0] == table["key"][0].as_py())[0])
    node = table["node"].combine_chunks().dictionary_encode().indices.to_numpy()
    block, within = table["block"].to_numpy(), table["low"][0] == table["high"][0]

    def kept(a, b):
        new = node[a] != node[b]
        if not within:
            new &= block[a] != block[b]
        a, b = a[new], b[new]
        for earlier in keys.T[:tree]:
            new = earlier[a] != earlier[b]
            a, b = a[new], b[new]
        return a, b

    return kept


def _candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``tiles`` with a partner in their tile that may reach the threshold.

    A pair is left out if its signatures agree in so few places that a pair at
    the threshold falls below it once in about 100,000 cases.
    """
    least = max(1, int(HASHES * threshold - 4.5 * np.sqrt(HASHES * threshold * (1 - threshold))))

    def run(table):
        kept, n = _new_pairs(table), len(table)
        cells = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES).T.copy()
        found, step = np.zeros(n, bool), max(1, (1 << 20) // n)
        for start in range(0, n, step):
            agree = np.zeros((len(cells[0][start : start + step]), n), np.uint8)
            for row in cells:
                agree += row[start : start + step, None] == row
            a, b = np.nonzero(agree >= least)
            for side in kept(a + start, b):
                found[side] = True
        return table.filter(pa.array(found)).drop_columns("signature")

    tiles = tiles.select("key", "low", "high", "block", "node", "copies", "nodes", "signature")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tiles.drop("signature").schema)
    return tiles.groupBy("key", "low", "high").applyInArrow(run, schema)


def _links(candidates: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Per tile and text with a link there: ``a``, a text ``b`` of the same class, and the number of documents it is linked to."""
    kind = candidates.schema["node"].dataType.simpleString()

    def run(table):
        # Repeated rows of a document bring its text again.
        whole = table.append_column("row", pa.array(np.arange(len(table))))
        table = table.take(whole.group_by(["node", "text"]).aggregate([("row", "min")])["row_min"])
        kept, node, copies = _new_pairs(table), table["node"].combine_chunks(), table["copies"].to_numpy()
        cells, count = _shingle_sets(table["text"].combine_chunks(), size)
        first = np.cumsum(count) - count
        label, links = np.arange(len(table)), np.zeros(len(table), np.int64)
        marked = np.zeros(int(cells.max()) + 1, bool)
        for k in range(len(table)):
            own = cells[first[k] : first[k] + count[k]]
            marked[own] = True
            both = np.add.reduceat(marked[cells], first, dtype=np.int64)
            marked[own] = False
            near = np.flatnonzero(both >= threshold * (count + count[k] - both))
            _, near = kept(np.full(len(near), k), near)
            if len(near):
                links[k] = copies[near].sum()
                joined = np.append(label[near], label[k])
                if joined.min() < joined.max():
                    label[np.isin(label, joined)] = joined.min()
        linked = pa.array(np.flatnonzero(links))
        return pa.table({"a": node.take(linked), "b": node.take(pa.array(label)).take(linked), "links": pa.array(links).take(linked)})

    texts = docs.select(F.col("doc_id").alias("node"), "text").where("text is not null")
    return candidates.join(texts, "node").groupBy("key", "low", "high").applyInArrow(run, f"a {kind}, b {kind}, links long")


def near_copy_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8, trees: int = 16, recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its class), ``class_size`` and ``n_links`` for every id and text of ``docs``.

    ``class_size`` counts the documents of the class, ``n_links`` the other
    documents whose text reaches the threshold with this one's. Documents
    without a word are alone in their class. A row without an id is in no
    class, of size 0.
    """
    shared_folder(docs.sparkSession)
    sketches = _sketches(docs, size, prefix_length(threshold, trees, recall), trees).checkpoint()
    worded = sketches.where(F.col("doc_id").isNotNull() & F.col("same_a").isNotNull())
    texts = worded.groupBy("same_a", "same_b").agg(
        F.min("doc_id").alias("node"), F.countDistinct("doc_id").alias("copies"), F.first("bytes").alias("bytes"),
        F.first("nodes").alias("nodes"), F.first("signature").alias("signature"),
    ).checkpoint()
    links = _links(_candidates(_tiles(texts), threshold), docs, size, threshold).checkpoint()
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = texts.select("same_a", "same_b", "node", "copies").join(components(links.where("a != b")), "node", "left").join(counts, "node", "left")
    classes = classes.withColumns({"class_id": F.coalesce("class_id", "node"), "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1})
    classes = classes.join(classes.groupBy("class_id").agg(F.sum("copies").alias("class_size")), "class_id").select("same_a", "same_b", "class_id", "class_size", "n_links")
    found = sketches.select("doc_id", "same_a", "same_b").dropDuplicates().join(classes, ["same_a", "same_b"], "left")
    known = F.col("doc_id").isNotNull()
    return found.select(
        "doc_id",
        F.when(known, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(known, F.coalesce("class_size", F.lit(1))).otherwise(0).alias("class_size"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of every document, the size of the class and the document's links."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
