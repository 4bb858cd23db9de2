"""Toxic spans and document toxicity from a linear-chain conditional random field.

Every word has the state clean or toxic. Words are described by hashes of
the whole word and of its first bytes, so inflected and compound forms share
weights. Training words are labelled from labelled documents: a word is toxic
where a document marked toxic holds a form that clean documents hardly ever
hold. Forward-backward marginals give each word's probability; a document's
score is its highest one, and neighbouring toxic words form a span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.training import in_fold, labelled_sample
from waybill.llm.words import Words, mix, shingles, slices, split_words

PREFIXES = (4, 6, 9)
BITS = 20


@dataclass
class Crf:
    """Weights of the toxic state by feature hash, its bias, and log transition scores (from, to)."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Weight-table slots of each word: the whole word, then its prefixes."""
    kinds = [words.hashes, *(words.prefix_hashes(n) for n in PREFIXES)]
    return np.stack([(mix(h + np.uint64(k)) >> np.uint64(64 - BITS)).astype(np.int64) for k, h in enumerate(kinds)])


def _chain(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Normalised products start @ steps[0] @ ... @ steps[t] for every t.

    The sequence is cut into blocks of its length's square root: block
    products first, then the vector that enters each block, then all vectors
    of all blocks side by side.
    """
    n = len(steps)
    if not n:
        return np.zeros((0, 2))
    size = max(1, int(n**0.5))
    blocks = -(-n // size)
    padded = np.broadcast_to(np.eye(2), (blocks * size, 2, 2)).copy()
    padded[:n] = steps
    cells = padded.reshape(blocks, size, 2, 2).transpose(1, 2, 3, 0).copy()
    total = cells[0]
    for m in cells[1:]:
        total = total[:, 0, None] * m[0] + total[:, 1, None] * m[1]
        total /= total.sum(axis=(0, 1))
    enter = np.empty((2, blocks))
    now = start
    for k in range(blocks):
        enter[:, k] = now
        now = now @ total[:, :, k]
        now = now / now.sum()
    out = np.empty((size, 2, blocks))
    now = enter
    for k, m in enumerate(cells):
        now = now[0] * m[0] + now[1] * m[1]
        now /= now.sum(axis=0)
        out[k] = now
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(crf: Crf, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state for each word, and the expected moves between states.

    ``first`` holds each text's first word; texts do not influence each other.
    """
    n = features.shape[1]
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    odds = np.exp(np.clip(crf.weights[features].sum(axis=0) + crf.bias, -30, 30))
    steps = np.empty((n, 2, 2))
    steps[:] = np.exp(crf.moves)
    opening = np.unique(first[first < n])
    steps[opening] = 1
    steps[:, :, 1] *= odds[:, None]
    ahead = _chain(steps, np.array([0.5, 0.5]))
    behind = np.full((n, 2), 0.5)
    behind[:-1] = _chain(steps[:0:-1].transpose(0, 2, 1), np.array([0.5, 0.5]))[::-1]
    joint = ahead * behind
    pairs = ahead[:-1, :, None] * steps[1:] * behind[1:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    pairs[opening[opening > 0] - 1] = 0
    return joint[:, 1] / joint.sum(axis=1), pairs.sum(axis=0)


def _word_labels(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray, purity: float) -> np.ndarray:
    """Words of toxic texts whose form occurs mostly in toxic texts, beyond chance.

    Chance is judged by the likelihood ratio against the share of toxic
    texts, which must outweigh the number of forms that are tried.
    """
    out = np.zeros(features.shape[1], bool)
    share = min(max(toxic.mean(), 1e-9), 1 - 1e-9) if len(toxic) else 0.5
    for f in features:
        pairs = np.unique(f.astype(np.int64) * len(toxic) + doc)
        kind, owner = pairs // len(toxic), pairs % len(toxic)
        bad = np.bincount(kind, toxic[owner], 1 << BITS)
        texts = np.maximum(np.bincount(kind, minlength=1 << BITS), 1)
        rate = np.clip(bad / texts, 1e-9, 1 - 1e-9)
        evidence = bad * np.log(rate / share) + (texts - bad) * np.log((1 - rate) / (1 - share))
        telling = (rate >= purity) & (evidence >= np.log(1 + len(np.unique(kind))))
        out |= telling[f]
    return out & toxic[doc]


def _read(texts: pa.Array, hashes: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words, the number of words of each text, and the texts that are no copy of an earlier one.

    Texts that share a shingle minimum with an earlier text are copies: they
    would make chance words look telling.
    """
    features, counts, seen, kept = [], [], set(), []
    for batch in slices([pa.record_batch({"text": texts})], "text"):
        words = split_words(batch.column("text"))
        features.append(_features(words).astype(np.int32))
        counts.append(np.diff(words.first))
        s, first = shingles(words, 5)
        filled = np.flatnonzero(np.diff(first))
        marks = [np.minimum.reduceat(mix(s + np.uint64(h)), first[filled]) for h in range(hashes)] if len(filled) else []
        fresh = np.zeros(batch.num_rows, bool)
        for k, own in zip(filled, zip(*marks, strict=True), strict=True):
            own = set(enumerate(own))
            fresh[k] = not own & seen
            seen |= own
        kept.append(fresh)
    return np.concatenate(features, axis=1), np.concatenate(counts), np.concatenate(kept)


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 25, purity: float = 0.8, seed: int = 7) -> Crf:
    """Fit the field by adaptive gradient steps on the likelihood of the labelled words.

    Clean texts beyond three times the toxic ones only help to label words,
    not to fit weights. Without a toxic text every score is near zero.
    """
    toxic = toxic.astype(bool)
    if not len(texts):
        return Crf(np.zeros(1 << BITS, np.float32), -4.0, np.zeros((2, 2)))
    features, counts, fresh = _read(texts)
    features, toxic, counts = features[:, np.repeat(fresh, counts)], toxic[fresh], counts[fresh]
    doc = np.repeat(np.arange(len(toxic)), counts)
    marked = _word_labels(features, doc, toxic, purity)
    clean = np.random.default_rng(seed).permutation(np.flatnonzero(~toxic))
    used = toxic.copy()
    used[clean[: max(200, 3 * toxic.sum())]] = True
    keep = used[doc]
    features, y = features[:, keep], marked[keep].astype(np.float64)
    first = np.concatenate([[0], np.cumsum(counts[used])])[:-1]
    crf = Crf(np.zeros(1 << BITS), -4.0, np.zeros((2, 2)))
    inner = np.ones(max(0, len(y) - 1), bool)
    inner[first[(first > 0) & (first < len(y))] - 1] = False
    a, b = y[:-1][inner], y[1:][inner]
    seen = np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
    slots, at = np.unique(features, return_inverse=True)
    at = at.reshape(features.shape)
    squares, squares_moves, squares_bias = np.full(len(slots), 1e-8), np.full((2, 2), 1e-8), 1e-8
    for _ in range(rounds if len(y) else 0):
        p, moves = marginals(crf, features, first)
        gap = y - p
        g = sum(np.bincount(f, gap, len(slots)) for f in at) - 0.02 * crf.weights[slots]
        squares += g * g
        crf.weights[slots] += 0.5 * g / np.sqrt(squares)
        g = seen - moves
        squares_moves += g * g
        crf.moves += 0.2 * g / np.sqrt(squares_moves)
        g = gap.sum()
        squares_bias += g * g
        crf.bias += 0.2 * g / squares_bias**0.5
    return Crf(crf.weights.astype(np.float32), crf.bias, crf.moves)


def _spans(p: np.ndarray, words: Words, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte, end byte and highest probability of runs of toxic words."""
    hit = np.flatnonzero(p >= limit)
    doc = np.searchsorted(words.first, hit, "right") - 1
    opens = np.flatnonzero(np.diff(hit, prepend=-2) + (np.diff(doc, prepend=-1) != 0) > 1)
    closes = np.append(opens[1:], len(hit))[: len(opens)] - 1
    base = words.offsets[doc[opens]] if len(hit) else doc
    top = np.maximum.reduceat(p[hit], opens) if len(hit) else p[hit]
    return doc[opens], words.starts[hit[opens]] - base, words.ends[hit[closes]] - base, top


def _scores(crf: Crf, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text (0 without words) and probability of each word."""
    p, _ = marginals(crf, _features(words), words.first[:-1])
    score = np.zeros(len(words.first) - 1)
    filled = np.flatnonzero(np.diff(words.first))
    if len(filled):
        score[filled] = np.maximum.reduceat(p, words.first[filled])
    return score, p


def tag_toxicity(docs: DataFrame, crf: Crf, span_limit: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` (byte offsets in the UTF-8 text) for every row of ``docs``.

    Null texts and texts without words have score 0 and no spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])

    def run(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            score, p = _scores(crf, words)
            doc, start, end, top = _spans(p, words, span_limit)
            cells = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(top, pa.float64())], fields=list(span))
            bounds = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score), "spans": pa.ListArray.from_arrays(bounds, cells)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, spans array<struct<start:bigint,end:bigint,probability:double>>")


def without_toxic(docs: DataFrame, crf: Crf, threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``, with all columns."""

    def run(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_scores(crf, split_words(batch.column("text")))[0] < threshold))

    return docs.mapInArrow(run, docs.schema)


def fit_toxicity(spark: SparkSession, sf_dir: str, max_rows: int = 4000, max_chars: int = 20_000) -> Crf:
    """A field trained on at most ``max_rows`` labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where(~in_fold(4, 2))
    sample = labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic", max_rows, max_chars)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1)


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score, prediction and offending spans of every document."""
    tagged = tag_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_toxicity(spark, sf_dir))
    return tagged.select("doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
