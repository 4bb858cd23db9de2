"""Document quality: a byte-level convolutional network over the whole text.

Each text is cut into 16-byte steps; a filter sees two neighbouring steps, so
chunks of 32 bytes overlap by half and cover the text. A step holds a learned
embedding of every byte and, for each half of it, how well it echoes the
bytes shortly before (repetition no linear filter of single bytes can see).
Filter responses are max-pooled over the text and combined into one
probability. Texts of any length are scored whole, in bounded memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.training import in_fold, labelled_sample
from waybill.llm.words import slices, text_bytes

STEP = 16
MAX_LAG = 40
GAP = 48
EMBED = 4
PIECE = 1 << 18


@dataclass
class ConvNet:
    """Byte embedding (256, EMBED), filters for both steps of a chunk, their bias, and the output layer."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray


def _steps(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes laid out in steps with zero gaps between texts, the echo of every half step, and each text's first step."""
    sizes = np.diff(offsets)
    steps = (sizes + GAP) // STEP + 1
    first = np.concatenate([[0], np.cumsum(steps)])
    laid = np.zeros(first[-1] * STEP, np.uint8)
    for k, at in enumerate(first[:-1] * STEP):
        laid[at : at + sizes[k]] = data[offsets[k] : offsets[k + 1]]
    echo = np.zeros(len(laid) // 8, np.uint8)
    same = np.zeros(len(laid), bool)
    present = laid != 0
    for lag in range(2, MAX_LAG + 1):
        np.equal(laid[lag:], laid[:-lag], out=same[lag:])
        same[lag:] &= present[lag:]
        np.maximum(echo, np.bitwise_count(same.view(np.uint64)), out=echo)
    return laid.reshape(-1, STEP), echo.reshape(-1, 2), first


def _inputs(net: ConvNet, laid: np.ndarray, echo: np.ndarray) -> np.ndarray:
    x = np.empty((len(laid), STEP * EMBED + 2), np.float32)
    x[:, : STEP * EMBED] = net.embed[laid].reshape(len(laid), -1)
    x[:, STEP * EMBED :] = echo / np.float32(4) - 1
    return x


def _responses(net: ConvNet, x: np.ndarray) -> np.ndarray:
    """Filter responses of each chunk (a step and the next one)."""
    count = net.filters.shape[2]
    both = x @ np.concatenate(list(net.filters), axis=1)
    r = both[:, :count]
    r[:-1] += both[1:, count:]
    return r


def _probability(net: ConvNet, pooled: np.ndarray) -> np.ndarray:
    logit = np.maximum(pooled + net.bias, 0) @ net.out[:-1] + net.out[-1]
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_texts(net: ConvNet, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; a long text is pooled piece by piece."""
    laid, echo, first = _steps(*text_bytes(column))
    pooled = np.full((len(column), net.filters.shape[2]), -np.inf, np.float32)
    for at in range(0, len(laid), PIECE // STEP):
        stop = min(at + PIECE // STEP, len(laid))
        r = _responses(net, _inputs(net, laid[at : stop + 1], echo[at : stop + 1]))[: stop - at]
        a, b = np.searchsorted(first, at, "right") - 1, np.searchsorted(first, stop, "left")
        starts = np.maximum(first[a:b], at) - at
        np.maximum(pooled[a:b], np.maximum.reduceat(r, starts, axis=0), out=pooled[a:b])
    return _probability(net, pooled)


def train(texts: pa.Array, labels: np.ndarray, filters: int = 16, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> ConvNet:
    """Fit the network by Adam; gradients flow through the chunk that won each max-pool."""
    rng = np.random.default_rng(seed)
    width = STEP * EMBED + 2
    net = ConvNet(
        rng.normal(0, 0.5, (256, EMBED)).astype(np.float32),
        rng.normal(0, width**-0.5, (2, width, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        np.append(rng.normal(0, 0.3, filters), 0).astype(np.float32),
    )
    net.embed[0] = 0
    params = [net.embed, net.filters, net.bias, net.out]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    prepared = [_steps(*text_bytes(texts.slice(k, 1))) for k in range(len(texts))]
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            grads = [np.zeros_like(p) for p in params]
            picked = order[at : at + 64]
            laid = np.concatenate([prepared[k][0] for k in picked])
            echo = np.concatenate([prepared[k][1] for k in picked])
            first = np.concatenate([[0], np.cumsum([len(prepared[k][0]) for k in picked])])
            x = _inputs(net, laid, echo)
            r = _responses(net, x)
            win = np.stack([a + r[a:b].argmax(axis=0) for a, b in zip(first, first[1:], strict=False)])
            pooled = np.take_along_axis(r, win, axis=0)
            active = np.maximum(pooled + net.bias, 0)
            error = (_probability(net, pooled) - labels[picked]) / len(picked)
            grads[3][:-1], grads[3][-1] = error @ active, error.sum()
            back = np.outer(error, net.out[:-1]) * (active > 0)
            grads[2] += back.sum(axis=0)
            for half in (0, 1):
                at_step = np.minimum(win + half, len(x) - 1)
                grads[1][half] = np.einsum("df,dfw->wf", back, x[at_step])
                to_bytes = back[:, :, None] * net.filters[half].T[None, :, : STEP * EMBED]
                np.add.at(grads[0], laid[at_step].reshape(-1), to_bytes.reshape(-1, EMBED))
            grads[0][0] = 0
            done += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-7)
    return net


def score_quality(docs: DataFrame, net: ConvNet) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Null and empty texts get the score of a text without content.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score_texts(net, batch.column("text")), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, sf_dir: str, max_rows: int = 3000, max_chars: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from at most ``max_rows`` labelled texts outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(5, 0)
    sample = labelled_sample(docs.where(~held_out), spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality", max_rows, max_chars)
    net = train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float32))
    return score_quality(docs, net).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
