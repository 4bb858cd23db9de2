"""Language of documents by a string kernel and kernel ridge regression.

The kernel of two texts is the number of byte n-grams (two to four bytes,
hashed to a fixed set of features) present in both, over the geometric mean
of their numbers of n-grams. It is approximated by Nystroem landmarks, and one
ridge regression per language separates it from the rest. Texts are scored in
windows that cover them whole, so a text's length does not saturate its set of
n-grams; a text's score is the mean of its windows, weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.training import in_fold, labelled_sample
from waybill.llm.words import slices, text_bytes

BITS = 12
WINDOW = 4096


@dataclass
class KernelModel:
    """Landmarks' n-gram sets, their number of n-grams, and a weight per landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray


def _lower(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 letters of UTF-8 bytes in lower case."""
    out = np.where((data >= 65) & (data <= 90), data | 32, data)
    out[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] |= 32
    return out


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram presence of every window of the texts, the text each belongs to, and its length in bytes."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(column)), count)
    rank = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = offsets[row] + rank * WINDOW
    length = np.minimum(WINDOW, offsets[row + 1] - begin)
    present = np.zeros((len(row), 1 << BITS), np.float32)
    if not len(row):
        return present, row, length
    base = np.repeat(np.arange(len(row), dtype=np.uint32) << BITS, length)
    left = np.repeat(begin + length, length) - np.arange(len(data))
    data = _lower(data)
    gram = data.astype(np.uint32)
    flat = present.reshape(-1)
    for n in (2, 3, 4):
        gram = (gram << np.uint32(8))[: len(data) - n + 1] | data[n - 1 :] if len(data) >= n else gram[:0]
        slot = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        slot += base[: len(slot)]
        flat[slot[left[: len(slot)] >= n]] = 1
    return present, row, length


def _kernel(present: np.ndarray, landmarks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    own = np.maximum(present.sum(axis=1), 1)
    return present @ landmarks.T / np.sqrt(own[:, None] * sizes[None, :])


def train(texts: pa.Array, languages: list[str], landmarks: int = 96, ridge: float = 0.1, seed: int = 7) -> KernelModel:
    """Fit the regression on all windows of the texts, weighted so that each text of a language counts alike.

    Landmarks are single windows, drawn evenly from the languages. Without
    texts, the model knows no language.
    """
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    if not names:
        return KernelModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros(0), np.zeros((0, 0), np.float32))
    label = np.array([names.index(x) for x in languages])
    order = rng.permutation(len(label))
    chosen = np.concatenate([order[label[order] == k][: max(1, landmarks // len(names))] for k in range(len(names))])
    marks = []
    for batch in slices([pa.record_batch({"text": texts.take(pa.array(chosen))})], "text"):
        present, row, _ = _windows(batch.column("text"))
        first, count = np.unique(row, return_index=True, return_counts=True)[1:]
        marks.append(present[first + rng.integers(count)])
    marks = np.concatenate(marks)
    sizes = np.maximum(marks.sum(axis=1), 1)
    values, vectors = np.linalg.eigh(_kernel(marks, marks, sizes).astype(np.float64) + 1e-6 * np.eye(len(marks)))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    left, right = ridge / len(marks) * np.eye(len(marks)), np.zeros((len(marks), len(names)))
    share = 1 / np.bincount(label)[label]
    for batch in slices([pa.record_batch({"text": texts, "label": label, "share": share})], "text"):
        present, row, length = _windows(batch.column("text"))
        own, weight = (batch.column(c).to_numpy()[row] for c in ("label", "share"))
        mapped = _kernel(present, marks, sizes) @ root
        weighted = mapped * (weight * length / np.bincount(row, length)[row])[:, None]
        left += mapped.T @ weighted
        right += weighted.T @ np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    return KernelModel(names, marks, sizes, (root @ np.linalg.solve(left, right)).astype(np.float32))


def classify(docs: DataFrame, model: KernelModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    A null text, and one without a letter, is ``und`` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text", limit=1 << 20):
            present, row, length = _windows(batch.column("text"))
            margin = np.zeros((batch.num_rows, len(model.languages)))
            np.add.at(margin, row, _kernel(present, model.landmarks, model.sizes) @ model.weights * length[:, None])
            margin /= np.maximum(np.bincount(row, length, batch.num_rows), 1)[:, None]
            worded = batch.column("worded").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best = margin.argmax(axis=1) if model.languages else np.zeros(batch.num_rows, int)
            score = np.clip((1 + margin.max(axis=1, initial=-1)) / 2, 0, 1) * worded
            names = np.array([*model.languages, "und"], object)[np.where(worded, best, len(model.languages))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(score)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("worded")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str, max_rows: int = 3000, max_chars: int = 20_000) -> DataFrame:
    """Language of every document, learned from at most ``max_rows`` texts with a known language outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    known = docs.where(~in_fold(4, 2)).where("doc_id is not null")
    sample = labelled_sample(known, known, "lang", max_rows, max_chars)
    model = train(sample["text"].combine_chunks(), sample["label"].to_pylist())
    return classify(docs, model).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")
