"""Exact nearest vectors by inner product, in columnar tiles with branch and bound.

Vectors are packed into tiles that store one dimension after another. Every
tile of queries meets every tile of candidates. Scores grow by one block of
dimensions at a time; what the remaining dimensions can add is bounded by the
product of the remaining lengths, and candidates that cannot reach a query's
best results any more are dropped before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS, BLOCK = 512, 8192, 16


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Tiles of up to ``size`` rows of ``rows(vec_id, v)``, split by the number of dimensions: ids and columns, packed."""

    def run(batches):
        held = {}

        def tile(dims, parts):
            ids, cells = (np.concatenate(x) for x in zip(*parts, strict=True))
            return pa.record_batch({"dims": pa.array([dims], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()), "cells": pa.array([np.ascontiguousarray(cells.T).tobytes()], pa.binary())})

        for batch in batches:
            lists = batch.column("v")
            lengths = np.diff(lists.offsets.to_numpy())
            values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            ids = batch.column("vec_id").to_numpy()
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                parts = held.setdefault(int(dims), [])
                parts.append((ids[at], values[starts[at, None] + np.arange(dims)]))
                while sum(len(p[0]) for p in parts) >= size:
                    own, cells = (np.concatenate(x) for x in zip(*parts, strict=True))
                    yield tile(int(dims), [(own[:size], cells[:size])])
                    parts[:] = [(own[size:], cells[size:])]
        for dims, parts in held.items():
            if sum(len(p[0]) for p in parts):
                yield tile(dims, parts)

    return rows.mapInArrow(run, "dims int, ids binary, cells binary")


def best_in_tile(queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, candidate numbers and scores that may be among each query's ``k`` best of this tile.

    Both matrices hold one dimension per row. The first candidates are scored
    in full, which gives every query a score it has to reach.
    """
    dims, alive = len(queries), np.arange(candidates.shape[1])
    least = np.full(queries.shape[1], -np.inf)
    opening = min(candidates.shape[1], 16 * k)
    if opening > k:
        first = queries.T @ candidates[:, :opening]
        first[own[:, None] == ids[None, :opening]] = -np.inf
        least = np.partition(first, opening - k, axis=1)[:, opening - k]
    score = np.zeros((queries.shape[1], len(alive)))
    for at in range(0, dims, BLOCK):
        score += queries[at : at + BLOCK].T @ candidates[at : at + BLOCK, alive]
        rest = np.sqrt((queries[at + BLOCK :] ** 2).sum(axis=0))[:, None] * np.sqrt((candidates[at + BLOCK :, alive] ** 2).sum(axis=0))
        able = score + rest * (1 + 1e-9) >= least[:, None]
        keep = able.any(axis=0)
        if keep.sum() < 0.8 * len(alive):
            alive, score, able = alive[keep], score[:, keep], able[:, keep]
    able &= own[:, None] != ids[None, alive]
    q, c = np.nonzero(able)
    score = score[q, c]
    order = np.lexsort((ids[alive[c]], -score, q))
    q, c, score = q[order], c[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], alive[c[rank < k]], score[rank < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, ties to the smaller id.

    ``vectors`` has ``vec_id`` (long) and ``v`` (array of integers held as
    doubles; exact up to sums of 2**53). Nulls take no part, and only vectors
    of equal dimension are compared. Repeated rows are one vector.
    """
    rows = vectors.where("vec_id is not null and v is not null and size(v) > 0").dropDuplicates(["vec_id", "v"])
    groups = vectors.sparkSession.sparkContext.defaultParallelism
    candidates = _tiles(rows, CANDIDATE_ROWS).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = _tiles(rows.where(is_query), QUERY_ROWS).select("dims", F.col("ids").alias("own"), F.col("cells").alias("asked"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))

    def run(batches):
        for batch in batches:
            for dims, ids, cells, own, asked_cells in zip(*(batch.column(c).to_pylist() for c in ("dims", "ids", "cells", "own", "asked")), strict=True):
                ids, own = np.frombuffer(ids, np.int64), np.frombuffer(own, np.int64)
                q, c, score = best_in_tile(np.frombuffer(asked_cells).reshape(dims, -1), ids, np.frombuffer(cells).reshape(dims, -1), own, k)
                yield pa.record_batch({"query_id": pa.array(own[q]), "vec_id": pa.array(ids[c]), "score": pa.array(score.astype(np.int64))})

    near = asked.join(candidates, ["dims", "part"]).mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20, on components scaled to integers."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    x = F.col("embedding")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * 64).cast("double"))
    return top_k(table.where(sound).select(F.col("vec_id").cast("long"), scaled.alias("v")), F.col("vec_id") % 20 == 0)
