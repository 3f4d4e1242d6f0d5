"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are kept in blocks of neighbouring rows. A block stores its vectors as a forward index and,
for each component (the term), the largest and smallest weight in it. Their products with a query's
weights sum up to a bound on every score in the block. A query visits blocks from the largest bound
down and stops once the bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.workspace import checkpointed

BLOCK_ROWS = 2048
#: Blocks that one task searches, and queries it searches them for.
TASK_BLOCKS = 16
TASK_QUERIES = 4096


@dataclass
class Block:
    """The forward index of one block: ids and their integer weights, one row per vector."""

    ids: np.ndarray
    weights: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the most that any vector of the block can score.

        Floating point cannot overflow here; the last term covers its rounding.
        """
        width = min(queries.shape[1], self.weights.shape[1])
        asked = queries[:, :width].astype(float)
        most, least = (edge[:width].astype(float) for edge in (self.weights.max(0), self.weights.min(0)))
        return (np.maximum(asked, 0) @ most + np.minimum(asked, 0) @ least
                + 1e-12 * (np.abs(asked) @ np.maximum(np.abs(most), np.abs(least))))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``; missing components count as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2 ** 53:  # every partial sum is exact in floating point, where BLAS is fast
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def search_blocks(ids: np.ndarray, queries: np.ndarray, blocks: list[Block],
                  k: int) -> Iterator[tuple[int, int, int]]:
    """``(query id, vector id, score)`` of each query's ``k`` best vectors; ties go to smaller ids.

    Queries whose next block is the same are scored together.
    """
    bounds = np.stack([block.bounds(queries) for block in blocks], axis=1)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, vector id), best first
    open_queries = np.arange(len(ids))
    for step in range(len(blocks)):
        following = order[open_queries, step]
        still = np.array([len(best[q]) < k or bounds[q, b] >= -best[q][-1][0]
                          for q, b in zip(open_queries, following)], bool)
        open_queries, following = open_queries[still], following[still]
        for b in np.unique(following):
            asking = open_queries[following == b]
            block = blocks[b]
            scores = _products(queries[asking], block.weights)
            for q, row in zip(asking, scores):
                others = block.ids != ids[q]
                row, names = row[others], block.ids[others]
                if not len(row):
                    continue
                low = np.partition(row, -k)[-k] if len(row) > k else row.min()
                if len(best[q]) == k:
                    low = max(low, -best[q][-1][0])
                found = [(-int(row[i]), int(names[i])) for i in np.flatnonzero(row >= low)]
                best[q] = sorted(best[q] + found)[:k]
    for q, rows in zip(ids, best):
        yield from ((int(q), vector, -score) for score, vector in rows)


def _table(vectors: list) -> np.ndarray:
    """The vectors as rows of one table, shorter ones filled up with zeros."""
    table = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, values in zip(table, vectors):
        row[:len(values)] = values
    return table


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """``(number, ids, weights)``: neighbouring rows of ``(id, weights)`` packed into binary blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                table = _table(part.column(1).to_pylist())
                ids = np.array(part.column(0), np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"number": [number], "ids": [ids.tobytes()], "weights": [table.tobytes()]})
                number += 1

    return vectors.mapInArrow(run, "number long, ids binary, weights binary")


def _unpacked(packed: pd.DataFrame) -> list[Block]:
    ids = [np.frombuffer(found, np.int64) for found in packed["ids"]]
    return [Block(found, np.frombuffer(weights, np.int64).reshape(len(found), -1))
            for found, weights in zip(ids, packed["weights"])]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have the columns ``id`` (long) and ``weights`` (array of longs). A vector with the
    query's own id is no candidate. Rows that hold a NULL or have no components take no part, and a
    shorter vector counts as filled up with zeros. Repeated rows are separate candidates, but an id
    asks once, with its smallest vector.
    """
    whole = F.expr("id IS NOT NULL AND size(weights) > 0 AND NOT exists(weights, w -> w IS NULL)")
    blocks = checkpointed(_packed(vectors.where(whole), BLOCK_ROWS))
    queries = queries.where(whole).groupBy("id").agg(F.min("weights").alias("weights"))
    groups = max(1, -(-queries.count() // TASK_QUERIES))
    parts = max(1, -(-blocks.count() // TASK_BLOCKS))
    asked = queries.select("*", F.expr(f"int(pmod(xxhash64(id), {groups}))").alias("group"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    searched = blocks.select("*", F.expr(f"int(pmod(xxhash64(number), {parts}))").alias("part"),
                             F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def search(asking: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(packed):
            found = list(search_blocks(asking["id"].to_numpy(), _table(asking["weights"]),
                                       _unpacked(packed), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    hits = (asked.groupBy("group", "part").cogroup(searched.groupBy("group", "part"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
