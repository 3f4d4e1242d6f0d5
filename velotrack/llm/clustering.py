"""Clustering of integer vectors around centroids, with dictionaries of subvectors.

Vectors are stored once in chunks. In a chunk, every block of two neighbouring components is
replaced by a code into the distinct pairs that occur there, without loss. A round then computes the
distance of each distinct pair to each centroid once, and a vector's distance is the sum of its
codes' entries. Centroids and their sums are all that passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.workspace import checkpointed

#: Vectors of one chunk, so that codes fit 16 bits.
CHUNK_ROWS = 1 << 16
#: Squared distances of components below this size fit 64 bits, at up to 128 components.
LARGEST = 1 << 27
#: Distances held at once by a task.
TABLE_CELLS = 1 << 22

CHUNK = pa.schema([("ids", pa.list_(pa.int64())), ("codes", pa.list_(pa.binary())),
                   ("pairs", pa.list_(pa.binary()))])
TOTALS = pa.schema([("cluster", pa.int32()), ("position", pa.int32()), ("total", pa.int64())])
ASSIGNED = pa.schema([("id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])
RESULT = ("id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid array<long>")


@dataclass
class Chunk:
    """Vectors as codes into the distinct pairs of each block of two components."""

    codes: list[np.ndarray]
    pairs: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> Chunk:
        """Encode the rows of ``vectors`` (32-bit, an even number of columns)."""
        found = [np.unique(block, return_inverse=True) for block in
                 np.ascontiguousarray(vectors, np.int32).view(np.int64).T]
        return cls([codes.astype(np.uint16) for _, codes in found],
                   [pairs.view(np.int32).reshape(-1, 2).astype(np.int64) for pairs, _ in found])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first one of equals, and the squared distance to it."""
        tables = [((pairs[:, None] - centroids[:, 2 * i:2 * i + 2]) ** 2).sum(2)
                  for i, pairs in enumerate(self.pairs)]
        step = max(1, TABLE_CELLS // len(centroids))
        clusters, distances = [], []
        for start in range(0, len(self.codes[0]), step):
            total = sum(table[codes[start:start + step]] for table, codes in zip(tables, self.codes))
            clusters.append(total.argmin(1))
            distances.append(total.min(1))
        return np.concatenate(clusters), np.concatenate(distances)

    def sums(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """The sum of every cluster's vectors: how often a cluster has a pair, times the pair."""
        blocks = []
        for codes, pairs in zip(self.codes, self.pairs):
            times = np.zeros(k * len(pairs), np.int64)
            found, counts = np.unique(clusters * len(pairs) + codes, return_counts=True)
            times[found] = counts
            blocks.append(times.reshape(k, -1) @ pairs)
        return np.hstack(blocks)


def _encode(vectors: DataFrame, width: int) -> DataFrame:
    """The chunks of ``vectors``, stored once."""

    def chunk(ids: list, rows: list[np.ndarray]) -> pa.RecordBatch:
        encoded = Chunk.of(np.pad(np.concatenate(rows), ((0, 0), (0, width % 2))))
        return pa.RecordBatch.from_pylist([{
            "ids": ids, "codes": [codes.tobytes() for codes in encoded.codes],
            "pairs": [pairs.tobytes() for pairs in encoded.pairs]}], schema=CHUNK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                if rows and len(ids) + part.num_rows > CHUNK_ROWS:
                    yield chunk(ids, rows)
                    ids, rows = [], []
                values = part.column(1).flatten().to_numpy().reshape(-1, width)
                if values.size and np.abs(values).max() >= LARGEST:
                    raise ValueError(f"a component of a vector is not below {LARGEST} in size")
                ids += part.column(0).to_pylist()
                rows.append(values.astype(np.int32))
        if ids:
            yield chunk(ids, rows)

    return checkpointed(vectors.mapInArrow(run, "ids array<long>, codes array<binary>, pairs array<binary>"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Chunk]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row["ids"], Chunk([np.frombuffer(codes, np.uint16) for codes in row["codes"]],
                                    [np.frombuffer(pairs, np.int64).reshape(-1, 2) for pairs in row["pairs"]])


def _totals(chunks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int], list[int]]:
    """Per cluster: the sum of its vectors, their number, and the sum of their distances."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in _chunks(batches):
            clusters, distances = chunk.nearest(centroids)
            inertia = np.zeros(k, np.int64)
            np.add.at(inertia, clusters, distances)
            table = np.column_stack([chunk.sums(clusters, k), np.bincount(clusters, minlength=k), inertia])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(k), width + 2), pa.int32()),
                pa.array(np.tile(np.arange(width + 2), k), pa.int32()), pa.array(table.ravel())], schema=TOTALS)

    rows = (chunks.mapInArrow(run, "cluster int, position int, total long")
            .groupBy("cluster", "position").agg(F.sum("total").alias("total")).collect())
    table = np.zeros((k, width + 2), object)
    for cluster, position, total in rows:
        table[cluster, position] = total
    return table[:, :width], table[:, width].tolist(), table[:, width + 1].tolist()


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1,
                    id_col: str = "id", vector_col: str = "weights") -> DataFrame:
    """Assign every vector to one of ``k`` clusters.

    Centroids start as the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order.
    Each of ``rounds`` rounds assigns every vector to the nearest centroid, the first one if several
    are equally near, and moves every centroid to the rounded-down mean of its vectors. A centroid
    without vectors stays. Then the vectors are assigned once more.

    ``vector_col`` holds arrays of integers of one length, without NULLs. Rows without a vector take
    no part. Repeated rows count as often as they occur. A row with a NULL id is assigned like the
    others, but is no starting centroid unless there are fewer than ``k`` other rows. With fewer than
    ``k`` rows there are as many clusters as rows; an empty table gives an empty result. A component of
    2**27 or more in size is an error, as squared distances would not fit 64 bits.

    Returns ``id, cluster, distance`` (squared), the summed distances of the row's cluster and of all
    rows, ``cluster_inertia`` and ``inertia``, and the cluster's ``centroid``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<long>").alias("vector")).where("vector IS NOT NULL")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = [row["vector"] for row in rows.orderBy(place.asc_nulls_last(), "vector").limit(k).collect()]
    if not starts:
        return spark.createDataFrame([], RESULT)
    width = len(starts[0])
    chunks = _encode(rows, width)
    centroids = np.pad(np.array(starts, np.int64), ((0, 0), (0, width % 2)))
    for _ in range(rounds):
        sums, counts, _ = _totals(chunks, centroids)
        centroids = np.array([[x // n for x in row] if n else old.tolist()
                              for row, n, old in zip(sums, counts, centroids)], np.int64)
    inertia = _totals(chunks, centroids)[2]
    final = spark.createDataFrame(
        [(i, inertia[i], sum(inertia), row[:width]) for i, row in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches):
            clusters, distances = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(clusters, pa.int32()), pa.array(distances)], schema=ASSIGNED)

    assigned = chunks.mapInArrow(assign, "id long, cluster int, distance long")
    return assigned.join(F.broadcast(final), "cluster").select(*(field.split()[0] for field in RESULT.split(", ")))
