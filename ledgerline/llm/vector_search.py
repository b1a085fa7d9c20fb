"""Exact nearest neighbours by cosine: a block matrix join pruned with int8 products."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null or zero, all components there and finite. Repeated rows count once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct())


class Tile:
    """Unit vectors with their int8 form, and the length of what rounding left out."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id")
        self.ids = table.column("vec_id").to_numpy()
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.rows = values.reshape(len(self.ids), -1)
        # Scaling by the largest component first keeps squares of tiny or huge ones in range.
        self.scaled = self.rows / np.abs(self.rows).max(1, keepdims=True)
        self.lengths = np.sqrt((self.scaled * self.scaled).sum(1))
        unit = self.scaled / self.lengths[:, None]
        self.step = np.abs(unit).max(1) / 127
        self.small = np.rint(unit / self.step[:, None]).astype("i1")
        self.lost = np.linalg.norm(unit - self.small * self.step[:, None], axis=1)


def _search(queries: Tile, vectors: Tile, k: int, block: int = 2048) -> pa.Table:
    """The k nearest vectors of the tile for each query.

    An int8 product is off by no more than the rounding losses of its two vectors allow. A vector
    whose product can't reach the k-th best so far, whatever the error, is dropped; the others are
    computed in double precision and go through the query's heap.
    """
    heaps: list[list] = [[] for _ in queries.ids]
    left = queries.small.astype("f4")
    for at in range(0, len(vectors.ids), block):
        part = slice(at, at + block)
        # Whole numbers below 2^24 are exact in single precision, so this is the int8 product itself.
        near = (left @ vectors.small[part].astype("f4").T).astype("f8") * queries.step[:, None] * vectors.step[None, part]
        error = (queries.lost[:, None] + vectors.lost[None, part]) * 1.02 + 1e-9
        floor = np.where(queries.ids[:, None] == vectors.ids[None, part], -np.inf, near - error)
        kth = np.partition(floor, -k, axis=1)[:, -k] if floor.shape[1] > k else np.full(len(left), -np.inf)
        for i, heap in enumerate(heaps):
            least = max(kth[i], heap[0][0] if len(heap) == k else -np.inf)
            found = np.flatnonzero(near[i] + error[i] >= least) + at
            found = found[vectors.ids[found] != queries.ids[i]]
            products = (vectors.scaled[found] * queries.scaled[i]).sum(1)
            scores = products / (vectors.lengths[found] * queries.lengths[i])
            for j in np.lexsort((vectors.ids[found], -scores))[:k]:
                entry = (scores[j], -vectors.ids[found[j]])
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
                else:
                    break
    rows = [(q, -v, s) for q, heap in zip(queries.ids, heaps) for s, v in heap]
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tile_rows: int = 8192, tile_queries: int = 1024) -> DataFrame:
    """The `k` vectors nearest to each query by cosine: `query_id`, `rank` from 1, `vec_id`, `score`.

    Both inputs have `vec_id` and `embedding`. Queries and vectors are dealt into blocks by hash, and
    every pair of a query block and a vector block is one task's tile, so no task holds more than a
    tile, whatever the number of vectors. Results are exact. Ties go to the smaller `vec_id`.

    A query's own `vec_id` is no candidate. Vectors that are null or zero, or hold null or
    non-finite components, take no part; repeated rows count once; only vectors of the query's
    length are compared. With fewer than `k` candidates all are returned. Other columns are left out.
    """
    vectors, queries = usable(vectors), usable(queries)
    n_rows, n_queries = vectors.count(), queries.count()
    down, across = -(-n_queries // tile_queries) or 1, -(-n_rows // tile_rows) or 1
    deal = lambda blocks, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    length = F.size("embedding").alias("length")
    left = queries.select("vec_id", "embedding", length, deal(down, 1).alias("down"), every(across).alias("across"))
    right = vectors.select("vec_id", "embedding", length, every(down).alias("down"), deal(across, 2).alias("across"))

    def tile(one: pa.Table, other: pa.Table) -> pa.Table:
        if not one.num_rows or not other.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search(Tile(one), Tile(other), k)

    cell = ("length", "down", "across")
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(tile, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
