"""Exact top-k search by aggregating sorted lists without random access.

Every dimension is a list of rows sorted by their value there. For a query the
lists are read from the end that adds most to its inner product, all to the same
depth. What has been read gives each row a known part of its score; the last
values read bound what the rest can add, and the far ends of the lists bound what
it can take away. Reading stops when no row outside a small set can reach the
k-th best lower bound; the scores of that set are then worked out in full.

Rows and queries travel as packed blocks. Each row block meets each query block
once, and only k candidates per query leave a meeting. Inside a block all queries
advance together, so that the bounds are matrix products.

Components are turned into whole numbers first, which makes scores exact and ties
real; ties go to the smaller id. Vectors that are null, empty or hold a null or
non-finite component take no part. Shorter vectors count as padded with zeros.
Rows that share a query's id are never its answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one packed block, and queries of one.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 512
#: Shares of the lists after which the bounds are compared.
DEPTHS = (0.3, 0.5, 0.7, 0.85)
#: Row blocks are spread over at least so many groups, and over more when a group
#: would hold more blocks than this. Every query block goes to each group.
SPREAD, GROUP_BLOCKS = 64, 16


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _packed(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[list[int]] = []

        def block() -> pa.RecordBatch:
            width = max(map(len, vectors))
            full = np.array([v + [0] * (width - len(v)) for v in vectors], dtype="<i8")
            made = pa.RecordBatch.from_pydict({
                "ids": [np.array(ids, dtype="<i8").tobytes()], "vectors": [full.tobytes()]})
            ids.clear()
            vectors.clear()
            return made

        for batch in batches:
            for id_, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                ids.append(id_)
                vectors.append(vector)
                if len(ids) == size:
                    yield block()
        if ids:
            yield block()
    return pack


def search_block(rows: np.ndarray, row_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, row id, score) of each query's k best rows among one block."""
    width = max(rows.shape[1], queries.shape[1])
    rows, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, queries))
    values, count = rows.astype(np.float64), len(rows)
    lists = np.sort(values, axis=0)
    rising, falling = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    own = row_ids[None, :] == query_ids[:, None]
    # Bounds are floating-point sums; candidates within their error stay.
    error = 1e-12 * (np.abs(queries).astype(np.float64) @ np.abs(values).max(axis=0))[:, None] + 1e-6
    possible = ~own
    for depth in DEPTHS if count > 4 * k else ():
        read = int(depth * count)
        from_top, from_bottom = lists[count - read], lists[read - 1]
        top, bottom = values >= from_top, values <= from_bottom
        known = rising @ (values * top).T + falling @ (values * bottom).T
        unread = (~top).astype(np.float64).T, (~bottom).astype(np.float64).T
        upper = known + (rising * from_top) @ unread[0] + (falling * from_bottom) @ unread[1]
        lower = known + (rising * lists[0]) @ unread[0] + (falling * lists[-1]) @ unread[1]
        lower[own] = -np.inf
        kth = np.partition(lower, count - k, axis=1)[:, count - k]
        possible &= upper + error >= kth[:, None] - error
        if possible.sum() <= 4 * k * len(queries):
            break
    for i, query in enumerate(queries):
        left = np.flatnonzero(possible[i])
        scores = rows[left] @ query
        for j in np.lexsort((row_ids[left], -scores))[:k]:
            yield int(query_ids[i]), int(row_ids[left[j]]), int(scores[j])


def _met(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for meeting in batch.to_pylist():
                row_ids, query_ids = (np.frombuffer(meeting[n], dtype="<i8") for n in ("ids", "query_ids"))
                rows, queries = (np.frombuffer(meeting[n], dtype="<i8").reshape(len(i), -1)
                                 for n, i in (("vectors", row_ids), ("query_vectors", query_ids)))
                found = list(search_block(rows, row_ids, queries, query_ids, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                    names=["query_id", "row_id", "score"])
    return search


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k rows with the highest inner products per query.

    Components become floor(scale * x). A query with fewer candidates gets all.
    """
    def blocks(table: DataFrame, size: int) -> DataFrame:
        whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
        chosen = table.where(_usable(F.col(vector)) & F.col(id).isNotNull())
        return chosen.select(F.col(id).cast("long").alias("id"), whole.alias("vector")).mapInArrow(
            _packed(size), "ids binary, vectors binary")

    spread = max(SPREAD, rows.count() // (BLOCK_ROWS * GROUP_BLOCKS))
    asked = blocks(queries, BLOCK_QUERIES).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("group"))
    held = blocks(rows, BLOCK_ROWS).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int"))
    found = held.join(asked, "group").drop("group").mapInArrow(_met(k), "query_id long, row_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("row_id").alias(id), "score")
