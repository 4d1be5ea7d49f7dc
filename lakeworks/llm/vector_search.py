"""Exact top-k search by inner product with multi-resolution segment statistics.

Each vector is cut into segments, first few and long, then more and shorter.
The mean and deviation of the segments bound the distance of two vectors from
below, and with their norms the inner product from above.  A block of queries
meets a block of vectors: the coarse bound drops most pairs, the finer ones
more, and only the survivors are computed exactly.

Queries and vectors travel as blocks of bounded size, so every pair of blocks
is one row and one task's working set, however large the table."""

from __future__ import annotations

from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import ship_package
from lakeworks.sources.tables import read_table

#: Segments per level, coarse to fine.
LEVELS = (4, 16)
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, each times the root of the segment's
    length: the inner product of two such rows is never below that of the
    vectors."""
    parts = [p for p in np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)]
    return np.hstack([np.stack((p.mean(axis=1), p.std(axis=1)), axis=1) * np.sqrt(p.shape[1]) for p in parts]) \
        if vectors.shape[1] else np.zeros((len(vectors), 2))


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows with a query, as longs; those
    beyond a long's range become its nearest end."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < 1 << 53:  # doubles are exact
        return (vectors @ query).astype(np.int64)
    wanted, end = list(map(int, query.tolist())), (1 << 63) - 1
    exact = (sum(map(mul, wanted, map(int, v))) for v in vectors.tolist())
    return np.fromiter((min(max(x, ~end), end) for x in exact), np.int64, len(vectors))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query: (query row, id,
    score), ties to the smaller id, a query's own id left out."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in LEVELS]
    slack = 1e-9 * (1 + np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0))
    bound = levels[0][0] @ levels[0][1].T + slack[:, None]
    rows, found, scores = [], [], []
    for q, own in enumerate(query_ids):
        others = ids != own
        if not others.any():
            continue
        # exact scores of the most promising give the score to beat
        order = np.flatnonzero(others)
        if len(order) > 4 * k:
            best = order[np.argpartition(-bound[q, order], 4 * k)[:4 * k]]
            floor = np.sort(vectors[best] @ queries[q])[-k]
            order = order[bound[q, order] >= floor]
            for mine, theirs in levels[1:]:
                order = order[theirs[order] @ mine[q] + slack[q] >= floor]
        exact = inner_products(vectors[order], queries[q])
        top = np.lexsort((ids[order], ~exact))[:k]
        rows += [q] * len(top)
        found.append(ids[order][top])
        scores.append(exact[top])
    return (np.array(rows, np.int64), np.concatenate(found or [np.empty(0, np.int64)]),
            np.concatenate(scores or [np.empty(0, np.int64)]))


def _blocks(rows: DataFrame, prefix: str, size: int) -> DataFrame:
    """Pack (id, vector) rows into rows of up to ``size`` vectors of one
    dimension."""
    def pack(batches):
        waiting: dict[int, list] = {}

        def block(dim, parts):
            ids, values = (np.concatenate(p) for p in zip(*parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
                [f"{prefix}dim", f"{prefix}ids", f"{prefix}values"])

        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            dims = pc.list_value_length(vectors).to_numpy()
            values, ends = vectors.flatten().to_numpy(), np.cumsum(dims)
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                places = (ends[own] - dim)[:, None] + np.arange(dim)
                for a in range(0, len(own), size):
                    part = (ids[own[a:a + size]], values[places[a:a + size]])
                    waiting.setdefault(int(dim), []).append(part)
                    if sum(len(p[0]) for p in waiting[dim]) + size > 2 * size - 1:
                        yield block(int(dim), waiting.pop(dim))
        for dim, parts in waiting.items():
            yield block(dim, parts)

    return rows.mapInArrow(pack, f"{prefix}dim int, {prefix}ids binary, {prefix}values binary")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the
    highest integer inner product, its own id left out: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``.

    Components count as floor(256 x).  Rows whose vector is null or holds a
    null, infinite or undefined component take no part; vectors are compared
    with those of the same length only.  Ties go to the smaller id.  A repeated
    query row returns its matches once; fewer candidates than ``k`` return all.
    Scores are exact; those beyond a long's range become its nearest end."""
    ship_package(vectors.sparkSession)

    def usable(df):
        values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
        good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & good).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(values, lambda x: F.floor(x * 256).cast("double")).alias("v"))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                dim, wanted = row["dim"], np.frombuffer(row["q_ids"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)
                q, found, scores = search_block(
                    np.frombuffer(row["q_values"]).reshape(len(wanted), dim), wanted,
                    np.frombuffer(row["values"]).reshape(len(ids), dim), ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted[q]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    left = _blocks(usable(vectors), "", BLOCK_ROWS).repartition(4 * cores)
    right = _blocks(usable(queries).dropDuplicates(["id", "v"]), "q_", QUERY_BLOCK_ROWS).repartition(8)
    # not an equality: all vectors may share one dimension, which must not send them to one task
    best = left.join(right, F.col("dim") - F.col("q_dim") == 0).mapInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
