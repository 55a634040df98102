"""Exact search for the nearest vectors by inner product.

Queries and candidates are cut into tiles of bounded size. Every query tile meets
every candidate tile in one matrix product, which keeps the best ``k`` candidates
of each query. The short lists are then merged like a tree, ``FAN_IN`` tiles at a
time, so no task sees more than a few lists of a query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 2048
CANDIDATE_TILE = 16384
FAN_IN = 16

_LONG = np.iinfo(np.int64)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued rows, held to the range of a long."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if most < 2**53:  # every partial sum is then an exact double
        return (queries @ candidates.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = np.dot(whole(queries).astype(object), whole(candidates).astype(object).T)
    return np.clip(exact, _LONG.min, _LONG.max).astype(np.int64)


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one tile, ties to the smaller id; a query never meets its own id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = []
    for i in range(0, len(query_ids), 256):
        scores = _products(queries[i : i + 256], vectors)
        for query, row in zip(query_ids[i : i + 256], scores):
            others = np.flatnonzero(ids != query)
            row = row[others]
            if len(row) > k:
                near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                others, row = others[near], row[near]
            top = np.argsort(-row.astype(object) if row.min(initial=0) == _LONG.min else -row, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[top]], "score": row[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def integer_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, v)`` with every component x turned into floor(scale * x).

    Rows without an id, without a vector, or with a null or non-finite component
    are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    # floor() returns a long, which holds every product of moderate numbers; larger ones are whole as they are.
    floor = lambda x: F.when(F.abs(x) < 2.0**52 / scale, F.floor(x * scale).cast("double")).otherwise(x * scale)
    return vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(v, floor).alias("v")
    )


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` candidates with the highest inner product.

    Both inputs hold ``(vec_id, v)`` as ``integer_vectors`` makes them. Ties go to
    the smaller id, a query is no candidate of its own, and only vectors of equal
    length are compared. Fewer than ``k`` candidates are all returned; a query
    without any has no row.
    """
    query_tiles = max(1, math.ceil(queries.count() / QUERY_TILE))
    tiles = max(1, math.ceil(candidates.count() / CANDIDATE_TILE))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # New names on one side, as both may come from the same table.
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("query"), F.size("v").alias("dim"), deal(query_tiles).alias("query_tile")
    ).withColumn("tile", numbers(tiles))
    offered = candidates.select("vec_id", "v", F.size("v").alias("dim"), deal(tiles).alias("tile")).withColumn("query_tile", numbers(query_tiles))

    def search(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"tile": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows = lambda x: np.stack(x.to_numpy()).astype(np.float64).reshape(len(x), -1)
        return best_in_tile(a["query_id"].to_numpy(), rows(a["query"]), b["vec_id"].to_numpy(), rows(b["v"]), k).assign(tile=key[0])[
            ["tile", "query_id", "vec_id", "score"]
        ]

    cell = ["tile", "query_tile", "dim"]
    lists = asked.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInPandas(search, "tile int, query_id long, vec_id long, score long")
    best = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id"))
    while tiles > FAN_IN:
        tiles = math.ceil(tiles / FAN_IN)
        lists = (
            lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN).cast("int"))
            .withColumn("rank", best("query_id", "tile")).where(F.col("rank") <= k).drop("rank")
        )
    return lists.withColumn("rank", best("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
