"""Exact top-k search by inner product, without random access to the vectors.

Each component of the vectors is a list sorted by value.  The lists are read from
both ends in step.  What was read adds up to partial scores; the last values read
bound everything that was not, which gives each candidate a lower and an upper bound.
Reading stops once few candidates can still reach the k best lower bounds; their
scores are then completed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.text import row_key

#: Vectors and queries that meet in one task: their bounds take 3 * 8 bytes a pair.
SHARD, BLOCK = 8192, 512


def best_by_bounds(vectors: np.ndarray, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, query) that hold each query's k best, ties included, by place.

    ``own`` marks the pairs that do not count.  Integers must stay below 2**53.
    """
    n, dims = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    read = np.zeros((n, dims), bool)
    depth, done = max(1, n // 8), 0
    while True:
        depth = min(depth, (n + 1) // 2)
        for part in (order[done:depth], order[n - depth : n - done]):
            np.put_along_axis(read, part, True, axis=0)
        done = depth
        # What is left of each list lies between the last values read from its ends.
        low, high = queries * lists[depth - 1], queries * lists[n - depth]
        partial = np.where(read, vectors, 0.0) @ queries.T
        rest = (~read).astype(float)
        lower = partial + rest @ np.minimum(low, high).T
        lower[own] = -np.inf
        kth = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(queries), -np.inf)
        reach = partial + rest @ np.maximum(low, high).T >= kth
        reach &= ~own
        if done >= (n + 1) // 2 or reach.mean() < 0.05:
            return np.nonzero(reach)
        depth += max(1, n // 8)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """The ``k`` highest inner products of each query with rows of other ids.

    Components become floor(``scale`` * x), so scores are integers.  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller id, and a query with fewer
    candidates gets all.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do null ids; vectors of different lengths are not
    compared.  A repeated query row is answered once; repeated candidates all count.
    Other columns are not read.

    Vectors are dealt to shards and queries to blocks, and each pair of these meets in
    one task, so no task grows with the table.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & finite & (F.size(v) > 0)).select(F.col(id_col).alias("id"), v.alias("v"))

    found, asked = usable(vectors), usable(queries).distinct()
    shards = found.count() // SHARD + 1
    blocks = asked.count() // BLOCK + 1
    mixed = row_key(F.col("id"), F.col("v"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = found.select("id", "v", F.size("v").alias("dims"), F.pmod(mixed, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = asked.select("id", "v", F.size("v").alias("dims"), F.pmod(mixed, F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))

    def search(these: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if these.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        v, q = (np.floor(scale * np.stack(x["v"].to_numpy())) for x in (these, wanted))
        ids, query_ids = these["id"].to_numpy(), wanted["id"].to_numpy()
        at, by = best_by_bounds(v, q, k, ids[:, None] == query_ids)
        scores = np.concatenate([np.einsum("ij,ij->i", v[a], q[b]) for a, b in zip(np.array_split(at, 64), np.array_split(by, 64))])
        best = np.lexsort((ids[at], -scores, by))
        at, by, scores = at[best], by[best], scores[best]
        place = np.arange(len(by)) - np.searchsorted(by, by)
        top = place < k
        return pd.DataFrame({"query_id": query_ids[by[top]], "vec_id": ids[at[top]], "score": scores[top].astype("int64")})

    keys = ("dims", "shard", "block")
    pairs = found.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
