"""Exact nearest vectors by inner product, with pruning of whole blocks.

Vectors are cut into ranges of ids, each range into blocks.  A block knows the
greatest and the least value of each component.  Summed over a query's
components they bound every score in the block, so a query visits blocks in
falling order of their bounds and stops once they are below its kth score.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetscope.llm.tables import staged

#: Vectors of one range and of one block in it.
RANGE, BLOCK = 8192, 512
#: Ranges whose queries are answered together, and queries scored at once.
QUERY_RANGES, QUERIES = 24, 256
#: Scaled components lie below this, so that sums of products stay exact.
LARGEST = 1 << 28


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``scaled``, floor(scale * x) of each component x.  Left out:
    null ids, vectors that are null or hold null or non-finite components, and
    those with scaled components of 2 ** 28 or more."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    return (vectors.where("vec_id is not null and embedding is not null").where(usable)
            .select("vec_id", scaled.cast("array<int>").alias("scaled")))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows as one matrix; shorter vectors end in zeros."""
    out = np.zeros((len(rows), width))
    for k, x in enumerate(rows):
        out[k, :len(x)] = x
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point where every sum fits its 53 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def search_range(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int) -> tuple:
    """The k best vectors of one range for each query: query, place in the
    range and score.  ``rows`` identify vectors, ``own`` those that are the
    queries themselves.  Of equal scores, earlier places win."""
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds += np.abs(bounds) * 1e-12  # rounding must not hide a score
    order = np.argsort(-bounds, axis=1)
    best_q, best_at, best = (np.empty(0, np.int64) for _ in range(3))
    kth = np.full(len(queries), np.iinfo(np.int64).min)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        active = active[bounds[active, order[active, step]] >= kth[active]]
        if not len(active):
            break
        found = [(best_q, best_at, best)]
        for block in np.unique(order[active, step]):
            asked = active[order[active, step] == block]
            at = slice(starts[block], starts[block] + BLOCK)
            scores = _products(queries[asked], vectors[at])
            near = (scores >= kth[asked][:, None]) & (rows[at][None, :] != own[asked][:, None])
            q, v = np.nonzero(near)
            found.append((asked[q], starts[block] + v, scores[q, v]))
        q, at, score = (np.concatenate(x) for x in zip(*found))
        by = np.lexsort((at, -score, q))
        q, at, score = q[by], at[by], score[by]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best_q, best_at, best = q[rank < k], at[rank < k], score[rank < k]
        last = rank[rank < k] == k - 1
        kth[best_q[last]] = best[last]
    return best_q, best_at, best


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner products for each
    vector for which ``queries`` holds: query_id, rank, vec_id, score.

    A query's own row is no candidate; ties go to the smaller vec_id.  With
    fewer candidates than ``k`` all are returned.  Vectors of unequal lengths
    are compared as if the shorter one ended in zeros.  See ``scaled_vectors``
    for those that take no part.
    """
    scaled = staged(scaled_vectors(vectors), "scaled-vectors")
    size = scaled.agg(F.count("*"), F.max(F.size("scaled"))).first()
    ranges, width = max(1, -(-size[0] // RANGE)), size[1] or 0
    parts = staged(scaled.repartitionByRange(ranges, "vec_id").sortWithinPartitions("vec_id")
                   .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")),
                   "vector-ranges")
    groups = -(-ranges // QUERY_RANGES)

    def search(key, candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(asked):
            candidates = candidates.sort_values(["vec_id", "row"])
            matrix, rows = _matrix(candidates["scaled"], width), candidates["row"].to_numpy()
            ids = candidates["vec_id"].to_numpy()
            for start in range(0, len(asked), QUERIES):
                part = asked.iloc[start:start + QUERIES]
                own = part["query_row"].to_numpy()
                q, at, score = search_range(_matrix(part["query"], width), own, matrix, rows, k)
                for name, values in (("query_row", own[q]), ("query_id", part["query_id"].to_numpy()[q]),
                                     ("vec_id", ids[at]), ("score", score)):
                    out[name].append(values)
        return pd.DataFrame({n: np.concatenate(v) if v else np.empty(0, np.int64) for n, v in out.items()})

    each_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    each_range = F.explode(F.sequence(F.lit(0), F.lit(ranges - 1)))
    candidates = parts.select("vec_id", "scaled", "row", "range", each_group.alias("group"))
    asked = parts.where(queries).select(F.col("vec_id").alias("query_id"), F.col("scaled").alias("query"),
                                        F.col("row").alias("query_row"), F.floor(F.col("range") / QUERY_RANGES).cast("int")
                                        .alias("group"), each_range.alias("range"))
    found = candidates.groupBy("range", "group").cogroup(asked.groupBy("range", "group")).applyInPandas(
        search, "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
