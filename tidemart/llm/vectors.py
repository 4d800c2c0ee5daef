"""Exact top-k search by inner product over integer vectors, with branch and bound.

Queries and candidates are dealt into blocks of bounded size, and each pair of
a query block and a candidate block is one unit of work. Within it the
candidates lie dimension by dimension. A query adds up its scores over a few
dimensions at a time; what the dimensions still to come can add is bounded by
the remaining lengths of the two vectors (Cauchy-Schwarz). Candidates that
cannot reach the k-th best score any more are dropped, and the shrinking rest
is compacted before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 2_000, 10_000
#: Dimensions added before candidates are dropped.
STEP = 16


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query, itself excluded, ties to the smaller id."""
    width = rows.shape[1]
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
    # Sums below 2^53 are exact in doubles, which multiply much faster.
    kind = np.float64 if largest < 2**53 else np.int64
    by_id = np.argsort(ids, kind="stable")
    ids, columns = ids[by_id], np.ascontiguousarray(rows[by_id].T.astype(kind))
    cuts = [*range(0, width, STEP), width]

    def lengths(x: np.ndarray) -> list[np.ndarray]:
        """Of each vector from each cut on, rounded up."""
        squares = x.astype(float) ** 2
        return [np.sqrt(squares[cut:].sum(axis=0)) * (1 + 1e-9) for cut in cuts]

    rest, own_rest = lengths(columns), lengths(queries.T)
    found = []
    for n, query_id in enumerate(query_ids):
        query = queries[n].astype(kind)
        alive = np.flatnonzero(ids != query_id)
        score = np.zeros(len(alive), dtype=kind)
        for i, cut in enumerate(cuts[:-1]):
            part = columns[cut : cuts[i + 1]]
            score = score + query[cut : cuts[i + 1]] @ (part if len(alive) == part.shape[1] else part[:, alive])
            if len(alive) > k:
                slack = rest[i + 1][alive] * own_rest[i + 1][n]
                least = np.partition(score - slack, -k)[-k]
                keep = score + slack >= least - 1e-6 * abs(least)
                alive, score = alive[keep], score[keep]
        # Rows are in the order of their ids, so a stable sort settles ties.
        best = np.argsort(-score, kind="stable")[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive[best]], "score": score[best].astype("int64")}))
    return pd.concat(found)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` nearest vectors of every query by inner product, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Each component ``x`` is first turned into ``floor(scale * x)``. Queries are
    the rows that fulfil ``is_query``; candidates are all rows but the query's
    own. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller ``vec_id``, and a query with fewer than ``k``
    candidates gets them all. Vectors that are NULL, empty or hold a NULL or
    non-finite component take no part, vectors of different lengths are not
    compared, and rows repeating a ``vec_id`` count once. Scores must fit a long.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
        .select(
            "vec_id",
            is_query.alias("is_query"),
            F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
            F.size("embedding").alias("width"),
        )
        .dropDuplicates(["vec_id"])
    )
    total, asked = whole.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = -(-asked // QUERY_BLOCK) or 1, -(-total // CANDIDATE_BLOCK) or 1

    def dealt(blocks: int) -> Column:
        # The keys of both sides need the same type to meet.
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    pair = ["width", "query_block", "block"]
    candidates = whole.withColumn("block", dealt(down)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))
    )
    queries = (
        whole.where("is_query")
        .withColumn("query_block", dealt(across))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            np.stack(left["vector"]), left["vec_id"].to_numpy(), np.stack(right["vector"]), right["vec_id"].to_numpy(), k
        )

    near = (
        queries.groupBy(*pair)
        .cogroup(candidates.groupBy(*pair))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
