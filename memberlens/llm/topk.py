"""Exact nearest vectors by inner product: columnar branch and bound.

Candidates lie in blocks, column by column. A query adds up its scores one group of dimensions
after another; after each group, the most that the remaining dimensions could still add is the
product of the two vectors' remaining norms. Candidates that cannot reach the tenth best score
any more are dropped and the survivors moved together, so later dimensions cost less.

Queries and candidates are dealt into blocks of bounded size and every pair of blocks
is one group, so no task holds more than two blocks however large the tables are. Each pair
returns only its best rows for each query, and these are ranked once more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import named

#: Dimensions that are added up before candidates are dropped.
GROUP = 16
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53
LONG = 2**63 - 1


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, as longs; NULL for a vector with a NULL or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _order(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k best: high scores first, then small ids."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= cut)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's k best vectors other than its own."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most >= EXACT:  # too large for doubles: plain whole numbers of any size
        scores = queries.astype(object) @ vectors.astype(object).T
        found = []
        for query, row in zip(query_ids, scores, strict=True):
            best = sorted((-s, i) for s, i in zip(row, ids.tolist(), strict=True) if i != query)[:k]
            found += [(int(query), i, max(-LONG - 1, min(LONG, -s))) for s, i in best]
        return found
    columns, queries = np.ascontiguousarray(vectors.T, np.float64), queries.astype(np.float64)
    edges = [*range(0, len(columns), GROUP), len(columns)]
    # Norms of what is left after each group; a little more than exact, so rounding drops nobody.
    rest = [np.sqrt((columns[e:] ** 2).sum(axis=0)) * (1 + 1e-9) for e in edges[1:]]
    first = queries[:, : edges[1] if len(edges) > 1 else 0] @ columns[: edges[1] if len(edges) > 1 else 0]
    found = []
    for query, own, partial in zip(queries, query_ids, first, strict=True):
        alive = np.flatnonzero(ids != own)
        partial = partial[alive]
        if len(alive) > k and rest:
            # The k most promising so far, scored in full, set the score to beat.
            seeds = alive[np.argpartition(partial, -k)[-k:]]
            floor = (query @ columns[:, seeds]).min()
            for i, edge in enumerate(edges[1:-1]):
                can = partial + rest[i][alive] * np.sqrt((query[edge:] ** 2).sum()) >= floor - 0.5
                alive, partial = alive[can], partial[can]
                upto = edges[i + 2]
                partial = partial + query[edge:upto] @ columns[edge:upto, alive]
        best = _order(partial, ids[alive], k)
        found += [(int(own), int(i), int(s)) for i, s in zip(ids[alive[best]], partial[best], strict=True)]
    return found


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding",
    query_block: int = 2_048, vector_block: int = 8_192,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its k best rows of ``vectors`` by the
    inner product of whole_components(), ties to the smaller id; all, if there are fewer.

    A row is never its own result: candidates with the query's id are left out. Rows with a NULL
    id, or a vector that is NULL or has a NULL or non-finite component, take no part. Vectors are
    compared with those of as many dimensions. Scores beyond a long are set to its end."""
    def side(df: DataFrame) -> DataFrame:
        made = df.select(named(vec_id).cast("long").alias("id"), whole_components(named(vector), scale).alias("v"))
        return made.where("id IS NOT NULL AND v IS NOT NULL").withColumn("dims", F.size("v"))

    asked, offered = side(queries), side(vectors)
    rows, columns = queries.count() // query_block + 1, vectors.count() // vector_block + 1

    def one(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = asked.withColumn("row", one(rows)).withColumn("column", each(columns))
    offered = offered.withColumn("column", one(columns)).withColumn("row", each(rows))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = search_block(np.stack(left["v"]), left["id"].to_numpy(), np.stack(right["v"]), right["id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    cell = ["dims", "row", "column"]
    best = asked.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
