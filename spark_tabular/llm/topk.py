"""Exact top-k search by inner product, without random access.

The components are cut into a few groups. A candidate's score is the sum of one part for each group, and each
group's parts are a list sorted from the best down. The lists are read in step, and what has been read
gives every candidate a lower and an upper bound. Reading stops when only a few can still reach the k-th best lower
bound; their scores are then resolved in whole numbers. Blocks of queries meet blocks of candidates, so no task
holds a whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.text import read_table


# Queries whose lists are held at the same time.
_QUERIES_AT_ONCE = 64


def bounded_top(queries: np.ndarray, vectors: np.ndarray, k: int, groups: int = 2) -> list[tuple[np.ndarray, int]]:
    """For each query the rows of ``vectors`` that may be among its k best, the best included, and how far its lists
    were read.

    Every score that ties with the k-th best stays in. More groups make looser bounds: vectors without a common
    direction then need most of each list.
    """
    n, width = vectors.shape
    if n <= 4 * k or not width:
        return [(np.arange(n), n)] * len(queries)
    columns = np.array_split(np.arange(width), min(groups, width))
    found = []
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        some = queries[at : at + _QUERIES_AT_ONCE].astype(float)
        parts = np.stack([some[:, own] @ vectors[:, own].T.astype(float) for own in columns], axis=1)
        found += [_read(part, np.sort(part, axis=1)[:, ::-1], k) for part in parts]
    return found


def _read(parts: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Read one query's sorted lists until few rows can be among the k best: these rows and the depth.

    ``parts`` has a row for each list, in the order of the vectors."""
    n, depth = parts.shape[1], k
    rounding = 1e-12 * np.abs(lists[:, [0, -1]]).max(axis=1).sum()
    while True:
        depth = min(2 * depth, n)
        last = lists[:, depth - 1, None]  # what is unread lies between this and the list's end
        high = np.maximum(parts, last).sum(axis=0)
        low = np.where(parts >= last, parts, lists[:, -1, None]).sum(axis=0)
        able = np.flatnonzero(high >= np.partition(low, n - k)[n - k] - rounding)
        if len(able) <= 4 * k or depth == n:
            return able, depth


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of one block."""
    def vectors(table: pa.Table) -> np.ndarray:
        return np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)

    ids, (own, x) = rows["vec_id"].to_numpy(), (vectors(queries), vectors(rows))
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    # Copies of a vector tie, and the smallest ids win: the first k + 1 of each are enough (one may be the query).
    _, first, same = np.unique(x, axis=0, return_index=True, return_inverse=True)
    by_copy = np.argsort(same.ravel(), kind="stable")
    starts = np.searchsorted(same.ravel()[by_copy], np.arange(len(first)))
    ends = np.append(starts[1:], len(ids))
    out: list[tuple[int, int, int]] = []
    for query, q, (able, _) in zip(queries["vec_id"].to_pylist(), own, bounded_top(own, x[first], k + 1), strict=True):
        scores = x[first[able]] @ q
        best: list[tuple[int, int]] = []
        for c in np.argsort(-scores, kind="stable"):
            if len(best) >= k and scores[c] < -sorted(best)[k - 1][0]:
                break
            copies = by_copy[starts[able[c]] : min(ends[able[c]], starts[able[c]] + k + 1)]
            best += [(-int(scores[c]), int(i)) for i in ids[copies] if i != query]
        out += [(query, i, -s) for s, i in sorted(best)[:k]]
    columns = zip(*out, strict=True) if out else ((), (), ())
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns), strict=True)))


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """The k best candidates of every query: query_id, rank, vec_id, score.

    Both sides have ``vec_id`` (unique) and ``vector``, an array of integers without nulls. Vectors
    of different length don't meet, and a vector isn't compared with itself. Ties go to the smaller id.
    """
    def dealt(df: DataFrame, own: str, other: str, blocks: dict[str, int]) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other)
        return df.select("vec_id", "vector", F.size("vector").alias("width"), mine, every)

    blocks = {"q": max(1, -(-queries.count() // (block_rows // 4))), "c": max(1, -(-candidates.count() // block_rows))}
    keys = ["width", "q", "c"]
    left, right = dealt(queries, "q", "c", blocks), dealt(candidates, "c", "q", blocks)
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _best(a, b, k) if a.num_rows and b.num_rows else _EMPTY, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


_EMPTY = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})


def quantized(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(steps * x). Null vectors and those with a
    null, NaN or infinite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every embedding whose id is divisible by 50."""
    vectors = quantized(read_table(spark, sf_dir, "embeddings"))
    return top_scores(vectors.where("vec_id % 50 = 0"), vectors)
