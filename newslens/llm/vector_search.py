"""Exact top-k search by inner product of whole-number vectors.

Vectors are laid out in shards and the queries in blocks, each apart by the
vectors' length. Every pair of a shard and a query block of one length is one tile:
a matrix product from which each query keeps its best few. The tiles' short lists
are merged in a tree, a bounded number at a time, until one list per query is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import prepare_text_work, stored
from newslens.llm.vector_tiles import merged, shard_count, tiles, unpacked, vector_blocks

# Numbers of a tile's score matrix that are worked on at once.
_SCORES = 1 << 21


def best_of_tile(queries: np.ndarray, query_rows: np.ndarray, shard: np.ndarray, rows: np.ndarray,
                 ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the queries and of their ``k`` best candidates in the shard, and the scores.

    Equal scores go to the smaller id; a query's own row is no candidate."""
    order = np.lexsort((rows, ids))
    shard, rows = shard[order], rows[order]
    largest = shard.shape[1] * float(np.abs(queries.astype(float)).max(initial=0)) * max(
        -float(shard.min(initial=0)), float(shard.max(initial=0)))
    # Floating-point products of whole numbers are exact below the mantissa's limit.
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    scores = (queries.astype(kind) @ shard.astype(kind).T).astype(np.int64)
    own = query_rows[:, None] == rows[None, :]
    keep = min(k + 1, len(rows))
    # The keep-th best score bounds the choice; all that reach it are ranked exactly.
    bound = np.partition(scores, len(rows) - keep, axis=1)[:, len(rows) - keep]
    query, candidate = np.nonzero((scores >= bound[:, None]) & ~own)
    value = scores[query, candidate]
    ranked = np.lexsort((candidate, -value, query))
    query, candidate, value = query[ranked], candidate[ranked], value[ranked]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], order[candidate[top]], value[top]


def top_k(vectors: DataFrame, is_query: Column, k: int, shard_rows: int | None = None,
          query_rows: int = 2048) -> DataFrame:
    """Each query's ``k`` best other rows of its length: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and ``embedding``, an array of whole numbers. Rows whose
    vector is null or holds a null take no part. Every row with a vector as long as
    the query's, but for the query's own, is a candidate, so a repeated row finds its
    copies; ties go to the smaller vec_id. Scores must fit 64 bits."""
    prepare_text_work(vectors.sparkSession)
    whole = stored(
        vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
                      & ~F.exists("embedding", lambda x: x.isNull()))
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                F.col("embedding").cast("array<bigint>"), is_query.alias("is_query")), "search-vectors")
    rows, asked = whole.agg(F.count("*"), F.count_if("is_query")).first()
    count = max(1, -(-rows // shard_rows)) if shard_rows else shard_count(whole, rows)
    shards = vector_blocks(whole.drop("is_query"), count)
    queries = vector_blocks(whole.where("is_query").drop("is_query"), max(1, -(-asked // query_rows)))
    schema = pa.schema([(name, pa.int64()) for name in ("block", "row", "query_id", "minus", "vec_id")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            shard, rows, ids = unpacked(tile, ["row", "vec_id"])
            asking, own, names = unpacked(tile, ["row", "vec_id"], "query_")
            step = max(1, _SCORES // len(rows))
            for part in (slice(at, at + step) for at in range(0, len(own), step)):
                query, found, score = best_of_tile(asking[part], own[part], shard, rows, ids, k)
                columns = [np.full(len(query), tile["block"]), own[part][query], names[part][query], -score, ids[found]]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=schema)

    found = tiles(shards, queries, count).mapInArrow(run, "block long, row long, query_id long, minus long, vec_id long")
    best = merged(found.select("block", "row", "query_id", F.struct("minus", "vec_id").alias("hit")),
                  ["row", "query_id"], k, count)
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
