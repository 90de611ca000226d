"""Hard negatives for contrastive training: close vectors that carry another label.

Shards of vectors keep one-bit codes beside the vectors themselves. For each anchor, the
codes' intervals rule out most candidates of a shard; the rest are scored exactly with
whole numbers. A first pass over all shards finds each anchor's nearest vectors of its own
label (its positives), a second one the nearest of other labels in the window of scores
that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.sign_codes import SignCodes, rotated
from newslens.llm.tables import prepare_text_work, stored
from newslens.llm.vector_tiles import merged, shard_count, tiles, unpacked, vector_blocks

ANCHORS_PER_BLOCK = 1024
_PAIRS = 1 << 16
_CODES = ("bits", "alignments", "rest", "lengths")


def exact_scores(shard: np.ndarray, places: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of the shard's rows at ``places`` with the query, without rounding."""
    largest = float(np.abs(query.astype(float)).sum()) * max(abs(float(shard.min(initial=0))), float(shard.max(initial=0)))
    # Floating-point sums of whole numbers are exact below the mantissa's limit.
    kind = np.float64 if largest < 2**53 else np.int64
    return np.concatenate([np.zeros(0, np.int64), *(
        (shard[places[at:at + _PAIRS]].astype(kind) @ query.astype(kind)).astype(np.int64)
        for at in range(0, len(places), _PAIRS))])


def best_places(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def _with_codes(shards: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [SignCodes.of(unpacked(block, ["row"])[0]) for block in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([getattr(c, name).tobytes() for c in codes], pa.binary()) for name in _CODES)],
                [*batch.schema.names, *_CODES])

    return shards.mapInArrow(run, ", ".join([*(f"{name} {kind}" for name, kind in shards.dtypes),
                                             *(f"{name} binary" for name in _CODES)]))


def _codes(tile: dict, vectors: int) -> SignCodes:
    alignments = np.frombuffer(tile["alignments"]).reshape(-1, vectors)
    return SignCodes(np.frombuffer(tile["bits"], dtype=np.uint64).reshape(len(alignments), -1, vectors), alignments,
                     np.frombuffer(tile["rest"]), np.frombuffer(tile["lengths"]))


def _search(pairs: DataFrame, k: int, lowest: int | None) -> DataFrame:
    """What each anchor finds in each tile: (block, row, place, minus, vec_id).

    Without ``lowest`` these are its ``k`` best rows of its own label, with place 0. With it,
    they are for each of its positives, by place, the ``k`` best rows of other labels between
    ``lowest`` percent of the positive's score and the full score."""
    schema = pa.schema([(name, pa.int64()) for name in ("block", "row", "place", "minus", "vec_id")])

    def positives(mask, low, high, shard, ids, query, _):
        candidates = np.flatnonzero(mask)
        if len(candidates) > k:
            # At least k candidates reach the k-th highest lower bound; nothing below it is among the best.
            sure = np.partition(low[candidates], len(candidates) - k)[len(candidates) - k]
            candidates = candidates[high[candidates] >= sure]
        scores = exact_scores(shard, candidates, query)
        best = best_places(scores, ids[candidates], k)
        yield 0, scores[best], ids[candidates[best]]

    def negatives(mask, low, high, shard, ids, query, bounds):
        if bounds.max() < 0:
            return
        least = lowest * bounds[bounds >= 0].min() / 100
        candidates = np.flatnonzero(mask & (high >= least) & (low <= bounds.max()))
        scores = exact_scores(shard, candidates, query)
        for place, bound in enumerate(bounds.tolist()):
            inside = np.flatnonzero((scores <= bound) & (scores >= -(-lowest * bound // 100)))
            best = inside[best_places(scores[inside], ids[candidates[inside]], k)]
            yield place, scores[best], ids[candidates[best]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            shard, rows, ids, labels = unpacked(tile, ["row", "vec_id", "label"])
            asking, own, kinds, bounds = unpacked(tile, ["row", "label", "bounds"], "query_")
            codes, bounds, turned = _codes(tile, len(rows)), bounds.reshape(len(own), -1), rotated(asking)
            found = [np.zeros((5, 0), np.int64)]
            for query, row, kind, bound, turn in zip(asking, own, kinds, bounds, turned):
                mask = (labels == kind) & (rows != row) if lowest is None else labels != kind
                for place, scores, hits in (positives if lowest is None else negatives)(
                        mask, *codes.intervals(turn), shard, ids, query, bound):
                    found.append(np.stack([np.full(len(hits), tile["block"]), np.full(len(hits), row),
                                           np.full(len(hits), place), -scores, hits]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], schema=schema)

    return pairs.mapInArrow(run, "block long, row long, place long, minus long, vec_id long").select(
        "block", "row", "place", F.struct("minus", "vec_id").alias("hit"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
         shard_rows: int | None = None) -> DataFrame:
    """Each anchor's hard negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and ``embedding``, an array of whole numbers; scores are inner
    products and must fit 64 bits, less a factor of 100. An anchor's positives are its best other
    rows of the same label. For each of them come the best rows of other labels whose score is at
    most the positive's and at least ``lowest`` (under 100) percent of it. Ties go to the smaller
    vec_id. A positive with a score below 0 has no negatives.

    Rows with a null vec_id, label or vector, or a null inside the vector, take no part; only
    vectors of one length are compared. A repeated row finds its copies among its positives, and
    a repeated anchor gives its rows again. An empty table gives none."""
    spark = vectors.sparkSession
    prepare_text_work(spark)
    whole = stored(
        vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
                      & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
                F.col("embedding").cast("array<bigint>"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")),
        "negatives-vectors")
    rows, asking = whole.agg(F.count("*"), F.count_if("is_anchor")).first()
    count = max(1, -(-rows // shard_rows)) if shard_rows else shard_count(whole, rows)
    shards = stored(_with_codes(vector_blocks(whole.drop("is_anchor"), count)), "negatives-codes")
    blocks = max(1, -(-asking // ANCHORS_PER_BLOCK))
    anchors = whole.where("is_anchor").drop("is_anchor")
    first = vector_blocks(anchors.drop("vec_id").withColumn("bounds", F.array(F.lit(0).cast("long"))), blocks)
    near = stored(merged(_search(tiles(shards, first, count), positives, None), ["row"], positives, count),
                  "negatives-positives")
    # Missing positives count as negative scores, which have no negatives.
    bounds = F.transform(F.sequence(F.lit(1), F.lit(positives)),
                         lambda i: F.coalesce(-F.try_element_at("best", i).getField("minus"), F.lit(-1)))
    second = vector_blocks(anchors.select("row", "label", "embedding").join(
        near.select("row", bounds.alias("bounds")), "row"), blocks)
    hard = merged(_search(tiles(shards, second, count), negatives, lowest), ["row", "place"], negatives, count)
    named = near.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "row", "anchor_id", F.posexplode("best").alias("place", "positive"))
    return hard.join(named, ["row", "place"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (-F.col("positive.minus")).alias("positive_score"),
        F.posexplode("best").alias("nth", "hit")).select(
        "anchor_id", "positive_id", (F.col("nth") + 1).alias("rank"), F.col("hit.vec_id").alias("negative_id"),
        "positive_score", (-F.col("hit.minus")).alias("negative_score"))
