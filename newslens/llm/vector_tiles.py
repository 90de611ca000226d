"""Vectors in blocks, the tiles where query blocks meet them, and merging of what tiles find.

A block holds many vectors of one length as a matrix of the smallest integer type
that fits them, so that few bytes travel when every query block visits every shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 16
# A shard has at most this many rows, and where there are idle cores at least so many.
MOST_ROWS, LEAST_ROWS = 131_072, 8_192


def shard_count(vectors: DataFrame, rows: int, most: int = MOST_ROWS, least: int = LEAST_ROWS) -> int:
    """Few large shards save visits of the query blocks; a small table still fills the cores."""
    return max(1, -(-rows // most), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // least)))


def smallest_integers(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the narrowest signed type that holds them."""
    low, high = values.min(initial=0), values.max(initial=0)
    return values.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def vector_blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Deal the rows into ``count`` blocks, numbered from 0, each apart by the vectors' length.

    Besides ``embedding`` (array of long, without nulls) all columns are longs or arrays of
    longs with one length for all rows. Returns (block, size, matrix) and the other columns,
    each as one binary; ``unpacked`` reads such a row."""
    names = [c for c in vectors.columns if c != "embedding"]

    def flat(column: pa.Array) -> np.ndarray:
        values = column.flatten() if pa.types.is_list(column.type) else column
        return np.asarray(values).astype("<i8").reshape(len(column), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [([flat(b.column(name)) for name in names], np.asarray(pc.list_value_length(b.column("embedding"))),
                  smallest_integers(np.asarray(b.column("embedding").flatten()))) for b in batches if b.num_rows]
        if not parts:
            return
        columns = [np.concatenate(c) for c in zip(*(p[0] for p in parts))]
        sizes, values = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        for size in np.unique(sizes):
            own = sizes == size
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([TaskContext.get().partitionId()], pa.int64()), "size": pa.array([size], pa.int64()),
                "matrix": [smallest_integers(values[np.repeat(own, sizes)]).tobytes()],
                **{name: [column[own].tobytes()] for name, column in zip(names, columns)}})

    return vectors.repartition(count).mapInArrow(
        run, "block long, size long, matrix binary" + "".join(f", `{name}` binary" for name in names))


def unpacked(block: dict, columns: Sequence[str], prefix: str = "") -> tuple[np.ndarray, ...]:
    """A block's matrix, and the named columns, as arrays."""
    found = [np.frombuffer(block[prefix + name], dtype="<i8") for name in columns]
    raw, cells = block[prefix + "matrix"], len(found[0]) * block["size"]
    matrix = np.frombuffer(raw, dtype=f"<i{len(raw) // cells}" if cells else "<i8")
    return matrix.reshape(len(found[0]), block["size"]), *found


def tiles(shards: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Every query block beside each of the ``count`` shards of its vectors' length.

    The queries' columns get the prefix ``query_``."""
    visiting = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block"), "size",
        *[F.col(c).alias(f"query_{c}") for c in queries.columns if c not in ("block", "size")])
    return shards.join(visiting, ["block", "size"])


def merged(found: DataFrame, keys: Sequence[str], k: int, count: int) -> DataFrame:
    """The least ``k`` of the structs ``hit`` for each key, over rows (block, *keys, hit).

    Lists are merged in a tree over the ``count`` blocks, a bounded number at a time.
    Returns the keys and ``best``, a sorted array."""
    least = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    found = found.select("block", *keys, F.array("hit").alias("best")).groupBy("block", *keys).agg(least)
    while count > 1:
        found = found.groupBy(F.floor(F.col("block") / FAN_IN).alias("block"), *keys).agg(least)
        count = -(-count // FAN_IN)
    return found.drop("block")
