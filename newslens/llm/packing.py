"""Pack token sequences into fixed-length training rows with little padding.

Lengths are packed, not documents: a histogram with one entry per length goes
through shortest-pack-first, which places lengths from the longest to the
shortest, always into the packs with the most room, and keeps only counts of
equal packs. Every piece then finds its row by its rank among pieces of its
length, so the data itself is never gathered anywhere.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.chunk_encoding import BatchEncoder
from newslens.llm.tables import frugal, prepare_text_work, stored
from newslens.operators.joins import broadcast_if_small

SLOTS = ["length", "first_rank", "last_rank", "copies", "first_sequence", "first_offset"]


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of every length go.

    Each entry covers ranks ``first_rank`` to ``last_rank`` among the pieces of one
    length: ``copies`` of them lie side by side from ``first_offset`` in each of the
    sequences numbered from ``first_sequence`` on."""
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of equal packs
    largest: list[int] = []
    slots, sequences = [], 0

    def keep(free: int, first: int, count: int) -> None:
        if free and count:
            if not room[free]:
                heapq.heappush(largest, -free)
            room[free].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if largest and -largest[0] >= length:
                free = -largest[0]
                first, count = room[free].pop()
                if not room[free]:
                    heapq.heappop(largest)
                # Fill these packs until others have more room than they.
                below = -largest[0] if largest else 0
                copies = min(free // length, (free - below) // length + 1)
            else:
                free, first, copies = capacity, sequences, capacity // length
                count = -(-left // copies)
                sequences += count
            full = min(count, left // copies)
            rest = left - full * copies if full < count else 0
            for packs, each in ((full, copies), (1, rest)):
                if packs and each:
                    slots.append((length, rank, rank + packs * each - 1, each, first, capacity - free))
                    keep(free - each * length, first, packs)
                    rank, left = rank + packs * each, left - packs * each
                    first, count = first + packs, count - packs
            keep(free, first, count)
    return slots


def token_pieces(docs: DataFrame, encoder: Callable[[], BatchEncoder], end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, append ``end_id``, and cut what is longer than ``capacity``.

    Returns (doc_id, start, length, doc_tokens, ids, task, nth); ``nth`` counts the
    earlier pieces of the same length in the same task. A null text counts as empty."""
    prepare_text_work(docs.sparkSession)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for start, _, ends, ids in encoder().batches(batch.column(1)):
                rows = []
                for at, tokens in enumerate(np.split(ids, ends[:-1]), start):
                    tokens = np.append(tokens, np.uint32(end_id))
                    for first in range(0, len(tokens), capacity):
                        piece = tokens[first:first + capacity]
                        rows.append((batch.column(0)[at].as_py(), first, len(piece), len(tokens),
                                     piece.astype("<u4").tobytes(), task, int(seen[len(piece)])))
                        seen[len(piece)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], schema=schema)
        encoder().forget()

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("task", pa.int64()), ("nth", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary, task long, nth long")


def pack(docs: DataFrame, encoder: Callable[[], BatchEncoder], end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack all documents' tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: (doc_id, start, length, doc_tokens, ids, sequence_id,
    offset). ``start`` counts the ids of the document before the piece; the pieces
    of a sequence lie at offsets from 0 without gaps; ``ids`` holds little-endian
    unsigned 32-bit integers. Repeated rows are packed as often as they occur."""
    pieces = stored(token_pieces(docs, encoder, end_id, capacity), "packing-pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(counts.select("task", "length", "pieces",
                                 F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base")), "packing-bases")
    # At most one row per possible length reaches the driver.
    histogram = {r.length: r.n for r in bases.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    places = np.array(shortest_pack_first(histogram, capacity), dtype=np.int64).reshape(-1, len(SLOTS))
    # As an Arrow table they need no Python workers, which a list of rows would start on every executor.
    slots = docs.sparkSession.createDataFrame(pa.table(dict(zip(SLOTS, places.T))))
    ranked = pieces.join(broadcast_if_small(bases.drop("pieces")), ["task", "length"]).withColumn(
        "rank", F.col("base") + F.col("nth"))
    within = F.col("rank") - F.col("first_rank")
    # The slots grow with the number of lengths, not of documents.
    return ranked.join(F.broadcast(slots), (ranked.length == slots.length)
                       & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        "doc_id", "start", ranked.length, "doc_tokens", "ids",
        (F.col("first_sequence") + F.floor(within / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("copies") * ranked.length).alias("offset"))
