"""Exact similarity join of documents on their word n-grams, by several token orders.

A document is the set of its hashed shingles. Two sets of high Jaccard similarity
must share a token among the first few of each, whatever order the tokens are
put in. Pairs of similar size that share such a prefix token under the first
order meet in a bucket; those that also share enough of them under every further
order are compared in full. All orders put frequent tokens last, by counters over all documents, so
passages that many documents share rarely make a bucket.

Links are counted for each document, but never listed pair by pair: copies with
equal sets are one class from the start, a group of candidates yields each member's
number of links and a spanning forest, and a bucket too large for one task is dealt
into blocks that meet two by two. Two sets that meet in several groups count in the
first of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.components import connected
from newslens.llm.tables import frugal, prepare_text_work, stored
from newslens.llm.word_hashes import mixed, shingle_sets, text_batches
from newslens.operators.joins import broadcast_if_small

ORDERS = 3
COUNTER_BITS = 21       # 2^21 counters: eight megabytes, whatever the size of the corpus
BLOCK_SHINGLES = 500_000
BLOCK_DOCS = 512        # two blocks meet in matrices of about a million pairs


def _sets(batch: pa.RecordBatch, column: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    texts = batch.column(column).to_pylist()
    for start, end in text_batches(texts):
        yield from enumerate(shingle_sets(texts[start:end], width), start)


def token_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a token of each of the 2^COUNTER_BITS token groups."""
    parts, size = 16, 1 << COUNTER_BITS

    def rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        if total.any():
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()),
                                              "counts": [zlib.compress(p.tobytes(), 1) for p in total]})

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.uint32)
        for batch in batches:
            for _, tokens in _sets(batch, 0, width):
                np.add.at(total, tokens >> np.uint64(64 - COUNTER_BITS), 1)
        yield from rows(total.reshape(parts, -1))

    @frugal
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size // parts), dtype=np.uint32)
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] += np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint32)
        yield from rows(total)

    schema = "part int, counts binary"
    counted = docs.select("text").mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema)
    total = np.zeros((parts, size // parts), dtype=np.int64)
    for row in counted.collect():  # at most parts * parts rows of fixed size
        total[row.part] += np.frombuffer(zlib.decompress(row.counts), dtype=np.uint32)
    return total.ravel()


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Counters in 64 logarithmic steps, rare tokens first."""
    return np.minimum(63, np.floor(3 * np.log2(counts + 1))).astype(np.uint8)


def prefix(tokens: np.ndarray, levels: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under one order, renamed so that they sort by it.

    A similar set shares at least ``percent`` of a hundred of these tokens, so it
    cannot miss all of the first ones that are one more than it may lack."""
    size = len(tokens) - -(-percent * len(tokens) // 100) + 1
    level = levels[tokens >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
    ranks = level << np.uint64(58) | mixed(tokens, 10 + order) >> np.uint64(6)
    return np.partition(ranks, size - 1)[:size] if size < len(ranks) else ranks


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of tokens that each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], (np.cumsum(count > 1) - 1)[token[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        part = slice(*np.searchsorted(token, [start, start + 4096]))
        holds = np.zeros((len(sets), 4096 if len(sets) > 8 else int(token[part][-1]) - start + 1), dtype=np.float32)
        holds[owner[part], token[part] - start] = 1
        common += holds @ holds.T
    return common


def least_labels(related: np.ndarray) -> np.ndarray:
    """For each place the least place that it is connected to."""
    related = related | np.eye(len(related), dtype=bool)
    label = np.arange(len(related))
    while True:
        least = np.where(related, label[None, :], len(label)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def possible(sizes: np.ndarray, filters: list[list[np.ndarray]], percent: int) -> np.ndarray:
    """Which pairs may be similar: close sizes, and enough common prefix tokens under every order.

    ``filters`` holds, for each order, every set's prefix. Similar sets share so many
    tokens that either lacks only a few of the other's; the rest of its prefix must be
    shared, as far as the other's prefix reaches."""
    pairs = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    np.fill_diagonal(pairs, False)
    common = -(-percent * np.add.outer(sizes, sizes) // (100 + percent))
    for prefixes in filters:
        if pairs.any():
            shared = np.array([len(p) for p in prefixes])[:, None] - (sizes[:, None] - common)
            pairs &= overlaps(prefixes) >= np.maximum(1, np.minimum(shared, shared.T))
    return pairs


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``percent`` / 100 or more."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    both = overlaps(sets).astype(np.int64)
    return 100 * both >= percent * (np.add.outer(sizes, sizes) - both)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each unit, by doc and one for each, from batches sorted by unit."""
    held: dict[int, dict] = {}
    unit = None
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                if held and unit != row["unit"]:
                    yield [held[doc] for doc in sorted(held)]
                    held = {}
                unit = row["unit"]
                held[row["doc"]] = row
    if held:
        yield [held[doc] for doc in sorted(held)]


def linked_rows(rows: list[dict], percent: int) -> Iterator[tuple[int, int, int]]:
    """For each set of a unit: its doc, the least doc it is connected to, and how many documents it links with.

    ``units`` has all units of a set; a pair that also meets in a smaller one counts there."""
    linked = similar([np.frombuffer(row["tokens"], np.uint64) for row in rows], percent)
    np.fill_diagonal(linked, False)
    label = least_labels(linked)
    earlier = [np.array([u for u in row["units"] if u < row["unit"]], dtype=np.int64) for row in rows]
    links = (linked & (overlaps(earlier) == 0)) @ np.array([row["copies"] for row in rows], dtype=np.int64)
    yield from ((row["doc"], rows[to]["doc"], int(n)) for row, to, n in zip(rows, label, links))


def _pairs(rows: Iterator[tuple[int, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], names)


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket into blocks of bounded weight and number that meet two by two."""
    spread = members.withColumn("blocks", F.greatest(
        F.ceil(F.col("weight") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_DOCS))).withColumn(
        "own", F.pmod(F.xxhash64("doc"), F.col("blocks")))
    return spread.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).where(
        "blocks = 1 OR own != other").select(
        "doc", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "token")


def similarity_classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of ``percent`` / 100 or more.

    Returns (doc_id, text_hash, n_shingles, n_links, component_id, component_text), one
    row per input row: ``n_links`` is the number of other rows that are as similar, and
    ``component_id`` with ``component_text`` the smallest doc_id and text hash reachable
    over links. Sets are the distinct runs of ``width`` words (A to Z as a to z) of whole
    texts; a text with fewer words is one run, and one without words has an empty set and
    links with nothing. Different texts that share a doc_id are documents of their own;
    rows without doc_id link with nothing and have a null ``component_id``."""
    spark = docs.sparkSession
    prepare_text_work(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "text_hash", F.xxhash64("text"))
    levels = spark.sparkContext.broadcast(frequency_levels(token_frequencies(texts, width)))

    @frugal
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ones, twos, firsts, further = [], [], [], [], []
            for _, tokens in _sets(batch, 1, width):
                sizes.append(len(tokens))
                ones.append(mixed(tokens, 3).sum(dtype=np.uint64))
                twos.append(mixed(tokens, 4).sum(dtype=np.uint64))
                firsts.append(prefix(tokens, levels.value, 0, percent).view(np.int64) if len(tokens) else [])
                # Sixteen bits of a token do for filters: a chance match only lets a pair through.
                further.append([np.unique(prefix(tokens, levels.value, k, percent).astype("<u2")).tobytes()
                                for k in range(1, ORDERS)] if len(tokens) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(np.array(ones, np.uint64).view(np.int64)),
                 pa.array(np.array(twos, np.uint64).view(np.int64)), pa.array(firsts, pa.list_(pa.int64())),
                 pa.array(further, pa.list_(pa.binary()))], ["doc_id", "text_hash", "n", "one", "two", "first", "further"])

    signed = stored(texts.mapInArrow(signatures, "doc_id long, text_hash long, n long, one long, two long, "
                                                 "first array<bigint>, further array<binary>"), "join-signatures")
    # Equal sets are one class with a number of its own, stood for by their smallest document.
    content = ["n", "one", "two"]
    classes = stored(signed.where("n > 0 AND doc_id IS NOT NULL").groupBy(*content).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("least"), F.count("*").alias("copies"),
        F.first("first").alias("first"), F.first("further").alias("further")).withColumn(
        "doc", F.monotonically_increasing_id()), "join-classes")
    signed = stored(signed.select("doc_id", "text_hash", *content), "join-documents", replaces=signed)
    # A set meets sets of its own octave of sizes, and of the next where similar ones reach it.
    octaves = F.sequence(F.floor(F.log2("n")), F.floor(F.log2(F.col("n") * 100 / percent)))
    tokens = classes.select("doc", "n", "first", F.explode(octaves).alias("octave")).select(
        "doc", "n", "octave", F.explode("first").alias("token")).select(
        "doc", "n", "token", F.xxhash64("token", "octave").alias("bucket"))
    # Buckets with the same members would compare the same pairs again; that of the least token stays.
    buckets = stored(
        tokens.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("n").alias("weight"),
                                     F.bit_xor(F.xxhash64("doc")).alias("who"), F.min("token").alias("token"))
        .where("members > 1").groupBy("members", "weight", "who")
        .agg(F.min(F.struct("token", "bucket")).alias("least")).select("least.*", "members", "weight"), "join-buckets")
    members = tokens.drop("token").join(broadcast_if_small(buckets), "bucket").select(
        "bucket", "doc", "members", "weight", "token")

    @frugal
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[int, int]]:
            for rows in _units(batches):
                filters = [[np.frombuffer(row["further"][k], "<u2") for row in rows] for k in range(ORDERS - 1)]
                pairs = possible(np.array([row["n"] for row in rows]), filters, percent)
                # Two sets that share a smaller token of the first order meet in its bucket already.
                if pairs.any():
                    pairs &= overlaps([np.array(row["smaller"], dtype=np.int64) for row in rows]) == 0
                label = least_labels(pairs)
                names = np.array([row["doc"] for row in rows], dtype=np.int64)
                for one in np.flatnonzero(np.bincount(label) > 1):
                    group = names[label == one]
                    # Named by its members, so that a group found in many buckets is compared once.
                    unit = mixed(mixed(group.view(np.uint64), 5).sum(keepdims=True), 6).view(np.int64)[0]
                    yield from ((int(unit), int(doc)) for doc in group)

        yield from _pairs(groups(), ["unit", "doc"])

    met = _blocks(members).join(classes.select("doc", "n", "first", "further"), "doc").select(
        "unit", "doc", "n", "further", F.filter("first", lambda token: token < F.col("token")).alias("smaller"))
    units = stored(met.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        candidates, "unit long, doc long").distinct(), "join-units")

    @frugal
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, tokens in _sets(batch, 0, width):
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).slice(at, 1) for k in (1, 2, 3)], pa.array([tokens.tobytes()])],
                    ["doc", "copies", "units", "tokens"])

    wanted = stored(units.groupBy("doc").agg(F.collect_list("unit").alias("units")).join(
        classes.select("doc", "copies", "least.*"), "doc"), "join-wanted")
    classes = stored(classes.select("doc", *content, "copies", "least"), "join-sets", replaces=classes)
    sets = texts.join(broadcast_if_small(wanted), ["doc_id", "text_hash"]).select(
        "text", "doc", "copies", "units").mapInArrow(full_sets, "doc long, copies long, units array<bigint>, tokens binary")

    @frugal
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pairs((row for rows in _units(batches) for row in linked_rows(rows, percent)), ["a", "b", "links"])

    links = stored(sets.withColumn("unit", F.explode("units")).repartition("unit").sortWithinPartitions("unit")
                   .mapInArrow(compare, "a long, b long, links long"), "join-links")
    counts = links.groupBy(F.col("a").alias("doc")).agg(F.sum("links").alias("links"))
    components = connected(links.select("a", "b")).withColumnRenamed("node", "doc")
    placed = stored(classes.select("doc", *content, "copies", "least").join(counts, "doc", "left").join(
        components, "doc", "left").select(
        *content, "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "doc").alias("component")), "join-placed")
    named = placed.drop("least").join(placed.groupBy("component").agg(F.min("least").alias("least")), "component")
    known = F.col("doc_id").isNotNull()
    return signed.select("doc_id", "text_hash", *content).join(named, content, "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("least.doc_id", "doc_id")).alias("component_id"),
        F.when(known, F.coalesce("least.text_hash", "text_hash")).alias("component_text"))
