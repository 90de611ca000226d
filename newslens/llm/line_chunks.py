"""Remove passages of whole lines that occur earlier in the corpus.

Texts are cut into chunks of lines whose ends depend on the text alone: from every line,
forwards and backwards, a chunk runs over the fewest lines that hold enough words. So equal
passages give equal chunks whatever stands around them. A rolling hash over the hashes of the
lines names each chunk. Chunks that occur earlier are joined into runs, and a run goes only
if it equals the earlier place byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import frugal, prepare_text_work, stored
from newslens.llm.word_hashes import mixed
from newslens.operators.joins import broadcast_if_small

_BASE = 0x9E3779B97F4A7C15


def chunks_of(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of each chunk of a text."""
    lines = text.split("\n")
    hashes = np.array([xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) for line in lines], dtype=np.uint64)
    words = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])])
    ends = np.searchsorted(words, words[:-1] + min_words)
    starts = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    forwards, backwards = np.flatnonzero(ends <= len(lines)), np.flatnonzero(starts >= 0)
    spans = np.unique(np.concatenate([np.stack([forwards, ends[forwards]]), np.stack([starts[backwards], backwards + 1])],
                                     axis=1), axis=1)
    # Sums of line hashes times powers of an odd base give every chunk's polynomial by one subtraction.
    steps = np.full((2, len(lines) + 1), [[_BASE], [pow(_BASE, -1, 2**64)]], dtype=np.uint64)
    steps[:, 0] = 1
    powers, inverse = np.cumprod(steps, axis=1, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    first, end = spans
    return first, end - first, mixed((sums[end] - sums[first]) * inverse[first])


def without_runs(text: str, starts: list[int], spans: list[int]) -> tuple[str, int]:
    """A text without some runs of lines, and how many lines went."""
    gone = {line for at, span in zip(starts, spans) for line in range(at, at + span)}
    return "\n".join([line for at, line in enumerate(text.split("\n")) if at not in gone]), len(gone)


def _chunks(keyed: DataFrame, min_words: int) -> DataFrame:
    """(key_id, key_text, at, span, chunk) of every text."""
    names = ["key_id", "key_text", "at", "span", "chunk"]

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks_of(text.as_py(), min_words) for text in batch.column(2)]
            sizes = [len(at) for at, _, _ in found]
            columns = [np.repeat(np.asarray(batch.column(key)), sizes) for key in (0, 1)]
            columns += [np.concatenate([np.zeros(0, np.int64), *(part.view(np.int64) for part in parts)])
                        for parts in zip(*found)] or [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    return keyed.where("text IS NOT NULL").select("key_id", "key_text", "text").mapInArrow(
        run, ", ".join(f"{name} long" for name in names))


def _first_places(chunks: DataFrame) -> DataFrame:
    """Where each chunk that has several places comes first: (chunk, first)."""
    place = F.struct("key_id", "key_text", "at")
    return chunks.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last").select("chunk", "first")


def _repeated_runs(chunks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Runs of lines that are repeated: (key_id, key_text, at, span, from_id, from_text, from_at).

    Chunks that touch or overlap, here and at their earlier place alike, are one run."""
    first = F.col("first")
    elsewhere = (F.struct("key_id", "key_text") != F.struct(first.key_id, first.key_text)) | (
        F.col("at") >= first.at + F.col("span"))
    source = ["key_id", "key_text", "from_id", "from_text", "shift"]
    copies = chunks.join(firsts, "chunk").where(elsewhere).select(
        "key_id", "key_text", "at", (F.col("at") + F.col("span")).alias("end"), F.col("first.key_id").alias("from_id"),
        F.col("first.key_text").alias("from_text"), (F.col("at") - F.col("first.at")).alias("shift"))
    order = Window.partitionBy(*source).orderBy("at", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = copies.withColumn("starts", F.coalesce((F.col("at") > before).cast("int"), F.lit(0))).withColumn(
        "run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*source, "run").agg(F.min("at").alias("at"), F.max("end").alias("end"))
    return runs.select("key_id", "key_text", "at", (F.col("end") - F.col("at")).alias("span"), "from_id", "from_text",
                       (F.col("at") - F.col("shift")).alias("from_at"))


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove runs of one or more lines, with ``min_words`` words or more, that occur earlier.

    Returns the columns of ``docs``, with ``text`` rewritten and ``n_chars``, where
    present, counted anew, and adds ``removed_lines``. Earlier means a smaller doc_id, or a place
    further up in the same document that the passage does not overlap. Rows with equal doc_id and text are one document and treated alike, rows without doc_id
    come last; null texts stay null, and a document that only repeats others keeps its row with an
    empty text. Lines end at line feeds, and words at white space."""
    prepare_text_work(docs.sparkSession)
    added = "removed_lines"
    key = ["key_id", "key_text"]
    # Under one struct, columns of the input cannot clash with those added here.
    keyed = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("key_id")).withColumn(
        "key_text", F.xxhash64("text"))
    chunks = stored(_chunks(keyed, min_words), "passage-chunks")
    firsts = stored(_first_places(chunks), "passage-firsts")
    runs = stored(_repeated_runs(chunks, firsts), "passage-runs", replaces=chunks)
    # The lines of every run and of its earlier place are cut out of their texts, and nothing else.
    here, there = runs.select(*key, "at", "span"), runs.select(
        F.col("from_id").alias("key_id"), F.col("from_text").alias("key_text"), F.col("from_at").alias("at"), "span")
    places = stored(here.union(there).distinct().groupBy(*key).agg(F.collect_list(F.struct("at", "span")).alias("places")),
                    "passage-places")
    shown = stored(keyed.select(*key, "text").join(broadcast_if_small(places), key).select(
        *key, F.split("text", "\n").alias("lines"), F.explode("places").alias("place")).select(
        *key, "place.*", F.expr("array_join(slice(lines, int(place.at) + 1, int(place.span)), '\n')").alias("bytes")),
        "passage-bytes")
    place = [*key, "at", "span"]
    earlier = shown.groupBy(*place).agg(F.first("bytes").alias("original")).withColumnsRenamed(
        {"key_id": "from_id", "key_text": "from_text", "at": "from_at"})
    equal = shown.join(runs, place).join(earlier, ["from_id", "from_text", "from_at", "span"]).where("bytes = original")
    confirmed = stored(equal.select(*place).distinct().groupBy(*key).agg(
        F.collect_list("at").alias("starts"), F.collect_list("span").alias("spans")), "passage-lines", replaces=shown)

    @F.pandas_udf("text string, gone int")
    def rewrite(texts: pd.Series, starts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if at is None else without_runs(text, at.tolist(), span.tolist())
                             for text, at, span in zip(texts, starts, spans)], columns=["text", "gone"])

    # Texts without repeats do not travel to Python, and none travels again for a filter on the result.
    changed = rewrite.asNondeterministic()(F.when(F.col("starts").isNotNull(), F.col("text")), "starts", "spans")
    done = keyed.join(broadcast_if_small(confirmed), key, "left").withColumn("new", changed).select(
        "row", F.col("new.gone").alias(added), F.coalesce("new.text", "text").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return done.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns if c != added], added)
