"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as a written
table, and returns them in the columns of the ``documents`` table; the last one
returns packed token sequences.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import quality
from newslens.llm.chunk_encoding import ranked_encoder, tokenizer_path
from newslens.llm.jaccard_join import similarity_classes
from newslens.llm.line_chunks import drop_repeated_passages
from newslens.llm.packing import pack
from newslens.llm.tables import read_table, stored
from newslens.operators.joins import broadcast_if_small

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from all labelled ones, holds for bad."""
    labels = read_table(spark, data_dir, "labels")
    labelled = docs.join(broadcast_if_small(labels.select("doc_id").distinct()), "doc_id", "left_semi")
    # Written first: a task that fits on fresh statistics would hold two Python workers, and they stay for later stages.
    model = quality.fit(stored(quality.with_statistics(labelled), "pipeline-statistics"), labels)
    return docs.where(quality.text_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop passages that an earlier document has, and documents that held nothing else."""
    return drop_repeated_passages(docs).where("removed_lines = 0 OR trim(text) != ''").drop("removed_lines")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near duplicates.

    Classes connect documents that share 80 % of their five-word shingles. Different
    texts that share a doc_id are judged apart; of rows with equal doc_id and text one
    stays. Documents without doc_id all stay."""
    classes = stored(similarity_classes(docs, width=5, percent=80), "near-duplicates")
    key = ["doc_id", "text_hash"]
    copies = classes.where("component_id != doc_id OR component_text != text_hash").select(*key).distinct()
    kept = docs.withColumn("text_hash", F.xxhash64("text")).join(broadcast_if_small(copies), key, "left_anti")
    repeated = broadcast_if_small(classes.where("doc_id IS NOT NULL").groupBy(*key).count().where(
        "count > 1").select(*key))
    return kept.join(repeated, key, "left_anti").unionByName(
        kept.join(repeated, key, "left_semi").dropDuplicates(key)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of at most 2,048."""
    return pack(docs, partial(ranked_encoder, tokenizer_path("byte_bpe_50k.json")), end_id=1)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
