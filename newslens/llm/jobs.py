"""Jobs over the document, page and vector tables: ``job(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import (byte_bpe, filter_audit, hard_negatives, jaccard_join, line_chunks, order_minhash, packing,
                          quality, robust_outliers, token_files, url_rules, vector_search)
from newslens.llm.chunk_encoding import ranked_encoder, tokenizer_path
from newslens.llm.tables import read_table, stored
from newslens.session import run_folder


def token_file_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the corpus's token-id files, with a checksum of its ids."""
    path = run_folder(spark, "token-files")
    encoder = partial(token_files.lower_case_words, tokenizer_path("word_bpe_49k.json"))
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, encoder, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in rows of at most 2,048 tokens, with a checksum of its ids."""
    encoder = partial(ranked_encoder, tokenizer_path("byte_bpe_50k.json"))
    return packing.pack(read_table(spark, data_dir, "documents"), encoder, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    coded = byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


# Which sites a crawl keeps: verdict, host with all its subdomains, start of the path.
SITE_RULES = """
    SELECT * FROM VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/') AS rules(verdict, host, path)
"""


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules allow each crawled page's URL, and the rule that decides."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), spark.sql(SITE_RULES))


def _whole_number_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in steps of 1/256, without those that hold a null or no finite number."""
    vectors = read_table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(finite).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by exact whole-number scores."""
    return vector_search.top_k(_whole_number_vectors(spark, data_dir), F.col("vec_id") % 50 == 0, k=5)


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; each seventh vector's label moves on by one,
    so that labels and nearness disagree in places."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _whole_number_vectors(spark, data_dir).withColumn("label", moved)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document's fingerprint follows an edit of its last third."""
    return order_minhash.edited_fingerprints(read_table(spark, data_dir, "documents"))


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """With how many others each document shares 90 % of its three-word shingles, and the class they connect."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"), width=3, percent=90).select(
        "doc_id", "n_shingles", "n_links", "component_id")


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of whole lines that occur earlier in the corpus."""
    return line_chunks.drop_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents outside the held-out fold."""
    described = stored(quality.with_statistics(read_table(spark, data_dir, "documents")), "quality-statistics")
    labels = read_table(spark, data_dir, "labels").where(~quality.held_out(F.col("doc_id")))
    return quality.score(described, quality.fit(described, labels)).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


# A word is a run of characters other than these.
_SPACES = " \t\n\x0b\f\r"


def _text_failures() -> dict[str, Column]:
    """Filters on a text: too few words, too few different words, capitals, and marks of tables and code."""
    trimmed = F.btrim("text", F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length("text"), "D": F.regexp_like("text", F.lit(r"[#$%&*|]"))}


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order they could run in.

    The fifth filter, E, fails texts that a document with a smaller doc_id has."""
    counts = filter_audit.failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                         _text_failures())
    return filter_audit.audit(counts, "ABCDE")


def outlying_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass fixed limits on length and repetition and lie near their source's others."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = robust_outliers.judge(robust_outliers.with_counts(read_table(spark, data_dir, "documents")), failed)
    return judged.select("doc_id", *robust_outliers.COUNTS, "base_failed", "kept")
