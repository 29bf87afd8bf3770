"""The operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import ball_tree, bpe, copy_index, hilbert_shards, language_mixture, license_scan, neighbour_graph, packing, parity_join, quality_rules, token_alignment, url_filter
from marketlens.llm.common import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def word_vocabulary() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return vocabulary_file("word_bpe_49k.json")


def vocabulary_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into eight shards along a Hilbert curve through language, source and size."""
    docs = read_table(spark, base_dir, "documents")
    slim = docs.select("doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.coalesce(F.crc32(F.encode("text", "utf-8")), F.lit(0)).alias("text_crc32"))
    placed = hilbert_shards.hilbert_shards(slim, ["lang", "source", "size"], shards=8, tie="doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "hilbert")


def encode_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    return bpe.token_digests(read_table(spark, base_dir, "documents"), word_vocabulary())


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page's URL by the default rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, base_dir, "pages"), rules)


def pack_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), word_vocabulary(), capacity=2048)


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and judge every document by its lines."""
    return quality_rules.judge_documents(read_table(spark, base_dir, "documents"))


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 4 == 2, F.lit(False))
    found = language_mixture.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the licences that every document names."""
    return license_scan.scan_licenses(read_table(spark, base_dir, "documents"))


def link_near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose three-word shingles are at least 90 percent alike."""
    return parity_join.similar_documents(read_table(spark, base_dir, "documents"), width=3, similarity=0.9)


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbour_graph.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def find_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that are equal but for white space."""
    return copy_index.copy_groups(read_table(spark, base_dir, "documents"))


def rank_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return ball_tree.ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), k=50)


def align_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary and a sentencepiece model in every document."""
    return token_alignment.align_tokens(read_table(spark, base_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"),
                                        vocabulary_file("piece_bpe_32k.model"))
