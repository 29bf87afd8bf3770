"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the
one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table
from marketlens.llm.language_mixture import UNKNOWN, identify_languages
from marketlens.llm.packing import pack_documents
from marketlens.llm.parity_join import without_near_copies
from marketlens.llm.quality_rules import judge_documents
from marketlens.llm.queries import word_vocabulary
from marketlens.session import new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def carry_whole_texts(spark: SparkSession) -> None:
    """Texts pass whole through every stage: let a task hold few of them at once, in Arrow batches and Parquet row groups."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("parquet.block.size", str(16 << 20))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the languages are learned from the labelled ones.

    Where no document has a label, all that hold a letter stay.
    """
    carry_whole_texts(spark)
    if docs.where("lang IS NOT NULL").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    return identify_languages(docs, docs).where(F.col("lang_pred") != UNKNOWN).select(*COLUMNS)


def keep_clean_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the line rules reject, and failing lines from the others."""
    carry_whole_texts(spark)
    kept = judge_documents(docs, carry=["lang", "source"], cleaned="text").where("kept")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group (five-word shingles, 0.8 alike)."""
    carry_whole_texts(spark)
    return without_near_copies(docs, width=5, similarity=0.8).select(*COLUMNS)


def pack_for_training(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    carry_whole_texts(spark)
    return pack_documents(docs, word_vocabulary(), capacity=2048)


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_clean_text),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
