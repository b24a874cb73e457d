"""From raw documents to token ids: grade, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, data_dir)``.  All but the last return the
columns of ``documents``; each is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import credentials, decontaminate, jobs, pieces, quality, simhash
from sensorlake.operators.joins import written
from sensorlake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of poor quality."""
    model = quality.fit_grades(docs, jobs.ratings(read_table(spark, data_dir, "labels")))
    return quality.keep_good(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=jobs.SIMHASH_WORDS, distance=jobs.SIMHASH_DISTANCE)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks credentials and corrects the length."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document left."""
    return pieces.encode_pieces(docs, jobs.tokenizer_path("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
