"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``.

Tables: ``documents`` (``doc_id``, ``text``, ...), ``pages`` (``page_id``,
``url``, ``html``), ``benchmark`` (``item_id``, ``text``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``,
``embedding``).  Tokenizer files lie in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import credentials, decontaminate, filter_audit, merkle, phrases, pieces, quality, simhash, token_files, toxicity, vector_search, wrappers

SIMHASH_WORDS = 3
SIMHASH_DISTANCE = 3
END_ID = 2
TOXIC_SCORE = 0.7


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ratings(labels: DataFrame) -> DataFrame:
    """Graded ratings: 0 for poor texts, 1 for good but toxic, 2 for good and clean ones."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=SIMHASH_WORDS, distance=SIMHASH_DISTANCE)
    return found.select(F.col("id").alias("doc_id"), simhash.hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_grades(docs, ratings(read_table(spark, data_dir, "labels")))
    rows = docs.select("doc_id", quality.graded(F.col("text"), model).alias("grade"))
    return rows.select("doc_id", F.col("grade.expected").alias("expected_grade"), F.col("grade.tail").alias("p_good"), (F.col("grade.tail") >= 0.5).alias("keep"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    found = decontaminate.find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "changed")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding restores it."""
    found = pieces.encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids in packed binary files."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.encode_to_files(docs, tokenizer_path("byte_bpe_50k.json"), END_ID).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = wrappers.extract_text(read_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that recur in the corpus."""
    found = phrases.remove_recurring(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of every third one are held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return rows.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= TOXIC_SCORE).cast("int").alias("predicted"), "found.evidence")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.report(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, compared."""
    return merkle.edited_fingerprints(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each corpus filter removes by language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    found = vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
