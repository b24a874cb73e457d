"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``limit`` labelled documents with their whole texts: ``id``,
    ``text`` and the columns of ``labels`` but its id.  The choice follows a
    hash of the id, so it is the same in every run.  At most ``limit`` short
    rows are broadcast."""
    rows = labels.filter(F.col(id_col).isNotNull()).withColumnRenamed(id_col, "id")
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return written(texts.join(F.broadcast(chosen), "id"), "labelled-sample")
