"""How corpus filters overlap: what each one removes, in every order of applying them.

Five filters reject a document that is

- A: under 100 words long,
- B: repetitive, with fewer than 80 different words in 100,
- C: written in capitals (A-Z), over 10 characters in 100,
- D: marked by one of the signs ``# $ % & * |``,
- E: a copy of the text of a document with a smaller id.

Every document becomes a 32-bit word with one bit for each subset of the
filters, set if the document survives that subset.  Adding the words bit by bit
counts the survivors of all subsets at once, and these 32 counts hold the
answer for all 120 orders.  Words are added with carry-save adders: three words
make a word of sums and one of carries, so most additions are a few bit
operations on whole arrays.

Null texts count as empty and null parts as "".  Documents without an id are
nobody's copy and have no labels.  A document's labels hold if any of its rows in
the labels says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ALL = (1 << len(FILTERS)) - 1
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS = 100, 80, 10
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
OTHERS = bytes(set(range(256)) - set(CAPITALS + SIGNS))

# The word of a document that fails the filters of a mask: bit s is set if it fails none of the subset s.
WORDS = np.array([sum(1 << subset for subset in range(ALL + 1) if not subset & failed) for failed in range(ALL + 1)], np.uint32)
# Every step of every order: its filter, and the subsets applied before and after it.
STEPS = pd.DataFrame(
    [(order, at + 1, FILTERS.index(order[at]), sum(1 << FILTERS.index(f) for f in order[:at])) for order in map("".join, permutations(FILTERS)) for at in range(len(FILTERS))],
    columns=["filter_order", "step", "filter", "before"])

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: bytes, n_chars: int) -> int:
    """Mask of the filters A to D that a text fails."""
    words = text.split()  # bytes split at ASCII white space only
    marked = text.translate(None, OTHERS)
    capitals = len(marked.translate(None, SIGNS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DIFFERENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS * n_chars) << 2
        | (len(marked) > capitals) << 3
    )


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``failed``, the mask of the filters that a document fails."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            texts, n_chars = column.cast(pa.binary()).to_pylist(), pc.utf8_length(column).to_pylist()
            failed = pa.array(list(map(failed_filters, texts, n_chars)), pa.int32())
            prints = pa.array(list(map(xxhash.xxh3_128_digest, texts)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), failed, prints], ["id", "part", "failed", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    judged_rows = written(rows.mapInArrow(judged, f"id {id_type}, part string, failed int, print binary"), "filter-failures")
    named = judged_rows.filter(F.col("id").isNotNull())
    firsts = named.groupBy("print").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    # Joined on the id as well: copies of one text are spread over all tasks.
    marked = named.join(firsts, ["id", "print"], "left")
    return marked.select("id", "part", F.when(F.col("first"), F.col("failed")).otherwise(F.col("failed").bitwiseOR(COPY)).alias("failed")).unionByName(
        judged_rows.filter(F.col("id").isNull()).select("id", "part", "failed"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def subset_survivors(rows: DataFrame) -> DataFrame:
    """Per ``part`` and ``subset`` of the filters: documents that survive it,
    and the ``good`` and ``toxic`` ones among them.  ``rows`` hold ``part``,
    ``failed``, ``good`` and ``toxic``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, docs in batch.groupby("part"):
                words = WORDS[docs["failed"].to_numpy()]
                marks = {"kept": slice(None), "good": docs["good"].to_numpy(bool), "toxic": docs["toxic"].to_numpy(bool)}
                yield pd.DataFrame({"part": part, "subset": range(ALL + 1)} | {name: bit_counts(words[at]) for name, at in marks.items()})

    counts = rows.select("part", "failed", "good", "toxic").mapInPandas(counted, "part string, subset int, kept long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("kept", "good", "toxic")])


def part_report(part: str, kept: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """All steps of all orders for one part, from its survivors by subset."""
    own = 1 << STEPS["filter"].to_numpy()
    before = STEPS["before"].to_numpy()
    after = before | own
    removed = kept[before] - kept[after]
    return pd.DataFrame({
        "part": part, "filter_order": STEPS["filter_order"], "step": STEPS["step"],
        "kept": kept[after], "removed": removed,
        "redundant": kept[0] - kept[own] - removed,
        "unique_fails": kept[ALL ^ own] - kept[ALL],
        "good_lost": good[before] - good[after], "toxic_lost": toxic[before] - toxic[after],
        "shapley": np.bincount(STEPS["filter"], removed).astype(np.int64)[STEPS["filter"]],
    })


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """For every part of the corpus, order of the filters and step: documents
    ``kept`` after it and ``removed`` by it, those that fail its filter but were
    removed earlier (``redundant``), those that fail no other filter
    (``unique_fails``), the good and toxic ones it removes, and what its filter
    removes in all orders together (``shapley``)."""
    holds = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    known = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(holds("quality").alias("good"), holds("toxic").alias("toxic"))
    rows = failures(docs, id_col, text_col, part_col)
    named = F.col("id").isNotNull()
    rows = rows.filter(named).join(known, "id", "left").unionByName(rows.filter(~named), allowMissingColumns=True).fillna(False, ["good", "toxic"])

    def reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield part_report(row.part, *(np.array([s[c] for s in row.survivors]) for c in ("kept", "good", "toxic")))

    # A part has one row for each of the 32 subsets.
    survivors = F.sort_array(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("survivors")
    return subset_survivors(rows).groupBy("part").agg(survivors).mapInPandas(reported, REPORT)
