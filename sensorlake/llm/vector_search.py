"""Nearest vectors by cosine through an inverted multi-index.

1. Unit vectors are cut in two halves and each half is quantised on its own, so
   ``CENTROIDS`` centroids a half make ``CENTROIDS ** 2`` cells.
2. A query visits the cells in the order of their summed distances, kept in a
   heap, until they hold a given share of all entries.  That share is measured
   when the index is fitted, as what finds ``RECALL`` of the true neighbours.
3. Entries lie in blocks of neighbouring cells.  A query goes to the blocks of
   its cells, where the entries of these cells are ranked by their exact cosine.

Centroids and share come from a bounded sample of the entries; every entry is
indexed.  Of equal vectors, a block keeps as many as a result can hold, so a
vector that is repeated very often is no load.

Vectors that are null or zero, or that hold null or non-finite components, take
no part, and neither do those whose length is not the sample's commonest one.
Rows that repeat an id are entries and queries of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written

CENTROIDS = 32
SAMPLE = 10_000
RECALL = 0.95
NEAREST = 5
# Most entries of a block: 16 MB of 64 numbers each.
BLOCK_ROWS = 32_768
QUERIES_AT_ONCE = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each divided by its largest component first, so that squares neither vanish nor overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` means of points."""
    means = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(rounds):
        near = ((means**2).sum(axis=1) - 2 * points @ means.T).argmin(axis=1)
        n = np.bincount(near, minlength=len(means))
        sums = np.zeros_like(means)
        np.add.at(sums, near, points)
        means = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], means)
    return means


class MultiIndex:
    """Centroids of both halves and the share of entries that a query visits."""

    def __init__(self, sample: np.ndarray, k: int = CENTROIDS, recall: float = RECALL, nearest: int = NEAREST):
        self.size = sample.shape[1]
        self.halves = [centroids(half, k) for half in self.cut(sample)]
        self.share = self.needed_share(sample, recall, nearest) if len(sample) > 1 else 1.0

    def cut(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.size // 2], vectors[:, self.size // 2:]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances from each half to its centroids."""
        return [np.maximum(0, (half**2).sum(axis=1, keepdims=True) + (c**2).sum(axis=1) - 2 * half @ c.T) for half, c in zip(self.cut(vectors), self.halves)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.halves[1]) + second.argmin(axis=1)

    def needed_share(self, sample: np.ndarray, recall: float, nearest: int) -> float:
        """The share of the sample in the cells up to a neighbour's own, for the given part of all neighbours."""
        cells, needed = self.cells(sample), []
        counts = np.bincount(cells, minlength=len(self.halves[0]) * len(self.halves[1]))
        for at in range(0, min(len(sample), 1000), 100):
            queries = np.arange(at, min(at + 100, len(sample)))
            cosine = sample[queries] @ sample.T
            cosine[np.arange(len(queries)), queries] = -2
            near = np.argsort(-cosine, axis=1)[:, :min(nearest, len(sample) - 1)]
            first, second = self.distances(sample[queries])
            order = np.argsort((first[:, :, None] + second[:, None]).reshape(len(queries), -1), axis=1)
            reached = np.empty(order.shape)
            np.put_along_axis(reached, order, np.cumsum(counts[order], axis=1), axis=1)
            needed.append(np.take_along_axis(reached, cells[near], axis=1).ravel())
        return float(np.quantile(np.concatenate(needed), recall)) / len(sample)

    @staticmethod
    def visited(first: np.ndarray, second: np.ndarray, counts: np.ndarray, least: float) -> list[int]:
        """Cells by summed distance, from the nearest until they hold ``least`` entries."""
        rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
        a, b, width = np.sort(first).tolist(), np.sort(second).tolist(), len(second)
        heap, cells, held = [(a[0] + b[0], 0, 0)], [], 0
        while heap and held < least:
            _, i, j = heapq.heappop(heap)
            cells.append(rows[i] * width + columns[j])
            held += counts[cells[-1]]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return cells


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(entries: DataFrame, sample: int = SAMPLE, k: int = CENTROIDS, recall: float = RECALL, nearest: int = NEAREST) -> MultiIndex | None:
    """An index of ``entries`` (``id``, ``vector``) from at most ``sample`` of
    them, chosen by a hash of the vector; none if there are no entries."""
    rows = entries.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
    if not len(rows):
        return None
    size = rows.map(len).mode()[0]
    return MultiIndex(unit(np.stack(rows[rows.map(len) == size]).astype(np.float64)), k, recall, nearest)


def blocks_of_cells(counts: np.ndarray, rows_per_block: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every cell.  Neighbouring cells share
    a block up to its size, and a larger cell has several of its own."""
    first, parts, block, held = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64), 0, 0
    for cell, n in enumerate(counts.tolist()):
        if held and held + n > rows_per_block:
            block, held = block + 1, 0
        first[cell], parts[cell] = block, max(1, -(-n // rows_per_block))
        held += n
        if parts[cell] > 1:
            block, held = block + int(parts[cell]), 0
    return first, parts


def nearest_in_block(index: MultiIndex, entries: pd.DataFrame, k: int):
    """A search over a block's entries: pairs of queries and entries, those that can be among the ``k`` nearest."""
    # No query needs more than k of the equal vectors, and itself.
    entries = entries.assign(key=[v.tobytes() for v in entries["vector"]]).sort_values(["key", "id"])
    entries = entries[entries.groupby("key").cumcount() <= k]
    vectors, cells = unit(np.stack(entries["vector"])), entries["cell"].to_numpy(np.int64)
    ids, numbers = entries["id"].to_numpy(), entries["row"].to_numpy()

    def search(queries: pd.DataFrame) -> pd.DataFrame:
        asked = unit(np.stack(queries["vector"]))
        open_cells = np.zeros((len(queries), len(index.halves[0]) * len(index.halves[1])), bool)
        for i, visited in enumerate(queries["cells"]):
            open_cells[i, visited] = True
        near = np.flatnonzero(open_cells.any(axis=0)[cells])
        cosine = np.where(open_cells[:, cells[near]] & (queries["row"].to_numpy()[:, None] != numbers[near]), asked @ vectors[near].T, -2)
        least = np.partition(cosine, -k, axis=1)[:, -k] if len(near) > k else np.full(len(queries), -1.5)
        q, e = np.nonzero(cosine >= np.maximum(least, -1.5)[:, None] - 1e-9)
        # Summed pair by pair, so that equal vectors have equal scores in every block.
        score = (asked[q] * vectors[near[e]]).sum(axis=1)
        found = pd.DataFrame({"row": queries["row"].to_numpy()[q], "query_id": queries["id"].to_numpy()[q], "id": ids[near[e]], "score": score})
        return found.sort_values(["row", "score", "id"], ascending=[True, False, True]).groupby("row").head(k)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding",
                    centroids_per_half: int = CENTROIDS, recall: float = RECALL, rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` entries nearest to each row for which ``is_query`` holds, other
    than the row itself: ``query_id``, ``rank`` from 1, ``id`` and ``score``, the
    cosine.  Ties go to the smaller id."""
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    index = fit_index(rows, k=centroids_per_half, recall=recall, nearest=k)
    result = "row long, query_id long, id long, score double"
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=index.cells(unit(np.stack(batch["vector"]))))

    fitting = rows.filter(F.size("vector") == index.size)
    entries = written(fitting.mapInPandas(indexed, "id long, vector array<double>, is_query boolean, cell long").withColumn("row", F.monotonically_increasing_id()), "indexed-vectors")
    counts = np.zeros(len(index.halves[0]) * len(index.halves[1]), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most one row a cell
        counts[cell] = n
    # Enough blocks for every task, and none too large.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, parts = blocks_of_cells(counts, int(min(rows_per_block, max(1, counts.sum() // tasks))))
    places = spark.createDataFrame(pd.DataFrame({"cell": range(len(counts)), "first": first, "parts": parts}))

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES_AT_ONCE):
                queries = batch.iloc[at:at + QUERIES_AT_ONCE]
                out = []
                for row, id_, vector, a, b in zip(queries["row"], queries["id"], queries["vector"], *index.distances(unit(np.stack(queries["vector"])))) if len(queries) else ():
                    cells = np.sort([c for c in index.visited(a, b, counts, index.share * counts.sum()) if counts[c]])
                    blocks = np.repeat(first[cells], parts[cells]) + np.concatenate([np.arange(n) for n in parts[cells]])
                    out += [(block, row, id_, vector, np.repeat(cells, parts[cells])[blocks == block]) for block in np.unique(blocks)]
                yield pd.DataFrame(out, columns=["block", "row", "id", "vector", "cells"])

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks one after the other, each with its entries before its queries."""
        block, held, search = None, [], None
        for batch in batches:
            for (number, asking), part in batch.groupby(["block", "asking"]):
                if number != block:
                    block, held, search = number, [], None
                if not asking:
                    held.append(part)
                    continue
                if held and search is None:
                    search = nearest_in_block(index, pd.concat(held), k)
                for at in range(0, len(part) if search else 0, QUERIES_AT_ONCE):
                    yield search(part.iloc[at:at + QUERIES_AT_ONCE])

    placed = entries.join(F.broadcast(places), "cell").select((F.col("first") + F.pmod(F.xxhash64("row"), "parts")).alias("block"), "row", "id", "vector", "cell", F.lit(False).alias("asking"))
    queries = entries.filter("is_query").select("row", "id", "vector").mapInPandas(sent, "block long, row long, id long, vector array<double>, cells array<long>")
    together = placed.unionByName(queries.withColumn("asking", F.lit(True)), allowMissingColumns=True)
    found = together.repartition("block").sortWithinPartitions("block", "asking").mapInPandas(searched, result)
    # At most k rows of each block a query was sent to.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k)
    ranked = found.groupBy("row", "query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.id", (-F.col("col.far")).alias("score"))
