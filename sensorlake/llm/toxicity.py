"""Toxicity of texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the terms that tell the two labels
apart.  A text's nearest examples are found exactly, by cosine: an inverted
index keeps its postings in blocks of examples with each block's largest
weight, which bounds the similarity of all examples in the block, and blocks
are scored from the highest bound down until none can change the result.  The
neighbours vote with their similarity, and the votes are calibrated on the
examples themselves, each judged by the others.

The examples are a bounded sample of the labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written
from .phrases import run_hashes, word_hashes
from .samples import labelled_sample

EXAMPLES = 6000
NEIGHBOURS = 15
BLOCK = 64
# A term is kept if it occurs in so many examples, and if its counts under the two labels differ by so much (chi-squared).
LEAST_EXAMPLES = 8
LEAST_CHI2 = 30.0
TERMS = 20_000
KNOWN_WORDS = 400_000
EDGES = ".,;:!?\"'()[]{}<>|*#%&$~_-«»“”‘’…/\\"


def term(word: str) -> str:
    return word.strip(EDGES).lower()


def sketch(text: Column) -> Column:
    """The smallest hash of a text's three-word runs, mostly the same for near copies."""
    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        runs = (run_hashes(word_hashes(t)[1], 3) for t in texts)
        return pd.Series([int(r.min().view(np.int64)) if len(r) else xxhash.xxh3_64_intdigest(t or "") >> 1 for r, t in zip(runs, texts)], dtype="int64")

    return smallest(text)


def telling_terms(sample: DataFrame, label_col: str = "label") -> list[tuple[str, int]]:
    """Terms whose presence depends on the label, and in how many examples
    they occur.  Counts are summed by Spark; at most ``TERMS`` come back."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {label: Counter(t for text in rows["text"] for t in {term(w) for w in set(text.split())} if t) for label, rows in batch.groupby("label")}
            yield pd.DataFrame([(t, n, n * label) for label, c in seen.items() for t, n in c.items()], columns=["term", "n", "ones"])

    rows = sample.select("text", F.col(label_col).cast("int").alias("label"))
    total, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = rows.mapInPandas(count, "term string, n long, ones long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    n, expected = F.col("n"), F.col("n") * (ones / max(1, total))
    spread = expected * (1 - ones / max(1, total)) * (total - n + 1) / max(1, total)
    chi2 = (F.col("ones") - expected) ** 2 / F.greatest(spread, F.lit(1e-9))
    kept = counts.filter(n >= LEAST_EXAMPLES).withColumn("chi2", chi2).filter(F.col("chi2") >= LEAST_CHI2).orderBy(F.desc("chi2"), "term").limit(TERMS)
    return sorted((r.term, r.n) for r in kept.collect())


class Vectors:
    """Unit TF-IDF vectors of texts over fixed terms."""

    def __init__(self, terms: list[tuple[str, int]], examples: int):
        self.places = {t: i for i, (t, _) in enumerate(terms)}
        self.idf = np.array([np.log((1 + examples) / (1 + n)) + 1 for _, n in terms], np.float64)
        self.words: dict[str, int] = {}

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers in ascending order and their weights."""
        known, found = self.words, {}
        for word, n in Counter((text or "").split()).items():
            at = known.get(word)
            if at is None:
                if len(known) > KNOWN_WORDS:
                    known.clear()
                at = known[word] = self.places.get(term(word), -1)
            if at >= 0:
                found[at] = found.get(at, 0) + n
        at = np.array(sorted(found), np.int64)
        weight = (1 + np.log(np.array([found[i] for i in at.tolist()], np.float64))) * self.idf[at]
        return at, weight / np.sqrt((weight**2).sum()) if len(at) else weight


class BlockMaxIndex:
    """Postings by term and block of examples, with the largest weight of each
    block.  Examples that share their first terms lie together."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int, block: int = BLOCK):
        self.block, self.size = block, len(vectors)
        self.order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0].tolist(), i))
        rows = np.repeat(np.arange(self.size), [len(vectors[i][0]) for i in self.order])
        cols = np.concatenate([vectors[i][0] for i in self.order] or [np.zeros(0, np.int64)])
        weights = np.concatenate([vectors[i][1] for i in self.order] or [np.zeros(0)])
        by_term = np.lexsort((rows, cols))
        self.rows, self.weights, cols = rows[by_term], weights[by_term], cols[by_term]
        blocks = self.rows // block
        # Starts of each (term, block) run of postings.
        self.runs = np.flatnonzero(np.concatenate([[len(cols) > 0], (cols[1:] != cols[:-1]) | (blocks[1:] != blocks[:-1])])) if len(cols) else np.zeros(0, np.int64)
        self.run_ends = np.append(self.runs[1:], len(cols))
        self.run_block = blocks[self.runs]
        self.run_max = np.maximum.reduceat(self.weights, self.runs) if len(self.runs) else self.weights
        self.first_run = np.searchsorted(cols[self.runs], np.arange(terms + 1))

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` examples most like a vector, ties
        by place in the index; none that share no term.  ``without`` leaves
        one example out."""
        runs = [np.arange(self.first_run[t], self.first_run[t + 1]) for t in at.tolist()]
        if not runs:
            return np.zeros(0, np.int64), np.zeros(0)
        query = np.repeat(weight, [len(r) for r in runs])
        runs = np.concatenate(runs)
        blocks, where = np.unique(self.run_block[runs], return_inverse=True)
        bound = np.bincount(where, self.run_max[runs] * query, minlength=len(blocks))
        best_at, best = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bound, kind="stable")
        rank = np.empty(len(blocks), np.int64)
        rank[order] = np.arange(len(blocks))
        by_rank = np.argsort(rank[where], kind="stable")
        runs, query, ranks = runs[by_rank], query[by_rank], rank[where][by_rank]
        step, done = 4, 0
        while done < len(blocks) and (len(best) < k or bound[order[done]] >= best[-1] - 1e-12):
            a, b = np.searchsorted(ranks, [done, done + step])
            n = self.run_ends[runs[a:b]] - self.runs[runs[a:b]]
            take = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.runs[runs[a:b]], n)
            rows, sums = np.unique(self.rows[take], return_inverse=True)
            cosine = np.bincount(sums, self.weights[take] * np.repeat(query[a:b], n))
            fresh = np.array([self.order[i] for i in rows.tolist()]) != without if without >= 0 else np.ones(len(rows), bool)
            best_at, best = np.concatenate([best_at, rows[fresh]]), np.concatenate([best, cosine[fresh]])
            top = np.lexsort((best_at, -np.round(best, 12)))[:k]
            best_at, best = best_at[top], best[top]
            done, step = done + step, step * 2
        return np.array([self.order[i] for i in best_at.tolist()], np.int64), best


class ToxicityModel:
    """Labelled examples, their index and the calibration of the votes."""

    def __init__(self, terms: list[tuple[str, int]], ids: list, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS):
        self.vectors, self.ids, self.labels, self.k = Vectors(terms, len(ids)), ids, labels, k
        self.index = BlockMaxIndex(vectors, len(terms))
        empty = np.array([not len(v[0]) for v in vectors], bool)
        # Texts without any telling term are as toxic as such examples.
        self.plain = float((labels[empty].sum() + 0.5) / (empty.sum() + 1)) if len(labels) else 0.5
        votes = np.array([self.vote(*self.index.nearest(*v, k, i)) for i, v in enumerate(vectors) if len(v[0])])
        self.steps, self.levels = calibration(votes, labels[~empty])

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        return float((cosine * self.labels[near]).sum() / cosine.sum()) if len(near) else self.plain

    def score(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        at, weight = self.vectors.of(text)
        if not len(at):
            return self.plain, np.zeros(0, np.int64), np.zeros(0)
        near, cosine = self.index.nearest(at, weight, self.k)
        return float(np.interp(self.vote(near, cosine), self.steps, self.levels)), near, cosine


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising curve from votes to the share of label 1 (isotonic regression
    of twenty equal groups)."""
    if len(votes) < 20:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for part in np.array_split(order, 20):
        pools.append([votes[part].mean(), labels[part].sum() + 0.01, len(part) + 0.02])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            v, ones, n = pools.pop()
            u, more, m = pools.pop()
            pools.append([(u * m + v * n) / (m + n), ones + more, n + m])
    if pools[0][0] > 0:
        pools.insert(0, [0.0, 0.0, 1.0])  # no neighbour of label 1
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label", examples: int = EXAMPLES) -> ToxicityModel:
    """A model of at most ``examples`` labelled documents (label 0 or 1).
    Their sparse vectors, not their texts, reach the driver."""
    marked = labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    # Copies of one example would make its rare words look telling.
    sample = written(labelled_sample(docs, marked, examples, id_col, text_col).withColumn("sketch", sketch(F.col("text"))).groupBy("sketch", "label").agg(F.min(F.struct("id", "text")).alias("row")).select("label", "row.*"), "examples")
    terms = telling_terms(sample)
    n = sample.count()

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space = Vectors(terms, n)
        for batch in batches:
            found = [space.of(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "at": [a.tobytes() for a, _ in found], "weight": [w.tobytes() for _, w in found]})

    id_type = sample.schema["id"].dataType.simpleString()
    rows = sorted(sample.select("id", "text", "label").mapInPandas(vectors, f"id {id_type}, label int, at binary, weight binary").collect(), key=lambda r: (r.id, r.at, r.weight))
    return ToxicityModel(terms, [r.id for r in rows], np.array([r.label for r in rows], np.float64), [(np.frombuffer(r.at, np.int64), np.frombuffer(r.weight, np.float64)) for r in rows])


def toxicity(text: Column, model: ToxicityModel, evidence: int = 3) -> Column:
    """``score`` (0 to 1) of a text and the ids of the ``evidence`` examples
    nearest to it, none if it has no telling term."""
    @F.pandas_udf("score double, evidence array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [model.score(t) for t in texts]
        return pd.DataFrame({"score": [s for s, _, _ in found], "evidence": [[str(model.ids[i]) for i in near[:evidence].tolist()] for _, near, _ in found]})

    return scored(text)
