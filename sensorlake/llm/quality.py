"""Quality of documents by ordinal regression on graded ratings.

One weight per hashed text feature is shared by all grades, and ordered
thresholds part the grades: the log-odds that a document exceeds grade ``k``
are its score less the ``k``-th threshold.  A document gets its expected grade
and the probability to reach a grade, by which documents are selected.

Features are a text's words, the words' shapes (runs of letters, digits and
signs) and how much it repeats itself; all are shares, so length does not
matter.  The model is fitted on a bounded sample of rated documents.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample

BUCKETS = 1 << 15
SAMPLE = 4000
STEPS = 120
KNOWN_WORDS = 400_000

SHAPES = [(re.compile(r"[^\W\d_a-zà-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "0")]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


class _Features(dict):
    """Buckets of a word and of its shape, packed in one number."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = bucket("word " + word.lower()) << 32 | bucket("shape " + shape[:12])
        return found


_features = _Features()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's features; an empty text has one feature."""
    words = (text or "").split()
    if not words:
        return np.array([bucket("empty")]), np.ones(1, np.float32)
    counts = Counter(words)
    packed = np.fromiter(map(_features.__getitem__, counts), np.int64, len(counts))
    share = np.fromiter(counts.values(), np.float32, len(counts)) / len(words)
    repeats = sum(map(eq, words, words[1:])) / len(words)
    variety = len(counts) / len(words) * min(1.0, len(words) / 50) + max(0.0, 1 - len(words) / 50)
    more = [bucket(f"repeats {int(20 * repeats)}"), bucket(f"variety {int(10 * variety)}")]
    return np.concatenate([packed >> 32, packed & 0xFFFFFFFF, more]), np.concatenate([share, share, np.full(2, 0.3, np.float32)])


@dataclass
class GradeModel:
    """Weights and thresholds; grades count from 0 to the number of thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probabilities to exceed each grade but the highest."""
        at, value = features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[at] @ value, -40, 40)))


def fit(at: np.ndarray, value: np.ndarray, row: np.ndarray, grade: np.ndarray, steps: int = STEPS, shrink: float = 1e-5) -> GradeModel:
    """Maximum likelihood of the graded rows by Adam.  ``at``, ``value`` and
    ``row`` list the features of all rows.  Thresholds keep their order."""
    n, top = len(grade), max(1, int(grade.max(initial=1)))
    over = grade[:, None] > np.arange(top)
    rates = np.clip(over.mean(axis=0), 0.01, 0.99) if n else np.full(top, 0.5)
    first = -np.log(rates / (1 - rates))
    theta = np.concatenate([np.zeros(BUCKETS), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    cuts = lambda t: np.cumsum(np.concatenate([t[BUCKETS:BUCKETS + 1], np.exp(t[BUCKETS + 1:])]))
    for step in range(1, (steps if n else 0) + 1):
        score = np.bincount(row, theta[at] * value, minlength=n)
        odds = lambda k: 1 / (1 + np.exp(np.clip(k - score, -40, 40)))
        tails = np.column_stack([np.ones(n), *map(odds, cuts(theta)), np.zeros(n)])
        # Probability of the row's own grade is the difference of two tails.
        high, low = tails[np.arange(n), grade], tails[np.arange(n), grade + 1]
        slope_high, slope_low, own = high * (1 - high), low * (1 - low), np.maximum(high - low, 1e-9)
        d_score = (slope_high - slope_low) / own / n
        d_cut = np.array([(np.where(grade == k, slope_low / own, 0) - np.where(grade == k + 1, slope_high / own, 0)).sum() / n for k in range(top)])
        d_cuts = d_cut[::-1].cumsum()[::-1]
        gradient = np.concatenate([np.bincount(at, d_score[row] * value, minlength=BUCKETS), d_cuts[:1], d_cuts[1:] * np.exp(theta[BUCKETS + 1:])])
        gradient[:BUCKETS] -= shrink * theta[:BUCKETS]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return GradeModel(theta[:BUCKETS].astype(np.float32), cuts(theta))


def fit_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", sample: int = SAMPLE) -> GradeModel:
    """A model of the ratings (whole numbers from 0) of at most ``sample``
    documents; their hashed features, not texts, reach the driver."""
    rated = ratings.filter(F.col(grade_col).isNotNull()).select(id_col, F.col(grade_col).cast("int").alias("grade"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype(str), "grade": batch["grade"], "at": [a.astype("<i4").tobytes() for a, _ in found], "value": [v.astype("<f4").tobytes() for _, v in found]})

    rows = labelled_sample(docs, rated, sample, id_col, text_col).mapInPandas(extract, "id string, grade int, at binary, value binary").collect()
    rows.sort(key=lambda r: (r.id, r.at))
    sizes = [len(r.at) // 4 for r in rows]
    return fit(np.frombuffer(b"".join(r.at for r in rows), "<i4"), np.frombuffer(b"".join(r.value for r in rows), "<f4"),
               np.repeat(np.arange(len(rows)), sizes), np.array([r.grade for r in rows], np.int64))


def graded(text: Column, model: GradeModel, reach: int = 1) -> Column:
    """``expected`` grade of a text and the probability ``tail`` that its
    grade is ``reach`` or higher."""
    @F.pandas_udf("expected double, tail double")
    def grades(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(t) for t in texts]
        return pd.DataFrame({"expected": [float(a.sum()) for a in above], "tail": [float(a[reach - 1]) for a in above]})

    return grades(text)


def keep_good(docs: DataFrame, model: GradeModel, text_col: str = "text", reach: int = 1, least: float = 0.5) -> DataFrame:
    """The rows whose text reaches grade ``reach`` with a probability of
    ``least`` or more, unchanged."""
    return docs.filter(graded(F.col(text_col), model, reach)["tail"] >= least)
