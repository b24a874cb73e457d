"""Connected components of a graph given by its links: tasks contract slices of
the links, joins and grouped minima carry labels between slices.  No component
or link list is ever held by one task."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written

# Links that a task contracts at once: about 100 MB with the working arrays.
LINKS_PER_SLICE = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links that reaches a smaller one, and the smallest that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (above := root[root])).any():
            root = above
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _contracted(links: DataFrame, slices: int, per_slice: int) -> DataFrame:
    """Links that join the same nodes, each slice's own ones leading straight to its smallest."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= per_slice:
                yield joined(held)
                held, rows = [], 0
        if held:
            yield joined(held)

    def joined(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        return pd.DataFrame(dict(zip("ab", forest(rows["a"].to_numpy(np.int64), rows["b"].to_numpy(np.int64)))))

    return links.coalesce(slices).mapInPandas(contract, "a long, b long")


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour of a node (``larger``: the larger ones, else the
    node and its smaller ones) to the smallest node beside it."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(back) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    met = near.join(low, "a")
    if larger:
        out = met.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame, per_slice: int = LINKS_PER_SLICE) -> DataFrame:
    """``node`` and ``label``, the smallest node that it reaches, for every
    node of ``links`` (longs ``a`` and ``b``, not null) that has a smaller one.

    Each round contracts slices of the links, then joins the slices by star
    contraction; links that fit one slice need no join.  Rounds are written to
    the shared folder, so a lost executor costs one round at most.
    """
    links = written(links.select("a", "b").filter(F.col("a") != F.col("b")), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state, slices = found, ceil(found[0] / per_slice)
        links = written(_contracted(links, slices, per_slice), "links")
        if slices == 1:
            break
        links = written(_stars(written(_stars(links, True), "links"), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
