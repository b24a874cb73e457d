"""Near-duplicates by SimHash: fingerprints within a few differing bits.

A fingerprint is embedded as the bit counts of its two-bit segments.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so linked fingerprints are close in a grid of counts.  The grid's axes
are split into twice as many blocks as bits may differ: two close points agree
on half of them, whichever these are, and meet in that cell.  Points that
share a cell are compared by the bound and then exactly.

Equal fingerprints are one point.  A cell links its points by a spanning
forest, not by all pairs, and a large cell is shared out by pairs of slices,
so any number of copies is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written
from .components import components

HASH_SEED = 42
# Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 15
# Points of one cell in one slice; two slices are compared at a time.
POINTS_PER_SLICE = 8192
LOW_BITS = 0x5555555555555555


def fingerprint_of(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of a text: a bit is set if it is in over
    half the hashes of the text's shingles.  Zero if there are no words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return prints(text)


def embedded(print_: Column) -> Column:
    """Bit counts of the two-bit segments, each written with its ones first,
    so that the Manhattan distance of two embeddings is the number of bits in
    which they differ."""
    odd = F.shiftrightunsigned(print_, 1)
    either, both = print_.bitwiseOR(odd).bitwiseAND(F.lit(LOW_BITS)), print_.bitwiseAND(odd).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def cell_masks(distance: int) -> list[int]:
    """Masks over the embedding, one for each choice of half the axis blocks."""
    blocks = np.array_split(np.arange(32), 2 * distance) if distance else [np.arange(32)]
    masks = [sum(3 << (2 * int(i)) for i in b) for b in blocks]
    chosen = [sum(c) for c in combinations(masks, max(1, distance))]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in chosen]


def spanning_links(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same points as all pairs within ``distance`` do:
    each point is reached once, from a point already reached."""
    spread = lambda x: (x | x >> np.uint64(1)) & np.uint64(LOW_BITS) | ((x & x >> np.uint64(1)) & np.uint64(LOW_BITS)) << np.uint64(1)
    rest, a, b = np.unique(points), [], []
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            one, front = front[0], front[1:]
            close = np.bitwise_count(spread(rest) ^ spread(one)) <= distance
            close[close] = np.bitwise_count(rest[close] ^ one) <= distance
            if close.any():
                a.append(np.full(close.sum(), one))
                b.append(rest[close])
                front, rest = np.concatenate([front, rest[close]]), rest[~close]
    return (np.concatenate(a), np.concatenate(b)) if a else (points[:0], points[:0])


def fingerprint_links(prints: DataFrame, distance: int = 3, per_slice: int = POINTS_PER_SLICE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``print`` just as
    all pairs with at most ``distance`` differing bits would."""
    masks = F.array(*[F.struct(F.lit(i).alias("axes"), F.lit(m).alias("mask")) for i, m in enumerate(cell_masks(distance))])
    cells = (prints.select("print").distinct().select("print", embedded(F.col("print")).alias("point"), F.explode(masks).alias("m"))
             .select("print", "m.axes", F.col("point").bitwiseAND(F.col("m.mask")).alias("cell")))
    full = cells.groupBy("axes", "cell").count().filter("count > 1").withColumn("slices", F.ceil(F.col("count") / per_slice).cast("int"))
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    # A slice meets every other one; with one slice it meets itself.
    others = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("slices") - 1)))
    met = (cells.join(full, ["axes", "cell"]).withColumn("own", own).withColumn("other", others)
           .filter((F.col("slices") == 1) | (F.col("own") != F.col("other")))
           .select("axes", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print"))
    keys = ["axes", "cell", "i", "j"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            ends = np.flatnonzero((held[keys].values[1:] != held[keys].values[:-1]).any(axis=1)) + 1
            if len(ends):
                yield from groups(held.iloc[:ends[-1]], ends)
                held = held.iloc[ends[-1]:]
        if held is not None and len(held):
            yield from groups(held, np.array([len(held)]))

    def groups(rows: pd.DataFrame, ends: np.ndarray) -> Iterator[pd.DataFrame]:
        values = rows["print"].to_numpy(np.int64).view(np.uint64)
        sizes = np.diff(ends, prepend=0)
        two = ends[sizes == 2]
        x, y = values[two - 2], values[two - 1]
        close = np.bitwise_count(x ^ y) <= distance
        found = [(x[close], y[close])] + [spanning_links(values[e - n:e], distance) for e, n in zip(ends[sizes > 2], sizes[sizes > 2])]
        a, b = (np.concatenate(s) for s in zip(*found))
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Cells are independent: any partition that keeps one together will do.
    dealt = met.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return dealt.mapInPandas(link, "a long, b long").distinct()


def grouped(prints: DataFrame, first: Column, distance: int) -> DataFrame:
    """``print``, ``label`` of its group, and ``low``, the smallest ``first``
    among the rows of ``prints`` with this fingerprint."""
    points = prints.groupBy("print").agg(F.min(first).alias("low"))
    labels = components(fingerprint_links(prints, distance)).withColumnRenamed("node", "print")
    return points.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``id``, ``print`` and ``component_id``: the smallest id among all
    documents reachable over links of at most ``distance`` differing bits.

    Empty and null texts have fingerprint zero and are linked like any other.
    Rows without an id are grouped too, but never name a group.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("print")), "simhash-prints")
    placed = grouped(prints, F.col("id"), distance)
    names = placed.groupBy("label").agg(F.min("low").alias("component_id"))
    named = written(placed.join(names, "label").select("print", "component_id"), "simhash-groups")
    return prints.join(named, "print").select("id", "print", "component_id")


def hex_digits(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.
    Rows without an id come last; rows that share an id are told apart by
    their texts, and of rows equal in both one stays."""
    text = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    rows = docs.withColumn(text, F.xxhash64(text_col))
    prints = written(rows.select(F.col(id_col).alias("id"), F.col(text).alias("text"), fingerprint(F.col(text_col), words).alias("print")), "simhash-prints")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text")
    kept = grouped(prints, first, distance).groupBy("label").agg(F.min("low").alias("_kept")).select("_kept")
    on = rows[id_col].eqNullSafe(kept["_kept"]["id"]) & (rows[text] == kept["_kept"]["text"])
    return rows.join(kept, on, "left_semi").dropDuplicates([id_col, text]).drop(text)
