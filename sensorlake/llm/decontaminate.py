"""Benchmark questions in documents, re-parameterised ones included.

Texts become templates: numbers, capitalised names and units give way to typed
placeholders.  Windows of a template are hashed and joined with those of the
benchmark items.  Where windows meet, the words behind the placeholders are
compared: an item's number or name must stand for one and the same word
throughout the copy.  Windows that hold one which does not are met only if
they read the same.  Items most of whose windows are met are reported.

Windows of mostly placeholders say little, so these meet by their exact words
only, and an item shorter than a window is one window of exact words.  Scripts
without spaces are read character by character.  Null texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written
from .phrases import run_hashes

WINDOW = 5
SIMILARITY = 0.8
LEAST_PLAIN = 3
# Bits of the filter that spares the join most windows; its size is fixed.
FILTER_BITS = 24
KNOWN_WORDS = 500_000

NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
# Units that follow a number.
UNITS = set("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees volt volts watt watts kb mb gb""".split())
# Characters of scripts that put no spaces between words.
SPACELESS = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# A number and the unit written onto it.
GLUED = re.compile(rf"(\d)({'|'.join(sorted(UNITS, key=len, reverse=True))})\b")
EDGES = ".,;:!?\"'()[]{}«»“”‘’…"

PLAIN, NUMERIC, NAME, UNIT = range(4)
PLACEHOLDERS = np.array([xxhash.xxh3_64_intdigest(f"<{kind}>") for kind in range(4)], np.uint64)


class _Tokens(dict):
    """Hash of a word; the lowest two bits hold its kind."""

    def __missing__(self, word: str) -> int:
        core = word.strip(EDGES) or word
        kind = NUMERIC if NUMBER.fullmatch(core) else NAME if core[0].isupper() else UNIT if core in UNITS else PLAIN
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(core.encode("utf-8", "surrogatepass")) & ~3 | kind
        return found


_tokens = _Tokens()


def template(text: str | None) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text, their hashes, those of its template, and the words'
    kinds.  A unit counts as one only after a number."""
    text = GLUED.sub(r"\1 \2", text or "")
    words = (text if text.isascii() else SPACELESS.sub(r" \1 ", text)).split()
    found = np.fromiter(map(_tokens.__getitem__, words), np.uint64, len(words))
    kinds = (found & np.uint64(3)).astype(np.int8)
    after = np.zeros(len(words), bool)
    after[1:] = kinds[:-1] == NUMERIC
    kinds = np.where((kinds == UNIT) & ~after, PLAIN, kinds)
    exact = found | np.uint64(3)
    return words, exact, np.where(kinds == PLAIN, exact, PLACEHOLDERS[kinds]), kinds


def windows(text: str | None, window: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Words and their hashes, hashes of a text's windows, and which windows
    are telling; the others are hashed by their exact words."""
    words, exact, hashes, kinds = template(text)
    plain = np.concatenate([[0], np.cumsum(kinds == PLAIN)])
    telling = plain[window:] - plain[:-window] >= LEAST_PLAIN if len(words) >= window else np.zeros(0, bool)
    return words, exact, np.where(telling, run_hashes(hashes, window), run_hashes(exact, window)), telling


def first_of_each(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return at[np.unique(hashes[at], return_index=True)[1]]


def item_windows(items: DataFrame, window: int, similarity: float) -> DataFrame:
    """``item``, ``item_text`` (a hash), ``hash``, ``item_at``, ``telling``, ``item_words`` and
    ``size`` (in words) of all windows, and how many of them (``item_n``) and
    of the telling ones (``item_told``) the item has; 0 if these cover less
    than ``similarity`` of its words, as they then say little about the rest."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id_, key, text in zip(batch["id"], batch["key"], batch["text"]):
                words, exact, hashes, telling = windows(text, window)
                size = min(window, len(words))
                if 0 < size < window:
                    hashes, telling = run_hashes(exact, size), np.zeros(1, bool)
                covered = len(np.unique(np.flatnonzero(telling)[:, None] + np.arange(window)))
                told = int(telling.sum()) if covered >= similarity * len(words) else 0
                out += [(id_, key, h, at, t, " ".join([w.strip(EDGES) or w for w in words[at:at + size]]), size, len(hashes), told) for at, (h, t) in enumerate(zip(hashes.view(np.int64).tolist(), telling.tolist()))]
            yield pd.DataFrame(out, columns=["item", "item_text", "hash", "item_at", "telling", "item_words", "size", "item_n", "item_told"])

    return items.mapInPandas(cut, f"item {items.schema['id'].dataType.simpleString()}, item_text long, hash long, item_at int, telling boolean, item_words string, size int, item_n int, item_told int")


def known_windows(docs: DataFrame, window: int, known: np.ndarray, sizes: list[int]) -> DataFrame:
    """``id``, ``text_hash``, ``hash``, ``at`` and ``words`` of the windows in the filter
    ``known``, with those of exact words in the given smaller ``sizes``.  Of
    equal windows of exact words in a text, one is enough."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value

        def among(hashes: np.ndarray) -> np.ndarray:
            place = hashes >> np.uint64(64 - FILTER_BITS)
            return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0

        for batch in batches:
            out = []
            for id_, key, text in zip(batch["id"], batch["key"], batch["text"]):
                words, exact, hashes, telling = windows(text, window)
                met = among(hashes)
                found = [(hashes, np.concatenate([np.flatnonzero(met & telling), first_of_each(hashes, np.flatnonzero(met & ~telling))]), window)]
                for size in sizes:
                    runs = run_hashes(exact, size)
                    found.append((runs, first_of_each(runs, np.flatnonzero(among(runs))), size))
                for runs, places, size in found:
                    out += [(id_, key, h, at, " ".join([w.strip(EDGES) or w for w in words[at:at + size]])) for at, h in zip(places.tolist(), runs[places].view(np.int64).tolist())]
            yield pd.DataFrame(out, columns=["id", "text_hash", "hash", "at", "words"])

    return docs.mapInPandas(cut, f"id {docs.schema['id'].dataType.simpleString()}, text_hash long, hash long, at int, words string")


def steady(asked: list[str], given: list[str]) -> list[bool]:
    """Which windows of a copy are met: those that read the same, and those
    whose every word in ``asked`` stands for one word throughout the copy."""
    if asked == given:
        return [True] * len(asked)
    pairs = [list(zip(a.split(" "), b.split(" "))) for a, b in zip(asked, given)]
    stands: dict[str, set[str]] = {}
    for a, b in {p for window in pairs for p in window}:
        stands.setdefault(a, set()).add(b)
    return [x == y or all(len(stands[a]) == 1 for a, _ in window) for x, y, window in zip(asked, given, pairs)]


def find_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   window: int = WINDOW, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and item found in it: ``id``, ``item``,
    ``text_hash`` of the document, ``share`` of the item's windows that are met (of all or, where they cover
    the item, of the telling ones, whichever is larger), and ``changed``, whether numbers, names or
    units differ.  Rows that share an id, or have none, are told apart by
    their texts."""
    keyed = lambda rows, id_, text: rows.select(F.col(id_).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    asked = written(item_windows(keyed(items, item_col, item_text_col), window, similarity), "benchmark-windows")
    sizes = sorted(r["size"] for r in asked.filter(F.col("size") < window).select("size").distinct().collect())
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    place = asked.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("place"))
    parts = place.groupBy(F.expr("shiftright(place, 3)").alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(place % 8 as int)))").alias("bits"))
    for row in parts.toLocalIterator():
        bits[row.byte] = row.bits
    met = known_windows(keyed(docs, id_col, text_col), window, bits, sizes).join(asked, "hash")
    # Windows of one copy lie at one distance from the item's, so a copy has no more of them than the item.  Exact words are met anywhere.
    item = ["id", "text_hash", "item", "item_text", "item_n", "item_told"]
    copies = met.groupBy(*item, F.when(F.col("telling"), F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_list(F.struct("item_at", "item_words", "words")).alias("met"))

    @F.pandas_udf("array<int>")
    def places(at: pd.Series, asked: pd.Series, given: pd.Series) -> pd.Series:
        return pd.Series([[int(i) for i, ok in zip(x, steady(list(a), list(b))) if ok] for x, a, b in zip(at, asked, given)], dtype=object)

    copies = copies.select(*item, F.col("shift").isNotNull().alias("telling"), places("met.item_at", "met.item_words", "met.words").alias("places"), (F.col("met.item_words") != F.col("met.words")).alias("changed"))
    count = lambda of: F.size(F.array_distinct(F.flatten(F.collect_list(F.when(of, F.col("places"))))))
    found = copies.filter(F.size("places") > 0).groupBy(*item).agg(count(F.col("telling")).alias("told"), count(~F.col("telling")).alias("exact"), F.max("changed").alias("changed"))
    share = F.greatest(F.try_divide("told", "item_told"), (F.col("told") + F.col("exact")) / F.col("item_n"))
    return found.filter(share >= similarity).select("id", "text_hash", "item", share.alias("share"), "changed")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark(docs, items, id_col, text_col).select(F.col("id").alias("_found"), F.col("text_hash").alias("_text")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["_found"]) & (F.xxhash64(docs[text_col]) == found["_text"]), "left_anti")
