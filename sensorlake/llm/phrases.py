"""Removal of passages that recur anywhere in a corpus.

A word goes if some run of ``window`` words that covers it also starts at
another place, in the same document or another.  Three steps find these runs:

1. From every run, a short phrase is sampled by its content (the one with the
   smallest hash), so equal runs yield equal phrases.  Phrases seen once are
   dropped; the others are kept as bits of a filter of fixed size.
2. Documents are dealt into slices.  Each slice compiles the recurring phrases
   that it holds into an Aho-Corasick automaton and streams its documents
   through it.  Runs around an occurrence are candidates, and their hashes are
   counted over all slices: a count above one confirms a recurring passage.
3. Each slice gets back those of its hashes that recur, and removes the words.

Hashes have 64 bits.  A slice sends a hash at most twice, however often the
passage occurs in it, so a passage that very many documents share is no load.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 35
PHRASE = 8
# Size of the phrase filter; a fuller one lets more candidates through, and changes no result.
FILTER_BITS = 26
FILTER_PARTS = 6
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = max(n, 1 << 14)
        held = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64), dtype=np.uint64)])
        if size <= 1 << 20:
            _powers[base] = held
    return held[:n]


def word_hashes(text: str | None) -> tuple[list[bytes], np.ndarray]:
    words = (text or "").encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, from differences of one running sum."""
    if len(hashes) < n:
        return hashes[:0]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(FACTOR, len(hashes)), dtype=np.uint64)])
    runs = (total[n:] - total[:-n]) * powers(INVERSE, len(hashes) - n + 1)
    runs ^= runs >> np.uint64(32)
    return runs * np.uint64(0xD6E8FEB86659FD93)


def sampled(phrases: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Places of the phrases sampled from the runs of ``window`` words."""
    span = window - phrase + 1
    if len(phrases) < span:
        return np.zeros(0, np.int64)
    # Ordered by another hash, so that the sampled ones spread over all values.
    views = np.lib.stride_tricks.sliding_window_view(phrases * np.uint64(FACTOR), span)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def at_most_twice(hashes: np.ndarray) -> np.ndarray:
    """Sorted, with one copy of what occurs once and two of the rest."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([np.ones(min(2, len(hashes)), bool), hashes[2:] != hashes[:-2]])]


def recurring_of(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.unique(hashes[1:][hashes[1:] == hashes[:-1]])


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _parts(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Sorted hashes cut into equal ranges of values."""
    width = (1 << 64) // parts + 1
    cuts = np.searchsorted(hashes, np.array([width * i for i in range(1, parts)], np.uint64))
    for i, part in enumerate(np.split(hashes, cuts)):
        if len(part):
            yield i, part.tobytes()


def phrase_filter(texts: DataFrame, window: int, phrase: int) -> tuple[np.ndarray, int]:
    """Bits of the phrases that recur among the samples of column ``text``,
    and the bytes of all texts.  The filter's size is fixed."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, found = 0, []
            for text in batch["text"]:
                runs = run_hashes(word_hashes(text)[1], phrase)
                found.append(runs[sampled(runs, window, phrase)])
                size += len(text or "")
            rows = list(_parts(at_most_twice(np.concatenate(found)), 1 << FILTER_PARTS)) if found else []
            yield pd.DataFrame([(-1, size, b""), *((i, 0, b) for i, b in rows)], columns=["part", "size", "hashes"])

    def bits(rows: pd.DataFrame) -> pd.DataFrame:
        part, places = int(rows["part"].iloc[0]), np.zeros(0, np.int64)
        if part >= 0:
            found = recurring_of(np.frombuffer(b"".join(rows["hashes"]), np.uint64))
            places = np.unique(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return pd.DataFrame({"size": [int(rows["size"].sum())], "bits": [np.packbits(np.bincount(places - (part << (FILTER_BITS - FILTER_PARTS)), minlength=1 << (FILTER_BITS - FILTER_PARTS)) > 0).tobytes() if len(places) else b""], "part": [part]})

    found = texts.mapInPandas(sample, "part int, size long, hashes binary").groupBy("part").applyInPandas(bits, "size long, bits binary, part int").collect()
    whole = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    step = len(whole) >> FILTER_PARTS
    for row in found:
        if row.bits:
            whole[row.part * step:(row.part + 1) * step] = np.frombuffer(row.bits, np.uint8)
    return whole, sum(row.size for row in found)


def in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def candidate_runs(texts: pd.Series, bits: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Hashes of the runs of ``window`` words that hold a recurring phrase."""
    hashes = [h for h in (word_hashes(t)[1] for t in texts) if len(h) >= window]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    letters = [(h >> np.uint64(33)).astype(np.int64).tolist() for h in hashes]
    for h, word in zip(hashes, letters):
        runs = run_hashes(h, phrase)
        places = sampled(runs, window, phrase)
        for at in places[in_filter(runs[places], bits)].tolist():
            automaton.add_word(tuple(word[at:at + phrase]))
    if not len(automaton):
        return np.zeros(0, np.uint64)
    automaton.make_automaton()
    found = []
    for h, word in zip(hashes, letters):
        last = np.fromiter((end for end, _ in automaton.iter(tuple(word))), np.int64)
        if len(last):
            runs = run_hashes(h, window)
            edges = np.zeros(len(runs) + 1, np.int64)
            np.add.at(edges, np.clip(last - window + 1, 0, len(runs)), 1)
            np.add.at(edges, np.clip(last - phrase + 2, 0, len(runs)), -1)
            found.append(runs[np.cumsum(edges[:-1]) > 0])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def without_recurring(text: str | None, known: np.ndarray, window: int) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Number of words, how many go, the kept ones joined by spaces, and the
    removed spans in words."""
    words, hashes = word_hashes(text)
    hits = np.flatnonzero(among(run_hashes(hashes, window), known))
    if not len(hits):
        return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass"), []
    first = hits[np.diff(hits, prepend=-window - 1) > window]
    ends = np.append(hits[:-1][np.diff(hits) > window], hits[-1]) + window
    kept, at = [], 0
    for a, b in zip(first.tolist(), ends.tolist()):
        kept += words[at:a]
        at = b
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass"), list(zip(first.tolist(), ends.tolist()))


def remove_recurring(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``id``, ``n_words``, ``n_removed``, ``text`` (the kept words joined by
    one space) and ``removed`` (spans in words) of every document.

    Null and empty texts have no words; texts shorter than a window keep all.
    Rows that repeat a text of a window or more remove each other's words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bits, size = phrase_filter(rows.select("text"), window, phrase)
    shared = spark.sparkContext.broadcast(bits)
    slices, buckets = max(8, size // SLICE_BYTES), max(8, size // BUCKET_BYTES)
    dealt = (rows.withColumn("slice", F.pmod(F.xxhash64("id", "text"), F.lit(slices)).cast("int"))
             .repartition(max(8, slices // 3), "slice"))

    def candidates(part: pd.DataFrame) -> pd.DataFrame:
        hashes = at_most_twice(candidate_runs(part["text"], shared.value, window, phrase))
        found = pd.DataFrame(list(_parts(hashes, buckets)), columns=["bucket", "hashes"])
        return found.assign(slice=int(part["slice"].iloc[0]))

    def confirmed(rows: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(b, np.uint64) for b in rows["hashes"]]
        known = recurring_of(np.concatenate(held))
        return pd.DataFrame({"slice": rows["slice"], "hashes": [np.unique(h[among(h, known)]).tobytes() for h in held]})

    def removed(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        hashes = np.sort(np.frombuffer(b"".join(known["hashes"]), np.uint64))
        out = pd.DataFrame([without_recurring(t, hashes, window) for t in part["text"]], columns=["n_words", "n_removed", "text", "removed"])
        out.insert(0, "id", part["id"].to_numpy())
        out["removed"] = [[{"start": a, "end": b} for a, b in spans] for spans in out["removed"]]
        return out

    counted = (dealt.groupBy("slice").applyInPandas(candidates, "bucket int, hashes binary, slice int")
               .groupBy("bucket").applyInPandas(confirmed, "slice int, hashes binary"))
    id_type = rows.schema["id"].dataType.simpleString()
    return dealt.groupBy("slice").cogroup(counted.groupBy("slice")).applyInPandas(
        removed, f"id {id_type}, n_words long, n_removed long, text string, removed array<struct<start:int,end:int>>")
