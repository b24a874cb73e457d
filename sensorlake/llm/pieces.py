"""SentencePiece encoding and decoding with a suffix array.

No piece of a byte-pair model reaches back over a space, so texts fall apart
into words with their leading spaces.  Words fall apart further between two
characters that no piece holds side by side, as a letter and a comma.  Each
distinct word and each distinct part is encoded once.
The parts of a batch that are new are concatenated and indexed by a suffix
array, cut off at the longest piece.  Binary search finds the range of
suffixes that begin with each piece of the vocabulary: all its occurrences.
These are the edges of one lattice.  Sorted by where they end, they are
relaxed from left to right: at each place exactly one edge continues the
encoding of what comes before it, the one whose piece byte-pair merging would
leave next to the piece before (merges across the border would come later than
those within).  The ids equal those of the SentencePiece library.

Characters outside the vocabulary become byte pieces.  Runs of spaces, whose
merges come last and all rank alike, are looked up by their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .recent import RecentWords

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
DOCS_AT_ONCE = 512
CHARS_PER_INDEX = 400_000
LATEST = 1 << 30


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PieceModel:
    """The pieces of a byte-pair SentencePiece model and how each is merged."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in range(size)]
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.raw = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if s else p.replace(SPACE, " ").encode() for i, (p, s) in enumerate(zip(self.pieces, special))]
        plain = [i for i in range(size) if not special[i]]
        order = sorted(plain, key=lambda i: (-sp.get_score(i), i))
        self.rank = np.full(size + 1, -1, np.int64)
        self.left, self.right = np.arange(size + 1), np.arange(size + 1)
        ranks = {self.pieces[i]: n for n, i in enumerate(order) if len(self.pieces[i]) > 1}
        ids = {self.pieces[i]: i for i in plain}
        self.edges, pairs = [], []
        for i in plain:
            piece = self.pieces[i]
            if len(piece) == 1:
                self.edges.append(i)
            elif set(piece) != {SPACE} and (split := self._last_merge(piece, ranks)):
                self.edges.append(i)
                self.rank[i] = ranks[piece]
                self.left[i], self.right[i] = ids[split[0]], ids[split[1]]
                pairs.append((self.left[i] << 32 | self.right[i], ranks[piece]))
        self.pairs, self.pair_ranks = (np.array(x, np.int64) for x in zip(*sorted(pairs)))
        self.unknown, self.space = size, ids.get(SPACE, -1)
        self.longest = max(len(self.pieces[i]) for i in self.edges)
        self.sizes = np.array([len(p) for p in self.pieces] + [1], np.int64)
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for i in plain for a, b in zip(self.pieces[i], self.pieces[i][1:])] + [ord(SPACE) << 32 | ord(SPACE)])
        self._spell_pieces()
        self.known = RecentWords(self.joined)
        self.parts = RecentWords(self.worked_out)
        self.runs: dict[int, list[int]] = {}

    def _spell_pieces(self) -> None:
        """The first and last string that begins with each piece, in letters
        numbered from 1."""
        self.alphabet = np.unique([ord(c) for i in self.edges for c in self.pieces[i]])
        self.letter = f">u{2 if len(self.alphabet) < 65535 else 4}"
        width = np.dtype(self.letter).itemsize
        self.suffix = f"S{width * self.longest}"
        spelled = [self.letters(code_points(self.pieces[i])).tobytes() for i in self.edges]
        self.lowest = np.array(spelled, self.suffix)
        self.highest = np.array([w.ljust(width * self.longest, b"\xff") for w in spelled], self.suffix)
        self.edges = np.array(self.edges, np.int64)

    def letters(self, text: np.ndarray) -> np.ndarray:
        """Numbers of the characters of ``text``; 0 for those in no piece."""
        at = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == text, at + 1, 0).astype(self.letter)

    @staticmethod
    def _last_merge(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], LATEST))
            if parts[best] + parts[best + 1] not in ranks:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return None

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece ``a`` before piece ``b``.  Merges are
        undone from the last one backwards; at each stage the parts that face
        each other must not have merged before the part just undone."""
        a, b = a.copy(), b.copy()
        fine, left = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), LATEST)
        while len(left):
            x, y = a[left], b[left]
            key = x << 32 | y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crossing = (self.pairs[at] == key) & (self.pair_ranks[at] < limit[left])
            fine[left[crossing]] = False
            rx, ry = self.rank[x], self.rank[y]
            undo_a = rx > ry
            limit[left] = np.where(undo_a, rx, ry + 1)  # of equal merges the left one comes first
            a[left], b[left] = np.where(undo_a, self.right[x], x), np.where(undo_a, y, self.left[y])
            left = left[~crossing & ((rx >= 0) | (ry >= 0))]
        return fine

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence in ``text`` (code points; 0
        parts the words), by binary search in its suffix array."""
        letters = self.letters(np.concatenate([text, np.zeros(self.longest, text.dtype)]))
        views = np.lib.stride_tricks.sliding_window_view(letters, self.longest)[:len(text)]
        suffixes = np.ascontiguousarray(views).view(self.suffix).ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.lowest)
        n = np.searchsorted(suffixes, self.highest, side="right") - low
        take = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return order[take], np.repeat(self.edges, n)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word, all relaxed together."""
        text = code_points("\0".join(words) + "\0")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(lengths + 1) - lengths - 1
        within = np.arange(len(text)) - np.repeat(begin, lengths + 1)
        inside = within < np.repeat(lengths, lengths + 1)  # a word may hold the separator's code itself
        start, piece = self.occurrences(text)
        sizes = self.sizes
        covered = np.zeros(len(text), bool)
        covered[start[sizes[piece] == 1]] = True
        odd = np.flatnonzero(inside & ~covered)
        start, piece = np.concatenate([start, odd]), np.concatenate([piece, np.full(len(odd), self.unknown)])
        end = start + sizes[piece]
        ends_at = within[end - 1].astype(np.min_scalar_type(lengths.max()))  # small numbers sort faster
        by_end = np.argsort(ends_at, kind="stable")
        start, piece, end = start[by_end], piece[by_end], end[by_end]
        steps = np.concatenate([[0], np.cumsum(np.bincount(ends_at, minlength=lengths.max()))])
        last = np.full(len(text) + 1, -1, np.int64)  # the piece that ends before each place
        for a, b in zip(steps[:-1], steps[1:]):
            s, p, e = start[a:b], piece[a:b], end[a:b]
            first = within[s] == 0
            good = first.copy()
            rest = np.flatnonzero(~first)
            rest = rest[last[s[rest]] >= 0]
            good[rest] = self.stay_apart(last[s[rest]], p[rest])
            last[e[good]] = p[good]
        at, live, found = begin + lengths, np.arange(len(words)), []
        while len(live):
            p = last[at[live]]
            found.append((live, p, at[live] - sizes[p]))
            at[live] -= sizes[p]
            live = live[at[live] > begin[live]]
        word, ids, places = (np.concatenate(x) for x in zip(*found))
        placed = np.full(len(text), -1, "<i4")
        placed[places] = ids
        data = placed[placed >= 0].tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        unclear = np.bincount(word[ids == self.unknown], minlength=len(words)) > 0
        for w, a, b, odd in zip(words, [0, *ends.tolist()], ends.tolist(), unclear.tolist()):
            yield self._spelled(np.frombuffer(data[a:b], "<i4").tolist(), w) if odd or SPACE * 2 in w else data[a:b]

    def _spelled(self, ids: list[int], word: str) -> bytes:
        """``ids`` with bytes for unknown characters and whole runs of spaces."""
        out, at, spaces = [], 0, 0
        for i in [*ids, None]:
            if i == self.space:
                spaces += 1
                at += 1
                continue
            if spaces:
                if spaces not in self.runs:
                    self.runs[spaces] = self.library.encode(" " * (spaces - 1)) if spaces > 1 else [self.space]
                out += self.runs[spaces]
                spaces = 0
            if i == self.unknown:
                out += [self.bytes[b] for b in word[at].encode("utf-8", "surrogatepass")]
                at += 1
            elif i is not None:
                out.append(i)
                at += len(self.pieces[i])
        return np.array(out, "<i4").tobytes()

    def units(self, text: str) -> list[str]:
        """The words of ``text``, each without the first space before it."""
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return [unit[1:] for unit in UNITS.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")

    def joined(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words, from those of the parts that no piece reaches across."""
        if not units:
            return
        whole = SPACE + SPACE.join(units)
        text = code_points(whole).astype(np.int64)
        pairs = text[:-1] << 32 | text[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        apart = np.concatenate([self.neighbours[at] != pairs, [True]])
        ends = np.cumsum(np.fromiter(map(len, units), np.int64, len(units)) + 1)
        apart[ends - 1] = True
        cuts = np.flatnonzero(apart) + 1
        parts = [whole[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]
        self.parts.learn([parts])
        ids = list(map(self.parts.__getitem__, parts))
        last = (np.searchsorted(cuts, ends) + 1).tolist()
        yield from ((unit, b"".join(ids[a:b])) for unit, a, b in zip(units, [0, *last], last))

    def worked_out(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words, indexed together up to a number of characters."""
        group, size = [], 0
        for unit in [*sorted(units, key=len), None]:  # words of like length are relaxed in as many steps
            if group and (unit is None or size + len(unit) > CHARS_PER_INDEX):
                yield from zip(group, self.encode_words(group))
                group, size = [], 0
            if unit is not None:
                group.append(unit)
                size += len(unit) + 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        units = [self.units(t) for t in texts]
        self.known.learn(units)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in units]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The model of a file, kept for the later tasks of a worker."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids``, ``n_ids`` and ``restored`` (decoding gives back the
    text) of every document.  Null and empty texts have no ids.  ``model`` is
    a file that every executor can read."""
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[at:at + DOCS_AT_ONCE]
                texts = [t or "" for t in part["text"]]
                ids = pieces.encode(texts)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "ids": ids, "n_ids": [len(x) for x in ids], "restored": [pieces.decode(x) == t for x, t in zip(ids, texts)]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, n_ids long, restored boolean")


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``id`` and ``text`` of rows of ids; null ids give an empty text."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": ["" if x is None else pieces.decode(np.asarray(x)) for x in batch["ids"]]})

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInPandas(decoded, f"id {rows.schema['id'].dataType.simpleString()}, text string")
