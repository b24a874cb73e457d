"""Token ids of documents in packed binary files, for training readers.

A file holds records, each followed by a newline byte.  A record is:

    magic "PTOK", version, bits per id (uint32 each), documents, ids, ids in a block (uint64 each)
    document ids (int64), end of each document in ids (uint64)
    offset of each block in the payload (uint64)
    payload: per block its ids, each in the same number of bits, lowest bit first

Numbers are little-endian.  An id takes the fewest bits that the vocabulary
needs, and blocks start at whole bytes, so any span of ids can be unpacked
from the blocks it touches.  Documents lie in ascending id order, within a
file and from file to file.

Spark writes the files through its text sink, whose lines are raw bytes: they
work on every file system that Spark knows, and a repeated task replaces its
own file.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.joins import join_summary, written
from ..session import new_run_dir

MAGIC = b"PTOK"
HEAD = struct.Struct("<4sIIQQQ")
BLOCK_IDS = 8192
IDS_PER_RECORD = 1 << 20
TEXT_PER_FILE = 16 << 20
# Characters tokenised at once, about.
TEXT_AT_ONCE = 3 << 20
NO_ID = -(2**63)

# White space before which byte-level pre-tokenisation always cuts: one space before a word.
CUT = re.compile(r" (?=\S)")
PLAIN = re.compile(r" \s| $")
# Byte-level models write a byte as itself if it is a printable Latin-1 character, else as the next character from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
# Bytes 254 and 255 never occur in UTF-8; they take the places of bytes 1 and 0, which end parts and words.
PART_END, WORD_END = chr(254), chr(255)
WRITTEN = np.array([ord(WORD_END), ord(PART_END), *[BYTE_LETTERS.get(b, b) for b in range(2, 256)]], "<u4")
WORDS_PER_LINE = 64
LETTER, NUMBER, SIGN, SPACE, OTHER = range(1, 6)


@cache
def char_kinds() -> np.ndarray:
    """The kind of every character; 0 for the character 0."""
    kinds = {"L": LETTER, "N": NUMBER, "M": SIGN, "P": SIGN, "S": SIGN, "Z": SPACE, "C": OTHER}
    found = np.array([kinds[unicodedata.category(chr(c))[0]] for c in range(sys.maxunicode + 1)], np.uint8)
    found[[9, 10, 11, 12, 13, 0x85]], found[0] = SPACE, 0
    return found


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest first, padded to a whole byte."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    places = ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32) & np.uint32(1)
    return np.packbits(places.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes | memoryview, n: int, bits: int) -> np.ndarray:
    if bits == 16:
        return np.frombuffer(data, "<u2", n).astype("<u4")
    places = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return (places.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32).astype("<u4")


def record(doc_ids: list[int], ids: list[np.ndarray], bits: int, block_ids: int = BLOCK_IDS) -> bytes:
    """One record of documents with their ids."""
    flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
    blocks = [pack(flat[at:at + block_ids], bits) for at in range(0, len(flat), block_ids)]
    offsets = np.cumsum([0, *map(len, blocks)], dtype="<u8")[:-1]
    ends = np.cumsum([len(x) for x in ids], dtype="<u8")
    head = HEAD.pack(MAGIC, 1, bits, len(doc_ids), len(flat), block_ids)
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), ends.tobytes(), offsets.astype("<u8").tobytes(), *blocks])


class Record:
    """A record within the bytes of a file, read without unpacking it whole."""

    def __init__(self, data: bytes, at: int = 0):
        magic, version, self.bits, docs, self.n_ids, self.block_ids = HEAD.unpack_from(data, at)
        if magic != MAGIC or version != 1:
            raise ValueError("not a packed token file")
        at += HEAD.size
        blocks = -(-self.n_ids // self.block_ids)
        self.doc_ids, self.ends = np.frombuffer(data, "<i8", docs, at), np.frombuffer(data, "<u8", docs, at + 8 * docs)
        self.offsets = np.frombuffer(data, "<u8", blocks, at + 16 * docs)
        self.payload, self.data = at + 16 * docs + 8 * blocks, data
        last = self.n_ids - (blocks - 1) * self.block_ids
        self.size = int(self.offsets[-1]) + -(-last * self.bits // 8) if blocks else 0
        self.end = self.payload + self.size + 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the record, from the blocks they touch."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        found = []
        for b in range(first, last + 1):
            n = min(self.block_ids, self.n_ids - b * self.block_ids)
            at = self.payload + int(self.offsets[b])
            found.append(unpack(memoryview(self.data)[at:at + -(-n * self.bits // 8)], n, self.bits))
        return np.concatenate(found)[start - first * self.block_ids:stop - first * self.block_ids]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        flat = self.ids(0, self.n_ids)
        yield from zip(self.doc_ids.tolist(), np.split(flat, self.ends[:-1].astype(np.int64)))


def records(data: bytes) -> Iterator[Record]:
    at = 0
    while at < len(data):
        found = Record(data, at)
        yield found
        at = found.end


class WordEncoder:
    """Ids of whole texts from a byte-level tokenizer, which never joins
    characters across a space before a word: each distinct word of the given
    texts is encoded once.

    The tokenizer's model takes many words in one call.  They are cut as
    pre-tokenisation cuts them, with a byte between the parts that no text
    holds, and that no token joins to others."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Strings that have an id of their own wherever they stand.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.part_end, self.word_end = map(self.tokenizer.token_to_id, (PART_END, WORD_END))
        model, cutter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        joined = any(len(t) > 1 and (PART_END in t or WORD_END in t) for t in self.tokenizer.get_vocab(with_added_tokens=False))
        known_cuts = isinstance(cutter, pre_tokenizers.ByteLevel) and cutter.use_regex and not cutter.add_prefix_space and self.tokenizer.normalizer is None
        # Else every word goes through the whole tokenizer.
        self.cuts_words = known_cuts and isinstance(model, models.BPE) and not model.ignore_merges and not joined and None not in (self.part_end, self.word_end)
        self.model = Tokenizer(model)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, the end of each word in them, and whether
        the word has to go through the whole tokenizer instead."""
        chars = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), "<u4")
        kind, end = char_kinds()[chars], chars == 0
        starts = np.concatenate([[True], end[:-1]])
        after, space = np.append(kind[1:], 0), kind == SPACE
        # A space belongs to the word that it begins.
        leads = starts & (chars == 32)
        unclear = (kind == OTHER) | space & (after == SPACE) | (chars == 32) & (~starts | (after == 0)) | (chars == ord("'")) & (after == LETTER)
        cuts = np.flatnonzero((kind != after) & ~end & (after != 0) & ~leads) + 1
        whole = np.logical_or.reduceat(unclear, np.flatnonzero(starts))
        written = np.insert(chars, cuts, 1).tobytes().decode("utf-32-le").encode()
        letters = WRITTEN[np.frombuffer(written, np.uint8)]
        ends = np.append(np.flatnonzero(letters == ord(WORD_END))[WORDS_PER_LINE - 1:-1:WORDS_PER_LINE] + 1, len(letters))
        lines = [letters[a:b].tobytes().decode("utf-32-le") for a, b in zip([0, *ends], ends)]
        ids = np.concatenate([np.array(e.ids, "<u4") for e in self.model.encode_batch_fast(lines, add_special_tokens=False)])
        ids = ids[ids != self.part_end]
        return ids, np.flatnonzero(ids == self.word_end), whole

    def worked_out(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``words``, with the place and the number of each word's ids."""
        ids, start, size = np.zeros(0, "<u4"), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        whole = np.ones(len(words), bool)
        if self.cuts_words and words:
            ids, ends, whole = self.merged(words)
            start = np.concatenate([[0], ends[:-1] + 1])
            size = ends - start
        rest = np.flatnonzero(whole)
        found = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        size[rest] = [len(x) for x in found]
        start[rest] = len(ids) + np.cumsum(size[rest]) - size[rest]
        return np.concatenate([ids, *found]), start, size

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = {i for special in [*self.special, "\0"] for i, t in enumerate(texts) if special in t}
        marked = ["" if i in whole else CUT.sub("\0 ", t) if PLAIN.search(t) else t.replace(" ", "\0 ") for i, t in enumerate(texts)]
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        words = cut.flatten().dictionary_encode()
        ids, start, size = self.worked_out(words.dictionary.to_pylist())
        word = words.indices.to_numpy()
        sizes = size[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # Places in 32 bits take half the memory; a portion of text has far fewer ids.
        places = np.repeat((start[word] - ends[:-1]).astype(np.int32), sizes)
        places += np.arange(len(places), dtype=np.int32)
        flat = ids[places]
        found = np.split(flat, ends[cut.offsets.to_numpy()[1:-1]]) if texts else []
        for i in whole:
            found[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4")
        return found


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the later tasks of a worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text and writes the packed files to the new folder
    ``path``.  ``tokenizer`` is a file that every executor can read; ``end_id``
    closes each document.  Null texts count as empty, null ids come first."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = np.array([] if end_id is None else [end_id], "<u4")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        bits = max(1, (max(encoder.vocabulary, (end_id or 0) + 1) - 1).bit_length())
        doc_ids, ids, n = [], [], 0
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // TEXT_AT_ONCE):
                for doc_id, found in zip(batch["id"][part.index].fillna(NO_ID).astype("int64").tolist(), encoder.encode(part.tolist())):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate([found, end]))
                    n += len(ids[-1])
                    if n >= IDS_PER_RECORD:
                        yield pd.DataFrame({"record": [record(doc_ids, ids, bits)]})
                        doc_ids, ids, n = [], [], 0
        if doc_ids:
            yield pd.DataFrame({"record": [record(doc_ids, ids, bits)]})

    dealt = rows.repartitionByRange(max(1, -(-size // TEXT_PER_FILE)), "id").sortWithinPartitions("id", "text")
    dealt.mapInPandas(encoded, "record binary").select(F.col("record").cast("string")).write.text(path)


def read_token_files(spark, path: str) -> DataFrame:
    """``id``, ``ids`` (little-endian unsigned 32-bit integers) and place of
    every document in the files of ``path``."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["file"], batch["content"]):
                before = 0
                for found in records(data):
                    rows = pd.DataFrame(list(found.documents()), columns=["id", "ids"])
                    sizes = rows["ids"].map(len)
                    yield pd.DataFrame({"file": file, "id": rows["id"].astype("Int64").mask(rows["id"] == NO_ID), "before": before + sizes.cumsum() - sizes, "ids": [x.tobytes() for x in rows["ids"]]})
                    before += found.n_ids

    files = spark.read.format("binaryFile").load(path)
    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file")
    return files.select(part, "content").mapInPandas(decoded, "file long, id long, before long, ids binary")


def token_spans(files: DataFrame) -> DataFrame:
    """Per document of ``read_token_files``: ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``."""
    rows = written(files.select("file", "id", "before", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")), "token-spans")
    # One row a file: few, whatever the number of documents.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("file", (F.sum("total").over(W.orderBy("file")) - F.col("total")).alias("base"))
    return join_summary(rows, starts, ["file"], name="token-starts").select("id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_to_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes packed files of ``docs`` below the work folder and reads them back."""
    path = os.path.join(new_run_dir(docs.sparkSession, "token-files"), "ids")
    write_token_files(docs, path, tokenizer, end_id, id_col, text_col)
    return token_spans(read_token_files(docs.sparkSession, path))
