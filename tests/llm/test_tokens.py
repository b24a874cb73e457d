"""Token ids against the libraries' own, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import pieces, token_files

PARTS = [" ", " ", "  ", "\n", "\t", "a", "the", "ing", "é", "1", "23", ".", "==", "aaaa", "don't", " ", "\x00", "中", "🙂", "    ", "tion", "ER", "'s", "<|endoftext|>"]


def texts(n):
    rng = random.Random(7)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(15))) for _ in range(n)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(make_docs, odd_texts):
    model = pieces.PieceModel(path("piece_bpe_32k.model"))
    given = texts(5000)
    ids = model.encode(given)
    assert [x.tolist() for x in ids] == model.library.encode(given)
    assert [model.decode(x) for x in ids] == given
    rows = pieces.encode_pieces(make_docs(odd_texts), path("piece_bpe_32k.model"))
    marked = pieces.encode_pieces(make_docs(["a b", "a\u2581b"]), path("piece_bpe_32k.model"))
    assert [r.restored for r in marked.orderBy("id").collect()] == [True, False]
    back = {r.id: r.text for r in pieces.decode_pieces(rows, path("piece_bpe_32k.model")).collect()}
    assert back == {i: t or "" for i, t in enumerate(odd_texts)} and rows.filter("restored").count() == len(odd_texts)


def test_parts_of_words_are_encoded_once(monkeypatch):
    model = pieces.PieceModel(path("piece_bpe_32k.model"))
    encode_words, asked = model.encode_words, []
    monkeypatch.setattr(model, "encode_words", lambda words: asked.extend(words) or encode_words(words))
    given = ["riverstone, riverstone. riverstone!", "(riverstone) riverstone\nriverstone", "riverstone;  \u2581 \x00riverstone 中riverstone"]
    found = [x.tolist() for text in given for x in model.encode([text])]
    assert found == model.library.encode(given)
    # No piece holds a letter beside any of the other characters here.
    assert sorted(w for w in asked if "river" in w) == ["riverstone", "\u2581riverstone"]


def test_words_equal_the_library():
    encoder = token_files.WordEncoder(path("byte_bpe_50k.json"))
    given = texts(5000) + ["a <|endoftext|> b", "\u2028x \x1cy\x85 z\xa0", " ", "a\r\nb"]
    whole = Tokenizer.from_file(path("byte_bpe_50k.json")).encode_batch(given, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(given)] == [e.ids for e in whole]


def test_words_share_a_line():
    encoder = token_files.WordEncoder(path("byte_bpe_50k.json"))
    words = [" plain", " (signs)", " 12,", "été", " two\nlines", "", " 中文!", "", " \"quoted\"", " a's", "\n\nx", " \x01y"] * 20
    ids, ends, whole = encoder.merged(words)
    # Only contractions, runs of white space and control characters need the whole tokenizer.
    assert whole.tolist() == ([False] * 9 + [True] * 3) * 20
    starts = np.concatenate([[0], ends[:-1] + 1])
    for word, start, end, unclear in zip(words, starts, ends, whole, strict=True):
        assert unclear or ids[start:end].tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_records_unpack_any_span(bits):
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 1 << bits, n).astype("<u4") for n in (5, 0, 1000, 1)]
    data = token_files.record([4, 5, 9, 10], docs, bits, 64) + b"\n"
    record, = token_files.records(data + b"")
    flat = np.concatenate(docs)
    assert [(i, x.tolist()) for i, x in record.documents()] == list(zip([4, 5, 9, 10], [d.tolist() for d in docs]))
    for a, b in ((0, 0), (0, 1), (63, 65), (100, 1006)):
        assert record.ids(a, b).tolist() == flat[a:b].tolist()


def test_files_keep_the_order_of_ids(make_docs, odd_texts):
    found = token_files.encode_to_files(make_docs(odd_texts), path("byte_bpe_50k.json"), 2).orderBy("id").collect()
    encoder, start = token_files.WordEncoder(path("byte_bpe_50k.json")), 0
    for row, text in zip(found, odd_texts, strict=True):
        ids = np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
