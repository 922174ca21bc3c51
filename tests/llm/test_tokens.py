"""Byte-level BPE and stored token ids against the public tokeniser libraries."""

import hashlib
import os
import random
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from rentlens.llm import bpe, token_planes

# Made-up texts: runs that overlap, odd white space, contractions, several scripts.
TEXTS = [None, "", " ", "a", "aaaaaaa", "  two  spaces \n\n next's ", "don't 12,345 €5", "漢字かな 😀\x00\x1c",
         "###### " * 50, "\t\r\n x", "the the the", "Straße éà", "x" * 3000, " " * 500 + "end"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_merge_replay_equals_tiktoken(folder):
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        own = bpe.MergeReplay(file.read())
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks,
                              special_tokens={})
    rng = random.Random(5)
    texts = [x or "" for x in TEXTS] + [
        "".join(rng.choice("aab est  \n\té漢0_-'") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_digests_cover_every_row(spark, folder):
    docs = spark.createDataFrame([(at, text, "x", 1) for at, text in enumerate(TEXTS)] + [(None, "a", "x", 1)],
                                 "doc_id long, text string, ids_sha256 string, n_tokens long")
    rows = bpe.round_trip_digests(docs, f"{folder}/byte_bpe_50k.tiktoken").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = "a" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encode_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_stored_ids_read_back(spark, folder, tmp_path):
    docs = spark.createDataFrame([(len(TEXTS) - at, text, 0) for at, text in enumerate(TEXTS)],
                                 "doc_id long, text string, start long")
    path = f"{folder}/byte_bpe_50k.json"
    token_planes.write_token_planes(docs, path, f"{tmp_path}/ids", parts=3)
    found = {row.doc_id: row for row in token_planes.read_token_planes(spark, f"{tmp_path}/ids").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for doc_id in sorted(found):
        text = TEXTS[len(TEXTS) - doc_id] or ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_planes.END_ID]
        raw = b"".join(x.to_bytes(4, "little") for x in ids)
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(raw))
        start += len(ids)
    assert len(found) == len(TEXTS)


def test_new_pieces_are_encoded_a_few_at_a_time(folder):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        own = token_planes.PieceTokenizer(file.read())
    inner, sizes = own.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return inner.encode_batch_fast(texts, **options)

    own.tokenizer = Watched()
    text = " ".join(f"piece{at}" for at in range(10_000))
    assert list(own.encode([text])) == [b"".join(
        x.to_bytes(4, "little") for x in inner.encode(text, add_special_tokens=False).ids)]
    assert sum(sizes) == 10_000 and max(sizes) <= token_planes.BATCH_PIECES


def _names(count):
    """Made-up words of letters only, some with more than one byte a letter."""
    return ["".join("abcdéfghi漢"[int(digit)] for digit in str(at)) for at in range(count)]


def test_words_are_encoded_many_as_one_text(folder):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        own = token_planes.PieceTokenizer(file.read())
    inner, sizes = own.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return inner.encode_batch_fast(texts, **options)

    own.tokenizer = Watched()
    text = "x " + " ".join(_names(10_000))
    assert list(own.encode([text])) == [b"".join(
        x.to_bytes(4, "little") for x in inner.encode(text, add_special_tokens=False).ids)]
    assert sum(sizes) < 10


def test_full_memory_keeps_the_pieces_in_use(folder, monkeypatch):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        stored = token_planes.PieceTokenizer(file.read())
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        replayed = bpe.MergeReplay(file.read())
    monkeypatch.setattr(token_planes, "REMEMBERED_BYTES", 1_000 * token_planes.PIECE_BYTES)
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 1_000)
    names = _names(1_800)
    texts = ["x " + " ".join(part) for part in (names[:900], names[800:1_800])]
    for encoder in (stored, replayed):
        encode = encoder.encode if encoder is stored else encoder.encode_arrays
        list(encode(texts[:1]))
        before = dict(encoder.known)
        again, = encode(texts[1:])
        assert bytes(again) == b"".join(x.to_bytes(4, "little") for x in stored.tokenizer.encode(
            texts[1], add_special_tokens=False).ids)
        assert names[0] not in encoder.known
        assert all(encoder.known[name] is before[name] for name in names[800:900])
