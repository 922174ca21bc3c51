"""Token ids on disk as compressed byte planes.

Ids are stored document after document in ascending order of ``doc_id``. A
chunk holds whole documents; its ids are cut into blocks of a fixed size, and
each block is transposed, so that all lowest bytes come first, then the next
ones. The upper planes of small ids are almost constant and compress to
nearly nothing. Each plane is a zstandard frame of its own, and the chunk
index says where it starts, so single blocks can be read alone.

The files are a Parquet table with a row for each chunk: Spark's writer
commits them, and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rentlens.llm.pieces import cut, piece_text

#: Ids of a block, and the ids after which a chunk ends with its document.
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
#: What the pieces that a Python worker remembers may take, in bytes, before it forgets those not in
#: use, and what each takes besides its characters and ids.
REMEMBERED_BYTES = 240 << 20
PIECE_BYTES = 220
#: Documents whose new pieces are encoded together.
BLOCK_ROWS = 500
#: Pieces that the tokeniser gets at a time; what it returns takes far more memory than their ids.
BATCH_PIECES = 4_096
END_ID = 0

_CHUNK = pa.schema([
    ("part", pa.int64()),        # of the sorted table; parts follow each other
    ("part_start", pa.int64()),  # ids of this part before the chunk
    ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())),
    ("plane_ends", pa.list_(pa.int64())),  # the chunk index, plane by plane
    ("planes", pa.binary()),
])


def _memory_of(pieces: Collection[str]) -> int:
    return PIECE_BYTES * len(pieces) + 4 * sum(map(len, pieces))


class PieceTokenizer:
    """Encodes texts with a ``tokenizers`` file; each distinct piece only once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each token stands for; a byte-level vocabulary has a character for each.
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.size = 0
        # A leading space tells that a piece has none before it.
        self.marks = {mark[1]: ids for mark, ids in self._encoded([" " + mark for mark in ",.;:!?"])}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not met before.

        A mark after a word is always a token of its own, so words that only
        differ in it are encoded once.
        """
        new = pieces.difference(self.known)
        size = _memory_of(new)
        if self.size + size > REMEMBERED_BYTES:
            self.known = {piece: self.known[piece] for piece in pieces.difference(new)}
            self.size = _memory_of(self.known)
        self.size += size
        marked = [piece for piece in new if piece[-1:] in self.marks and piece[:-1].isalpha()]
        new = new.difference(marked)
        new.update(word for piece in marked if (word := piece[:-1]) not in self.known)
        words = set(filter(str.isalpha, new))
        self.known.update(self._encoded_words(list(words)))
        self.known.update(self._encoded(list(new - words)))
        for piece in marked:
            self.known[piece] = self.known[piece[:-1]] + self.marks[piece[-1]]

    def _encoded(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        for start in range(0, len(pieces), BATCH_PIECES):
            part = pieces[start:start + BATCH_PIECES]
            found = self.tokenizer.encode_batch_fast(list(map(piece_text, part)), add_special_tokens=False)
            for piece, encoding in zip(part, found, strict=True):
                yield piece, array("I", encoding.ids).tobytes()

    def _encoded_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The same for pieces of letters only, many as one text, which is faster.

        No token reaches over the space before a word, so the lengths of the
        tokens tell where each word ends.
        """
        for start in range(0, len(words), BATCH_PIECES):
            part = words[start:start + BATCH_PIECES]
            text = " " + " ".join(part)
            encoding, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            word_ends = np.cumsum([len(word.encode()) + 1 for word in part])
            ends = (4 * np.searchsorted(np.cumsum(self.widths[ids]), word_ends, "right")).tolist()
            raw = ids.tobytes()
            for word, begin, end in zip(part, [0, *ends[:-1]], ends, strict=True):
                yield word, raw[begin:end]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        pieces = [cut(text) for text in texts]
        self.learn(set(chain.from_iterable(pieces)))
        for parts in pieces:
            yield b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=2)
def tokenizer_of(tokenizer_json: str) -> PieceTokenizer:
    """One tokeniser for each file and Python worker."""
    return PieceTokenizer(tokenizer_json)


def shuffle_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All planes of all blocks, compressed, and where each of them ends."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes, ends, end = [], [], 0
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS].astype("<u4", copy=False)
        for plane in np.ascontiguousarray(block.view(np.uint8).reshape(-1, 4).T):
            planes.append(compressor.compress(plane.tobytes()))
            end += len(planes[-1])
            ends.append(end)
    return b"".join(planes), ends


def restore_ids(planes: bytes, ends: list[int]) -> np.ndarray:
    """The ids that ``shuffle_planes`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    starts = [0, *ends[:-1]]
    raw = [np.frombuffer(decompressor.decompress(planes[start:end]), np.uint8)
           for start, end in zip(starts, ends, strict=True)]
    blocks = [np.ascontiguousarray(np.stack(raw[at:at + 4], axis=1)).view("<u4").ravel()
              for at in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_planes(docs: DataFrame, tokenizer_path: str, out: str, parts: int) -> None:
    """Encode every whole text and write the ids below ``out``, a new folder.

    ``END_ID`` follows each document. Null texts count as empty, null ids come
    first, and rows that share an id stand in the order of their texts' hash.
    Ranges of ``doc_id`` become ``parts`` sorted parts; the hash in the range
    key also splits an id that very many rows share.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def chunk(part: int, start: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        planes, ends = shuffle_planes(np.frombuffer(b"".join(ids), "<u4"))
        lengths = [len(x) // 4 for x in ids]
        row = [part, start, sum(lengths), doc_ids, lengths, ends, planes]
        return pa.RecordBatch.from_arrays(
            [pa.array([x], kind) for x, kind in zip(row, _CHUNK.types, strict=True)], schema=_CHUNK)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_json.value)
        end = np.array([END_ID], "<u4").tobytes()
        part, start, size, doc_ids, ids = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                part = block["part"][0].as_py()
                encoded = tokenizer.encode(block["text"].to_pylist())
                for doc_id, raw in zip(block["doc_id"].to_pylist(), encoded, strict=True):
                    doc_ids.append(doc_id)
                    ids.append(raw + end)
                    size += len(raw) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield chunk(part, start, doc_ids, ids)
                        start, size, doc_ids, ids = start + size, 0, [], []
        if ids:
            yield chunk(part, start, doc_ids, ids)

    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                 F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie"))
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
     .mapInArrow(encode, from_arrow_schema(_CHUNK)).write.parquet(out))


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it. Only the sizes of the
    parts meet in one place, a row for each written part.
    """
    chunks = spark.read.parquet(path)
    sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    made = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                      ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch[name][row].as_py() for name in _CHUNK.names}
                raw = restore_ids(chunk["planes"], chunk["plane_ends"]).tobytes()
                lengths = np.array(chunk["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(raw[4 * (end - length):4 * end])
                        for end, length in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(lengths), chunk["part"])),
                    pa.array(chunk["doc_ids"], pa.int64()),
                    pa.array(chunk["part_start"] + ends - lengths), pa.array(lengths),
                    pa.array(crcs, pa.int64())], schema=made)

    documents = chunks.mapInArrow(decode, from_arrow_schema(made))
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
