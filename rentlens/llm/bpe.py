"""Byte-level BPE by replaying the merges over many words at once.

The distinct words of a block of documents are laid out in one array of
symbols. An inverted index leads from each merge to the positions where its
pair stands; the merges are then applied in rank order, and each one only
looks at the neighbours of the symbols that it joined. Nothing is shuffled:
every task replays the merges for the words that its own documents bring, and
keeps the words it has seen.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rentlens.llm.batches import map_texts
from rentlens.llm.pieces import cut, piece_text

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces a Python worker remembers before it forgets those not in use.
REMEMBERED_PIECES = 250_000
#: Documents whose new words are replayed together.
BLOCK_ROWS = 2_000

_WORD_END = -1
_JOINED = -2
_NO_MERGE = -1


class MergeReplay:
    """Encodes with a rank file: one ``base64(token) rank`` a line."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}
        single = [self.ranks[bytes([byte])] for byte in range(256)]
        self.single = np.array(single, np.int32)
        #: For each merge, the pairs that it joins; for each token, its partners on either side.
        self.halves: dict[int, list[tuple[int, int]]] = {}
        to_right: dict[int, list[tuple[int, int]]] = {}
        to_left: dict[int, list[tuple[int, int]]] = {}
        for token, rank in self.ranks.items():
            for at in range(1, len(token)):
                left, right = self.ranks.get(token[:at]), self.ranks.get(token[at:])
                if left is not None and right is not None:
                    self.halves.setdefault(rank, []).append((left, right))
                    to_right.setdefault(left, []).append((right, rank))
                    to_left.setdefault(right, []).append((left, rank))
        self.to_right = {token: np.array(found).T for token, found in to_right.items()}
        self.to_left = {token: np.array(found).T for token, found in to_left.items()}
        # The last two places are for the marks below zero, which merge with nothing.
        self.merge_with = np.full(max(self.tokens) + 3, _NO_MERGE, np.int32)
        self.byte_pairs = np.full((256, 256), _NO_MERGE, np.int32)
        for left in range(256):
            for right in range(256):
                rank = self.ranks.get(bytes([left, right]))
                if rank is not None:
                    self.byte_pairs[left, right] = rank
        self.split = regex.compile(SPLIT_PATTERN)
        #: Ids of the pieces met so far, as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers, all merges applied across the words in rank order."""
        laid_out = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.concatenate([[0], np.cumsum(lengths + 1)])
        symbols = self.single[laid_out]
        symbols[word_ends] = _WORD_END
        word_of = np.repeat(np.arange(len(words) + 1, dtype=np.int32), [1, *(lengths + 1)])
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)

        # The inverted index: for each merge, where its pair stands.
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(at: np.ndarray, ranks: np.ndarray) -> None:
            use = ranks != _NO_MERGE
            at, ranks = at[use], ranks[use]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=_NO_MERGE)).tolist()
            for begin, end in zip(starts, [*starts[1:], len(at)], strict=True):
                rank = int(ranks[begin])
                if rank not in places:
                    places[rank] = []
                    heappush(queue, rank)
                places[rank].append(at[begin:end])

        pairs = self.byte_pairs[laid_out[:-1], laid_out[1:]]
        pairs[word_ends[:-1]] = pairs[word_ends[1:] - 1] = _NO_MERGE
        enter(np.arange(len(pairs), dtype=np.int32), pairs)
        while queue:
            rank = heappop(queue)
            at = np.unique(np.concatenate(places.pop(rank)))
            left, right = symbols[at], symbols[after[at]]
            stands = np.zeros(len(at), bool)
            for one, other in self.halves[rank]:
                stands |= (left == one) & (right == other)
            at = at[stands]
            if not len(at):
                continue
            # One merge a word, the leftmost; it may bring a pair of lower rank.
            leftmost = np.diff(word_of[at], prepend=-1) != 0
            if not leftmost.all():
                places[rank] = [at[~leftmost]]
                heappush(queue, rank)
                at = at[leftmost]
            joined = after[at]
            beyond, left = after[joined], before[at]
            symbols[at], symbols[joined] = rank, _JOINED
            after[at], before[beyond] = beyond, at
            for place, neighbour, merges in ((at, beyond, self.to_right), (left, left, self.to_left)):
                if rank in merges:
                    partners, ranks = merges[rank]
                    self.merge_with[partners] = ranks
                    enter(place, self.merge_with[symbols[neighbour]])
                    self.merge_with[partners] = _NO_MERGE

        merged = symbols[symbols != _JOINED]
        cuts = (4 * np.flatnonzero(merged == _WORD_END)).tolist()
        ids = merged.tobytes()
        return [ids[begin + 4:end] for begin, end in zip(cuts, cuts[1:], strict=False)]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not met before; a word that is a token stays whole."""
        new = pieces.difference(self.known)
        if not new:
            return
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known = {piece: self.known[piece] for piece in pieces.difference(new)}
        split = {piece: [" " + piece] if piece.isalpha() else self.split.findall(piece_text(piece))
                 for piece in new}
        ids: dict[str, bytes] = {}
        rest, raw = [], []
        for word in set(chain.from_iterable(split.values())):
            encoded = word.encode()
            if encoded in self.ranks:
                ids[word] = self.ranks[encoded].to_bytes(4, sys.byteorder)
            else:
                rest.append(word)
                raw.append(encoded)
        ids.update(zip(rest, self.replay(raw), strict=True))
        for piece, parts in split.items():
            self.known[piece] = (ids[parts[0]] if len(parts) == 1
                                 else b"".join(map(ids.__getitem__, parts)))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, in order."""
        return (ids.tolist() for ids in self.encode_arrays(texts))

    def encode_arrays(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers."""
        # Cut twice: all pieces of a block, copies too, would take far more memory than the distinct ones.
        pieces: set[str] = set()
        for text in texts:
            pieces.update(cut(text))
        self.learn(pieces)
        for text in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, cut(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def replayer(rank_file: bytes) -> MergeReplay:
    """One encoder for each rank file and Python worker."""
    return MergeReplay(rank_file)


def _broadcast_file(docs: DataFrame, path: str) -> Broadcast[bytes]:
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text.

    Needs ``doc_id`` and ``text``; other columns are left out. A null text
    counts as empty and has no ids. Repeated rows give repeated results, and a
    null ``doc_id`` stays null.
    """
    rank_file = _broadcast_file(docs, rank_path)

    def columns(texts: list[str]) -> tuple[list, ...]:
        ids = list(replayer(rank_file.value).encode_arrays(texts))
        return list(map(len, ids)), ids

    made = pa.schema([("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return map_texts(docs, made, columns, block_rows=BLOCK_ROWS)


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Digests of every text's ids and of the bytes that they decode to.

    ``ids_sha256`` covers the decimal ids joined by a space. Where
    ``decoded_sha256`` equals the digest of the text, the ids hold all of it.
    Nulls and repeated rows are treated as in ``encode_documents``.
    """
    rank_file = _broadcast_file(docs, rank_path)

    def columns(texts: list[str]) -> tuple[list, ...]:
        encoder = replayer(rank_file.value)
        counts, of_ids, of_bytes = [], [], []
        for ids in encoder.encode(texts):
            decimal = " ".join(map(encoder.decimals.__getitem__, ids)).encode()
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(decimal).hexdigest())
            of_bytes.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return counts, of_ids, of_bytes

    made = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                      ("decoded_sha256", pa.string())])
    return map_texts(docs, made, columns, block_rows=BLOCK_ROWS)
