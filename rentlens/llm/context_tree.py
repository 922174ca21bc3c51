"""Scoring texts by context-tree weighting over bytes.

Each byte is eight binary decisions. For each decision there is a tree of
contexts: the last byte, the last two, and so on. Every node estimates its next
bit by the rule of Krichevsky and Trofimov, and the tree mixes the estimates of
all depths by how well they coded the training texts. The code length of a
text is the sum over its bytes.

Documents are dealt out to blocks. A block sends the words and the byte
sequences that it holds, each once with a count, to where all counts of a word
or a context meet, and gets back what they cost. So all tables stay
distributed, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.session import written

#: Bytes of context. Sequences of them and the next byte fit a 64-bit number.
DEPTH = 5
#: Text of a block, in bytes.
BLOCK_BYTES = 20 << 20
#: Counted sequences that a task hands on at a time.
SLICE_ROWS = 1 << 19
#: Stands before and after each text; no UTF-8 text holds this byte.
EDGE = 0xFF

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving ``x`` up by 8."""
    up = x + 8.0
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3)
    return series - np.log(np.prod([x + step for step in range(8)], axis=0))


#: Logarithms of the first products 0.5 * 1.5 * ... and 1 * 2 * ..., by the number of factors.
_SMALL = 1 << 12
_PRODUCTS = {start: np.concatenate([[0.0], np.cumsum(np.log(np.arange(_SMALL - 1) + start))])
             for start in (0.5, 1.0)}


def log_product(start: float, factors: np.ndarray) -> np.ndarray:
    """Logarithm of ``start * (start + 1) * ...`` for each number of factors."""
    found = _PRODUCTS[start][np.minimum(factors, _SMALL - 1).astype(np.int64)]
    large = np.flatnonzero(factors >= _SMALL)
    if len(large):
        found[large] = log_gamma(factors[large] + start) - log_gamma(np.array(start))
    return found


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence by the Krichevsky-Trofimov estimator."""
    return log_product(0.5, zeros) + log_product(0.5, ones) - log_product(1.0, zeros + ones)


def sequences(text: bytes) -> np.ndarray:
    """For each byte and the end of the text: its context, latest byte first, then itself."""
    raw = np.frombuffer(bytes([EDGE]) * DEPTH + text + bytes([EDGE]), np.uint8).astype(np.int64)
    size = len(raw) - DEPTH
    found = np.zeros(size, np.int64)
    for back in range(1, DEPTH + 1):
        found = found << 8 | raw[DEPTH - back:DEPTH - back + size]
    return found << 8 | raw[DEPTH:]


def merge_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams, ascending, their counts, and where each gram went."""
    distinct, of = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(of, counts, len(distinct)).astype(np.int64), of


@dataclass
class Nodes:
    """The nodes of one depth that decide about the same bit of a byte.

    Sorted grams that share a context and the bits before stand together, so a
    node is a run of them.
    """

    starts: np.ndarray  # of the runs
    of: np.ndarray  # the node of each gram
    ones: np.ndarray
    total: np.ndarray
    weighted: np.ndarray  # log probability of the training bits, all depths below mixed
    share: np.ndarray  # of the node's own estimate in the mix with the deeper ones

    @property
    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.total + 1.0)


def own_share(own: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """The weight of a node's own estimate, from the log probabilities of the training bits."""
    return 0.5 * (1.0 + np.tanh(0.5 * (own - deeper)))


class Contexts:
    """The nodes of one group of contexts, from ``top`` bytes down to ``DEPTH``.

    ``grams`` are distinct values of ``sequences``, ascending, ``counts`` how
    often the training texts hold each.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, top: int):
        self.grams = grams
        self.levels: list[list[Nodes]] = []
        self.shorter: list[np.ndarray] = []  # each gram's place among those with a byte less
        for depth in range(DEPTH, top - 1, -1):
            if depth < DEPTH:
                grams, counts, of = merge_counts(grams >> 16 << 8 | grams & 255, counts)
                self.shorter.append(of)
            self.levels.append([self._nodes(grams, counts, bit) for bit in range(8)])
        self.top_grams = grams

    def _nodes(self, grams: np.ndarray, counts: np.ndarray, bit: int) -> Nodes:
        new = np.diff(grams >> 8 - bit, prepend=-1) != 0
        starts, of = np.flatnonzero(new), np.cumsum(new) - 1
        total = np.add.reduceat(counts, starts)
        ones = np.add.reduceat(counts * (grams >> 7 - bit & 1), starts)
        own = log_estimate(total - ones, ones)
        if not self.levels:
            return Nodes(starts, of, ones, total, own, np.ones(len(own)))
        deeper = self.levels[-1][bit]
        below = np.bincount(of[self.shorter[-1][deeper.starts]], deeper.weighted, len(own))
        return Nodes(starts, of, ones, total, np.logaddexp(own, below) - np.log(2), own_share(own, below))

    def top_rows(self) -> list[np.ndarray]:
        """``last byte, decision, ones, total, weighted`` of the nodes at ``top``.

        The decisions about a byte are numbered by the bits before, with a leading one.
        """
        rows = []
        for bit, nodes in enumerate(self.levels[-1]):
            first = self.top_grams[nodes.starts]
            rows.append((first >> 16, (first & 255 | 256) >> 8 - bit, nodes.ones, nodes.total,
                         nodes.weighted))
        return [np.concatenate(x) for x in zip(*rows, strict=True)]

    def chances(self, above: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The chance of each bit of each gram, all depths mixed.

        ``above`` has what ``top_nodes`` returns, for the depths above the group.
        """
        found = np.empty((len(self.grams), 8))
        for bit in range(8):
            deepest = self.levels[0][bit]
            one, at = deepest.one, deepest.starts
            for shorter, level in zip(self.shorter, self.levels[1:], strict=True):
                at = shorter[at]
                node = level[bit].of[at]
                share = level[bit].share[node]
                one = share * level[bit].one[node] + (1.0 - share) * one
            if above:
                first = self.grams[deepest.starts]
                place = first >> 8 * DEPTH & 255, (first & 255 | 256) >> 8 - bit
                for own, share in zip(above[0][::-1], above[1][::-1], strict=True):
                    one = share[place] * own[place] + (1.0 - share[place]) * one
            one = one[deepest.of]
            found[:, bit] = np.where(self.grams >> 7 - bit & 1, one, 1.0 - one)
        return found


def top_nodes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate and its share at depth 0 and 1, for each last byte and decision.

    ``rows`` has ``last byte, decision, ones, total, weighted`` summed over the
    contexts of two bytes; at most 65,280 rows.
    """
    one, share = np.full((2, 256, 256), 0.5), np.full((2, 256, 256), 0.5)
    byte, decision = rows[:, 0].astype(int), rows[:, 1].astype(int)
    own = log_estimate(rows[:, 3] - rows[:, 2], rows[:, 2])
    one[1, byte, decision] = (rows[:, 2] + 0.5) / (rows[:, 3] + 1.0)
    share[1, byte, decision] = own_share(own, rows[:, 4])
    weighted = np.logaddexp(own, rows[:, 4]) - np.log(2)
    ones, total, below = (np.bincount(decision, x, 256) for x in (rows[:, 2], rows[:, 3], weighted))
    one[0] = (ones + 0.5) / (total + 1.0)
    share[0] = own_share(log_estimate(total - ones, ones), below)
    return one, share


class GramCounts:
    """Distinct sequences of texts, ascending, and their counts.

    A megabyte of text at a time is merged into them, so that repeated
    sequences of a whole block are never in memory together.
    """

    def __init__(self):
        self.grams, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.part: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        self.part.append(sequences(text))
        self.size += len(text)
        if self.size > 1 << 20:
            self._merge()

    def _merge(self) -> None:
        if self.part:
            new, n = np.unique(np.concatenate(self.part), return_counts=True)
            self.part, self.size = [], 0
            grams, counts = np.concatenate([self.grams, new]), np.concatenate([self.counts, n])
            order = np.argsort(grams, kind="stable")  # fast for two sorted runs
            grams, counts = grams[order], counts[order]
            starts = np.flatnonzero(np.diff(grams, prepend=-1))
            self.grams, self.counts = grams[starts], np.add.reduceat(counts, starts)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        self._merge()
        return self.grams, self.counts


_COUNTS = pa.schema([("block", pa.int64()), ("word", pa.binary()), ("gram", pa.int64()),
                     ("n", pa.int64())])
_SCORES = pa.schema([
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
    ("n_known", pa.int64()), ("known_logs", pa.float64()), ("score", pa.float64()),
    ("n_bytes", pa.int64()), ("new_words", pa.int64()), ("new_tokens", pa.int64())])


def _count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and sequences of a block; those only in held-out texts count 0."""
    words: Counter[bytes] = Counter()
    learnt, others, block = GramCounts(), GramCounts(), 0
    for batch in batches:
        block = batch["block"][0].as_py()
        for text, out in zip(batch["text"].cast(pa.binary()), batch["held_out"].to_pylist(), strict=True):
            text = text.as_py().translate(_LOWER)
            tokens = [*text.split(), b""]  # with the end of the text
            words.update(dict.fromkeys(tokens, 0) if out else tokens)
            (others if out else learnt).add(text)

    def rows(words: list | None, grams: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        missing = pa.nulls(len(n))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(n), block)), (missing if words is None else pa.array(words)).cast(pa.binary()),
            (missing if grams is None else pa.array(grams)).cast(pa.int64()), pa.array(n)], schema=_COUNTS)

    yield rows(list(words), None, np.fromiter(words.values(), np.int64, len(words)))
    words.clear()
    grams, counts = learnt.result()
    new = np.setdiff1d(others.result()[0], grams, assume_unique=True)
    for found, n in ((grams, counts), (new, np.zeros(len(new), np.int64))):
        for start in range(0, len(found), SLICE_ROWS):
            part = slice(start, start + SLICE_ROWS)
            yield rows(None, found[part], n[part])


class Costs:
    """Finds costs by sequence: in a hashed slot, or by search where two share one."""

    SLOT_BITS = 21

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.costs = grams[order], costs[order]
        self.held, self.cost = np.full(1 << self.SLOT_BITS, -1), np.zeros(1 << self.SLOT_BITS)
        slots = self._slots(self.grams)
        self.held[slots], self.cost[slots] = self.grams, self.costs

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        hashed = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashed >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)

    def total(self, grams: np.ndarray) -> float:
        slots = self._slots(grams)
        costs = self.cost[slots]
        others = np.flatnonzero(self.held[slots] != grams)
        costs[others] = self.costs[np.searchsorted(self.grams, grams[others])]
        return float(costs.sum())


def _score_block(rows: pa.Table, costs: pa.Table) -> pa.Table:
    """Scores of a block's texts from the costs of its words and sequences."""
    if not rows.num_rows:
        return _SCORES.empty_table()
    is_word = pc.is_null(costs["gram"])
    words = costs.filter(is_word)
    known_words = words.filter(pc.is_valid(words["cost"]))
    grams = costs.select(["gram", "cost"]).filter(pc.invert(is_word))
    del costs
    logs = dict(zip(known_words["word"].to_numpy(), known_words["cost"].to_numpy().tolist(), strict=True))
    paid = Costs(grams["gram"].to_numpy(), grams["cost"].to_numpy())
    found = []
    for doc_id, text, out in zip(rows["doc_id"].to_pylist(), rows["text"].cast(pa.binary()),
                                 rows["held_out"].to_pylist(), strict=True):
        raw = text.as_py().translate(_LOWER)
        tokens = [*raw.split(), b""]
        known = [log for log in map(logs.get, tokens) if log is not None]
        score = paid.total(sequences(raw))
        found.append((doc_id, out, len(tokens), len(known), sum(known), score, len(raw) + 1, 0, 0))
    new = [pc.sum(words[x]).as_py() or 0 for x in ("new_word", "n")]
    found[0] = (*found[0][:-2], *new)
    return pa.table([pa.array(x, kind) for x, kind in
                     zip(zip(*found, strict=True), _SCORES.types, strict=True)], schema=_SCORES)


def _gram_costs(grams: DataFrame) -> DataFrame:
    """``gram, cost``: log10 probability of the last byte after its context."""
    totals = written(grams.groupBy("gram").agg(F.sum("n").alias("n")), compression="zstd").withColumn(
        "top", F.shiftright("gram", 8 * (DEPTH - 1)))
    nodes = pa.schema([("byte", pa.int64()), ("decision", pa.int64()), ("ones", pa.float64()),
                       ("total", pa.float64()), ("weighted", pa.float64())])

    def tree(rows: pa.Table) -> Contexts:
        rows = rows.sort_by("gram")
        return Contexts(rows["gram"].to_numpy(), rows["n"].to_numpy(), top=2)

    def summarise(rows: pa.Table) -> pa.Table:
        return pa.table(tree(rows).top_rows(), names=nodes.names).cast(nodes)

    # A row for each last byte and decision: 256 * 255 at most.
    upper = (totals.groupBy("top").applyInArrow(summarise, from_arrow_schema(nodes))
             .groupBy("byte", "decision").agg(F.sum("ones"), F.sum("total"), F.sum("weighted")))
    above = top_nodes(np.array([tuple(row) for row in upper.collect()], float).reshape(-1, 5))
    costs = pa.schema([("gram", pa.int64()), ("cost", pa.float64())])

    def price(rows: pa.Table) -> pa.Table:
        found = tree(rows)
        return pa.table([found.grams, np.log10(found.chances(above).prod(axis=1))], schema=costs)

    return totals.groupBy("top").applyInArrow(price, from_arrow_schema(costs))


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text, letters A-Z in lower case.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``. A tenth of the documents, chosen by a checksum of
    ``doc_id``, is held out: scored like the rest, but not learnt from.
    ``score`` is the context tree's, ``base_score`` that of single words with a
    tenth of a count added to each. A null text counts as empty and has only
    its end; a null ``doc_id`` is learnt from. Repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        held_out.alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    counts = written(dealt.groupBy("block").applyInArrow(_count_block, from_arrow_schema(_COUNTS)), compression="zstd")
    by_word = Window.partitionBy("word")
    total = F.sum("n").over(by_word)
    first = F.row_number().over(by_word.orderBy("block")) == 1
    words = counts.where("word IS NOT NULL").select(
        "block", "word", F.lit(None).cast("long").alias("gram"), "n",
        F.when(total > 0, F.log10(total + 0.1)).alias("cost"),
        (first & (total > 0)).alias("new_word"))
    grams = counts.where("gram IS NOT NULL").select("block", "gram", "n")
    priced = grams.join(_gram_costs(grams), "gram").select(
        "block", F.lit(None).cast("binary").alias("word"), "gram", F.lit(None).cast("long").alias("n"),
        "cost", F.lit(None).cast("boolean").alias("new_word"))

    scored = written(dealt.groupBy("block").cogroup(words.union(priced).groupBy("block"))
                          .applyInArrow(_score_block, from_arrow_schema(_SCORES)))
    n, v = scored.agg(F.coalesce(F.sum("new_tokens"), F.lit(0)),
                      F.coalesce(F.sum("new_words"), F.lit(0))).first()
    all_counts = F.log10(F.lit(n + 0.1 * (v + 1)))
    unknown = (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(0.1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("known_logs") + unknown - F.col("n_tokens") * all_counts).alias("base_score"), "score",
        (-F.col("score") * F.lit(np.log2(10.0).item()) / F.col("n_bytes")).alias("bits_per_byte"))
