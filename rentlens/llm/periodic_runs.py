"""Stretches of words that repeat themselves with a short period.

Blocks of 2, 4, 8, ... words stand on a fixed grid. A stretch of at least four
periods holds a whole block longer than its period, and that block occurs again
one period before or after. So each block asks for its nearest occurrences: all
places where it occurs are neighbours in the suffix array, and a wavelet tree
over the array finds the next place before and after a given one in such a
range. Occurrences closer than the block's own length form a progression whose
step is the smallest period; extended to both sides, it gives the stretch.

Texts are worked on together, many in one array. A word of one text never
equals that of another, so ranges and stretches stay within their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.batches import map_texts

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words that are worked on together. A longer text is worked on alone.
TOGETHER = 1 << 18

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class WaveletTree:
    """Answers, for many ranges of an array at once, which value follows or precedes another."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            upper = values >> bit & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~upper)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~upper], values[upper]])

    def smaller(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than ``value``."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            low, high, upper = zeros[start], zeros[end], value >> bit & 1 == 1
            found += np.where(upper, high - low, 0)
            start = np.where(upper, zeros[-1] + start - low, low)
            end = np.where(upper, zeros[-1] + end - high, high)
        return found

    def nth(self, start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value of each range, from 0."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[start], zeros[end]
            upper = n >= high - low
            found |= upper.astype(np.int64) << bit
            n = np.where(upper, n - (high - low), n)
            start = np.where(upper, zeros[-1] + start - low, low)
            end = np.where(upper, zeros[-1] + end - high, high)
        return found


class Suffixes:
    """The suffix array of an array whose suffixes all differ within its length.

    Built by doubling: ``names[k][i]`` stands for the ``2**k`` values from
    ``i`` on, and is the first place of the range that holds all such suffixes.
    ``blocks`` has ``place, start, size`` of the repeated blocks on the grid, a
    row for each, with the length of the block in front.
    """

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        slots, keys = np.arange(len(values)), values[order]
        name, size = np.empty(len(values), np.int64), 1
        self.names: list[np.ndarray] = []
        blocks = []
        self.repeated = slots[:0]  # places in the array of the suffixes whose first two values repeat
        while len(slots):
            new = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            sizes = np.diff(new, append=len(keys))
            name = name.copy()
            name[order[slots]] = np.repeat(slots[new], sizes)
            self.names.append(name)
            often = np.repeat(sizes, sizes)
            slots, often = slots[often > 1], often[often > 1]
            at = order[slots]
            if size == 2:
                self.repeated = slots
            if size > 1:
                grid = at % size == 0
                blocks.append(np.stack([np.full(grid.sum(), size), at[grid], name[at[grid]], often[grid]]))
            keys = name[at] * len(values) + name[np.minimum(at + size, len(values) - 1)]
            by = np.argsort(keys, kind="stable")
            order[slots], keys = at[by], keys[by]
            size *= 2
        self.order = order
        self.blocks = np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64)

    def common(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many values before, and from, each pair of places on are the same."""
        before, after = np.zeros((2, len(one)), np.int64)
        for power in reversed(range(len(self.names))):
            name, size = self.names[power], 1 << power
            after += np.where(name[one + after] == name[other + after], size, 0)
            first, second = one - before - size, other - before - size
            same = name[np.maximum(first, 0)] == name[np.maximum(second, 0)]
            before += np.where((first >= 0) & same, size, 0)
        return before, after


def candidate_periods(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places of repeated blocks, and how far their nearest occurrences are, if closer than their length."""
    size, place, start, often = suffixes.blocks
    if not len(size):
        return place, place
    held = suffixes.order[suffixes.repeated]
    sorted_places = np.sort(held)
    tree = WaveletTree(np.searchsorted(sorted_places, held))
    start = np.searchsorted(suffixes.repeated, start)
    end = start + often
    turn = tree.smaller(start, end, np.searchsorted(sorted_places, place))
    found = []
    for step in (-1, 1):
        asks = np.flatnonzero((turn + step >= 0) & (turn + step < often))
        near = sorted_places[tree.nth(start[asks], end[asks], turn[asks] + step)]
        distance = np.abs(near - place[asks])
        close = distance < size[asks]
        found.append((np.minimum(near, place[asks])[close], distance[close]))
    places, periods = map(np.concatenate, zip(*found, strict=True))
    return places, periods


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of all runs, a row for each, by start, then period.

    No text in ``words`` ends without a value that occurs once.
    """
    suffixes = Suffixes(words)
    places, periods = candidate_periods(suffixes)
    before, after = suffixes.common(places, places + periods)
    length = before + periods + after
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    runs = np.stack([places - before, periods, length], axis=1)[long]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _together(texts: list[str]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, as many texts at a time as ``TOGETHER`` allows."""
    part, size = [], 0
    for text in texts:
        words = text.encode().split()  # bytes split at ASCII white space only
        if part and size + len(words) > TOGETHER:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def _describe(texts: list[str]) -> tuple[list, list]:
    """Runs and collapsed text of each text."""
    all_runs, collapsed = [], []
    for part in _together(texts):
        known: dict[bytes, int] = {}
        lengths = np.array([len(words) + 1 for words in part])
        ends = np.cumsum(lengths)
        codes = np.fromiter((known.setdefault(word, len(known) + 1) for words in part
                             for word in (*words, b"")), np.int64, ends[-1])
        runs = find_runs(codes + (np.repeat(np.arange(len(part)), lengths) << 32))
        of = np.searchsorted(ends, runs[:, 0], side="right")
        bounds = np.searchsorted(of, np.arange(len(part) + 1))
        for number, words in enumerate(part):
            own = runs[bounds[number]:bounds[number + 1]] - [ends[number] - lengths[number], 0, 0]
            if len(own):
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, own[:, 0] + own[:, 2], 1)
                np.add.at(marks, own[:, 0] + own[:, 1], -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(marks)[:-1] == 0)]
            all_runs.append(list(map(tuple, own.tolist())))
            collapsed.append(b" ".join(words).decode())
    return all_runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0. A run is
    a longest stretch of words in which those ``period`` apart are identical,
    for its smallest period, with at least six words and four periods. ``runs``
    lists ``start, length, period`` by start, then period. ``collapsed`` is the
    text with only the first period of each run, its words joined by one space.
    A null or empty text has no runs and collapses to an empty one. Repeated
    rows and null ids are kept.
    """
    return map_texts(docs, _FOUND, _describe)


def run_digests(docs: DataFrame) -> DataFrame:
    """A summary of ``periodic_runs``: the longest run, and digests of the rest.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``. Of runs of equal length, the first by start, then
    period, counts; without runs, its four columns are null.
    """
    def line(run: Column) -> Column:
        return F.concat_ws(",", *[run[x].cast("string") for x in ("start", "length", "period")])

    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    length, period = -F.col("longest.shortness"), F.col("longest.period")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"),
        "longest.period", F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
