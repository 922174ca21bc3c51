"""Hard negatives for contrastive training, by a vertical scan of vectors.

For an anchor, its positives are the rows of its own label that score best.
Hard negatives are rows of other labels that score well too, but not as well
as the positive: a window of shares of the positive's score, as rows above it
may be positives with a wrong label.

A tile of rows is stored dimension by dimension. An anchor reads its largest
dimensions first. What the rest can still add is known from each dimension's
smallest and largest value, so after a few dimensions most rows can't reach
the window any more, or can't be among its best, and drop out of the
candidate bitmap. The few that are left get their exact score.

Anchors and rows meet in tiles of fixed sizes. A label may hold any share of
the rows, as tiles don't follow labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.session import written

#: Components in a tile of rows, and anchors in a tile of anchors.
TILE_COMPONENTS = 1 << 20
TILE_ANCHORS = 2_048
#: Dimensions read before the bitmap shrinks again.
STEP = 8
#: Ends of a window that no score reaches.
LOWEST, HIGHEST = -(1 << 62), 1 << 62

_WINDOWS = "array<struct<positive_id: bigint, low: bigint, high: bigint>>"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()),
                    ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(weights: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A column for each vector; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(weights).to_numpy()
    matrix = np.zeros((len(weights), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(weights).to_numpy()
    return np.ascontiguousarray(matrix.T)


class Tile:
    """Rows stored by dimension; ``ids`` and ``labels`` have a value for each row."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.lowest, self.highest = columns.min(axis=1), columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best candidates in each window from ``low`` to ``high``.

        ``candidates`` is a bitmap of the rows. Equal scores go to smaller ids.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.lowest, anchor * self.highest
        least, most = (np.append(np.cumsum(x[order][::-1])[::-1], 0) for x in
                       (np.minimum(*ends), np.maximum(*ends)))
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), STEP):
            read = order[start:start + STEP]
            scores += anchor[read] @ self.columns[read[:, None], rows]
            end = start + len(read)
            worst, best = scores + least[end], scores + most[end]
            useful = np.zeros(len(rows), bool)
            for bottom, top in zip(low, high, strict=True):
                bar = bottom
                certain = worst[(worst >= bottom) & (best <= top)]
                if len(certain) >= k:  # k rows are known to be in the window and to reach this score
                    bar = np.partition(certain, len(certain) - k)[len(certain) - k]
                useful |= (best >= bar) & (worst <= top)
            rows, scores = rows[useful], scores[useful]
            if not len(rows):
                break
        for bottom, top in zip(low, high, strict=True):
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            yield self.ids[rows[first]], scores[first]


def _best_in_windows(anchors: DataFrame, rows: DataFrame, tiles: tuple[int, int], dimensions: int,
                     k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, rank, vec_id, score``: the ``k`` best rows of each window.

    ``anchors`` has ``anchor_id, anchor_label, anchor, windows``. Only rows of the
    anchor's label, or only those of others, are candidates. ``tiles`` are the
    numbers of row and anchor tiles.
    """
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        tile = Tile(right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["weights"], dimensions))
        found = []
        for anchor_id, label, anchor, windows in zip(
                left["anchor_id"].to_pylist(), left["anchor_label"].to_pylist(),
                _matrix(left["anchor"], dimensions).T, left["windows"].to_pylist(), strict=True):
            candidates = (tile.labels == label) == same_label
            candidates &= tile.ids != anchor_id
            low, high = (np.array([x[end] for x in windows], np.int64) for end in ("low", "high"))
            for window, (ids, scores) in zip(windows, tile.scan(anchor, candidates, low, high, k), strict=True):
                found += [(anchor_id, window["positive_id"], *hit)
                          for hit in zip(ids.tolist(), scores.tolist(), strict=True)]
        columns = zip(*found, strict=True) if found else [[]] * len(_FOUND)
        return pa.table([pa.array(x, pa.int64()) for x in columns], schema=_FOUND)

    row_tile, anchor_tile = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in tiles)

    tile = ["row_tile", "anchor_tile"]
    found = (anchors.withColumn("row_tile", row_tile).groupBy(*tile)
             .cogroup(rows.withColumn("anchor_tile", anchor_tile).groupBy(*tile))
             .applyInArrow(search, from_arrow_schema(_FOUND)))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label`` and ``weights``, an array of integers;
    further columns are left out. Scores are inner products with the anchor;
    missing last components count as zero. Anchors are the rows for which
    ``is_anchor`` holds. Each is paired with the ``positives`` best other rows
    of its label, and each pair with the ``negatives`` best rows of other
    labels that score between the two percentages of the positive's score, the
    ends included. Equal scores go to the smaller id.

    Rows with a null id, label, array or component take no part. Of rows that repeat an
    id, the one with the smallest label, then array, counts. A pair without
    such a negative has no row; an empty table gives an empty result.
    """
    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND NOT exists(weights, x -> x IS NULL)"
    usable = (vectors.where(whole)
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                      F.col("weights").cast("array<bigint>").alias("weights"), is_anchor.alias("is_anchor"))
              .groupBy("vec_id").agg(F.min(F.struct("label", "weights", "is_anchor")).alias("row"))
              .select("vec_id", "row.*"))
    usable = written(usable)
    n_rows, n_anchors, dimensions = usable.agg(
        F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()

    tiles = n_rows * dimensions // TILE_COMPONENTS + 1, n_anchors // TILE_ANCHORS + 1
    row_tile, anchor_tile = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in tiles)

    rows = usable.select("vec_id", "label", "weights", row_tile.alias("row_tile"))
    everything = F.array(F.struct(F.lit(None).alias("positive_id"), F.lit(LOWEST).alias("low"),
                                  F.lit(HIGHEST).alias("high"))).cast(_WINDOWS)
    anchors = usable.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
        F.col("weights").alias("anchor"), everything.alias("windows"), anchor_tile.alias("anchor_tile"))

    best = written(_best_in_windows(anchors, rows, tiles, dimensions, positives, same_label=True)
                        .select("anchor_id", F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score")))
    # Whole numbers divided exactly: the remainder is taken off first.
    score = F.col("positive_score")
    below, above = -low_percent * score, high_percent * score
    low = -((below - F.pmod(below, F.lit(100))) / 100).cast("long")
    high = ((above - F.pmod(above, F.lit(100))) / 100).cast("long")
    windows = best.where(low <= high).groupBy("anchor_id").agg(F.collect_list(F.struct(
        "positive_id", low.alias("low"), high.alias("high"))).cast(_WINDOWS).alias("windows"))
    found = _best_in_windows(anchors.drop("windows").join(windows, "anchor_id"), rows, tiles,
                             dimensions, negatives, same_label=False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
