"""Exact top-k search with block-at-a-time pruning.

Rows are vectors of integer term weights. They are cut into blocks of
neighbouring ids, and each block keeps the largest and smallest weight of
every term. These give an upper bound of what a query can score in the block.
A query visits its blocks from the highest bound down, scores all rows of a
block through the block's forward index, and stops as soon as the next bound
lies below its k-th best score.

Queries and rows meet in tiles: a range of rows and a group of queries of
fixed sizes, so no task grows with the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK_ROWS = 256
#: Rows and queries of a tile.
TILE_ROWS = 8_192
TILE_QUERIES = 4_096

_FOUND = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()),
                    ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_weights(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if any is null or not finite."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    weights = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(~F.exists(vector, unusable), weights)


def _matrix(weights: pa.ChunkedArray, terms: int) -> np.ndarray:
    """A row for each vector; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(weights).to_numpy()
    matrix = np.zeros((len(weights), terms), np.int64)
    matrix[np.arange(terms) < lengths[:, None]] = pc.list_flatten(weights).to_numpy()
    return matrix


def search_tile(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray,
                rows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``k`` best rows for each query, best first.

    Equal scores go to the smaller id. Rows with the query's id don't count.
    ``row_ids`` ascend.
    """
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    highest = np.maximum.reduceat(rows, starts)
    lowest = np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    orders = np.argsort(-bounds, axis=1, kind="stable")
    found = []
    for query_id, query, bound, order in zip(query_ids, queries, bounds, orders, strict=True):
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for block in order:
            full = len(ids) == k
            if full and bound[block] < scores[-1]:
                break
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            new_ids, new_scores = row_ids[part], rows[part] @ query
            use = new_ids != query_id
            if full:
                use &= new_scores >= scores[-1]
            if use.any():
                ids = np.concatenate([ids, new_ids[use]])
                scores = np.concatenate([scores, new_scores[use]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
        found.append((ids, scores))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best rows.

    ``vectors`` has ``vec_id`` and ``weights``, an array of integers; the
    score is the inner product, and missing last components count as zero.
    Queries are the rows for which ``is_query`` holds, searched against all
    rows with another id. Rows without id or weights take no part. A row that
    is repeated exactly is one query, but each of its copies can be found. An
    empty table gives an empty result.
    """
    rows = (vectors.where("vec_id IS NOT NULL AND weights IS NOT NULL")
            .select(F.col("vec_id").cast("long").alias("vec_id"), "weights",
                    F.xxhash64("weights").alias("query_key"), is_query.alias("is_query")))
    n_rows, n_queries, terms = rows.agg(
        F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    row_tiles, query_tiles = n_rows // TILE_ROWS + 1, n_queries // TILE_QUERIES + 1

    searched = (rows.repartitionByRange(row_tiles, "vec_id", "query_key")
                .select("vec_id", "weights", F.spark_partition_id().alias("row_tile"))
                .withColumn("query_tile", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1)))))
    queries = (rows.where("is_query").dropDuplicates(["vec_id", "query_key"])
               .select(F.col("vec_id").alias("query_id"), "query_key", "weights",
                       F.pmod(F.xxhash64("vec_id", "query_key"), F.lit(query_tiles))
                       .cast("int").alias("query_tile"))
               .withColumn("row_tile", F.explode(F.sequence(F.lit(0), F.lit(row_tiles - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        right = right.sort_by("vec_id")
        best = search_tile(left["query_id"].to_numpy(), _matrix(left["weights"], terms),
                           right["vec_id"].to_numpy(), _matrix(right["weights"], terms), k)
        sizes = [len(ids) for ids, _ in best]
        return pa.table([np.repeat(left["query_id"].to_numpy(), sizes),
                         np.repeat(left["query_key"].to_numpy(), sizes),
                         np.concatenate([ids for ids, _ in best]),
                         np.concatenate([scores for _, scores in best])], schema=_FOUND)

    tile = ["row_tile", "query_tile"]
    found = (queries.groupBy(*tile).cogroup(searched.groupBy(*tile))
             .applyInArrow(search, from_arrow_schema(_FOUND)))
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
