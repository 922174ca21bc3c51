"""Statistical cleaning: imputation, outlier replacement, rare categories.

Each operator learns a small table of statistics with a distributed aggregate
(a few numbers per column) and applies it with a projection. Statistics that
feed a projection are collected to the driver only when their size is bounded
by the number of columns or by an explicit k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.stats import frequency_table, quantiles_from_frequencies, ranked_values
from rentlens.session import written


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column's non-null values."""
    q = quantiles_from_frequencies(frequency_table(df, columns), [0.5], ["median"]).collect()
    found = {r["column"]: r["median"] for r in q}
    return {c: found.get(c) for c in columns}


def impute_median(df: DataFrame, columns: Sequence[str], stats: dict[str, float | None] | None = None) -> DataFrame:
    """Replace NULLs with the column median; outputs are double."""
    stats = medians(df, columns) if stats is None else stats
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(stats.get(c)).cast("double")) for c in columns
    })


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest value.

    Counts come from a map-side combined (column, value) aggregate, so a hot
    value costs no more than a rare one.
    """
    counts = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
              .unpivot([], list(columns), "column", "value")
              .where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    best = counts.groupBy("column").agg(
        F.min_by(F.struct(F.col("value")), F.struct(-F.col("rows"), F.col("value"))).alias("best"))
    found = {r["column"]: r["best"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def impute_mode(df: DataFrame, columns: Sequence[str], stats: dict[str, str | None] | None = None) -> DataFrame:
    """Replace NULLs with the column's most frequent value."""
    stats = modes(df, columns) if stats is None else stats
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(stats.get(c)).cast(df.schema[c].dataType))
                           for c in columns})


def fence_stats(freq: DataFrame, k: float = 1.5) -> DataFrame:
    """q1, median, q3 and IQR fences per column of a frequency table."""
    q = quantiles_from_frequencies(freq, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("column", "median", (F.col("q1") - k * iqr).alias("low"), (F.col("q3") + k * iqr).alias("high"))


def replace_outliers_once(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Values strictly outside the IQR fences become the column median."""
    rounds = [_collect_fences(fence_stats(frequency_table(df, columns), k), columns)]
    return apply_outlier_rounds(df, columns, {c: [r[c]] for r in rounds for c in columns if r.get(c)})


def _collect_fences(stats: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    return {r["column"]: (r["low"], r["high"], r["median"]) for r in stats.collect() if r["column"] in columns}


class _Remaining:
    """The values of a column after some rounds of replacement, by their places in its sorted original.

    What is left of the original is one stretch of places, as each round cuts
    both ends. The replaced values are a few medians. So any place among the
    present values is either a median or a place in the original.
    """

    def __init__(self, n: int):
        self.n, self.first, self.end = n, 0, n
        self.medians: list[tuple[float, int, int]] = []  # value, originals below it, how many

    def locate(self, place: int) -> tuple[float | None, int]:
        """The median at a place of the sorted present values, or None and the place in the original."""
        inserted = 0
        for value, below, count in sorted(self.medians):
            start = min(max(below, self.first), self.end) - self.first + inserted
            if place < start:
                break
            if place < start + count:
                return value, 0
            inserted += count
        return None, self.first + place - inserted

    def replace(self, low: float, high: float, median: float, below_low: int, upto_high: int,
                below_median: int) -> bool:
        """Turn all values outside the fences into the median; whether there were any."""
        first = min(max(self.first, below_low), self.end)
        end = max(min(self.end, upto_high), first)
        kept = [x for x in self.medians if low <= x[0] <= high]
        outside = self.n - (end - first) - sum(count for *_, count in kept)
        self.first, self.end = first, end
        self.medians = [*kept, (median, below_median, outside)] if outside else kept
        return outside > 0


def _values_at(index: DataFrame, places: set[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """The original values at places of the sorted columns."""
    if not places:
        return {}
    asked = index.sparkSession.createDataFrame(sorted(places), "column string, place long")
    here = (F.col("upto") - F.col("freq") <= F.col("place")) & (F.col("place") < F.col("upto"))
    found = index.join(F.broadcast(asked), "column").where(here).select("column", "place", "value").collect()
    return {(column, place): value for column, place, value in found}


def _counts_below(index: DataFrame, bounds: set[tuple[str, float, bool]]) -> dict[tuple[str, float, bool], int]:
    """How many original values are below each bound, or also equal to it where its flag is set."""
    asked = index.sparkSession.createDataFrame(sorted(bounds), "column string, bound double, equal boolean")
    below = (F.col("value") < F.col("bound")) | (F.col("equal") & (F.col("value") == F.col("bound")))
    found = (index.join(F.broadcast(asked), "column").where(below).groupBy("column", "bound", "equal")
             .agg(F.max("upto")).collect())
    return {**dict.fromkeys(bounds, 0), **{tuple(row[:3]): row[3] for row in found}}


def outlier_rounds(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                   max_rounds: int = 100) -> dict[str, list[tuple[float, float, float]]]:
    """Learn the rounds of median replacement that leave no outliers.

    A round computes the interpolated quartiles and median of a column's
    current values, replaces values strictly outside the fences with that
    median, and repeats until nothing is outside; a column needing more than
    ``max_rounds`` rounds fails the job. Returns (low, high, median) per round.

    The distinct values are ranked once and written as an index. No round
    changes it: all columns together look up the few places and counts they
    need, whatever the size of the table.
    """
    index = written(ranked_values(frequency_table(df, columns)), "ranked-values")
    remaining = {row["column"]: _Remaining(row["n"]) for row in
                 index.groupBy("column").agg(F.max("n").alias("n")).collect()}
    learned: dict[str, list[tuple[float, float, float]]] = {c: [] for c in columns}
    active = list(remaining)
    for done in range(max_rounds + 1):
        quartiles = {}
        for column in active:
            places = [p * (remaining[column].n - 1) for p in (0.25, 0.5, 0.75)]
            quartiles[column] = [(remaining[column].locate(math.floor(x)), remaining[column].locate(math.ceil(x)),
                                  x - math.floor(x)) for x in places]
        values = _values_at(index, {(column, place) for column, found in quartiles.items()
                                    for pair in found for median, place in pair[:2] if median is None})
        fences = {}
        for column, found in quartiles.items():
            ends = [[values[column, place] if median is None else median for median, place in pair[:2]]
                    for pair in found]
            q1, median, q3 = (lo + (hi - lo) * part for (lo, hi), (*_, part) in zip(ends, found))
            fences[column] = q1 - k * (q3 - q1), q3 + k * (q3 - q1), median
        counts = _counts_below(index, {(column, bound, at == 1) for column, found in fences.items()
                                       for at, bound in enumerate(found)}) if fences else {}
        active = [column for column, (low, high, median) in fences.items() if remaining[column].replace(
            low, high, median, counts[column, low, False], counts[column, high, True], counts[column, median, False])]
        if not active:
            return learned
        if done == max_rounds:
            raise RuntimeError(f"outlier replacement of {active} did not settle within {max_rounds} rounds")
        for column in active:
            learned[column].append(fences[column])
    return learned


def apply_outlier_rounds(df: DataFrame, columns: Sequence[str],
                         rounds: dict[str, list[tuple[float, float, float]]]) -> DataFrame:
    """Replay learned rounds on each row: one fold over a literal array per column."""
    out = {}
    for c in columns:
        steps = rounds.get(c) or []
        x = F.col(c).cast("double")
        if not steps:
            out[c] = x
            continue
        arr = F.array(*[F.struct(F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"),
                                 F.lit(med).cast("double").alias("med")) for lo, hi, med in steps])
        out[c] = F.aggregate(arr, x, lambda acc, s: F.when(acc.isNull(), acc)
                             .when((acc < s["lo"]) | (acc > s["hi"]), s["med"]).otherwise(acc))
    return df.withColumns(out)


def replace_outliers_until_stable(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                                  max_rounds: int = 100) -> DataFrame:
    return apply_outlier_rounds(df, columns, outlier_rounds(df, columns, k, max_rounds))


def rare_values(df: DataFrame, column: str, k: int) -> list[str]:
    """The k least frequent non-null values (ties by value); at most k items."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return [r[column] for r in counts.orderBy(F.asc("rows"), F.asc(column)).limit(k).collect()]


def collapse_values(df: DataFrame, column: str, values: Sequence[str], other: str = "Other") -> DataFrame:
    """Map the listed values to ``other``; NULL and unlisted values pass."""
    if not values:
        return df
    return df.withColumn(column, F.when(F.col(column).isin(list(values)), F.lit(other)).otherwise(F.col(column)))
