"""Distributed statistics shared by the profiles, cleaning and features.

Exact quantiles are computed from a frequency table of (column, value, freq):
the table is built with a map-side combined aggregate, so its size is the
number of distinct values rather than the number of rows, and positions are
found with a sort-based running sum that can spill to disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import checkpointed


def long_values(df: DataFrame, columns: Sequence[str], *, keep_nulls: bool = False,
                value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into rows of (column, value), cast to ``value_type``."""
    cast = df.select(*[F.col(c).cast(value_type).alias(c) for c in columns])
    out = cast.unpivot([], list(columns), "column", "value")
    return out if keep_nulls else out.where(F.col("value").isNotNull())


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, freq) over the non-null values of each column."""
    return long_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))


def ranked_values(freq: DataFrame, weight: str = "freq", buckets: int | None = None) -> DataFrame:
    """``freq`` with ``upto``, the weight of all values of the column up to this one, and ``n``, of all.

    So that no task sorts a whole column, the table is partitioned by ranges of
    column and value; every range is sorted on its own and shifted by the
    weight of the ranges before it, which keeps the ranks exact. There are
    ``buckets`` ranges, or as many as Spark makes shuffle partitions of the
    table's size.
    """
    by = ["column", "value"]
    ranged = freq.repartitionByRange(buckets, *by) if buckets else freq.repartitionByRange(*by)
    # The ranges are saved, as a second run could cut them elsewhere.
    bucketed = checkpointed(ranged.withColumn("_b", F.spark_partition_id()))
    totals = bucketed.groupBy("column", "_b").agg(F.sum(weight).alias("_bw"))
    before = Window.partitionBy("column").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "column", "_b",
        F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"),
        F.sum("_bw").over(Window.partitionBy("column")).alias("n"))
    upto_w = (Window.partitionBy("column", "_b").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bucketed.join(offsets, ["column", "_b"])
            .withColumn("upto", F.col("_off") + F.sum(weight).over(upto_w)).drop("_b", "_off"))


def quantiles_from_frequencies(freq: DataFrame, probs: Sequence[float], names: Sequence[str],
                               weight: str = "freq", buckets: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at 0-based position p * (n - 1).

    ``freq`` holds (column, value, <weight>); the result has one row per column
    with ``n`` and one column per name in ``names``. For ``buckets`` see
    :func:`ranked_values`.
    """
    start = F.col("upto") - F.col(weight)
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo < F.col("upto")), F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < F.col("upto")), F.col("value"))).alias(f"_hi{i}"))
    grouped = ranked_values(freq, weight, buckets).groupBy("column").agg(*aggs)
    cols = [F.col("column"), F.col("n").cast("bigint").alias("n")]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return grouped.select(*cols)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Exact interpolated quantiles of each column over its non-null values."""
    return quantiles_from_frequencies(frequency_table(df, columns), probs, names)


def ordered_by_columns(df: DataFrame, columns: Sequence[str], col: str = "column") -> DataFrame:
    """Attach the position of each column name, to keep the caller's order."""
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col(col))
    return df.withColumn("_pos", order).orderBy("_pos").drop("_pos")


def stack_rows(struct_cols: Sequence[Column]) -> Column:
    """Explode a list of same-shaped structs into rows (use with ``inline``)."""
    return F.inline(F.array(*struct_cols))


def bias_adjusted_skewness(c: str) -> tuple[Column, Column]:
    """Aggregates giving (n, skewness) with the sample-size correction.

    skewness = sqrt(n (n - 1)) / (n - 2) * m3 / m2^1.5; NULL below three
    values and 0 for a constant column.
    """
    x = F.col(c).cast("double")
    n = F.count(x)
    wide = n.cast("double")  # the product of two counts leaves 64 bits above 3 billion values
    factor = F.sqrt(wide * (wide - 1)) / (wide - 2)
    skew = (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.var_pop(x) == 0, F.lit(0.0))
            .otherwise(F.skewness(x) * factor))
    return n, skew
