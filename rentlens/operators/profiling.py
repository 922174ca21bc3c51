"""Profiling operators: each is one lazy aggregate returning a small table.

All of them take the columns to profile as arguments; the listing-specific
column lists live in :mod:`rentlens.schema` and the jobs in
:mod:`rentlens.plans`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.stats import (
    bias_adjusted_skewness,
    exact_quantiles,
    frequency_table,
    long_values,
    quantiles_from_frequencies,
)
from rentlens.session import checkpointed


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows and columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-null count of every column."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString().lower()).alias("type"),
                 F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Nulls per column and their share of all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"),
                     (F.col(f"n{i}") / F.col("_rows")).alias("share"))
            for i, c in enumerate(df.columns)]
    out = wide.select(F.inline(F.array(*rows)))
    if only_missing:
        out = out.where(F.col("nulls") > 0)
    return out.orderBy("_pos").drop("_pos")


def null_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per set of null columns, named in table order."""
    columns = list(columns or df.columns)
    flags = F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in columns])
    pattern = F.filter(flags, lambda x: x.isNotNull())
    return (df.select(pattern.alias("null_columns"))
            .groupBy("null_columns").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, copies and rows repeating a ``key`` combination.

    Whole rows are never shuffled: each row is reduced to its key and the
    SHA-256 digest of all its columns, which tells any two different rows apart.
    """
    digests = df.select(*key, F.unhex(F.sha2(F.to_json(F.struct(*map(_exact_text, df.schema))), 256)).alias("_row"))
    per_key = (digests.groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    totals = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
                         F.count(F.lit(1)).alias("_keys"))
    return totals.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                         (F.col("rows") - F.col("_keys")).alias("repeated_listing_days"))


def _exact_text(field: T.StructField) -> Column:
    """A column of a simple type as text that differs whenever its values do."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0).cast(field.dataType)  # zeros of either sign are equal
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("string").alias(field.name)


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Whether ``key`` is unique, and how much it repeats."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_n") > 1).alias("repeated_ids"),
        F.max("_n").cast("bigint").alias("max_rows_per_id"),
    ).select("rows", "distinct_ids", "repeated_ids",
             F.coalesce(F.col("max_rows_per_id"), F.lit(0)).alias("max_rows_per_id"),
             (F.col("repeated_ids") == 0).alias("is_unique"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width histograms over min..max, the maximum in the last bin.

    A constant column is widened by 0.5 each way. Empty bins are emitted.
    The per-column range table has one row per column, so broadcasting it is
    bounded by the column list.
    """
    values = long_values(df, columns)
    ranges = (values.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
              .select("column",
                      F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                      F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi")))
    raw_bin = F.lit(1) + F.floor((F.col("value") - F.col("lo")) * F.lit(float(bins)) / (F.col("hi") - F.col("lo")))
    counts = (values.join(F.broadcast(ranges), "column")
              .select("column", F.least(raw_bin, F.lit(bins)).cast("int").alias("bin"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = ranges.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("lower"),
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of each column, NULL included, with its row count."""
    return (long_values(df, columns, keep_nulls=True, value_type="string")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("distinct")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass.

    Each value is hashed to 64 bits in its own type (so doubles compare by
    value), the table is unpivoted to (column, hash) and one sketch is kept
    per column; partial sketches are merged after the map side.
    """
    columns = list(columns or df.columns)
    hashed = df.select(*[F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias(f"h{i}")
                         for i, c in enumerate(columns)])
    names = F.array(*[F.lit(c) for c in columns])
    long = (hashed.unpivot([], [f"h{i}" for i in range(len(columns))], "_slot", "h")
            .where(F.col("h").isNotNull())
            .withColumn("column", F.element_at(names, F.substring("_slot", 2, 10).cast("int") + 1)))
    est = long.groupBy("column").agg(F.approx_count_distinct("h", rsd).alias("distinct_estimate"))
    all_cols = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "column string"))
    return (all_cols.join(est, "column", "left")
            .select("column", F.coalesce(F.col("distinct_estimate"), F.lit(0)).alias("distinct_estimate")))


def dependency_violations(df: DataFrame, key: str, dependent: str) -> DataFrame:
    """Values of ``key`` that map to more than one ``dependent`` value.

    NULL keys are skipped; a NULL dependent counts as a value of its own.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct(F.struct(F.col(dependent))).alias("cities"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("cities") > 1))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column.

    The table is scanned once into a (column, value, freq) table; moments are
    taken from it in two passes (mean, then squared deviations), so the cost
    after the scan follows the number of distinct values.
    """
    freq = checkpointed(frequency_table(df, columns))
    first = freq.groupBy("column").agg(
        F.sum("freq").alias("count"),
        (F.sum(F.col("value") * F.col("freq")) / F.sum("freq")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    dev = (freq.join(F.broadcast(first.select("column", "mean")), "column")
           .groupBy("column").agg(F.sum(F.col("freq") * (F.col("value") - F.col("mean")) ** 2).alias("_ss")))
    moments = first.join(dev, "column").withColumn(
        "std", F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))))
    quarts = quantiles_from_frequencies(freq, [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    all_cols = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "column string"))
    return (all_cols.join(moments, "column", "left").join(quarts, "column", "left")
            .select("column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, unique, top and freq of text columns.

    count is the non-null values; unique the distinct ones; top the most
    frequent value (ties go to the smallest) and freq its count. A hot value
    costs one combined row per task in the (column, value) aggregate.
    """
    counts = (long_values(df, columns, value_type="string")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    per_col = counts.groupBy("column").agg(
        F.sum("rows").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "rows"), F.struct(-F.col("rows"), F.col("value"))).alias("_top"))
    all_cols = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "column string"))
    return (all_cols.join(per_col, "column", "left")
            .select("column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
                    F.col("_top.value").alias("top"), F.col("_top.rows").cast("bigint").alias("freq")))


def select_by_type(df: DataFrame, upto: str | None = None) -> tuple[list[str], list[str]]:
    """Split the columns (up to and including ``upto``) into numeric-or-date
    and the rest; booleans count as categorical."""
    from pyspark.sql import types as T
    numeric, other = [], []
    for f in df.schema.fields:
        is_num = isinstance(f.dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType))
        (numeric if is_num else other).append(f.name)
        if f.name == upto:
            break
    return numeric, other


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartile estimates in one pass; rank error at most count / accuracy."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                     F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"))
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, share and frequency rank of each non-null value per column."""
    counts = (long_values(df, columns, value_type="string")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    per_col = Window.partitionBy("column")
    rank_w = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select("column", "value", "rows",
                         (F.col("rows") / F.sum("rows").over(per_col)).alias("share"),
                         F.row_number().over(rank_w).cast("int").alias("rank"))


def grouping_counts(df: DataFrame, groupings: Sequence[Sequence[str]]) -> DataFrame:
    """Row counts for several groupings in one scan (GROUPING SETS).

    Each output row names its grouping; rows with a NULL in a grouped column
    are left out of that grouping.
    """
    all_cols: list[str] = []
    for g in groupings:
        for c in g:
            if c not in all_cols:
                all_cols.append(c)
    sets = [[F.col(c) for c in g] for g in groupings]
    grouped = (df.groupingSets(sets, *[F.col(c) for c in all_cols])
               .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid")))
    name_expr = None
    keep_expr = None
    for g in groupings:
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in g)
        this = F.col("_gid") == gid
        complete = F.lit(True)
        for c in g:
            complete = complete & F.col(c).isNotNull()
        name_expr = (F.when(this, F.lit(",".join(g))) if name_expr is None
                     else name_expr.when(this, F.lit(",".join(g))))
        keep_expr = (this & complete) if keep_expr is None else keep_expr | (this & complete)
    return (grouped.where(keep_expr)
            .select(name_expr.alias("grouping"), *all_cols, F.col("rows")))


def quartile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, q1, median and q3 per column, exact and interpolated."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    all_cols = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "column string"))
    return (all_cols.join(q, "column", "left")
            .select("column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "q1", "median", "q3"))


def skewness_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-adjusted sample skewness per column, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        n, s = bias_adjusted_skewness(c)
        aggs += [n.alias(f"n{i}"), s.alias(f"s{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("skewness"))
            for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of non-constant columns.

    Each row is expanded into one (pair, a, b) row per unordered pair where
    both values are present; a single grouped aggregate with map-side
    combining then gives each pair's count, covariance and deviations with
    Spark's numerically stable moment aggregates. Columns with zero variance
    over their own values are dropped.
    """
    x = [F.col(c).cast("double") for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    items = [F.when(x[i].isNotNull() & x[j].isNotNull(),
                    F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), x[i].alias("a"), x[j].alias("b")))
             for i, j in pairs]
    long = df.select(F.explode(F.filter(F.array(*items), lambda e: e.isNotNull())).alias("p")).select("p.*")
    stats = long.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_samp("a", "b").alias("cov"),
        F.stddev_samp("a").alias("sa"), F.stddev_samp("b").alias("sb"))
    variance = (df.select(*[x[k].alias(f"v{k}") for k in range(len(columns))])
                .unpivot([], [f"v{k}" for k in range(len(columns))], "_slot", "v")
                .where(F.col("v").isNotNull())
                .groupBy("_slot").agg(F.var_samp("v").alias("var"))
                .where(F.col("var") > 0)
                .select(F.substring("_slot", 2, 10).cast("int").alias("k")))
    names = F.array(*[F.lit(c) for c in columns])
    valid = (F.col("pairs") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0)
    corr = F.when(valid, F.when(F.col("i") == F.col("j"), F.lit(1.0))
                  .otherwise(F.try_divide(F.col("cov"), F.col("sa") * F.col("sb"))))
    keep = (stats.join(F.broadcast(variance.withColumnRenamed("k", "i")), "i")
            .join(F.broadcast(variance.withColumnRenamed("k", "j")), "j"))
    forward = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    backward = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    orders = F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, backward))
    both = keep.select(F.explode(orders).alias("o"), "pairs", corr.alias("corr"))
    return both.select(F.element_at(names, F.col("o.a") + 1).alias("col_a"),
                       F.element_at(names, F.col("o.b") + 1).alias("col_b"),
                       F.col("pairs").cast("bigint").alias("pairs"), "corr")


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Columns with values strictly beyond k IQRs of the quartiles, with counts.

    The fence table has one row per column; it is joined to the frequency
    table (distinct values), never to the rows.
    """
    freq = checkpointed(frequency_table(df, columns))
    q = quantiles_from_frequencies(freq, [0.25, 0.75], ["q1", "q3"])
    fences = q.select("column", "q1", "q3",
                      (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("low_fence"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("high_fence"))
    counts = (freq.join(F.broadcast(fences.select("column", "low_fence", "high_fence")), "column")
              .groupBy("column")
              .agg(F.sum(F.when(F.col("value") < F.col("low_fence"), F.col("freq")).otherwise(0)).alias("below"),
                   F.sum(F.when(F.col("value") > F.col("high_fence"), F.col("freq")).otherwise(0)).alias("above")))
    return (fences.join(counts, "column")
            .select("column", "q1", "q3", "low_fence", "high_fence",
                    F.col("below").cast("bigint").alias("below"), F.col("above").cast("bigint").alias("above"))
            .where((F.col("below") + F.col("above")) > 0))


def bottom_k_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k least frequent non-null values, ties by value, with their rank."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.asc("rows"), F.asc(column)).limit(k)
    return top.select(column, "rows",
                      F.row_number().over(Window.orderBy(F.asc("rows"), F.asc(column))).cast("int").alias("rank"))


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first n rows by ``key`` with their 1-based row number."""
    top = df.orderBy(F.asc(key)).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(F.asc(key))).cast("int"))


def segment_summary(df: DataFrame, segments: Sequence[str], measure: str, rating: str) -> DataFrame:
    """Rows, average/min/max of ``measure`` and average ``rating`` per segment."""
    return df.groupBy(*segments).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(measure).alias(f"{measure}_avg"),
        F.min(measure).alias(f"{measure}_min"),
        F.max(measure).alias(f"{measure}_max"),
        F.avg(rating).alias("rating_avg"),
    )


def text_match(df: DataFrame, equals: Mapping[str, str] | None = None,
               prefixes: Mapping[str, str] | None = None,
               contains: Mapping[str, str] | None = None) -> DataFrame:
    """AND of exact, prefix and substring matches; NULL never matches."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    for c, v in (prefixes or {}).items():
        cond = cond & F.coalesce(F.col(c).startswith(v), F.lit(False))
    for c, v in (contains or {}).items():
        cond = cond & F.coalesce(F.col(c).contains(v), F.lit(False))
    return df.where(cond)
