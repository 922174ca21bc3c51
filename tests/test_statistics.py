"""Worked examples for the statistics, cleaning and scaling operators."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentlens.operators import cleaning as C
from rentlens.operators import encoding as E
from rentlens.operators import profiling as P


def _frame(spark, values):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 "id bigint, x double")


def test_quartiles_example(spark):
    q = P.quartile_table(_frame(spark, [1, 2, 2, 4, 9, 30, None]), ["x"]).first()
    assert (q.n, q.q1, q.median, q.q3) == (6, 2.0, 3.0, 7.75)


def test_quartiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.integers(0, 40, size=301).astype(float))
    q = P.quartile_table(_frame(spark, vals), ["x"]).first()
    assert np.allclose([q.q1, q.median, q.q3], np.quantile(vals, [0.25, 0.5, 0.75]))


def test_skewness_example(spark):
    s = P.skewness_table(_frame(spark, [1, 2, 2, 4, 9, 30]), ["x"]).first()
    assert s.skewness == pytest.approx(2.121093, abs=1e-6)
    assert s.skewness == pytest.approx(pd.Series([1, 2, 2, 4, 9, 30]).skew())
    const = P.skewness_table(_frame(spark, [5, 5, 5]), ["x"]).first()
    assert const.skewness == 0.0
    few = P.skewness_table(_frame(spark, [1, 2]), ["x"]).first()
    assert few.skewness is None


def test_outliers_once_and_until_stable(spark):
    df = _frame(spark, [1, 2, 2, 4, 9, 30, None])
    once = C.replace_outliers_once(df, ["x"]).orderBy("id").collect()
    assert [r.x for r in once] == [1, 2, 2, 4, 9, 3, None]
    stable = C.replace_outliers_until_stable(df, ["x"]).orderBy("id").collect()
    assert [r.x for r in stable] == [1, 2, 2, 4, 2.5, 3, None]
    flat = C.replace_outliers_until_stable(_frame(spark, [5, 5, 5, 5, 9]), ["x"]).collect()
    assert [r.x for r in flat] == [5, 5, 5, 5, 5]


def rounds_by_definition(values):
    """Rounds of median replacement on a plain list."""
    found, values = [], sorted(x for x in values if x is not None)
    while values:
        def at(p):
            place = p * (len(values) - 1)
            low = int(place)
            return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (place - low)
        q1, median, q3 = at(0.25), at(0.5), at(0.75)
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        if all(low <= x <= high for x in values):
            break
        found.append((low, high, median))
        values = sorted(x if low <= x <= high else median for x in values)
    return found


def test_outlier_rounds_equal_their_definition(spark):
    rng = random.Random(4)
    columns = {"x": [1, 2, 2, 4, 9, 30, None, 7, 7, 120, -40, 3.5] * 20,
               "heavy": [round(rng.gauss(0, 1) ** 3, 2) for _ in range(240)],
               "skewed": [rng.choice([1, 1, 1, 2, 3, 50, 900, None]) for _ in range(240)],
               "same": [5] * 240, "none": [None] * 240}
    rows = list(zip(*columns.values(), strict=True))
    df = spark.createDataFrame([tuple(None if v is None else float(v) for v in row) for row in rows],
                               ", ".join(f"{name} double" for name in columns))
    found = C.outlier_rounds(df, list(columns))
    for name, values in columns.items():
        assert found[name] == [pytest.approx(x) for x in rounds_by_definition(values)], name
    assert len(found["heavy"]) >= 2


def test_outlier_round_cap_fails(spark):
    with pytest.raises(Exception):
        C.outlier_rounds(_frame(spark, [1, 2, 2, 4, 9, 30]), ["x"], max_rounds=1)


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a"), (4, "a"), (5, None)], "id bigint, c string")
    assert C.modes(df, ["c"]) == {"c": "a"}
    out = {r.id: r.c for r in C.impute_mode(df, ["c"]).collect()}
    assert out[5] == "a"


def test_standardize_population_deviation(spark):
    df = _frame(spark, [1, 3])
    stats = E.mean_and_pop_std(df, ["x"])
    assert [r.x for r in E.standardize(df, stats).orderBy("id").collect()] == [-1.0, 1.0]


def test_histogram_edges(spark):
    df = _frame(spark, [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10])
    h = P.histograms(df, ["x"], 20).orderBy("bin").collect()
    assert len(h) == 20 and sum(r.rows for r in h) == 11 and h[-1].rows == 1 and h[18].rows == 1
    const = P.histograms(_frame(spark, [3, 3]), ["x"], 20).orderBy("bin").collect()
    assert const[0].lower == 2.5 and const[-1].upper == 3.5 and sum(r.rows for r in const) == 2


def test_amenity_flags_substring_and_synonyms(spark):
    # Made-up amenity lists for the test.
    df = spark.createDataFrame([(1, "{Cable TV, Smartlock}"), (2, "{TV}"), (3, None), (3, None)],
                               "id bigint, amenities string")
    aliases = spark.createDataFrame([("Smartlock", "Smart lock")], "variant string, canonical string")
    got = sorted((r.id, r.tag) for r in E.amenity_flags(df, aliases).collect())
    assert got == [(1, "Cable TV"), (1, "Smart lock"), (1, "TV"), (2, "TV")]


def test_amenity_flags_of_many_rows_are_spread_over_tasks(spark):
    # Made-up amenity lists for the test.
    df = spark.range(60_000).withColumn("amenities", F.lit('{TV,"Cable TV",Wifi}'))
    aliases = spark.createDataFrame([("Wifi", "Internet")], "variant string, canonical string")
    flags = E.amenity_flags(df, aliases).select("tag", F.spark_partition_id().alias("task"))
    counts = flags.groupBy("task", "tag").count().collect()
    assert {r.tag for r in counts} == {"TV", "Cable TV", "Internet"}
    assert sum(r["count"] for r in counts) == 180_000
    assert max(r["count"] for r in counts) < 30_000


def test_grouping_counts_skip_null_groups(spark):
    df = spark.createDataFrame([("a", "x", None), ("a", "x", "c1"), (None, "y", "c1")],
                               "property_type string, room_type string, city string")
    rows = P.grouping_counts(df, [["property_type", "room_type"], ["room_type", "city"]]).collect()
    got = sorted((r.grouping, r.property_type, r.room_type, r.city, r.rows) for r in rows)
    assert got == [("property_type,room_type", "a", "x", None, 2),
                   ("room_type,city", None, "x", "c1", 1), ("room_type,city", None, "y", "c1", 1)]


def test_bucketed_quantiles_match_numpy(spark):
    from rentlens.operators.stats import quantiles_from_frequencies
    rng = np.random.default_rng(11)
    vals = np.round(rng.lognormal(3, 1, size=4000), 3)
    vals[:1500] = 7.0  # one value holding over a third of the rows
    freq = (spark.createDataFrame([("x", float(v)) for v in vals], "column string, value double")
            .groupBy("column", "value").count().withColumnRenamed("count", "freq"))
    for buckets in (1, 7, 64):
        q = quantiles_from_frequencies(freq, [0.1, 0.25, 0.5, 0.75, 0.99], list("abcde"), buckets=buckets).first()
        want = np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.99])
        assert q.n == 4000
        assert np.allclose([q.a, q.b, q.c, q.d, q.e], want, rtol=1e-12)


def test_duplicate_counts_verify_hash_matches(spark):
    import datetime as dt
    d = dt.date(2026, 4, 1)
    # Two different rows whose hashes agree (NULL moves between columns), plus a true copy.
    rows = [(1, d, None, "x"), (1, d, "x", None), (1, d, "x", None), (2, d, "y", "y")]
    df = spark.createDataFrame(rows, "id bigint, snapshot_date date, a string, b string")
    r = P.duplicate_counts(df, ["id", "snapshot_date"]).first()
    assert (r.rows, r.distinct_rows, r.duplicate_rows, r.repeated_listing_days) == (4, 3, 1, 2)


def test_quartiles_of_repeated_values(spark):
    vals = [float(v) for v in range(100)] + [5.0] * 60
    q = P.quartile_table(_frame(spark, vals), ["x"]).first()
    assert np.allclose([q.q1, q.median, q.q3], np.quantile(vals, [0.25, 0.5, 0.75]))


def test_duplicate_counts_shuffle_no_whole_rows(spark):
    df = spark.sql("""SELECT 1L AS id, timestamp_ntz'2026-01-01 10:00:00.000001' AS at, 0.0D AS x, 'a' AS a, NULL AS b
        UNION ALL SELECT 1L, timestamp_ntz'2026-01-01 10:00:00.000002', 0.0D, 'a', NULL
        UNION ALL SELECT 1L, timestamp_ntz'2026-01-01 10:00:00.000001', -0.0D, 'a', NULL
        UNION ALL SELECT 1L, timestamp_ntz'2026-01-01 10:00:00.000001', 0.0D, NULL, 'a'""")
    found = P.duplicate_counts(df, ["id"])
    assert tuple(found.first()) == (4, 3, 1, 3)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
