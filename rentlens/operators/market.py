"""Comparing listings with each other: nearest comparables, what a tag is worth, drift between tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.stats import long_values, ranked_values
from rentlens.session import written

EARTH_RADIUS_M = 6_371_000
#: The map is cut into so many columns, and half as many rows, of cells; the last entry is the whole world.
CELLS_AROUND = tuple(4 ** step for step in range(9, 1, -1)) + (1,)


def sphere_distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along the sphere between two points in degrees, in whole metres."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(half), F.lit(1.0)))).cast("long")


def _cell(lat: Column, lon: Column, around: int) -> tuple[Column, Column]:
    size = 360.0 / around
    return F.floor((lat + 90) / size), F.pmod(F.floor((lon + 180) / size), F.lit(around))


def nearest_comparables(listings: DataFrame, alike: Sequence[str], k: int = 10) -> DataFrame:
    """``id, comparables, farthest_m, median_price``: the ``k`` nearest other listings with equal ``alike``.

    ``listings`` has ``id, price, lat, lon`` and the columns ``alike``, without
    nulls. Equal distances go to the smaller id. A listing without any
    comparable has no row.

    The search starts in small map cells: a listing meets those of its own and
    the eight cells around. It is done when its ``k``-th distance is shorter
    than the way out of these cells; the others go on with larger cells. So
    crowded places are settled among few neighbours. Of listings at one place
    only the first ``k + 1`` by id can be a comparable, however many there are.
    """
    order = Window.partitionBy(*alike, "lat", "lon").orderBy("id")
    others = written(listings.withColumn("_turn", F.row_number().over(order)).where(F.col("_turn") <= k + 1)
                     .select(*alike, F.col("id").alias("other"), F.col("price").alias("other_price"),
                             F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon")), "comparables")
    waiting = listings.select("id", "lat", "lon", *alike)
    results = []
    for around in CELLS_AROUND:
        row, column = _cell(F.col("lat"), F.col("lon"), around)
        size = 360.0 / around
        if around == 1:
            rows, columns, way_out = F.array(F.lit(0)), F.array(F.lit(0)), F.lit(1 << 40)
            there = F.lit(0), F.lit(0)
        else:
            steps = [-1, 0, 1]
            rows = F.array(*[row + step for step in steps])
            columns = F.array(*[F.pmod(column + step, F.lit(around)) for step in steps])
            # To the next parallel, or to the next meridian, which is closer together near the poles.
            way_out = F.floor(EARTH_RADIUS_M * F.least(F.lit(size).cast("double") * 3.141592653589793 / 180, F.asin(
                F.cos(F.radians("lat")) * F.sin(F.radians(F.lit(size))))))
            there = _cell(F.col("other_lat"), F.col("other_lon"), around)
        asking = (waiting.withColumn("way_out", way_out).withColumn("_row", F.explode(rows))
                  .withColumn("_column", F.explode(columns)))
        offered = others.withColumns({"_row": there[0], "_column": there[1]})
        distance = sphere_distance_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        nearest = Window.partitionBy("id").orderBy("distance", "other")
        met = (asking.join(offered, [*alike, "_row", "_column"]).where(F.col("id") != F.col("other"))
               .select("id", "way_out", "other", "other_price", distance.alias("distance"))
               .withColumn("_turn", F.row_number().over(nearest)).where(F.col("_turn") <= k))
        found = met.groupBy("id", "way_out").agg(
            F.count("*").cast("int").alias("comparables"), F.max("distance").alias("farthest_m"),
            F.percentile("other_price", F.lit(0.5)).alias("median_price"))
        if around > 1:
            found = found.where((F.col("comparables") == k) & (F.col("farthest_m") < F.col("way_out")))
        results.append(written(found.drop("way_out"), "comparables"))
        if around > 1:
            waiting = written(waiting.join(results[-1].select("id"), "id", "left_anti"), "comparables")
            if waiting.isEmpty():
                break
    return reduce(DataFrame.unionByName, results)


def tag_price_effects(listings: DataFrame, tags: DataFrame, alike: Sequence[str]) -> DataFrame:
    """``tag, groups, listings, effect``: how much dearer listings with a tag are than others like them.

    ``listings`` has ``id, log_price`` and the columns ``alike``, ``tags`` has
    ``id, tag`` without repeats. In each group of listings with equal ``alike``
    (null being a value) in which some have the tag and some don't, the gap is
    the difference of their mean log prices. Those without it are the group's
    totals less those with it, so no row is made for an absent tag.
    """
    group = F.struct(*alike).alias("alike")
    priced = listings.select("id", "log_price", group)
    totals = priced.groupBy("alike").agg(F.count("*").alias("n"), F.sum("log_price").alias("total"))
    tagged = (priced.join(tags, "id").groupBy("alike", "tag")
              .agg(F.count("*").alias("with_tag"), F.sum("log_price").alias("tag_total")))
    gap = (F.col("tag_total") / F.col("with_tag")
           - (F.col("total") - F.col("tag_total")) / (F.col("n") - F.col("with_tag")))
    return (tagged.join(totals, "alike").where("with_tag < n").groupBy("tag")
            .agg(F.count("*").alias("groups"), F.sum("with_tag").alias("listings"),
                 (F.sum(gap * F.col("with_tag")) / F.sum("with_tag")).alias("effect")))


def distribution_drift(old: DataFrame, new: DataFrame, numeric: Sequence[str],
                       categorical: Sequence[str]) -> DataFrame:
    """``column, distance, missing_old, missing_new``: how far each column's values have moved.

    For numbers, the distance is the greatest difference between the two
    tables' cumulative shares: both are merged into one ordered run of values
    whose weight is the difference of their shares, and the running sum of it
    is looked at. For categories it is half the sum of the differences. It is
    null if a table has no value, and so is a share of an empty table.
    """
    columns = [*numeric, *categorical]

    def missing(df: DataFrame, name: str) -> DataFrame:
        wide = df.agg(F.count("*").alias("_n"), *[F.count(c).alias(c) for c in columns])
        rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias(f"n_{name}"), F.try_divide(
            F.col("_n") - F.col(c), F.col("_n")).alias(f"missing_{name}")) for c in columns])
        return wide.select(F.inline(rows))

    sizes = written(missing(old, "old").join(missing(new, "new"), "column"), "drift-sizes")

    def gaps(names: Sequence[str], kind: str) -> DataFrame:
        sides = [long_values(df, names, value_type=kind).withColumn("old", F.lit(side))
                 for df, side in ((old, 1), (new, 0))]
        counts = sides[0].unionByName(sides[1]).groupBy("column", "value").agg(
            F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new"))
        share = F.try_divide("old", "n_old") - F.try_divide("new", "n_new")
        return (counts.join(F.broadcast(sizes), "column").where("n_old > 0 AND n_new > 0")
                .select("column", "value", share.alias("gap")))

    ordered = ranked_values(gaps(numeric, "double"), "gap").groupBy("column").agg(
        F.max(F.abs("upto")).alias("distance"))
    unordered = gaps(categorical, "string").groupBy("column").agg((F.sum(F.abs("gap")) / 2).alias("distance"))
    return (sizes.join(ordered.union(unordered), "column", "left")
            .select("column", "distance", "missing_old", "missing_new"))
