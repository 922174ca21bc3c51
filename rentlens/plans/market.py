"""Market jobs: prices against comparable listings, what amenities are worth, drift of the model's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import market as M
from rentlens.operators.encoding import canonical_tags
from rentlens.operators.history import dedupe_listing_days
from rentlens.operators.staging import clean_listing_rows
from rentlens.plans.etl import CLEAN_LISTING_ROWS_SQL
from rentlens.sources.layers import latest_snapshot
from rentlens.sources.tables import amenity_aliases, exports, snapshots

DRIFT_NUMERIC = ["price", "accommodates", "bathrooms", "bedrooms", "beds", "number_of_reviews",
                 "review_scores_rating", "latitude", "longitude"]
DRIFT_CATEGORICAL = ["property_type", "room_type", "cancellation_policy", "cleaning_fee", "city",
                     "host_identity_verified", "instant_bookable"]


def newest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of the newest snapshot, each listing with its latest scrape."""
    newest = latest_snapshot(snapshots(spark, data_dir), "9999-12-31")
    return clean_listing_rows(dedupe_listing_days(newest))


def price_against_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current listing's price against the median of its ten nearest comparable listings.

    Listings are comparable with equal room type and capacity, wherever they
    are. Those without a price, a place or one of the two are left out.
    """
    listings = newest_listings(spark, data_dir).select(
        "id", "price", "room_type", "accommodates", F.col("latitude").try_cast("double").alias("lat"),
        F.col("longitude").try_cast("double").alias("lon")).na.drop().where("lat != 0 OR lon != 0")
    near = M.nearest_comparables(listings, ["room_type", "accommodates"])
    return listings.join(near, "id", "left").select(
        "id", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "farthest_m", "median_price",
        F.try_divide("price", "median_price").alias("ratio"))


def amenity_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer listings with each amenity are than others of the same city, room type and capacity."""
    listings = exports(spark, data_dir).dropDuplicates(["id"]).where("log_price IS NOT NULL")
    tags = canonical_tags(listings, amenity_aliases(spark, data_dir), ["id"])
    return M.tag_price_effects(listings, tags, ["city", "room_type", "accommodates"])


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the newest snapshot has moved from the export that the price models learnt from."""
    def read(df: DataFrame) -> DataFrame:
        return df.withColumns({name: F.col(name).try_cast("double") for name in ("latitude", "longitude")})

    return M.distribution_drift(read(exports(spark, data_dir).dropDuplicates(["id"])),
                                read(newest_listings(spark, data_dir)), DRIFT_NUMERIC, DRIFT_CATEGORICAL)


_NEWEST_SQL = f"""
newest AS (SELECT DISTINCT c.* FROM ({CLEAN_LISTING_ROWS_SQL}) c
           JOIN (SELECT id, max(scraped_at) AS scraped_at FROM listing_snapshots
                 WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots) GROUP BY id) l
             ON c.id = l.id AND c.scraped_at = l.scraped_at
           WHERE c.snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots))"""

PRICE_AGAINST_COMPARABLES_SQL = f"""
WITH {_NEWEST_SQL},
l AS (SELECT id, price, room_type, accommodates, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
      FROM newest WHERE price IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL
        AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND NOT (CAST(latitude AS DOUBLE) = 0 AND CAST(longitude AS DOUBLE) = 0)),
pairs AS (SELECT a.id, b.id AS other, b.price, CAST(round(2 * 6371000 * asin(least(1.0, sqrt(
                 pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS m
          FROM l a JOIN l b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY m, other) <= 10),
s AS (SELECT id, count(*) AS n, max(m) AS far, quantile_cont(price, 0.5) AS med FROM near GROUP BY id)
SELECT l.id, l.price, CAST(coalesce(s.n, 0) AS INTEGER) AS comparables, s.far AS farthest_m,
       CAST(s.med AS DOUBLE) AS median_price, l.price / nullif(s.med, 0) AS ratio
FROM l LEFT JOIN s ON l.id = s.id
"""

AMENITY_PRICE_EFFECT_SQL = """
WITH l AS (SELECT DISTINCT id, city, room_type, accommodates, log_price, amenities
           FROM listing_exports WHERE log_price IS NOT NULL),
x AS (SELECT id, regexp_replace(unnest(string_split(translate(amenities, '{}"', ''), ',')), '^ ', '') AS tag FROM l),
t AS (SELECT DISTINCT x.id, coalesce(a.canonical, x.tag) AS tag
      FROM x LEFT JOIN amenity_aliases a ON x.tag = a.variant WHERE x.tag <> ''),
g AS (SELECT tag, count(*) AS with_tag,
             avg(l.log_price) - (SELECT avg(o.log_price) FROM l o
                                 WHERE o.city IS NOT DISTINCT FROM l.city
                                   AND o.room_type IS NOT DISTINCT FROM l.room_type
                                   AND o.accommodates IS NOT DISTINCT FROM l.accommodates
                                   AND NOT EXISTS (SELECT 1 FROM t u WHERE u.id = o.id AND u.tag = t.tag)) AS gap
      FROM t JOIN l USING (id) GROUP BY tag, l.city, l.room_type, l.accommodates)
SELECT tag, count(*) AS groups, CAST(sum(with_tag) AS BIGINT) AS listings, sum(gap * with_tag) / sum(with_tag) AS effect
FROM g WHERE gap IS NOT NULL GROUP BY tag
"""


def _shares_sql(name: str) -> str:
    """One row per column: greatest gap of cumulative shares, or half the sum of the gaps."""
    ordered = name in DRIFT_NUMERIC
    value = f"CAST({name} AS {'DOUBLE' if ordered else 'VARCHAR'})"
    both = (f"SELECT {value} AS v, 1.0 / count({name}) OVER () AS w FROM old WHERE {name} IS NOT NULL UNION ALL "
            f"SELECT {value}, -1.0 / count({name}) OVER () FROM newest WHERE {name} IS NOT NULL")
    gaps = f"SELECT v, sum(w) AS w FROM ({both}) GROUP BY v"
    distance = (f"SELECT max(abs(s)) FROM (SELECT sum(w) OVER (ORDER BY v) AS s FROM ({gaps}))" if ordered
                else f"SELECT sum(abs(w)) / 2 FROM ({gaps})")
    filled = f"(SELECT count({name}) FROM old) > 0 AND (SELECT count({name}) FROM newest) > 0"
    missing = ", ".join(f"(SELECT 1 - count({name}) / nullif(count(*), 0) FROM {side})" for side in ("old", "newest"))
    return f"SELECT '{name}', CASE WHEN {filled} THEN ({distance}) END, {missing}"


MODEL_INPUT_DRIFT_SQL = f"""
WITH {_NEWEST_SQL}, old AS (SELECT DISTINCT * FROM listing_exports)
SELECT * FROM ({" UNION ALL ".join(map(_shares_sql, [*DRIFT_NUMERIC, *DRIFT_CATEGORICAL]))})
  AS drift("column", distance, missing_old, missing_new)
"""
