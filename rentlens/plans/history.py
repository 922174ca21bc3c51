"""Listing history jobs over the daily raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import history as H
from rentlens.session import lake_dir
from rentlens.sources.tables import snapshots


def dedupe_listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and day, keeping the latest scrape."""
    return H.dedupe_listing_days(snapshots(spark, data_dir))


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings added, removed or repriced between the two newest snapshots."""
    raw = snapshots(spark, data_dir)
    old, new = H.two_newest_days(raw)
    return H.price_changes(raw, old, new)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's intervals of constant log price."""
    return H.price_intervals(snapshots(spark, data_dir))


def city_daily_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median log price per snapshot day and city, with the change from the
    city's previous snapshot day.

    Each listing counts once per day (its latest scrape). Medians are exact:
    the (day, city) groups go through the same range-bucketed frequency
    table as the column quartiles, so a city holding most rows is split
    across tasks.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from rentlens.operators.stats import quantiles_from_frequencies

    days = H.dedupe_listing_days(snapshots(spark, data_dir).select(
        "id", "snapshot_date", "scraped_at", "city", "log_price"))
    key = F.struct("snapshot_date", "city")
    listings = days.groupBy("snapshot_date", "city").agg(F.count(F.lit(1)).alias("listings"))
    freq = (days.where(F.col("log_price").isNotNull())
            .groupBy(key.alias("column"), F.col("log_price").alias("value"))
            .agg(F.count(F.lit(1)).alias("freq")))
    med = quantiles_from_frequencies(freq, [0.5], ["median_log_price"]).select(
        F.col("column.snapshot_date").alias("snapshot_date"), F.col("column.city").alias("city"),
        "median_log_price")
    same = (listings["snapshot_date"] == med["snapshot_date"]) & listings["city"].eqNullSafe(med["city"])
    out = listings.join(med, same, "left").select(listings["snapshot_date"], listings["city"], "listings",
                                                  "median_log_price")
    prev = F.lag("median_log_price").over(Window.partitionBy("city").orderBy("snapshot_date"))
    return out.withColumn("change", F.col("median_log_price") - prev)


def merge_current_listings(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Current-listings table after merging every snapshot day in date order.

    ``state_root`` holds the merged table between runs; by default a new one
    is started in the lake.
    """
    root = state_root or H.new_state_root(f"{lake_dir(spark)}/current_listings")
    return H.CurrentListings(spark, root).merge(snapshots(spark, data_dir))


_COLS = ("id, snapshot_date, scraped_at, log_price, property_type, room_type, amenities, accommodates, "
         "bathrooms, bed_type, cancellation_policy, cleaning_fee, city, description, first_review, "
         "host_has_profile_pic, host_identity_verified, host_response_rate, host_since, instant_bookable, "
         "last_review, latitude, longitude, name, neighbourhood, number_of_reviews, review_scores_rating, "
         "thumbnail_url, zipcode, bedrooms, beds")

DEDUPE_LISTING_DAYS_SQL = f"""
SELECT DISTINCT {_COLS} FROM (
  SELECT *, max(scraped_at) OVER (PARTITION BY id, snapshot_date) AS _m FROM listing_snapshots)
WHERE scraped_at = _m
"""

CITY_DAILY_PRICE_MEDIANS_SQL = """
WITH day AS (SELECT id, snapshot_date, city, log_price FROM (
          SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY scraped_at DESC) AS rn
          FROM listing_snapshots) WHERE rn = 1),
g AS (SELECT snapshot_date, city, CAST(count(*) AS BIGINT) AS listings,
             quantile_cont(log_price, 0.5) AS median_log_price
      FROM day GROUP BY snapshot_date, city)
SELECT snapshot_date, city, listings, median_log_price,
       median_log_price - lag(median_log_price) OVER (PARTITION BY city ORDER BY snapshot_date) AS change
FROM g
"""

MERGE_CURRENT_LISTINGS_SQL = f"""
WITH r AS (SELECT *, min(snapshot_date) OVER (PARTITION BY id) AS first_seen,
                  row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, scraped_at DESC) AS rn
           FROM listing_snapshots)
SELECT {_COLS}, first_seen FROM r WHERE rn = 1
"""

_PRICE = "CAST(floor(round(exp({c}), 6)) AS INTEGER)"

DAILY_PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT snapshot_date FROM listing_snapshots ORDER BY snapshot_date DESC LIMIT 2),
nd AS (SELECT max(snapshot_date) AS d FROM d), od AS (SELECT min(snapshot_date) AS d FROM d
       HAVING count(*) = 2),
day AS (SELECT id, snapshot_date, log_price FROM (
          SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY scraped_at DESC) AS rn
          FROM listing_snapshots) WHERE rn = 1),
o AS (SELECT id, log_price FROM day WHERE snapshot_date = (SELECT d FROM od)),
n AS (SELECT id, log_price FROM day WHERE snapshot_date = (SELECT d FROM nd))
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       o.log_price AS old_log_price, n.log_price AS new_log_price,
       {_PRICE.format(c='o.log_price')} AS old_price, {_PRICE.format(c='n.log_price')} AS new_price
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE NOT (o.id IS NOT NULL AND n.id IS NOT NULL AND o.log_price IS NOT DISTINCT FROM n.log_price)
"""

LISTING_PRICE_HISTORY_SQL = """
WITH day AS (SELECT id, snapshot_date, log_price FROM (
          SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY scraped_at DESC) AS rn
          FROM listing_snapshots) WHERE rn = 1),
s AS (SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                       OR lag(log_price) OVER w IS DISTINCT FROM log_price THEN 1 ELSE 0 END AS st
      FROM day WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY snapshot_date) AS iv FROM s),
i AS (SELECT id, iv, min(snapshot_date) AS valid_from, arg_min(log_price, snapshot_date) AS log_price,
             CAST(count(*) AS INTEGER) AS days_seen FROM g GROUP BY id, iv)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       log_price, days_seen FROM i
"""
