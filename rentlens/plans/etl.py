"""The daily listing chain: land raw snapshots, stage, export, publish."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.listing import flatten_string_arrays
from rentlens.operators.staging import clean_listing_rows as clean_rows
from rentlens.session import fresh_dir, lake_dir
from rentlens.sources import layers
from rentlens.sources.tables import snapshots

DEFAULT_RUN_DATE = "2026-04-30"


def clean_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging clean-up of every raw snapshot row."""
    return clean_rows(snapshots(spark, data_dir))


def price_by_city_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing prices by city and room type in the newest cleaned snapshot.

    The newest day is found with one aggregate and pushed into the scan as a
    literal filter; the grouping has a map-side partial aggregate, so a city
    holding most rows costs one combined row per task.
    """
    raw = snapshots(spark, data_dir)
    day = layers.latest_snapshot_date(raw, dt.date.max)
    newest = raw.where(F.col("snapshot_date") == F.lit(day)) if day else raw.where(F.lit(False))
    cleaned = clean_rows(newest)
    return (cleaned.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.sum("price").cast("bigint").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"))
        .withColumn("price_avg", F.col("price_sum") / F.col("priced")))


def ingest_csv(spark: SparkSession, csv_path: str, raw_root: str, run_date: str | dt.date,
               schema=None) -> bool:
    """Land a listing CSV as the raw snapshot of ``run_date``.

    The file is read with a header and doubled-quote escaping (declared
    types when ``schema`` is given, text otherwise) and written in parallel
    under run_date's year/month/day; an empty file writes nothing. Returns
    whether rows were written.
    """
    return layers.write_dated(layers.read_listing_csv(spark, csv_path, schema), raw_root, run_date)


def stage_snapshot(raw: DataFrame, run_date: str | dt.date, staging_root: str) -> DataFrame:
    """Clean the newest raw snapshot on or before ``run_date`` and write it
    under run_date's year/month/day of the staging layer.

    Writes nothing when no snapshot qualifies or no row survives, so earlier
    output stays. Returns the rows written (empty when skipped).
    """
    newest = layers.latest_snapshot(raw, run_date)
    cleaned = clean_rows(newest)
    written = layers.write_dated(cleaned, staging_root, run_date)
    spark = raw.sparkSession
    if not written:
        return spark.createDataFrame([], cleaned.schema)
    return layers.read_dated(spark, staging_root, run_date).select(*cleaned.columns)


def export_business(staged: DataFrame, run_date: str | dt.date, business_root: str) -> tuple[str | None, DataFrame]:
    """Flatten string arrays, stamp processed_date and write
    ``business_root/data-YYYY-MM-DD/data-YYYY-MM-DD.csv``.

    Returns the file path (None when there were no rows) and the rows as the
    file holds them.
    """
    d = layers.as_date(run_date)
    out = flatten_string_arrays(staged).withColumn("processed_date", F.lit(d))
    if out.isEmpty():
        return None, out.where(F.lit(False))
    name = f"data-{d.isoformat()}"
    path = layers.write_single_csv(out, f"{business_root.rstrip('/')}/{name}", f"{name}.csv")
    return path, layers.read_csv_with_schema(out.sparkSession, path, _csv_schema(out.schema))


def _csv_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def stage_latest_snapshot(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Daily staging job over the raw snapshot table."""
    root = fresh_dir(spark, "staging")
    return stage_snapshot(snapshots(spark, data_dir), run_date, root)


def export_business_csv(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Daily business job: stage the run date, then export its dated CSV."""
    staged = stage_snapshot(snapshots(spark, data_dir), run_date, fresh_dir(spark, "staging"))
    _, rows = export_business(staged, run_date, fresh_dir(spark, "business"))
    return rows


def export_staging_parquet(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                           root: str | None = None) -> DataFrame:
    """Deliver the run date's staged listings as one file, ``<root>/YYYY/MM/DD/cleaned_data.parquet``.

    A second run replaces the file. Without staged rows nothing is written and
    an earlier file stays. Returns the file's rows.
    """
    staged = stage_snapshot(snapshots(spark, data_dir), run_date, fresh_dir(spark, "staging"))
    if staged.isEmpty():
        return staged
    root = root or f"{lake_dir(spark)}/deliveries-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    folder = f"{root.rstrip('/')}/{layers.as_date(run_date):%Y/%m/%d}"
    path = layers.write_single_parquet(staged, folder, "cleaned_data.parquet")
    return spark.read.schema(staged.schema).parquet(path)


def read_latest_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2026-04-20") -> DataFrame:
    """Every row of the newest raw snapshot on or before ``as_of``."""
    return layers.latest_snapshot(snapshots(spark, data_dir), as_of)


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, listings, late rows and files of each raw snapshot day.

    The snapshots are landed as the raw layer partitioned by day, then read
    back so the file counts describe that layer.
    """
    raw_root = fresh_dir(spark, "raw_snapshots")
    layers.write_partitioned(snapshots(spark, data_dir), raw_root, ["snapshot_date"])
    raw = spark.read.parquet(raw_root)
    late = F.col("scraped_at") < F.date_sub("snapshot_date", 1).cast("timestamp_ntz")
    stats = raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"))
    return stats.select("snapshot_date", "rows", "listings", "late_rows", "files")


PRICE_BY_CITY_ROOM_SQL = """
WITH s AS (SELECT * FROM listing_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots)),
c AS (SELECT city, room_type,
             CAST(floor(round(exp(log_price), 6)) AS INTEGER) AS price
      FROM s
      WHERE zipcode IS NOT NULL AND (length(zipcode) = 5 OR ends_with(zipcode, '.0'))
        AND TRY_CAST(trunc(TRY_CAST(zipcode AS DOUBLE)) AS BIGINT) IS NOT NULL)
SELECT city, room_type, CAST(count(*) AS BIGINT) AS listings, CAST(count(price) AS BIGINT) AS priced,
       CAST(sum(price) AS BIGINT) AS price_sum, min(price) AS price_min, max(price) AS price_max,
       sum(price) / count(price) AS price_avg
FROM c GROUP BY city, room_type
"""

CLEAN_LISTING_ROWS_SQL = """
SELECT id, snapshot_date, scraped_at, log_price,
       CAST(floor(round(exp(log_price), 6)) AS INTEGER) AS price,
       property_type, room_type,
       regexp_replace(translate(coalesce(amenities, ''), '[]"', ''), ',\\s*', ', ', 'g') AS amenities,
       accommodates, bathrooms, bed_type, cancellation_policy, cleaning_fee, city, first_review,
       host_has_profile_pic, host_identity_verified, host_response_rate, host_since, instant_bookable,
       last_review,
       CASE WHEN latitude IS NOT NULL THEN printf('%.6f', latitude) END AS latitude,
       CASE WHEN longitude IS NOT NULL THEN printf('%.6f', longitude) END AS longitude,
       neighbourhood, number_of_reviews, review_scores_rating,
       printf('%05d', TRY_CAST(trunc(TRY_CAST(zipcode AS DOUBLE)) AS BIGINT)) AS zipcode,
       bedrooms, beds
FROM listing_snapshots
WHERE zipcode IS NOT NULL AND (length(zipcode) = 5 OR ends_with(zipcode, '.0'))
  AND TRY_CAST(trunc(TRY_CAST(zipcode AS DOUBLE)) AS BIGINT) IS NOT NULL
"""

READ_LATEST_SNAPSHOT_SQL = """
SELECT * FROM listing_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots WHERE snapshot_date <= DATE '2026-04-20')
"""
