"""Streaming jobs over the raw listing snapshots, run to completion.

Each job streams the snapshot table's files in batches, every run resuming from
the checkpoint of the one before and the last finding nothing new, then returns
the resulting table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rentlens.schema import SNAPSHOT_COLUMNS
from rentlens.session import fresh_dir
from rentlens.sources.tables import snapshots, table_path
from rentlens.streaming import snapshots as S


def _streams(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """The snapshot table's files, batch by batch, then the whole table again.

    The table is one Parquet file or a folder of them.
    """
    table, path = snapshots(spark, data_dir), table_path(data_dir, "listing_snapshots")
    file_name = path.rpartition("/")[2]
    batches = S.file_batches(table)
    folder = data_dir if batches == [[file_name]] else path
    everything = file_name if folder == data_dir else "*"
    for names in [*("{" + ",".join(batch) + "}" for batch in batches), everything]:
        yield S.snapshot_stream(spark, folder, table.schema, names, max_files_per_trigger=2**31 - 1)


def stream_land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshot stream under its days, exactly once across restarts."""
    root = fresh_dir(spark, "stream-land")
    for stream in _streams(spark, data_dir):
        S.land_snapshots(stream, f"{root}/raw", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/raw").select(*SNAPSHOT_COLUMNS)


def stream_dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (id, scraped_at) from the snapshot stream."""
    root = fresh_dir(spark, "stream-dedup")
    for stream in _streams(spark, data_dir):
        S.dedup_snapshots(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out").select(*SNAPSHOT_COLUMNS)


def stream_city_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-city rows, listings, average log price and last scrape."""
    root = fresh_dir(spark, "stream-city")
    stats = S.CityDailyStats(spark, root, f"{root}/checkpoint")
    for stream in _streams(spark, data_dir):
        stats.start(stream).awaitTermination()
    return stats.result()


_COLS = ", ".join(SNAPSHOT_COLUMNS)

STREAM_LAND_SNAPSHOTS_SQL = f"SELECT {_COLS} FROM listing_snapshots"

STREAM_DEDUP_SNAPSHOTS_SQL = f"SELECT DISTINCT {_COLS} FROM listing_snapshots"

STREAM_CITY_DAILY_STATS_SQL = """
SELECT snapshot_date, city, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS listings,
       avg(log_price) AS avg_log_price, max(scraped_at) AS last_scraped_at
FROM listing_snapshots GROUP BY snapshot_date, city
"""
