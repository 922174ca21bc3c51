"""Streaming jobs over listing snapshot rows.

All three write through sinks that survive restarts: the file sink's commit
log makes landing and deduplication exactly-once, and the running statistics
write one partial per micro-batch under its batch id, so a replayed batch
replaces its own partial instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.sources.layers import path_exists

#: Files this much older than the newest are still read; by default Spark skips them after a week.
MAX_FILE_AGE = "36500d"
#: Rows up to this much behind the newest scrape seen are still deduplicated.
LATENESS = dt.timedelta(days=12)


def snapshot_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Listing snapshot rows from the Parquet files of ``folder`` matching
    ``file_glob`` as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", file_glob).option("latestFirst", False)
            .option("maxFileAge", MAX_FILE_AGE).parquet(folder))


def file_batches(table: DataFrame, lateness: dt.timedelta = LATENESS, batch_bytes: int = 1 << 28) -> list[list[str]]:
    """File names of a snapshot table, in batches that can be streamed one after the other.

    Files that arrive together have no order of their own. A batch ends only
    where every later file starts at most ``lateness`` behind the newest scrape
    seen, so none of its rows comes too late, and after ``batch_bytes`` or more.
    """
    files = table.groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"),
        F.max("_metadata.file_size").alias("size")).orderBy("first", "name").collect()
    batches: list[list[str]] = []
    size, newest = batch_bytes, dt.datetime.min
    for file in files:
        if size >= batch_bytes and (not batches or newest - lateness <= file["first"]):
            batches.append([])
            size = 0
        batches[-1].append(file["name"])
        size += file["size"]
        newest = max(newest, file["last"])
    return batches


def land_snapshots(stream: DataFrame, raw_root: str, checkpoint: str, available_now: bool = True):
    """Write every streamed row under its snapshot day, exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .partitionBy("snapshot_date")
              .option("path", raw_root).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dedup_snapshots(stream: DataFrame, out_root: str, checkpoint: str, lateness: str = "12 days 1 second",
                    available_now: bool = True):
    """Keep one copy per (id, scraped_at).

    The watermark on scraped_at bounds the deduplication state: a key is
    forgotten once no copy can still arrive, and rows up to ``lateness``
    behind the newest scrape seen are still accepted.
    """
    timed = stream.withColumn("_event_time", F.col("scraped_at").cast("timestamp"))
    deduped = (timed.withWatermark("_event_time", lateness)
               .dropDuplicates(["id", "scraped_at", "_event_time"]).drop("_event_time"))
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", out_root).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class CityDailyStats:
    """Per-day, per-city counts and average log price over a snapshot stream.

    Each micro-batch is pre-aggregated to one partial per (day, city,
    listing) and written under ``partials/batch_id=<n>`` with overwrite; late
    rows simply add a partial to their own day. :meth:`result` combines the
    partials, so the statistics equal a batch aggregate over all rows seen.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark = spark
        self.partials = root.rstrip("/") + "/partials"
        self.checkpoint = checkpoint

    def _write_partial(self, batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("snapshot_date", "city", "id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("log_price").alias("log_sum"),
            F.count("log_price").alias("log_n"), F.max("scraped_at").alias("last_scraped_at"))
        partial.write.mode("overwrite").parquet(f"{self.partials}/batch_id={batch_id}")

    def start(self, stream: DataFrame, available_now: bool = True):
        writer = (stream.select("snapshot_date", "city", "id", "log_price", "scraped_at").writeStream
                  .foreachBatch(self._write_partial).option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.partials):
            return self.spark.createDataFrame(
                [], "snapshot_date date, city string, rows bigint, listings bigint, avg_log_price double, "
                    "last_scraped_at timestamp_ntz")
        p = self.spark.read.parquet(self.partials)
        return p.groupBy("snapshot_date", "city").agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count_distinct("id").alias("listings"),
            F.try_divide(F.sum("log_sum"), F.sum("log_n")).alias("avg_log_price"),
            F.max("last_scraped_at").alias("last_scraped_at"))
