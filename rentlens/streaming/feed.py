"""Continuous ingestion of delivered listing CSV files.

A file stream source picks up new files in modification-time order, at most
``BATCH_FILES`` per micro-batch, and the checkpoint records which files are done.
Each batch lands its files with dynamic partition overwrite keyed by
(snapshot day, source file): replaying a batch after a restart, or a file
delivered again under the same name, rewrites the same partitions, so every
file's rows are committed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources import feed
from rentlens.sources.layers import path_exists
from rentlens.streaming.snapshots import MAX_FILE_AGE

#: Files hold a few hundred records, so a batch takes many: its fixed cost is far above a file's.
BATCH_FILES = 200


class FeedStream:
    def __init__(self, spark: SparkSession, landing: str, raw_root: str, quarantine_root: str, checkpoint: str):
        self.spark = spark
        self.landing = landing
        self.raw_root = raw_root
        self.quarantine_root = quarantine_root
        self.checkpoint = checkpoint

    def _source(self, max_files_per_trigger: int) -> DataFrame:
        return (self.spark.readStream.format("text").option("wholetext", True)
                .option("maxFilesPerTrigger", max_files_per_trigger).option("latestFirst", False)
            .option("maxFileAge", MAX_FILE_AGE)
                .load(self.landing)
                .select(F.col("_metadata.file_name").alias("file_name"), F.col("value")))

    def _land_batch(self, batch: DataFrame, batch_id: int) -> None:
        body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
        lines = batch.select("file_name", F.posexplode(F.split(body, r"\r?\n")).alias("_pos", "line")).select(
            "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
        feed.land_feed(lines, self.raw_root, self.quarantine_root,
                       raw_partitions=["snapshot_date", "source_file"],
                       quarantine_partitions=["snapshot_date", "file_name"])

    def start(self, max_files_per_trigger: int = BATCH_FILES, available_now: bool = False, processing_time: str = "30 seconds"):
        writer = (self._source(max_files_per_trigger).writeStream
                  .foreachBatch(self._land_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, max_files_per_trigger: int = BATCH_FILES) -> None:
        """Process every file delivered so far, then stop."""
        q = self.start(max_files_per_trigger, available_now=True)
        q.awaitTermination()

    def records(self) -> DataFrame:
        if not path_exists(self.spark, self.raw_root):
            return self.spark.createDataFrame([], ", ".join(
                f"{c} {t}" for c, t in [*((c, feed.SOURCE_TYPES[c]) for c in feed.SOURCE_COLUMNS),
                                        ("snapshot_date", "date")]))
        return self.spark.read.parquet(self.raw_root).select(*feed.RECORD_COLUMNS)

    def quarantined(self) -> DataFrame:
        return feed.read_quarantine(self.spark, self.quarantine_root)
