"""Listing history over daily snapshots: latest rows, merges, changes, intervals.

Per-key reductions use ``max_by`` aggregates, which combine on the map side,
rather than ranking windows, so a day holding many rows of one listing costs
one partial row per task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.listing import price_from_log


def latest_per_key(df: DataFrame, key: list[str], order: str = "scraped_at") -> DataFrame:
    """The row with the greatest ``order`` value per key; ties must be copies."""
    cols = df.columns
    best = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def dedupe_listing_days(df: DataFrame) -> DataFrame:
    """One row per (id, snapshot_date): the latest scrape of that day."""
    return latest_per_key(df, ["id", "snapshot_date"])


def two_newest_days(df: DataFrame, date_col: str = "snapshot_date") -> tuple[dt.date | None, dt.date | None]:
    days = df.select(date_col).distinct().orderBy(F.desc(date_col)).limit(2).collect()
    new = days[0][0] if days else None
    old = days[1][0] if len(days) > 1 else None
    return old, new


def price_changes(df: DataFrame, old_day: dt.date | None, new_day: dt.date | None) -> DataFrame:
    """Listings added, removed or repriced between two days."""
    spark = df.sparkSession
    schema = ("id bigint, change string, old_log_price double, new_log_price double, "
              "old_price int, new_price int")
    if new_day is None:
        return spark.createDataFrame([], schema)

    def day_rows(day, name):
        if day is None:
            return spark.createDataFrame([], f"id bigint, {name} double, _p_{name} boolean")
        rows = latest_per_key(df.where(F.col("snapshot_date") == F.lit(day)).select("id", "snapshot_date",
                                                                                     "scraped_at", "log_price"),
                              ["id"])
        return rows.select("id", F.col("log_price").alias(name), F.lit(True).alias(f"_p_{name}"))

    old = day_rows(old_day, "old_log_price")
    new = day_rows(new_day, "new_log_price")
    both = old.join(new, "id", "full_outer")
    change = (F.when(F.col("_p_old_log_price").isNull(), F.lit("added"))
              .when(F.col("_p_new_log_price").isNull(), F.lit("removed"))
              .otherwise(F.lit("repriced")))
    same = (F.col("_p_old_log_price").isNotNull() & F.col("_p_new_log_price").isNotNull()
            & F.col("old_log_price").eqNullSafe(F.col("new_log_price")))
    return both.where(~same).select(
        "id", change.alias("change"), "old_log_price", "new_log_price",
        price_from_log("old_log_price").alias("old_price"), price_from_log("new_log_price").alias("new_price"))


def price_intervals(df: DataFrame) -> DataFrame:
    """Intervals of constant log price per listing over the days it was seen.

    A new interval starts on a listing's first day and whenever the day's
    value differs from the previous present day's value (NULL equals NULL).
    """
    days = latest_per_key(df.select("id", "snapshot_date", "scraped_at", "log_price"), ["id", "snapshot_date"])
    w = Window.partitionBy("id").orderBy("snapshot_date")
    prev = F.lag("log_price").over(w)
    first = F.lag("snapshot_date").over(w).isNull()
    starts = days.withColumn("_start", F.when(first | ~prev.eqNullSafe(F.col("log_price")), 1).otherwise(0))
    numbered = starts.withColumn("_iv", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = numbered.groupBy("id", "_iv").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.min_by("log_price", "snapshot_date").alias("log_price"),
        F.count(F.lit(1)).cast("int").alias("days_seen"))
    nxt = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return intervals.select("id", "valid_from", nxt.alias("valid_to"), "log_price", "days_seen")


class CurrentListings:
    """A current-listings table kept by merging daily snapshots in date order.

    Layout under ``root``: ``versions/v=<number>/`` holds the table after a
    merge and ``days/v=<number>/`` all days merged into it, written first. A
    version is committed when its ``_SUCCESS`` marker exists, so rerunning a
    merged day or restarting after a stop changes nothing, and a day that
    arrives late is still merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root + "/versions")
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p, jvm

    def _committed(self) -> int:
        """Number of the newest committed version, 0 if there is none."""
        fs, p, jvm = self._fs()
        if not fs.exists(p):
            return 0
        paths = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith("v=")]
        return max([int(x.getName()[2:]) for x in paths
                    if fs.exists(jvm.org.apache.hadoop.fs.Path(x, "_SUCCESS"))], default=0)

    def committed_days(self) -> list[dt.date]:
        """Every day merged so far."""
        version = self._committed()
        if not version:
            return []
        return sorted(r[0] for r in self.spark.read.parquet(f"{self.root}/days/v={version}").collect())

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/v={version}"

    def current(self) -> DataFrame | None:
        version = self._committed()
        return self.spark.read.parquet(self._version_path(version)) if version else None

    def merge(self, raw: DataFrame, days_per_commit: int | None = None) -> DataFrame:
        """Merge every day of ``raw`` that is not merged yet, oldest first.

        Pending days are committed in date order, ``days_per_commit`` at a
        time (all at once by default). Within a commit, the newest row per id
        is taken by (snapshot_date, scraped_at), which is exactly the result of
        merging those days one after another.
        """
        done = self.committed_days()
        found = raw.select("snapshot_date").where("snapshot_date IS NOT NULL").distinct().collect()
        pending = sorted({r[0] for r in found}.difference(done))
        step = days_per_commit or max(len(pending), 1)
        cols = raw.columns
        row = F.struct(*[F.col(c) for c in cols])
        written_now: list[str] = []
        for start in range(0, len(pending), step):
            chunk = pending[start:start + step]
            new_rows = (raw.where(F.col("snapshot_date").isin(chunk))
                        .withColumn("first_seen", F.col("snapshot_date")))
            cur = self.current()
            merged = new_rows if cur is None else cur.select(*cols, "first_seen").unionByName(new_rows)
            reduced = merged.groupBy("id").agg(
                F.max_by(row, F.struct("snapshot_date", "scraped_at")).alias("_r"),
                F.min("first_seen").alias("first_seen"))
            out = reduced.select(*[F.col(f"_r.{c}").alias(c) for c in cols], "first_seen")
            version = self._committed() + 1
            done += chunk
            (self.spark.createDataFrame([(day,) for day in done], "snapshot_date date").coalesce(1)
             .write.mode("overwrite").parquet(f"{self.root}/days/v={version}"))
            path = self._version_path(version)
            out.write.mode("overwrite").parquet(path)
            for old in written_now:
                self._remove(old)
            written_now = [path]
        cur = self.current()
        if cur is None:
            from pyspark.sql import types as T
            return self.spark.createDataFrame([], T.StructType(list(raw.schema.fields)).add("first_seen", T.DateType()))
        return cur

    def _remove(self, path: str) -> None:
        fs, _, jvm = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)


def new_state_root(base: str) -> str:
    return f"{base.rstrip('/')}/current-{uuid.uuid4().hex[:12]}"
