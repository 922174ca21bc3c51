"""Merge reruns, streaming restarts and price intervals on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from rentlens.operators import history as H
from rentlens.plans import history as jobs
from rentlens.plans import streams
from rentlens.streaming.snapshots import file_batches, land_snapshots, snapshot_stream


def _snap(spark, rows):
    return spark.createDataFrame(
        [(i, dt.date(2026, 4, d), dt.datetime(2026, 4, d, h), lp) for i, d, h, lp in rows],
        "id bigint, snapshot_date date, scraped_at timestamp_ntz, log_price double")


def test_current_listings_rerun_and_restart(spark, tmp_path):
    raw = _snap(spark, [(1, 1, 1, 4.0), (1, 2, 1, 4.1), (1, 2, 5, 4.2), (2, 1, 1, 3.0), (3, 3, 1, None)])
    root = str(tmp_path / "current")
    store = H.CurrentListings(spark, root)
    first = store.merge(raw.where(F.col("snapshot_date") <= dt.date(2026, 4, 2)), days_per_commit=1)
    assert sorted((r.id, r.log_price) for r in first.collect()) == [(1, 4.2), (2, 3.0)]
    assert store.committed_days() == [dt.date(2026, 4, 1), dt.date(2026, 4, 2)]
    again = H.CurrentListings(spark, root).merge(raw)
    got = sorted((r.id, r.log_price, str(r.first_seen)) for r in again.collect())
    assert got == [(1, 4.2, "2026-04-01"), (2, 3.0, "2026-04-01"), (3, None, "2026-04-03")]
    rerun = H.CurrentListings(spark, root).merge(raw)
    assert sorted((r.id, r.log_price) for r in rerun.collect()) == [(1, 4.2), (2, 3.0), (3, None)]


def test_late_day_is_merged(spark, tmp_path):
    raw = _snap(spark, [(1, 1, 1, 4.0), (2, 2, 1, 3.0), (1, 2, 1, 4.5), (1, 3, 1, 5.0)])
    store = H.CurrentListings(spark, str(tmp_path / "late"))
    store.merge(raw.where("day(snapshot_date) <> 2"))
    got = sorted((r.id, r.log_price) for r in store.merge(raw).collect())
    assert got == [(1, 5.0), (2, 3.0)]
    assert [day.day for day in store.committed_days()] == [1, 2, 3]


def test_old_files_still_land(spark, tmp_path):
    rows = _snap(spark, [(1, 1, 1, 4.0)])
    for name, age_days in (("new", 0), ("old", 30)):
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        part = next((tmp_path / name).glob("part-*.parquet"))
        target = tmp_path / "in" / f"{name}.parquet"
        target.parent.mkdir(exist_ok=True)
        target.write_bytes(part.read_bytes())
        os.utime(target, (time.time() - age_days * 86400,) * 2)
        stream = snapshot_stream(spark, f"{tmp_path}/in", rows.schema)
        land_snapshots(stream, f"{tmp_path}/raw", f"{tmp_path}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 2


def test_price_intervals_ignore_gaps(spark):
    raw = _snap(spark, [(1, 1, 1, 4.0), (1, 3, 1, 4.0), (1, 4, 1, 5.0), (1, 4, 2, None), (1, 6, 1, None),
                        (1, 7, 1, 4.0)])
    got = [(str(r.valid_from), str(r.valid_to), r.log_price, r.days_seen)
           for r in H.price_intervals(raw).orderBy("valid_from").collect()]
    assert got == [("2026-04-01", "2026-04-04", 4.0, 2), ("2026-04-04", "2026-04-07", None, 2),
                   ("2026-04-07", "None", 4.0, 1)]


def test_price_changes(spark):
    raw = _snap(spark, [(1, 1, 1, 4.0), (1, 2, 1, 4.0), (2, 1, 1, 3.0), (3, 2, 1, 5.0), (4, 1, 1, None),
                        (4, 2, 1, None), (5, 1, 1, 2.0), (5, 2, 1, 2.5)])
    old, new = H.two_newest_days(raw)
    got = sorted((r.id, r.change, r.old_price, r.new_price) for r in H.price_changes(raw, old, new).collect())
    assert got == [(2, "removed", 20, None), (3, "added", None, 148), (5, "repriced", 7, 12)]


def test_streams_survive_restart(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{folder}/listing_snapshots.parquet")
    landed = streams.stream_land_snapshots(spark, folder)
    assert landed.count() == table.count()
    assert landed.exceptAll(table).count() == 0 and table.exceptAll(landed).count() == 0
    deduped = streams.stream_dedup_snapshots(spark, folder)
    assert deduped.count() == table.select("id", "scraped_at").distinct().count()


def test_streams_read_a_table_of_several_files(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/listing_snapshots.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/listing_snapshots.parquet")
    landed = streams.stream_land_snapshots(spark, str(tmp_path))
    assert landed.count() == table.count() and landed.exceptAll(table).count() == 0
    assert streams.stream_dedup_snapshots(spark, str(tmp_path)).exceptAll(table.distinct()).count() == 0
    assert streams.stream_dedup_snapshots(spark, str(tmp_path)).count() == table.distinct().count()
    rows = streams.stream_city_daily_stats(spark, str(tmp_path)).agg(F.sum("rows")).first()[0]
    assert rows == table.count()


def test_no_file_batch_comes_too_late(spark, tmp_path):
    for first in (1, 13, 2, 28):
        _snap(spark, [(1, first, 1, 4.0), (2, first + 2, 1, 4.0)]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    days = {r.name: r.day for r in table.groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.min(F.dayofmonth("snapshot_date")).alias("day")).collect()}
    found = [[days[name] for name in names] for names in file_batches(table, batch_bytes=1)]
    assert found == [[1], [2], [13], [28]]
    short = file_batches(table, dt.timedelta(0), batch_bytes=1)
    assert [[days[name] for name in names] for names in short] == [[1, 2], [13], [28]]


def test_merge_job_matches_latest_rows(spark, data_root):
    folder = f"{data_root}/odd"
    cur = jobs.merge_current_listings(spark, folder)
    assert cur.count() == cur.select("id").distinct().count()
