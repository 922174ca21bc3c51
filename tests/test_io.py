"""CSV and single-file sinks, dated layers, and small helpers, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import functions as F

from rentlens.functions.listing import flatten_string_arrays
from rentlens.operators.profiling import select_by_type
from rentlens.plans.etl import export_business, stage_snapshot
from rentlens.sources import layers


def test_read_listing_csv_keeps_text_and_quotes(spark, tmp_path):
    # Made-up listing rows for the test.
    path = tmp_path / "in.csv"
    path.write_text('id,name,zipcode,description\n1,Canal Loft,02134,"Quiet, ""sunny""\nflat"\n'
                    '2,Garden Room,60611,\n', encoding="utf-8")
    rows = layers.read_listing_csv(spark, str(path)).orderBy("id").collect()
    assert [r.zipcode for r in rows] == ["02134", "60611"]
    assert rows[0].description == 'Quiet, "sunny"\nflat'
    typed = layers.read_listing_csv(spark, str(path), "id int, name string, zipcode string, description string")
    assert typed.schema["id"].dataType.simpleString() == "int"


def test_single_csv_roundtrip_and_flatten(spark, tmp_path):
    df = spark.createDataFrame([(["wifi", "kitchen"], 'say "hi", ok'), (None, None), (["gym", None, "pool"], "")],
                               "amenities array<string>, note string")
    flat = flatten_string_arrays(df)
    folder = str(tmp_path / "out")
    path = layers.write_single_csv(flat, folder, "data-2026-04-30.csv")
    assert os.listdir(folder) == ["data-2026-04-30.csv"] or "data-2026-04-30.csv" in os.listdir(folder)
    back = layers.read_csv_with_schema(spark, path, flat.schema).collect()
    assert sorted((r.amenities or "", r.note or "") for r in back) == sorted(
        [("wifi, kitchen", 'say "hi", ok'), ("", ""), ("gym, pool", "")])
    layers.write_single_csv(flat.limit(1), folder, "data-2026-04-30.csv")
    assert spark.read.option("header", True).csv(path).count() == 1


def test_single_parquet_file(spark, tmp_path):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    path = layers.write_single_parquet(df.repartition(3), str(tmp_path / "p"), "cleaned_data.parquet")
    assert spark.read.parquet(path).count() == 10


def test_staging_skips_empty_and_keeps_earlier_output(spark, tmp_path):
    # Made-up raw rows for the test.
    raw = spark.createDataFrame(
        [(1, dt.date(2026, 4, 1), 4.5, "02134", '["Wifi"]', 1.0, 2.0),
         (2, dt.date(2026, 4, 3), 5.0, "abcde", None, None, None)],
        "id bigint, snapshot_date date, log_price double, zipcode string, amenities string, "
        "latitude double, longitude double")
    root = str(tmp_path / "staging")
    first = stage_snapshot(raw, "2026-04-02", root).collect()
    assert [(r.id, r.price, r.zipcode, r.latitude) for r in first] == [(1, 90, "02134", "1.000000")]
    skipped = stage_snapshot(raw, "2026-04-03", root)
    assert skipped.count() == 0
    assert not os.path.exists(os.path.join(root, "year=2026", "month=4", "day=3"))
    again = stage_snapshot(raw, "2026-04-02", root)
    assert again.count() == 1
    path, rows = export_business(again, "2026-04-02", str(tmp_path / "business"))
    assert path.endswith("business/data-2026-04-02/data-2026-04-02.csv")
    assert [str(r.processed_date) for r in rows.collect()] == ["2026-04-02"]
    none_path, none_rows = export_business(skipped, "2026-04-03", str(tmp_path / "business"))
    assert none_path is None and none_rows.count() == 0


def test_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "a", True, dt.date(2020, 1, 1), "x")],
                               "id bigint, p double, c string, b boolean, d date, after string")
    assert select_by_type(df, upto="d") == (["id", "p", "d"], ["c", "b"])


def times(df, factor):
    return df.withColumn("q", F.col("p") * factor)


def test_ingest_csv_dated(spark, tmp_path):
    from rentlens.plans.etl import ingest_csv
    # Made-up listing rows for the test.
    path = tmp_path / "listings.csv"
    path.write_text("id,zipcode\n1,02134\n2,60611\n", encoding="utf-8")
    root = str(tmp_path / "raw")
    assert ingest_csv(spark, str(path), root, "2026-04-05", "id bigint, zipcode string")
    back = layers.read_dated(spark, root, "2026-04-05").orderBy("id").collect()
    assert [(r.id, r.zipcode) for r in back] == [(1, "02134"), (2, "60611")]
    empty = tmp_path / "empty.csv"
    empty.write_text("id,zipcode\n", encoding="utf-8")
    assert not ingest_csv(spark, str(empty), root, "2026-04-06", "id bigint, zipcode string")
