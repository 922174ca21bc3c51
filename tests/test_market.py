"""Nearest comparables, tag effects and drift on small made-up listings."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rentlens.operators import market
from rentlens.plans import etl, models


def metres(a, b):
    lat, other = math.radians(a[0]), math.radians(b[0])
    half = math.sin((other - lat) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin(
        math.radians(b[1] - a[1]) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(half))) + 0.5)


def test_comparables_equal_brute_force(spark):
    rng = random.Random(2)
    places = [(40.7, -74.0)] * 150  # one crowded place
    places += [(40.7 + rng.gauss(0, 0.05), -74 + rng.gauss(0, 0.05)) for _ in range(150)]
    places += [(rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(179.9, 180)) for _ in range(60)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    order = rng.sample(range(1000), len(places))
    rows = [(i, rng.randint(20, 300), rng.choice("abb"), *place) for i, place in zip(order, places, strict=True)]
    rows.append((2000, 10, "alone", 1.0, 1.0))
    listings = spark.createDataFrame(rows, "id long, price int, room string, lat double, lon double")
    found = {row.id: tuple(row)[1:] for row in market.nearest_comparables(listings, ["room"]).collect()}
    assert set(found) == {row[0] for row in rows} - {2000}
    for i, _, room, *place in rows[:-1]:
        near = sorted((metres(place, other), j, price) for j, price, kind, *other in rows if kind == room and j != i)[:10]
        prices = sorted(price for *_, price in near)
        assert found[i] == (10, near[-1][0], (prices[4] + prices[5]) / 2), i


def test_effects_and_drift_of_small_tables(spark):
    rows = [(1, 2.0, None), (2, 1.0, None), (3, 5.0, "x"), (4, 1.0, None)]
    listings = spark.createDataFrame(rows, "id long, log_price double, city string")
    tags = spark.createDataFrame([(1, "Wifi"), (3, "Wifi"), (3, "Pool")], "id long, tag string")
    effects = market.tag_price_effects(listings, tags, ["city"]).collect()
    assert [tuple(row) for row in effects] == [("Wifi", 1, 1, 1.0)]
    new = listings.withColumn("log_price", F.col("log_price") + 10)
    drift = {row.column: tuple(row)[1:] for row in market.distribution_drift(
        listings, new, ["log_price"], ["city"]).collect()}
    assert drift == {"log_price": (pytest.approx(1.0), 0.0, 0.0), "city": (pytest.approx(0.0), 0.75, 0.75)}
    empty = market.distribution_drift(listings, new.limit(0), ["log_price"], ["city"]).collect()
    assert {(row.distance, row.missing_new) for row in empty} == {(None, None)}


def test_staging_delivery_is_one_file_that_is_replaced(spark, small_dir, tmp_path):
    folder = tmp_path / "2026/04/30"
    for _ in range(2):
        rows = etl.export_staging_parquet(spark, small_dir, root=str(tmp_path))
        assert [path.name for path in folder.iterdir() if path.name[0] != "."] == ["cleaned_data.parquet"]
    staged = etl.stage_latest_snapshot(spark, small_dir)
    assert rows.schema == staged.schema and rows.exceptAll(staged).isEmpty() and staged.exceptAll(rows).isEmpty()
    before = etl.export_staging_parquet(spark, small_dir, run_date="1999-01-01", root=str(tmp_path))
    assert before.count() == 0 and not (tmp_path / "1999").exists()


@pytest.mark.slow
def test_the_saved_model_scores_the_newest_snapshot(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    scores = models.score_listings(spark, folder)

    def refit(*_):
        raise AssertionError("nothing is fitted once the model is saved")

    monkeypatch.setattr(models, "fit_linear_regression", refit)
    found = models.score_newest_snapshot(spark, folder)
    assert found.columns == ["id", "price", "prediction"]
    assert found.where("prediction IS NULL").isEmpty() and found.count() == found.select("id").distinct().count()
    mean = scores.agg(F.avg("price")).first()[0]
    error, plain = found.where("price IS NOT NULL").agg(
        F.avg(F.abs(F.col("price") - F.col("prediction"))), F.avg(F.abs(F.col("price") - F.lit(float(mean))))).first()
    assert error < plain
