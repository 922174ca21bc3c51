"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from rentlens.functions import listing as L


def test_postal_codes(spark):
    rows = [("02134",), ("4410.0",), ("0.0",), ("abcde",), ("04410-1234",), ("n/a",), ("",), (None,),
            ("123456.0",), ("4410",)]
    df = spark.createDataFrame(rows, "z string")
    out = df.select("z", L.postal_code_shape_ok("z").alias("ok"), L.normalize_postal_code("z").alias("n")).collect()
    got = {r.z: (r.ok, r.n) for r in out}
    assert got["02134"] == (True, "02134")
    assert got["4410.0"] == (True, "04410")
    assert got["0.0"] == (True, "00000")
    assert got["abcde"] == (True, None)
    assert got["04410-1234"][0] is False
    assert got["4410"][0] is False
    assert got["123456.0"] == (True, "123456")
    assert got[None][0] is False


def test_price_from_log_is_exact_for_whole_prices(spark):
    df = spark.createDataFrame([(math.log(n), n) for n in range(1, 2001)] + [(None, None)], "lp double, n int")
    bad = df.where(~F.coalesce(L.price_from_log("lp") == F.col("n"), F.col("n").isNull())).count()
    assert bad == 0


def test_amenity_text_and_coordinates(spark):
    df = spark.createDataFrame([('["Wifi",  "Kitchen"]', 34.0522), ("{TV,Cable TV}", None), (None, -0.5)],
                               "a string, lat double")
    out = df.select(L.amenity_text("a").alias("a"), L.format_coordinate("lat").alias("lat")).collect()
    assert out[0].a == "Wifi, Kitchen" and out[0].lat == "34.052200"
    assert out[1].a == "{TV, Cable TV}" and out[1].lat is None
    assert out[2].a == "" and out[2].lat == "-0.500000"


def test_percent_dates_and_flags(spark):
    df = spark.createDataFrame([("95%", "2020-02-29", "t"), ("%", "2021-02-29", "f"), (None, "n/a", "x")],
                               "r string, d string, y string")
    out = df.select(L.parse_percent("r").alias("r"), L.parse_ymd("d").alias("d"),
                    L.yes_no_flag("y").alias("y")).collect()
    assert out[0].r == 95.0 and str(out[0].d) == "2020-02-29" and out[0].y == 1
    assert out[1].r is None and out[1].d is None and out[1].y == 0
    assert out[2].r is None and out[2].d is None and out[2].y is None


def test_hash_bucket_matches_md5(spark):
    ids = [0, 1, 42, 3105000000060, 9223372036854775807]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r.id: r.b for r in df.select("id", L.hash_bucket("id", 0, 100).alias("b")).collect()}
    for i in ids:
        want = int(hashlib.md5(f"0:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == want


def test_policy_rank(spark):
    from rentlens.schema import POLICY_RANKS
    df = spark.createDataFrame([("super_strict_30",), ("super_strict_60",), ("strict",), ("moderate",),
                                ("flexible",), ("Strict",), (None,)], "p string")
    got = [r.k for r in df.select(L.policy_rank("p", POLICY_RANKS).alias("k")).collect()]
    assert got == [3, 3, 2, 1, 0, 0, 0]


def test_split_ignores_partitioning_and_keeps_copies_together(spark):
    from rentlens.operators.encoding import split_assignment
    rows = [(i % 50,) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint")
    a = {(r.id, r.split) for r in split_assignment(df.repartition(7)).collect()}
    b = {(r.id, r.split) for r in split_assignment(df.coalesce(1)).collect()}
    assert a == b and len(a) == 50


def test_numbers_with_suffixes_are_not_codes(spark):
    rows = spark.createDataFrame([("1234d",), ("0x1F4",), ("4410.0",), ("1e3",)], "code string")
    got = [r[0] for r in rows.select(L.normalize_postal_code("code")).collect()]
    assert got == [None, None, "04410", "01000"]
