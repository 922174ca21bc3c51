"""Jobs without a SQL statement of their own: checked against brute force,
exact SQL for the exact part, or round trips."""

from __future__ import annotations

import numpy as np

from oracle import assert_same, duckdb_rows
from rentlens.plans import etl, profiles
from rentlens.schema import RAW_NUMERIC_COLUMNS


def test_approx_distinct_within_bounds(spark, data_root):
    for which in ("sf0.001", "odd"):
        folder = f"{data_root}/{which}"
        est = {r.column: r.distinct_estimate for r in profiles.approx_distinct_count(spark, folder).collect()}
        exact = {r.column: r.distinct for r in profiles.distinct_count(spark, folder).collect()}
        assert est.keys() == exact.keys()
        for c, n in exact.items():
            assert est[c] == n if n <= 10 else abs(est[c] - n) <= 0.05 * n, (c, est[c], n)


def test_approx_quartiles_rank_error(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r.column: r for r in profiles.approx_quartiles(spark, folder).collect()}
    pdf = spark.read.parquet(f"{folder}/listing_snapshots.parquet").select(*RAW_NUMERIC_COLUMNS).toPandas()
    for c in RAW_NUMERIC_COLUMNS:
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert got[c]["count"] == n
        for p, est in ((0.25, got[c].q25), (0.5, got[c].q50), (0.75, got[c].q75)):
            assert est in set(vals)
            lo, hi = np.searchsorted(vals, est, "left"), np.searchsorted(vals, est, "right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, p, est)


MANIFEST_SQL = """
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE scraped_at < CAST(snapshot_date - INTERVAL 1 DAY AS TIMESTAMP)) AS BIGINT)
         AS late_rows
FROM listing_snapshots GROUP BY snapshot_date
"""


def test_snapshot_manifest_counts(spark, data_root):
    folder = f"{data_root}/odd"
    df = etl.snapshot_manifest(spark, folder)
    assert_same(df.drop("files"), folder, MANIFEST_SQL)
    assert df.where("files < 1").count() == 0


def test_staging_and_export_roundtrip(spark, data_root):
    folder = f"{data_root}/odd"
    day_sql = ("SELECT * FROM (" + etl.CLEAN_LISTING_ROWS_SQL + ") WHERE snapshot_date = "
               "(SELECT max(snapshot_date) FROM listing_snapshots WHERE snapshot_date <= DATE '2026-04-15')")
    staged = etl.stage_latest_snapshot(spark, folder, run_date="2026-04-15")
    assert_same(staged, folder, day_sql)
    exported = etl.export_business_csv(spark, folder, run_date="2026-04-15")
    names, expected = duckdb_rows(folder, day_sql)
    got = exported.drop("processed_date").collect()
    assert len(got) == len(expected)
    assert {str(r.processed_date) for r in exported.select("processed_date").collect()} == {"2026-04-15"}
    staged_rows = staged.na.fill("").collect()
    assert sorted(map(str, exported.drop("processed_date").na.fill("").collect())) == sorted(map(str, staged_rows))
