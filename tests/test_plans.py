"""Physical plans: pushdown, pruning, no Python in the hot paths, no stray shuffles."""

from __future__ import annotations

from rentlens.plans import etl, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_clean_is_one_stage(spark, data_root):
    plan = _plan(etl.clean_listing_rows(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(zipcode)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = profiles.segment_price_summary(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    read = plan[plan.index("ReadSchema"):]
    assert "amenities" not in read.split("\n")[0]


def test_profiles_stay_in_jvm(spark, data_root):
    for job in (profiles.describe_columns, profiles.value_counts, profiles.correlation_matrix,
                profiles.numeric_histograms, profiles.duplicate_row_count):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
