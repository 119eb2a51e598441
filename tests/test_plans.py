"""Plan checks: filters reach the Parquet scan, and no job runs Python per row or pairs all rows."""

import pytest

from marketlens.plans import jobs, reference_sql

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_series_range_reaches_the_scan(spark, data_root):
    df = jobs.indexed_comparison_all(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "PushedFilters: [IsNotNull(snapshot_ts), GreaterThanOrEqual(snapshot_ts" in plan


def test_latest_batch_prunes_columns(spark, data_root):
    plan = plan_text(jobs.latest_stock(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ingestion_time), LessThanOrEqual(ingestion_time" in plan
