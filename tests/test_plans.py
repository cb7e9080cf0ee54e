"""Plan checks: the physical plans keep work distributed and push filters into the scans."""

from __future__ import annotations

import pytest

from shoplens.catalog import REPORTS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tenant_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(REPORTS["tenant_filter"](spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(shop_id), EqualTo(shop_id,1)]" in plan


def test_scans_read_only_the_needed_columns(spark, tiny_dir):
    plan = _plan(REPORTS["shop_kpis"](spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "product_name" not in scan and "payment_method" not in scan


def test_dashboard_shop_filter_passes_the_dedup_window_into_the_scan(spark, tiny_dir):
    plan = _plan(REPORTS["filtered_sales"](spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "transaction_id" in line][0]
    assert "EqualTo(shop_id,1)" in scan and "GreaterThan(quantity,0)" in scan


@pytest.mark.parametrize("name", [
    "reorder_point", "product_metrics", "model_winner",
    "impute_category_median", "weekly_digest",
])
def test_multi_branch_reports_read_the_sale_lines_once(spark, tiny_dir, monkeypatch, name):
    """Scans of the sale lines in the final plan and in what was saved on the way to it."""
    plans = []
    for method in ("checkpoint", "collect"):
        original = getattr(type(spark.range(1)), method)
        monkeypatch.setattr(type(spark.range(1)), method, lambda df, *a, _f=original, **k: (plans.append(_plan(df)), _f(df, *a, **k))[1])
    plans.append(_plan(REPORTS[name](spark, tiny_dir)))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan parquet" in line and "transaction_id" in line]
    assert len(scans) <= 1


def test_padded_demand_unfolds_days_after_the_last_shuffle(spark, tiny_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(REPORTS["padded_demand"](spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    before = plan[: plan.index("Generate explode(sequence(")]
    assert "Exchange" not in before and "Join" not in before
