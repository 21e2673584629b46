"""Jobs with a reference SQL form, checked with DuckDB on the sample tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from starloom.plans import churn, feed_reports, houses, sales_warehouse, trainees

JOBS = {
    "sales_by_year_quarter_category": sales_warehouse, "top_stores_by_revenue": sales_warehouse,
    "fact_month_rewrites": sales_warehouse, "sales_by_geography": sales_warehouse,
    "merge_channel_totals": feed_reports, "sum_volume_text": feed_reports,
    "store_type_channel_combinations": feed_reports, "monthly_revenue_by_channel": feed_reports,
    "late_sales_report": feed_reports, "item_price_changes": feed_reports,
    "house_unit_price": houses, "unsold_houses": houses, "employees_by_gender": houses,
    "sales_per_employee": houses, "sales_count_by_branch_payment": houses, "adjust_sale_amounts": houses,
    "orphan_house_sales": houses, "house_price_stats": houses, "house_category_crosstab": houses,
    "fill_missing_area": houses, "extreme_priced_houses": houses, "payment_type_codes": houses,
    "flag_house_values": houses, "house_page": houses,
    "churn_rate_by_state": churn, "churn_rate_by_plan": churn, "churn_by_service_calls": churn,
    "churn_usage_stats": churn, "subscriber_total_charge": churn, "top_subscribers_by_day_minutes": churn,
    "usage_math_columns": churn, "usage_matrix_transpose": churn, "calls_by_area_code": churn,
    "subscriber_column_summary": churn,
    "trainee_scores": trainees, "trainee_action_sequence": trainees, "trainee_first_repeated_action": trainees,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder_name, job):
    folder = f"{data_root}/{folder_name}"
    module = JOBS[job]
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(module, job)(spark, folder).collect()), key=repr)
    sql = getattr(module, f"{job.upper()}_SQL")
    expected = sorted((tuple(_norm(x) for x in r) for r in _duck(folder).execute(sql).fetchall()), key=repr)
    assert got == expected


def test_top_k_keeps_its_order(spark, sf_small):
    rows = churn.top_subscribers_by_day_minutes(spark, sf_small).orderBy("rank").collect()
    minutes = [r.total_day_minutes for r in rows]
    assert minutes == sorted(minutes, reverse=True) and [r.rank for r in rows] == list(range(1, len(rows) + 1))
