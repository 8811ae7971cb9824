"""Plan shape and result laws on a regular warehouse.

Plans: no job uses a Cartesian product or runs Python per row, fiscal-year
arguments reach the Parquet scan, and reading one year of a stored table
lists only that partition. Laws: relations the results must satisfy
whatever the data, checked on sf0.01.
"""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from salescope.plans import dimensions as dm
from salescope.plans import feed_quality as fq
from salescope.plans import forecast as fc
from salescope.plans import gross_sales as gs
from salescope.plans import rankings as rk
from salescope.plans import waterfall as wf
from salescope.sources.feeds import current_fiscal_years, current_rows
from salescope.sources.warehouse import open_warehouse
from tests.test_jobs_match_sql import CASES

STORING = {
    "build_act_est", "act_est_for_year", "upsert_actuals", "upsert_forecasts", "delete_act_est_keys",
    "clean_sales_monthly", "clean_forecast_monthly", "forecast_accuracy", "product_sales_report",
    "customer_share_of_net_sales", "customer_share_by_region",
}


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(set(CASES) - STORING))
def test_no_cartesian_product_or_python(spark, sf, name):
    plan = plan_text(CASES[name][0](spark, sf), "simple")
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_year_filter_reaches_the_scan(spark, sf):
    plan = plan_text(rk.top_markets_by_net_sales(spark, sf, 2023))
    assert "GreaterThanOrEqual(date,2022-09-01)" in plan and "LessThan(date,2023-09-01)" in plan
    assert "EqualTo(fiscal_year,2023)" in plan


def test_customer_filter_reaches_the_scan(spark, sf):
    plan = plan_text(gs.customer_sales(spark, sf, 8000000000, 2023))
    assert "EqualTo(customer_code,8000000000)" in plan


def test_one_year_reads_one_partition(spark, sf):
    plan = plan_text(fc.act_est_for_year(spark, sf, 2022))
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan and "(fiscal_year#" in plan
    assert "= 2022)" in plan or "IN (2022)" in plan


def test_top_k_avoids_a_full_sort(spark, sf):
    assert "TakeOrderedAndProject" in plan_text(rk.top_markets_by_net_sales(spark, sf), "simple")


def test_projection_is_pruned(spark, sf):
    plan = plan_text(gs.customer_sales(spark, sf))
    assert "ReadSchema: struct<date:date,product_code:string,customer_code:bigint,sold_quantity:bigint,loaded_at:timestamp>" in plan


def test_accuracy_laws(spark, sf):
    for r in fc.forecast_accuracy(spark, sf, view_name=None).collect():
        assert r.abs_error >= abs(r.net_error)
        assert r.forecast_accuracy_pct is None or 0 <= r.forecast_accuracy_pct <= 100
    unclamped = {r.customer_code: r.forecast_accuracy_pct for r in fc.forecast_accuracy_unclamped(spark, sf).collect()}
    below = {r.customer_code for r in fc.negative_accuracy_audit(spark, sf).collect()}
    assert below == {code for code, pct in unclamped.items() if pct is not None and pct < 0}


def test_shares_sum_to_100(spark, sf):
    totals = rk.market_share_within_region(spark, sf).groupBy("region").agg(F.sum("pct_of_region").alias("t"))
    for r in totals.collect():
        assert r.t == pytest.approx(100.0)
    shares = [r.pct for r in rk.customer_share_of_net_sales(spark, sf).collect()]
    if all(p is not None for p in shares):
        assert sum(shares) == pytest.approx(100.0)


def test_row_balance_laws(spark, sf):
    b = fc.act_est_row_balance(spark, sf).collect()[0]
    assert b.rows == b.matched + b.sales_only + b.forecast_only
    assert b.sales_rows == b.matched + b.sales_only
    assert b.forecast_rows == b.matched + b.forecast_only
    assert b.sales_rows == fq.clean_sales_monthly(spark, sf).count()


def test_unmatched_yearly_totals_are_larger(spark, sf):
    matched = dict((r[0], r[1]) for r in gs.yearly_gross_sales(spark, sf).collect())
    for fy, total in gs.yearly_gross_sales_unmatched(spark, sf).collect():
        if fy in matched and matched[fy] is not None:
            assert total >= matched[fy]


def test_waterfall_laws(spark, sf):
    for r in wf.waterfall_by_market_year(spark, sf).collect():
        assert r.gross_sales == r.pre_invoice_deduction + r.net_invoice_sales
        assert r.net_invoice_sales == r.post_invoice_deduction + r.net_sales
        assert r.net_sales == r.cogs + r.gross_margin


def test_row_loss_covers_every_sale(spark, sf):
    lost = wf.waterfall_row_loss(spark, sf).groupBy().sum("rows").collect()[0][0]
    assert lost == fq.clean_sales_monthly(spark, sf).count()
    kept = wf.waterfall_row_loss(spark, sf).where("stage = 'kept'").groupBy().sum("rows").collect()[0][0]
    assert kept == wf.net_margin(spark, sf).count()


def test_dim_date_has_no_gaps(spark, sf):
    dates = [r.date for r in dm.build_dim_date(spark, sf).orderBy("date").collect()]
    for a, b in zip(dates, dates[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["fact_sales_monthly", "fact_forecast_monthly"])
def test_current_years_come_from_the_raw_feed(spark, data_root, folder, table):
    """The years read from the raw feed are exactly the years of the current rows."""
    wh = open_warehouse(spark, os.path.join(data_root, folder))
    want = sorted(r[0] for r in current_rows(wh, table).select("fiscal_year").distinct().collect())
    assert current_fiscal_years(wh, table) == want


def test_share_of_group_reads_the_facts_once(spark, sf):
    """The totals and the rows they divide come from one shuffle of the facts."""
    df = rk.market_share_within_region(spark, sf)
    df.collect()
    plan = plan_text(df, "simple").split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
    assert len(re.findall(r"FileScan parquet \S*\[date#", plan)) == 2  # sales feed and post-invoice deductions


@pytest.mark.parametrize("name", ["net_sales", "forecast_net_error", "unforecast_sales", "sales_key_conflicts"])
def test_current_rows_use_hash_aggregation(spark, sf, name):
    """Picking the current feed rows never falls back to a sort-based aggregate."""
    plan = plan_text(CASES[name][0](spark, sf), "simple")
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan
