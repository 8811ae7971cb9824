"""Every job against its plain-SQL statement, on two warehouses.

sf0.01 is a regular warehouse; odd is a small copy with NULLs, replayed
rows and repeated keys. Each job's Spark result must equal the DuckDB
result of the SQL kept beside the job, row for row (as a multiset, or in
order where the order is part of the result).
"""

from __future__ import annotations

import os

import pytest

from salescope.plans import act_est_changes as ch
from salescope.plans import dimensions as dm
from salescope.plans import feed_quality as fq
from salescope.plans import forecast as fc
from salescope.plans import gross_sales as gs
from salescope.plans import purchases as pu
from salescope.plans import rankings as rk
from salescope.plans import trends as tr
from salescope.plans import waterfall as wf
from tests.compare import duckdb_over, same_rows, spark_rows, sql_rows

# (job, statement, whether row order is part of the result)
CASES = {
    "find_customers": (gs.find_customers, gs.FIND_CUSTOMERS_SQL, False),
    "customer_sales": (gs.customer_sales, gs.CUSTOMER_SALES_SQL, False),
    "priced_sales_quarter": (gs.priced_sales_quarter, gs.PRICED_SALES_QUARTER_SQL, False),
    "product_sales_report": (gs.product_sales_report, gs.PRODUCT_SALES_REPORT_SQL, True),
    "yearly_gross_sales": (gs.yearly_gross_sales, gs.YEARLY_GROSS_SALES_SQL, False),
    "yearly_gross_sales_unmatched": (gs.yearly_gross_sales_unmatched, gs.YEARLY_GROSS_SALES_UNMATCHED_SQL, False),
    "monthly_gross_sales": (gs.monthly_gross_sales, gs.MONTHLY_GROSS_SALES_SQL, False),
    "market_badge": (gs.market_badge, gs.MARKET_BADGE_SQL, False),
    "gross_sales": (gs.gross_sales, gs.GROSS_SALES_SQL, False),
    "quarterly_gross_sales": (gs.quarterly_gross_sales, gs.QUARTERLY_GROSS_SALES_SQL, False),
    "sales_preinv_discount": (wf.sales_preinv_discount, wf.SALES_PREINV_DISCOUNT_SQL, False),
    "net_invoice_sales": (wf.net_invoice_sales, wf.NET_INVOICE_SALES_SQL, False),
    "post_invoice_discount": (wf.post_invoice_discount, wf.POST_INVOICE_DISCOUNT_SQL, False),
    "net_sales": (wf.net_sales, wf.NET_SALES_SQL, False),
    "manufacturing_cost": (wf.manufacturing_cost, wf.MANUFACTURING_COST_SQL, False),
    "gross_margin": (wf.gross_margin, wf.GROSS_MARGIN_SQL, False),
    "net_margin": (wf.net_margin, wf.NET_MARGIN_SQL, False),
    "waterfall_by_market_year": (wf.waterfall_by_market_year, wf.WATERFALL_BY_MARKET_YEAR_SQL, False),
    "waterfall_row_loss": (wf.waterfall_row_loss, wf.WATERFALL_ROW_LOSS_SQL, False),
    "customer_profitability": (wf.customer_profitability, wf.CUSTOMER_PROFITABILITY_SQL, False),
    "top_markets_by_net_sales": (rk.top_markets_by_net_sales, rk.TOP_MARKETS_BY_NET_SALES_SQL, True),
    "top_customers_by_net_sales": (rk.top_customers_by_net_sales, rk.TOP_CUSTOMERS_BY_NET_SALES_SQL, True),
    "top_products_by_net_sales": (rk.top_products_by_net_sales, rk.TOP_PRODUCTS_BY_NET_SALES_SQL, True),
    "customer_share_of_net_sales": (rk.customer_share_of_net_sales, rk.CUSTOMER_SHARE_OF_NET_SALES_SQL, True),
    "customer_share_by_region": (rk.customer_share_by_region, rk.CUSTOMER_SHARE_BY_REGION_SQL, True),
    "top_products_per_division": (rk.top_products_per_division, rk.TOP_PRODUCTS_PER_DIVISION_SQL, False),
    "top_markets_per_region": (rk.top_markets_per_region, rk.TOP_MARKETS_PER_REGION_SQL, False),
    "top_customers_per_market": (rk.top_customers_per_market, rk.TOP_CUSTOMERS_PER_MARKET_SQL, False),
    "market_share_within_region": (rk.market_share_within_region, rk.MARKET_SHARE_WITHIN_REGION_SQL, False),
    "variant_share_within_product": (rk.variant_share_within_product, rk.VARIANT_SHARE_WITHIN_PRODUCT_SQL, False),
    "channel_net_sales_mix": (rk.channel_net_sales_mix, rk.CHANNEL_NET_SALES_MIX_SQL, False),
    "market_net_sales_growth": (rk.market_net_sales_growth, rk.MARKET_NET_SALES_GROWTH_SQL, False),
    "monthly_net_sales_by_region": (rk.monthly_net_sales_by_region, rk.MONTHLY_NET_SALES_BY_REGION_SQL, False),
    "division_net_sales_by_year": (rk.division_net_sales_by_year, rk.DIVISION_NET_SALES_BY_YEAR_SQL, False),
    "build_act_est": (fc.build_act_est, fc.BUILD_ACT_EST_SQL, False),
    "act_est_for_year": (fc.act_est_for_year, fc.ACT_EST_FOR_YEAR_SQL, False),
    "act_est_row_balance": (fc.act_est_row_balance, fc.ACT_EST_ROW_BALANCE_SQL, False),
    "forecast_net_error": (fc.forecast_net_error, fc.FORECAST_NET_ERROR_SQL, False),
    "forecast_bias": (fc.forecast_bias, fc.FORECAST_BIAS_SQL, False),
    "forecast_accuracy": (fc.forecast_accuracy, fc.FORECAST_ACCURACY_SQL, True),
    "forecast_accuracy_unclamped": (fc.forecast_accuracy_unclamped, fc.FORECAST_ACCURACY_UNCLAMPED_SQL, True),
    "negative_accuracy_audit": (fc.negative_accuracy_audit, fc.NEGATIVE_ACCURACY_AUDIT_SQL, False),
    "forecast_accuracy_decline": (fc.forecast_accuracy_decline, fc.FORECAST_ACCURACY_DECLINE_SQL, True),
    "forecast_accuracy_all_years": (fc.forecast_accuracy_all_years, fc.FORECAST_ACCURACY_ALL_YEARS_SQL, False),
    "forecast_accuracy_by_market": (fc.forecast_accuracy_by_market, fc.FORECAST_ACCURACY_BY_MARKET_SQL, False),
    "forecast_accuracy_by_division": (fc.forecast_accuracy_by_division, fc.FORECAST_ACCURACY_BY_DIVISION_SQL, False),
    "upsert_actuals": (ch.upsert_actuals, ch.UPSERT_ACTUALS_SQL, False),
    "upsert_forecasts": (ch.upsert_forecasts, ch.UPSERT_FORECASTS_SQL, False),
    "delete_act_est_keys": (ch.delete_act_est_keys, ch.DELETE_ACT_EST_KEYS_SQL, False),
    "clean_sales_monthly": (fq.clean_sales_monthly, fq.CLEAN_SALES_MONTHLY_SQL, False),
    "clean_forecast_monthly": (fq.clean_forecast_monthly, fq.CLEAN_FORECAST_MONTHLY_SQL, False),
    "orphan_fact_rows": (fq.orphan_fact_rows, fq.ORPHAN_FACT_ROWS_SQL, False),
    "sales_key_conflicts": (fq.sales_key_conflicts, fq.SALES_KEY_CONFLICTS_SQL, False),
    "sales_date_span": (fq.sales_date_span, fq.SALES_DATE_SPAN_SQL, False),
    "unforecast_sales": (fq.unforecast_sales, fq.UNFORECAST_SALES_SQL, False),
    "unsold_forecasts": (fq.unsold_forecasts, fq.UNSOLD_FORECASTS_SQL, False),
    "late_sales_loads": (fq.late_sales_loads, fq.LATE_SALES_LOADS_SQL, False),
    "late_forecast_loads": (fq.late_forecast_loads, fq.LATE_FORECAST_LOADS_SQL, False),
    "market_badge_by_year": (gs.market_badge_by_year, gs.MARKET_BADGE_BY_YEAR_SQL, False),
    "forecast_accuracy_by_product": (fc.forecast_accuracy_by_product, fc.FORECAST_ACCURACY_BY_PRODUCT_SQL, False),
    "net_sales_by_platform": (rk.net_sales_by_platform, rk.NET_SALES_BY_PLATFORM_SQL, False),
    "division_profitability": (wf.division_profitability, wf.DIVISION_PROFITABILITY_SQL, False),
    "forecast_accuracy_by_horizon": (fc.forecast_accuracy_by_horizon, fc.FORECAST_ACCURACY_BY_HORIZON_SQL, False),
    "manual_act_est_changes": (ch.manual_act_est_changes, ch.MANUAL_ACT_EST_CHANGES_SQL, False),
    "product_abc_classes": (tr.product_abc_classes, tr.PRODUCT_ABC_CLASSES_SQL, False),
    "net_sales_bridge": (tr.net_sales_bridge, tr.NET_SALES_BRIDGE_SQL, False),
    "customer_discount_trend": (tr.customer_discount_trend, tr.CUSTOMER_DISCOUNT_TREND_SQL, False),
    "sales_restatement": (tr.sales_restatement, tr.SALES_RESTATEMENT_SQL, False),
    "fiscal_year_outlook": (pu.fiscal_year_outlook, pu.FISCAL_YEAR_OUTLOOK_SQL, False),
    "lapsed_purchases": (pu.lapsed_purchases, pu.LAPSED_PURCHASES_SQL, False),
    "products_bought_together": (pu.products_bought_together, pu.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "implausible_sales": (pu.implausible_sales, pu.IMPLAUSIBLE_SALES_SQL, False),
    "customer_master": (dm.customer_master, dm.CUSTOMER_MASTER_SQL, False),
    "customer_region_fill": (dm.customer_region_fill, dm.CUSTOMER_REGION_FILL_SQL, False),
    "market_region_mismatch": (dm.market_region_mismatch, dm.MARKET_REGION_MISMATCH_SQL, False),
    "distinct_dimension_values": (dm.distinct_dimension_values, dm.DISTINCT_DIMENSION_VALUES_SQL, False),
    "customer_name_codes": (dm.customer_name_codes, dm.CUSTOMER_NAME_CODES_SQL, False),
    "build_dim_date": (dm.build_dim_date, dm.BUILD_DIM_DATE_SQL, False),
}

WAREHOUSES = ["sf0.01", "odd"]
_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    return _connections[folder]


@pytest.mark.parametrize("warehouse", WAREHOUSES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, warehouse):
    job, sql, ordered = CASES[name]
    folder = os.path.join(data_root, warehouse)
    df = job(spark, folder)
    got = spark_rows(df)
    want = sql_rows(_con(folder), sql)
    ok, why = same_rows(got, want, ordered)
    assert ok, f"{name} on {warehouse}: {why}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_schema_matches_sql(spark, data_root, name):
    """Column names agree with the SQL statement, in order."""
    job, sql, _ = CASES[name]
    folder = os.path.join(data_root, "sf0.001")
    cols = [d[0] for d in _con(folder).execute(sql).description]
    assert job(spark, folder).columns == cols
