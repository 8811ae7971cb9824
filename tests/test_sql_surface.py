"""The SQL surface: fiscal functions and registered views."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salescope.functions.fiscal import fiscal_quarter_bounds, fiscal_year_bounds, register_sql_functions
from salescope.plans import forecast, gross_sales, rankings
from salescope.plans.views import register_views
from salescope.sources.warehouse import open_warehouse


def test_fiscal_functions_across_the_year_boundary(spark):
    register_sql_functions(spark)
    got = spark.sql(
        "SELECT fiscal_year(DATE'2020-08-31'), fiscal_year(DATE'2020-09-01'), "
        "fiscal_quarter(DATE'2020-09-01'), fiscal_quarter(DATE'2020-12-01'), "
        "fiscal_quarter(DATE'2021-03-31'), fiscal_quarter(DATE'2021-08-01')"
    ).collect()[0]
    assert tuple(got) == (2020, 2021, "Q1", "Q2", "Q3", "Q4")


def test_bounds():
    assert fiscal_year_bounds(2023) == (dt.date(2022, 9, 1), dt.date(2023, 9, 1))
    assert fiscal_quarter_bounds(2023, "Q2") == (dt.date(2022, 12, 1), dt.date(2023, 3, 1))
    assert fiscal_quarter_bounds(2023, "q4") == (dt.date(2023, 6, 1), dt.date(2023, 9, 1))


def test_views_answer_the_top_markets_question(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    register_views(spark, folder)
    by_sql = spark.sql(
        """
        SELECT market, CAST(round(CAST(sum(net_sales) AS DECIMAL(30,6)) * 0.000001BD, 2) AS DECIMAL(38,2)) AS net_sales_mln
        FROM net_sales WHERE fiscal_year = 2023
        GROUP BY market ORDER BY net_sales_mln DESC, market LIMIT 5
        """
    ).collect()
    for view in ("gross_sales", "sales_preinv_discount", "post_invoice_discount"):
        assert spark.table(view).columns
    by_job = rankings.top_markets_by_net_sales(spark, folder).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_job]


def test_a_feed_without_a_declared_column_is_an_error(spark, scratch):
    spark.range(1).selectExpr("'Norland' AS market", "'North' AS region").write.parquet(f"{scratch}/short/dim_market.parquet")
    with pytest.raises(ValueError, match="sub_zone"):
        open_warehouse(spark, f"{scratch}/short").table("dim_market")


def test_reports_of_two_years_keep_their_snapshots(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = forecast.forecast_accuracy(spark, folder, 2023).collect()
    forecast.forecast_accuracy(spark, folder, 2022)
    assert sorted(spark.table("forecast_accuracy_2023").collect()) == sorted(first)


def test_the_product_report_is_cut_only_when_asked(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    whole = gross_sales.product_sales_report(spark, folder).collect()
    assert len(whole) > 3
    assert gross_sales.product_sales_report(spark, folder, limit=3).collect() == whole[:3]
