"""A hand-worked warehouse: expected values follow from the formulas.

All rows are made up for the test. Four customers (two sharing a name),
four products (two variants of one name), two fiscal years of prices, a
sale without forecast, a forecast without sale, a zero total forecast and
a sale straddling the fiscal-year boundary (2020-08 is FY2020, 2020-09 is
FY2021).
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.plans import act_est_changes as ch
from salescope.plans import forecast as fc
from salescope.plans import gross_sales as gs
from salescope.plans import rankings as rk
from salescope.plans import waterfall as wf
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import SCHEMAS, open_warehouse

D = dt.date
UTC = dt.timezone.utc
T0 = dt.datetime(2021, 9, 30, tzinfo=UTC)

CUSTOMERS = [
    (1, "Acme Store", "E-Commerce", "Retailer", "India", "India", "APAC"),
    (2, "Acme Store", "Brick & Mortar", "Direct", "India", "India", "APAC"),
    (3, "Bolt", "E-Commerce", "Retailer", "Japan", "ROA", "APAC"),
    (4, "Crest", "E-Commerce", "Distributor", "USA", "NA", None),
]
MARKETS = [("India", "India", "APAC"), ("Japan", "ROA", "APAC"), ("USA", "NA", "NA")]
PRODUCTS = [
    ("P1", "Peripherals", "Mice", "Mouse", "Mouse", "Standard"),
    ("P2", "Peripherals", "Mice", "Mouse", "Mouse", "Plus"),
    ("P3", "Peripherals", "Keys", "Keyboard", "Keyboard", "Standard"),
    ("P4", "Peripherals", "Cams", "Webcam", "Webcam", "Standard"),
]
PRICES = [
    ("P1", 2020, Decimal("8.0000")), ("P1", 2021, Decimal("10.0005")),
    ("P2", 2021, Decimal("20.0000")), ("P3", 2021, Decimal("4.0000")), ("P4", 2021, Decimal("50.0000")),
]
# (date, product, customer, sold or None for no row, forecast or None for no row)
KEYS = [
    (D(2020, 8, 1), "P1", 1, 10, 10),
    (D(2020, 9, 1), "P1", 1, 10, 15),
    (D(2020, 12, 1), "P2", 1, 20, 15),
    (D(2021, 3, 1), "P3", 3, 25, 10),
    (D(2021, 3, 1), "P4", 4, 4, None),
    (D(2021, 7, 1), "P3", 2, None, 5),
    (D(2021, 8, 1), "P3", 2, 5, 5),
]


def _fy(d: dt.date) -> int:
    return d.year + (1 if d.month >= 9 else 0)


@pytest.fixture(scope="module")
def warehouse(spark, scratch):
    folder = os.path.join(scratch, "hand_worked")
    sales = [(d, None, p, c, s, T0) for d, p, c, s, _ in KEYS if s is not None]
    # A stale version of one sale, replaced by the later load above.
    sales.append((D(2020, 9, 1), 2021, "P1", 1, 999, T0 - dt.timedelta(days=30)))
    forecasts = [(d, _fy(d), p, c, f, T0) for d, p, c, _, f in KEYS if f is not None]
    pre = [(1, 2020, Decimal("0.05"))] + [(c, 2021, Decimal("0.10")) for c in (1, 2, 3, 4)]
    post = [(d, p, c, Decimal("0.20")) for d, p, c, s, _ in KEYS if s is not None]
    tables = {
        "dim_customer": CUSTOMERS,
        "dim_market": MARKETS,
        "dim_product": PRODUCTS,
        "fact_sales_monthly": sales,
        "fact_forecast_monthly": forecasts,
        "fact_gross_price": PRICES,
        "fact_pre_invoice_deductions": pre,
        "fact_post_invoice_deductions": post,
        "fact_manufacturing_cost": [(p, y, Decimal("1.0000")) for p, y, _ in PRICES],
        "fact_freight_cost": [(m, y, Decimal("0.0100"), Decimal("0.0050")) for m, _, _ in MARKETS for y in (2020, 2021)],
        "fact_marketing_cost": [(m, y, Decimal("0.0200")) for m, _, _ in MARKETS for y in (2020, 2021)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_find_customers_ignores_case(spark, warehouse):
    got = {r.customer_code for r in gs.find_customers(spark, warehouse, "ACME", "india").collect()}
    assert got == {1, 2}
    assert {r.customer_code for r in gs.find_customers(spark, warehouse, "acme", "INDIA").collect()} == got


def test_product_report_rounds_half_up_at_the_year_price(spark, warehouse, scratch):
    got = rows(gs.product_sales_report(spark, warehouse, 1, 2021, csv_path=os.path.join(scratch, "r4.csv")))
    assert [(r[0], r[1], r[-1]) for r in got] == [
        (D(2020, 9, 1), "P1", Decimal("100.01")),
        (D(2020, 12, 1), "P2", Decimal("400.00")),
    ]
    exported = spark.read.option("header", True).csv(os.path.join(scratch, "r4.csv"))
    assert exported.columns[-1] == "gross_price_total" and exported.count() == 2


def test_yearly_gross_sales_matched_and_unmatched(spark, warehouse):
    matched = dict(rows(gs.yearly_gross_sales(spark, warehouse, 1)))
    assert matched == {2020: Decimal("80.0000"), 2021: Decimal("500.0050")}
    unmatched = dict(rows(gs.yearly_gross_sales_unmatched(spark, warehouse, 1)))
    assert unmatched == {2020: Decimal("180.0050"), 2021: Decimal("580.0050")}


def test_net_invoice_rounds_after_the_discount(spark, warehouse):
    got = wf.net_invoice_sales(spark, warehouse).where(
        (F.col("date") == D(2020, 9, 1)) & (F.col("product_code") == "P1")
    )
    assert [r.net_invoice_sales for r in got.collect()] == [Decimal("90.00")]


def test_preinv_one_customer_year(spark, warehouse):
    assert wf.sales_preinv_discount(spark, warehouse, customer_code=1, fy=2021).count() == 2


def test_net_sales_by_market(spark, warehouse):
    got = (
        wf.net_sales(spark, warehouse)
        .where(F.col("fiscal_year") == 2021)
        .groupBy("market")
        .agg(F.sum("net_sales").alias("s"))
    )
    assert {r.market: r.s for r in got.collect()} == {
        "India": Decimal("374.400000"), "USA": Decimal("144.000000"), "Japan": Decimal("72.000000"),
    }


def test_market_badge_is_strict(spark, warehouse):
    at = {r.market: r for r in gs.market_badge(spark, warehouse, 2021, 35).collect()}
    assert at["India"].total_sold_quantity == 35 and at["India"].badge == "Silver"
    assert gs.market_badge(spark, warehouse, 2021, 34, market="INDIA").collect()[0].badge == "Gold"
    assert len(at) == 3


def test_small_customers_get_zero_millions_and_null_share(spark, warehouse, scratch):
    got = rows(rk.customer_share_of_net_sales(spark, warehouse, 2021, csv_path=os.path.join(scratch, "r21.csv")))
    assert len(got) == 3
    assert all(r[1] == Decimal("0.00") and r[2] is None for r in got)


def test_dense_rank_keeps_ties_and_merges_variants(spark, warehouse):
    one = rows(rk.top_products_per_division(spark, warehouse, 2021, 1))
    assert sorted(one) == [("Peripherals", "Keyboard", 30, 1), ("Peripherals", "Mouse", 30, 1)]
    two = rows(rk.top_products_per_division(spark, warehouse, 2021, 2))
    assert ("Peripherals", "Webcam", 4, 2) in two and len(two) == 3


def test_act_est_has_every_key_and_no_null(spark, warehouse):
    got = rows(fc.build_act_est(spark, warehouse))
    assert len(got) == 7
    assert all(v is not None for r in got for v in r)
    balance = fc.act_est_row_balance(spark, warehouse).collect()[0]
    assert (balance.rows, balance.matched, balance.sales_only, balance.forecast_only) == (7, 5, 1, 1)


def test_bias_cancels_overs_and_unders(spark, warehouse):
    got = {r.customer_code: r for r in fc.forecast_bias(spark, warehouse, 2021).collect()}
    assert got[1].net_error == 0
    assert got[1].forecast_accuracy_net_error == 100.0 and got[1].forecast_accuracy_abs_error == 100.0


def test_accuracy_clamps_and_nulls(spark, warehouse):
    got = rows(fc.forecast_accuracy(spark, warehouse, 2021, view_name="hand_worked_accuracy"))
    acc = [(r[0], r[-1]) for r in got]
    assert [code for code, _ in acc] == [1, 2, 3, 4]  # best first, NULL last
    by_code = dict(acc)
    assert by_code[1] == pytest.approx(200 / 3)
    assert by_code[2] == pytest.approx(50.0)
    assert by_code[3] == 0.0
    assert by_code[4] is None
    # The snapshot view holds the same rows.
    assert spark.table("hand_worked_accuracy").count() == 4


def test_unclamped_variant_goes_negative(spark, warehouse):
    got = rows(fc.negative_accuracy_audit(spark, warehouse, 2021))
    assert [(r[0], r[-1]) for r in got] == [(3, -50.0)]


def test_decline_needs_both_years(spark, warehouse):
    got = rows(fc.forecast_accuracy_decline(spark, warehouse, 2020, 2021))
    assert len(got) == 1 and got[0][0] == 1
    assert got[0][-1] == pytest.approx(-100 / 3)


def test_waterfall_stages_add_up(spark, warehouse):
    for r in wf.waterfall_by_market_year(spark, warehouse).collect():
        assert r.gross_sales == r.pre_invoice_deduction + r.net_invoice_sales
        assert r.net_invoice_sales == r.post_invoice_deduction + r.net_sales
        assert r.net_sales == r.cogs + r.gross_margin
        assert r.gross_margin == r.marketing_cost + r.net_margin


def test_row_loss_lists_every_stage(spark, warehouse):
    got = rows(wf.waterfall_row_loss(spark, warehouse))
    assert {r[0] for r in got} == {2020, 2021}
    assert len(got) == 18
    kept = {r[0]: r[2] for r in got if r[1] == "kept"}
    assert kept == {2020: 1, 2021: 5}


def test_marker_row_round_trip(spark, warehouse, scratch):
    """Insert a sale and a forecast for a new key, replay them, delete the key."""
    start = fc.act_est_rows(open_warehouse(spark, warehouse))
    table = StoredTable.create(spark, os.path.join(scratch, "marker_act_est"), start, "marker_act_est")
    key = F.col("customer_code") == 99
    sale = spark.createDataFrame([(D(2030, 9, 1), None, "ZZ", 99, 89, T0)], SCHEMAS["fact_sales_monthly"])
    fcast = spark.createDataFrame([(D(2030, 9, 1), None, "ZZ", 99, 104, T0)], SCHEMAS["fact_forecast_monthly"])
    assert ch.apply_batch(table, sale, "sold_quantity") == [(2031, D(2030, 9, 1))]
    assert rows(table.read().where(key).select("sold_quantity", "forecast_quantity")) == [(89, 0)]
    ch.apply_batch(table, fcast, "forecast_quantity")
    ch.apply_batch(table, sale, "sold_quantity")
    ch.apply_batch(table, fcast, "forecast_quantity")
    assert rows(table.read().where(key).select("fiscal_year", "sold_quantity", "forecast_quantity")) == [(2031, 89, 104)]
    assert 2031 in table.years()
    assert table.delete_where(key) == [(2031, D(2030, 9, 1))]
    assert table.read().where(key).count() == 0
    assert 2031 not in table.years()
    assert not os.path.exists(os.path.join(table.path, "fiscal_year=2031"))
    assert table.read().count() == 7
