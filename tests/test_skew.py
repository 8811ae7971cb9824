"""Results stay whole and exact when one customer holds a third of all rows.

The warehouse is generated with Spark and made up for the test: customer
8000000000 carries every third sales and forecast row, keys are replayed
with later loads, some quantities are NULL, a price and a pre-invoice
deduction are missing, and stored fiscal years are wrong on purpose.

The jobs run with broadcast joins turned off, so every lookup join is a
shuffle join keyed on the hot customer, and with adaptive execution forced
to split skewed partitions into tiny pieces. Each result must still equal
the plain-SQL statement of the job in DuckDB, row for row.
"""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from salescope.plans import waterfall as wf
from salescope.sources.warehouse import SCHEMAS
from tests.compare import duckdb_over, same_rows, spark_rows, sql_rows
from tests.test_jobs_match_sql import CASES

HOT = 8000000000
MARKETS = [
    ("Germany", "NE", "EU"), ("India", "India", "APAC"), ("USA", "NA", "NA"),
    ("Japan", "ROA", "APAC"), ("Brazil", "LATAM", "LATAM"), ("France", "NE", "EU"),
]
YEARS = list(range(2020, 2026))

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

JOBS = [
    "net_sales", "gross_margin", "net_margin", "waterfall_by_market_year", "waterfall_row_loss",
    "customer_profitability", "top_customers_by_net_sales", "customer_share_of_net_sales",
    "customer_share_by_region", "top_customers_per_market", "monthly_gross_sales", "yearly_gross_sales",
    "market_badge", "build_act_est", "forecast_accuracy", "forecast_accuracy_decline",
    "forecast_accuracy_by_market", "unforecast_sales", "unsold_forecasts", "sales_key_conflicts",
    "upsert_actuals", "delete_act_est_keys", "division_profitability",
]


def _feed(spark, n: int, measure: str, step: int, gap: int):
    """About ``n`` raw feed rows; every third belongs to the hot customer.

    Both feeds share one key pattern that repeats every 312 rows, so
    forecasts meet sales on most keys; ``step`` changes the quantities and
    load times, and the twelve keys of block ``gap`` are left out, so each feed
    has keys the other lacks.
    """
    i = F.col("id")
    code = F.when(i % 3 == 0, F.lit(HOT)).otherwise(F.lit(HOT) + 1 + (i * 7) % 39)
    date = F.expr("add_months(DATE'2020-09-01', CAST((id * 5) % 52 AS INT))")
    return spark.range(n).where((i % 312 / 12).cast("int") != gap).select(
        date.alias("date"),
        F.year(date).cast("int").alias("fiscal_year"),  # wrong on purpose: calendar year, not fiscal
        F.format_string("P%02d", ((i * 11) % 24).cast("int")).alias("product_code"),
        code.cast("bigint").alias("customer_code"),
        F.when(i % 97 == 0, F.lit(None)).otherwise((i * step) % 500).cast("bigint").alias(measure),
        F.timestamp_seconds(F.lit(1598918400) + (i * 7919 * step) % 150000000).alias("loaded_at"),
    )


@pytest.fixture(scope="module")
def skewed(spark, scratch):
    folder = os.path.join(scratch, "skewed")

    def write(name, df):
        df.select(*SCHEMAS[name].fieldNames()).write.parquet(os.path.join(folder, f"{name}.parquet"))

    codes = spark.range(40).select((F.lit(HOT) + F.col("id")).alias("customer_code"), "id")
    market_names = F.array(*[F.lit(m) for m, _, _ in MARKETS])
    write("dim_customer", codes.select(
        "customer_code",
        F.when(F.col("id") < 2, F.lit("Velmora Mart")).otherwise(F.format_string("Store %d", (F.col("id") % 25).cast("int"))).alias("customer"),
        F.when(F.col("id") % 2 == 0, F.lit("E-Commerce")).otherwise(F.lit("Brick & Mortar")).alias("platform"),
        F.element_at(F.array(F.lit("Retailer"), F.lit("Direct"), F.lit("Distributor")), (F.col("id") % 3 + 1).cast("int")).alias("channel"),
        F.element_at(market_names, (F.col("id") % len(MARKETS) + 1).cast("int")).alias("market"),
        F.lit(None).cast("string").alias("sub_zone"),
        F.when(F.col("id") % 7 == 3, F.lit(None)).otherwise(F.lit("EU")).alias("region"),
    ))
    write("dim_market", spark.createDataFrame(MARKETS, SCHEMAS["dim_market"]))
    products = spark.range(24).select(F.format_string("P%02d", F.col("id").cast("int")).alias("product_code"), "id")
    write("dim_product", products.select(
        "product_code",
        F.format_string("D%d", (F.col("id") % 3).cast("int")).alias("division"),
        F.lit("S").alias("segment"), F.lit("C").alias("category"),
        F.format_string("Item %d", (F.col("id") / 2).cast("int")).alias("product"),
        F.when(F.col("id") % 2 == 0, F.lit("Standard")).otherwise(F.lit("Plus")).alias("variant"),
    ))
    sales = _feed(spark, 30000, "sold_quantity", 13, 0)
    write("fact_sales_monthly", sales)
    write("fact_forecast_monthly", _feed(spark, 24000, "forecast_quantity", 17, 1))
    every_year = F.explode(F.sequence(F.lit(YEARS[0]), F.lit(YEARS[-1]))).alias("fiscal_year")
    prices = products.select("*", every_year).where(~((F.col("product_code") == "P05") & (F.col("fiscal_year") == 2023)))
    write("fact_gross_price", prices.select(
        "product_code", "fiscal_year", (F.lit(2) + (F.col("id") * 3 + F.col("fiscal_year")) % 40 / 8).cast("decimal(15,4)").alias("gross_price")
    ))
    write("fact_manufacturing_cost", products.select("*", every_year).select(
        "product_code", F.col("fiscal_year").alias("cost_year"), (F.lit(1) + F.col("id") % 5 / 4).cast("decimal(15,4)").alias("manufacturing_cost")
    ))
    pre = codes.select("*", every_year).where(~((F.col("id") == 5) & (F.col("fiscal_year") == 2022)))
    write("fact_pre_invoice_deductions", pre.select(
        "customer_code", "fiscal_year", ((F.col("id") + F.col("fiscal_year")) % 20 / 100).cast("decimal(5,4)").alias("pre_invoice_discount_pct")
    ))
    keys = sales.select("date", "product_code", "customer_code").distinct()
    write("fact_post_invoice_deductions", keys.select(
        "date", "product_code", "customer_code",
        (F.abs(F.hash("date", "product_code", "customer_code")) % 15 / 100).cast("decimal(5,4)").alias("post_invoice_discount_pct"),
    ))
    markets = spark.createDataFrame([(m,) for m, _, _ in MARKETS], "market string").select("*", every_year)
    write("fact_freight_cost", markets.select(
        "market", "fiscal_year", F.lit(0.02).cast("decimal(5,4)").alias("freight_pct"), F.lit(0.005).cast("decimal(5,4)").alias("other_cost_pct")
    ))
    write("fact_marketing_cost", markets.select("market", "fiscal_year", F.lit(0.03).cast("decimal(5,4)").alias("marketing_pct")))
    return folder


@pytest.fixture(scope="module")
def skew_session(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def con(skewed):
    return duckdb_over(skewed)


def test_hot_customer_holds_a_third(skew_session, skewed):
    sales = skew_session.read.parquet(os.path.join(skewed, "fact_sales_monthly.parquet"))
    hot = sales.where(F.col("customer_code") == HOT).count()
    assert hot * 3 == sales.count()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_under_forced_skew_splits(skew_session, skewed, con, name):
    job, sql, ordered = CASES[name]
    got = spark_rows(job(skew_session, skewed))
    want = sql_rows(con, sql)
    assert want, f"{name}: the statement returns no rows on the skewed warehouse"
    ok, why = same_rows(got, want, ordered)
    assert ok, f"{name}: {why}"


def test_hot_customer_join_is_split(skew_session, skewed):
    """With no broadcast allowed, the lookups are sort-merge joins, and
    adaptive execution splits the hot customer's partition of at least one
    of them (the final plan marks it ``skew=true``)."""
    df = wf.net_sales(skew_session, skewed)
    df.collect()
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "isFinalPlan=true" in plan
    assert "BroadcastHashJoin" not in plan
    joins = [line.strip() for line in plan.splitlines() if "Join" in line or "AQEShuffleRead" in line]
    assert any("SortMergeJoin(skew=true)" in line for line in joins), "\n".join(joins)
