"""Rankings, shares and net-sales breakdowns.

Every report here ranks or shares sums of net sales rows (see
:mod:`salescope.plans.waterfall`), which are added up per customer and product
code before names, markets and regions are joined.
Money sums are exact decimals; "millions" are the exact sum times 0.000001
rounded half away from zero to two places, and shares computed from them use
the rounded values. Names are compared as stored text, so customer codes
sharing a name merge while names differing in case or spacing do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.money import millions_2dp, pct
from salescope.operators.ranking import dense_rank_top, share_of_group, share_of_total, top_k
from salescope.plans.sql_blocks import MLN, pct_sql, with_blocks
from salescope.plans.waterfall import net_sales_by_codes, net_sales_rows
from salescope.session import new_table_path
from salescope.sources.feeds import current_sales
from salescope.sources.tables import export_report
from salescope.sources.warehouse import Warehouse, open_warehouse


def _sum_net(name: str = "net_sales") -> F.Column:
    return F.sum("net_sales").cast("decimal(38,6)").alias(name)


def _millions(rows: DataFrame, group: list[str]) -> DataFrame:
    return rows.groupBy(*group).agg(millions_2dp(F.sum("net_sales")).alias("net_sales_mln"))


def _units_by_product(wh: Warehouse, fy: int) -> DataFrame:
    return current_sales(wh, [fy]).groupBy("product_code").agg(F.sum("sold_quantity").alias("sold_quantity"))


def top_markets_by_net_sales(spark: SparkSession, data_dir: str, fy: int = 2023, n: int = 5) -> DataFrame:
    """Top ``n`` markets by net sales in a fiscal year, in millions; ties by market name."""
    wh = open_warehouse(spark, data_dir)
    per_market = _millions(net_sales_by_codes(wh, [fy]), ["market"])
    return top_k(per_market, [F.col("net_sales_mln").desc_nulls_last(), F.col("market")], n)


def top_customers_by_net_sales(
    spark: SparkSession, data_dir: str, fy: int = 2023, market: str = "germany", n: int = 5
) -> DataFrame:
    """Top ``n`` customer names by net sales within one market (matched
    ignoring letter case) and fiscal year, in millions."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, [fy], customer_cols=("market", "customer"))
    rows = rows.where(F.lower(F.col("market")) == F.lower(F.lit(market)))
    per_customer = _millions(rows, ["customer"])
    return top_k(per_customer, [F.col("net_sales_mln").desc_nulls_last(), F.col("customer")], n)


def top_products_by_net_sales(spark: SparkSession, data_dir: str, fy: int = 2023, n: int = 5) -> DataFrame:
    """Top ``n`` product names by net sales, all variants and codes merged."""
    wh = open_warehouse(spark, data_dir)
    per_product = _millions(net_sales_by_codes(wh, [fy], product_cols=("product",)), ["product"])
    return top_k(per_product, [F.col("net_sales_mln").desc_nulls_last(), F.col("product")], n)


def customer_share_of_net_sales(
    spark: SparkSession, data_dir: str, fy: int = 2023, csv_path: str | None = None
) -> DataFrame:
    """Each customer name's percentage of global net sales (on rounded
    millions), largest first, also exported as CSV with a header row for
    charting (to ``csv_path`` or a fresh folder below the shared
    checkpoint folder)."""
    wh = open_warehouse(spark, data_dir)
    per_customer = _millions(net_sales_by_codes(wh, [fy], customer_cols=("market", "customer")), ["customer"])
    shared = share_of_total(per_customer, "net_sales_mln", "pct")
    order = [F.col("net_sales_mln").desc_nulls_last(), F.col("customer")]
    return export_report(shared, csv_path or new_table_path(spark, "customer_share_of_net_sales_csv"), order)


def customer_share_by_region(
    spark: SparkSession, data_dir: str, fy: int = 2023, csv_path: str | None = None
) -> DataFrame:
    """Each customer name's percentage of its region's net sales (region
    filled from the market where missing), by region then sales, also
    exported as CSV with a header row."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, [fy], customer_cols=("market", "customer", "region"))
    per = _millions(rows, ["region", "customer"])
    shared = share_of_group(per, ["region"], "net_sales_mln", "pct_contribution")
    report = shared.select("region", "customer", "net_sales_mln", "pct_contribution")
    order = [F.col("region").asc_nulls_first(), F.col("net_sales_mln").desc_nulls_last(), F.col("customer")]
    return export_report(report, csv_path or new_table_path(spark, "customer_share_by_region_csv"), order)


def top_products_per_division(spark: SparkSession, data_dir: str, fy: int = 2023, n: int = 5) -> DataFrame:
    """Top ``n`` product names per division by units sold; ties share a rank."""
    wh = open_warehouse(spark, data_dir)
    sales = _units_by_product(wh, fy).join(wh.products().select("product_code", "division", "product"), "product_code")
    totals = sales.groupBy("division", "product").agg(
        F.sum("sold_quantity").cast("bigint").alias("total_sold_quantity")
    )
    return dense_rank_top(totals, ["division"], "total_sold_quantity", n, "dnrk")


def top_markets_per_region(spark: SparkSession, data_dir: str, fy: int = 2023, n: int = 2) -> DataFrame:
    """Top ``n`` markets per region by gross sales of the sales that reach
    net sales; ties share a rank."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, [fy], customer_cols=("market", "region"))
    totals = rows.groupBy("region", "market").agg(
        F.sum("total_gross_price").cast("decimal(38,4)").alias("total_gross_sales")
    )
    return dense_rank_top(totals, ["region"], "total_gross_sales", n, "dsrk")


def top_customers_per_market(spark: SparkSession, data_dir: str, fy: int = 2023, n: int = 3) -> DataFrame:
    """Top ``n`` customer names in every market by exact net sales; ties share a rank."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, [fy], customer_cols=("market", "customer"))
    totals = rows.groupBy("market", "customer").agg(_sum_net())
    return dense_rank_top(totals, ["market"], "net_sales", n, "rnk")


def market_share_within_region(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Each market's net sales and its percentage of its region's net sales."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, [fy], customer_cols=("market", "region"))
    totals = rows.groupBy("region", "market").agg(_sum_net())
    return share_of_group(totals, ["region"], "net_sales", "pct_of_region").select(
        "region", "market", "net_sales", "pct_of_region"
    )


def variant_share_within_product(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Units per product variant and each variant's percentage of its
    product name's units; a NULL variant is its own group."""
    wh = open_warehouse(spark, data_dir)
    sales = _units_by_product(wh, fy).join(wh.products().select("product_code", "product", "variant"), "product_code")
    totals = sales.groupBy("product", "variant").agg(F.sum("sold_quantity").cast("bigint").alias("sold_quantity"))
    return share_of_group(totals, ["product"], "sold_quantity", "share_pct").select(
        "product", "variant", "sold_quantity", "share_pct"
    )


def channel_net_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per channel and fiscal year, with each channel's percentage of the year."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, customer_cols=("market", "channel"))
    totals = rows.groupBy("fiscal_year", "channel").agg(_sum_net())
    return share_of_group(totals, ["fiscal_year"], "net_sales", "pct_of_year").select(
        "fiscal_year", "channel", "net_sales", "pct_of_year"
    )


def market_net_sales_growth(spark: SparkSession, data_dir: str, earlier: int = 2022, later: int = 2023) -> DataFrame:
    """Net sales of each market in two fiscal years and the growth between
    them, from one scan of both years and one aggregation."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, [earlier, later])
    zero = F.lit(0).cast("decimal(38,6)")
    sums = rows.groupBy("market").agg(
        F.coalesce(F.sum(F.when(F.col("fiscal_year") == earlier, F.col("net_sales"))).cast("decimal(38,6)"), zero).alias("net_sales_earlier"),
        F.coalesce(F.sum(F.when(F.col("fiscal_year") == later, F.col("net_sales"))).cast("decimal(38,6)"), zero).alias("net_sales_later"),
    )
    return sums.withColumn(
        "growth_pct", pct(F.col("net_sales_later") - F.col("net_sales_earlier"), F.col("net_sales_earlier"))
    )


def monthly_net_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and net sales per region (filled from the market where missing)."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_rows(wh, customer_cols=("market", "region"))
    return rows.groupBy("date", "region").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"), _sum_net()
    )


def division_net_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and net sales per product division and fiscal year."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, product_cols=("division",))
    return rows.groupBy("division", "fiscal_year").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"), _sum_net()
    )


def net_sales_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per platform (for example Brick & Mortar, E-Commerce) and
    fiscal year, with each platform's percentage of the year."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_by_codes(wh, customer_cols=("market", "platform"))
    totals = rows.groupBy("fiscal_year", "platform").agg(_sum_net())
    return share_of_group(totals, ["fiscal_year"], "net_sales", "pct_of_year").select(
        "fiscal_year", "platform", "net_sales", "pct_of_year"
    )


# -- SQL statements of the same results, over the raw tables --------------

TOP_MARKETS_BY_NET_SALES_SQL = with_blocks(["net_sales_rows"], f"""
SELECT market, {MLN} AS net_sales_mln
FROM net_sales_rows WHERE fiscal_year = 2023
GROUP BY market
ORDER BY net_sales_mln DESC NULLS LAST, market
LIMIT 5
""")

TOP_CUSTOMERS_BY_NET_SALES_SQL = with_blocks(["net_sales_rows"], f"""
SELECT customer, {MLN} AS net_sales_mln
FROM net_sales_rows WHERE fiscal_year = 2023 AND lower(market) = lower('germany')
GROUP BY customer
ORDER BY net_sales_mln DESC NULLS LAST, customer
LIMIT 5
""")

TOP_PRODUCTS_BY_NET_SALES_SQL = with_blocks(["net_sales_rows"], f"""
SELECT product, {MLN} AS net_sales_mln
FROM net_sales_rows WHERE fiscal_year = 2023
GROUP BY product
ORDER BY net_sales_mln DESC NULLS LAST, product
LIMIT 5
""")

CUSTOMER_SHARE_OF_NET_SALES_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT customer, net_sales_mln, {pct_sql('net_sales_mln', 'SUM(net_sales_mln) OVER ()')} AS pct
FROM per_customer
ORDER BY net_sales_mln DESC NULLS LAST, customer
""",
    extra=[("per_customer", f"SELECT customer, {MLN} AS net_sales_mln FROM net_sales_rows WHERE fiscal_year = 2023 GROUP BY customer")],
)

CUSTOMER_SHARE_BY_REGION_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT region, customer, net_sales_mln,
       {pct_sql('net_sales_mln', 'SUM(net_sales_mln) OVER (PARTITION BY region)')} AS pct_contribution
FROM per_customer
ORDER BY region NULLS FIRST, net_sales_mln DESC NULLS LAST, customer
""",
    extra=[("per_customer", f"SELECT region, customer, {MLN} AS net_sales_mln FROM net_sales_rows WHERE fiscal_year = 2023 GROUP BY region, customer")],
)

TOP_PRODUCTS_PER_DIVISION_SQL = with_blocks(
    ["current_sales"],
    """
SELECT * FROM (
  SELECT division, product, total_sold_quantity,
         CAST(dense_rank() OVER (PARTITION BY division ORDER BY total_sold_quantity DESC NULLS LAST) AS INTEGER) AS dnrk
  FROM per_product
) ranked WHERE dnrk <= 5
""",
    extra=[("per_product", """
SELECT p.division, p.product, CAST(SUM(s.sold_quantity) AS BIGINT) AS total_sold_quantity
FROM current_sales s JOIN dim_product p ON p.product_code = s.product_code
WHERE s.fiscal_year = 2023
GROUP BY p.division, p.product
""")],
)

TOP_MARKETS_PER_REGION_SQL = with_blocks(
    ["net_sales_rows"],
    """
SELECT * FROM (
  SELECT region, market, total_gross_sales,
         CAST(dense_rank() OVER (PARTITION BY region ORDER BY total_gross_sales DESC NULLS LAST) AS INTEGER) AS dsrk
  FROM per_market
) ranked WHERE dsrk <= 2
""",
    extra=[("per_market", """
SELECT region, market, CAST(SUM(total_gross_price) AS DECIMAL(38,4)) AS total_gross_sales
FROM net_sales_rows WHERE fiscal_year = 2023
GROUP BY region, market
""")],
)

TOP_CUSTOMERS_PER_MARKET_SQL = with_blocks(
    ["net_sales_rows"],
    """
SELECT * FROM (
  SELECT market, customer, net_sales,
         CAST(dense_rank() OVER (PARTITION BY market ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS rnk
  FROM per_customer
) ranked WHERE rnk <= 3
""",
    extra=[("per_customer", """
SELECT market, customer, CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows WHERE fiscal_year = 2023
GROUP BY market, customer
""")],
)

MARKET_SHARE_WITHIN_REGION_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT region, market, net_sales,
       {pct_sql('net_sales', 'SUM(net_sales) OVER (PARTITION BY region)')} AS pct_of_region
FROM per_market
""",
    extra=[("per_market", """
SELECT region, market, CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows WHERE fiscal_year = 2023
GROUP BY region, market
""")],
)

VARIANT_SHARE_WITHIN_PRODUCT_SQL = with_blocks(
    ["current_sales"],
    f"""
SELECT product, variant, sold_quantity,
       {pct_sql('sold_quantity', 'SUM(sold_quantity) OVER (PARTITION BY product)')} AS share_pct
FROM per_variant
""",
    extra=[("per_variant", """
SELECT p.product, p.variant, CAST(SUM(s.sold_quantity) AS BIGINT) AS sold_quantity
FROM current_sales s JOIN dim_product p ON p.product_code = s.product_code
WHERE s.fiscal_year = 2023
GROUP BY p.product, p.variant
""")],
)

CHANNEL_NET_SALES_MIX_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT fiscal_year, channel, net_sales,
       {pct_sql('net_sales', 'SUM(net_sales) OVER (PARTITION BY fiscal_year)')} AS pct_of_year
FROM per_channel
""",
    extra=[("per_channel", """
SELECT fiscal_year, channel, CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows GROUP BY fiscal_year, channel
""")],
)

MARKET_NET_SALES_GROWTH_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT market, net_sales_earlier, net_sales_later,
       {pct_sql('net_sales_later - net_sales_earlier', 'net_sales_earlier')} AS growth_pct
FROM per_market
""",
    extra=[("per_market", """
SELECT market,
       CAST(COALESCE(SUM(CASE WHEN fiscal_year = 2022 THEN net_sales END), 0) AS DECIMAL(38,6)) AS net_sales_earlier,
       CAST(COALESCE(SUM(CASE WHEN fiscal_year = 2023 THEN net_sales END), 0) AS DECIMAL(38,6)) AS net_sales_later
FROM net_sales_rows WHERE fiscal_year IN (2022, 2023)
GROUP BY market
""")],
)

MONTHLY_NET_SALES_BY_REGION_SQL = with_blocks(["net_sales_rows"], """
SELECT date, region, CAST(SUM(sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows GROUP BY date, region
""")

DIVISION_NET_SALES_BY_YEAR_SQL = with_blocks(["net_sales_rows"], """
SELECT division, fiscal_year, CAST(SUM(sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows GROUP BY division, fiscal_year
""")

NET_SALES_BY_PLATFORM_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT fiscal_year, platform, net_sales,
       {pct_sql('net_sales', 'SUM(net_sales) OVER (PARTITION BY fiscal_year)')} AS pct_of_year
FROM per_platform
""",
    extra=[("per_platform", """
SELECT fiscal_year, platform, CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows GROUP BY fiscal_year, platform
""")],
)
