"""Gross sales reports on the fiscal calendar.

Sales are priced at the gross price of the sale's own fiscal year. A sale
whose product has no price for that year is left out of priced reports.
Filters on one customer and one fiscal year reach the Parquet scan as an
equality and a date range, so only matching row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_quarter, fiscal_quarter_bounds
from salescope.functions.money import round_cents, times_quantity
from salescope.session import new_table_path
from salescope.sources.feeds import current_fiscal_years, current_sales
from salescope.sources.tables import export_report
from salescope.sources.warehouse import Warehouse, open_warehouse
from salescope.plans.sql_blocks import fq, with_blocks

#: Rows that a spreadsheet user opens at once.
SHEET_ROWS = 100_000


def _prices(wh: Warehouse, years: list[int] | None = None) -> DataFrame:
    prices = wh.table("fact_gross_price")
    return prices.where(F.col("fiscal_year").isin(years)) if years else prices


def find_customers(spark: SparkSession, data_dir: str, fragment: str = "mart", market: str = "germany") -> DataFrame:
    """Customer rows whose name contains ``fragment`` and whose market equals
    ``market``, both compared in lower case (accents and spaces kept)."""
    wh = open_warehouse(spark, data_dir)
    c = wh.customers()
    return c.where(
        F.lower(F.col("customer")).contains(F.lower(F.lit(fragment)))
        & (F.lower(F.col("market")) == F.lower(F.lit(market)))
    )


def customer_sales(spark: SparkSession, data_dir: str, customer_code: int = 8000000000, fy: int = 2023) -> DataFrame:
    """One customer's current sales rows for one fiscal year."""
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh, [fy]).where(F.col("customer_code") == customer_code)
    return sales.select("date", "fiscal_year", "product_code", "customer_code", "sold_quantity")


def _customer_priced_sales(wh: Warehouse, customer_code: int, fy: int) -> DataFrame:
    sales = current_sales(wh, [fy]).where(F.col("customer_code") == customer_code)
    sales = sales.join(wh.products().select("product_code", "product", "variant"), "product_code")
    return sales.join(_prices(wh, [fy]), ["product_code", "fiscal_year"])


def priced_sales_quarter(
    spark: SparkSession, data_dir: str, customer_code: int = 8000000000, fy: int = 2023, quarter: str | None = "Q1"
) -> DataFrame:
    """One customer's sales in one fiscal quarter (the whole fiscal year
    when ``quarter`` is None) with product, variant and that year's unit price."""
    wh = open_warehouse(spark, data_dir)
    rows = _customer_priced_sales(wh, customer_code, fy)
    if quarter is not None:
        start, end = fiscal_quarter_bounds(fy, quarter)
        rows = rows.where((F.col("date") >= start) & (F.col("date") < end))
    return rows.select("date", "product_code", "product", "variant", "sold_quantity", "gross_price")


def product_sales_report(
    spark: SparkSession,
    data_dir: str,
    customer_code: int = 8000000000,
    fy: int = 2023,
    limit: int | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Monthly product sales of one customer and fiscal year at that year's
    price, by date then product code, and exported as CSV with a header (to
    ``csv_path``, or a fresh folder below the shared checkpoint folder).
    With ``limit``, only that many rows from the top."""
    wh = open_warehouse(spark, data_dir)
    rows = _customer_priced_sales(wh, customer_code, fy).select(
        "date", "product_code", "product", "variant", "sold_quantity", "gross_price",
        round_cents(times_quantity(F.col("gross_price"), F.col("sold_quantity"))).cast("decimal(38,2)").alias("gross_price_total"),
    )
    report = rows if limit is None else rows.orderBy("date", "product_code").limit(limit)
    return export_report(report, csv_path or new_table_path(spark, "product_sales_report_csv"), ["date", "product_code"])


def product_sales_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top of the product sales report, as many rows as a spreadsheet user opens at once."""
    return product_sales_report(spark, data_dir, limit=SHEET_ROWS)


def _yearly(sales: DataFrame) -> DataFrame:
    return sales.groupBy("fiscal_year").agg(
        F.sum(times_quantity(F.col("gross_price"), F.col("sold_quantity"))).cast("decimal(38,4)").alias("total_gross_price")
    )


def yearly_gross_sales(spark: SparkSession, data_dir: str, customer_code: int = 8000000000) -> DataFrame:
    """One customer's gross sales per fiscal year, each sale at its own year's price."""
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh).where(F.col("customer_code") == customer_code)
    return _yearly(sales.join(_prices(wh), ["product_code", "fiscal_year"]))


def yearly_gross_sales_unmatched(spark: SparkSession, data_dir: str, customer_code: int = 8000000000) -> DataFrame:
    """One customer's yearly gross sales with price joined on product only,
    so each sale counts once per priced year of its product. This is how
    an early draft of the yearly report computed it; kept to measure how
    far that overstates sales. The fan-out per sale is bounded by the
    number of priced years."""
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh).where(F.col("customer_code") == customer_code)
    prices = _prices(wh).select("product_code", "gross_price")
    return _yearly(sales.join(prices, "product_code"))


def monthly_gross_sales(
    spark: SparkSession,
    data_dir: str,
    customer_name: str = "Velmora Mart",
    customer_codes: list[int] | str | None = None,
) -> DataFrame:
    """Monthly gross sales over several customer codes of one customer.

    The codes are either given (a list, or a comma-separated string) or
    taken as every code whose name equals ``customer_name`` exactly, found
    with a semi-join so the list never passes through the driver. Sums are
    rounded to cents after summing.
    """
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh)
    if customer_codes is not None:
        if isinstance(customer_codes, str):
            customer_codes = [int(c) for c in customer_codes.split(",") if c.strip()]
        sales = sales.where(F.col("customer_code").isin(list(customer_codes)))
    else:
        codes = wh.customers().where(F.col("customer") == customer_name).select("customer_code")
        sales = sales.join(codes, "customer_code", "left_semi")
    priced = sales.join(_prices(wh), ["product_code", "fiscal_year"])
    return priced.groupBy("date").agg(
        round_cents(F.sum(times_quantity(F.col("gross_price"), F.col("sold_quantity")))).cast("decimal(38,2)").alias("monthly_sales")
    )


def market_badge(
    spark: SparkSession,
    data_dir: str,
    fy: int = 2023,
    threshold: int = 5000000,
    market: str | None = None,
) -> DataFrame:
    """Grade markets Gold (units sold strictly above ``threshold``) or Silver.

    Every market of the market dimension gets a row (0 units when it sold
    nothing); ``market`` restricts the result to one market, ignoring case.
    Units are summed per customer code first, so the customer join sees
    one row per code.
    """
    wh = open_warehouse(spark, data_dir)
    per_code = current_sales(wh, [fy]).groupBy("customer_code").agg(F.sum("sold_quantity").alias("_units"))
    per_market = per_code.join(wh.customers().select("customer_code", "market"), "customer_code").groupBy(
        "market"
    ).agg(F.sum("_units").alias("_units"))
    markets = wh.markets().select("market")
    if market is not None:
        markets = markets.where(F.lower(F.col("market")) == F.lower(F.lit(market)))
    graded = markets.join(per_market, "market", "left").select(
        "market", F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("total_sold_quantity")
    )
    return graded.withColumn(
        "badge", F.when(F.col("total_sold_quantity") > threshold, F.lit("Gold")).otherwise(F.lit("Silver"))
    )


def gross_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gross sales view: every current sale with customer, market,
    product, variant, unit price and rounded line total."""
    wh = open_warehouse(spark, data_dir)
    rows = current_sales(wh)
    rows = rows.join(wh.customers().select("customer_code", "customer", "market"), "customer_code")
    rows = rows.join(wh.products().select("product_code", "product", "variant"), "product_code")
    rows = rows.join(_prices(wh), ["product_code", "fiscal_year"])
    return rows.select(
        "date", "fiscal_year", "customer_code", "customer", "market", "product_code", "product", "variant",
        "sold_quantity", F.col("gross_price").alias("gross_price_per_item"),
        round_cents(times_quantity(F.col("gross_price"), F.col("sold_quantity"))).cast("decimal(38,2)").alias("gross_price_total"),
    )


def quarterly_gross_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and exact gross sales per customer code, fiscal year and quarter."""
    wh = open_warehouse(spark, data_dir)
    rows = current_sales(wh).join(_prices(wh), ["product_code", "fiscal_year"])
    return rows.groupBy("customer_code", "fiscal_year", fiscal_quarter("date").alias("fiscal_quarter")).agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.sum(times_quantity(F.col("gross_price"), F.col("sold_quantity"))).cast("decimal(38,4)").alias("gross_sales"),
    )


def market_badge_by_year(spark: SparkSession, data_dir: str, threshold: int = 5000000) -> DataFrame:
    """Gold or Silver badge of every market for every fiscal year with
    current sales, to follow which markets cross the threshold over time.

    Units are summed per customer code and year, joined to the customer's
    market and pivoted to one row per market with a column per year (the
    years are the distinct fiscal years of the sales, a list bounded by
    the calendar). Unpivoting that row gives every market-year, 0 where a
    market sold nothing, with no grid join.
    """
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh)
    years = current_fiscal_years(wh, "fact_sales_monthly")
    per_code = sales.groupBy("customer_code", "fiscal_year").agg(F.sum("sold_quantity").alias("_units"))
    per_market = per_code.join(wh.customers().select("customer_code", "market"), "customer_code")
    wide = per_market.groupBy("market").pivot("fiscal_year", years).agg(F.sum("_units"))
    wide = wh.markets().select("market").join(wide, "market", "left")
    cells = F.array(*[
        F.struct(F.lit(y).cast("int").alias("fiscal_year"), F.col(f"`{y}`").alias("units")) for y in years
    ]) if years else F.array().cast("array<struct<fiscal_year:int,units:bigint>>")
    long = wide.select("market", F.inline(cells))
    total = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return long.select(
        "market", "fiscal_year", total.alias("total_sold_quantity"),
        F.when(total > threshold, F.lit("Gold")).otherwise(F.lit("Silver")).alias("badge"),
    )


# -- SQL statements of the same results, over the raw tables --------------

_GROSS = "CAST(g.gross_price AS DECIMAL(15,4)) * CAST(s.sold_quantity AS DECIMAL(20,0))"

FIND_CUSTOMERS_SQL = """
SELECT customer_code, customer, platform, channel, market, sub_zone, region
FROM dim_customer
WHERE contains(lower(customer), lower('mart')) AND lower(market) = lower('germany')
"""

CUSTOMER_SALES_SQL = with_blocks(["current_sales"], """
SELECT date, fiscal_year, product_code, customer_code, sold_quantity
FROM current_sales WHERE customer_code = 8000000000 AND fiscal_year = 2023
""")

PRICED_SALES_QUARTER_SQL = with_blocks(["current_sales"], f"""
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price
FROM current_sales s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE s.customer_code = 8000000000 AND s.fiscal_year = 2023 AND {fq('s.date')} = 'Q1'
""")

PRODUCT_SALES_REPORT_SQL = with_blocks(["current_sales"], f"""
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price,
       CAST(ROUND({_GROSS}, 2) AS DECIMAL(38,2)) AS gross_price_total
FROM current_sales s
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE s.customer_code = 8000000000 AND s.fiscal_year = 2023
ORDER BY s.date, s.product_code
LIMIT 100000
""")

YEARLY_GROSS_SALES_SQL = with_blocks(["current_sales"], f"""
SELECT s.fiscal_year, CAST(SUM({_GROSS}) AS DECIMAL(38,4)) AS total_gross_price
FROM current_sales s
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE s.customer_code = 8000000000
GROUP BY s.fiscal_year
""")

YEARLY_GROSS_SALES_UNMATCHED_SQL = with_blocks(["current_sales"], f"""
SELECT s.fiscal_year, CAST(SUM({_GROSS}) AS DECIMAL(38,4)) AS total_gross_price
FROM current_sales s
JOIN fact_gross_price g ON g.product_code = s.product_code
WHERE s.customer_code = 8000000000
GROUP BY s.fiscal_year
""")

MONTHLY_GROSS_SALES_SQL = with_blocks(["current_sales"], f"""
SELECT s.date, CAST(ROUND(SUM({_GROSS}), 2) AS DECIMAL(38,2)) AS monthly_sales
FROM current_sales s
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE s.customer_code IN (SELECT customer_code FROM dim_customer WHERE customer = 'Velmora Mart')
GROUP BY s.date
""")

MARKET_BADGE_SQL = with_blocks(["current_sales"], """
SELECT m.market, CAST(COALESCE(t.units, 0) AS BIGINT) AS total_sold_quantity,
       CASE WHEN COALESCE(t.units, 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM dim_market m
LEFT JOIN (
  SELECT c.market, SUM(s.sold_quantity) AS units
  FROM current_sales s JOIN dim_customer c ON c.customer_code = s.customer_code
  WHERE s.fiscal_year = 2023
  GROUP BY c.market
) t ON t.market = m.market
""")

GROSS_SALES_SQL = with_blocks(["current_sales"], f"""
SELECT s.date, s.fiscal_year, s.customer_code, c.customer, c.market, s.product_code, p.product, p.variant,
       s.sold_quantity, g.gross_price AS gross_price_per_item,
       CAST(ROUND({_GROSS}, 2) AS DECIMAL(38,2)) AS gross_price_total
FROM current_sales s
JOIN dim_customer c ON c.customer_code = s.customer_code
JOIN dim_product p ON p.product_code = s.product_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
""")

QUARTERLY_GROSS_SALES_SQL = with_blocks(["current_sales"], f"""
SELECT s.customer_code, s.fiscal_year, {fq('s.date')} AS fiscal_quarter,
       CAST(SUM(s.sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(SUM({_GROSS}) AS DECIMAL(38,4)) AS gross_sales
FROM current_sales s
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
GROUP BY s.customer_code, s.fiscal_year, {fq('s.date')}
""")

MARKET_BADGE_BY_YEAR_SQL = with_blocks(["current_sales"], """
SELECT m.market, m.fiscal_year, CAST(COALESCE(t.units, 0) AS BIGINT) AS total_sold_quantity,
       CASE WHEN COALESCE(t.units, 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM (
  SELECT market, unnest((SELECT list(DISTINCT fiscal_year) FROM current_sales)) AS fiscal_year FROM dim_market
) m
LEFT JOIN (
  SELECT c.market, s.fiscal_year, SUM(s.sold_quantity) AS units
  FROM current_sales s JOIN dim_customer c ON c.customer_code = s.customer_code
  GROUP BY c.market, s.fiscal_year
) t ON t.market = m.market AND t.fiscal_year = m.fiscal_year
""")
