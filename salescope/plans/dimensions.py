"""Dimension upkeep and audits: the customer, product and market tables,
and the fiscal calendar.

The market dimension has one row per market (27) and never grows with
sales, so every join to it is a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_quarter, fiscal_year
from salescope.plans.sql_blocks import fq, fy, with_blocks
from salescope.sources.feeds import REQUIRED
from salescope.sources.warehouse import Warehouse, open_warehouse

CUSTOMER_COLUMNS = ["customer_code", "customer", "platform", "channel", "market", "sub_zone", "region"]


def filled_customers(wh: Warehouse) -> DataFrame:
    """The customer dimension with a missing sub-zone or region taken from
    the customer's market. Stored values are never overwritten, and a
    market unknown to the market dimension leaves the NULLs in place."""
    markets = wh.markets().select(
        "market", F.col("sub_zone").alias("_m_sub_zone"), F.col("region").alias("_m_region")
    )
    joined = wh.customers().join(F.broadcast(markets), "market", "left")
    return joined.select(
        "customer_code", "customer", "platform", "channel", "market",
        F.coalesce("sub_zone", "_m_sub_zone").alias("sub_zone"),
        F.coalesce("region", "_m_region").alias("region"),
    )


def customer_region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with missing sub-zone and region filled from the market dimension."""
    return filled_customers(open_warehouse(spark, data_dir))


def market_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose market is unknown, whose region is missing, or whose
    region differs from their market's region (exact text comparison)."""
    wh = open_warehouse(spark, data_dir)
    markets = wh.markets().select("market", F.col("region").alias("market_region"), F.lit(True).alias("_known"))
    rows = wh.customers().join(F.broadcast(markets), "market", "left")
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_market"))
        .when(F.col("region").isNull(), F.lit("missing"))
        .when(F.col("region") != F.col("market_region"), F.lit("differs"))
    )
    return (
        rows.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("customer_code", "market", F.col("region").alias("stored_region"), "market_region", "issue")
    )


def distinct_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL markets, channels, platforms, regions and sub-zones
    of the customer and market dimensions, with how many rows carry each."""
    wh = open_warehouse(spark, data_dir)

    def values(df: DataFrame, source: str, attributes: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
        long = df.select(F.inline(cells)).where(F.col("value").isNotNull())
        return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"), "attribute", "value", "n_rows"
        )

    return values(wh.customers(), "dim_customer", ["market", "channel", "platform", "region"]).unionByName(
        values(wh.markets(), "dim_market", ["market", "region", "sub_zone"])
    )


def customer_name_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names (compared exactly) held by two or more customer codes,
    with how many codes and distinct markets each spans."""
    wh = open_warehouse(spark, data_dir)
    return (
        wh.customers()
        .groupBy("customer")
        .agg(F.count("customer_code").alias("n_codes"), F.count_distinct("market").alias("n_markets"))
        .where(F.col("n_codes") >= 2)
    )


#: Unicode white space, no-break spaces included, as a character class.
SPACE = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer for all codes whose names differ only in letter case or white space.

    ``master_code`` is the customer's lowest code and ``master_name`` the
    spelling that most of its codes have, without surplus white space. A
    name that is empty or missing says nothing, so such a code stands alone.
    Codes are counted per spelling before they are put together.
    """
    clean = F.btrim(F.regexp_replace(F.coalesce("customer", F.lit("")), f"{SPACE}+", " "))
    customers = open_warehouse(spark, data_dir).customers().select("customer_code", "customer", clean.alias("_clean"))
    # No clean name starts with a space, so these keys never meet a name.
    alone = F.concat(F.lit(" "), F.col("customer_code").cast("string"))
    customers = customers.withColumn("_key", F.when(F.col("_clean") == "", alone).otherwise(F.lower("_clean")))
    spellings = customers.groupBy("_key", "_clean").agg(F.count(F.lit(1)).alias("n"), F.min("customer_code").alias("code"))
    masters = spellings.groupBy("_key").agg(
        F.min("code").alias("master_code"), F.min(F.struct(-F.col("n"), F.col("_clean")))["_clean"].alias("master_name"), F.sum("n").alias("n_codes")
    )
    return customers.join(masters, "_key").select("customer_code", "customer", "master_code", "master_name", "n_codes")


def _valid_dates(wh: Warehouse, table: str) -> DataFrame:
    df = wh.table(table)
    for c in REQUIRED:
        df = df.where(F.col(c).isNotNull())
    return df.select("date")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fiscal calendar: one row per month from the earliest to the
    latest month of current sales and forecasts, months without rows
    included, with fiscal year and quarter.

    Picking current rows never changes the set of dates, so the span is a
    plain min/max over the usable feed rows (partial aggregates, no
    shuffle of rows).
    """
    wh = open_warehouse(spark, data_dir)
    dates = _valid_dates(wh, "fact_sales_monthly").unionByName(_valid_dates(wh, "fact_forecast_monthly"))
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("date")
    )
    return months.select("date", fiscal_year("date").alias("fiscal_year"), fiscal_quarter("date").alias("fiscal_quarter"))


# -- SQL statements of the same results, over the raw tables --------------

CUSTOMER_REGION_FILL_SQL = with_blocks(["customer_filled"], "SELECT * FROM customer_filled")

MARKET_REGION_MISMATCH_SQL = """
SELECT * FROM (
  SELECT c.customer_code, c.market, c.region AS stored_region, m.region AS market_region,
         CASE WHEN m.market IS NULL THEN 'unknown_market'
              WHEN c.region IS NULL THEN 'missing'
              WHEN c.region <> m.region THEN 'differs' END AS issue
  FROM dim_customer c LEFT JOIN dim_market m ON m.market = c.market
) audit
WHERE issue IS NOT NULL
"""

DISTINCT_DIMENSION_VALUES_SQL = """
SELECT 'dim_customer' AS source, attribute, value, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM (
  SELECT 'market' AS attribute, market AS value FROM dim_customer
  UNION ALL SELECT 'channel', channel FROM dim_customer
  UNION ALL SELECT 'platform', platform FROM dim_customer
  UNION ALL SELECT 'region', region FROM dim_customer
) v WHERE value IS NOT NULL GROUP BY attribute, value
UNION ALL
SELECT 'dim_market', attribute, value, CAST(COUNT(*) AS BIGINT)
FROM (
  SELECT 'market' AS attribute, market AS value FROM dim_market
  UNION ALL SELECT 'region', region FROM dim_market
  UNION ALL SELECT 'sub_zone', sub_zone FROM dim_market
) v WHERE value IS NOT NULL GROUP BY attribute, value
"""

CUSTOMER_MASTER_SQL = rf"""
WITH named AS (SELECT *, trim(regexp_replace(COALESCE(customer, ''), '{SPACE}+', ' ', 'g')) AS clean FROM dim_customer),
keyed AS (SELECT *, CASE WHEN clean = '' THEN ' ' || customer_code ELSE lower(clean) END AS key FROM named)
SELECT customer_code, customer, (SELECT MIN(o.customer_code) FROM keyed o WHERE o.key = k.key) AS master_code,
       (SELECT o.clean FROM keyed o WHERE o.key = k.key GROUP BY o.clean ORDER BY COUNT(*) DESC, o.clean LIMIT 1) AS master_name,
       (SELECT COUNT(*) FROM keyed o WHERE o.key = k.key) AS n_codes
FROM keyed k
"""

CUSTOMER_NAME_CODES_SQL = """
SELECT customer, CAST(COUNT(customer_code) AS BIGINT) AS n_codes, CAST(COUNT(DISTINCT market) AS BIGINT) AS n_markets
FROM dim_customer GROUP BY customer HAVING COUNT(customer_code) >= 2
"""

BUILD_DIM_DATE_SQL = with_blocks(
    ["current_sales", "current_forecasts"],
    f"SELECT date, {fy('date')} AS fiscal_year, {fq('date')} AS fiscal_quarter FROM months",
    extra=[(
        "months",
        """
SELECT CAST(unnest(generate_series(CAST(MIN(date) AS TIMESTAMP), CAST(MAX(date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS date
FROM (SELECT date FROM current_sales UNION ALL SELECT date FROM current_forecasts) d
""",
    )],
)
