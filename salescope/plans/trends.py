"""What changed in net and gross sales, and which products carry them.

``product_abc_classes`` classes products by their part in net sales,
``net_sales_bridge`` explains the change between two years,
``customer_discount_trend`` sets discounts beside the sales they bring, and
``sales_restatement`` shows how closed months changed afterwards. Net sales
come in sums per customer and product code, so no dimension is joined to
single sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_year
from salescope.functions.money import pct, times_quantity
from salescope.operators.running import share_above
from salescope.plans.sql_blocks import current_rows_sql, fy, pct_sql, with_blocks
from salescope.plans.waterfall import net_sales_by_codes
from salescope.sources.feeds import FEED_KEY, pack_version, split_quarantine, unpack_version
from salescope.sources.tables import snapshot
from salescope.sources.warehouse import open_warehouse

NET_SUM = "decimal(38,6)"
GROSS_SUM = "decimal(38,4)"
MICROS_PER_DAY = 86_400_000_000


def _sum_or_zero(amount: Column, dtype: str) -> Column:
    return F.coalesce(F.sum(amount).cast(dtype), F.lit(0).cast(dtype))


def product_abc_classes(
    spark: SparkSession, data_dir: str, fiscal_year: int = 2023, a_below: float = 80, b_below: float = 95
) -> DataFrame:
    """Products of class A, B or C by how much of a year's net sales better sellers hold.

    ``pct_above`` is the part of all positive net sales that product codes
    with strictly more hold. Class A is below ``a_below`` percent, B below
    ``b_below``, all others are C; equal net sales share a class. The sums are
    kept as a snapshot, since the running total reads them more than once.
    """
    totals = net_sales_by_codes(open_warehouse(spark, data_dir), [fiscal_year])
    totals = totals.groupBy("product_code", "product", "variant").agg(_sum_or_zero(F.col("net_sales"), NET_SUM).alias("net_sales"))
    shares = share_above(snapshot(totals), "net_sales", "pct_above")
    abc = F.when(F.col("net_sales") <= 0, "C").when(F.col("pct_above") < a_below, "A").when(F.col("pct_above") < b_below, "B")
    return shares.select("product_code", "product", "variant", "net_sales", "pct_above", abc.otherwise("C").alias("abc_class"))


def net_sales_bridge(spark: SparkSession, data_dir: str, earlier: int = 2022, later: int = 2023) -> DataFrame:
    """Each market's change in net sales between two fiscal years, by cause.

    A product sold in both years adds to ``volume_effect`` what its change in
    units is worth at the earlier net sales per unit, and to
    ``price_effect`` what the change in net sales per unit is worth on the
    later units. Other products are gained or lost with all their net sales.
    """
    totals = net_sales_by_codes(open_warehouse(spark, data_dir), [earlier, later])

    def in_year(name: str, year: int) -> Column:
        return F.when(F.col("fiscal_year") == year, F.col(name))

    products = totals.groupBy("market", "product_code").agg(
        *[F.coalesce(F.sum(in_year("sold_quantity", year)), F.lit(0)).alias(f"_units_{k}") for k, year in enumerate((earlier, later))],
        *[_sum_or_zero(in_year("net_sales", year), NET_SUM).alias(f"_net_{k}") for k, year in enumerate((earlier, later))],
    )
    both = (F.col("_units_0") > 0) & (F.col("_units_1") > 0)
    value = [F.col(f"_net_{k}").cast("double") / F.col(f"_units_{k}") for k in (0, 1)]
    volume, price = (F.col("_units_1") - F.col("_units_0")) * value[0], (value[1] - value[0]) * F.col("_units_1")
    sums = products.groupBy("market").agg(
        F.sum("_net_0").cast(NET_SUM).alias("net_sales_earlier"),
        _sum_or_zero(F.when(~both, F.col("_net_1")), NET_SUM).alias("products_gained"),
        _sum_or_zero(F.when(~both, -F.col("_net_0")), NET_SUM).alias("products_lost"),
        F.coalesce(F.sum(F.when(both, volume)), F.lit(0.0)).alias("volume_effect"),
        F.coalesce(F.sum(F.when(both, price)), F.lit(0.0)).alias("price_effect"),
        F.sum("_net_1").cast(NET_SUM).alias("net_sales_later"),
    )
    return sums


def customer_discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and fiscal year, the pre-invoice discount, its change from
    exactly the year before, and the growth of net sales.

    A change is NULL where the year before is not on file, however near an
    older year is. Growth is NULL unless the year before is above 0.
    """
    wh = open_warehouse(spark, data_dir)
    sales = net_sales_by_codes(wh).groupBy("customer_code", "fiscal_year").agg(F.sum("net_sales").cast(NET_SUM).alias("net_sales"))
    rows = wh.table("fact_pre_invoice_deductions").join(sales, ["customer_code", "fiscal_year"], "left")
    rows = rows.join(wh.customers().select("customer_code", "customer"), "customer_code", "left")
    by_year = Window.partitionBy("customer_code").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(by_year) == F.col("fiscal_year") - 1
    rows = rows.withColumns({f"_{c}": F.when(follows, F.lag(c).over(by_year)) for c in ("pre_invoice_discount_pct", "net_sales")})
    change = (F.col("pre_invoice_discount_pct") - F.col("_pre_invoice_discount_pct")).cast("decimal(6,4)")
    growth = F.when(F.col("_net_sales") > 0, pct(F.col("net_sales") - F.col("_net_sales"), F.col("_net_sales")))
    return rows.select(
        "customer_code", "fiscal_year", "customer", "pre_invoice_discount_pct", change.alias("discount_change"),
        pct(change, F.col("_pre_invoice_discount_pct")).alias("discount_growth_pct"), "net_sales", growth.alias("net_sales_growth_pct"),
    )


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's gross sales per market changed after the month was closed.

    A month closes at 00:00 UTC on the first day of the second month after
    it. One aggregation of the raw feed picks both the version of each key
    that was current at the close and the one that is current now. Keys
    first loaded after the close are late sales; all other changes are
    corrections. A NULL quantity counts as 0.
    """
    wh = open_warehouse(spark, data_dir)
    raw, _ = split_quarantine(wh.table("fact_sales_monthly"))
    closes = F.unix_date(F.add_months(F.trunc("date", "month"), 2)).cast("long") * MICROS_PER_DAY
    version = pack_version(F.col("loaded_at"), F.col("sold_quantity"))
    keys = raw.groupBy(*FEED_KEY).agg(
        F.max(version).alias("_now"), F.max(F.when(F.unix_micros("loaded_at") < closes, version)).alias("_at_close")
    )
    keys = keys.withColumn("fiscal_year", fiscal_year("date")).join(wh.table("fact_gross_price"), ["product_code", "fiscal_year"])

    def amount(packed: str) -> Column:
        quantity = F.coalesce(unpack_version(F.col(packed))[1], F.lit(0))
        return times_quantity(F.col("gross_price"), quantity)

    known = F.col("_at_close").isNotNull()
    amounts = keys.select("date", "customer_code", known.alias("known"), amount("_now").alias("now"), F.when(known, amount("_at_close")).alias("before"))
    parts = {
        "gross_sales_at_close": F.col("before"), "late_sales": F.when(~F.col("known"), F.col("now")),
        "corrections": F.when(F.col("known"), F.col("now") - F.col("before")), "gross_sales_now": F.col("now"),
    }
    per_customer = amounts.groupBy("date", "customer_code").agg(*[_sum_or_zero(part, GROSS_SUM).alias(name) for name, part in parts.items()])
    per_customer = per_customer.join(wh.customers().select("customer_code", "market"), "customer_code")
    return per_customer.groupBy("date", "market").agg(*[F.sum(name).cast(GROSS_SUM).alias(name) for name in parts])


# -- SQL statements of the same results, over the raw tables --------------

PRODUCT_ABC_CLASSES_SQL = with_blocks(
    ["net_sales_rows"],
    """
SELECT product_code, product, variant, net_sales, pct_above,
       CASE WHEN net_sales <= 0 THEN 'C' WHEN pct_above < 80 THEN 'A' WHEN pct_above < 95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
""",
    extra=[
        ("totals", """
SELECT product_code, product, variant, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,6)) AS net_sales
FROM net_sales_rows WHERE fiscal_year = 2023 GROUP BY product_code, product, variant
"""),
        ("shares", f"""
SELECT t.*, {pct_sql('(SELECT COALESCE(SUM(o.net_sales), 0) FROM totals o WHERE o.net_sales > 0 AND o.net_sales > t.net_sales)',
                     '(SELECT SUM(o.net_sales) FROM totals o WHERE o.net_sales > 0)')} AS pct_above
FROM totals t
"""),
    ],
)

NET_SALES_BRIDGE_SQL = with_blocks(
    ["net_sales_rows"],
    """
SELECT market, CAST(SUM(n0) AS DECIMAL(38,6)) AS net_sales_earlier,
       CAST(COALESCE(SUM(n1) FILTER (NOT kept), 0) AS DECIMAL(38,6)) AS products_gained,
       CAST(COALESCE(SUM(-n0) FILTER (NOT kept), 0) AS DECIMAL(38,6)) AS products_lost,
       COALESCE(SUM((u1 - u0) * (CAST(n0 AS DOUBLE) / u0)) FILTER (kept), 0) AS volume_effect,
       COALESCE(SUM((CAST(n1 AS DOUBLE) / u1 - CAST(n0 AS DOUBLE) / u0) * u1) FILTER (kept), 0) AS price_effect,
       CAST(SUM(n1) AS DECIMAL(38,6)) AS net_sales_later
FROM (SELECT *, u0 > 0 AND u1 > 0 AS kept FROM products) GROUP BY market
""",
    extra=[("products", """
SELECT market, product_code,
       CAST(COALESCE(SUM(sold_quantity) FILTER (fiscal_year = 2022), 0) AS BIGINT) AS u0,
       CAST(COALESCE(SUM(sold_quantity) FILTER (fiscal_year = 2023), 0) AS BIGINT) AS u1,
       COALESCE(SUM(net_sales) FILTER (fiscal_year = 2022), 0) AS n0, COALESCE(SUM(net_sales) FILTER (fiscal_year = 2023), 0) AS n1
FROM net_sales_rows WHERE fiscal_year IN (2022, 2023) GROUP BY market, product_code
""")],
)

CUSTOMER_DISCOUNT_TREND_SQL = with_blocks(
    ["net_sales_rows"],
    f"""
SELECT d.customer_code, d.fiscal_year, c.customer, d.pre_invoice_discount_pct,
       CAST(d.pre_invoice_discount_pct - e.pre_invoice_discount_pct AS DECIMAL(6,4)) AS discount_change,
       {pct_sql('(d.pre_invoice_discount_pct - e.pre_invoice_discount_pct)', 'e.pre_invoice_discount_pct')} AS discount_growth_pct,
       s.net_sales, CASE WHEN o.net_sales > 0 THEN {pct_sql('(s.net_sales - o.net_sales)', 'o.net_sales')} END AS net_sales_growth_pct
FROM fact_pre_invoice_deductions d
LEFT JOIN fact_pre_invoice_deductions e ON e.customer_code = d.customer_code AND e.fiscal_year = d.fiscal_year - 1
LEFT JOIN yearly s ON s.customer_code = d.customer_code AND s.fiscal_year = d.fiscal_year
LEFT JOIN yearly o ON o.customer_code = d.customer_code AND o.fiscal_year = d.fiscal_year - 1
LEFT JOIN dim_customer c ON c.customer_code = d.customer_code
""",
    extra=[("yearly", """
SELECT customer_code, fiscal_year, CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales FROM net_sales_rows GROUP BY customer_code, fiscal_year
""")],
)

SALES_RESTATEMENT_SQL = with_blocks(
    ["current_sales"],
    """
SELECT date, market, CAST(COALESCE(SUM(before), 0) AS DECIMAL(38,4)) AS gross_sales_at_close,
       CAST(COALESCE(SUM(now) FILTER (before IS NULL), 0) AS DECIMAL(38,4)) AS late_sales,
       CAST(COALESCE(SUM(now - before), 0) AS DECIMAL(38,4)) AS corrections,
       CAST(SUM(now) AS DECIMAL(38,4)) AS gross_sales_now
FROM amounts GROUP BY date, market
""",
    extra=[
        ("at_close", current_rows_sql("fact_sales_monthly", "sold_quantity", "CAST(loaded_at AS TIMESTAMP) < date_trunc('month', date) + INTERVAL 2 MONTH")),
        ("amounts", f"""
SELECT s.date, c.market, g.gross_price * COALESCE(s.sold_quantity, 0) AS now,
       CASE WHEN a.date IS NOT NULL THEN g.gross_price * COALESCE(a.sold_quantity, 0) END AS before
FROM current_sales s
LEFT JOIN at_close a ON a.date = s.date AND a.product_code = s.product_code AND a.customer_code = s.customer_code
JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = {fy('s.date')}
JOIN dim_customer c ON c.customer_code = s.customer_code
"""),
    ],
)
