"""What customers buy: regular purchases that stopped, products that sell
together, monthly sales that look wrong, and the year's expected sales.

``lapsed_purchases`` finds regular purchases that a customer gave up,
``products_bought_together`` pairs of products for bundles,
``implausible_sales`` single months far outside a customer's habit, and
``fiscal_year_outlook`` adds priced forecasts to what was invoiced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.money import pct
from salescope.plans.sql_blocks import fy, pct_sql, with_blocks
from salescope.plans.waterfall import deducted_sales, with_dimensions
from salescope.sources.feeds import current_forecasts, current_sales
from salescope.sources.tables import snapshot
from salescope.sources.warehouse import open_warehouse

PAIR = ["product_code", "customer_code"]
INVOICE_SUM, NET_SUM = "decimal(38,2)", "decimal(38,6)"


def months_after(date: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` after the month of ``date``."""
    month = date.year * 12 + date.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def from_until(first: dt.date, end: dt.date) -> Column:
    """Whether a row is dated from ``first`` on and before ``end``; a date range, so that Parquet gets it as a filter."""
    return (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(end))


def fiscal_year_outlook(spark: SparkSession, data_dir: str, fiscal_year: int = 2024, last_closed: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Expected sales of a running fiscal year per market, beside the year before.

    Sales count up to the month of ``last_closed``, forecasts from the month
    after it. Forecasts are priced and discounted as sales are, in the same
    joins, and amounts are summed per customer and product code before
    dimensions are joined.
    """
    wh, years, end = open_warehouse(spark, data_dir), [fiscal_year - 1, fiscal_year], months_after(last_closed, 1)
    sales = current_sales(wh, years).where((F.col("fiscal_year") < fiscal_year) | (F.col("date") < F.lit(end)))
    ahead = current_forecasts(wh, [fiscal_year]).where(F.col("date") >= F.lit(end)).withColumnRenamed("forecast_quantity", "sold_quantity")
    part = F.when(F.col("fiscal_year") < fiscal_year, "previous_sales").otherwise("actual_sales")
    rows = sales.withColumn("part", part).unionByName(ahead.withColumn("part", F.lit("forecast_sales")))
    priced = deducted_sales(wh, rows.drop("loaded_at"), years).groupBy("part", *PAIR).agg(F.sum("net_invoice_sales").alias("amount"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)).cast(INVOICE_SUM).alias(name)

    totals = with_dimensions(priced, wh, product_cols=()).groupBy("market").agg(*map(total, ("actual_sales", "forecast_sales", "previous_sales")))
    totals = totals.withColumn("expected_sales", (F.col("actual_sales") + F.col("forecast_sales")).cast(INVOICE_SUM))
    growth = pct(F.col("expected_sales") - F.col("previous_sales"), F.col("previous_sales"))
    return totals.select("market", "actual_sales", "forecast_sales", "expected_sales", "previous_sales", growth.alias("growth_pct"))


def lapsed_purchases(
    spark: SparkSession, data_dir: str, last_month: dt.date = dt.date(2023, 12, 1), lapsed_after: int = 3, regular_from: int = 6, history: int = 12
) -> DataFrame:
    """Products that a customer bought regularly and has stopped buying.

    Regular means units sold in at least ``regular_from`` of ``history``
    months; lapsed means none in the ``lapsed_after`` months since, up to
    ``last_month``. ``net_sales`` is what the pair brought in the months of
    history, and ``open_forecast_quantity`` what planners still expect later.
    The lapsed pairs are kept as a snapshot, and only their rows are priced.
    """
    wh, end = open_warehouse(spark, data_dir), months_after(last_month, 1)
    lapse = months_after(end, -lapsed_after)
    first = months_after(lapse, -history)
    bought, regular = F.col("sold_quantity") > 0, F.col("date") < F.lit(lapse)
    pairs = current_sales(wh).where(from_until(first, end)).groupBy(*PAIR).agg(
        F.count_if(bought & regular).alias("months_bought"), F.max(F.when(bought & regular, F.col("date"))).alias("last_bought"),
        F.count_if(bought & ~regular).alias("_since"),
    )
    pairs = snapshot(pairs.where((F.col("months_bought") >= regular_from) & (F.col("_since") == 0)).drop("_since"))
    sales = current_sales(wh).where(from_until(first, lapse)).join(pairs, PAIR, "left_semi")
    lost = deducted_sales(wh, sales.drop("loaded_at"), post_invoice=True).groupBy(*PAIR).agg(F.sum("net_sales").cast(NET_SUM).alias("net_sales"))
    lost = with_dimensions(lost, wh, product_cols=()).drop("market")
    ahead = current_forecasts(wh).where(F.col("date") >= F.lit(end)).join(pairs, PAIR, "left_semi")
    ahead = ahead.groupBy(*PAIR).agg(F.sum("forecast_quantity").alias("ahead"))
    rows = pairs.join(lost, PAIR, "left").join(ahead, PAIR, "left")
    rows = rows.join(wh.customers().select("customer_code", "customer"), "customer_code", "left")
    rows = rows.join(wh.products().select("product_code", "product"), "product_code", "left")
    open_quantity = F.coalesce("ahead", F.lit(0)).cast("bigint").alias("open_forecast_quantity")
    return rows.select("customer_code", "product_code", "customer", "product", "months_bought", "last_bought", "net_sales", open_quantity)


def products_bought_together(spark: SparkSession, data_dir: str, fiscal_year: int = 2023, least_common: int = 5) -> DataFrame:
    """Pairs of product names that the same customers buy more often than chance would have it.

    ``lift`` is how many times more customers buy both than if the two were
    bought independently. Names with fewer than ``least_common`` customers
    can't be in any pair that counts, so they are left out before names are
    paired. A pair that counts has more common customers than the
    ``least_common - 1`` largest ones, so some other customer buys both as well.
    What the largest customers buy is therefore not paired but looked up for
    the pairs that others make: each name says in its bits who of them buys it.
    """
    wh = open_warehouse(spark, data_dir)
    codes = current_sales(wh, [fiscal_year]).groupBy(*PAIR).agg(F.sum("sold_quantity").alias("units"))
    bought = codes.join(wh.products().select("product_code", "product"), "product_code").groupBy("customer_code", "product").agg(F.sum("units").alias("units"))
    bought = snapshot(bought.where(F.col("units") > 0).select("customer_code", "product"))
    n_all = bought.select("customer_code").distinct().count()
    largest = bought.groupBy("customer_code").count().orderBy(F.desc("count"), "customer_code").limit(min(least_common - 1, 63))
    largest = [row.customer_code for row in largest.collect()]
    bits = [F.when(F.col("customer_code") == code, F.lit(1 << at)) for at, code in enumerate(largest)]
    names = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n_customers"), F.sum(F.coalesce(*bits, F.lit(0)).cast("bigint")).alias("largest"))
    # Numbers in the order of the names stand for them while they are paired.
    names = snapshot(names.where(F.col("n_customers") >= least_common).orderBy("product").withColumn("name", F.monotonically_increasing_id()))
    others = bought.where(~F.col("customer_code").isin(largest)).join(names, "product").select("customer_code", "name", "largest")
    pairs = _pairs_within_customers(others).groupBy("name_a", "name_b", "n_largest").agg(F.count(F.lit(1)).alias("n_others"))
    pairs = pairs.withColumn("n_both", F.col("n_others") + F.col("n_largest")).where(F.col("n_both") >= least_common)
    for k in "ab":
        named = names.select(F.col("name").alias(f"name_{k}"), F.col("product").alias(f"product_{k}"), F.col("n_customers").alias(f"n_customers_{k}"))
        pairs = pairs.join(named, f"name_{k}")
    together, by_chance = F.col("n_both") * F.lit(n_all), F.col("n_customers_a") * F.col("n_customers_b")
    pairs = pairs.where(together > by_chance).withColumn("lift", together.cast("double") / by_chance)
    return pairs.select("product_a", "product_b", "n_customers_a", "n_customers_b", "n_both", "lift")


def _pairs_within_customers(rows: DataFrame, part: int = 1000) -> DataFrame:
    """Each pair of names that a customer buys, once per customer, and how many of the largest customers buy both.

    A customer's names are cut into parts of ``part`` names, and every two
    parts meet under a key of their own, so a long list is paired by many tasks.
    The number of tasks is set, as few bytes of names make very many pairs.
    """
    tasks, cell = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["customer_code", "part_a", "part_b"]
    listed = Window.partitionBy("customer_code")
    at = F.floor((F.row_number().over(listed.orderBy("name")) - 1) / part).cast("int")
    last = F.floor((F.count(F.lit(1)).over(listed) - 1) / part).cast("int")
    rows = rows.select("*", at.alias("at"), last.alias("last"))
    one = rows.select("customer_code", F.col("at").alias("part_a"), F.explode(F.sequence("at", "last")).alias("part_b"), F.col("name").alias("name_a"), F.col("largest").alias("_a"))
    other = rows.select("customer_code", F.explode(F.sequence(F.lit(0), "at")).alias("part_a"), F.col("at").alias("part_b"), F.col("name").alias("name_b"), F.col("largest").alias("_b"))
    pairs = one.repartition(tasks, *cell).join(other.repartition(tasks, *cell), cell).where(F.col("name_a") < F.col("name_b"))
    return pairs.select("name_a", "name_b", F.bit_count(F.col("_a").bitwiseAND(F.col("_b"))).alias("n_largest"))


def _median(ordered: Column) -> Column:
    """The median of a sorted array: the mean of the middle two if their number is even."""
    size = F.size(ordered)
    low, high = [F.get(ordered, F.floor(at / 2).cast("int")).cast("double") for at in (size - 1, size)]
    return (low + high) / 2


def implausible_sales(spark: SparkSession, data_dir: str, least_months: int = 12, limit: float = 6) -> DataFrame:
    """Monthly sales far outside what the customer usually buys of the product.

    A sale is listed if its distance from the median of its product and
    customer is more than ``limit`` times the median distance (at least 1).
    Pairs with fewer than ``least_months`` months are not judged. A pair has
    one row for each month, so its months fit into one array, and both exact
    medians come from a single aggregation.
    """
    month = F.struct("sold_quantity", "date")
    pairs = current_sales(open_warehouse(spark, data_dir)).where("sold_quantity IS NOT NULL").groupBy(*PAIR)
    pairs = pairs.agg(F.sort_array(F.collect_list(month)).alias("months")).where(F.size("months") >= least_months)
    pairs = pairs.withColumn("typical_quantity", _median(F.col("months.sold_quantity")))
    distances = F.sort_array(F.transform("months", lambda m: F.abs(m["sold_quantity"] - F.col("typical_quantity"))))
    pairs = pairs.withColumn("typical_deviation", F.greatest(_median(distances), F.lit(1.0)))
    score = (F.col("sold_quantity") - F.col("typical_quantity")) / F.col("typical_deviation")
    far = F.filter("months", lambda m: F.abs(m["sold_quantity"] - F.col("typical_quantity")) > limit * F.col("typical_deviation"))
    rows = pairs.select(*PAIR, "typical_quantity", "typical_deviation", F.inline(far))
    return rows.select("date", *PAIR, "sold_quantity", "typical_quantity", "typical_deviation", score.alias("score"))


# -- SQL statements of the same results, over the raw tables --------------

FISCAL_YEAR_OUTLOOK_SQL = with_blocks(
    ["net_invoice", "current_forecasts"],
    f"""
SELECT market, actual_sales, forecast_sales, CAST(actual_sales + forecast_sales AS DECIMAL(38,2)) AS expected_sales, previous_sales,
       {pct_sql('(actual_sales + forecast_sales - previous_sales)', 'previous_sales')} AS growth_pct
FROM (
  SELECT market, CAST(COALESCE(SUM(amount) FILTER (part = 'actual'), 0) AS DECIMAL(38,2)) AS actual_sales,
         CAST(COALESCE(SUM(amount) FILTER (part = 'forecast'), 0) AS DECIMAL(38,2)) AS forecast_sales,
         CAST(COALESCE(SUM(amount) FILTER (part = 'previous'), 0) AS DECIMAL(38,2)) AS previous_sales
  FROM parts GROUP BY market
)
""",
    extra=[("parts", f"""
SELECT 'actual' AS part, market, net_invoice_sales AS amount FROM net_invoice WHERE fiscal_year = 2024 AND date < DATE '2024-01-01'
UNION ALL SELECT 'previous', market, net_invoice_sales FROM net_invoice WHERE fiscal_year = 2023
UNION ALL
SELECT 'forecast', c.market, ROUND(CAST(g.gross_price * f.forecast_quantity AS DECIMAL(24,4)) * CAST(1 - d.pre_invoice_discount_pct AS DECIMAL(6,4)), 2)
FROM current_forecasts f
JOIN dim_customer c ON c.customer_code = f.customer_code
JOIN dim_product p ON p.product_code = f.product_code
JOIN fact_gross_price g ON g.product_code = f.product_code AND g.fiscal_year = {fy('f.date')}
JOIN fact_pre_invoice_deductions d ON d.customer_code = f.customer_code AND d.fiscal_year = {fy('f.date')}
WHERE {fy('f.date')} = 2024 AND f.date >= DATE '2024-01-01'
""")],
)

LAPSED_PURCHASES_SQL = with_blocks(
    ["net_sales_rows", "current_forecasts"],
    """
SELECT l.customer_code, l.product_code, c.customer, p.product, l.months_bought, l.last_bought,
       (SELECT CAST(SUM(n.net_sales) AS DECIMAL(38,6)) FROM net_sales_rows n WHERE n.customer_code = l.customer_code
        AND n.product_code = l.product_code AND n.date >= DATE '2022-10-01' AND n.date < DATE '2023-10-01') AS net_sales,
       CAST(COALESCE((SELECT SUM(f.forecast_quantity) FROM current_forecasts f WHERE f.customer_code = l.customer_code
        AND f.product_code = l.product_code AND f.date >= DATE '2024-01-01'), 0) AS BIGINT) AS open_forecast_quantity
FROM lapsed l LEFT JOIN dim_customer c ON c.customer_code = l.customer_code LEFT JOIN dim_product p ON p.product_code = l.product_code
""",
    extra=[("lapsed", """
SELECT customer_code, product_code, COUNT(*) FILTER (date < DATE '2023-10-01') AS months_bought, MAX(date) AS last_bought
FROM current_sales WHERE sold_quantity > 0 AND date >= DATE '2022-10-01' AND date < DATE '2024-01-01'
GROUP BY customer_code, product_code HAVING months_bought >= 6 AND last_bought < DATE '2023-10-01'
""")],
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_blocks(
    ["current_sales"],
    """
SELECT * EXCLUDE (n_all), CAST(n_both * n_all AS DOUBLE) / (n_customers_a * n_customers_b) AS lift
FROM (
  SELECT a.product AS product_a, b.product AS product_b, ANY_VALUE(na.n) AS n_customers_a, ANY_VALUE(nb.n) AS n_customers_b, COUNT(*) AS n_both
  FROM bought a JOIN bought b ON b.customer_code = a.customer_code AND a.product < b.product
  JOIN buyers na ON na.product = a.product JOIN buyers nb ON nb.product = b.product
  GROUP BY a.product, b.product
), (SELECT COUNT(DISTINCT customer_code) AS n_all FROM bought)
WHERE n_both >= 5 AND n_both * n_all > n_customers_a * n_customers_b
""",
    extra=[
        ("bought", """
SELECT s.customer_code, p.product FROM current_sales s JOIN dim_product p ON p.product_code = s.product_code
WHERE s.fiscal_year = 2023 GROUP BY s.customer_code, p.product HAVING SUM(s.sold_quantity) > 0
"""),
        ("buyers", "SELECT product, COUNT(*) AS n FROM bought GROUP BY product"),
    ],
)

IMPLAUSIBLE_SALES_SQL = with_blocks(
    ["current_sales"],
    """
SELECT date, product_code, customer_code, sold_quantity, typical_quantity, typical_deviation,
       (sold_quantity - typical_quantity) / typical_deviation AS score
FROM judged WHERE ABS(sold_quantity - typical_quantity) > 6 * typical_deviation
""",
    extra=[
        ("typical", """
SELECT product_code, customer_code, CAST(MEDIAN(sold_quantity) AS DOUBLE) AS typical_quantity
FROM current_sales WHERE sold_quantity IS NOT NULL GROUP BY product_code, customer_code HAVING COUNT(*) >= 12
"""),
        ("judged", """
SELECT s.*, t.typical_quantity,
       GREATEST(MEDIAN(ABS(s.sold_quantity - t.typical_quantity)) OVER (PARTITION BY s.product_code, s.customer_code), 1) AS typical_deviation
FROM current_sales s JOIN typical t ON t.product_code = s.product_code AND t.customer_code = s.customer_code WHERE s.sold_quantity IS NOT NULL
"""),
    ],
)
