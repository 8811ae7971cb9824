"""Gross-to-net revenue and margin waterfall.

Each current sale is priced and carried down the waterfall:

1. ``sales_preinv_discount`` -- unit price of the sale's fiscal year, exact
   gross amount and the customer's pre-invoice discount for that year;
2. ``net_invoice_sales`` -- gross amount after the pre-invoice discount,
   rounded to cents per row (the gross amount itself is not rounded first);
3. ``post_invoice_discount`` -- the deduction granted after invoicing for
   the same month, product and customer;
4. ``net_sales`` -- net invoice amount after that deduction, exact;
5. ``manufacturing_cost`` -- unit cost of the fiscal year times units;
6. ``gross_margin`` -- net sales less manufacturing, freight and other cost
   (freight and other cost are fractions of net sales per market and year);
7. ``net_margin`` -- gross margin less marketing cost (a fraction of net
   sales per market and year).

Every lookup is an inner join, so a sale missing a lookup drops out of all
later stages; ``waterfall_row_loss`` counts those sales by the first lookup
they lack.

Plan shape. The current-row aggregation already hash-partitions sales by
(date, product, customer); the post-invoice deduction has exactly that key,
so it is joined first and reuses the partitioning. Reports that only need sums
add up amounts per customer and product code before they join any dimension. Price and product are
joined as base tables, so the planner's size check sees each one's real
size: lookups under ``spark.sql.autoBroadcastJoinThreshold`` are broadcast,
larger ones are joined by shuffle, with adaptive execution splitting the
partitions of hot customers. Freight and marketing rates and the market
dimension are bounded by markets times years and are always broadcast. A fiscal-year argument becomes a date range pushed into the
Parquet scans of both feeds and a year filter on the yearly lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.fiscal import in_fiscal_years
from salescope.functions.money import (
    GROSS,
    NET,
    NET_INVOICE,
    after_discount,
    pct,
    round_cents,
    share_of,
    times_quantity,
)
from salescope.operators.lookup import join_facts, join_lookup, presence
from salescope.plans.sql_blocks import pct_sql, with_blocks
from salescope.sources.feeds import FEED_KEY, current_sales
from salescope.sources.warehouse import Warehouse, open_warehouse

PREINV_COLUMNS = [
    "date", "fiscal_year", "customer_code", "market", "product_code", "product", "variant",
    "sold_quantity", "gross_price", "total_gross_price", "pre_invoice_discount_pct",
]
NET_INVOICE_COLUMNS = PREINV_COLUMNS + ["net_invoice_sales"]
POST_COLUMNS = NET_INVOICE_COLUMNS + ["post_invoice_discount_pct"]
NET_SALES_COLUMNS = POST_COLUMNS + ["net_sales"]
MFG_COLUMNS = [
    "date", "fiscal_year", "customer_code", "market", "product_code", "sold_quantity",
    "net_sales", "manufacturing_cost", "total_manufacturing_cost",
]
GROSS_MARGIN_COLUMNS = [
    "date", "fiscal_year", "customer_code", "market", "product_code", "sold_quantity",
    "net_sales", "total_manufacturing_cost", "freight_cost", "other_cost", "cogs", "gross_margin",
]
NET_MARGIN_COLUMNS = [
    "date", "fiscal_year", "customer_code", "market", "product_code", "net_sales", "cogs",
    "gross_margin", "marketing_cost", "net_margin",
]

#: Output types of the money columns, wide enough for any sum of them.
OUTPUT_TYPES = {
    "total_gross_price": "decimal(38,4)",
    "net_invoice_sales": "decimal(38,2)",
    "net_sales": "decimal(38,6)",
    "total_manufacturing_cost": "decimal(38,4)",
    "freight_cost": "decimal(38,10)",
    "other_cost": "decimal(38,10)",
    "cogs": "decimal(38,10)",
    "gross_margin": "decimal(38,10)",
    "marketing_cost": "decimal(38,10)",
    "net_margin": "decimal(38,10)",
}


def _years_filter(df: DataFrame, column: str, years: list[int] | None) -> DataFrame:
    return df.where(F.col(column).isin(list(years))) if years else df


def deducted_sales(wh: Warehouse, sales: DataFrame, years: list[int] | None = None, *, post_invoice: bool = False) -> DataFrame:
    """Current sales with their price, pre-invoice discount and amounts, but no dimension yet.

    With ``post_invoice`` the post-invoice deduction is joined too (first,
    on the key the sales are already partitioned by). Each lookup is joined
    as its own base table, so the planner sees its real size when deciding
    whether to broadcast it. Money columns are computed exactly at their
    narrow working widths (see :mod:`salescope.functions.money`).
    """
    if post_invoice:
        post = wh.table("fact_post_invoice_deductions")
        if years:
            post = post.where(in_fiscal_years("date", years))
        sales = join_facts(sales, post, list(FEED_KEY))
    prices = _years_filter(wh.table("fact_gross_price"), "fiscal_year", years)
    sales = sales.join(prices, ["product_code", "fiscal_year"])
    discounts = _years_filter(wh.table("fact_pre_invoice_deductions"), "fiscal_year", years)
    sales = sales.join(discounts, ["customer_code", "fiscal_year"])
    gross = times_quantity(F.col("gross_price"), F.col("sold_quantity"))
    net_invoice = round_cents(after_discount(gross, F.col("pre_invoice_discount_pct"), GROSS)).cast(NET_INVOICE)
    cols = {"total_gross_price": gross, "net_invoice_sales": net_invoice}
    if post_invoice:
        cols["net_sales"] = after_discount(net_invoice, F.col("post_invoice_discount_pct"), NET_INVOICE).cast(NET)
    return sales.withColumns(cols)


def with_dimensions(rows: DataFrame, wh: Warehouse, customer_cols=("market",), product_cols=("product", "variant")) -> DataFrame:
    """Rows with columns of their product and customer; those that lack either drop out.

    ``region`` or ``sub_zone`` among ``customer_cols`` are filled from the
    market dimension where the customer's own value is missing.
    """
    rows = rows.join(wh.products().select("product_code", *product_cols), "product_code")
    fill = [c for c in customer_cols if c in ("region", "sub_zone")]
    plain = [c for c in customer_cols if c not in fill]
    if fill and "market" not in plain:
        plain.append("market")
    rows = rows.join(wh.customers().select("customer_code", *plain, *fill), "customer_code")
    if fill:
        market_cols = wh.markets().select("market", *[F.col(c).alias(f"_market_{c}") for c in fill])
        rows = join_lookup(rows, market_cols, "market", "left", bounded=True)
        rows = rows.withColumns({c: F.coalesce(F.col(c), F.col(f"_market_{c}")) for c in fill}).drop(
            *[f"_market_{c}" for c in fill]
        )
    return rows


def priced_sales_rows(
    wh: Warehouse,
    years: list[int] | None = None,
    *,
    post_invoice: bool = False,
    customer_cols=("market",),
    product_cols=("product", "variant"),
    sales: DataFrame | None = None,
) -> DataFrame:
    """Current sales (or the given ones) with their amounts and the columns of their product and customer."""
    sales = current_sales(wh, years) if sales is None else sales
    rows = deducted_sales(wh, sales.drop("loaded_at"), years, post_invoice=post_invoice)
    return with_dimensions(rows, wh, customer_cols, product_cols)


def with_costs(rows: DataFrame, wh: Warehouse, years: list[int] | None = None, *, marketing: bool = False) -> DataFrame:
    """Add manufacturing, freight and other cost, COGS and gross margin (and
    marketing cost and net margin with ``marketing``) to net sales rows."""
    mfg = _years_filter(wh.table("fact_manufacturing_cost"), "cost_year", years)
    mfg = mfg.withColumnRenamed("cost_year", "fiscal_year")
    rows = rows.join(mfg, ["product_code", "fiscal_year"])
    freight = _years_filter(wh.table("fact_freight_cost"), "fiscal_year", years)
    rows = join_lookup(rows, freight, ["market", "fiscal_year"], bounded=True)
    tmc = times_quantity(F.col("manufacturing_cost"), F.col("sold_quantity"))
    freight_cost = share_of(F.col("net_sales"), F.col("freight_pct"))
    other_cost = share_of(F.col("net_sales"), F.col("other_cost_pct"))
    cogs = tmc + freight_cost + other_cost
    gross_margin = F.col("net_sales") - cogs
    rows = rows.withColumns(
        {
            "total_manufacturing_cost": tmc,
            "freight_cost": freight_cost,
            "other_cost": other_cost,
            "cogs": cogs,
            "gross_margin": gross_margin,
        }
    )
    if marketing:
        mkt = _years_filter(wh.table("fact_marketing_cost"), "fiscal_year", years)
        rows = join_lookup(rows, mkt, ["market", "fiscal_year"], bounded=True)
        marketing_cost = share_of(F.col("net_sales"), F.col("marketing_pct"))
        rows = rows.withColumns(
            {"marketing_cost": marketing_cost, "net_margin": F.col("gross_margin") - marketing_cost}
        )
    return rows


def _out(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(
        *[F.col(c).cast(OUTPUT_TYPES[c]).alias(c) if c in OUTPUT_TYPES else F.col(c) for c in columns]
    )


def net_sales_rows(
    wh: Warehouse, years: list[int] | None = None, customer_cols=("market",), product_cols=("product", "variant"), sales: DataFrame | None = None
) -> DataFrame:
    """Net sales rows at working widths, for reports that aggregate them."""
    return priced_sales_rows(
        wh, years, post_invoice=True, customer_cols=customer_cols, product_cols=product_cols, sales=sales
    )


def net_sales_by_codes(
    wh: Warehouse, years: list[int] | None = None, customer_cols=("market",), product_cols=("product", "variant")
) -> DataFrame:
    """Net sales rows summed per fiscal year, customer code and product code.

    For reports on names, markets or divisions: the dimensions are joined to
    one row for each pair of codes instead of to every sale, so a dimension
    too large to broadcast never causes a shuffle of single sales by its
    skewed key. A sum of these sums equals that of the rows.
    """
    rows = deducted_sales(wh, current_sales(wh, years).drop("loaded_at"), years, post_invoice=True)
    sums = [F.sum(c).alias(c) for c in ("sold_quantity", "total_gross_price", "net_sales")]
    totals = rows.groupBy("fiscal_year", "customer_code", "product_code").agg(*sums)
    return with_dimensions(totals, wh, customer_cols, product_cols)


# -- registered jobs ----------------------------------------------------

def sales_preinv_discount(
    spark: SparkSession, data_dir: str, customer_code: int | None = None, fy: int | None = None
) -> DataFrame:
    """Every current sale with its year's price, exact gross amount and the
    customer's pre-invoice discount for the year; a sale lacking any lookup
    is absent, and none is repeated.

    ``customer_code`` and ``fy`` narrow it to one customer and fiscal year
    (the pre-invoice report); both reach the Parquet scans as filters.
    """
    wh = open_warehouse(spark, data_dir)
    rows = priced_sales_rows(wh, [fy] if fy is not None else None)
    if customer_code is not None:
        rows = rows.where(F.col("customer_code") == customer_code)
    return _out(rows, PREINV_COLUMNS)


def net_invoice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales after the pre-invoice discount, rounded to cents per row."""
    wh = open_warehouse(spark, data_dir)
    return _out(priced_sales_rows(wh), NET_INVOICE_COLUMNS)


def post_invoice_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net-invoice sales with the post-invoice deduction of the same month,
    product and customer; sales without one are absent."""
    wh = open_warehouse(spark, data_dir)
    return _out(priced_sales_rows(wh, post_invoice=True), POST_COLUMNS)


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The net sales view: each sale after both deductions, exact."""
    wh = open_warehouse(spark, data_dir)
    return _out(priced_sales_rows(wh, post_invoice=True), NET_SALES_COLUMNS)


def manufacturing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales rows with the unit manufacturing cost of their fiscal year
    and the total cost of the units sold."""
    wh = open_warehouse(spark, data_dir)
    rows = net_sales_rows(wh)
    mfg = wh.table("fact_manufacturing_cost").withColumnRenamed("cost_year", "fiscal_year")
    rows = rows.join(mfg, ["product_code", "fiscal_year"])
    rows = rows.withColumn(
        "total_manufacturing_cost", times_quantity(F.col("manufacturing_cost"), F.col("sold_quantity"))
    )
    return _out(rows, MFG_COLUMNS)


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale: COGS (manufacturing, freight, other) and the gross margin left."""
    wh = open_warehouse(spark, data_dir)
    return _out(with_costs(net_sales_rows(wh), wh), GROSS_MARGIN_COLUMNS)


def net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale: marketing cost and the net margin left after it."""
    wh = open_warehouse(spark, data_dir)
    return _out(with_costs(net_sales_rows(wh), wh, marketing=True), NET_MARGIN_COLUMNS)


def waterfall_by_market_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross-to-net revenue and margin waterfall per market and fiscal year.

    Only sales that reach the net margin count, so every stage covers the
    same sales and the stages add up.
    """
    wh = open_warehouse(spark, data_dir)
    rows = with_costs(net_sales_rows(wh), wh, marketing=True)
    sums = rows.groupBy("market", "fiscal_year").agg(
        F.sum("total_gross_price").alias("gross_sales"),
        F.sum(F.col("total_gross_price") - F.col("net_invoice_sales")).alias("pre_invoice_deduction"),
        F.sum("net_invoice_sales").alias("net_invoice_sales"),
        F.sum(F.col("net_invoice_sales") - F.col("net_sales")).alias("post_invoice_deduction"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("cogs").alias("cogs"),
        F.sum("gross_margin").alias("gross_margin"),
        F.sum("marketing_cost").alias("marketing_cost"),
        F.sum("net_margin").alias("net_margin"),
    )
    types = {
        "gross_sales": "decimal(38,4)", "pre_invoice_deduction": "decimal(38,4)",
        "net_invoice_sales": "decimal(38,2)", "post_invoice_deduction": "decimal(38,6)",
        "net_sales": "decimal(38,6)", "cogs": "decimal(38,10)", "gross_margin": "decimal(38,10)",
        "marketing_cost": "decimal(38,10)", "net_margin": "decimal(38,10)",
    }
    return sums.select("market", "fiscal_year", *[F.col(c).cast(t).alias(c) for c, t in types.items()])


#: Lookups of the waterfall, in the order a sale needs them.
WATERFALL_STAGES = [
    "customer", "product", "price", "pre_invoice", "post_invoice", "manufacturing", "freight", "marketing",
]


def waterfall_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales per fiscal year by the first waterfall lookup they lack
    (or ``kept``), all nine stages listed for every year, zeros included.

    Each lookup is a left join to the lookup's keys with a presence flag;
    the per-year counts are one aggregation with a conditional count per
    stage, unpivoted afterwards, so no year-by-stage grid has to be joined.
    """
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh).select("date", "fiscal_year", "product_code", "customer_code", "sold_quantity")
    customers = wh.customers().select("customer_code", "market", F.lit(True).alias("has_customer"))
    rows = sales.join(customers, "customer_code", "left")
    rows = rows.join(presence(wh.products(), ["product_code"], "has_product"), "product_code", "left")
    rows = rows.join(
        presence(wh.table("fact_gross_price"), ["product_code", "fiscal_year"], "has_price"),
        ["product_code", "fiscal_year"], "left",
    )
    rows = rows.join(
        presence(wh.table("fact_pre_invoice_deductions"), ["customer_code", "fiscal_year"], "has_pre_invoice"),
        ["customer_code", "fiscal_year"], "left",
    )
    rows = join_facts(
        rows, presence(wh.table("fact_post_invoice_deductions"), list(FEED_KEY), "has_post_invoice"),
        list(FEED_KEY), "left",
    )
    rows = rows.join(
        presence(wh.table("fact_manufacturing_cost"), ["product_code", "fiscal_year"], "has_manufacturing",
                 {"fiscal_year": "cost_year"}),
        ["product_code", "fiscal_year"], "left",
    )
    rows = join_lookup(rows, presence(wh.table("fact_freight_cost"), ["market", "fiscal_year"], "has_freight"),
                       ["market", "fiscal_year"], "left", bounded=True)
    rows = join_lookup(rows, presence(wh.table("fact_marketing_cost"), ["market", "fiscal_year"], "has_marketing"),
                       ["market", "fiscal_year"], "left", bounded=True)
    stage = F.lit("kept")
    for name in reversed(WATERFALL_STAGES):
        stage = F.when(F.col(f"has_{name}").isNull(), F.lit(name)).otherwise(stage)
    rows = rows.withColumn("stage", stage)
    all_stages = WATERFALL_STAGES + ["kept"]
    aggs = []
    for name in all_stages:
        hit = F.col("stage") == name
        aggs.append(F.count_if(hit).alias(f"rows_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("sold_quantity"))), F.lit(0)).alias(f"qty_{name}"))
    per_year = rows.groupBy("fiscal_year").agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("stage"), F.col(f"rows_{n}").alias("rows"), F.col(f"qty_{n}").alias("sold_quantity"))
            for n in all_stages
        ]
    )
    return per_year.select("fiscal_year", F.inline(cells)).select(
        "fiscal_year", "stage", F.col("rows").cast("bigint"), F.col("sold_quantity").cast("bigint")
    )


def customer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, COGS and gross margin per customer code and fiscal year,
    with the margin as a percentage of net sales."""
    wh = open_warehouse(spark, data_dir)
    rows = with_costs(net_sales_rows(wh, customer_cols=("market", "customer")), wh)
    sums = rows.groupBy("customer_code", "fiscal_year", "customer").agg(
        F.sum("net_sales").cast("decimal(38,6)").alias("net_sales"),
        F.sum("cogs").cast("decimal(38,10)").alias("cogs"),
        F.sum("gross_margin").cast("decimal(38,10)").alias("gross_margin"),
    )
    return sums.withColumn("gross_margin_pct", pct(F.col("gross_margin"), F.col("net_sales")))


def division_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, COGS and gross margin per product division and fiscal
    year, with the margin as a percentage of net sales, to see which
    divisions carry the business and which only carry volume.

    The same per-sale rows as ``customer_profitability``, grouped by the
    product's division instead of the customer; the partial sums collapse
    each map task's rows to a handful of divisions before the shuffle.
    """
    wh = open_warehouse(spark, data_dir)
    rows = with_costs(net_sales_rows(wh, product_cols=("division",)), wh)
    sums = rows.groupBy("division", "fiscal_year").agg(
        F.sum("net_sales").cast("decimal(38,6)").alias("net_sales"),
        F.sum("cogs").cast("decimal(38,10)").alias("cogs"),
        F.sum("gross_margin").cast("decimal(38,10)").alias("gross_margin"),
    )
    return sums.withColumn("gross_margin_pct", pct(F.col("gross_margin"), F.col("net_sales")))


# -- SQL statements of the same results, over the raw tables --------------

def _sql_cols(columns: list[str]) -> str:
    return ", ".join(f"CAST({c} AS {OUTPUT_TYPES[c].upper()}) AS {c}" if c in OUTPUT_TYPES else c for c in columns)


SALES_PREINV_DISCOUNT_SQL = with_blocks(["preinv"], f"SELECT {_sql_cols(PREINV_COLUMNS)} FROM preinv")
NET_INVOICE_SALES_SQL = with_blocks(["net_invoice"], f"SELECT {_sql_cols(NET_INVOICE_COLUMNS)} FROM net_invoice")
POST_INVOICE_DISCOUNT_SQL = with_blocks(["post"], f"SELECT {_sql_cols(POST_COLUMNS)} FROM post")
NET_SALES_SQL = with_blocks(["net_sales_rows"], f"SELECT {_sql_cols(NET_SALES_COLUMNS)} FROM net_sales_rows")
MANUFACTURING_COST_SQL = with_blocks(["mfg_rows"], f"SELECT {_sql_cols(MFG_COLUMNS)} FROM mfg_rows")
GROSS_MARGIN_SQL = with_blocks(["gross_margin_rows"], f"SELECT {_sql_cols(GROSS_MARGIN_COLUMNS)} FROM gross_margin_rows")
NET_MARGIN_SQL = with_blocks(["net_margin_rows"], f"SELECT {_sql_cols(NET_MARGIN_COLUMNS)} FROM net_margin_rows")

WATERFALL_BY_MARKET_YEAR_SQL = with_blocks(["net_margin_rows"], """
SELECT market, fiscal_year,
       CAST(SUM(total_gross_price) AS DECIMAL(38,4)) AS gross_sales,
       CAST(SUM(total_gross_price - net_invoice_sales) AS DECIMAL(38,4)) AS pre_invoice_deduction,
       CAST(SUM(net_invoice_sales) AS DECIMAL(38,2)) AS net_invoice_sales,
       CAST(SUM(net_invoice_sales - net_sales) AS DECIMAL(38,6)) AS post_invoice_deduction,
       CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales,
       CAST(SUM(cogs) AS DECIMAL(38,10)) AS cogs,
       CAST(SUM(gross_margin) AS DECIMAL(38,10)) AS gross_margin,
       CAST(SUM(marketing_cost) AS DECIMAL(38,10)) AS marketing_cost,
       CAST(SUM(net_margin) AS DECIMAL(38,10)) AS net_margin
FROM net_margin_rows
GROUP BY market, fiscal_year
""")

WATERFALL_ROW_LOSS_SQL = with_blocks(
    ["current_sales"],
    """
SELECT y.fiscal_year, y.stage,
       CAST(COUNT(x.stage) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(x.sold_quantity), 0) AS BIGINT) AS sold_quantity
FROM grid y
LEFT JOIN staged x ON x.fiscal_year = y.fiscal_year AND x.stage = y.stage
GROUP BY y.fiscal_year, y.stage
""",
    extra=[
        ("staged", """
SELECT s.fiscal_year, s.sold_quantity,
       CASE WHEN c.customer_code IS NULL THEN 'customer'
            WHEN p.product_code IS NULL THEN 'product'
            WHEN g.product_code IS NULL THEN 'price'
            WHEN pre.customer_code IS NULL THEN 'pre_invoice'
            WHEN d.product_code IS NULL THEN 'post_invoice'
            WHEN m.product_code IS NULL THEN 'manufacturing'
            WHEN f.market IS NULL THEN 'freight'
            WHEN k.market IS NULL THEN 'marketing'
            ELSE 'kept' END AS stage
FROM current_sales s
LEFT JOIN dim_customer c ON c.customer_code = s.customer_code
LEFT JOIN dim_product p ON p.product_code = s.product_code
LEFT JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
LEFT JOIN fact_pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
LEFT JOIN fact_post_invoice_deductions d
  ON d.date = s.date AND d.product_code = s.product_code AND d.customer_code = s.customer_code
LEFT JOIN fact_manufacturing_cost m ON m.product_code = s.product_code AND m.cost_year = s.fiscal_year
LEFT JOIN fact_freight_cost f ON f.market = c.market AND f.fiscal_year = s.fiscal_year
LEFT JOIN fact_marketing_cost k ON k.market = c.market AND k.fiscal_year = s.fiscal_year
"""),
        ("grid", """
SELECT fiscal_year,
       unnest(['customer', 'product', 'price', 'pre_invoice', 'post_invoice',
               'manufacturing', 'freight', 'marketing', 'kept']) AS stage
FROM (SELECT DISTINCT fiscal_year FROM current_sales) years
"""),
    ],
)

CUSTOMER_PROFITABILITY_SQL = with_blocks(["gross_margin_rows"], f"""
SELECT customer_code, fiscal_year, customer,
       CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales,
       CAST(SUM(cogs) AS DECIMAL(38,10)) AS cogs,
       CAST(SUM(gross_margin) AS DECIMAL(38,10)) AS gross_margin,
       {pct_sql('SUM(gross_margin)', 'SUM(net_sales)')} AS gross_margin_pct
FROM gross_margin_rows
GROUP BY customer_code, fiscal_year, customer
""")

DIVISION_PROFITABILITY_SQL = with_blocks(["gross_margin_rows"], f"""
SELECT division, fiscal_year,
       CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales,
       CAST(SUM(cogs) AS DECIMAL(38,10)) AS cogs,
       CAST(SUM(gross_margin) AS DECIMAL(38,10)) AS gross_margin,
       {pct_sql('SUM(gross_margin)', 'SUM(net_sales)')} AS gross_margin_pct
FROM gross_margin_rows
GROUP BY division, fiscal_year
""")
