"""Plain-SQL statements of the shared building blocks, for cross-checking.

Each job module keeps, beside its code, a SQL text that states the job's
result over the raw warehouse tables (for instance in DuckDB, with each
table registered as a view under its own name). The statements share the
common table expressions below; :func:`with_blocks` prepends the blocks a
statement needs, in dependency order.

The SQL is written for clarity, not speed: the current row of a feed key
is picked with ``row_number()``, and amounts are cast to the same exact
decimal widths the Spark jobs use.
"""

from __future__ import annotations

FY = "CAST(year(CAST({d} AS DATE) + INTERVAL 4 MONTH) AS INTEGER)"
FQ = "('Q' || CAST(quarter(CAST({d} AS DATE) + INTERVAL 4 MONTH) AS VARCHAR))"


def fy(expr: str) -> str:
    """SQL for the fiscal year of a date expression."""
    return FY.format(d=expr)


def fq(expr: str) -> str:
    """SQL for the fiscal quarter label of a date expression."""
    return FQ.format(d=expr)


def current_rows_sql(table: str, measure: str, where: str = "TRUE") -> str:
    """SQL for the current row of every key of a feed (rows filtered by ``where`` first)."""
    return f"""SELECT date, {fy('date')} AS fiscal_year, product_code, customer_code, {measure},
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY date, product_code, customer_code
             ORDER BY loaded_at DESC, {measure} DESC NULLS LAST) AS rn
    FROM {table}
    WHERE date IS NOT NULL AND product_code IS NOT NULL
      AND customer_code IS NOT NULL AND loaded_at IS NOT NULL AND ({where})
  ) ranked
  WHERE rn = 1"""


def act_est_sql(sales: str, forecasts: str) -> str:
    """SQL combining two current-row relations into act_est rows."""
    return f"""SELECT COALESCE(s.date, f.date) AS date,
         {fy('COALESCE(s.date, f.date)')} AS fiscal_year,
         COALESCE(s.product_code, f.product_code) AS product_code,
         COALESCE(s.customer_code, f.customer_code) AS customer_code,
         CAST(COALESCE(s.sold_quantity, 0) AS BIGINT) AS sold_quantity,
         CAST(COALESCE(f.forecast_quantity, 0) AS BIGINT) AS forecast_quantity,
         s.date IS NOT NULL AS in_sales, f.date IS NOT NULL AS in_forecast
  FROM {sales} s
  FULL OUTER JOIN {forecasts} f
    ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code"""


#: Exact sum of net sales in millions, rounded half away from zero to 2 places.
MLN = "CAST(ROUND(CAST(SUM(net_sales) AS DECIMAL(30,6)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DECIMAL(38,2))"


def pct_sql(part: str, whole: str) -> str:
    """``part * 100 / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return f"CASE WHEN CAST({whole} AS DOUBLE) <> 0 THEN CAST({part} AS DOUBLE) * 100 / CAST({whole} AS DOUBLE) END"


def pct_of_forecast_sql(amount: str, total: str) -> str:
    """``amount / total * 100`` as a double, NULL when ``total`` is 0."""
    return f"CASE WHEN {total} <> 0 THEN CAST({amount} AS DOUBLE) / CAST({total} AS DOUBLE) * 100 END"


def clamp_sql(guard: str, abs_pct: str) -> str:
    """``IF(guard > 100, 0, 100 - abs_pct)`` as a double."""
    return f"CASE WHEN {guard} > 100 THEN CAST(0 AS DOUBLE) ELSE CAST(100 AS DOUBLE) - {abs_pct} END"


BLOCKS: dict[str, tuple[tuple[str, ...], str]] = {
    "current_sales": ((), current_rows_sql("fact_sales_monthly", "sold_quantity")),
    "current_forecasts": ((), current_rows_sql("fact_forecast_monthly", "forecast_quantity")),
    "customer_filled": (
        (),
        """SELECT c.customer_code, c.customer, c.platform, c.channel, c.market,
         COALESCE(c.sub_zone, m.sub_zone) AS sub_zone, COALESCE(c.region, m.region) AS region
  FROM dim_customer c LEFT JOIN dim_market m ON m.market = c.market""",
    ),
    "preinv": (
        ("current_sales", "customer_filled"),
        """SELECT s.date, s.fiscal_year, s.customer_code, c.market, s.product_code, p.product, p.variant,
         s.sold_quantity, g.gross_price,
         CAST(CAST(g.gross_price AS DECIMAL(15,4)) * CAST(s.sold_quantity AS DECIMAL(20,0)) AS DECIMAL(24,4))
           AS total_gross_price,
         pre.pre_invoice_discount_pct,
         c.customer, c.channel, c.platform, c.region, p.division
  FROM current_sales s
  JOIN customer_filled c ON c.customer_code = s.customer_code
  JOIN dim_product p ON p.product_code = s.product_code
  JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
  JOIN fact_pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year""",
    ),
    "net_invoice": (
        ("preinv",),
        """SELECT *,
         CAST(ROUND(total_gross_price * CAST(1 - pre_invoice_discount_pct AS DECIMAL(6,4)), 2) AS DECIMAL(22,2))
           AS net_invoice_sales
  FROM preinv""",
    ),
    "post": (
        ("net_invoice",),
        """SELECT n.*, d.post_invoice_discount_pct
  FROM net_invoice n
  JOIN fact_post_invoice_deductions d
    ON d.date = n.date AND d.product_code = n.product_code AND d.customer_code = n.customer_code""",
    ),
    "net_sales_rows": (
        ("post",),
        """SELECT *,
         CAST(net_invoice_sales * CAST(1 - post_invoice_discount_pct AS DECIMAL(6,4)) AS DECIMAL(28,6)) AS net_sales
  FROM post""",
    ),
    "mfg_rows": (
        ("net_sales_rows",),
        """SELECT n.*, m.manufacturing_cost,
         CAST(m.manufacturing_cost * CAST(n.sold_quantity AS DECIMAL(20,0)) AS DECIMAL(24,4)) AS total_manufacturing_cost
  FROM net_sales_rows n
  JOIN fact_manufacturing_cost m ON m.product_code = n.product_code AND m.cost_year = n.fiscal_year""",
    ),
    "costed_rows": (
        ("mfg_rows",),
        """SELECT r.*,
         CAST(r.net_sales * f.freight_pct AS DECIMAL(34,10)) AS freight_cost,
         CAST(r.net_sales * f.other_cost_pct AS DECIMAL(34,10)) AS other_cost
  FROM mfg_rows r
  JOIN fact_freight_cost f ON f.market = r.market AND f.fiscal_year = r.fiscal_year""",
    ),
    "gross_margin_rows": (
        ("costed_rows",),
        """SELECT *,
         CAST(total_manufacturing_cost + freight_cost + other_cost AS DECIMAL(36,10)) AS cogs,
         CAST(net_sales - CAST(total_manufacturing_cost + freight_cost + other_cost AS DECIMAL(36,10))
              AS DECIMAL(37,10)) AS gross_margin
  FROM costed_rows""",
    ),
    "net_margin_rows": (
        ("gross_margin_rows",),
        """SELECT g.*,
         CAST(g.net_sales * k.marketing_pct AS DECIMAL(34,10)) AS marketing_cost,
         CAST(g.gross_margin - CAST(g.net_sales * k.marketing_pct AS DECIMAL(34,10)) AS DECIMAL(38,10)) AS net_margin
  FROM gross_margin_rows g
  JOIN fact_marketing_cost k ON k.market = g.market AND k.fiscal_year = g.fiscal_year""",
    ),
    "act_est": (("current_sales", "current_forecasts"), act_est_sql("current_sales", "current_forecasts")),
}


def _order(names: tuple[str, ...] | list[str]) -> list[str]:
    seen: list[str] = []

    def visit(name: str) -> None:
        if name in seen:
            return
        for dep in BLOCKS[name][0]:
            visit(dep)
        seen.append(name)

    for n in names:
        visit(n)
    return seen


def with_blocks(
    blocks: list[str] | tuple[str, ...], body: str, extra: list[tuple[str, str]] | None = None
) -> str:
    """A full statement: the named blocks (and their dependencies) as CTEs,
    then the ``extra`` (name, SQL) CTEs in order, then ``body``."""
    parts = [(name, BLOCKS[name][1]) for name in _order(blocks)] + list(extra or [])
    if not parts:
        return body.strip()
    ctes = ",\n".join(f"{name} AS (\n  {sql.strip()}\n)" for name, sql in parts)
    return f"WITH {ctes}\n{body.strip()}"
