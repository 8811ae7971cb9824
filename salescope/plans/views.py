"""Register the warehouse for SQL users.

``register_views`` makes every table of a warehouse folder and the main
derived relations available as temporary views, and adds the fiscal SQL
functions, so analysts can write plain Spark SQL over them. The derived
views are the same lazy plans the jobs use, so a SQL filter on them still
reaches the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salescope.functions.fiscal import register_sql_functions
from salescope.plans.forecast import act_est_rows
from salescope.plans.gross_sales import gross_sales
from salescope.plans.waterfall import NET_SALES_COLUMNS, post_invoice_discount, priced_sales_rows, sales_preinv_discount
from salescope.sources.feeds import current_forecasts, current_sales
from salescope.sources.warehouse import SCHEMAS, open_warehouse

DERIVED_VIEWS = (
    "current_sales", "current_forecasts", "gross_sales", "sales_preinv_discount", "post_invoice_discount", "net_sales", "act_est",
)


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the tables and derived views of a warehouse; returns the view names."""
    wh = open_warehouse(spark, data_dir)
    names = []
    for table in SCHEMAS:
        wh.table(table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    derived = {
        "current_sales": current_sales(wh),
        "current_forecasts": current_forecasts(wh),
        "gross_sales": gross_sales(spark, data_dir),
        "sales_preinv_discount": sales_preinv_discount(spark, data_dir),
        "post_invoice_discount": post_invoice_discount(spark, data_dir),
        "net_sales": priced_sales_rows(wh, post_invoice=True).select(*NET_SALES_COLUMNS),
        "act_est": act_est_rows(wh),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    register_sql_functions(spark)
    return names
