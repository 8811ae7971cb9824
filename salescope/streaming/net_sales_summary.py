"""A stored monthly summary of net sales that follows the sales feed.

Rankings and shares by customer, market, region, product or division read
this summary instead of single sales. It has two levels: ``customer`` (per
month, region, market and customer name) and ``product`` (per month,
division and product name).

Each micro-batch is merged into a table of current sales first. Then the
months it touched are summed up anew from that table and replaced in the
summary. So a correction takes back what it replaces, and a batch that is
repeated after a stop changes nothing: months are set, never added to. Other
months are neither read nor written.

Prices, deductions and dimensions are read as they are when a batch runs; if
they change, :func:`refresh_months` brings the months concerned up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.plans.sql_blocks import with_blocks
from salescope.plans.waterfall import net_sales_rows
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import SCHEMAS, open_warehouse
from salescope.streaming.sales_load import CURRENT_SALES_SCHEMA, merge_sales_batch

MEASURES = {
    "sold_quantity": T.LongType(), "total_gross_price": T.DecimalType(38, 4),
    "net_invoice_sales": T.DecimalType(38, 2), "net_sales": T.DecimalType(38, 6),
}
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("level", T.StringType()), T.StructField("date", T.DateType()), T.StructField("fiscal_year", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in ("region", "market", "customer", "division", "product")]
    + [T.StructField(name, dtype) for name, dtype in MEASURES.items()]
)


def summarise(rows: DataFrame) -> DataFrame:
    """Both levels of the summary, from one pass over net sales rows."""
    month, customer, product = ["date", "fiscal_year"], ["region", "market", "customer"], ["division", "product"]
    sums = [F.sum(name).cast(dtype).alias(name) for name, dtype in MEASURES.items()]
    groups = rows.groupingSets([month + customer, month + product], *month, *customer, *product)
    # A grouping column tells a NULL region from a region that is not part of the level.
    level = F.when(F.grouping("product") == 1, "customer").otherwise("product").alias("level")
    return groups.agg(level, *sums).select(SUMMARY_SCHEMA.names)


def refresh_months(summary: StoredTable, sales: StoredTable, data_dir: str, months: list[tuple]) -> None:
    """Sum up the given months (partition values of both tables) anew."""
    if months:
        wh = open_warehouse(summary.spark, data_dir)
        rows = net_sales_rows(
            wh, sorted({year for year, _ in months}), ("market", "customer", "region"), ("division", "product"), sales=sales.read_partitions(months)
        )
        summary.replace_partitions(months, summarise(rows))


def start_net_sales_summary(
    spark: SparkSession, feed_folder: str, data_dir: str, folder: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the query over the sales files of ``feed_folder``.

    ``data_dir`` holds the other tables; ``folder`` gets the current sales,
    the summary, rejected rows and the query's progress. A query started
    again on the same folder goes on where the last one stopped.
    """
    sales = StoredTable.open_or_create(spark, f"{folder}/current_sales", CURRENT_SALES_SCHEMA, "summarised_sales")
    summary = StoredTable.open_or_create(spark, f"{folder}/summary", SUMMARY_SCHEMA, "net_sales_summary")

    def follow(batch: DataFrame, _batch_id: int) -> None:
        refresh_months(summary, sales, data_dir, merge_sales_batch(sales, batch, f"{folder}/rejected"))

    rows = spark.readStream.schema(SCHEMAS["fact_sales_monthly"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_folder)
    writer = rows.writeStream.foreachBatch(follow).option("checkpointLocation", f"{folder}/progress").queryName(summary.name)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary below ``folder``."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summary").select(SUMMARY_SCHEMA.names)


# -- The same summary computed at once, as SQL over the raw tables ---------

_SUMS = """CAST(SUM(sold_quantity) AS BIGINT) AS sold_quantity, CAST(SUM(total_gross_price) AS DECIMAL(38,4)) AS total_gross_price,
       CAST(SUM(net_invoice_sales) AS DECIMAL(38,2)) AS net_invoice_sales, CAST(SUM(net_sales) AS DECIMAL(38,6)) AS net_sales"""

NET_SALES_SUMMARY_SQL = with_blocks(["net_sales_rows"], f"""
SELECT 'customer' AS level, date, fiscal_year, region, market, customer, NULL AS division, NULL AS product, {_SUMS}
FROM net_sales_rows GROUP BY date, fiscal_year, region, market, customer
UNION ALL
SELECT 'product', date, fiscal_year, NULL, NULL, NULL, division, product, {_SUMS}
FROM net_sales_rows GROUP BY date, fiscal_year, division, product
""")
