"""Load the sales feed file by file into the current sales table.

The feed folder is read as a file stream; each micro-batch is merged into
the stored table by the current-row rule (latest ``loaded_at``, ties to the
larger quantity, NULL lowest). The stored row keeps its ``loaded_at``, so
comparing the stored version with the batch's winner decides the merge,
whatever order the files come in and however the run is cut into batches.
Rows missing a required column are appended to a quarantine folder. Only
the months a batch touches are rewritten; progress lives in the
query's checkpoint, so a rerun with no new file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.sources.current_tables import merge_versions
from salescope.sources.feeds import split_quarantine
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import SCHEMAS

CURRENT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("sold_quantity", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def merge_sales_batch(table: StoredTable, batch: DataFrame, quarantine_path: str) -> list[tuple]:
    """Merge one micro-batch of raw sales rows into the current sales table; returns the months rewritten."""
    valid, rejected = split_quarantine(batch)
    rejected.write.mode("append").parquet(quarantine_path)
    return merge_versions(table, valid, "sold_quantity")


def start_sales_load(
    spark: SparkSession,
    feed_folder: str,
    table_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load query over the files of ``feed_folder``."""
    table = StoredTable.open_or_create(spark, table_path, CURRENT_SALES_SCHEMA, "current_sales_load")
    rows = (
        spark.readStream.schema(SCHEMAS["fact_sales_monthly"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(feed_folder)
    )
    writer = (
        rows.writeStream.foreachBatch(lambda batch, _batch_id: merge_sales_batch(table, batch, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"sales_load_{table.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows of a loaded current sales table, columns in order."""
    return spark.read.schema(CURRENT_SALES_SCHEMA).parquet(table_path).select(*[f.name for f in CURRENT_SALES_SCHEMA])
