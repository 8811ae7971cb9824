"""Keep the actuals-versus-forecast table current as feed files arrive.

Both feeds are read as file streams and unioned into one query, so the
table has exactly one writer. Each micro-batch is folded into the table by
``foreachBatch``:

* per key and side, the batch's winning version (latest load, ties to the
  larger quantity, NULL lowest) is picked by the same hash aggregation of
  packed versions as the current-row pick of the batch jobs;
* the table stores each side's winning version next to the quantity, so a
  version arriving late (an older ``loaded_at`` in a later file) loses to
  the stored one, and a replayed batch changes nothing;
* only the months the batch touches are rewritten.

There is no watermark: a row for any month, however late, is applied.
Progress lives in the query's checkpoint folder, so a stopped job resumes
with the first unprocessed file. Deleting rows from a feed does not
remove them from the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.fiscal import fiscal_year
from salescope.sources.feeds import FEED_KEY, REQUIRED, pack_version, unpack_version
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import SCHEMAS

_VERSION = T.StructType([T.StructField("loaded_at", T.TimestampType()), T.StructField("quantity", T.LongType())])

#: Stored layout of the synced table: the act_est columns plus each side's winning version.
SYNC_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("sold_quantity", T.LongType()),
        T.StructField("forecast_quantity", T.LongType()),
        T.StructField("sold_version", _VERSION),
        T.StructField("forecast_version", _VERSION),
    ]
)
ACT_EST_COLUMNS = ["date", "fiscal_year", "product_code", "customer_code", "sold_quantity", "forecast_quantity"]


def _feed_stream(spark: SparkSession, folder: str, table: str, side: str, max_files: int) -> DataFrame:
    measure = "sold_quantity" if table == "fact_sales_monthly" else "forecast_quantity"
    rows = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files).parquet(folder)
    for c in REQUIRED:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select(*FEED_KEY, F.lit(side).alias("side"), F.col(measure).alias("quantity"), "loaded_at")


def _as_struct(packed: Column) -> Column:
    """The stored ``(loaded_at, quantity)`` version of a packed one; NULL stays NULL."""
    loaded_at, quantity = unpack_version(packed)
    return F.when(packed.isNotNull(), F.struct(loaded_at.alias("loaded_at"), quantity.alias("quantity")))


def fold_batch(table: StoredTable, batch: DataFrame) -> list[tuple]:
    """Fold one micro-batch of (key, side, quantity, loaded_at) rows into the table."""
    version = pack_version(F.col("loaded_at"), F.col("quantity"))
    packed = batch.groupBy(*FEED_KEY).agg(
        F.max(F.when(F.col("side") == "sales", version)).alias("_s"),
        F.max(F.when(F.col("side") == "forecast", version)).alias("_f"),
    )
    wins = packed.select(
        *FEED_KEY, _as_struct(F.col("_s")).alias("_s"), _as_struct(F.col("_f")).alias("_f")
    ).withColumn("fiscal_year", fiscal_year("date"))
    touched = table.partitions_of(batch.select("date", fiscal_year("date").alias("fiscal_year")))
    if not touched:
        return []
    old = table.read_partitions(touched)
    merged = old.join(wins.drop("fiscal_year"), list(FEED_KEY), "full")
    sold = F.greatest(F.col("sold_version"), F.col("_s"))
    fc = F.greatest(F.col("forecast_version"), F.col("_f"))
    merged = merged.select(
        *FEED_KEY,
        sold.alias("sold_version"),
        fc.alias("forecast_version"),
    ).select(
        "date",
        fiscal_year("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        F.col("sold_version").cast(_VERSION),
        F.col("forecast_version").cast(_VERSION),
    )
    quantities = {f"{side}_quantity": F.coalesce(F.col(f"{side}_version.quantity"), F.lit(0)) for side in ("sold", "forecast")}
    table.replace_partitions(touched, merged, quantities)
    return touched


def start_act_est_sync(
    spark: SparkSession,
    sales_folder: str,
    forecast_folder: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the sync query; with ``available_now`` it stops once every file
    present at start has been applied (in batches of at most
    ``max_files_per_trigger`` files per feed)."""
    table = StoredTable.open_or_create(spark, table_path, SYNC_SCHEMA, "act_est_sync")
    rows = _feed_stream(spark, sales_folder, "fact_sales_monthly", "sales", max_files_per_trigger).unionByName(
        _feed_stream(spark, forecast_folder, "fact_forecast_monthly", "forecast", max_files_per_trigger)
    )
    writer = (
        rows.writeStream.foreachBatch(lambda batch, _batch_id: fold_batch(table, batch))
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"act_est_sync_{table.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_synced(spark: SparkSession, table_path: str) -> DataFrame:
    """The act_est columns of a synced table."""
    return spark.read.schema(SYNC_SCHEMA).parquet(table_path).select(*ACT_EST_COLUMNS)
