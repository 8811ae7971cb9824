"""Declared schemas and the warehouse reader.

A warehouse is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``, a file or a folder of part files). Tables are
read with their declared schema, so a feed whose files drift in type fails
at read time instead of producing wrong sums, and every read is lazy: the
scan only happens when a report runs, with Catalyst pruning columns and
pushing filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()
_PRICE = T.DecimalType(15, 4)
_FRACTION = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_code", _L), ("customer", _S), ("platform", _S), ("channel", _S),
        ("market", _S), ("sub_zone", _S), ("region", _S),
    ),
    "dim_product": _schema(
        ("product_code", _S), ("division", _S), ("segment", _S), ("category", _S),
        ("product", _S), ("variant", _S),
    ),
    "dim_market": _schema(("market", _S), ("sub_zone", _S), ("region", _S)),
    "fact_sales_monthly": _schema(
        ("date", _D), ("fiscal_year", _I), ("product_code", _S), ("customer_code", _L),
        ("sold_quantity", _L), ("loaded_at", _TS),
    ),
    "fact_forecast_monthly": _schema(
        ("date", _D), ("fiscal_year", _I), ("product_code", _S), ("customer_code", _L),
        ("forecast_quantity", _L), ("loaded_at", _TS),
    ),
    "fact_gross_price": _schema(("product_code", _S), ("fiscal_year", _I), ("gross_price", _PRICE)),
    "fact_manufacturing_cost": _schema(
        ("product_code", _S), ("cost_year", _I), ("manufacturing_cost", _PRICE)
    ),
    "fact_pre_invoice_deductions": _schema(
        ("customer_code", _L), ("fiscal_year", _I), ("pre_invoice_discount_pct", _FRACTION)
    ),
    "fact_post_invoice_deductions": _schema(
        ("date", _D), ("product_code", _S), ("customer_code", _L),
        ("post_invoice_discount_pct", _FRACTION),
    ),
    "fact_freight_cost": _schema(
        ("market", _S), ("fiscal_year", _I), ("freight_pct", _FRACTION), ("other_cost_pct", _FRACTION)
    ),
    "fact_marketing_cost": _schema(("market", _S), ("fiscal_year", _I), ("marketing_pct", _FRACTION)),
}

#: Natural key of each table. Lookup tables hold at most one row per key.
KEYS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_code",),
    "dim_product": ("product_code",),
    "dim_market": ("market",),
    "fact_sales_monthly": ("date", "product_code", "customer_code"),
    "fact_forecast_monthly": ("date", "product_code", "customer_code"),
    "fact_gross_price": ("product_code", "fiscal_year"),
    "fact_manufacturing_cost": ("product_code", "cost_year"),
    "fact_pre_invoice_deductions": ("customer_code", "fiscal_year"),
    "fact_post_invoice_deductions": ("date", "product_code", "customer_code"),
    "fact_freight_cost": ("market", "fiscal_year"),
    "fact_marketing_cost": ("market", "fiscal_year"),
}

#: Tables whose size is fixed by the business, not by sales volume: 27
#: markets, and one row per market and fiscal year. They may always be
#: broadcast. Every other table grows with the data, and joins to it are
#: left to adaptive execution, which broadcasts only below the measured
#: ``spark.sql.autoBroadcastJoinThreshold``.
BOUNDED_TABLES = frozenset({"dim_market", "fact_freight_cost", "fact_marketing_cost"})


@dataclass(frozen=True)
class Warehouse:
    """The tables of one warehouse folder, read lazily with declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one table with its declared schema; a declared column that its files lack is an error."""
        held = {column.lower() for column in self.spark.read.parquet(self.path(name)).columns}
        if missing := [column for column in SCHEMAS[name].names if column not in held]:
            raise ValueError(f"{self.path(name)} has no column {', '.join(missing)}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    # Short names for the tables the reports use most.
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    def products(self) -> DataFrame:
        return self.table("dim_product")

    def markets(self) -> DataFrame:
        return self.table("dim_market")


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Return the warehouse stored in ``folder``."""
    return Warehouse(spark, folder)
