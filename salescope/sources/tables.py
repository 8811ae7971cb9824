"""Stored tables partitioned by fiscal year and month, and report sinks.

A stored table is a Parquet folder partitioned by ``fiscal_year`` and, if
it has such a column, by ``date`` below it: feeds name each month by its first
day, so a partition is a month. The table is registered in the session
catalog as an external table over that folder. Changes never rewrite the
whole table:

* rows of the partitions a change touches are recomputed and staged as
  Parquet below the table's ``_changes`` folder, which readers skip; then a
  marker with the list of partitions says that they are complete, and they
  are written with dynamic partition overwrite, so only those folders are
  replaced. The marker goes before the staged rows do;
* a job that dies while it replaces partitions leaves the marker behind.
  Opening the table again, or its next change, first puts the staged rows in
  place;
* a partition that a change leaves empty is cleared with a static
  ``INSERT OVERWRITE ... PARTITION`` from an empty query, which removes the
  folder, and is dropped from the catalog.

Rows are rebalanced by partition before they are staged: adaptive execution
sends small months to one task each and splits large ones, so neither many
small files nor one long task come of it.

The list of touched partitions is the only thing collected to the driver; it
is bounded by the number of months, not by the data.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partition columns, outermost first; a table has those that its schema names.
PARTITION_COLUMNS = ("fiscal_year", "date")
CHANGES = "_changes"


def _sql_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


class StoredTable:
    """A Parquet table partitioned by fiscal year and month at a fixed folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        base = re.sub(r"[^0-9a-zA-Z_]", "_", name or "stored_table")
        self.name = f"{base}_{uuid.uuid4().hex[:10]}"
        self.columns = [f.name for f in schema.fields]
        self.partitions = [c for c in PARTITION_COLUMNS if c in self.columns]

    # -- creation -----------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame, name: str | None = None) -> "StoredTable":
        """Write ``rows`` as a new table at ``path`` and register it."""
        table = cls(spark, path, rows.schema, name)
        table._rebalanced(rows).write.mode("errorifexists").partitionBy(*table.partitions).parquet(table.path)
        table._register()
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> "StoredTable":
        """Register an existing table folder (for example after a restart).

        For the table's one writer: a change that was cut short is finished
        first. Other jobs read the folder as plain Parquet.
        """
        table = cls(spark, path, schema, name)
        table._register()
        table.finish_changes()
        return table

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> "StoredTable":
        """Open the table at ``path``, creating it empty when the folder has no table yet."""
        try:
            spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return cls.create(spark, path, spark.createDataFrame([], schema), name)
        return cls.open(spark, path, schema, name)

    def _register(self) -> None:
        cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.name}` ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partitions)}) LOCATION '{self.path}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE `{self.name}`")

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partitions)

    # -- reading ------------------------------------------------------
    def read(self, years: list[int] | None = None) -> DataFrame:
        """Rows of the table, columns in declared order.

        With ``years`` only those partition folders are listed and read.
        """
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if years is not None:
            df = df.where(F.col("fiscal_year").isin(list(years)))
        return df.select(*self.columns)

    def read_partitions(self, touched: list[tuple]) -> DataFrame:
        """Rows of the given partitions, named by their values; no other folder is read."""
        df = self.read(sorted({values[0] for values in touched}))
        return df.where(F.col("date").isin([values[1] for values in touched])) if len(self.partitions) > 1 else df

    def years(self) -> list[int]:
        """Fiscal years that currently have a partition."""
        rows = self.spark.sql(f"SHOW PARTITIONS `{self.name}`").collect()
        return sorted({int(r[0].split("/")[0].split("=", 1)[1]) for r in rows})

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """The partitions that ``rows`` belong to: a map-side distinct of some dozen values, never a shuffle of the rows."""
        return sorted(tuple(r) for r in rows.select(*self.partitions).distinct().collect())

    # -- changing -----------------------------------------------------
    def replace_partitions(self, touched: list[tuple], new_rows: DataFrame, derived: dict[str, Column] | None = None) -> None:
        """Replace the partitions of ``touched`` with ``new_rows``.

        ``touched`` names partitions by their values, outermost first.
        ``new_rows`` must hold the complete new content of those partitions
        and nothing else; those without rows end up removed. Columns that
        follow from others can be given as ``derived``: they are computed
        after the rows are shuffled.
        """
        if not touched:
            return
        self.finish_changes()
        change = uuid.uuid4().hex[:12]
        derived = derived or {}
        rows = self._rebalanced(new_rows.select(*[c for c in self.columns if c not in derived])).withColumns(derived)
        rows.select(*self.columns).write.parquet(f"{self.path}/{CHANGES}/{change}/rows")
        self._mark(change, "ready", json.dumps([[str(value) for value in values] for values in touched]))
        self._apply(change)
        # Without its marker a change counts as done, so a copy of which only a part is deleted is never put in place.
        fs, marker = self._file(CHANGES, change, "ready")
        fs.delete(marker, False)
        fs.delete(self._file(CHANGES, change)[1], True)

    def finish_changes(self) -> None:
        """Put partitions in place that an earlier job staged completely but may not have replaced.

        Doing so twice gives the same table. The staged rows stay, marked as
        done, since another job made them.
        """
        fs, folder = self._file(CHANGES)
        if not fs.exists(folder):
            return
        for change in sorted(entry.getPath().getName() for entry in fs.listStatus(folder)):
            marked = {name: fs.exists(self._file(CHANGES, change, name)[1]) for name in ("ready", "done")}
            if marked["ready"] and not marked["done"]:
                self._apply(change)
                self._mark(change, "done")

    def _file(self, *names: str):
        """The file system of the table and a path below its folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.path, *names)))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _mark(self, change: str, state: str, content: str = "") -> None:
        """Write a marker under another name first, so that it is never seen in part."""
        fs, path = self._file(CHANGES, change, state)
        _, part = self._file(CHANGES, change, f"{state}-part")
        out = fs.create(part)
        out.write(bytearray(content.encode()))
        out.close()
        fs.rename(part, path)

    def _apply(self, change: str) -> None:
        """Replace the partitions named by ``change`` with its staged rows."""
        place = f"{self.path}/{CHANGES}/{change}"
        named = json.loads(self.spark.read.text(f"{place}/ready", wholetext=True).first()[0])
        staged = self.spark.read.schema(self.schema).parquet(f"{place}/rows")
        present = {tuple(map(str, values)) for values in self.partitions_of(staged)}
        if present:
            # The mode is set on the write itself, so another writer in the session can't turn this into a full overwrite.
            # Staged files hold one month or a few each already, so they are copied without another shuffle.
            writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self.partitions).parquet(self.path)
            self.spark.sql(f"MSCK REPAIR TABLE `{self.name}`")
        data_cols = ", ".join(
            f"CAST(NULL AS {_sql_type(f.dataType)}) AS `{f.name}`" for f in self.schema.fields if f.name not in self.partitions
        )
        emptied = {tuple(values) for values in named} - present
        for values in emptied:
            spec = ", ".join(f"`{name}` = '{value}'" for name, value in zip(self.partitions, values, strict=True))
            self.spark.sql(f"INSERT OVERWRITE TABLE `{self.name}` PARTITION ({spec}) SELECT {data_cols} FROM range(0)")
            self.spark.sql(f"ALTER TABLE `{self.name}` DROP IF EXISTS PARTITION ({spec})")
        if len(self.partitions) > 1:
            # A year that has lost its last month goes as well.
            for year in {int(values[0]) for values in emptied} - set(self.years()):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE `{self.name}` PARTITION (`fiscal_year` = {year}, `date`) "
                    f"SELECT {data_cols}, CAST(NULL AS DATE) AS `date` FROM range(0)"
                )
        self.spark.catalog.refreshTable(self.name)

    def delete_where(self, condition: Column) -> list[tuple]:
        """Delete the rows matching ``condition``; returns the partitions rewritten.

        Only partitions holding a matching row are rewritten; one left empty
        is removed. A NULL condition keeps the row.
        """
        cond = F.coalesce(condition, F.lit(False))
        touched = self.partitions_of(self.read().where(cond))
        self.replace_partitions(touched, self.read_partitions(touched).where(~cond) if touched else None)
        return touched

    def update_where(self, condition: Column, values: dict[str, Column]) -> list[tuple]:
        """Set columns of the rows matching ``condition``; returns the partitions rewritten.

        ``values`` maps names of columns to their new values, which may read
        the old row. Partition columns can't be set. Only partitions holding a
        matching row are rewritten. A NULL condition leaves the row as it is.
        """
        if fixed := [name for name in values if name in self.partitions or name not in self.columns]:
            raise ValueError(f"can't set {', '.join(fixed)}")
        cond = F.coalesce(condition, F.lit(False))
        touched = self.partitions_of(self.read().where(cond))
        if touched:
            types = {f.name: f.dataType for f in self.schema.fields}
            new = {name: F.when(cond, value).otherwise(F.col(name)).cast(types[name]).alias(name) for name, value in values.items()}
            self.replace_partitions(touched, self.read_partitions(touched).select(*[new.get(c, F.col(c)) for c in self.columns]))
        return touched


def export_csv(df: DataFrame, path: str) -> str:
    """Write a report as CSV files with a header row; returns ``path``.

    Rows keep the report's order: a sorted DataFrame is range-partitioned,
    and part files are numbered in that order.
    """
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def export_report(df: DataFrame, path: str, order: list) -> DataFrame:
    """Compute a report once, export it as CSV and return it in ``order``.

    The report is materialised with a reliable checkpoint first, so the
    export and the returned rows come from the same single computation.
    Meant for reports whose size is bounded by their grouping (rankings,
    shares, one customer's year), not for row-level views.
    """
    frozen = df.checkpoint(eager=True)
    export_csv(frozen.orderBy(*order), path)
    return frozen.orderBy(*order)


def snapshot(df: DataFrame, view_name: str | None = None) -> DataFrame:
    """Materialise a report once, so later queries reuse it unchanged.

    Uses a reliable checkpoint in the shared checkpoint folder (unlike
    ``cache()``, the rows cannot be recomputed differently later, and they
    survive the loss of an executor). Optionally registers a temp view.
    """
    frozen = df.checkpoint(eager=True)
    if view_name:
        frozen.createOrReplaceTempView(view_name)
    return frozen
