"""Stored tables of current feed rows, and how newly loaded rows get into them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_year
from salescope.sources.feeds import FEED_KEY, latest_per_key
from salescope.sources.tables import StoredTable


def touched_months(table: StoredTable, rows: DataFrame) -> list[tuple]:
    """The partitions of ``table`` that feed rows belong to, by their date."""
    return table.partitions_of(rows.select("date", fiscal_year("date").alias("fiscal_year")))


def merge_versions(table: StoredTable, rows: DataFrame, measure: str) -> list[tuple]:
    """Merge usable feed rows into a table of current rows; returns the months rewritten.

    A key's stored row stays unless the rule for current rows prefers a new
    one, so the order in which rows are merged never matters and merging
    them again changes nothing.
    """
    touched = touched_months(table, rows)
    if not touched:
        return []
    old = table.read_partitions(touched).select(*FEED_KEY, F.struct("loaded_at", measure).alias("_old"))
    new = latest_per_key(rows, measure).select(*FEED_KEY, F.struct("loaded_at", measure).alias("_new"))
    won = old.join(new, list(FEED_KEY), "full").select(*FEED_KEY, F.greatest("_old", "_new").alias("_won"))
    table.replace_partitions(touched, won.select(*FEED_KEY, fiscal_year("date").alias("fiscal_year"), "_won.*"))
    return touched
