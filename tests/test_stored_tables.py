"""Changes of stored tables leave all other partitions, whatever overwrite mode the session has, and survive interruptions."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salescope.sources.tables import StoredTable


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_other_years_stay(spark, scratch, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        rows = spark.createDataFrame([(1, 2021), (2, 2022), (3, 2023)], "units long, fiscal_year int")
        table = StoredTable.create(spark, f"{scratch}/years-{mode}", rows)
        table.replace_partitions([(2022,), (2024,)], spark.createDataFrame([(20, 2022), (40, 2024)], "units long, fiscal_year int"))
        assert sorted(map(tuple, table.read().collect())) == [(1, 2021), (3, 2023), (20, 2022), (40, 2024)]
        assert table.years() == [2021, 2022, 2023, 2024]
        table.replace_partitions([(2021,)], rows.limit(0))
        assert table.years() == [2022, 2023, 2024]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_a_change_cut_short_is_finished(spark, scratch):
    path = f"{scratch}/years-cut-short"
    rows = spark.createDataFrame([(1, 2021), (2, 2022), (3, 2023)], "units long, fiscal_year int")
    table = StoredTable.create(spark, path, rows)
    table.replace_partitions([(2022,)], rows.where("fiscal_year = 2022"))
    assert not list(Path(path, "_changes").iterdir())
    # As after a crash: two years are staged, one of them to be replaced and one to be emptied, and nothing is in place yet.
    spark.createDataFrame([(20, 2022)], rows.schema).write.parquet(f"{path}/_changes/0a/rows")
    assert table.read().count() == 3
    StoredTable.open(spark, path, rows.schema)
    assert table.read().count() == 3  # not marked as complete
    Path(path, "_changes/0a/ready").write_text(json.dumps([["2022"], ["2023"]]))
    found = StoredTable.open(spark, path, rows.schema)
    assert sorted(map(tuple, found.read().collect())) == [(1, 2021), (20, 2022)]
    found.replace_partitions([(2022,)], spark.createDataFrame([(21, 2022)], rows.schema))
    assert sorted(map(tuple, StoredTable.open(spark, path, rows.schema).read().collect())) == [(1, 2021), (21, 2022)]


MONTHS = [(dt.date(2022, 8, 1), 2022, 1), (dt.date(2022, 9, 1), 2023, 2), (dt.date(2022, 10, 1), 2023, 3), (dt.date(2022, 10, 1), 2023, None)]


def files_below(path: str) -> dict[str, set[str]]:
    return {folder.name: {f.name for f in folder.glob("*.parquet")} for folder in Path(path).glob("fiscal_year=*/date=*")}


def test_a_clean_up_cut_short_loses_no_rows(spark, scratch, monkeypatch):
    """The job dies after a change is in place, when a part of the staged copy is deleted."""
    path = f"{scratch}/half-deleted"
    rows = spark.createDataFrame([(dt.date(2022, 9, 1), 2023, k) for k in range(100)], "date date, fiscal_year int, units long").repartition(4)
    table = StoredTable.create(spark, path, rows)
    real = StoredTable._file

    def dies(self, *names):
        if len(names) == 2:  # the staged copy as a whole is asked for only when it is to be deleted
            for file in sorted(Path(path, *names, "rows").glob("*.parquet"))[:1]:
                file.unlink()
            raise KeyboardInterrupt
        return real(self, *names)

    monkeypatch.setattr(StoredTable, "_file", dies)
    with pytest.raises(KeyboardInterrupt):
        table.replace_partitions([(2023, dt.date(2022, 9, 1))], rows.withColumn("units", F.col("units") + 1))
    monkeypatch.undo()
    assert sorted(r.units for r in StoredTable.open(spark, path, rows.schema).read().collect()) == list(range(1, 101))


def test_only_months_with_changes_are_rewritten(spark, scratch):
    path = f"{scratch}/months"
    rows = spark.createDataFrame(MONTHS, "date date, fiscal_year int, units long")
    table = StoredTable.create(spark, path, rows)
    before = files_below(path)
    assert table.update_where(F.col("units").isNull(), {"units": F.lit(0)}) == [(2023, dt.date(2022, 10, 1))]
    after = files_below(path)
    assert [name for name in before if before[name] != after[name]] == ["date=2022-10-01"]
    assert table.update_where(F.col("units").isNull(), {"units": F.lit(0)}) == [] and files_below(path) == after
    assert table.delete_where(F.col("units") == 2) == [(2023, dt.date(2022, 9, 1))]
    assert {name for name, files in files_below(path).items() if files} == {"date=2022-08-01", "date=2022-10-01"}
    assert sorted(r.units for r in StoredTable.open(spark, path, rows.schema).read().collect()) == [0, 1, 3]
    with pytest.raises(ValueError):
        table.update_where(F.lit(True), {"date": F.lit(None)})


def test_a_change_shuffles_its_rows_once_and_without_derived_columns(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(dt.date(2022, 9, 1), 2023, 1, 2)], "date date, fiscal_year int, units long, twice long")
    table = StoredTable.create(spark, f"{scratch}/shuffled-once", rows)
    shuffled, rebalanced = [], StoredTable._rebalanced
    monkeypatch.setattr(StoredTable, "_rebalanced", lambda self, moved: shuffled.append(moved.columns) or rebalanced(self, moved))
    new = rows.drop("twice").withColumn("units", F.lit(7).cast("long"))
    table.replace_partitions([(2023, dt.date(2022, 9, 1))], new, {"twice": F.col("units") * 2})
    assert shuffled == [["date", "fiscal_year", "units"]]
    assert [(r.units, r.twice) for r in table.read().collect()] == [(7, 14)]
