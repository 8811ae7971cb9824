"""Line deduplication over levelled sorted runs of line keys.

A line that many documents share (a notice, a menu, a licence) is kept in one of them only. Documents arrive in batches. A
store keeps every line key once, in runs sorted by key:

1. a batch's keys are counted first, so a line common to a third of all documents arrives as one row for each task;
2. a merge anti-join with the runs tells the keys that are new; they become a run of their own at level 0, so runs never
   share a key. Keys that a run holds already go to a log of *repeats* with their counts;
3. when a level has ``FAN_OUT`` runs, they are merged into one sorted run of the next level. A key is therefore rewritten
   once a level, not once a batch.

Only keys seen twice can reach the document limit, so the decision reads the repeats and the runs' rows for them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.rows import keyed, stored
from salescope.session import checkpoint_dir

#: Runs of one level that are merged into the next.
FAN_OUT = 4
STRIPPED = " \t\n\v\f\r"
KEY = ["key", "key2"]
_LINES = "row long, doc_id long, batch int, place int, first boolean, key long, key2 long"


def line_key(line: str) -> bytes:
    """The line without white space at its ends, A-Z in lower case."""
    return line.strip(STRIPPED).encode().lower()


def _line_rows(min_points: int, batches: int):
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found: list[tuple] = []
            for row, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                seen = set()
                for place, line in enumerate(text.split("\n")):
                    if len(line) >= min_points and len(line.strip(STRIPPED)) >= min_points:
                        digest = hashlib.blake2b(line_key(line), digest_size=16).digest()
                        found.append((row, doc_id, (doc_id or 0) % batches, place, digest not in seen, int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)))
                        seen.add(digest)
            columns = list(zip(*found, strict=True)) or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["row", "doc_id", "batch", "place", "first", *KEY])

    return rows


class LineRuns:
    """The store: sorted runs with disjoint keys in levels, and the log of repeats, as Parquet below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, 0
        self.levels: list[list[str]] = [[]]
        self.repeats: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written:05d}"
        rows.sortWithinPartitions(*KEY).write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key long, key2 long, documents long, last_id long").parquet(*paths)

    def add(self, counts: DataFrame) -> None:
        """Take in a batch: one row for each key with its ``documents`` and the largest doc_id, ``last_id``."""
        runs = [path for level in self.levels for path in level]
        if runs:
            batch = self._read([self._write(counts)])
            held = self._read(runs).select(*KEY)
            self.repeats.append(self._write(batch.join(held.hint("merge"), KEY, "left_semi")))
            counts = batch.join(held.hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._write(counts))
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN_OUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._read(runs).repartition(*KEY)))
                self.levels[level] = []

    def common(self, min_documents: int) -> DataFrame:
        """Keys found in at least ``min_documents`` documents, with the largest doc_id that holds each."""
        runs = self._read([path for level in self.levels for path in level])
        if self.repeats:
            repeats = self._read(self.repeats)
            known = repeats.select(*KEY).distinct().withColumn("again", F.lit(True))
            runs = runs.join(known, KEY, "left").where(F.col("again") | (F.col("documents") >= min_documents)).drop("again").union(repeats)
        totals = runs.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))
        # Written first, so that Spark can split the tasks of a very common line when it is joined.
        return stored(totals.where(F.col("documents") >= min_documents).select(*KEY, "last_id"), "common-lines")


def _keep_lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts, lines, dropped = [], [], []
        for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist(), strict=True):
            all_lines, gone = text.split("\n"), set(places or ())
            texts.append("\n".join([line for place, line in enumerate(all_lines) if place not in gone]) if gone else text)
            lines.append(len(all_lines))
            dropped.append(len(gone))
        yield pa.record_batch(
            {
                "doc_id": part.column("doc_id"), "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
            }
        )


def drop_common_lines(docs: DataFrame, min_points: int = 20, min_documents: int = 3, batches: int = FAN_OUT + 1) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_lines`` (before) and ``n_dropped`` for each row of ``docs``.

    A line's key is the line without white space at its ends and with A-Z in lower case. Keys of at least ``min_points`` code
    points found in at least ``min_documents`` documents lose all their lines except those in the largest doc_id.

    A null or empty text is one empty line. Each row counts as a document, also where rows repeat a doc_id; a null doc_id
    counts as smaller than any other. Other columns are ignored, and an empty table gives an empty result. ``batches`` is
    how many parts of the corpus go through the store one after another, by default enough for runs to be merged; it changes
    no result.
    """
    spark, docs = docs.sparkSession, keyed(docs)
    folder = f"{checkpoint_dir(spark)}/lines-{uuid.uuid4().hex[:12]}"
    docs.mapInArrow(_line_rows(min_points, batches), _LINES).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(_LINES).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for batch in range(batches):
        own = lines.where((F.col("batch") == batch) & F.col("first"))
        runs.add(own.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id")))
    gone = (
        lines.join(runs.common(min_documents), KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"))
    )
    return docs.join(gone, "row", "left").select("doc_id", "text", "places").mapInArrow(_keep_lines, "doc_id long, text string, n_lines long, n_dropped long")
