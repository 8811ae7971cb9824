"""What the corpus jobs share about documents: how they are read and how a found fact gets back to its row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import checkpoint_dir

#: Setting for the bytes that go to a Python worker at once. By default they are up to 64 MB, of which a task holds several copies.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``row``, a fingerprint of both.

    Jobs send facts back to documents by ``row``, so rows that share a doc_id but not the text never mix. Rows equal in both
    get the same facts.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("row"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a Parquet table in the cluster's shared folder, read back.

    This cuts the lineage like a checkpoint, but works the rows out once and keeps them compressed. The table is needed for as
    long as results that build on it are read; it lies in ``spark.checkpoint.dir``, which the cluster's owner empties.

    Python workers get the rows in small batches, so what a task holds doesn't grow with the size of a row.
    """
    spark, (setting, small) = rows.sparkSession, BATCH_BYTES
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, small)
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(path)
