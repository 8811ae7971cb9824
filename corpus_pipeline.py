"""Turn raw documents into training tokens: five stages, each over all that the one before it kept.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder of Parquet tables and returns the tokens
of the documents that stay. Each stage takes ``(spark, docs, folder)``, and all but the last return the columns of ``docs``.

Null and empty texts are harmless, equal to each other and without tokens, so one of them stays. Rows that repeat a doc_id with another
text are judged together: they stay if one of them does. Further columns are kept. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.decontaminate import SPLIT, find_leaks
from salescope.llm.exact_dedup import group_exact_copies
from salescope.llm.jobs import encode_whole_texts, learn_toxicity
from salescope.llm.near_dedup import link_near_copies
from salescope.llm.rows import read_documents, stored
from salescope.llm.toxicity import drop_toxic


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``kept`` holds."""
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labels finds harmless."""
    return drop_toxic(docs, learn_toxicity(spark, docs, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that differ in white space only; a row that repeats another's doc_id and text goes."""
    return _only(docs, group_exact_copies(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _only(docs, link_near_copies(docs).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without questions of the benchmark.

    An item of one or two words, such as "Paris" or "42", drops no document: a text that mentions it need not know the benchmark.
    """
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = find_leaks(docs, benchmark.where(F.size(F.split(F.trim("text"), SPLIT)) > 2))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of every document under merge dropout, with the digest of the text that they decode to."""
    return encode_whole_texts(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each one's result is written and read again by the next."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
