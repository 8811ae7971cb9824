"""The whole pipeline from documents to tokens, with documents made up for it among those of a small corpus."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from salescope.llm.jobs import held_out, learn_toxicity


def words(name: str, count: int) -> str:
    return " ".join(f"{name}{k}" for k in range(count))


def test_each_stage_takes_its_own(spark, data_root, scratch):
    given, folder = os.path.join(data_root, "sf0.001"), f"{scratch}/pipeline"
    docs = spark.read.parquet(f"{given}/documents.parquet")
    question = spark.read.parquet(f"{given}/benchmark.parquet").orderBy("item_id").first().text
    near = words("near", 200)
    made = {
        100_001: words("alone", 100), 100_002: words("twice", 100), 100_003: words("twice", 100).replace(" ", " \n"), 100_004: near, 100_005: near + " more",
        100_006: f"{words('before', 50)} {question} {words('after', 50)}", 100_007: None, 100_008: "", 100_009: words("long", 60_000), 100_010: "x" * 300_000,
    }
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    rows = rows.select([F.col(c) if c in rows.columns else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    docs.unionByName(rows).unionByName(rows.where("doc_id = 100001")).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")

    left, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = left.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder).checkpoint()
        assert left.columns == columns
        seen[name] = {r.doc_id for r in left.select("doc_id").where("doc_id > 100000").collect()}
    assert seen["toxicity"] == set(made)
    # White space doesn't count, so the longer of the two texts stays; a missing text equals an empty one.
    assert set(made) - seen["exact dedup"] == {100_002, 100_008}
    assert seen["exact dedup"] - seen["near dedup"] == {100_005}
    assert seen["near dedup"] - seen["benchmark decontamination"] == {100_006}
    tokens = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in tokens.select("doc_id").collect()) == sorted(r.doc_id for r in left.select("doc_id").collect())


def test_held_out_labels_teach_nothing(spark, data_root, scratch):
    """A classifier learned with all held-out labels turned round is the same."""
    given, folder = os.path.join(data_root, "sf0.001"), f"{scratch}/held-out"
    labels = spark.read.parquet(f"{given}/labels.parquet")
    labels.withColumn("toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")).cast(labels.schema["toxic"].dataType)).write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{given}/documents.parquet")
    assert learn_toxicity(spark, docs, given) == learn_toxicity(spark, docs, folder) is not None
