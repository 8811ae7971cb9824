"""The corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.decontaminate import find_leaks
from salescope.llm.exact_dedup import group_exact_copies
from salescope.llm.importance import resample
from salescope.llm.line_dedup import drop_common_lines
from salescope.llm.main_text import extract_main_text
from salescope.llm.near_dedup import link_near_copies
from salescope.llm.phrase_dedup import drop_repeated_phrases
from salescope.llm.rows import read_documents, stored
from salescope.llm.suffix_dedup import drop_repeated_bytes
from salescope.llm.token_alignment import align_documents, count_pairs, score_links, write_groups
from salescope.llm.token_counts import count_tokens
from salescope.llm.token_files import read_token_files, write_token_files
from salescope.llm.toxicity import score_documents, train_classifier
from salescope.llm.varied_pieces import decode_documents, encode_documents
from salescope.session import new_table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


def byte_tokenizer(folder: str | None = None) -> bytes:
    """The byte-level tokenizer file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), "rb") as f:
        return f.read()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which of each group stays."""
    return group_exact_copies(read_documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return count_tokens(read_documents(spark, folder), piece_model())


def encode_whole_texts(docs: DataFrame) -> DataFrame:
    """Every document's tokens under merge dropout, with the digest of the text that they decode to."""
    model = piece_model()
    return decode_documents(encode_documents(docs, model), model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("text", 256).alias("text_sha256")
    )


def varied_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the whole table under merge dropout."""
    return encode_whole_texts(read_documents(spark, folder))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share."""
    left = drop_common_lines(read_documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out() -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> bytes | None:
    """A classifier from the labels of ``folder``, without the held-out fifth."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return train_classifier(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the held-out fifth of the labels."""
    docs = read_documents(spark, folder)
    scores = score_documents(docs, learn_toxicity(spark, docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and which of each group stays."""
    return link_near_copies(read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold questions of the benchmark, as they are or with other numbers, names and units."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 20 words and more that occur earlier in the corpus."""
    left = drop_repeated_phrases(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without any string of 400 bytes and more that occurs twice in the corpus."""
    left = drop_repeated_bytes(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the benchmark."""
    return resample(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer match in every document and in the whole corpus."""
    aligned = align_documents(read_documents(spark, folder), byte_tokenizer(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    groups = stored(write_groups(aligned).select("row", digest.alias("groups_sha256")), "token-groups")
    return (
        aligned.select("row", "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups")
        .join(score_links(aligned, count_pairs(aligned)), "row", "left")
        .join(groups, "row")
        .select("doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among all token ids, as read back from the binary files that hold them."""
    place = new_table_path(spark, "token-ids")
    found = read_token_files(write_token_files(read_documents(spark, folder), byte_tokenizer(), place), place)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
