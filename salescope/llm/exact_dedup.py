"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Texts are equal when they are identical after deleting white space. Comparing all texts would shuffle the whole corpus,
so the partitions first find out which texts can have a copy at all:

1. every partition fingerprints its texts, and sends each *owner* of a range of fingerprints its sorted distinct
   fingerprints there as Golomb-Rice coded differences, which cost a few bits more than the entropy of the set;
2. owners decode the lists and answer each sender with a bitmap: which of its fingerprints occur more than once;
3. only the documents behind a set bit are suspects. Their texts are shuffled and grouped by their bytes.

A fingerprint is sent once for each sender, and copies are merged within a task before the shuffle, so a text that makes up
a third of the corpus burdens no single task. A sender is a set of the corpus's partitions. The fingerprints are kept by a
table with the partition they came from, so bitmaps still fit when a lost executor's work is repeated.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.rolling import SPACES
from salescope.llm.rows import stored

#: Fingerprints in one sender's list for one owner, on average. There are as many senders as owners, so with n documents
#: each of them handles the square root of n times this, and the lists number n divided by this.
LIST_SIZE = 1000

#: Above every place that a doc_id gets among texts of one length; place 0 is a null doc_id's.
_ID_SPAN = Decimal(2**65)
_LAST_ID = Decimal(2**63)


def golomb_encode(gaps: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Code each gap as a quotient by ``2**low_bits`` in unary and a remainder in binary; each part has its own stream."""
    ends = np.cumsum((gaps >> np.uint64(low_bits)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(unary: bytes, rest: bytes, count: int, low_bits: int) -> np.ndarray:
    """The ``count`` gaps that :func:`golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low_bits)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * low_bits).reshape(count, low_bits)
    return gaps | (bits.astype(np.uint64) << np.arange(low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        digests = [hashlib.sha256(x.encode().translate(None, SPACES)) for x in texts]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_points": pa.array(map(len, texts), pa.int64()),
                "text_sha256": pa.array([x.hexdigest() for x in digests], pa.string()),
                "fingerprint": pa.array([int.from_bytes(x.digest()[:8], "big", signed=True) for x in digests], pa.int64()),
            }
        )


def _owners(prints: np.ndarray, owners: int) -> np.ndarray:
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def _sender_lists(prints: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, whether each occurs again here, and where each owner's list begins."""
    distinct, counts = np.unique(prints, return_counts=True)
    return distinct, counts > 1, np.searchsorted(_owners(distinct, owners), np.arange(owners + 1))


def _send(owners: int):
    def send(prints: pa.Table) -> pa.Table:
        distinct, again, first = _sender_lists(prints["fingerprint"].to_numpy().view(np.uint64), owners)
        rows = []
        for owner in np.flatnonzero(np.diff(first)).tolist():
            own = distinct[first[owner] : first[owner + 1]]
            gaps = np.diff(own)
            low_bits = int(np.log2(max(1.0, float(gaps.mean())))) if len(gaps) else 0
            unary, rest = golomb_encode(gaps, low_bits)
            rows.append(
                {
                    "owner": owner, "sender": prints["sender"][0].as_py(), "n": len(own), "low_bits": low_bits, "lowest": int(own[0].astype(np.int64)),
                    "unary": unary, "rest": rest, "again": np.packbits(again[first[owner] : first[owner + 1]]).tobytes(),
                }
            )
        return pa.Table.from_pylist(rows, schema=PACKET)

    return send


PACKET = pa.schema(
    [("owner", pa.int64()), ("sender", pa.int64()), ("n", pa.int64()), ("low_bits", pa.int64()), ("lowest", pa.int64()), ("unary", pa.binary()), ("rest", pa.binary()), ("again", pa.binary())]
)


def _answer(packets: pa.Table) -> pa.Table:
    """An owner's bitmaps: a bit is set when the fingerprint occurs elsewhere or again with its sender."""
    rows = packets.to_pylist()
    lists = []
    for r in rows:
        gaps = golomb_decode(r["unary"], r["rest"], r["n"] - 1, r["low_bits"])
        lists.append(np.cumsum(np.concatenate((np.array([r["lowest"]], np.int64).view(np.uint64), gaps)), dtype=np.uint64))
    merged = np.concatenate(lists)
    merged.sort()
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    bitmaps = []
    for r, own in zip(rows, lists, strict=True):
        again = np.unpackbits(np.frombuffer(r["again"], np.uint8), count=r["n"]).astype(bool)
        bitmaps.append(np.packbits(np.isin(own, shared, assume_unique=True) | again).tobytes())
    return pa.table({"sender": packets["sender"], "owner": packets["owner"], "bitmap": pa.array(bitmaps, pa.binary())})


def _suspects(owners: int):
    def suspects(prints: pa.Table, bitmaps: pa.Table) -> pa.Table:
        if not prints.num_rows:
            return pa.table({"doc_id": prints["doc_id"]})
        own = prints["fingerprint"].to_numpy().view(np.uint64)
        distinct, _, first = _sender_lists(own, owners)
        shared = np.zeros(len(distinct), bool)
        for r in bitmaps.to_pylist():
            a, b = first[r["owner"]], first[r["owner"] + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(r["bitmap"], np.uint8), count=int(b - a)).astype(bool)
        return pa.table({"doc_id": prints["doc_id"]}).filter(pa.array(shared[np.searchsorted(distinct, own)]))

    return suspects


def group_exact_copies(docs: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (the doc_id that stays: most code points in the original text, then smallest doc_id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space).

    A null text counts as empty, and all empty texts are equal. Other columns are ignored. Rows that repeat a doc_id each
    get a row; where they have equal texts they count separately in ``group_size`` and are all ``kept`` if their doc_id is.
    A null doc_id stays only if its group has no other. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = docs.mapInArrow(_fingerprints, "doc_id long, n_points long, text_sha256 string, fingerprint long")
    prints = stored(prints.withColumn("part", F.spark_partition_id()), "fingerprints")
    owners = math.isqrt(prints.count() // list_size) + 1
    sent = prints.select("doc_id", "fingerprint", F.pmod("part", F.lit(owners)).cast("long").alias("sender"))
    bitmaps = (
        sent.groupBy("sender")
        .applyInArrow(_send(owners), "owner long, sender long, n long, low_bits long, lowest long, unary binary, rest binary, again binary")
        .groupBy("owner")
        .applyInArrow(_answer, "sender long, owner long, bitmap binary")
    )
    suspects = sent.groupBy("sender").cogroup(bitmaps.groupBy("sender")).applyInArrow(_suspects(owners), "doc_id long").distinct()
    # Of equal texts the largest rank stays: more code points first, then the smaller doc_id, a null one last.
    text = F.coalesce("text", F.lit(""))

    def big(x: Column) -> Column:
        return x.cast("decimal(22,0)")

    place = F.coalesce(big(F.lit(_LAST_ID)) - big(F.col("doc_id")), big(F.lit(0)))
    rank = (F.char_length(text).cast("decimal(10,0)") * big(F.lit(_ID_SPAN)) + place).cast("decimal(38,0)")
    groups = (
        docs.join(suspects, docs.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
        .select(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"), rank.alias("rank"))
        .groupBy("bare")
        .agg(F.max("rank").alias("best"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select(F.sha2("bare", 256).alias("text_sha256"), "best", "copies")
    )
    best = F.pmod(F.col("best"), F.lit(_ID_SPAN).cast("decimal(38,0)"))
    best_id = F.when(best > 0, big(F.lit(_LAST_ID)) - best).cast("long")
    found = groups.select("text_sha256", best_id.alias("best_id"), "copies")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return prints.join(found, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
