"""Token counts without tokens.

A text's count is its initial symbols minus the merges made, plus the further bytes of characters that the model has no
piece for. Nothing is written out but the count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.merges import SPACE, MergeModel

#: Distinct parts whose counts a worker remembers; a full memory starts anew, which changes no result.
REMEMBERED = 400_000
#: Longest part that is remembered. Long ones, as in text without spaces, seldom come again and could fill the memory.
LONGEST_REMEMBERED = 64


class Counts(dict):
    """Token counts of parts, worked out when first asked for."""

    def __init__(self, model: MergeModel):
        self.model = model

    def __missing__(self, part: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        size, known = self.model.symbols(part), self.model.ids
        more = sum(len(c.encode()) - 1 for c, n in zip(part, size, strict=True) if n == 1 and c not in known)
        count = len(size) - size.count(0) + more
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = count
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, self.model.parts(SPACE + text.replace(" ", SPACE)))) if text else 0


@lru_cache(maxsize=1)
def worker_counts(model: bytes) -> Counts:
    return Counts(MergeModel(model))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each row of ``docs``.

    ``model`` holds the bytes of a SentencePiece BPE model file. Counts equal the library's for the whole text, without begin
    or end tokens. A null or empty text has 0 tokens. Rows that repeat a doc_id each get a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = worker_counts(shared.value)
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            tokens = [counts.of(x) for x in texts]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array([len(x.encode()) for x in texts], pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()),
                    "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
                }
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
