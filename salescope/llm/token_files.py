"""Token ids in binary files that give any token without decoding what lies around it.

The ids of a file are *directly addressable codes*: their lowest bytes stand in one array, and a bitmap says which ids go on. The
next bytes of those stand in a second array with a bitmap of its own, and so on. The place of an id's next byte is the number of
set bits before it, which a directory holds for every block of bits. Small ids take little more than a byte.

A file holds some documents in ascending order of their ids. All numbers are little-endian and all parts begin at multiples of 8:

* 8 bytes ``tokdac01``, then as 64-bit numbers: documents, tokens, levels, and for each level its number of bytes;
* ``doc_id`` of each document, then the place of its first token in the file, and the number of tokens at the end;
* for each level its bytes, its bitmap (lowest bit first), and its directory: the set bits before each block of 512.

:class:`TokenFile` reads the content of a file, be it in memory or mapped. Tasks write files under names of their own and report
them when done, so an attempt that was lost leaves no listed file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.byte_tokens import worker_ids
from salescope.llm.rows import stored

MAGIC = b"tokdac01"
BLOCK = 512
#: Tokens of a file; a longer document has one of its own.
FILE_TOKENS = 1 << 22
#: Pieces of text that a worker remembers with their tokens, some 200 bytes each.
REMEMBERED = 1_200_000


def _padded(part: np.ndarray) -> bytes:
    data = part.tobytes()
    return data + b"\0" * (-len(data) % 8)


def pack_tokens(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """The content of a file; ``starts`` has one place more than there are documents."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        before = np.append(0, np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint64)))
        levels.append((len(rest), [(rest & 255).astype(np.uint8), bitmap, before.astype("<u8")]))
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), len(ids), len(levels), *(size for size, _ in levels)], "<u8")
    parts = [head, doc_ids.astype("<i8"), starts.astype("<u8"), *(part for _, level in levels for part in level)]
    return MAGIC + b"".join(map(_padded, parts))


class TokenFile:
    """Reads single tokens, ranges and documents from a file's content."""

    def __init__(self, content):
        if bytes(memoryview(content)[:8]) != MAGIC:
            raise ValueError("not a file of token ids")
        self.content, self.at = content, 8
        documents, self.size, levels = self._part("<u8", 3).tolist()
        sizes = self._part("<u8", levels).tolist()
        self.doc_ids, self.starts = self._part("<i8", documents), self._part("<u8", documents + 1)
        self.levels = [(self._part(np.uint8, n), self._part(np.uint8, -(-n // 8)), self._part("<u8", -(-n // BLOCK) + 1)) for n in sizes]

    def _part(self, kind, count: int) -> np.ndarray:
        part = np.frombuffer(self.content, kind, count, self.at)
        self.at += -(-part.nbytes // 8) * 8
        return part

    @staticmethod
    def _rank(bitmap: np.ndarray, before: np.ndarray, place: int) -> int:
        """Set bits before ``place``: those before its block, and those in at most one block."""
        block = place // BLOCK
        return int(before[block]) + int(np.unpackbits(bitmap[block * BLOCK // 8 : -(-place // 8)], bitorder="little")[: place - block * BLOCK].sum())

    def token(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for k, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * k
            if not bitmap[place // 8] >> place % 8 & 1:
                break
            place = self._rank(bitmap, before, place)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` up to ``end``."""
        out = np.zeros(end - start, "<u4")
        at = np.arange(end - start)
        for k, (chunks, bitmap, before) in enumerate(self.levels):
            if not len(at):
                break
            out[at] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * k)
            more = np.unpackbits(bitmap[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start].view(bool)
            at = at[more]
            start = self._rank(bitmap, before, start)
            end = start + len(at)
        return out

    def document(self, number: int) -> np.ndarray:
        """The tokens of one document, by its number in the file."""
        return self.tokens(int(self.starts[number]), int(self.starts[number + 1]))


def write_token_files(docs: DataFrame, tokenizer: bytes, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` into files below ``folder`` and list them: ``file``, ``n_documents``, ``n_tokens`` and ``start``.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file, ``end_id`` follows every document. Documents go by
    ascending doc_id, through all files in order of their ``start``, the number of tokens before a file. ``folder`` is a path
    or address that all executors can write to: a shared file system, HDFS, S3 or GCS.

    A null or empty text has just the end id. Rows without doc_id come first, as doc_id -1. Rows that repeat a doc_id stand side by
    side, ordered by a hash of their texts. Other columns are ignored. An empty table gives no files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, task, number = worker_ids(shared.value, False, REMEMBERED), TaskContext.get().partitionId(), 0
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        doc_ids, coded, held = [], [], 0

        def close() -> pa.RecordBatch:
            starts = np.cumsum([0, *(len(code) // 4 for code in coded)])
            name = f"{root}/{task:06d}-{number:06d}-{uuid.uuid4().hex[:12]}.tokens"
            with system.open_output_stream(name) as out:
                out.write(pack_tokens(np.array(doc_ids, np.int64), starts, np.frombuffer(b"".join(coded), "<u4")))
            return pa.record_batch({"task": [task], "number": [number], "file": [name], "n_documents": [len(doc_ids)], "n_tokens": [int(starts[-1])]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                code = codes.of(text or "") + end
                if held and held + len(code) // 4 > FILE_TOKENS:
                    yield close()
                    doc_ids, coded, held, number = [], [], 0, number + 1
                doc_ids.append(doc_id)
                coded.append(code)
                held += len(code) // 4
        if doc_ids:
            yield close()

    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    docs = docs.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    files = stored(docs.mapInArrow(write, "task long, number long, file string, n_documents long, n_tokens long"), "token-files")
    # One row for each task reaches the driver.
    tasks = sorted(files.groupBy("task").agg(F.sum("n_tokens")).collect())
    before = accumulate([0, *(n for _, n in tasks)])
    before = files.sparkSession.createDataFrame([(task, start) for (task, _), start in zip(tasks, before)], "task long, before long")
    own = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("number")) - F.col("n_tokens")
    return files.join(F.broadcast(before), "task").select("file", "n_documents", "n_tokens", (F.col("before") + own).alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (little-endian 32-bit numbers) of every document in
    the listed files below ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with system.open_input_file(name) as source:
                    found = TokenFile(source.read_buffer())
                for at in range(0, len(found.doc_ids), 1000):
                    own = range(at, min(at + 1000, len(found.doc_ids)))
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(found.doc_ids[own.start : own.stop]), "start": pa.array(found.starts[own.start : own.stop].astype(np.int64) + start),
                            "ids": pa.array([found.document(k).tobytes() for k in own], pa.binary()),
                        }
                    )

    tasks = max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))
    return files.select("file", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")
