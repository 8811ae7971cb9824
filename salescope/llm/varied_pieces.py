"""SentencePiece encoding with seeded merge dropout, and its decoding.

A model that always sees one segmentation of a word learns little about its parts. Here each candidate merge is turned down
with a fixed probability when the agenda comes to it, anew at every place where the word stands. The draws are a hash of the seed,
the document's id and the place in it: equal inputs give equal tokens on any cluster and after any retry.

Words are so many, and cut in so many ways, that remembering their codes helps little. Parts of equal length merge side by side
instead, which takes a few array operations for each candidate merge.

Decoding gives back every text exactly, including those that hold ``▁`` themselves: it is coded by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.merges import LITERAL, LONGEST_ALIKE, SPACE, MergeModel

#: Draws that one hash holds.
DRAWS = 8
#: Parts that merge side by side. Their arrays should fit a processor's cache.
ALIKE = 1 << 14
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def numbered(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ``n``-th hashes that ``keys`` determine, counted from 1."""
    return mixed(n.astype(np.uint64) * GOLDEN + keys)


class Draws:
    """For parts with the given hashes: which of their candidate merges are turned down."""

    def __init__(self, hashes: np.ndarray, dropout: float):
        self.hashes, self.dropout = hashes, dropout
        # All outcomes of some draws, by how far each one reaches among numbers from 0 to 1.
        outcomes = [sum(draws) for draws in product((0, 1), repeat=DRAWS)]
        self.reach = np.cumsum([dropout**downs * (1 - dropout) ** (DRAWS - downs) for downs in outcomes])[:-1]
        self.first = self.outcomes(hashes)

    @cached_property
    def second(self) -> np.ndarray:
        return self.outcomes(mixed(self.hashes))

    def outcomes(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.reach, (hashes >> np.uint64(11)) * 2.0**-53, side="right")

    def turned_down(self, step: int | np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Whether the merges that the agendas of ``parts`` come to at ``step`` are turned down."""
        if step < 2 * DRAWS:
            drawn = self.first if step < DRAWS else self.second
            return (drawn[parts] >> (DRAWS - 1 - step % DRAWS) & 1).astype(bool)
        return self.later(self.hashes[parts], np.array(step - 2 * DRAWS + 1))

    def later(self, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (numbered(~hashes, n) >> np.uint64(11)) * 2.0**-53 < self.dropout

    def of(self, part: int, count: int) -> Iterator[int]:
        """The first draws of one part, ``count`` at least."""
        early = [self.turned_down(step, np.array([part])) for step in range(2 * DRAWS)]
        return iter(np.concatenate([*early, self.later(self.hashes[part], np.arange(1, count + 1))]).tolist())


class VariedCodes:
    """Token ids of texts, with new draws for each part of each text."""

    def __init__(self, model: MergeModel, seed: int, dropout: float):
        self.model, self.dropout = model, dropout
        self.seed = numbered(np.array([seed & 2**64 - 1], np.uint64), np.array([1]))
        self.bytes = np.array([model.byte_ids[b] for b in range(256)], np.int32)

    def of(self, texts: list[str], doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's begin and end."""
        texts = [SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else "" for text in texts]
        bounds = np.cumsum([0, *map(len, texts)])
        if not bounds[-1]:
            return np.zeros(0, np.int32), bounds
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.zeros(len(codes) + 1, bool)
        begins[self.model.cuts(codes)] = begins[bounds] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts)
        # A part's hash depends on the document's id and on how many parts come before it.
        firsts = np.searchsorted(starts, bounds)
        keys = numbered(self.seed ^ doc_ids.astype(np.int64).view(np.uint64), np.array([1]))
        places = np.arange(1, len(lengths) + 1) - np.repeat(firsts[:-1], np.diff(firsts))
        symbols = self.merged(codes, starts[:-1], lengths, numbered(np.repeat(keys, np.diff(firsts)), places))
        return self.written(codes, symbols, bounds)

    def merged(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the symbols that the parts merge into, each where it begins, and -1 elsewhere."""
        symbols = self.model.numbers[codes]
        order = np.argsort(lengths, kind="stable")
        ends = np.searchsorted(lengths[order], np.arange(1, LONGEST_ALIKE + 1), side="right").tolist()
        for length, (begin, end) in enumerate(pairwise(ends), 2):
            for at in range(begin, end, ALIKE):
                parts = order[at : min(at + ALIKE, end)]
                where = starts[parts] + np.arange(length)[:, None]
                symbols[where] = self.model.merge_alike(symbols[where], Draws(hashes[parts], self.dropout).turned_down)
        longer = order[ends[-1] :]
        draws = Draws(hashes[longer], self.dropout)
        for k, (start, length) in enumerate(zip(starts[longer].tolist(), lengths[longer].tolist(), strict=True)):
            part = codes[start : start + length].tobytes().decode("utf-32-le", "surrogatepass")
            sizes = np.array(self.model.symbols(part, draws.of(k, 3 * length)))
            symbols[start : start + length][sizes == 0] = -1
            for i in np.flatnonzero(sizes > 1).tolist():
                symbols[start + i] = self.model.ranks[part[i : i + sizes[i]]] >> 39
        return symbols

    def written(self, codes: np.ndarray, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of symbols; a character without a piece is written as its bytes."""
        left = np.flatnonzero(symbols >= 0)
        ids, bounds = self.model.token_ids[symbols[left]], np.searchsorted(left, bounds)
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, bounds
        characters = codes[left[unknown]].tobytes().decode("utf-32-le", "surrogatepass").replace(LITERAL, SPACE)
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(c.encode()) for c in characters]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = self.bytes[np.frombuffer(characters.encode(), np.uint8)]
        return ids, ends[bounds]


@lru_cache(maxsize=1)
def worker_codes(model: bytes, seed: int, dropout: float) -> VariedCodes:
    return VariedCodes(MergeModel(model), seed, dropout)


@lru_cache(maxsize=1)
def worker_pieces(model: bytes) -> pa.Array:
    """The bytes that each token id stands for."""
    read = MergeModel(model)
    plain = [p.replace(SPACE, " ").encode() for p in read.pieces]
    for byte, i in read.byte_ids.items():
        plain[i] = bytes([byte])
    return pa.array(plain, pa.binary())


def encode_documents(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """``doc_id`` and its ``token_ids`` (array of int) for each row of ``docs``.

    With ``dropout`` 0 the ids are those of the model's own encoding. A null or empty text has no tokens. Rows that repeat a
    doc_id each get a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = worker_codes(shared.value, seed, dropout)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                doc_ids = part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
                coded, bounds = codes.of(part.column("text").to_pylist(), doc_ids)
                ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(coded))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "token_ids": ids})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(coded: DataFrame, model: bytes, column: str = "token_ids") -> DataFrame:
    """``coded`` with the ``text`` of its token ids; all other columns stay as they are.

    No or null tokens decode to an empty text. A column called ``text`` in the input gives way to the decoded one.
    """
    shared = coded.sparkSession.sparkContext.broadcast(model)
    rest = [f for f in coded.schema.fields if f.name != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_pieces(shared.value)
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 500):
                ids = batch.column(column).slice(at, 500)
                ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
                taken = pieces.take(ids.flatten())
                bounds = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset : taken.offset + len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
                data = memoryview(taken.buffers()[2] or b"") if len(taken) else memoryview(b"")
                cuts = bounds[ends]
                texts += [bytes(data[a + 1 : b]).decode() if b > a else "" for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string())], [*(f.name for f in rest), "text"])

    return coded.mapInArrow(decode, T.StructType([*rest, T.StructField("text", T.StringType())]))
