"""Align the tokens of two tokenizers, and count which of their tokens stand for each other.

Both cut the same bytes, so a running sum of token lengths tells where each token ends. Joining both sides on these ends gives one
row for each stretch between two neighbouring ends, whichever side has them. Every stretch is a *link*: the one token of each
side that covers it. Ends that both sides share close a *group*.

The work on tokens is done on Arrow columns: lists are flattened, lengths summed up over all documents of a slice, ends joined and
links counted there. Spark only merges the counts of slices. A stored link holds both ids and says which of the two tokens end
with it, so groups, pairs and the tokens themselves can all be read from it.

To score a document's links by their counts in the whole corpus, the most frequent pairs travel to all tasks, as many as
``FREQUENT_PAIRS``. The few links of other pairs are joined with their counts by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.byte_tokens import worker_ids
from salescope.llm.rows import stored

#: Pairs whose counts every task holds (24 bytes each).
FREQUENT_PAIRS = 1 << 19
#: Characters and links that a task handles at a time; a longer document is handled alone. Distinct pairs that it holds back to add up.
TEXT_SLICE, SLICE, HELD_PAIRS = 1 << 17, 1 << 19, 1 << 20
#: Pieces of text that a worker remembers with their tokens.
REMEMBERED = 400_000
#: A link is the first id, the second one in SECOND_BITS bits, and two flags: whether the first and the second token end here.
SECOND_BITS = 31
FIRST_ENDS, SECOND_ENDS = 2, 1


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and number the others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}


class TokenBytes:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = worker_ids(byte_level, True, REMEMBERED)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        own, byte_of = self.first.tokenizer, _byte_of_character()
        entries = {i: entry for entry, i in own.get_vocab().items()}
        special = own.get_added_tokens_decoder()
        self.first_bytes = pa.array(
            [b"" if i not in entries else entries[i].encode() if i in special else bytes(map(byte_of.__getitem__, entries[i])) for i in range(max(entries) + 1)], pa.binary()
        )
        read = self.second
        self.second_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if read.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(read.id_to_piece, range(read.vocab_size())))], pa.binary()
        )

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        codes = [self.first.of(" " + text) for text in texts]
        ends = np.cumsum([0, *(len(code) // 4 for code in codes)]).astype(np.int32)
        first = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(codes), "<i4")))
        return first, pa.array(self.second.encode(texts, num_threads=1), pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def worker_tokens(byte_level: bytes, pieces: bytes) -> TokenBytes:
    return TokenBytes(byte_level, pieces)


def _joined(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The bytes of each list's tokens in a row."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b"")


def _ends(ids: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """Every token with the place where it ends, counted from the start of the first document."""
    flat = pc.list_flatten(ids)
    lengths = pc.binary_length(token_bytes).cast(pa.int64()).take(flat)
    return pa.table({"end": pc.cumulative_sum(lengths), name: flat.cast(pa.int64())})


def link_tokens(first: pa.ListArray, second: pa.ListArray, tokens: TokenBytes) -> tuple[pa.Array, np.ndarray]:
    """All links of some documents in a row, and the place where each document's links end.

    Both lists of a document hold tokens of the same bytes, so document ends are ends on both sides and no link crosses them.
    """
    a, b = _ends(first, tokens.first_bytes, "a"), _ends(second, tokens.second_bytes, "b")
    both = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    end, own, other = (both[name].combine_chunks() for name in ("end", "a", "b"))
    flags = pc.add(pc.multiply(own.is_valid().cast(pa.int64()), FIRST_ENDS), pc.multiply(other.is_valid().cast(pa.int64()), SECOND_ENDS))
    pair = pc.add(pc.shift_left(pc.fill_null_backward(own), SECOND_BITS), pc.fill_null_backward(other))
    last = a["end"].to_numpy()[np.cumsum(pc.list_value_length(first)) - 1]
    return pc.add(pc.shift_left(pair, 2), flags), np.searchsorted(end.to_numpy(), last, side="right")


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Document ids and texts of slices of about TEXT_SLICE characters."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), [text or "" for text in batch.column("text").to_pylist()]
        start = size = 0
        for k, text in enumerate(texts):
            if size and size + len(text) > TEXT_SLICE:
                yield ids.slice(start, k - start), texts[start:k]
                start, size = k, 0
            size += len(text)
        if texts[start:]:
            yield ids.slice(start), texts[start:]


def align_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``row``, ``doc_id``, ``n_first``, ``n_second``, ``n_groups`` and ``links`` (array of long) for each row of ``docs``.

    ``byte_level`` is the content of a byte-level tokenizer's JSON file, which encodes a space and the text; ``pieces`` that of a
    SentencePiece model, which adds the space itself. Special strings in a text are plain text. ``row`` numbers the rows, so
    rows that repeat a doc_id stay apart. ``links`` are described above; :func:`write_groups` makes them readable.

    A null or empty text has no tokens, nor has one that either tokenizer does not give back byte by byte. Other columns are
    ignored. The result is stored, since corpus-wide counts need all of it first.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(*shared.value)
        for ids, texts in _text_batches(batches):
            first, second = tokens.encode(texts)
            whole = pc.binary_join_element_wise(b" ", pa.array(texts, pa.string()).cast(pa.binary()), b"")
            same = pc.and_(pc.equal(_joined(first, tokens.first_bytes), whole), pc.equal(_joined(second, tokens.second_bytes), whole))
            same = pc.and_(same, pc.greater(pc.binary_length(whole), 1))
            links, last = link_tokens(first.filter(same), second.filter(same), tokens)
            coded = same.to_numpy(zero_copy_only=False)
            ends = np.zeros(len(texts) + 1, np.int32)
            ends[1:][coded] = last
            ends = np.maximum.accumulate(ends)
            closed = np.append(0, np.cumsum(pc.equal(pc.bit_wise_and(links, 3), 3)))
            yield pa.record_batch(
                {
                    "doc_id": ids, "n_first": pa.array(pc.list_value_length(first).to_numpy() * coded, pa.int64()), "n_second": pa.array(pc.list_value_length(second).to_numpy() * coded, pa.int64()),
                    "n_groups": pa.array(np.diff(closed[ends]), pa.int64()), "links": pa.ListArray.from_arrays(pa.array(ends), links),
                }
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = docs.mapInArrow(align, "doc_id long, n_first long, n_second long, n_groups long, links array<long>")
    return stored(aligned.select(F.monotonically_increasing_id().alias("row"), "*"), "token-links")


def _link_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Row numbers and links of slices of about SLICE links."""
    for batch in batches:
        rows, links = batch.column("row"), batch.column("links")
        upto = np.append(0, np.cumsum(pc.list_value_length(links)))
        start = 0
        while start < len(rows):
            end = max(start + 1, int(np.searchsorted(upto, upto[start] + SLICE, side="right")) - 1)
            yield rows.slice(start, end - start), links.slice(start, end - start)
            start = end


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (links that hold it) and ``best`` (1 if no pair with the same second token has more) over all documents.

    ``pair`` is the first token's id, shifted left by SECOND_BITS, plus the second one's.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, links in _link_slices(batches):
            held.append(pa.table({"pair": pc.shift_right(pc.list_flatten(links), 2)}).group_by("pair", use_threads=False).aggregate([([], "count_all")]))
            size += len(held[-1])
            if size > HELD_PAIRS:
                held = [pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("count_all", "sum")]).rename_columns(["pair", "count_all"])]
                size = len(held[0])
                if size > HELD_PAIRS // 2:
                    yield from held.pop().rename_columns(["pair", "n"]).to_batches()
                    size = 0
        if held:
            yield from pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("count_all", "sum")]).rename_columns(["pair", "n"]).to_batches()

    counts = stored(aligned.select("row", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    second = F.col("pair").bitwiseAND(2**SECOND_BITS - 1).alias("second")
    # One row for each token of the second vocabulary.
    most = F.broadcast(counts.groupBy(second).agg(F.max("n").alias("most")))
    return counts.select("*", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def _frequent(counts: DataFrame) -> pa.Table:
    """The pairs with at least so many links that no more than FREQUENT_PAIRS are left."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= FREQUENT_PAIRS:
        least -= 1
        held += sizes.get(least, 0)
    return counts.where(F.floor(F.log2("n")) >= least).toArrow()


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row``, ``n_links``, ``n_best`` (links with ``best`` pairs) and ``count_sum`` (of all links' counts) for each document."""
    shared = aligned.sparkSession.sparkContext.broadcast(_frequent(counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, links in _link_slices(batches):
            found = pa.table({"row": rows.take(pc.list_parent_indices(links)), "pair": pc.shift_right(pc.list_flatten(links), 2)})
            found = found.join(shared.value, "pair", join_type="left outer", use_threads=False)
            known = found.filter(pc.field("n").is_valid()).group_by("row", use_threads=False).aggregate([([], "count_all"), ("best", "sum"), ("n", "sum")])
            rest = found.filter(pc.field("n").is_null()).group_by(["row", "pair"], use_threads=False).aggregate([([], "count_all")])
            none = pa.nulls(len(known), pa.int64())
            yield from pa.table([known["row"], none, known["count_all"], known["best_sum"], known["n_sum"]], ["row", "pair", "n_links", "n_best", "count_sum"]).to_batches()
            none = pa.nulls(len(rest), pa.int64())
            yield from pa.table([rest["row"], rest["pair"], rest["count_all"], none, none], ["row", "pair", "n_links", "n_best", "count_sum"]).to_batches()

    parts = stored(aligned.select("row", "links").mapInArrow(score, "row long, pair long, n_links long, n_best long, count_sum long"), "link-scores")
    rest = parts.where("pair is not null").select("row", "pair", "n_links").join(counts, "pair")
    rest = rest.select("row", "n_links", (F.col("best") * F.col("n_links")).alias("n_best"), (F.col("n") * F.col("n_links")).alias("count_sum"))
    sums = [F.sum(name).alias(name) for name in rest.columns[1:]]
    return parts.where("pair is null").select(rest.columns).union(rest).groupBy("row").agg(*sums)


def write_groups(aligned: DataFrame) -> DataFrame:
    """``row`` and its ``groups`` as text: ``a1,a2|b1;a3|b2,b3`` for two groups of ids; empty without tokens."""

    def side(links: pa.Array, ids: pa.Array, flag: int, closed: pa.Array) -> pa.Array:
        ends = pc.not_equal(pc.bit_wise_and(links, flag), 0)
        upto = np.append(0, np.cumsum(ends)[closed]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(upto), ids.filter(ends).cast(pa.string())), ",")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lists in _link_slices(batches):
            links = pc.list_flatten(lists)
            closed = np.flatnonzero(pc.equal(pc.bit_wise_and(links, 3), 3))
            first = side(links, pc.shift_right(links, 2 + SECOND_BITS), FIRST_ENDS, closed)
            second = side(links, pc.bit_wise_and(pc.shift_right(links, 2), 2**SECOND_BITS - 1), SECOND_ENDS, closed)
            upto = np.searchsorted(closed, np.append(0, np.cumsum(pc.list_value_length(lists)))).astype(np.int32)
            groups = pa.ListArray.from_arrays(pa.array(upto), pc.binary_join_element_wise(first, second, "|"))
            yield pa.record_batch({"row": rows, "groups": pc.binary_join(groups, ";")})

    return aligned.select("row", "links").mapInArrow(write, "row long, groups string")
